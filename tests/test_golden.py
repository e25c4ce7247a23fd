"""Hand-worked cases: small made-up raw tables with expected rows, in order.

The orders exercise the retention edge cases (a reorder on day 180 repeats, on
day 181 churns, a same-day second order repeats, a too-recent first order is
censored, a NULL payment, a canceled first order that still acquires the
customer, a NULL status that is not a sale). The events exercise the funnel
(skipped stages, a repeated stage, an unknown channel, a re-delivered event).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens import reports
from shoplens.sources.raw import RAW_SCHEMAS

D = Decimal


def _ts(day: str, hm: str = "09:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hm}")


# (order, person, state, channel, date, status, payment)
ORDERS = [
    ("o01", "u1", "SP", 2, "2021-01-01", "delivered", D("100.00")),
    ("o02", "u1", "SP", 2, "2021-06-30", "delivered", D("50.00")),
    ("o03", "u2", "SP", 2, "2021-01-01", "delivered", D("80.00")),
    ("o04", "u2", "SP", 2, "2021-07-01", "delivered", D("20.00")),
    ("o05", "u3", "RJ", 1, "2021-01-15", "delivered", D("30.00")),
    ("o06", "u3", "RJ", 1, "2021-01-15", "delivered", D("10.00")),
    ("o07", "u4", "RJ", 3, "2021-01-20", "canceled", D("999.00")),
    ("o08", "u4", "RJ", 3, "2021-03-10", "delivered", D("60.00")),
    ("o09", "u5", "MG", 3, "2021-07-04", "delivered", None),
    ("o10", "u6", "MG", 1, "2021-07-05", "delivered", D("40.00")),
    ("o11", "u6", "MG", 1, "2021-12-31", "delivered", D("70.00")),
    ("o12", "u7", "SP", 2, "2022-03-01", "unavailable", D("25.00")),
    ("o13", "u7", "SP", 2, "2021-02-01", None, D("15.00")),
]

CHANNELS = [
    (1, "Organic Search", "Organic", D("0.00"), D("0.25")),
    (2, "Paid Search", "Paid", D("2.80"), D("0.25")),
    (3, "Paid Social", "Paid", D("3.20"), D("0.20")),
    (4, "Email", "Owned", D("2.00"), D("0.10")),
    (5, "Direct", "Organic", D("0.00"), D("0.15")),
    (6, "Referral", "Referral", D("1.50"), D("0.05")),
]

SPEND = [(1, "2021-01", "0"), (2, "2021-01", "45"), (2, "2021-02", "10"), (3, "2021-01", "20"), (3, "2021-03", "10"), (4, "2021-01", "5")]

# (session, channel, [(stage_order, time), ...]) on 2021-01-01.
SESSIONS = [
    ("S-1", 2, [(1, "10:00:00"), (2, "10:02:00"), (3, "10:05:00"), (4, "10:09:00"), (5, "10:10:00")]),
    ("S-2", 1, [(1, "11:00:00"), (2, "11:01:30"), (4, "11:07:30"), (5, "11:10:00")]),
    ("A-1", 2, [(1, "12:00:00"), (2, "12:01:00"), (2, "12:03:00")]),
    ("A-2", 3, [(1, "13:00:00")]),
    ("A-3", 99, [(1, "14:00:00"), (2, "14:01:00")]),
]
STAGES = {1: "session_start", 2: "product_view", 3: "add_to_cart", 4: "checkout_start", 5: "purchase"}

# (person, product, price) lines; products: p1 toys (translated), p2 audio (no translation), p3 no category.
ITEMS = [("u1", "p1", "40"), ("u2", "p2", "40"), ("u4", "p1", "900"), ("u3", "p2", "35"), ("u6", "p3", "60"), ("u6", "p1", "30")]
FIRST_ORDER = {"u1": "o01", "u2": "o03", "u3": "o05", "u4": "o07", "u6": "o10"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = {name: [] for name in RAW_SCHEMAS}
    for oid, user, state, channel, day, status, pay in ORDERS:
        cust = f"c{oid}"
        purchase = _ts(day)
        rows["shop_orders"].append(
            (oid, cust, status, purchase, None, None, None, _ts(day, "00:00:00"), channel, purchase + dt.timedelta(hours=1))
        )
        rows["shop_customers"].append((cust, user, "01000", "city", state))
        rows["order_payments"].append((oid, 1, "credit_card", 1, pay))
    # A repeated snapshot row and a repeated payment row change nothing.
    rows["shop_orders"].append(rows["shop_orders"][0])
    rows["order_payments"].append(rows["order_payments"][0])
    rows["channels"] = CHANNELS
    for ch, month, amount in SPEND:
        rows["ad_spend"].append((dt.date.fromisoformat(f"{month}-01"), ch, f"cmp-{ch}", D(amount), _ts(f"{month}-02")))
    event_id = 0
    for sid, ch, steps in SESSIONS:
        for order, hm in steps:
            event_id += 1
            t = _ts("2021-01-01", hm)
            rows["web_events"].append((event_id, sid, ch, STAGES[order], order, t, t, "https://shop.example/"))
    # A re-delivered copy of the last event lands later and changes nothing.
    copy = list(rows["web_events"][4])
    copy[6] = copy[6] + dt.timedelta(hours=2)
    rows["web_events"].append(tuple(copy))
    rows["catalog_products"] = [
        ("p1", "brinquedos", 10, 100, 1, 100, 10, 10, 10),
        ("p2", "audio", 10, 100, 1, 100, 10, 10, 10),
        ("p3", None, None, None, None, 100, 10, 10, 10),
    ]
    rows["category_names"] = [("brinquedos", "toys")]
    item_no: dict[str, int] = {}
    for user, product, price in ITEMS:
        oid = FIRST_ORDER[user] if not (user == "u6" and product == "p1") else "o11"
        item_no[oid] = item_no.get(oid, 0) + 1
        rows["order_lines"].append((oid, item_no[oid], product, "s1", _ts("2021-01-01"), D(price), D("0")))
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_retention(spark, golden):
    got = sorted(_rows(reports.customer_retention(spark, golden)))
    d = dt.date.fromisoformat
    assert got == [
        ("u1", 2, d("2021-01-01"), d("2021-06-30"), 0, 1),
        ("u2", 2, d("2021-01-01"), d("2021-07-01"), 1, 0),
        ("u3", 1, d("2021-01-15"), d("2021-01-15"), 0, 1),
        ("u4", 3, d("2021-03-10"), None, 1, 0),
        ("u5", 3, d("2021-07-04"), None, 1, 0),
    ]


def test_customer_value(spark, golden):
    got = sorted(_rows(reports.customer_value(spark, golden).select(
        "user_key", "days_to_second_order", "orders_180d", "revenue_180d")))
    assert got == [("u1", 180, 2, D("150.00")), ("u2", 181, 1, D("80.00")), ("u3", 0, 2, D("40.00")),
                   ("u4", None, 1, D("60.00")), ("u5", None, 1, D("0.00"))]


def test_churn_by_cohort_in_order(spark, golden):
    got = [(str(r[0]), *r[1:]) for r in _rows(reports.churn_by_cohort(spark, golden))]
    assert got == [
        ("2021-01-01", 3, 1, 2, D("33.33"), D("66.67")),
        ("2021-03-01", 1, 1, 0, D("100.00"), D("0.00")),
        ("2021-07-01", 1, 1, 0, D("100.00"), D("0.00")),
    ]


def test_order_churn_summary_in_order(spark, golden):
    got = [(str(r[0]), *r[1:]) for r in _rows(reports.order_churn_summary(spark, golden))]
    assert got == [
        ("2021-01-01", 4, 2, D("50.00")),
        ("2021-03-01", 1, 1, D("100.00")),
        ("2021-06-01", 1, 1, D("100.00")),
        ("2021-07-01", 3, 2, D("66.67")),
        ("2021-12-01", 1, 1, D("100.00")),
    ]


def test_order_value_trend_in_order(spark, golden):
    assert _rows(reports.order_value_trend(spark, golden)) == [
        ("2021-01", 4, D("220.00"), D("55.00"), D("55.00")),
        ("2021-03", 1, D("60.00"), D("60.00"), D("57.50")),
        ("2021-06", 1, D("50.00"), D("50.00"), D("55.00")),
        ("2021-07", 3, D("60.00"), D("30.00"), D("46.67")),
        ("2021-12", 1, D("70.00"), D("70.00"), D("50.00")),
    ]


def test_acquisition_cost_in_order(spark, golden):
    assert _rows(reports.acquisition_cost(spark, golden)) == [
        ("Organic Search", "2021-01", 1, D("0.00"), D("0.00")),
        ("Paid Social", "2021-01", 1, D("20.00"), D("20.00")),
        ("Paid Search", "2021-01", 2, D("45.00"), D("22.50")),
        ("Paid Search", "2021-02", 1, D("10.00"), D("10.00")),
    ]


def test_return_on_ad_spend_in_order(spark, golden):
    assert _rows(reports.return_on_ad_spend(spark, golden)) == [
        ("Paid Search", "Paid", D("250.00"), D("55.00"), D("4.55")),
        ("Paid Social", "Paid", D("60.00"), D("30.00"), D("2.00")),
        ("Organic Search", "Organic", D("150.00"), D("0.00"), None),
    ]


def test_conversion_funnel_in_order(spark, golden):
    assert _rows(reports.conversion_funnel(spark, golden)) == [
        (1, "session_start", 5, D("100.00"), None, None),
        (2, "product_view", 4, D("80.00"), D("80.00"), 1),
        (3, "add_to_cart", 1, D("20.00"), D("25.00"), 3),
        (4, "checkout_start", 2, D("40.00"), D("200.00"), -1),
        (5, "purchase", 2, D("40.00"), D("100.00"), 0),
    ]


def test_funnel_by_channel_in_order(spark, golden):
    assert _rows(reports.funnel_by_channel(spark, golden)) == [
        ("Paid Social", 1, None, None, None, None),
        ("Organic Search", 1, 1, D("100.00"), None, D("100.00")),
        ("Paid Search", 2, 1, D("50.00"), D("50.00"), D("100.00")),
    ]


def test_stage_transition_times_in_order(spark, golden):
    assert _rows(reports.stage_transition_times(spark, golden)) == [
        ("product_view", 2, D("1.8")),
        ("add_to_cart", 1, D("3.0")),
        ("checkout_start", 2, D("5.0")),
        ("purchase", 2, D("1.8")),
    ]


def test_top_category_by_state_in_order(spark, golden):
    assert _rows(reports.top_category_by_state(spark, golden)) == [
        ("RJ", "toys", D("900.00")),
        ("MG", None, D("60.00")),
        ("SP", "audio", D("40.00")),
    ]


def test_order_next_gap(spark, golden):
    got = sorted((r[0], str(r[3]) if r[3] else None, r[4], r[5]) for r in _rows(reports.order_next_gap(spark, golden)))
    assert got == [
        ("o01", "2021-06-30", 180, False),
        ("o02", None, None, True),
        ("o03", "2021-07-01", 181, True),
        ("o04", None, None, True),
        ("o05", "2021-01-15", 0, False),
        ("o06", None, None, True),
        ("o08", None, None, True),
        ("o09", None, None, True),
        ("o10", "2021-12-31", 179, False),
        ("o11", None, None, True),
    ]


def test_customer_lifecycle_episodes(spark, golden):
    got = sorted((r[0], r[1], str(r[2]), str(r[3]), r[4], r[5]) for r in _rows(
        reports.customer_lifecycle_episodes(spark, golden)))
    assert got == [
        ("u1", 1, "2021-01-01", "2021-06-30", 2, D("150.00")),
        ("u2", 1, "2021-01-01", "2021-01-01", 1, D("80.00")),
        ("u2", 2, "2021-07-01", "2021-07-01", 1, D("20.00")),
        ("u3", 1, "2021-01-15", "2021-01-15", 2, D("40.00")),
        ("u4", 1, "2021-03-10", "2021-03-10", 1, D("60.00")),
        ("u5", 1, "2021-07-04", "2021-07-04", 1, D("0.00")),
        ("u6", 1, "2021-07-05", "2021-12-31", 2, D("110.00")),
    ]


def test_new_vs_returning_revenue_in_order(spark, golden):
    assert _rows(reports.new_vs_returning_revenue_by_month(spark, golden)) == [
        ("2021-01", "new", 3, 3, D("210.00")),
        ("2021-01", "returning", 1, 1, D("10.00")),
        ("2021-03", "new", 1, 1, D("60.00")),
        ("2021-06", "returning", 1, 1, D("50.00")),
        ("2021-07", "new", 2, 2, D("40.00")),
        ("2021-07", "returning", 1, 1, D("20.00")),
        ("2021-12", "returning", 1, 1, D("70.00")),
    ]
