"""Column helpers: exact half-away-from-zero ratios and NTILE from ranks."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.functions import ntile_from_rank, rounded_ratio


@pytest.mark.parametrize(
    "num, den, scale, places, want",
    [
        (1, 3, 100, 2, "33.33"),
        (2, 3, 100, 2, "66.67"),
        (1, 800, 100, 2, "0.13"),  # 0.125 rounds away from zero
        (-1, 800, 100, 2, "-0.13"),
        (1, -800, 100, 2, "-0.13"),
        (7, 0, 100, 2, None),
        (None, 3, 100, 2, None),
        ("10.01", 2, 1, 2, "5.01"),  # 5.005 rounds up
        ("-10.01", 2, 1, 2, "-5.01"),
        (175, 100, 1, 1, "1.8"),
        (0, 5, 100, 2, "0.00"),
    ],
)
def test_rounded_ratio(spark, num, den, scale, places, want):
    df = spark.createDataFrame([(None if num is None else Decimal(str(num)), Decimal(str(den)))], "n decimal(20,2), d decimal(20,2)")
    got = df.select(rounded_ratio("n", "d", scale=scale, places=places).alias("r")).first()["r"]
    assert (None if got is None else str(got)) == want


def test_rounded_ratio_matches_exact_fractions(spark):
    # Every n/d with small integers, compared with exact rational rounding.
    pairs = [(n, d) for d in range(1, 41) for n in range(0, 3 * d)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", rounded_ratio("n", "d").alias("r"))
    for n, d, r in df.collect():
        exact = (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r == exact, (n, d)


@pytest.mark.parametrize("total", list(range(0, 24)))
def test_ntile_from_rank_matches_sql_ntile(spark, total):
    want = [r[0] for r in duckdb.sql(f"SELECT ntile(5) OVER (ORDER BY i) FROM range({total}) t(i) ORDER BY i").fetchall()]
    df = spark.range(1, total + 1).select(ntile_from_rank(F.col("id"), F.lit(total), 5).alias("t")).orderBy("id")
    assert [r["t"] for r in df.collect()] == want
