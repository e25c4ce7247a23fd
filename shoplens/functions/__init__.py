"""Reusable column expressions and small DataFrame helpers."""

from shoplens.functions.common import (
    CONVERTED_PREFIX,
    EXCLUDED_STATUSES,
    FUNNEL_STAGES,
    date_key,
    micros_between,
    month_start,
    ntile_from_rank,
    rounded_ratio,
    valid_status,
    with_global_rank,
    year_month,
)

__all__ = [
    "CONVERTED_PREFIX",
    "EXCLUDED_STATUSES",
    "FUNNEL_STAGES",
    "date_key",
    "micros_between",
    "month_start",
    "ntile_from_rank",
    "rounded_ratio",
    "valid_status",
    "with_global_rank",
    "year_month",
]
