"""Column expressions shared by the operators."""

from ledgerlens.functions.columns import (
    exact_mean,
    is_transfer,
    packed,
    strict_decimal,
    strict_long,
    unpacked,
    utc_day,
    utc_instant,
    utc_month,
    wei_sum,
)

__all__ = [
    "exact_mean",
    "is_transfer",
    "packed",
    "strict_decimal",
    "strict_long",
    "unpacked",
    "utc_day",
    "utc_instant",
    "utc_month",
    "wei_sum",
]
