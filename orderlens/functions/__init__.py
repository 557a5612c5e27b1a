"""Scalar building blocks shared by the reports, checks and loaders."""

from orderlens.functions.dates import days_between, guard_year, in_range, in_year, ts
from orderlens.functions.money import (
    MONEY,
    discount_percent,
    line_amount,
    receipt_amount,
    round_price,
)
from orderlens.functions.text import cut, key_equals, longer_than, text_key, utf16_length

__all__ = [
    "MONEY",
    "cut",
    "days_between",
    "discount_percent",
    "guard_year",
    "in_range",
    "in_year",
    "key_equals",
    "line_amount",
    "longer_than",
    "receipt_amount",
    "round_price",
    "text_key",
    "ts",
    "utf16_length",
]
