"""Column expressions shared by the reports, rules and jobs."""

from workpulse.functions.dates import (
    parse_utc_text,
    utc_date,
    utc_day_of_month,
    utc_day_text,
    utc_month_start,
)
from workpulse.functions.values import is_one_of, label_if, parse_int_text

__all__ = [
    "is_one_of",
    "label_if",
    "parse_int_text",
    "parse_utc_text",
    "utc_date",
    "utc_day_of_month",
    "utc_day_text",
    "utc_month_start",
]
