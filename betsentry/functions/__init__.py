"""Column-level building blocks: dates, cents, exact rounded ratios."""

from betsentry.functions.columns import (
    MONEY,
    cents,
    count_when,
    decimal_text_cents,
    integer_text,
    iso_day,
    mean2,
    ratio2,
)

__all__ = [
    "MONEY",
    "cents",
    "count_when",
    "decimal_text_cents",
    "integer_text",
    "iso_day",
    "mean2",
    "ratio2",
]
