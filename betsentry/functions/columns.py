"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is carried as exact cents; counts of cents fit easily in 18 digits.
MONEY = "decimal(18,2)"
# Wide enough for sums of money and for counts used as ratio operands, so a
# decimal quotient keeps 18 fractional digits before the final rounding.
WIDE = "decimal(20,2)"

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT_PATTERN = r"^-?[0-9]+$"


def iso_day(text: Column) -> Column:
    """A DATE when ``text`` is a valid ISO ``yyyy-MM-dd`` calendar day, else NULL.

    The shape check rejects other layouts (``2024/03/05``, ``20240305``) and the
    cast rejects impossible days (``2024-02-30``) without failing the query.
    """
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))


def cents(amount: Column) -> Column:
    """An amount rounded half up to cents, as an exact decimal."""
    return amount.try_cast(MONEY)


def decimal_text_cents(text: Column) -> Column:
    """Cents from a decimal number written as text; NULL when it is not one.

    A decimal number is an optional minus, digits, and an optional point with
    digits. Parsing the text directly (not through a float) rounds half up
    exactly.
    """
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("decimal(38,2)"))


def integer_text(text: Column) -> Column:
    """An INT from integer text; NULL when it is not an integer in range."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("int"))


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to two places, as DOUBLE.

    NULL when the divisor is zero or NULL. Both sides are taken as exact
    decimals so that 57/200 gives 0.29, not the 0.28 a binary double can give.
    """
    q = F.try_divide(numerator.cast(WIDE), denominator.cast(WIDE))
    return F.round(q, 2).cast("double")


def mean2(total: Column, count: Column) -> Column:
    """A mean from its exact sum and count, rounded half up to two places."""
    return ratio2(total, count)


def count_when(condition: Column) -> Column:
    """Rows where ``condition`` is true; NULL conditions do not count."""
    return F.count(F.when(condition, F.lit(1)))
