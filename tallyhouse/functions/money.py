"""Exact monetary arithmetic. Amounts are decimals or integer cents; only ratios are doubles."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when, year

from tallyhouse.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"
CENT = Decimal("0.01")


def is_plain_number(text: ColumnOrName) -> Column:
    """Check whether the text is digits with an optional minus sign and fractional part."""
    return as_column(text).rlike(r"\A-?\d++(?:\.\d++)?\z")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain number, rounded to cents; return null on invalid input or overflow."""
    return when(is_plain_number(text), as_column(text).try_cast(AMOUNT_TYPE))


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts in a group, optionally filtered by ``where``; return 0 if there are none."""
    return zero_if_null(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def year_to_date(amount: str, *partition_cols: str) -> Column:
    """Return each monthly series' running total from January through the row's month ``mes``."""
    ytd_window = Window.partitionBy(*partition_cols, year("mes")).orderBy("mes")
    return F.sum(amount).over(ytd_window).cast(TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a ``TOTAL_TYPE`` amount."""
    return (as_column(cents).cast("decimal(24,0)") * lit(CENT)).cast(TOTAL_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, discarding the remainder."""
    return call_function("div", dividend, divisor)


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight``, rounded once, half away from zero.

    ``total_weight`` must be positive. Decimal division is avoided because it would round to six
    places before rounding to cents.
    """
    cents = integer_divide(
        F.abs(amount) * weight * 200 + total_weight, total_weight * 2
    )
    return from_cents(when(amount < 0, -cents).otherwise(cents))
