"""Filter predicates that compare columns directly, allowing predicate pushdown."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from tallyhouse.periods import DateLike, as_month, month_end, months_between


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect sorted, distinct, non-null dates. The date range bounds the size of the result."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def in_dates(column: str, days: Iterable[date]) -> Column:
    """Match rows on any of the given dates.

    Uses SQL date literals because Python dates with a mistyped year, such as 0205, are not
    converted correctly when passed to the JVM.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(set(days)))
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def in_months(column: str, days: Iterable[DateLike]) -> Column:
    """Match rows in the given dates' months. Ranges are inclusive, as one may end on 9999-12-31."""
    date_ranges: list[list[date]] = []
    for month in sorted(set(map(as_month, days))):
        if date_ranges and months_between(date_ranges[-1][1], month) == 1:
            date_ranges[-1][1] = month_end(month)
        else:
            date_ranges.append([month, month_end(month)])
    predicates = [
        f"`{column}` BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in date_ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def is_before(column: str, cutoff: date | datetime) -> Column:
    """Match ``timestamp_ntz`` values before ``cutoff``, regardless of the session time zone."""
    return col(column) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def is_flag_unset(column: str) -> Column:
    """Match rows whose numeric flag is null or 0."""
    return isnull(column) | (col(column) == 0)


def null_safe_isin(column: str, values: Iterable) -> Column:
    """Match any of ``values`` exactly. Nulls evaluate to false, so the result is safe to negate."""
    return isnotnull(column) & col(column).isin(*values)
