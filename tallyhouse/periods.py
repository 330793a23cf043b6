"""Date parsing and month arithmetic for job parameters."""

import re
from calendar import monthrange
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse import rules

DateLike = date | str


class Calendar(NamedTuple):
    """The valid date range for fact records."""

    first: date = rules.CALENDAR_START
    last: date = rules.CALENDAR_END

    @classmethod
    def of(cls, spark: SparkSession) -> "Calendar":
        """Read the date range from ``spark.tallyhouse.calendar.first`` and ``.last``."""
        defaults = cls()._asdict().items()
        days = [
            spark.conf.get(f"spark.tallyhouse.calendar.{bound}", str(day))
            for bound, day in defaults
        ]
        return cls(*map(as_day, days))


def as_day(value: DateLike) -> date:
    """Convert to a date, raising ``ValueError`` if a string is not a valid yyyy-MM-dd date."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real day") from error


def as_month(value: DateLike) -> date:
    """Return the first day of the month that contains the given date."""
    return as_day(value).replace(day=1)


def month_end(month: date) -> date:
    """Return the last day of the month."""
    return month.replace(day=monthrange(month.year, month.month)[1])


def add_months(month: date, count: int) -> date:
    """Return the first day of the month ``count`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def months_between(start: date, end: date) -> int:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (end.year - start.year) * 12 + end.month - start.month
