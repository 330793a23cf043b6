"""Column expressions for date parsing, date parts and date dimension keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    floor,
    get,
    lit,
    make_date,
    trunc,
    when,
)

from tallyhouse import rules
from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.periods import Calendar

_ISO_DATE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_DAY_FIRST_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"


def parse_day(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or dd/MM/yyyy as a date; return null otherwise.

    The format is checked with a regex before a plain cast. Trying each format in turn would
    throw and catch a Java exception for every failed parse.
    """
    text = as_column(text)
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso = when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_DAY_FIRST_DATE_PATTERN), reordered
    )
    return iso.try_cast("date")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, for calendar month differences."""
    return F.year(day) * 12 + F.month(day) - 1


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the year, month number and month name of a date, keyed by column name."""
    return {
        "ano": F.year(day),
        "numero_mes": F.month(day),
        "nome_mes": get(lit(list(rules.MONTH_NAMES)), F.month(day) - 1),
    }


def in_calendar(day: ColumnOrName, calendar: Calendar = Calendar()) -> Column:
    """Check whether the date is within the warehouse calendar. Nulls are preserved."""
    return as_column(day).between(*calendar)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return (F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)).cast("bigint")


def calendar_key(day: ColumnOrName, calendar: Calendar = Calendar()) -> Column:
    """Return the ``id_tempo`` date key, or null for dates outside the warehouse calendar."""
    return when(in_calendar(day, calendar), date_key(day))


def year_from_date_key(key: ColumnOrName) -> Column:
    """Extract the year from a yyyyMMdd key."""
    return floor(as_column(key) / 10000).cast("int")


def key_month(key: ColumnOrName) -> Column:
    """Return the first day of the month for a yyyyMMdd key."""
    month = (floor(as_column(key) / 100) % 100).cast("int")
    return make_date(year_from_date_key(key), month, lit(1))


def year_key_range(year: ColumnOrName) -> tuple[Column, Column]:
    """Return the half-open range of yyyyMMdd keys for a year."""
    start_key = as_column(year).cast("bigint") * 10000 + 101
    return start_key, start_key + 10000
