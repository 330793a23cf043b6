"""The calendar dimension ``dim_tempo``. Loads use it for date lookups once it exists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, explode, sequence, year

from tallyhouse.functions.dates import date_parts, date_key
from tallyhouse.periods import Calendar
from tallyhouse.plans.quality.sources import count_rows_by_day
from tallyhouse.workspace import Workspace


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day for the full calendar years spanned by ``date_col``."""
    year_range = df.agg(
        sequence(year(F.min(date_col)), year(F.max(date_col))).alias("years")
    )
    dates = year_range.select(explode("years").alias("year")).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS data"
    )
    return _add_calendar_attributes(dates)


def extend_calendar(workspace: Workspace, end_date: date) -> None:
    """Extend ``dim_tempo`` through ``end_date``, seeding it from the session calendar if empty."""
    calendar = Calendar.of(workspace.spark)
    stored = workspace.stored_calendar()
    max_date = None if stored is None else stored.agg(F.max("data")).first()[0]
    if max_date is None:
        bounds_sql = f"DATE '{calendar.first}', DATE '{max(calendar.last, end_date)}'"
    elif max_date < end_date:
        bounds_sql = f"DATE '{max_date}' + 1, DATE '{end_date}'"
    else:
        return
    dates = workspace.spark.sql(f"SELECT explode(sequence({bounds_sql})) AS data")
    workspace.table("dim_tempo").append(_add_calendar_attributes(dates))


def _add_calendar_attributes(dates: DataFrame) -> DataFrame:
    keyed_dates = dates.select(date_key("data").alias("id_tempo"), "data")
    return keyed_dates.withColumns({**date_parts("data"), "dia": dayofmonth("data")})


def calendar_dimension(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild ``dim_tempo`` for all years spanned by the ledger, packages and invoices."""
    workspace = Workspace(spark, source, warehouse)
    calendar = build_calendar(count_rows_by_day(workspace), "day")
    return workspace.table("dim_tempo").replace(calendar)
