"""Gap-filled monthly time series and the model features derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
)

from tallyhouse import rules
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import zero_if_null, year_to_date
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.periods import DateLike, as_month, months_between
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.workspace import Workspace

MONTHS_PER_YEAR = 12


def count_history_months(
    cutoff: date, first_month: date = rules.CALENDAR_START, at_least: int = 1
) -> int:
    """Count the months of history through ``cutoff``, raising if fewer than ``at_least``."""
    months = months_between(first_month, cutoff) + 1
    if months < at_least:
        raise ValueError(
            f"cutoff {cutoff:%Y-%m} leaves {months} months; {at_least} are needed"
        )
    return months


def explode_horizon(horizon: int) -> Column:
    """Generate one row per forecast month, with ``step`` ranging from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    return explode(sequence(lit(1), lit(horizon))).alias("step")


def forecast_month(cutoff: date) -> Column:
    """Return the month ``step`` months after the cutoff, aliased as ``mes``."""
    return add_months(lit(cutoff), "step").alias("mes")


def build_monthly_series(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return one row per non-null key with data between ``first_month`` and ``last_month``.

    ``values`` holds the monthly totals for that range, with missing months filled with 0.
    ``since`` is the index of the first month with data.
    """
    index = month_index("mes") - month_index(lit(first_month))
    sparse = (
        df.filter(col("mes").between(first_month, last_month))
        .dropna(subset=list(keys))
        .groupBy(*keys, "mes")
        .agg(F.sum(amount_col).alias("valor"))
        .groupBy(*keys)
        .agg(
            F.min(index).alias("since"),
            collect_list(struct(index, "valor")).alias("known"),
        )
    )
    month_indices = sequence(
        lit(0), lit(count_history_months(last_month, first_month) - 1)
    )
    values = transform(
        month_indices, lambda month: zero_if_null(try_element_at("known", month))
    )
    mapped = with_pushdown_barrier(sparse, known=map_from_entries("known"))
    return mapped.select(*keys, "since", values.alias("values"))


def build_ledger_series(
    workspace: Workspace, keys: Sequence[str], last_month: date
) -> DataFrame:
    """Build monthly ledger series by ``keys``, from the calendar start through ``last_month``."""
    entries = read_booked_entries(workspace, *keys)
    return build_monthly_series(
        entries, keys, "valor", rules.CALENDAR_START, last_month
    )


def slice_history(months: Column | int) -> Column:
    """Return the first ``months`` of ``values`` as doubles. Models must not use later months."""
    return F.slice("values", 1, months).cast("array<double>")


def statement_features(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
) -> DataFrame:
    """Write the monthly series and its features for each line item and city.

    The features are lags, a three-month moving average and a year-to-date total. None of them
    uses future data.
    """
    workspace = Workspace(spark, source, warehouse)
    keys = ("id_item", "id_cidade")
    points = (
        build_ledger_series(workspace, keys, as_month(cutoff))
        .select(*keys, posexplode("values").alias("index", "valor"))
        .select(
            *keys, add_months(lit(rules.CALENDAR_START), "index").alias("mes"), "valor"
        )
    )
    window = Window.partitionBy(*keys).orderBy("mes")
    lag_1, lag_2, lag_12 = (
        lag("valor", months).over(window) for months in (1, 2, MONTHS_PER_YEAR)
    )
    features = {
        "lag_1": lag_1,
        "lag_12": lag_12,
        "mean_3": (col("valor") + lag_1 + lag_2).cast("double") / 3,
        "ytd": year_to_date("valor", *keys),
    }
    return workspace.table("features/dre").replace(points.withColumns(features))
