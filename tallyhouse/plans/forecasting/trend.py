"""Per-series forecasts from a least-squares linear trend plus the mean residual per calendar month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    sqrt,
    transform,
)

from tallyhouse import rules
from tallyhouse.functions.arrays import array_mean, seasonal_means, array_sum_by
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.columns import with_pushdown_barrier, union_by_name
from tallyhouse.periods import DateLike, add_months, as_month
from tallyhouse.plans.forecasting.series import (
    MONTHS_PER_YEAR,
    slice_history,
    build_ledger_series,
    forecast_month,
    count_history_months,
    explode_horizon,
)
from tallyhouse.plans.reports.budget import BUDGET_KEYS, read_budget_lines
from tallyhouse.workspace import Workspace

MONTHS_PER_QUARTER = 3


def fit_trends(series: DataFrame, history_months: Column | int) -> DataFrame:
    """Add ``intercept``, ``slope`` and twelve ``seasonals``, fitted on the first ``history_months``."""
    with_history = with_pushdown_barrier(series, history=slice_history(history_months))
    n = size("history").cast("double")
    mean_index = (n - 1) / 2
    covariance = array_sum_by(
        "history", lambda value, index: value * (index - mean_index)
    )
    with_slope = with_pushdown_barrier(
        with_history, slope=covariance / (n * (n * n - 1) / 12)
    )
    with_intercept = with_pushdown_barrier(
        with_slope, intercept=array_mean("history") - col("slope") * mean_index
    )
    residuals = transform("history", lambda value, index: value - _trend_at(index))
    detrended = with_pushdown_barrier(with_intercept, residuals=residuals)
    fitted = with_pushdown_barrier(
        detrended, seasonals=seasonal_means("residuals", MONTHS_PER_YEAR)
    )
    return fitted.drop("history", "residuals")


def _trend_at(index: Column) -> Column:
    return col("intercept") + col("slope") * index


def _seasonal_at(index: Column) -> Column:
    return get("seasonals", index % MONTHS_PER_YEAR)


def fit_statement_trends(workspace: Workspace, cutoff: date) -> DataFrame:
    """Fit the model parameters for each statement line and region on the months up to the cutoff."""
    history_months = count_history_months(cutoff, at_least=MONTHS_PER_YEAR)
    fitted = fit_trends(
        build_ledger_series(workspace, BUDGET_KEYS, cutoff), history_months
    )
    return fitted.select(*BUDGET_KEYS, "intercept", "slope", "seasonals")


def forecast_trends(
    trends: DataFrame, keys: Sequence[str], cutoff: date, horizon: int
) -> DataFrame:
    """Return one forecast per fitted series for each of the ``horizon`` months after the cutoff."""
    index = col("step") + count_history_months(cutoff) - 1
    return trends.select("*", explode_horizon(horizon)).select(
        *keys,
        forecast_month(cutoff),
        "intercept",
        "slope",
        _seasonal_at(index).alias("seasonal"),
        (_trend_at(index) + _seasonal_at(index)).alias("forecast"),
    )


def statement_trend_forecast(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
    horizon: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Forecast each line and region, and write parameters and forecasts to the cutoff's partition."""
    cutoff = as_month(cutoff)
    workspace = Workspace(spark, source, warehouse)
    model_partition = workspace.table("models/trend", "cutoff").partition(cutoff)
    trends = model_partition.replace(fit_statement_trends(workspace, cutoff))
    forecast_partition = workspace.table("forecasts/trend", "cutoff").partition(cutoff)
    return forecast_partition.replace(
        forecast_trends(trends, BUDGET_KEYS, cutoff, horizon)
    )


def forecast_vs_budget(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
    horizon: int = 6,
) -> DataFrame:
    """Compare the trend forecast with the budget over the horizon; a negative gap is a shortfall."""
    cutoff = as_month(cutoff)
    workspace = Workspace(spark, source, warehouse)
    forecasts = forecast_trends(
        fit_statement_trends(workspace, cutoff), BUDGET_KEYS, cutoff, horizon
    )
    in_horizon = col("mes").between(add_months(cutoff, 1), add_months(cutoff, horizon))
    budget_lines = (
        read_budget_lines(workspace).filter(in_horizon).dropna(subset=BUDGET_KEYS)
    )
    return (
        union_by_name([forecasts, budget_lines])
        .groupBy(*BUDGET_KEYS)
        .agg(
            coalesce(F.sum("forecast"), lit(0.0)).alias("projected"),
            total("valor_orcado").alias("budget"),
        )
        .withColumn("gap", col("projected") - col("budget").cast("double"))
        .withColumn("gap_share", safe_divide("gap", F.abs("budget")))
    )


def statement_forecast_backtest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
    quarters: int = 4,
) -> DataFrame:
    """Backtest forecasting methods per account and region over the quarters up to ``cutoff``.

    Each method forecasts each quarter using only the months before it: ``last_year`` repeats the
    previous year, ``recent_mean`` uses the mean of the previous quarter, and ``trend_season`` is
    this module's model. Only series that existed before the first quarter are included.
    """
    last_month = as_month(cutoff)
    keys = ("conta", "id_regional")
    min_history = count_history_months(
        add_months(last_month, -quarters * MONTHS_PER_QUARTER), at_least=MONTHS_PER_YEAR
    )
    history_lengths = [
        min_history + quarter * MONTHS_PER_QUARTER for quarter in range(quarters)
    ]
    series = build_ledger_series(Workspace(spark, source, warehouse), keys, last_month)
    folds = series.filter(col("since") < min_history).select(
        *keys,
        col("values").cast("array<double>"),
        explode(lit(history_lengths)).alias("months"),
    )

    history_months = col("months")
    target_index = history_months + col("step") - 1
    forecasts = {
        "last_year": get("values", target_index - MONTHS_PER_YEAR),
        "recent_mean": array_mean(
            F.slice(
                "values", history_months - MONTHS_PER_QUARTER + 1, MONTHS_PER_QUARTER
            )
        ),
        "trend_season": _trend_at(target_index) + _seasonal_at(target_index),
    }
    errors = [
        (forecast - get("values", target_index)).alias(model)
        for model, forecast in forecasts.items()
    ]
    return (
        fit_trends(folds, history_months)
        .select("*", explode_horizon(MONTHS_PER_QUARTER))
        .select(*keys, *errors)
        .unpivot(list(keys), list(forecasts), "model", "error")
        .groupBy(*keys, "model")
        .agg(
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(col("error") * col("error"))).alias("rmse"),
        )
    )
