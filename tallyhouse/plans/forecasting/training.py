"""Train, store and score the pooled model for the income statement and for billing."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, grouping_id, lit, when

from tallyhouse import rules
from tallyhouse.functions.arrays import array_mean
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.columns import union_by_name
from tallyhouse.periods import DateLike, add_months, as_month, months_between
from tallyhouse.plans.crm.links import filter_billable_invoices
from tallyhouse.plans.forecasting import pooled
from tallyhouse.plans.forecasting.series import (
    MONTHS_PER_YEAR,
    build_ledger_series,
    forecast_month,
    build_monthly_series,
    count_history_months,
    explode_horizon,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

# The default cutoffs leave a holdout of closed months for evaluating the forecasts.
YEAR_AGO_CUTOFF = add_months(rules.CLOSING_DAY, -12)
HALF_YEAR_AGO_CUTOFF = add_months(rules.CLOSING_DAY, -6)

# Invoices dated before the CRM began billing have a mistyped year.
FIRST_BILLING_MONTH = date(2024, 1, 1)


def same_month_last_year(index: Column, months: int) -> Column:
    """Return the seasonal naive baseline: the value twelve months before the target month."""
    return get("values", index - MONTHS_PER_YEAR)


def mean_of_last_year(index: Column, months: int) -> Column:
    """Return the trailing mean baseline: the mean of the twelve months ending at the cutoff."""
    return array_mean(F.slice("values", months - MONTHS_PER_YEAR + 1, MONTHS_PER_YEAR))


@dataclass(frozen=True)
class Forecaster:
    """Trains one pooled model for a group of series and evaluates it against a baseline.

    Months after ``closed`` have no actuals yet and are excluded from the error metrics.
    """

    name: str
    keys: tuple[str, ...]
    pooled_by: str
    first_month: date
    baseline: Callable[[Column, int], Column]
    closed: DateLike = rules.CLOSING_DAY

    def train(self, series: DataFrame, cutoff: date, workspace: Workspace) -> None:
        """Fit a model on the months through the cutoff and write it to that cutoff's partition."""
        model = pooled.fit(series, self.keys, self.pooled_by, self._months(cutoff))
        workspace.table(f"models/{self.name}", "cutoff").partition(cutoff).replace(
            model
        )

    def score(
        self, series: DataFrame, cutoff: date, horizon: int, workspace: Workspace
    ) -> DataFrame:
        """Write forecasts from a stored model and record the model and baseline absolute errors."""
        model = (
            workspace.table(f"models/{self.name}", "cutoff").partition(cutoff).read()
        )
        months = self._months(cutoff)
        index = col("step") + months - 1
        is_closed = index <= months_between(self.first_month, as_month(self.closed))
        forecasts = (
            model.join(series, list(self.keys))
            .select("*", explode_horizon(horizon))
            .select(
                *self.keys,
                forecast_month(cutoff),
                when(is_closed, get("values", index)).alias("actual"),
                self.baseline(index, months).alias("baseline"),
                pooled.forecast_at(index).alias("forecast"),
            )
        )
        forecasts, metrics = observe_metrics(
            forecasts,
            scored=count("actual"),
            model_error=expr("sum(abs(forecast - actual))"),
            baseline_error=expr("double(sum(abs(baseline - actual)))"),
        )
        table = workspace.table(f"forecasts/{self.name}", "cutoff")
        stored_forecasts = table.partition(cutoff).replace(forecasts)
        workspace.journal("model_scores").record(
            f"{self.name}-{cutoff}",
            model=self.name,
            cutoff=cutoff,
            horizon=horizon,
            **metrics.get,
        )
        log.info("model %s at %s: %s", self.name, cutoff, metrics.get)
        return stored_forecasts

    def retrain(
        self, series: DataFrame, cutoff: date, horizon: int, workspace: Workspace
    ) -> DataFrame:
        """Train and store a model version, then score the stored model."""
        self.train(series, cutoff, workspace)
        return self.score(series, cutoff, horizon, workspace)

    def _months(self, cutoff: date) -> int:
        return count_history_months(
            cutoff, self.first_month, at_least=pooled.MIN_HISTORY_MONTHS
        )


STATEMENT = Forecaster(
    "statement",
    ("id_item", "id_regional"),
    "id_item",
    rules.CALENDAR_START,
    same_month_last_year,
)


def statement_model_retrain(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoffs: Sequence[DateLike] = (YEAR_AGO_CUTOFF, HALF_YEAR_AGO_CUTOFF),
    horizon: int = 6,
    closed: DateLike = rules.CLOSING_DAY,
) -> DataFrame:
    """Train the income statement model at each cutoff and backtest it on the following months.

    Growth and seasonality are pooled across regions for each line item. Each model version is
    stored by cutoff, and its error is recorded in ``control/model_scores`` alongside that of the
    seasonal naive baseline.
    """
    workspace = Workspace(spark, source, warehouse)
    cutoff_months = sorted(set(map(as_month, cutoffs)))
    series = materialize(
        build_ledger_series(
            workspace, STATEMENT.keys, add_months(cutoff_months[-1], horizon)
        )
    )
    retrain = replace(STATEMENT, closed=closed).retrain
    tasks = [
        partial(retrain, series, cutoff, horizon, workspace) for cutoff in cutoff_months
    ]
    return union_by_name(
        forecasts.select(lit(cutoff).alias("cutoff"), "*")
        for cutoff, forecasts in zip(cutoff_months, run_concurrently(spark, *tasks))
    )


def statement_coherent_forecast(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = YEAR_AGO_CUTOFF,
    horizon: int = MONTHS_PER_YEAR,
    closed: DateLike = rules.CLOSING_DAY,
) -> DataFrame:
    """Produce coherent forecasts at the company, line item, region and item-region levels.

    Reconciliation is bottom-up: each ``grain`` above ``base`` is the sum of its base forecasts,
    exact to the cent.
    """
    cutoff = as_month(cutoff)
    workspace = Workspace(spark, source, warehouse)
    series = materialize(
        build_ledger_series(workspace, STATEMENT.keys, add_months(cutoff, horizon))
    )
    base = replace(STATEMENT, closed=closed).retrain(series, cutoff, horizon, workspace)

    item_key, region_key = STATEMENT.keys
    grains = {
        "base": [item_key, region_key],
        "item": [item_key],
        "region": [region_key],
        "total": [],
    }
    grouped = base.groupingSets(
        [["mes", *keys] for keys in grains.values()], "mes", item_key, region_key
    )
    aggregated = grouped.agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        total("actual").alias("actual"),
        total("baseline").alias("baseline"),
        F.sum(col("forecast").cast(TOTAL_TYPE)).cast("double").alias("forecast"),
    )
    table = workspace.table("forecasts/statement_levels", "cutoff").partition(cutoff)
    return table.replace(aggregated.select("grain", *base.columns))


def city_revenue_forecast(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = HALF_YEAR_AGO_CUTOFF,
    horizon: int = 6,
    first_month: DateLike = FIRST_BILLING_MONTH,
    closed: DateLike = rules.CLOSING_DAY,
) -> DataFrame:
    """Train a model of each city's monthly billing and score it on the months after the cutoff.

    All cities share one growth rate. The baseline is the trailing twelve-month mean.
    """
    cutoff = as_month(cutoff)
    workspace = Workspace(spark, source, warehouse)
    start_month = as_month(first_month)
    end_month = add_months(cutoff, horizon)
    keys = ("codigodacidade",)
    forecaster = Forecaster(
        "city_revenue", keys, "pool", start_month, mean_of_last_year, closed
    )
    invoices = filter_billable_invoices(
        workspace.read("docreceber").filter(col("d_datafaturamento") >= start_month)
    )
    revenue = build_monthly_series(
        invoices, forecaster.keys, "valordocumento", start_month, end_month
    )
    series = materialize(revenue.withColumn("pool", lit("all cities")))
    return forecaster.retrain(series, cutoff, horizon, workspace)
