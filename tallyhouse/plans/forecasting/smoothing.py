"""Additive seasonal exponential smoothing (Holt-Winters), which adapts to recent level shifts.

The state of a series consists of its ``level``, its ``trend`` and its ``seasonals`` for the next
twelve months, starting with the upcoming month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
)

from tallyhouse import rules
from tallyhouse.functions.arrays import array_mean
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.periods import DateLike, add_months, as_month
from tallyhouse.plans.forecasting.series import (
    MONTHS_PER_YEAR,
    slice_history,
    build_ledger_series,
    forecast_month,
    build_monthly_series,
    count_history_months,
    explode_horizon,
)
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.workspace import Workspace

SERIES_KEYS = ("id_item", "id_cidade")
STATE_COLUMNS = ("level", "trend", "seasonals")

# Smoothing parameters: the weight of the latest observation in each state component.
LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.05
SEASON_WEIGHT = 0.2


def _weighted_average(weight: float, new: Column, old: Column) -> Column:
    return weight * new + (1 - weight) * old


def _next_state(state: Column, value: Column) -> Column:
    seasonal = state["seasonals"][0]
    level = _weighted_average(
        LEVEL_WEIGHT, value - seasonal, state["level"] + state["trend"]
    )
    trend = _weighted_average(TREND_WEIGHT, level - state["level"], state["trend"])
    new_seasonal = _weighted_average(SEASON_WEIGHT, value - level, seasonal)
    seasonals = concat(
        F.slice(state["seasonals"], 2, MONTHS_PER_YEAR - 1), array(new_seasonal)
    )
    return struct(
        level.alias("level"), trend.alias("trend"), seasonals.alias("seasonals")
    )


def initialize_states(series: DataFrame, months: int) -> DataFrame:
    """Initialize each state from the first year, keeping the remaining months in ``unseen``.

    The trend is estimated from the change in mean between the first and second years.
    """
    with_history = with_pushdown_barrier(series, history=slice_history(months))
    first_year = F.slice("history", 1, MONTHS_PER_YEAR)
    second_year = F.slice("history", MONTHS_PER_YEAR + 1, MONTHS_PER_YEAR)
    return with_pushdown_barrier(with_history, level=array_mean(first_year)).select(
        *SERIES_KEYS,
        "level",
        ((array_mean(second_year) - col("level")) / MONTHS_PER_YEAR).alias("trend"),
        transform(first_year, lambda value: value - col("level")).alias("seasonals"),
        F.slice("history", MONTHS_PER_YEAR + 1, months - MONTHS_PER_YEAR).alias(
            "unseen"
        ),
    )


def resume_states(
    states: DataFrame, new_observations: DataFrame, months: int
) -> DataFrame:
    """Join new observations to stored states as ``unseen``. New series start from a zero state."""
    zero = lit(0.0)
    return states.join(new_observations, list(SERIES_KEYS), "full").select(
        *SERIES_KEYS,
        coalesce("level", zero).alias("level"),
        coalesce("trend", zero).alias("trend"),
        coalesce("seasonals", array_repeat(zero, MONTHS_PER_YEAR)).alias("seasonals"),
        coalesce(slice_history(months), array_repeat(zero, months)).alias("unseen"),
    )


def update_states(states: DataFrame) -> DataFrame:
    """Update each state with its ``unseen`` observations in chronological order."""
    final_state = aggregate("unseen", struct(*STATE_COLUMNS), _next_state)
    return states.select(*SERIES_KEYS, inline(array(final_state)))


def statement_smoothing_forecast(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
    horizon: int = MONTHS_PER_YEAR,
    resume_from: DateLike | None = None,
) -> DataFrame:
    """Forecast each line item and city with Holt-Winters and store the final states by cutoff.

    ``resume_from`` is an earlier cutoff whose stored states are updated incrementally with the
    subsequent months. Late-arriving entries for months up to that cutoff are then ignored.
    """
    cutoff = as_month(cutoff)
    workspace = Workspace(spark, source, warehouse)
    models = workspace.table("models/smoothing", "cutoff")
    if resume_from is None:
        months = count_history_months(cutoff, at_least=2 * MONTHS_PER_YEAR)
        states = initialize_states(
            build_ledger_series(workspace, SERIES_KEYS, cutoff), months
        )
    else:
        previous_cutoff = as_month(resume_from)
        first_month = add_months(previous_cutoff, 1)
        new_observations = build_monthly_series(
            read_booked_entries(workspace, *SERIES_KEYS),
            SERIES_KEYS,
            "valor",
            first_month,
            cutoff,
        )
        stored_states = models.partition(previous_cutoff).read()
        states = resume_states(
            stored_states, new_observations, count_history_months(cutoff, first_month)
        )

    step = col("step")
    forecast = (
        col("level")
        + step * col("trend")
        + get("seasonals", (step - 1) % MONTHS_PER_YEAR)
    )
    final_states = models.partition(cutoff).replace(update_states(states))
    return final_states.select("*", explode_horizon(horizon)).select(
        *SERIES_KEYS, forecast_month(cutoff), forecast.alias("forecast")
    )
