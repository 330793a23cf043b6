"""A pooled forecasting model, fitted jointly across all series.

    forecast(series, t) = level(series) * growth(pool) ** t * season(pool, t mod 12)

A single series is too noisy to estimate growth and seasonality from, so both are estimated from
the pool's total. Their product is the pool's shape. The level is the ratio of the series'
exponentially weighted history to that shape.

Shrinkage is used instead of clipping or hard thresholds. Larger growth rates are shrunk more, and
seasonality is weighted by its strength relative to the noise. Both shrinkage parameters and the
discount factor are tuned on a holdout of the last months before the cutoff, using shapes fitted
without those months.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.functions.arrays import (
    array_mean,
    array_sum,
    seasonal_means,
    array_sum_by,
)
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.forecasting.series import MONTHS_PER_YEAR, slice_history
from tallyhouse.sources.storage import materialize

# Candidate monthly decay factors for the observation weights.
DISCOUNT_FACTORS = (1.0, 0.95, 0.9, 0.8, 0.65, 0.5, 0.3)
VALIDATION_MONTHS = 6
# Candidates for the damping d, which shrinks monthly log growth g to g / (1 + d * |g|), and for the
# seasonal weight. Ties resolve to the first candidate, so the most conservative are listed first.
GROWTH_DAMPINGS = (1000.0, 100.0, 30.0, 10.0, 0.0)
SEASON_WEIGHTS = (0.0, 0.5, 1.0)
_PARAM_GRID = {
    "damping": GROWTH_DAMPINGS,
    "season_weight": SEASON_WEIGHTS,
    "discount": DISCOUNT_FACTORS,
}

MIN_HISTORY_MONTHS = 2 * VALIDATION_MONTHS


def _shape_at(index: Column) -> Column:
    return F.pow("growth", index) * get("season", index % MONTHS_PER_YEAR)


def forecast_at(index: Column) -> Column:
    """Return a fitted series' forecast at month ``index``, rounded to two decimal places."""
    return F.round(col("level") * _shape_at(index), 2)


def _aggregate_pool_volumes(series: DataFrame, months: int) -> DataFrame:
    """Sum absolute values by pool and month, so that income and costs do not cancel out."""
    points = series.select("pool", posexplode(F.slice("values", 1, months)))
    monthly = points.groupBy("pool", "pos").agg(
        F.sum(F.abs("col")).cast("double").alias("volume")
    )
    sorted_volumes = sort_array(collect_list(struct("pos", "volume")))
    return monthly.groupBy("pool").agg(sorted_volumes["volume"].alias("volume"))


def estimate_pool_shapes(series: DataFrame, months: int) -> DataFrame:
    """Estimate monthly ``log_growth`` and twelve seasonal offsets from 1 (``swings``) per pool."""
    window_size = min(MONTHS_PER_YEAR, months // 2)
    first_sum, last_sum = (
        array_sum(F.slice("volume", start, window_size)) for start in (1, -window_size)
    )
    rate = when(
        (first_sum > 0) & (last_sum > 0),
        log(last_sum / first_sum) / (months - window_size),
    ).otherwise(0)
    pools = with_pushdown_barrier(
        _aggregate_pool_volumes(series, months), log_growth=rate
    )

    detrended = transform(
        "volume", lambda value, index: value / exp(col("log_growth") * index)
    )
    pools = with_pushdown_barrier(pools, flat=detrended)
    monthly_means = seasonal_means("flat", min(MONTHS_PER_YEAR, months))
    pools = with_pushdown_barrier(
        pools, mean=array_mean("flat"), by_month=monthly_means
    )
    mean = col("mean")
    noise = array_sum_by(
        "flat",
        lambda value, index: (value - get("by_month", index % MONTHS_PER_YEAR)) ** 2,
    )
    signal = array_sum_by(
        "flat", lambda _, index: (get("by_month", index % MONTHS_PER_YEAR) - mean) ** 2
    )
    # Until a calendar month repeats, noise and seasonality are inseparable and the ratio is null.
    noise_ratio = try_divide(
        noise * (MONTHS_PER_YEAR - 1), signal * max(months - MONTHS_PER_YEAR, 0)
    )
    pools = with_pushdown_barrier(pools, trust=greatest(1 - noise_ratio, lit(0.0)))

    def seasonal_offset(month: Column) -> Column:
        seasonal_factor = coalesce(try_divide(get("by_month", month), mean), lit(1))
        return (seasonal_factor - 1) * col("trust")

    offsets = transform(sequence(lit(0), lit(MONTHS_PER_YEAR - 1)), seasonal_offset)
    return materialize(pools.select("pool", "log_growth", offsets.alias("swings")))


def _apply_shrinkage(shapes: DataFrame, months: int) -> DataFrame:
    """Apply ``damping`` and ``season_weight`` to derive ``growth``, ``season`` and ``shape``."""
    growth = exp(col("log_growth") / (1 + col("damping") * F.abs("log_growth")))
    season = transform("swings", lambda offset: 1 + offset * col("season_weight"))
    shape = transform(sequence(lit(0), lit(months - 1)), _shape_at)
    return with_pushdown_barrier(
        with_pushdown_barrier(shapes, growth=growth, season=season), shape=shape
    )


def _estimate_level(months: int) -> Column:
    def discounted_sum(array_col: str) -> Column:
        train_values = F.slice(array_col, 1, months)
        discount = col("discount")
        return aggregate(
            train_values, lit(0.0), lambda acc, value: acc * discount + value
        )

    return coalesce(
        try_divide(discounted_sum("history"), discounted_sum("shape")), lit(0.0)
    )


def _tune_hyperparameters(series: DataFrame, months: int) -> dict[str, float]:
    train_months = months - VALIDATION_MONTHS
    shapes = estimate_pool_shapes(series, train_months)
    for name in ("damping", "season_weight"):
        shapes = shapes.withColumn(name, explode(lit(list(_PARAM_GRID[name]))))
    joined = lookup_join(
        series, materialize(_apply_shrinkage(shapes, months)), "pool", "inner"
    )
    trials = with_pushdown_barrier(
        joined.withColumn("discount", explode(lit(list(DISCOUNT_FACTORS)))),
        level=_estimate_level(train_months),
    )
    abs_errors = zip_with(
        F.slice("history", train_months + 1, VALIDATION_MONTHS),
        F.slice("shape", train_months + 1, VALIDATION_MONTHS),
        lambda actual, shape: F.abs(col("level") * shape - actual),
    )
    # Decimal sums are order-independent, which keeps parameter selection deterministic.
    error_totals = trials.groupBy(*_PARAM_GRID).agg(
        F.sum(array_sum(abs_errors).cast("decimal(28,2)"))
    )
    errors = {tuple(params): error for *params, error in error_totals.collect()}
    best_params = min(
        product(*_PARAM_GRID.values()), key=lambda params: errors.get(params, 0)
    )
    return dict(zip(_PARAM_GRID, best_params))


def fit(
    series: DataFrame, keys: Sequence[str], pool_col: str, months: int
) -> DataFrame:
    """Fit on the first ``months`` values only; return one model row per series started by then."""
    train_series = series.filter(col("since") < months).withColumns(
        {"pool": col(pool_col), "history": slice_history(months)}
    )
    params = {
        name: lit(value)
        for name, value in _tune_hyperparameters(train_series, months).items()
    }
    shapes = _apply_shrinkage(
        estimate_pool_shapes(train_series, months).withColumns(params), months
    )
    joined = lookup_join(train_series, shapes, "pool", "inner")
    return joined.select(
        *keys, _estimate_level(months).alias("level"), "growth", "season", *params
    )
