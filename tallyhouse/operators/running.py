"""Running totals, ranks and exact medians over groups of any size.

A window partitioned by group sorts each group in a single task. To avoid this, groups are first
range-partitioned into slices. Rows are sorted only within a slice; a second, much smaller window
over one row per slice computes the offset contributed by the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.storage import materialize


def magnitude_slice(cents: Column) -> Column:
    """Return an order-preserving slice number: the floor of the value's signed square root.

    Intended for distinct values. Magnitudes up to m produce about ``2 * sqrt(m)`` slices, each
    with at most that many distinct values, regardless of the table's row count.
    """
    return floor(signum(cents) * sqrt(F.abs(cents)))


def with_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition id as ``slice``.

    Secondary sort columns split long runs of ties. The result is materialized because Spark
    resamples the range boundaries each time the plan runs.
    """
    partitioned = rows.repartitionByRange(*order)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def _with_slice_key(rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a struct key, which makes joins null-safe and lets a window and join share a shuffle."""
    return rows.withColumn("_slice_key", struct(*group_keys, "slice"))


def _slice_offsets(
    keyed: DataFrame, group_keys: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Compute each sum's slice subtotal, offset from preceding slices, and group total."""
    subtotals = keyed.groupBy("_slice_key").agg(
        *[F.sum(value).alias(f"_own_{name}") for name, value in sums.items()]
    )
    group_window = Window.partitionBy(
        *[f"_slice_key.{name}" for name in group_keys]
    ).orderBy("_slice_key.slice")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {}
    for name in sums:
        offsets[f"_before_{name}"] = coalesce(
            F.sum(f"_own_{name}").over(preceding_frame), lit(0)
        )
        offsets[f"total_{name}"] = F.sum(f"_own_{name}").over(full_frame)
    return subtotals.withColumns(offsets)


def with_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    **sums: Column,
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each named sum.

    ``rows`` must have a ``slice`` column that is non-decreasing by ``order`` within each group.
    """
    keyed = _with_slice_key(rows, group_keys)
    running_window = (
        Window.partitionBy("_slice_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = keyed.withColumns(
        {
            f"_local_{name}": F.sum(value).over(running_window)
            for name, value in sums.items()
        }
    )
    joined = local_sums.join(_slice_offsets(keyed, group_keys, sums), "_slice_key")
    total_columns = []
    for name in sums:
        running_total = col(f"_before_{name}") + col(f"_local_{name}")
        total_columns += [running_total.alias(f"running_{name}"), f"total_{name}"]
    return joined.select(*rows.columns, *total_columns).drop("slice")


def compute_median_bounds(
    histogram: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's ``size`` and middle values ``low`` and ``high`` (equal for odd sizes).

    ``histogram`` contains integer values with their ``count``. Only the one or two slices
    containing the middle ranks are shuffled and sorted.
    """
    keyed = _with_slice_key(
        histogram.withColumn("slice", magnitude_slice(col(value_column))), group_keys
    )
    size = col("total_count")
    offset = col("_before_count")
    median_slices = _slice_offsets(keyed, group_keys, {"count": col("count")}).filter(
        (offset * 2 <= size) & ((offset + col("_own_count")) * 2 >= size)
    )
    running_count = offset + F.sum("count").over(
        Window.partitionBy("_slice_key").orderBy(value_column)
    )
    candidates = lookup_join(keyed, materialize(median_slices), "_slice_key", "inner")
    ranked = candidates.withColumn("_twice_rank", running_count * 2)
    return ranked.groupBy(*group_keys).agg(
        F.max(size).alias("size"),
        F.min(when(col("_twice_rank") >= size, col(value_column))).alias("low"),
        F.min(when(col("_twice_rank") > size, col(value_column))).alias("high"),
    )
