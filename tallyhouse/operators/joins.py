"""Lookup joins that handle data skew by broadcasting or salting."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.session import setting

# Session config for the maximum stored size to broadcast; -1 disables broadcasting.
MAX_BROADCAST_BYTES_CONF = "spark.tallyhouse.broadcast.maxBytes"
MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_ROWS = 1_000_000
# Tables up to this stored size are broadcast without a row count, unless their plan can fan out.
SKIP_COUNT_MAX_BYTES = 1 << 20

# A key is hot if it would fill this fraction of a shuffle partition, which caps the hot key count.
HOT_KEY_SHARE = 0.25
HOT_KEY_SAMPLE_FRACTION = 0.01
# Use several salts per shuffle partition to even out hash collisions.
SALTS_PER_PARTITION = 4
# Target rows per task in a grouped lookup join, which bounds the groups held in memory.
ROWS_PER_TASK = 500_000
# Target rows per input split in a grouped lookup join, which bounds each task's shuffle buffer.
ROWS_PER_SPLIT = 1_500_000


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows`` without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast, by stored size and row count.

    If Spark's automatic broadcast joins are disabled, only tiny tables qualify by default.
    """
    conf = rows.sparkSession.conf
    auto_broadcast_disabled = conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default_max_bytes = (
        SKIP_COUNT_MAX_BYTES if auto_broadcast_disabled else MAX_BROADCAST_BYTES
    )
    max_bytes = int(conf.get(MAX_BROADCAST_BYTES_CONF, str(default_max_bytes)))
    size = estimate_source_bytes(rows)
    if size > max_bytes:
        return False
    return (
        size <= SKIP_COUNT_MAX_BYTES
        and not _may_fan_out(rows)
        or rows.count() <= MAX_BROADCAST_ROWS
    )


def _may_fan_out(rows: DataFrame) -> bool:
    """Check whether the plan has a join or generator, which may output more rows than it reads."""
    tree_pattern = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    plan = rows._jdf.queryExecution().analyzed()
    return plan.containsPattern(tree_pattern.JOIN()) or plan.containsPattern(
        tree_pattern.GENERATE()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough. Intended for joins without hot keys."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup with few rows per key: broadcast if it fits, otherwise salt.

    ``how`` is left, inner, left_semi or left_anti, and ``where`` is an additional join condition.
    The size check uses ``sized_like`` if given: a stored table that is an upper bound on the
    lookup's size and is cheaper to measure.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup if sized_like is None else sized_like):
        return _join(rows, broadcast(lookup), keys, how, where)
    return salted_join(rows, lookup, keys, how, where=where)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    *,
    where: Column | None = None,
) -> DataFrame:
    """Run a salted :func:`lookup_join` with no size check, for lookups that grow with the data."""
    is_hot, _ = _detect_hot_keys(rows, keys)
    rows, lookup = _salt_hot_keys(rows, lookup, keys, is_hot)
    return _join(rows, lookup, [*keys, "_salt"], how, where).drop("_salt")


def grouped_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows by ``keys`` and ``by``, then left-join to a lookup, in a single shuffle.

    The task count scales with both tables to keep per-task memory bounded. Hot keys produce
    partial aggregates, flagged with ``is_split``; all other groups are fully aggregated.
    Compute the result within :func:`limit_split_size` to also bound the size of the scan tasks.
    """
    is_hot, estimated_rows = _detect_hot_keys(rows, keys)
    required_tasks = math.ceil((estimated_rows + lookup.count()) / ROWS_PER_TASK)
    num_partitions = max(
        required_tasks, rows.sparkSession.sparkContext.defaultParallelism
    )
    salted_keys = [*keys, "_salt"]
    # Without hot keys the salt is a constant. Spark would drop it from the join and shuffle again.
    non_constant_salt = col("_salt") + F.hash(*keys).bitwiseAND(1)
    rows, lookup = (
        df.withColumn("_salt", non_constant_salt).repartition(
            num_partitions, *salted_keys
        )
        for df in _salt_hot_keys(rows, lookup, keys, is_hot)
    )
    aggregated = rows.groupBy(*salted_keys, *by).agg(*aggregates)
    joined = aggregated.join(lookup.hint("shuffle_hash"), salted_keys, "left")
    return joined.withColumn("is_split", is_hot).drop("_salt")


def limit_split_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps a table's input splits at about ``ROWS_PER_SPLIT`` rows.

    A task writing to over 200 shuffle partitions buffers all its input, and Spark splits files by
    compressed size, so one split can hold tens of millions of rows. Row groups are never split.
    """
    split_counts = rows.groupBy(spark_partition_id()).count()
    max_split_rows = split_counts.agg(F.max("count")).first()[0] or 0
    if max_split_rows <= ROWS_PER_SPLIT:
        return nullcontext()
    min_partitions = rows.rdd.getNumPartitions() * math.ceil(
        max_split_rows / ROWS_PER_SPLIT
    )
    return setting(rows.sparkSession, "spark.sql.files.minPartitionNum", min_partitions)


def _join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return rows.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(*key_aliases.values())


def _detect_hot_keys(rows: DataFrame, keys: list[str]) -> tuple[Column, float]:
    """Sample the rows and return a hot key predicate and an estimated total row count."""
    key_hash = xxhash64(*keys)
    sampled = rows.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sampled.rollup("key").count().orderBy(desc("count"), "key")
    top_counts = dict(counts.take(int(num_partitions / HOT_KEY_SHARE) + 1))
    sample_size = top_counts.pop(None, 0)
    threshold = max(sample_size * HOT_KEY_SHARE / num_partitions, 2)
    is_hot = key_hash.isin(
        [key for key, count in top_counts.items() if count >= threshold]
    )
    return is_hot, sample_size / HOT_KEY_SAMPLE_FRACTION


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str], is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column that spreads the hot keys of ``rows`` across all partitions.

    Hot key rows are salted with their source partition id, which separates even identical rows
    and is stable across task retries. Matching lookup rows are replicated for every salt value.
    Sampling is only used to detect hot keys; every row is joined.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = SALTS_PER_PARTITION * num_partitions
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    replicated = lookup.withColumns(key_casts).withColumn("_salt", explode(salt_values))
    return rows.withColumn("_salt", salt), replicated


def drop_ambiguous_keys(lookup: DataFrame, *keys: str) -> DataFrame:
    """Keep only keys with exactly one row, so join fan-out cannot inflate amounts."""
    value_columns = [
        F.max(name).alias(name) for name in lookup.columns if name not in keys
    ]
    key_counts = lookup.groupBy(*keys).agg(F.count("*").alias("_rows"), *value_columns)
    return key_counts.filter("_rows = 1").drop("_rows")


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to each key's last row by ``order``, using map-side partial aggregation."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_last")
    )
    return latest.select(*keys, "_last.*")
