"""Upserts, surrogate key assignment and partition change detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from tallyhouse.operators.joins import fits_broadcast, estimate_source_bytes
from tallyhouse.sources.storage import materialize

SURROGATE_KEY_BUCKETS = 64
# Updates are a small batch if the table is at least this many times their size.
SMALL_BATCH_RATIO = 10


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the upserted table, using ``merge_fn(existing, updates)`` to resolve each key's row.

    A small batch is merged only with the rows that match its keys; the rest of the table passes
    through without a shuffle.
    """
    if estimate_source_bytes(updates) * SMALL_BATCH_RATIO <= estimate_source_bytes(
        existing
    ):
        update_keys = materialize(updates.select(key).distinct())
        if fits_broadcast(update_keys):
            matched = existing.join(broadcast(update_keys), key, "left_semi")
            unmatched = existing.join(broadcast(update_keys), key, "left_anti")
            return merge_fn(matched, updates).unionByName(unmatched)
    return merge_fn(existing, updates)


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign unique surrogate keys greater than the maximum id in ``existing``.

    Rows are numbered within hash buckets whose ids interleave, avoiding a global sort. The ids
    have gaps but are determined by the natural keys, so they are stable across task retries.
    """
    bucket = pmod(xxhash64(*natural_key), lit(SURROGATE_KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    max_id = existing.agg(coalesce(F.max(id_column), lit(0))).scalar()
    numbered = df.withColumn(
        id_column, (row_number - 1) * SURROGATE_KEY_BUCKETS + bucket + 1
    )
    return numbered.withColumn(id_column, col(id_column) + max_id)


def find_changed_partitions(
    existing: DataFrame, incoming: DataFrame, column: str
) -> list:
    """Return the partition values whose rows differ between ``existing`` and ``incoming``.

    Compares row counts and checksums per partition, so only partial aggregates are shuffled.
    """
    combined = existing.withColumn("_side", lit(1)).unionByName(
        incoming.withColumn("_side", lit(-1))
    )
    checksum = xxhash64(*incoming.columns).cast("decimal(20,0)") * col("_side")
    diffs = combined.groupBy(column).agg(
        F.sum("_side").alias("size"), F.sum(checksum).alias("sum")
    )
    return [row[column] for row in diffs.filter("size != 0 OR sum != 0").collect()]
