"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table
to maintain. Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, xxhash64

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.frames import nest_row, hash_slice, slice_count, unnest_row
from tallyhouse.operators.running import with_running_totals

# Multiplier of the 64-bit linear congruential generator in the published algorithm.
LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while active.size:
        state = state * LCG_MULTIPLIER + 1
        target = np.floor((shard_ids[active] + 1) * (2.0**31 / ((state >> 33) + 1)))
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = target[in_range]
    return shard_ids


def shard_id(key: ColumnOrName, num_shards: int) -> Column:
    """Return the zero-based shard for the key's xxHash64. Null is hashed like any other key."""
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    tiebreak: str = "text",
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by a hash of key and tiebreak, which shuffles each shard deterministically.
    They are numbered slice by slice, so no task holds a whole shard or all rows of a hot key.

    Rows with the same key, including null, share a shard. Rows that tie on both columns get
    adjacent slots. The text may be null or of any length and affects only the slot. Empty input
    returns no rows.
    """
    nested_df = nest_row(
        documents,
        shard=shard_id(key, num_shards),
        order=xxhash64(tiebreak, key, lit(0)),
    )
    sliced_df = nested_df.withColumn(
        "slice", hash_slice("order", ceil(slice_count(nested_df) / num_shards))
    )
    ranked_df = with_running_totals(sliced_df, ["shard"], ["order"], count=lit(1))
    return unnest_row(
        ranked_df.withColumn("slot", col("running_count") - 1), "shard", "slot"
    )


def find_rows_to_reshard(
    documents: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when shards are added, with ``shard`` and ``grown_shard``."""
    nested_df = nest_row(
        documents,
        shard=shard_id(key, num_shards),
        grown_shard=shard_id(key, new_num_shards),
    )
    return unnest_row(nested_df.filter("shard <> grown_shard"), "shard", "grown_shard")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>``, each file sorted by slot."""
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)
