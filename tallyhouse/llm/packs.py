"""Pack small fixed-size records into binary rows so that billions can be shuffled efficiently.

Per-row shuffle overhead, in time and bytes, is too high for records as small as a word's
fingerprint. Tasks therefore hash-partition their records and emit one compressed row per partition.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

PACKED_SCHEMA = "part int, kind int, records binary"


def partition_count(spark: SparkSession, total_size: int, partition_size: int) -> int:
    """Return the partition count needed to stay within ``partition_size``, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_size / partition_size))


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_partitions: int, kind: int = 0
) -> pa.RecordBatch:
    """Compress records into ``PACKED_SCHEMA`` rows. Equal hashes go to the same partition."""
    partition_ids = (hashes.view(np.uint64) >> 32) * np.uint64(num_partitions) >> 32
    partition_ids = partition_ids.astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, offsets, sizes = np.unique(
        partition_ids[order], return_index=True, return_counts=True
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transposing groups bytes by their position in the record, which improves compression.
    payloads = [
        compress(record_bytes[offset : offset + size].T.tobytes())
        for offset, size in zip(offsets, sizes)
    ]
    return pa.record_batch(
        {
            "part": unique_ids.astype(np.int32),
            "kind": np.full(len(unique_ids), kind, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    """Decompress the records of the given ``kind`` from ``PACKED_SCHEMA`` rows."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.empty((dtype.itemsize, 0), np.uint8)]
    for row_kind, payload in zip(
        packed["kind"].to_numpy(), packed["records"].to_pylist()
    ):
        if row_kind == kind:
            chunks.append(
                np.frombuffer(decompress(payload), np.uint8).reshape(dtype.itemsize, -1)
            )
    return np.frombuffer(np.hstack(chunks).T.tobytes(), dtype)


def reduce_partitions(
    packed: DataFrame,
    num_partitions: int,
    reducer: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle each partition to its own task and apply ``reducer`` to its rows."""
    grouped = packed.repartitionById(num_partitions, "part").groupBy("part")
    return grouped.applyInArrow(
        lambda table: pa.Table.from_batches([reducer(table)]), schema
    )
