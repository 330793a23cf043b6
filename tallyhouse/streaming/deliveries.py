"""Exactly-once file ingestion.

The stream's checkpoint records which files belong to each micro-batch (a "delivery") and replays
an interrupted batch. All output is keyed by batch ID, so replays are idempotent: they overwrite
the batch's output instead of appending to it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.errors import LayoutError
from tallyhouse.session import setting
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import SCHEMAS, to_ddl, resolve_column_names
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.workspace import Workspace

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_stream_reader(
    spark: SparkSession, inbox: str, files_per_delivery: int | None
) -> DataStreamReader:
    """Build a stream reader for a directory's new files, regardless of modification time."""
    storage.require_path(spark, inbox, "the inbox")
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        path=inbox, recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_delivery)
        if files_per_delivery
        else reader
    )


def read_table_stream(
    spark: SparkSession, inbox: str, table_name: str, files_per_delivery: int | None
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the source table's declared schema."""
    reader = build_stream_reader(spark, str(inbox), files_per_delivery)
    resolve_column_names(spark, str(inbox), table_name)
    return reader.format("parquet").schema(to_ddl(SCHEMAS[table_name])).load()


def process_available_batches(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Call ``batch_fn(df, batch_id)`` for each available micro-batch, in order."""
    writer = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", f"{workspace.warehouse}/checkpoints/{name}")
        .trigger(availableNow=True)
    )
    # Cap the listing parallelism; Spark would otherwise use one task per file in each micro-batch.
    parallelism = workspace.spark.sparkContext.defaultParallelism
    with setting(workspace.spark, _LISTING_PARALLELISM_KEY, parallelism):
        writer.start().awaitTermination()


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch still needs publishing; a replayed batch may already be published.

    Raises ``LayoutError`` if the table and checkpoint are out of sync because one was lost.
    """
    latest = table.latest_version()
    if batch_id not in (latest, 0 if latest is None else latest + 1):
        raise LayoutError(
            f"{table.path} is at version {latest}, but its stream is at {batch_id}"
        )
    return batch_id != latest


def merge_batch(
    table: VersionedTable,
    schema: str,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish ``merge_fn(existing)`` if the batch is pending, and return the table's latest rows."""
    existing = table.read(schema)
    return (
        table.publish(merge_fn(existing))
        if is_batch_pending(table, batch_id)
        else existing
    )
