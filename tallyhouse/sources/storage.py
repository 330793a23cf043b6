"""File system utilities built on the same Hadoop client that Spark uses."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyhouse.errors import MissingInputError, WarehouseError

_scoped_scratch: ContextVar[list] = ContextVar("scoped_scratch")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise if the path does not exist, so a missing input is not mistaken for an empty one."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} is missing: there is nothing at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    """Return whether Spark's file sources ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden children; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not is_hidden(name))


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of the first data file found, without listing the whole table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    if fs.getFileStatus(hadoop_path).isFile():
        return path
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not is_hidden(name) and (
            file_path := find_first_file(spark, f"{path}/{name}")
        ):
            return file_path
    return None


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List data files recursively, one row each, to query ``_metadata`` without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def file_fingerprint() -> Column:
    """Hash the source file's path, size and modification time to detect replaced files."""
    return xxhash64(
        *[f"_metadata.file_{field}" for field in ("path", "size", "modification_time")]
    )


def infer_partition_columns(table_path: str, file_path: str) -> list[str]:
    """Infer partition columns from the directories between a table root and one of its files."""
    segments = file_path.removeprefix(table_path).split("/")[:-1]
    return [segment.partition("=")[0] for segment in segments if "=" in segment]


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Read a Parquet table's column names from one footer; return None if it has no files."""
    file_path = find_first_file(spark, path)
    if file_path is None:
        return None
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(
        spark._jsc.hadoopConfiguration(), _resolve_hadoop_path(spark, file_path)[1]
    )
    try:
        schema = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    data_columns = [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ]
    return data_columns + infer_partition_columns(path, file_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file; return None if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it uses a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise WarehouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table that survives executor loss.

    Downstream queries benefit from column pruning and accurate size statistics for join
    planning. The table is deleted when its :func:`scratch_scope` ends, or otherwise at exit.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch.get([]).append((fs, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables this thread creates in a ``with`` block when the block exits.

    Results that are needed afterwards must be written or collected inside the block.
    """
    token = _scoped_scratch.set(scratch_tables := [])
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for fs, hadoop_path in scratch_tables:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
