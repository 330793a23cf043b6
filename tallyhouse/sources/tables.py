"""Parquet table abstractions and the write strategies used by jobs."""

import json
import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.errors import LayoutError
from tallyhouse.operators.columns import no_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import find_changed_partitions, upsert
from tallyhouse.sources import storage

NUM_BUCKETS = 16


@dataclass(frozen=True)
class Table:
    """A Parquet directory, optionally partitioned.

    ``summary`` marks a table whose partitions hold a few rows per city regardless of source
    size; each of its partitions is written as a single file. Other tables are written without
    repartitioning, so a large period is never written by a single task.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    summary: bool = False

    def has_files(self) -> bool:
        """Return whether the table has any data files."""
        return storage.find_first_file(self.spark, self.path) is not None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. If a schema is given, a missing table reads as an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path)
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not storage.exists(self.spark, self.path):
            return no_rows(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.to(schema.toNullable()) if self.partition_by else df

    def partitions(self) -> list[str]:
        """List the values of the first partition column, as they appear in directory names."""
        prefix = f"{self.partition_by[0]}="
        names = storage.children(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partition(self, *values: object) -> "Table":
        """Return a table scoped to the given values of the leading partition columns."""
        subdirs = [
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        ]
        remaining_cols = self.partition_by[len(values) :]
        return Table(
            self.spark, "/".join([self.path, *subdirs]), remaining_cols, self.summary
        )

    def check_layout(self) -> None:
        """Raise ``LayoutError`` if the existing data has different partition columns."""
        file = storage.find_first_file(self.spark, self.path)
        if file is None:
            return
        actual_cols = storage.infer_partition_columns(self.path, file)
        if actual_cols != list(self.partition_by):
            raise LayoutError(
                f"{self.path} is partitioned by {actual_cols}, expected {list(self.partition_by)}"
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self._writer(df, "overwrite").option("partitionOverwriteMode", "static").save()
        return self.read(df.schema)

    def replace_partition(self, df: DataFrame, value: object) -> DataFrame:
        """Overwrite one partition, even if ``df`` is empty, and read it back."""
        self.check_layout()
        partition = self.partition(value)
        partition.replace(df.drop(self.partition_by[0]))
        reader = self.spark.read.option("basePath", self.path).schema(df.schema)
        return reader.parquet(partition.path).select(df.columns)

    def replace_partitions(self, df: DataFrame, covering: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``covering``.

        Partition names use the format of :meth:`partition_name`.
        """
        self.check_layout()
        targets = [self.partition(*name.split("/")) for name in covering]
        old_files = [
            storage.find_first_file(self.spark, partition.path) for partition in targets
        ]
        self._writer(df, "overwrite").option("partitionOverwriteMode", "dynamic").save()
        for partition, file in zip(targets, old_files):
            if file and storage.exists(self.spark, file):
                partition.replace(
                    no_rows(self.spark, df.drop(*self.partition_by).schema)
                )

    def partition_name(self) -> Column:
        """Return each row's partition name: its partition values joined by slashes."""
        return concat_ws("/", *self.partition_by)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names in ``df``."""
        return [
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        ]

    def differing(self, existing: DataFrame, incoming: DataFrame) -> list[str]:
        """Return the names of partitions whose existing and incoming rows differ."""
        tagged_dfs = [
            df.withColumn("_name", self.partition_name()) for df in (existing, incoming)
        ]
        return find_changed_partitions(*tagged_dfs, "_name")

    def synchronise(self, df: DataFrame, predicate: Column | str = "true") -> DataFrame:
        """Sync the partitions matching ``predicate`` to exactly ``df`` and read them back.

        Unchanged partitions are not rewritten, and those with no incoming rows are truncated.
        An empty table still reads back with its full schema.
        """
        if self.has_files():
            self.check_layout()
            df = storage.materialize(df)
            if changed := self.differing(self.read(df.schema).filter(predicate), df):
                self.replace_partitions(
                    df.filter(self.partition_name().isin(changed)), changed
                )
        else:
            self.replace_partitions(df)
        if not self.has_files():
            dtypes = dict(df.dtypes)
            values = [
                "1970-01-01" if dtypes[name] == "date" else 0
                for name in self.partition_by
            ]
            self.partition(*values).replace(df.drop(*self.partition_by).limit(0))
        return self.read(df.schema).filter(predicate)

    def superseding(
        self, incoming: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Compute the partitions that change if ``incoming`` replaces all rows matching ``keys``.

        Returns their new rows and their names. Only the key column of other partitions is read.
        """
        self.finish_rewrite()
        existing = self.read(incoming.schema)
        name = self.partition_name()
        matched = lookup_join(existing, keys, keys.columns, "left_semi")
        changed = self.differing(
            matched.filter(name.isin(self.partitions_of(matched))), incoming
        )
        retained = lookup_join(
            existing.filter(name.isin(changed)), keys, keys.columns, "left_anti"
        )
        return incoming.filter(name.isin(changed)).unionByName(retained), changed

    def rewrite(self, df: DataFrame, partition_names: Sequence[str]) -> None:
        """Overwrite the named partitions with rows derived from the table itself.

        The rows are staged first, because a failure during the partition swap would lose them.
        """
        if partition_names:
            Table(self.spark, f"{self.path}.rewrite/rows").replace(df)
            self._rewrites().record("pending", names=list(partition_names))
            self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite. Call this before reading the input for the next one."""
        if names := (self._rewrites().get("pending") or {}).get("names"):
            self.replace_partitions(
                Table(self.spark, f"{self.path}.rewrite/rows").read(), names
            )
            self._rewrites().record("pending", names=[])

    def append(self, df: DataFrame) -> None:
        """Append rows, creating partitions as needed."""
        self.check_layout()
        # Randomize the attempt ID, or Hadoop would also commit a killed job's leftover output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(df, "append").options(**attempt_options).save()

    def _rewrites(self) -> "Journal":
        return Journal(self.spark, f"{self.path}.rewrite")

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        if self.summary and self.partition_by:
            parallelism = self.spark.sparkContext.defaultParallelism
            df = df.repartition(parallelism, xxhash64(*self.partition_by))
        writer = df.write.format("parquet").option("path", self.path).mode(mode)
        return writer.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is rewritten from its own contents, with one numbered directory per version.

    A version is committed by a marker file written after all of its data. Readers therefore never
    see a partially written merge, and the previous version stays readable.
    """

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/version={version}"

    def is_published(self, version: int) -> bool:
        """Return whether the version's commit marker exists."""
        return storage.exists(self.spark, self._marker(version))

    def latest_version(self) -> int | None:
        """Return the latest published version number, or None if there is none."""
        versions = map(int, Table(self.spark, self.path, ("version",)).partitions())
        return next(filter(self.is_published, sorted(versions, reverse=True)), None)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest published version, or return an empty DataFrame if there is none."""
        version = self.latest_version()
        if version is None:
            return no_rows(self.spark, schema)
        return Table(self.spark, self.folder(version)).read(schema)

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and read it back."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        written_df = Table(self.spark, self.folder(version)).replace(df)
        storage.write_text(self.spark, self._marker(version), "")
        return written_df

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}/_PUBLISHED"


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A versioned table with one row per ``key``, where a merge rewrites only affected buckets.

    Each commit marker maps every bucket to the version that last wrote it. The number of buckets
    is fixed by the first merge.
    """

    key: str
    buckets: int = NUM_BUCKETS

    def is_published(self, version: int) -> bool:
        """Return whether the version and its commit marker were fully written."""
        return self._markers(version).get("_PUBLISHED") is not None

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest version of every bucket."""
        return self._read(schema, self._layout()[1])

    def merge(
        self,
        updates: DataFrame,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert into a new version, using ``merge_fn(existing, updates)`` for each key's row."""
        latest, (num_buckets, manifest) = self.latest_version(), self._layout()
        version = 0 if latest is None else latest + 1
        bucket = pmod(F.hash(self.key), lit(num_buckets))
        affected = (
            updates.select(bucket.cast("string")).distinct().collect()
            if manifest
            else []
        )
        existing = self._read(
            schema,
            {name: manifest.pop(name) for (name,) in affected if name in manifest},
        )
        table = Table(self.spark, self.folder(version), ("bucket",))
        table.replace(
            upsert(existing, updates, self.key, merge_fn).withColumn("bucket", bucket)
        )
        manifest |= dict.fromkeys(table.partitions(), version)
        self._markers(version).record("_PUBLISHED", buckets=num_buckets, homes=manifest)

    def _markers(self, version: int) -> "Journal":
        return Journal(self.spark, self.folder(version))

    def _layout(self) -> tuple[int, dict[str, int]]:
        if (version := self.latest_version()) is None:
            return self.buckets, {}
        marker = self._markers(version).get("_PUBLISHED")
        return marker["buckets"], marker["homes"]

    def _read(self, schema: StructType | str, manifest: dict[str, int]) -> DataFrame:
        paths = [
            f"{self.folder(version)}/bucket={name}"
            for name, version in manifest.items()
        ]
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Journal:
    """A log of job activity, stored as one JSON file per named record.

    Jobs may write records concurrently, and ``spark.read.json`` reads the directory as a table.
    """

    spark: SparkSession
    path: str

    def record(self, name: str, **fields: Any) -> None:
        """Write a record, overwriting any existing record with the same name."""
        text = json.dumps(fields, default=str, ensure_ascii=False)
        storage.write_text(self.spark, f"{self.path}/{name}.json", text + "\n")

    def get(self, name: str) -> dict[str, Any] | None:
        """Return the named record, or None if it is missing or only partially written."""
        text = storage.read_text(self.spark, f"{self.path}/{name}.json")
        return json.loads(text) if text and text.endswith("\n") else None

    def names(self) -> list[str]:
        """List all record names in sorted order."""
        return [
            name.removesuffix(".json")
            for name in storage.children(self.spark, self.path)
        ]
