"""Resolve the source and warehouse tables that a job reads and writes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.filters import null_safe_isin
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import DIMENSIONS, read_with_schema, read_dimension
from tallyhouse.sources.tables import BucketedTable, Journal, Table, VersionedTable

log = logging.getLogger(__name__)


class Workspace:
    """A directory of source tables (``<name>.parquet``) and the warehouse built from it.

    If no warehouse directory is given, the job is a trial run and writes to a new scratch
    directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, source: str, warehouse: str | None = None):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.warehouse = str(
            warehouse or storage.new_scratch_path(spark, "warehouse")
        ).rstrip("/")
        self.is_trial = not warehouse
        self._opened: dict[str, DataFrame] = {}
        if self.is_trial:
            log.info("trial run; anything written goes to %s", self.warehouse)

    def read(self, name: str) -> DataFrame:
        """Read a source table with its declared schema, reusing the DataFrame for the whole job.

        If the warehouse maintains a dimension, its latest version is read instead of the source.
        """
        if name not in self._opened:
            self._opened[name] = (
                self._members() if name == "dim_membros" else self._open(name)
            )
        return self._opened[name]

    def given(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.source}/{name}.parquet"

    def stored_calendar(self) -> DataFrame | None:
        """Read the warehouse's ``dim_tempo`` date dimension, or return None if it is missing."""
        table = self.table("dim_tempo")
        return table.read("id_tempo bigint, data date") if table.has_files() else None

    def table(self, name: str, *partition_by: str, summary: bool = False) -> Table:
        """Return a handle to a warehouse table."""
        return Table(self.spark, f"{self.warehouse}/{name}", partition_by, summary)

    def versioned(self, name: str) -> VersionedTable:
        """Return a versioned warehouse table for use as a merge target."""
        return VersionedTable(self.spark, f"{self.warehouse}/{name}")

    def bucketed(self, name: str, key: str, num_buckets: int) -> BucketedTable:
        """Return a warehouse table bucketed by merge key, for large merge targets."""
        return BucketedTable(self.spark, f"{self.warehouse}/{name}", key, num_buckets)

    def dimension(self, name: str) -> VersionedTable:
        """Return the warehouse's versioned table for a source dimension."""
        return self.versioned(f"dimensions/{name}")

    def journal(self, name: str) -> Journal:
        """Return a warehouse control table."""
        return Journal(self.spark, f"{self.warehouse}/control/{name}")

    def _open(self, name: str) -> DataFrame:
        return read_with_schema(
            self.spark, self._maintained(name) or self.given(name), name
        )

    def _members(self) -> DataFrame:
        """Union dimensions, preferring the warehouse, then their source, then ``dim_membros``."""
        dimension_dfs = {}
        for dimension in DIMENSIONS:
            path = self._maintained(f"dim_{dimension}") or self.given(
                f"dim_{dimension}"
            )
            if storage.exists(self.spark, path):
                dimension_dfs[dimension] = read_dimension(self.spark, path, dimension)
        if not dimension_dfs:
            return self._open("dim_membros")
        if len(dimension_dfs) < len(DIMENSIONS):
            dimension_dfs["others"] = self._open("dim_membros").filter(
                ~null_safe_isin("dimensao", dimension_dfs)
            )
        return union_by_name(dimension_dfs.values())

    def _maintained(self, name: str) -> str | None:
        version = None if self.is_trial else self.dimension(name).latest_version()
        return None if version is None else self.dimension(name).folder(version)
