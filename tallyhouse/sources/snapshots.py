"""Snapshot storage partitioned by date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import LayoutError
from tallyhouse.operators.columns import no_rows, resolve_columns
from tallyhouse.periods import as_day
from tallyhouse.sources import storage
from tallyhouse.sources.tables import Table

DAY_COLUMN = "data_ref"


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots in ``data_ref=yyyy-MM-dd`` partitions, ordered by that date, not by write time."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path, (DAY_COLUMN,))

    def write(self, df: DataFrame, day_column: str) -> None:
        """Write one partition per date in ``df``, overwriting any existing snapshot for it."""
        snapshot_df = df.filter(isnotnull(day_column)).withColumnRenamed(
            day_column, DAY_COLUMN
        )
        self._table.replace_partitions(snapshot_df)

    def days(self) -> list[date]:
        """Return the sorted snapshot dates, using only the partition directory names."""
        storage.require_path(self.spark, self.path, "the snapshot store")
        try:
            return sorted(map(as_day, self._table.partitions()))
        except ValueError as error:
            raise LayoutError(
                f"a snapshot in {self.path} is misnamed: {error}"
            ) from error

    def read(self, schema: StructType, day: date | None = None) -> DataFrame:
        """Read one snapshot, by default the latest. Return an empty DataFrame if it is missing."""
        days = self.days()
        snapshot_day = day or max(days, default=None)
        if snapshot_day in days:
            partition_path = self._table.partition(snapshot_day).path
            source_columns = (
                storage.read_parquet_columns(self.spark, partition_path) or []
            )
            resolve_columns(source_columns, schema.names, f"snapshot {partition_path}")
            reader = self.spark.read.options(
                ignoreCorruptFiles=False, ignoreMissingFiles=False
            )
            df = reader.schema(schema).parquet(partition_path)
        else:
            df = no_rows(self.spark, schema)
        return df.withColumn(DAY_COLUMN, lit(snapshot_day).cast("date"))
