"""Store the CRM's daily package snapshots as raw snapshots or as an SCD Type 2 history."""

from datetime import date, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, lead, lit, struct, when

from tallyhouse.functions.money import total
from tallyhouse.operators import idsets
from tallyhouse.operators.checks import sum_counts
from tallyhouse.operators.columns import create_literal_df, union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.periods import DateLike, as_day
from tallyhouse.plans.crm.links import STATUS_COLUMN
from tallyhouse.plans.crm.positions import (
    SnapshotCalendar,
    status_name,
    build_status_bitmaps,
)
from tallyhouse.sources.snapshots import DAY_COLUMN, SnapshotStore
from tallyhouse.workspace import Workspace


def aggregate_by_status(snapshot: DataFrame) -> DataFrame:
    """Compute a snapshot's package count, distinct contract count and total value per status."""
    return (
        snapshot.groupBy(STATUS_COLUMN, DAY_COLUMN, idsets.bitmap_block("idcontrato"))
        .agg(
            count("*").alias("packages"),
            idsets.count_distinct_in_block("idcontrato").alias("contracts"),
            F.sum("valorpacotedesconto").alias("valor"),
        )
        .groupBy(STATUS_COLUMN, DAY_COLUMN)
        .agg(
            sum_counts("packages").alias("packages"),
            sum_counts("contracts").alias("contracts"),
            total("valor").alias("valor"),
        )
    )


def latest_snapshot_read(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    day: DateLike = date(2025, 6, 30),
) -> DataFrame:
    """Write the daily snapshots, then aggregate the latest one and the one for ``day`` by status.

    The ``request`` column is ``latest`` or ``asked``. Each aggregation reads only its own snapshot.
    """
    day, workspace = as_day(day), Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    store = SnapshotStore(spark, f"{workspace.warehouse}/raw/pacotesdiarios")
    store.write(packages, "dataposicao")
    schema = packages.drop("dataposicao").schema
    return union_by_name(
        aggregate_by_status(store.read(schema, snapshot_date)).select(
            lit(request).alias("request"), "*"
        )
        for request, snapshot_date in {"latest": None, "asked": day}.items()
    )


def build_status_history(packages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a contract has the same status.

    Runs are detected by comparing each snapshot's bitmaps with those of the adjacent snapshots.
    Only contracts that start or end a run are exploded back into rows.
    """
    days = SnapshotCalendar.of(packages).days
    valid_until = [day - timedelta(days=1) for day in days[1:]]
    calendar = create_literal_df(
        packages.sparkSession,
        zip_longest(days, range(len(days)), valid_until),
        "dataposicao date, snapshot bigint, vigente_ate date",
    )
    bitmaps = build_status_bitmaps(packages).join(
        broadcast_if_small(calendar), "dataposicao"
    )

    block_window = Window.partitionBy("block", "rank").orderBy("snapshot")
    boundaries = {}
    for boundary, offset in {"starts": 1, "ends": -1}.items():
        is_adjacent = (
            lag("snapshot", offset).over(block_window) == col("snapshot") - offset
        )
        adjacent_bitmap = when(
            is_adjacent, lag("members", offset).over(block_window)
        ).otherwise(0)
        boundaries[boundary] = idsets.bitmap_difference(col("members"), adjacent_bitmap)
    change_mask = col("starts").bitwiseOR(col("ends"))
    changes = idsets.explode_bitmaps(
        bitmaps.withColumns(boundaries).filter(change_mask != 0),
        change_mask,
        "idcontrato",
    )

    contract_window = Window.partitionBy("block", "rank", "idcontrato").orderBy(
        "snapshot"
    )
    current_snapshot = struct("snapshot", "vigente_ate")
    is_run_end = idsets.contains(col("ends"), "idcontrato")
    run_end = when(is_run_end, current_snapshot).otherwise(
        lead(current_snapshot).over(contract_window)
    )
    runs = changes.withColumn("last", run_end)
    return runs.filter(idsets.contains(col("starts"), "idcontrato")).select(
        "idcontrato",
        col("dataposicao").alias("vigente_de"),
        status_name("rank").alias("situacao"),
        "last.vigente_ate",
        (col("last.snapshot") - col("snapshot") + 1).alias("snapshots"),
        isnull("last.vigente_ate").alias("flag_atual"),
    )


def contract_status_history(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 status history per contract from the daily package snapshots.

    A version is valid through the day before the first snapshot that no longer contains it.
    """
    workspace = Workspace(spark, source, warehouse)
    history = build_status_history(workspace.read("pacotesdiarios"))
    return workspace.table("core/historico_contratos").replace(history)
