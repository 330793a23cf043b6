"""Incremental CRM jobs. Rows may arrive out of order and be split across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, max_by, when

from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators import idsets
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.filters import in_dates, collect_distinct_dates
from tallyhouse.plans.crm.links import STATUS_COLUMN, select_contract_cities
from tallyhouse.plans.crm.positions import (
    is_active,
    get_position_packages,
    status_name,
    status_rank,
)
from tallyhouse.plans.crm.revenue import REVENUE_KEYS, monthly_revenue
from tallyhouse.sources.tables import NUM_BUCKETS
from tallyhouse.streaming.deliveries import (
    process_available_batches,
    merge_batch,
    is_batch_pending,
    read_table_stream,
)
from tallyhouse.workspace import Workspace

_REVENUE_SCHEMA = (
    "mes date, id_regional_crm bigint, id_cidade_crm bigint, tipo_documento string,"
    f" qtd_docs bigint, valor_total {TOTAL_TYPE}"
)
_COUNTED_CONTRACTS_SCHEMA = "dataposicao date, rank int, block bigint, members bigint"
_STATUS_COUNTS_SCHEMA = "data date, cidade bigint, situacao string, contracts bigint"
_CONTRACT_STATE_SCHEMA = (
    "idcontrato bigint, first_day date, last_day date, situacao string,"
    f" valor {TOTAL_TYPE}, last_active_day date"
)


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Incrementally aggregate monthly revenue by region, city and taxpayer type.

    Each invoice arrives once, so a micro-batch's totals are added without deduplication.
    """
    workspace = Workspace(spark, source, warehouse)
    table = workspace.versioned("incremental/receita")

    def process_batch(invoices: DataFrame, batch_id: int) -> None:
        def merge_revenue(existing: DataFrame) -> DataFrame:
            combined = union_by_name([existing, monthly_revenue(invoices, workspace)])
            return combined.groupBy(*REVENUE_KEYS).agg(
                F.sum("qtd_docs").alias("qtd_docs"),
                total("valor_total").alias("valor_total"),
            )

        merge_batch(table, _REVENUE_SCHEMA, batch_id, merge_revenue)

    stream = read_table_stream(spark, inbox, "docreceber", files_per_delivery)
    process_available_batches(
        stream.drop("id"), workspace, "monthly_revenue", process_batch
    )
    return table.read(_REVENUE_SCHEMA)


def find_uncounted_contracts(packages: DataFrame, counted: DataFrame) -> DataFrame:
    """Return bitmaps of the contract IDs in ``packages`` not yet counted, per day and status."""
    keys = ("dataposicao", "rank")
    incoming = idsets.build_bitmaps(
        get_position_packages(packages), "idcontrato", *keys
    )
    counted_bitmap = coalesce(bit_or("counted"), lit(0))
    return (
        union_by_name([incoming, counted.withColumnRenamed("members", "counted")])
        .groupBy(*keys, "block")
        .agg(
            idsets.bitmap_difference(bit_or("members"), counted_bitmap).alias("members")
        )
        .filter("members != 0")
    )


def stream_daily_status_counts(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Maintain exact distinct contract counts per day, city code and status from package rows.

    Contract IDs already counted are stored as bitmaps, so duplicate rows have no effect. Each
    micro-batch reads only the bitmaps for the dates it contains.
    """
    workspace = Workspace(spark, source, warehouse)
    counted = workspace.table("incremental/counted_contracts", "delivery")
    table = workspace.versioned("incremental/status_counts")
    city_bitmaps = idsets.build_bitmaps(
        select_contract_cities(workspace.read("contratos")), "idcontrato", "cidade"
    )

    def process_batch(packages: DataFrame, batch_id: int) -> None:
        def merge_counts(existing: DataFrame) -> DataFrame:
            date_filter = in_dates(
                "dataposicao", collect_distinct_dates(packages, "dataposicao")
            )
            prior_ids = counted.read(
                f"{_COUNTED_CONTRACTS_SCHEMA}, delivery bigint"
            ).filter(date_filter & (col("delivery") < batch_id))
            new_ids = counted.partition(batch_id).replace(
                find_uncounted_contracts(packages, prior_ids)
            )
            new_counts = idsets.overlaps(new_ids, city_bitmaps).select(
                col("dataposicao").alias("data"),
                "cidade",
                status_name("rank").alias("situacao"),
                col("shared").alias("contracts"),
            )
            grouped = union_by_name([existing, new_counts]).groupBy(
                "data", "cidade", "situacao"
            )
            return grouped.agg(F.sum("contracts").alias("contracts"))

        merge_batch(table, _STATUS_COUNTS_SCHEMA, batch_id, merge_counts)

    stream = read_table_stream(spark, inbox, "pacotesdiarios", files_per_delivery)
    process_available_batches(
        stream.select("dataposicao", "idcontrato", STATUS_COLUMN),
        workspace,
        "status_counts",
        process_batch,
    )
    return table.read(_STATUS_COUNTS_SCHEMA)


def merge_contract_state(state: DataFrame, packages: DataFrame) -> DataFrame:
    """Merge packages into the state, producing one row per contract.

    Each state row holds a contract's latest snapshot. Packages with the same date are aggregated
    into it, and only packages with a later date replace it.
    """
    snapshot_date = col("dataposicao")
    incoming = get_position_packages(packages).select(
        "idcontrato",
        snapshot_date.alias("first_day"),
        snapshot_date.alias("last_day"),
        "rank",
        col("valorpacotedesconto").alias("valor"),
        when(is_active(col("rank")), snapshot_date).alias("last_active_day"),
    )
    date_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_active_day").alias("last_active_day"),
    ]
    return (
        union_by_name([state.withColumn("rank", status_rank("situacao")), incoming])
        .groupBy("idcontrato", "last_day")
        .agg(*date_aggs, F.min("rank").alias("rank"), total("valor").alias("valor"))
        .groupBy("idcontrato")
        .agg(
            *date_aggs,
            F.max("last_day").alias("last_day"),
            status_name(max_by("rank", "last_day")).alias("situacao"),
            max_by("valor", "last_day").alias("valor"),
        )
        .select(state.columns)
    )


def stream_contract_state(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each contract's latest status and value from snapshots that span micro-batches.

    Each micro-batch rewrites only the affected buckets. The first run fixes the number of buckets.
    """
    workspace = Workspace(spark, source, warehouse)
    table = workspace.bucketed("incremental/contratos", "idcontrato", buckets)

    def process_batch(packages: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            table.merge(
                packages.dropna(subset="idcontrato"),
                _CONTRACT_STATE_SCHEMA,
                merge_contract_state,
            )

    stream = read_table_stream(spark, inbox, "pacotesdiarios", files_per_delivery)
    process_available_batches(stream, workspace, "contract_state", process_batch)
    return table.read(_CONTRACT_STATE_SCHEMA)
