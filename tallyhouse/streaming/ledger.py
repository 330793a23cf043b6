"""Incremental ledger jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, to_date, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, total
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import with_running_totals
from tallyhouse.plans.ledger.entries import filter_booked, enrich_entries, parse_entries
from tallyhouse.plans.ledger.fact import FACT_COLUMNS, FACT_TYPES, keyed_entries
from tallyhouse.plans.ledger.inbox import stage_workbooks
from tallyhouse.plans.reports.budget import read_budget_lines
from tallyhouse.session import setting
from tallyhouse.sources import workbooks
from tallyhouse.sources.schemas import to_ddl
from tallyhouse.sources.storage import materialize
from tallyhouse.streaming.deliveries import (
    process_available_batches,
    merge_batch,
    read_table_stream,
    build_stream_reader,
)
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

_FACT_SOURCE_COLUMNS = ("conta", "cidade_apos_rateio", "data_lancamento", "total_re")
_STAGED_FACT_SCHEMA = (
    f"arquivo string, linha bigint, {to_ddl(FACT_TYPES)}, resolved boolean"
)
_FILE_TOTALS_SCHEMA = f"arquivo string, mes date, entries bigint, without_amount bigint, valor {TOTAL_TYPE}"
_SPENDING_SCHEMA = f"mes date, id_item bigint, spent {TOTAL_TYPE}, exceeded_at timestamp_ntz, is_news boolean"


def stream_ledger_load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stage new ledger files with their dimension keys, and return the full staging table.

    A workbook may span micro-batches, so none is rejected here; ``resolved`` flags whether each
    row is valid to load. Per-batch counts are recorded in ``control/ledger_deliveries``.
    """
    workspace = Workspace(spark, source, warehouse)
    staging = workspace.table("staging/fato_dre_incremental", "delivery")

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        keyed = keyed_entries(entries, workspace).filter("NOT dropped")
        facts, observation = observe_metrics(
            keyed.select(*FACT_COLUMNS, col("sound").alias("resolved")),
            unresolved=count_if(~col("resolved")),
        )
        staging.partition(batch_id).replace(facts)
        metrics = {"delivery": batch_id, **observation.get}
        workspace.journal("ledger_deliveries").record(f"{batch_id:08d}", **metrics)
        log.info(
            "delivery %(delivery)d: %(rows)d rows, %(unresolved)d unresolved", metrics
        )

    stream = read_table_stream(spark, inbox, "lancamentos", files_per_delivery)
    process_available_batches(
        stream.select("arquivo", "linha", *_FACT_SOURCE_COLUMNS),
        workspace,
        "ledger_load",
        process_batch,
    )
    return staging.read(_STAGED_FACT_SCHEMA)


def compute_file_totals(entries: DataFrame) -> DataFrame:
    """Compute control totals per workbook and month, to reconcile with the branch's figures."""
    return (
        parse_entries(entries)
        .groupBy("arquivo", month_start("data").alias("mes"))
        .agg(
            count("*").alias("entries"),
            count_if(isnull("valor")).alias("without_amount"),
            total("valor").alias("valor"),
        )
    )


def stream_workbook_inbox(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stage each new inbox workbook exactly once, and return control totals for all staged files.

    Files are left in place and must be fully written when they appear. Each file's outcome is
    recorded in ``reports/inbox_intake``; an invalid file never fails the stream.
    """
    workspace = Workspace(spark, source, warehouse)
    inbox = str(inbox)
    staging = workspace.table("staging/inbox", "delivery")
    outcomes = workspace.table("reports/inbox_intake", "delivery")
    totals = workspace.table("reports/inbox_totals", "delivery")
    manifest = workspace.table("control/inbox_manifest")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        staged = stage_workbooks(
            files, staging.partition(batch_id), outcomes.partition(batch_id)
        )
        totals.partition(batch_id).replace(compute_file_totals(staged))

    # Spark's file source skips some file names and fails on others, so stream from a manifest
    # of the inbox instead. Each run appends newly discovered files to the manifest.
    known_files = manifest.read(workbooks.FILE_LISTING_SCHEMA)
    new_files, observation = observe_metrics(
        workbooks.list_files(spark, inbox).join(known_files, "arquivo", "left_anti")
    )
    new_files = materialize(new_files)
    if observation.get["rows"]:
        with setting(
            spark, "spark.sql.files.maxRecordsPerFile", files_per_delivery or 0
        ):
            manifest.append(new_files)
    if manifest.has_files():
        reader = build_stream_reader(
            spark, manifest.path, files_per_delivery and 1
        ).format("parquet")
        process_available_batches(
            reader.schema(workbooks.FILE_LISTING_SCHEMA).load(),
            workspace,
            "workbook_inbox",
            process_batch,
        )
    return totals.read(_FILE_TOTALS_SCHEMA)


def get_cost_budgets(workspace: Workspace) -> DataFrame:
    """Return the monthly spending limit for line items budgeted as a net cost across regions."""
    return (
        read_budget_lines(workspace)
        .filter("id_item IS NOT NULL")
        .groupBy("mes", "id_item")
        .agg((-total("valor_orcado")).alias("allowance"))
        .filter("allowance > 0")
    )


def add_spending(
    existing: DataFrame, entries: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Add booked entries to cumulative spending; ``is_news`` flags newly exceeded budgets.

    Existing totals have a null ``recebido_em``, so they sort first in the running total.
    """
    keys = ["mes", "id_item"]
    incoming = entries.groupBy(*keys, "recebido_em").agg(
        (-total("valor")).alias("spent")
    )
    timeline = union_by_name([existing, incoming]).withColumn(
        "slice", to_date("recebido_em")
    )
    running_totals = with_running_totals(
        timeline, keys, ["recebido_em"], spent=col("spent")
    )
    exceeded_at = F.min(
        when(col("running_spent") > col("allowance"), col("recebido_em"))
    )
    return (
        running_totals.join(broadcast_if_small(budgets), keys, "left")
        .groupBy(*keys)
        .agg(
            total("spent").alias("spent"),
            coalesce(F.min("exceeded_at"), exceeded_at).alias("exceeded_at"),
            (F.min("exceeded_at").isNull() & exceeded_at.isNotNull()).alias("is_news"),
        )
    )


def stream_budget_consumption(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    inbox: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Track spending against each monthly cost budget, and alert once when it is first exceeded.

    Micro-batches must arrive in ``recebido_em`` order. Reversals reduce ``spent`` but do not
    clear ``exceeded_at``. Alerts are written to ``alerts/budget_exceeded``.
    """
    workspace = Workspace(spark, source, warehouse)
    budgets = materialize(get_cost_budgets(workspace))
    table = workspace.versioned("incremental/budget_spending")
    alerts = workspace.table("alerts/budget_exceeded", "delivery")

    def join_budgets(spending: DataFrame, how: str) -> DataFrame:
        return budgets.join(spending, ["mes", "id_item"], how).select(
            *budgets.columns, zero_if_null("spent").alias("spent"), "exceeded_at"
        )

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        costs = filter_booked(enrich_entries(entries, workspace, "id_item"))
        spending = merge_batch(
            table,
            _SPENDING_SCHEMA,
            batch_id,
            lambda existing: add_spending(existing, costs, budgets),
        )
        alerts.partition(batch_id).replace(
            join_budgets(spending.filter("is_news"), "inner")
        )

    stream = read_table_stream(spark, inbox, "lancamentos", files_per_delivery)
    entry_stream = stream.select("recebido_em", "conta", "data_lancamento", "total_re")
    process_available_batches(
        entry_stream, workspace, "budget_consumption", process_batch
    )
    return join_budgets(table.read(_SPENDING_SCHEMA), "left")
