"""Incremental updates of stored ledger tables for late-arriving and corrected entries.

If ``through`` is set, a job reads only the entries received by the end of that day.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from tallyhouse.functions.text import tidy
from tallyhouse.operators.checks import observe_metrics, sum_counts
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.filters import in_dates, is_before
from tallyhouse.periods import (
    Calendar,
    DateLike,
    add_months,
    as_day,
    as_month,
    months_between,
)
from tallyhouse.plans.ledger.entries import (
    filter_booked,
    is_booked,
    enrich_entries,
    parse_entries,
    build_workbook_feed,
)
from tallyhouse.plans.units import Batch, UnitLog
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import NUM_BUCKETS, BucketedTable, Table
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

# The first three columns are the sort key that determines a document's latest entry.
_DOCUMENT_VALUE_COLUMNS = ("recebido_em", "arquivo", "linha", "conta", "data", "valor")
_DOCUMENTS_SCHEMA = (
    "documento string, recebido_em timestamp_ntz, arquivo string, linha bigint, conta string,"
    f" data date, valor {AMOUNT_TYPE}, last_merge int, first_received timestamp_ntz, first_merge int"
)
_VIEW_KEYS = ("mes", "natureza", "item")
_VIEW_SCHEMA = (
    f"mes date, natureza string, item string, entries bigint, valor {TOTAL_TYPE}"
)


def _get_latest_entries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest entry per document. A replayed entry keeps its original merge number."""
    latest = F.max(
        struct(*_DOCUMENT_VALUE_COLUMNS, (-col("last_merge")).alias("last_merge"))
    )
    earliest = [F.min(name).alias(name) for name in ("first_received", "first_merge")]
    return (
        union_by_name([stored, entries])
        .groupBy("documento")
        .agg(latest.alias("latest"), *earliest)
        .select("documento", "latest.*", "first_received", "first_merge")
        .withColumn("last_merge", -col("last_merge"))
    )


def upsert_documents(
    entries: DataFrame, table: BucketedTable, merge_number: int
) -> None:
    """Upsert parsed entries, tagged with ``merge_number``, into a table with one row per document.

    The merge takes a maximum and a minimum per document, so the retained entry is the same
    regardless of batch order or replayed batches.
    """
    is_mergeable = is_booked(Calendar.of(table.spark)) & (col("documento") != "")
    tagged = entries.withColumns(
        {"documento": tidy("documento"), "last_merge": lit(merge_number)}
    )
    candidates, observation = observe_metrics(
        tagged.select("documento", *_DOCUMENT_VALUE_COLUMNS, "last_merge"),
        unmerged=count_if(~is_mergeable),
    )
    first_seen_columns = {
        "first_received": col("recebido_em"),
        "first_merge": col("last_merge"),
    }
    table.merge(
        materialize(candidates.filter(is_mergeable)).withColumns(first_seen_columns),
        _DOCUMENTS_SCHEMA,
        _get_latest_entries,
    )
    log.info(
        "%(unmerged)d of %(rows)d entries could not be merged: no document, day or amount",
        observation.get,
    )


def ledger_entry_upsert(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    through: DateLike | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert unprocessed workbooks into a table with the latest entry for each document.

    Only the buckets containing their documents are rewritten. ``outcome`` indicates whether this
    run left a document unchanged (``kept``), modified it (``updated``) or added it (``inserted``).
    """
    workspace = Workspace(spark, source, warehouse)
    table = workspace.bucketed("core/documentos", "documento", buckets)
    unit_log = UnitLog(
        workspace, "documentos", build_workbook_feed(), through and as_day(through)
    )
    batch = unit_log.plan("is_changed AND source_rows > 0")
    if batch.size:
        entries = parse_entries(
            enrich_entries(batch.rows_by("arquivo"), workspace, "conta")
        )
        upsert_documents(entries, table, batch.attempt)
        batch.record()
    outcome = (
        when(col("first_merge") == batch.attempt, "inserted")
        .when(col("last_merge") == batch.attempt, "updated")
        .otherwise("kept")
    )
    merged = table.read(_DOCUMENTS_SCHEMA).withColumn("outcome", outcome)
    return merged.drop("recebido_em", "first_merge", "last_merge")


def _prepare_entries_for_storage(entries: DataFrame) -> DataFrame:
    """Return booked entries. They arrive month by month, so partitioning by month needs no shuffle."""
    return filter_booked(entries).drop("data_lancamento", "total_re")


def overwrite_months(entries: DataFrame, table: Table, months: Sequence[date]) -> None:
    """Overwrite the given month partitions of an entry table; a month without entries is cleared."""
    selected = _prepare_entries_for_storage(entries).filter(in_dates("mes", months))
    table.replace_partitions(selected, covering=map(str, months))


def ledger_period_reload(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    first_month: DateLike | None = None,
    last_month: DateLike | None = None,
    through: DateLike | None = None,
) -> DataFrame:
    """Reload a range of months in the stored ledger and compare monthly counts before and after.

    The range defaults to the whole calendar. Months outside it are not modified, so their
    late-arriving entries are not loaded. Reloading is idempotent.
    """
    workspace = Workspace(spark, source, warehouse)
    calendar = Calendar.of(spark)
    entries = workspace.read("lancamentos")
    table = workspace.table("core/lancamentos", "mes")
    start = as_month(first_month or calendar.first)
    end = as_month(last_month or calendar.last)
    months = [
        add_months(start, offset) for offset in range(months_between(start, end) + 1)
    ]
    if through:
        entries = entries.filter(
            is_before("recebido_em", as_day(through) + timedelta(days=1))
        )

    schema = _prepare_entries_for_storage(entries).schema
    previous_counts = (
        table.read(schema).groupBy("mes").agg(count("*").alias("entries_before"))
    )
    previous_counts = materialize(previous_counts)
    overwrite_months(entries, table, months)
    return (
        table.read(schema)
        .groupBy("mes")
        .agg(count("*").alias("entries"), total("valor").alias("valor"))
        .join(previous_counts, "mes", "left")
        .fillna(0, ["entries_before"])
        .withColumn("reloaded", col("mes").between(start, end))
    )


def refresh_view(batch: Batch, view: Table, workbook_totals: Table) -> list[str]:
    """Recompute the view partitions affected by a batch of workbooks and return their months.

    ``workbook_totals`` holds partial aggregates per workbook, month and line. Monthly totals are
    computed from it, so no other workbook is re-read. It is written after the view, and the batch
    is logged last, so an interrupted refresh is simply rerun.
    """
    entries = filter_booked(
        enrich_entries(
            batch.rows_by("arquivo"), batch.log.workspace, "natureza", "item"
        )
    )
    measures = count("*").alias("entries"), total("valor").alias("valor")
    incoming = materialize(entries.groupBy("arquivo", *_VIEW_KEYS).agg(*measures))
    merged, months = workbook_totals.superseding(incoming, batch.keys("arquivo"))
    view_measures = sum_counts("entries").alias("entries"), total("valor").alias(
        "valor"
    )
    view.replace_partitions(merged.groupBy(*_VIEW_KEYS).agg(*view_measures), months)
    workbook_totals.rewrite(merged, months)
    batch.record()
    log.info("refreshed %d months of %s", len(months), view.path)
    return months


def delivery_view_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    through: DateLike | None = None,
) -> DataFrame:
    """Refresh the stored monthly income statement, rewriting only the months that have changed.

    Workbooks are tracked individually, so they may arrive in any order. Returns the view, with each
    row's ``valor_before`` and whether its month was ``refreshed``.
    """
    workspace = Workspace(spark, source, warehouse)
    view = workspace.table("delivery/dre_mensal", "mes", summary=True)
    workbook_totals = workspace.table("core/dre_mensal_por_planilha", "mes")
    feed = build_workbook_feed("plano_contas")
    batch = UnitLog(workspace, "dre_mensal", feed, through and as_day(through)).plan(
        "is_changed"
    )

    previous_totals = materialize(
        view.read(_VIEW_SCHEMA).selectExpr(*_VIEW_KEYS, "valor AS valor_before")
    )
    months = refresh_view(batch, view, workbook_totals) if batch.size else []
    return (
        union_by_name([view.read(_VIEW_SCHEMA), previous_totals])
        .groupBy(*_VIEW_KEYS)
        .agg(
            sum_counts("entries").alias("entries"),
            F.max("valor").alias("valor"),
            F.max("valor_before").alias("valor_before"),
        )
        .filter("entries > 0")
        .withColumn("refreshed", in_dates("mes", map(as_day, months)))
    )
