"""Top-level pipelines that incrementally refresh the three fact tables."""

import hashlib
import logging
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tallyhouse.functions.dates import key_month
from tallyhouse.functions.money import AMOUNT_TYPE, TOTAL_TYPE, zero_if_null
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.columns import union_by_name
from tallyhouse.periods import DateLike, as_day
from tallyhouse.plans.crm.facts import CUSTOMERS, REVENUE
from tallyhouse.plans.dimensions.bridge import bridge_version_merge
from tallyhouse.plans.dimensions.calendar import extend_calendar
from tallyhouse.plans.dimensions.members import (
    geography_dimension_upsert,
    label_dimension_upsert,
)
from tallyhouse.plans.ledger import fact as ledger
from tallyhouse.plans.loaders import Loader, build_loaders
from tallyhouse.session import run_concurrently
from tallyhouse.sources import storage
from tallyhouse.sources.tables import Journal, Table
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

LAST_STAGE = "delivery_view"


class RunLog:
    """Stage checkpoints for a refresh. Resumes the last run if unfinished, or starts a new one."""

    def __init__(self, journal: Journal):
        self._journal = journal
        self.run = max(
            (int(name.partition("-")[0]) for name in journal.names()), default=1
        )
        if self._succeeded(LAST_STAGE):
            self.run += 1

    def stage(self, name: str, task: Callable[[], int]) -> None:
        """Run a stage and record its outcome and row count, unless it succeeded in this run."""
        if self._succeeded(name):
            log.info("run %d: stage %s is already done", self.run, name)
            return
        try:
            row_count = task()
        except Exception as error:
            self._record(name, outcome="failed", error=type(error).__name__)
            raise
        self._record(name, outcome="succeeded", rows=row_count)
        log.info("run %d: stage %s gave %d rows", self.run, name, row_count)

    def _succeeded(self, stage: str) -> bool:
        record = self._journal.get(f"{self.run:06d}-{stage}")
        return record is not None and record["outcome"] == "succeeded"

    def _record(self, stage: str, **fields: object) -> None:
        name = f"{self.run:06d}-{stage}"
        self._journal.record(
            name, run=self.run, stage=stage, at=datetime.now(UTC), **fields
        )


def _refresh_fact(
    loader: Loader, run: RunLog, reprocess: bool, keep_purged: bool
) -> None:
    pending_filter = "true" if reprocess else "is_changed"
    if keep_purged or loader.keeps_absent_units:
        pending_filter += " AND source_rows > 0"
    batch = None

    def stage_batch() -> int:
        nonlocal batch
        batch = loader.units.plan(pending_filter)
        return loader.stage(batch) if batch.size else 0

    def merge_batch() -> int:
        if batch is None and not loader.is_staged():
            stage_batch()
        planned_batch = batch or loader.units.planned()
        return loader.merge(planned_batch) if planned_batch.size else 0

    run.stage(f"stage_{loader.name}", stage_batch)
    run.stage(f"merge_{loader.name}", merge_batch)


def _summarize_fact_by_month(
    name: str, table: Table, measure: str, data_type: str, stock: bool = False
) -> DataFrame:
    """Return a fact table's row count and measure total per month.

    With ``stock``, the measure is semi-additive: use the month's last snapshot instead of the sum.
    """
    daily_totals = (
        table.read(f"id_tempo bigint, {measure} {data_type}")
        .groupBy("id_tempo")
        .agg(count("*").alias("fact_rows"), F.sum(measure).alias("total"))
    )
    return daily_totals.groupBy(
        lit(name).alias("fact"), key_month("id_tempo").alias("mes")
    ).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.max("id_tempo").alias("last_id_tempo"),
        zero_if_null(max_by("total", "id_tempo") if stock else F.sum("total")).alias(
            "total"
        ),
    )


def build_monthly_overview(workspace: Workspace) -> DataFrame:
    """Return the row count and primary measure total per fact table and month."""
    customers = CUSTOMERS.table(workspace)
    revenue = REVENUE.table(workspace)
    return union_by_name(
        [
            _summarize_fact_by_month(
                "fato_dre", ledger.fact_table(workspace), "valor", AMOUNT_TYPE
            ),
            _summarize_fact_by_month(
                CUSTOMERS.name, customers, "total_clientes_ativos", "bigint", stock=True
            ),
            _summarize_fact_by_month(REVENUE.name, revenue, "valor_total", TOTAL_TYPE),
        ]
    )


def _refresh_overview(workspace: Workspace, view: Table) -> int:
    """Rebuild the view if it is missing or the fact tables' file listing has changed."""
    facts = [
        ledger.fact_table(workspace),
        CUSTOMERS.table(workspace),
        REVENUE.table(workspace),
    ]
    paths = [fact.path for fact in facts if fact.has_files()]
    files = (
        sorted(storage.list_data_files(workspace.spark, *paths).inputFiles())
        if paths
        else []
    )
    fingerprint = hashlib.sha256("\n".join(files).encode()).hexdigest()
    journal = workspace.journal("resumo_mensal")
    if (journal.get("built") or {}).get("files") != fingerprint or not view.has_files():
        journal.record("built", files=None)
        overview, observation = observe_metrics(build_monthly_overview(workspace))
        view.replace(overview)
        journal.record("built", files=fingerprint, **observation.get)
    return journal.get("built")["rows"]


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    reprocess: bool = False,
    keep_purged: bool = False,
) -> DataFrame:
    """Incrementally refresh the three fact tables and return the updated monthly view.

    Only workbooks, days and months whose rows or master data have changed are staged, validated
    and merged; ``reprocess`` forces a full refresh. Rows for a day or month removed from the source
    are deleted unless ``keep_purged`` is set; rows for a removed workbook are always retained. The
    loaders run concurrently. Every stage is checkpointed in ``control/refresh``, so an interrupted
    run resumes with its unfinished stages.
    """
    workspace = Workspace(spark, source, warehouse)
    run = RunLog(workspace.journal("refresh"))
    view = workspace.table("delivery/resumo_mensal")
    refresh_fact = partial(
        _refresh_fact, run=run, reprocess=reprocess, keep_purged=keep_purged
    )
    run_concurrently(
        spark, *[partial(refresh_fact, loader) for loader in build_loaders(workspace)]
    )
    run.stage(LAST_STAGE, partial(_refresh_overview, workspace, view))
    return view.read()


def warehouse_daily_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    day: DateLike | None = None,
) -> DataFrame:
    """Incrementally load the three fact tables through ``day``, which defaults to today.

    Reloads only the workbooks, days and months with new source rows, and returns one row for each.
    Any that are rejected are left with no fact rows. Corrections that add no rows and master data
    changes are handled by ``warehouse_refresh``.
    """
    day, workspace = as_day(day or date.today()), Workspace(spark, source, warehouse)

    def load_fact(loader: Loader) -> DataFrame:
        outcomes = loader.load("source_rows > seen_rows").outcomes()
        outcome_columns = (
            "unit",
            "new_rows",
            "loaded",
            "rows_before",
            "fact_rows",
            "total",
        )
        run_columns = lit(day).alias("run_day"), lit(loader.name).alias("fact")
        return outcomes.select(*run_columns, *outcome_columns)

    return union_by_name(
        run_concurrently(
            spark,
            *[partial(load_fact, loader) for loader in build_loaders(workspace, day)],
        )
    )


def refused_load_replay(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    last_day: DateLike = date(2035, 12, 31),
) -> DataFrame:
    """Extend the calendar to ``last_day``, upsert the dimensions, and retry all rejected loads.

    Returns every non-empty workbook, day and month as ``kept``, ``recovered`` or ``refused``.
    Values that still cause rejections are written to ``reports/blocking_values``. A trial run
    first populates its warehouse from the source.
    """
    last_day = as_day(last_day)
    workspace = Workspace(spark, source, warehouse)
    if workspace.is_trial:
        run_concurrently(
            spark,
            *[
                partial(loader.load, "is_changed")
                for loader in build_loaders(workspace)
            ],
        )
    extend_calendar(workspace, last_day)
    for upsert in (
        label_dimension_upsert,
        geography_dimension_upsert,
        bridge_version_merge,
    ):
        upsert(spark, source, workspace.warehouse)
    updated_workspace = Workspace(spark, source, workspace.warehouse)

    def retry_rejected(loader: Loader) -> DataFrame:
        already_loaded = loader.units.latest().filter("loaded AND row_count > 0")
        batch = loader.load("NOT was_loaded")
        report = updated_workspace.table("reports/blocking_values", "fact").partition(
            loader.name
        )
        report.replace(loader.blocking_values(batch))
        retried = batch.outcomes().selectExpr(
            "*", "if(loaded, 'recovered', 'refused') AS outcome"
        )
        already_loaded = already_loaded.withColumns(
            {"outcome": lit("kept"), "faults_before": col("faults")}
        )
        return union_by_name([already_loaded, retried]).selectExpr(
            f"'{loader.name}' AS fact",
            "unit",
            "outcome",
            "faults_before",
            "faults AS faults_after",
            "fact_rows",
            "total",
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[
                partial(retry_rejected, loader)
                for loader in build_loaders(updated_workspace)
            ],
        )
    )
