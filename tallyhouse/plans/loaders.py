"""A common loader interface for the three fact tables: stage a batch of units, then merge it."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.plans.crm.facts import CUSTOMERS, REVENUE, PeriodFact, replace_periods
from tallyhouse.plans.ledger import fact as ledger
from tallyhouse.plans.ledger.entries import build_workbook_feed
from tallyhouse.plans.units import Batch, Feed, UnitLog
from tallyhouse.workspace import Workspace


class Loader(ABC):
    """Loads one fact table in whole units. Every step is idempotent."""

    keeps_absent_units = False

    def __init__(
        self, name: str, feed: Feed, workspace: Workspace, through: date | None
    ):
        self.name, self.workspace = name, workspace
        self.units = UnitLog(workspace, name, feed, through)
        self._staging = f"staging/refresh/{name}"

    def load(self, condition: str) -> Batch:
        """Stage and merge the units whose status matches ``condition``."""
        batch = self.units.plan(condition)
        if batch.size:
            self.stage(batch)
            self.merge(batch)
        return batch

    def stage(self, batch: Batch) -> int:
        """Write the batch's cleaned rows to the staging table and return the row count."""
        self.workspace.journal("staged").record(self.name, plan=None)
        row_count = self._stage(batch)
        self.workspace.journal("staged").record(
            self.name, plan=sorted(batch.units.inputFiles())
        )
        return row_count

    def is_staged(self) -> bool:
        """Return whether the staging table holds the most recently planned batch."""
        record = self.workspace.journal("staged").get(self.name) or {}
        return record.get("plan") == sorted(self.units.planned().units.inputFiles())

    @abstractmethod
    def merge(self, batch: Batch) -> int:
        """Validate the staged units, replace them in the fact and log them; return the number loaded."""

    @abstractmethod
    def blocking_values(self, batch: Batch) -> DataFrame:
        """Return each ``problem`` that blocks loading a ``unit``, with its ``value`` and ``count``."""

    @abstractmethod
    def _stage(self, batch: Batch) -> int: ...


class LedgerLoader(Loader):
    """Loads ``fato_dre`` by workbook. Workbooks get archived, so a missing one is not a deletion."""

    keeps_absent_units = True

    def __init__(self, workspace: Workspace, through: date | None):
        feed = build_workbook_feed("plano_contas", "dim_membros", "dim_regional_cidade")
        super().__init__("fato_dre", feed, workspace, through)

    def _stage(self, batch: Batch) -> int:
        _, metrics = ledger.prepare_fact(
            batch.rows_by("arquivo"), self.workspace, self._staging
        )
        return metrics["rows"] - metrics["dropped"]

    def merge(self, batch: Batch) -> int:
        staged = self.workspace.table(self._staging).read()
        validated = ledger.judge_workbooks(staged, self.workspace, batch.reports)
        ledger.merge_workbooks(
            validated, batch.keys("arquivo"), ledger.fact_table(self.workspace)
        )
        return batch.record(
            staged.groupBy(col("arquivo").alias("unit")).agg(
                count("*").alias("row_count"),
                count_if(~col("sound")).alias("faults"),
                total("valor").alias("total"),
            )
        )

    def blocking_values(self, batch: Batch) -> DataFrame:
        return ledger.blocking_values(batch.rows_by("arquivo"), self.workspace)


class PeriodLoader(Loader):
    """Loads the customer fact by day, or the revenue fact by month."""

    def __init__(self, fact: PeriodFact, workspace: Workspace, through: date | None):
        super().__init__(fact.name, fact.feed, workspace, through)
        self.fact = fact

    def _stage(self, batch: Batch) -> int:
        observed, observation = observe_metrics(self.fact.stage_batch(batch))
        self.workspace.table(self._staging).replace(observed)
        return observation.get["rows"]

    def merge(self, batch: Batch) -> int:
        staged = self.workspace.table(self._staging).read()
        return replace_periods(self.fact, staged, batch).filter("loaded").count()

    def blocking_values(self, batch: Batch) -> DataFrame:
        period_column = self.fact.period
        source_columns = {
            "tempo": period_column,
            "regional": "id_regional_crm",
            "cidade": "id_cidade_crm",
        }
        key_checks = [
            struct(
                lit(f"no_{dimension}").alias("problem"),
                col(source_column).cast("string").alias("value"),
                isnull(f"id_{dimension}").alias("blocks"),
            )
            for dimension, source_column in source_columns.items()
        ]
        return (
            self.fact.judge(self.fact.stage_batch(batch), self.workspace)
            .select(
                col(period_column).cast("string").alias("unit"),
                inline(array(*key_checks)),
            )
            .filter("blocks")
            .groupBy("unit", "problem", "value")
            .count()
        )


def build_loaders(workspace: Workspace, through: date | None = None) -> list[Loader]:
    """Build all fact loaders. If ``through`` is set, they read sources as of the end of that day."""
    period_loaders = [
        PeriodLoader(fact, workspace, through) for fact in (CUSTOMERS, REVENUE)
    ]
    return [LedgerLoader(workspace, through), *period_loaders]
