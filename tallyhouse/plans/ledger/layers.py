"""Intermediate ledger layers, for inspecting individual pipeline steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count_if, when

from tallyhouse.functions.dates import date_parts, month_start, parse_day
from tallyhouse.functions.money import parse_amount
from tallyhouse.functions.text import tidy
from tallyhouse.operators.checks import observe_metrics
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.glossary import DistinctValueLookup
from tallyhouse.plans.ledger.entries import account, is_out_of_scope, enrich_entries
from tallyhouse.plans.masterdata import classify_accounts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import LABEL_DIMENSIONS
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

MAX_LOGGED_ACCOUNTS = 10


def ledger_clean(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the cleaned ledger layer with normalized accounts and cities, their keys and date parts.

    Entries for out-of-scope cities are dropped. Any existing layer is overwritten.
    """
    workspace = Workspace(spark, source, warehouse)
    attributes = ("conta", "city_name", "id_cidade", "id_regcid", "id_regional")
    enriched = enrich_entries(workspace.read("lancamentos"), workspace, *attributes)
    is_in_scope = ~is_out_of_scope()
    entries, observation = observe_metrics(
        with_pushdown_barrier(enriched, data=parse_day("data_lancamento")).select(
            "arquivo", "linha", *attributes, "data"
        ),
        kept=count_if(is_in_scope),
        months=collect_set(when(is_in_scope, month_start("data"))),
    )
    cleaned = entries.filter(is_in_scope).withColumns(date_parts("data"))
    stored = workspace.table("processed/lancamentos_limpos").replace(cleaned)

    metrics = observation.get
    months = [f"{month:%Y-%m}" for month in sorted(metrics["months"])]
    log.info(
        "cleaned ledger: %d rows before, %d after", metrics["rows"], metrics["kept"]
    )
    log.info("months found: %s", ", ".join(months))
    if metrics["kept"] and not months:
        log.warning("no entry has a readable date")
    return stored


def ledger_classify(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Add each entry's income-statement nature, line and sub-line, as spelled in the chart.

    Amounts keep their sign from the source. Any existing layer is overwritten.
    """
    workspace = Workspace(spark, source, warehouse)
    entries = workspace.read("lancamentos")
    chart = workspace.read("plano_contas")

    def classify(df: DataFrame) -> DataFrame:
        return classify_accounts(
            df.withColumn("conta", account("spelling")), chart, clean=tidy
        )

    account_lookup = DistinctValueLookup(entries, "conta", classify, LABEL_DIMENSIONS)
    classified = account_lookup.apply(entries).select(
        "arquivo", "linha", *LABEL_DIMENSIONS, parse_amount("total_re").alias("valorg")
    )
    table = workspace.table("processed/lancamentos_classificados")
    stored, _ = run_concurrently(
        spark,
        lambda: table.replace(classified),
        lambda: _report_unclassified(account_lookup.meanings),
    )
    return stored


def _report_unclassified(accounts: DataFrame) -> None:
    unclassified = accounts.filter("item IS NULL").select("conta").distinct()
    count = unclassified.count()
    if count:
        examples = [
            row.conta for row in unclassified.orderBy("conta").take(MAX_LOGGED_ACCOUNTS)
        ]
        log.warning("%d accounts are not in the chart, for example %s", count, examples)
    else:
        log.info("all accounts are in the chart")
