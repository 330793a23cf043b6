"""Jobs that read the stored ``fato_dre`` fact table and its dimensions instead of ledger entries.

A trial run has no stored fact table, so it first loads one from the source.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    lit,
    make_date,
    struct,
    when,
    year,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.text import tidy
from tallyhouse.operators.checks import all_not_null, sum_counts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import masterdata
from tallyhouse.plans.dimensions.chart import chart_workbook_import
from tallyhouse.plans.ledger.fact import fact_table, load_entries, stored_fact
from tallyhouse.sources.storage import materialize, require_path
from tallyhouse.workspace import Workspace

log = logging.getLogger(__name__)

LEVELS = ("natureza", "item", "detalhe")
LEVEL_IDS = tuple(f"id_{level}" for level in LEVELS)
_MONTH_KEYS = ("ano", "numero_mes")


def _load_workspace(
    spark: SparkSession, source: str, warehouse: str | None
) -> Workspace:
    workspace = Workspace(spark, source, warehouse)
    if workspace.is_trial:
        load_entries(workspace.read("lancamentos"), workspace)
    require_path(spark, fact_table(workspace).path, "the fact fato_dre")
    return workspace


def star_income_statement(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    first_year: int = 1,
    last_year: int = 9999,
) -> DataFrame:
    """Publish the monthly income statement from the fact as loaded, company-wide and by region.

    ``scope`` is ``company`` or ``region``. ``nivel`` is 0 for the net result, 1 for a nature, 2 for
    a line and 3 for a sub-line. Only the requested years are read, and their partitions are
    overwritten in ``delivery/dre``.
    """
    workspace = _load_workspace(spark, source, warehouse)
    year_filter = col("ano").between(first_year, last_year)
    statement = build_statement(stored_fact(workspace).filter(year_filter), workspace)
    delivery_table = workspace.table("delivery/dre", "ano", summary=True)
    return delivery_table.synchronise(
        statement.withColumn("ano", year("mes")), year_filter
    ).drop("ano")


def build_statement(fact: DataFrame, workspace: Workspace) -> DataFrame:
    """Build the income statement from fact rows, aggregating them once before any join."""
    month = make_date(*_MONTH_KEYS, lit(1)).alias("mes")
    detail_totals = fact.groupBy(month, "id_regcid", *LEVEL_IDS).agg(
        count("*").alias("entries"), F.sum("valor").alias("valor")
    )
    bridge = workspace.read("dim_regional_cidade").select("id_regcid", "id_regional")
    grouping_sets = [
        ["mes", *region_keys, *LEVEL_IDS[:depth]]
        for region_keys in ([], ["id_regional"])
        for depth in range(len(LEVELS) + 1)
    ]
    lines = (
        lookup_join(detail_totals, bridge, "id_regcid")
        .groupingSets(grouping_sets, "mes", "id_regional", *LEVEL_IDS)
        .agg(
            when(grouping("id_regional") == 1, "company")
            .otherwise("region")
            .alias("scope"),
            sum(1 - grouping(level) for level in LEVEL_IDS).alias("nivel"),
            sum_counts("entries").alias("entries"),
            total("valor").alias("valor"),
        )
    )
    for dimension in ("regional", *LEVELS):
        member_names = masterdata.filter_members(
            workspace.read("dim_membros"), dimension
        ).select(
            col("id_membro").alias(f"id_{dimension}"), tidy("nome").alias(dimension)
        )
        lines = lookup_join(lines, member_names, f"id_{dimension}")
    keys = ("mes", "scope", "id_regional", "nivel", *LEVEL_IDS)
    return lines.select(*keys, "regional", *LEVELS, "entries", "valor")


def ledger_fact_reclassify(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    workbook: str | None = None,
) -> DataFrame:
    """Publish a new chart of accounts, reclassify the stored fact with it and report the changes.

    The chart is imported with ``chart_workbook_import``. For each month and account, ``outcome`` is
    ``moved``, ``unchanged``, or ``unresolved`` if the new chart cannot classify the account, whose
    rows then keep their ids. Only months with moved rows are rewritten. The moved and unresolved
    accounts of each run are appended to ``reports/reclassifications``.
    """
    warehouse = _load_workspace(spark, source, warehouse).warehouse
    chart_workbook_import(spark, source, warehouse, workbook=workbook)
    workspace = Workspace(spark, source, warehouse)
    table = fact_table(workspace)
    table.finish_rewrite()

    fact = stored_fact(workspace)
    accounts = materialize(_reclassify_accounts(fact, workspace))
    old_ids = [f"old_{name}" for name in LEVEL_IDS]
    result = accounts.withColumn("mes", make_date(*_MONTH_KEYS, lit(1))).select(
        "mes", "conta", *old_ids, *LEVEL_IDS, "outcome", "entries", "valor"
    )
    audit_rows = result.filter("outcome != 'unchanged'").withColumn(
        "run_at", lit(datetime.now(UTC))
    )
    workspace.table("reports/reclassifications").append(audit_rows)

    moved_accounts = accounts.filter("outcome = 'moved'")
    months = table.partitions_of(moved_accounts)
    target_ids = moved_accounts.select(
        "conta", struct(*LEVEL_IDS).alias("target")
    ).distinct()
    joined = lookup_join(
        fact.filter(table.partition_name().isin(months)), target_ids, "conta"
    )
    restated = joined.withColumns(
        {name: coalesce(f"target.{name}", name) for name in LEVEL_IDS}
    )
    table.rewrite(restated.select(fact.columns), months)
    log.info("fato_dre: %d months restated", len(months))
    return result


def _reclassify_accounts(fact: DataFrame, workspace: Workspace) -> DataFrame:
    old_ids = {name: col(f"old_{name}") for name in LEVEL_IDS}
    grouped = fact.groupBy(
        *_MONTH_KEYS, "conta", *[col(name).alias(f"old_{name}") for name in old_ids]
    )
    accounts = grouped.agg(count("*").alias("entries"), total("valor").alias("valor"))
    accounts = masterdata.classify_accounts(accounts, workspace.read("plano_contas"))
    for level in LEVELS:
        accounts = masterdata.with_member_id(
            accounts, workspace.read("dim_membros"), level
        )
    is_resolved = all_not_null("item", *LEVEL_IDS)
    is_unchanged = array(*LEVEL_IDS) == array(*old_ids.values())
    outcome = (
        when(~is_resolved, "unresolved")
        .when(is_unchanged, "unchanged")
        .otherwise("moved")
    )
    new_ids = {
        name: when(is_resolved, col(name)).otherwise(old_ids[name])
        for name in LEVEL_IDS
    }
    return accounts.withColumns({"outcome": outcome, **new_ids})
