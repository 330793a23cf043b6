"""Company-wide and regional income statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    when,
    year,
)

from tallyhouse import rules
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import safe_divide, total, year_to_date
from tallyhouse.operators.filters import null_safe_isin
from tallyhouse.operators.history import join_as_of
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.plans.masterdata import build_region_intervals
from tallyhouse.workspace import Workspace

LEVELS = ("natureza", "item", "detalhe")

NATURE_COLUMNS = {
    rules.REVENUE: "receita",
    rules.DEDUCTION: "deducao",
    rules.COST: "custo",
    rules.EXPENSE: "despesa",
}


def build_statement_with_subtotals(entries: DataFrame) -> DataFrame:
    """Roll up monthly totals at each ``nivel``: 0 net result, 1 nature, 2 line item, 3 detail.

    Subtotals are computed from the detail totals, so each entry is aggregated only once.
    """
    details = entries.groupBy("mes", *LEVELS).agg(
        count("*").alias("entries"), F.sum("valor").alias("valor")
    )
    grouping_sets = [["mes", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)]
    rolled_up = details.groupingSets(grouping_sets, "mes", *LEVELS).agg(
        (len(LEVELS) - bit_count(grouping_id())).alias("nivel"),
        F.sum("entries").alias("entries"),
        total("valor").alias("valor"),
    )
    return rolled_up.select("mes", "nivel", *LEVELS, "entries", "valor")


def revenue_view(statement: DataFrame) -> DataFrame:
    """Filter the statement to revenue and revenue deductions."""
    return statement.filter(col("natureza").isin(rules.REVENUE, rules.DEDUCTION))


def cost_view(statement: DataFrame) -> DataFrame:
    """Filter the statement to costs and expenses."""
    return statement.filter(col("natureza").isin(rules.COST, rules.EXPENSE))


def income_statement_rollup(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write the monthly income statement with subtotals by nature, line item and detail.

    Unclassified entries have null labels at every level. Also registers two filtered temporary
    views of the stored table, ``dre_receitas`` and ``dre_custos``.
    """
    workspace = Workspace(spark, source, warehouse)
    statement = build_statement_with_subtotals(read_booked_entries(workspace, *LEVELS))
    stored_df = workspace.table("delivery/dre").replace(statement)
    revenue_view(stored_df).createOrReplaceTempView("dre_receitas")
    cost_view(stored_df).createOrReplaceTempView("dre_custos")
    return stored_df


def regional_statement(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report monthly revenue, costs, result and margin by region, with YTD and prior-year results.

    The margin is the result divided by net revenue. Entries without a region are grouped as null.
    """
    nature_totals = [
        total("valor", col("natureza") == nature).alias(column)
        for nature, column in NATURE_COLUMNS.items()
    ]
    monthly = (
        read_booked_entries(
            Workspace(spark, source, warehouse), "natureza", "id_regional"
        )
        .groupBy("mes", "id_regional", "natureza")
        .agg(F.sum("valor").alias("valor"))
        .groupBy("mes", "id_regional")
        .agg(
            *nature_totals,
            total("valor", ~null_safe_isin("natureza", NATURE_COLUMNS)).alias("outros"),
            total("valor").alias("resultado"),
        )
    )
    net_revenue = col("receita") + col("deducao")
    prior_year_window = (
        Window.partitionBy("id_regional")
        .orderBy(month_index("mes"))
        .rangeBetween(-12, -12)
    )
    return monthly.withColumns(
        {
            "margin": when(net_revenue > 0, safe_divide("resultado", net_revenue)),
            "resultado_ytd": year_to_date("resultado", "id_regional"),
            "resultado_prior_year": F.max("resultado").over(prior_year_window),
        }
    )


def region_restatement(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report how much of each year's result moves between regions under the current city mapping.

    ``region_then`` is the city's region as of the entry date; ``region_now`` is its current region.
    """
    workspace = Workspace(spark, source, warehouse)
    entries = read_booked_entries(workspace, "id_cidade", "id_regional").filter(
        "id_cidade IS NOT NULL"
    )
    region_intervals = build_region_intervals(workspace.read("dim_regional_cidade"))
    current_region_df = entries.withColumnRenamed("id_regional", "region_now")
    joined_df = join_as_of(current_region_df, region_intervals, "id_cidade", "data")
    return (
        joined_df.withColumnRenamed("id_regional", "region_then")
        .groupBy(year("data").alias("ano"), "region_then", "region_now")
        .agg(
            count("*").alias("entries"),
            count_distinct("id_cidade").alias("cities"),
            total("valor").alias("valor"),
        )
    )
