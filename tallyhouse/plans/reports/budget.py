"""Budget vs. actual reports. A negative variance is adverse for both income and costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, struct, year

from tallyhouse import rules
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import TOTAL_TYPE, safe_divide, total, year_to_date
from tallyhouse.operators.columns import union_by_name
from tallyhouse.periods import DateLike, as_month
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.workspace import Workspace

BUDGET_KEYS = ("id_item", "id_regional")


def read_budget_lines(workspace: Workspace) -> DataFrame:
    """Read the budget lines with a non-null ``mes``, truncated to the start of the month."""
    budget_lines = workspace.read("orcamento").filter("mes IS NOT NULL")
    return budget_lines.withColumn("mes", month_start("mes"))


def compute_budget_variances(workspace: Workspace) -> DataFrame:
    """Compute ``actual``, ``budget`` and ``variance`` per month, line item and region.

    Includes keys found in either input. Uses a union and a single aggregation instead of a join,
    which also matches null keys.
    """
    actuals = read_booked_entries(workspace, *BUDGET_KEYS).select(
        "mes", *BUDGET_KEYS, "valor"
    )
    return (
        union_by_name([actuals, read_budget_lines(workspace)])
        .groupBy("mes", *BUDGET_KEYS)
        .agg(total("valor").alias("actual"), total("valor_orcado").alias("budget"))
        .withColumn("variance", (col("actual") - col("budget")).cast(TOTAL_TYPE))
    )


def budget_vs_actual(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compare budgeted and actual amounts per month, income-statement line and region."""
    return compute_budget_variances(Workspace(spark, source, warehouse)).withColumns(
        {
            "variance_share": safe_divide("variance", F.abs("budget")),
            "variance_ytd": year_to_date("variance", *BUDGET_KEYS),
        }
    )


def budget_variance_drivers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    cutoff: DateLike = rules.CLOSING_DAY,
    top: int = 5,
) -> DataFrame:
    """Return the ``top`` line items by adverse variance per region and year, through ``cutoff``."""
    variances = compute_budget_variances(Workspace(spark, source, warehouse)).filter(
        col("mes") <= as_month(cutoff)
    )
    adverse_variances = (
        variances.dropna(subset=BUDGET_KEYS)
        .groupBy(year("mes").alias("ano"), "id_regional", "id_item")
        .agg(
            total("variance").alias("variance"),
            count_if(col("variance") < 0).alias("adverse_months"),
            F.min(struct("variance", "mes"))["mes"].alias("worst_month"),
        )
        .filter("variance < 0")
    )
    region_year_window = Window.partitionBy("ano", "id_regional")
    ranked = adverse_variances.select(
        "ano",
        "id_regional",
        "id_item",
        row_number()
        .over(region_year_window.orderBy("variance", "id_item"))
        .alias("place"),
        "variance",
        safe_divide("variance", F.sum("variance").over(region_year_window)).alias(
            "shortfall_share"
        ),
        "adverse_months",
        "worst_month",
    )
    return ranked.filter(col("place") <= top)
