"""Cost and revenue concentration by account, ledger entry and customer.

Thresholds are whole percentages and are compared on decimals, so no row changes class through
floating-point error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when, year

from tallyhouse.functions.money import (
    CENT,
    TOTAL_TYPE,
    safe_divide,
    to_cents,
    total,
    integer_divide,
)
from tallyhouse.operators.running import (
    magnitude_slice,
    with_running_totals,
    with_range_slices,
)
from tallyhouse.plans.crm.links import CUSTOMER_KEY, filter_billable_invoices
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.workspace import Workspace

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _is_below_percent(amount: Column, percent: int, total_amount: Column) -> Column:
    return amount * 100 < total_amount * percent


def cost_pareto(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank accounts by net cost per year and region; ``vital`` flags the top 80% of cost."""
    costs = (
        read_booked_entries(Workspace(spark, source, warehouse), "conta", "id_regional")
        .groupBy(year("data").alias("ano"), "id_regional", "conta")
        .agg((-total("valor")).alias("cost"))
        .filter("cost > 0")
    )
    order_by = [desc("cost"), "conta"]
    sum_exprs = {"place": lit(1), "cost": col("cost")}
    sliced = with_range_slices(costs, ["ano", "id_regional", *order_by])
    total_cost = col("total_cost")
    running_cost = col("running_cost")
    return with_running_totals(
        sliced, ["ano", "id_regional"], order_by, **sum_exprs
    ).select(
        *costs.columns,
        col("running_place").alias("place"),
        safe_divide("cost", total_cost).alias("cost_share"),
        safe_divide(running_cost, total_cost).alias("cumulative_share"),
        _is_below_percent(
            running_cost - col("cost"), CLASS_A_PERCENT, total_cost
        ).alias("vital"),
    )


def cost_concentration(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute cost concentration metrics per year and line item.

    Returns the Herfindahl index, the Gini coefficient, and the minimum number of entries that
    reach 80% of cost. Entries of equal cost are aggregated into one row before ranking, and no
    line item is sorted in a single task.
    """
    histogram = (
        read_booked_entries(Workspace(spark, source, warehouse), "item")
        .filter("valor < 0")
        .groupBy(year("data").alias("ano"), "item", (-col("valor")).alias("each"))
        .count()
        .withColumn("slice", magnitude_slice(-to_cents("each")))
    )
    entry_cost, count = col("each"), col("count")
    cost = (entry_cost * count).cast(TOTAL_TYPE)
    ranked = with_running_totals(
        histogram, ["ano", "item"], [entry_cost.desc()], count=count, cost=cost
    )

    total_count = col("total_count")
    total_cost = col("total_cost").cast(TOTAL_TYPE)
    preceding_count = col("running_count") - count
    share = safe_divide(entry_cost, total_cost)
    shortfall = (
        total_cost * CLASS_A_PERCENT
        - (col("running_cost").cast(TOTAL_TYPE) - cost) * 100
    )
    entries_needed = when(
        shortfall > 0,
        least(count, integer_divide(shortfall - CENT, entry_cost * 100) + 1),
    )
    return ranked.groupBy("ano", "item").agg(
        F.sum(count).alias("entries"),
        total(cost).alias("cost"),
        F.sum(count * share * share).alias("herfindahl"),
        F.sum(
            count * share * (total_count - 2 * preceding_count - count) / total_count
        ).alias("gini"),
        F.sum(entries_needed).alias("entries_for_80"),
    )


def customer_revenue_pareto(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rank customers into ABC classes: A covers the top 80% of yearly billing, B the next 15%.

    Ranking runs over parallel range slices to avoid sorting a whole year in a single task.
    """
    yearly_billing = (
        filter_billable_invoices(Workspace(spark, source, warehouse).read("docreceber"))
        .dropna(subset=CUSTOMER_KEY)
        .groupBy(year("d_datafaturamento").alias("ano"), *CUSTOMER_KEY)
        .agg(total("valordocumento").alias("billed"))
        .filter("billed > 0")
    )
    order_by = [desc("billed"), *CUSTOMER_KEY]
    sliced = with_range_slices(yearly_billing, ["ano", *order_by])
    ranked = with_running_totals(
        sliced, ["ano"], order_by, place=lit(1), billed=col("billed")
    )
    preceding_billed = col("running_billed") - col("billed")
    total_billed = col("total_billed")
    return ranked.select(
        *yearly_billing.columns,
        col("running_place").alias("place"),
        safe_divide("running_billed", total_billed).alias("cumulative_share"),
        when(_is_below_percent(preceding_billed, CLASS_A_PERCENT, total_billed), "A")
        .when(_is_below_percent(preceding_billed, CLASS_B_PERCENT, total_billed), "B")
        .otherwise("C")
        .alias("abc"),
    )
