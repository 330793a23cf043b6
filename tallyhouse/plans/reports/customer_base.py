"""Customer base trends. The base is a point-in-time metric, taken on each month's closing day."""

from collections import Counter
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tallyhouse import rules
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators import idsets
from tallyhouse.operators.checks import sum_counts
from tallyhouse.operators.columns import create_literal_df, union_by_name
from tallyhouse.operators.filters import in_dates
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.crm.customers import customer_base
from tallyhouse.plans.crm.links import select_contract_cities
from tallyhouse.plans.crm.positions import (
    SnapshotCalendar,
    get_active_positions,
    is_active,
    filter_by_snapshot_dates,
    count_status_transitions,
    build_status_bitmaps,
)
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.plans.masterdata import with_warehouse_id
from tallyhouse.plans.reports.billing import get_city_billing
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import Workspace


def active_base_monthly(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report active contracts, net change and overdue share by month, CRM region, taxpayer type."""
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    calendar = SnapshotCalendar.of(packages)
    snapshot_counts = Counter(day.replace(day=1) for day in calendar.days)
    months = create_literal_df(
        spark, snapshot_counts.items(), "mes date, snapshots int"
    )

    is_closing = in_dates("data", calendar.closing_days)
    overdue = sum(
        col(rules.STATUS_COLUMNS[status]) for status in rules.OVERDUE_STATUSES
    )
    group_keys = ("id_regional_crm", "tipo_documento")
    monthly = (
        customer_base(packages, workspace)
        .groupBy(month_start("data").alias("mes"), *group_keys)
        .agg(
            sum_counts("total_clientes_ativos", is_closing).alias("closing_active"),
            sum_counts("total_clientes_ativos").alias("active_days"),
            sum_counts(overdue, is_closing).alias("overdue"),
        )
    )
    prior_month_window = (
        Window.partitionBy(*group_keys).orderBy(month_index("mes")).rangeBetween(-1, -1)
    )
    return monthly.join(broadcast_if_small(months), "mes").select(
        "mes",
        *group_keys,
        "closing_active",
        safe_divide("active_days", "snapshots").alias("average_active"),
        (
            col("closing_active") - F.max("closing_active").over(prior_month_window)
        ).alias("net_change"),
        safe_divide("overdue", "closing_active").alias("overdue_share"),
    )


def status_transitions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count contract status transitions between consecutive snapshots.

    A null status means that the contract had no position on that day.
    """
    packages = Workspace(spark, source, warehouse).read("pacotesdiarios")
    transitions = count_status_transitions(
        packages, list(pairwise(SnapshotCalendar.of(packages).days))
    )
    from_status_total = F.sum("contracts").over(
        Window.partitionBy("data", "from_status")
    )
    share = when(isnotnull("from_status"), safe_divide("contracts", from_status_total))
    return transitions.withColumn("from_share", share)


def contract_cohort_retention(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute monthly retention by cohort, the first month a contract was active at closing.

    The first ``cohort`` includes the entire base that existed when the snapshots began.
    """
    packages = Workspace(spark, source, warehouse).read("pacotesdiarios")
    closing_days = SnapshotCalendar.of(packages).closing_days
    active_bitmaps = (
        build_status_bitmaps(filter_by_snapshot_dates(packages, closing_days))
        .filter(is_active(col("rank")))
        .groupBy("block", month_start("dataposicao").alias("mes"))
        .agg(bit_or("members").alias("members"))
    )
    history_window = (
        Window.partitionBy("block")
        .orderBy("mes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_members = coalesce(bit_or("members").over(history_window), lit(0))
    new_members = idsets.bitmap_difference(col("members"), seen_members).alias(
        "members"
    )
    cohorts = active_bitmaps.select(
        "block", col("mes").alias("cohort"), new_members
    ).filter("members != 0")
    overlaps = idsets.overlaps(active_bitmaps, cohorts)
    cohort_counts = overlaps.groupBy("cohort", "mes").agg(
        F.sum("shared").alias("contracts")
    )

    counts_by_month = map_from_entries(collect_list(struct("mes", "contracts")))
    months = lit([str(day.replace(day=1)) for day in closing_days]).cast("array<date>")
    retained_count = coalesce(try_element_at("by_month", "mes"), lit(0))
    return (
        cohort_counts.groupBy("cohort")
        .agg(counts_by_month.alias("by_month"))
        .withColumn("mes", explode(months))
        .filter("mes >= cohort")
        .select(
            "cohort",
            "mes",
            (month_index("mes") - month_index("cohort")).alias("months_on"),
            retained_count.alias("active"),
            safe_divide(retained_count, try_element_at("by_month", "cohort")).alias(
                "retention"
            ),
        )
    )


def recurring_value_movement(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Break down each city's monthly change in recurring value from contract-level changes.

    ``opening`` plus ``gained``, ``lost``, ``expansion`` and ``contraction`` equals ``closing``.
    """
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    date_pairs = SnapshotCalendar.of(packages).monthly_steps
    positions = get_active_positions(
        packages, (day for pair in date_pairs for day in pair)
    )

    # A position counts toward its month's closing value and the next month's opening value.
    # If the contract is no longer active in that next month, its value also counts as lost.
    contract_window = Window.partitionBy("idcontrato").orderBy("mes")
    was_active = lag("mes").over(contract_window) == add_months("mes", -1)
    stays_active = lead("mes").over(contract_window).eqNullSafe(add_months("mes", 1))
    contract_history = positions.withColumns(
        {
            "earlier": when(was_active, lag("valor").over(contract_window)),
            "stays": stays_active,
        }
    )
    change = col("valor") - col("earlier")
    monthly_totals = (
        contract_history.join(
            select_contract_cities(workspace.read("contratos")), "idcontrato", "left"
        )
        .groupBy("mes", "cidade")
        .agg(
            total("valor", isnull("earlier")).alias("gained"),
            total("valor", ~col("stays")).alias("leaving"),
            total(change, change > 0).alias("expansion"),
            total(change, change < 0).alias("contraction"),
            total("valor").alias("closing"),
        )
    )
    is_opening = col("months_on") == 1
    return (
        monthly_totals.withColumn("months_on", explode(lit([0, 1])))
        .groupBy(add_months("mes", "months_on").alias("mes"), "cidade")
        .agg(
            total("closing", is_opening).alias("opening"),
            total("gained", ~is_opening).alias("gained"),
            (-total("leaving", is_opening)).alias("lost"),
            *[
                total(name, ~is_opening).alias(name)
                for name in ("expansion", "contraction", "closing")
            ],
        )
        .filter(
            in_dates("mes", [end_date.replace(day=1) for _, end_date in date_pairs])
        )
    )


def city_unit_economics(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute billing and cost per active contract for each city and month with a customer base.

    The three sources are unioned and aggregated to avoid double counting from join fan-out.
    """
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    calendar, entries = run_concurrently(
        spark,
        lambda: SnapshotCalendar.of(packages),
        lambda: read_booked_entries(workspace, "natureza", "id_cidade"),
    )
    closing_base = customer_base(
        filter_by_snapshot_dates(packages, calendar.closing_days), workspace
    )
    city_base = with_warehouse_id(closing_base, workspace.read("dim_membros"), "cidade")
    source_dfs = [
        city_base.select(
            month_start("data").alias("mes"), "id_cidade", "total_clientes_ativos"
        ),
        get_city_billing(workspace),
        entries.select("mes", "id_cidade", "natureza", "valor"),
    ]
    is_cost = col("natureza").isin(rules.COST, rules.EXPENSE)
    return (
        union_by_name(source_dfs)
        .groupBy("mes", "id_cidade")
        .agg(
            F.sum("total_clientes_ativos").alias("active"),
            total("valor_total").alias("billed"),
            (-total("valor", is_cost)).alias("cost"),
            total("valor").alias("resultado"),
        )
        .dropna(subset=["id_cidade", "active"])
        .withColumns(
            {
                "billed_per_active": safe_divide("billed", "active"),
                "cost_per_active": safe_divide("cost", "active"),
            }
        )
    )
