"""Data quality checks for the CRM tables and the customer and revenue jobs that read them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tallyhouse import rules
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.text import folded
from tallyhouse.operators import idsets
from tallyhouse.operators.checks import profile_referential_integrity, sum_counts
from tallyhouse.operators.columns import create_literal_df, union_by_name
from tallyhouse.operators.filters import is_flag_unset, null_safe_isin
from tallyhouse.operators.joins import broadcast_if_small, lookup_join, limit_split_size
from tallyhouse.plans.crm import customers
from tallyhouse.plans.crm.facts import CUSTOMERS, REVENUE, unmapped_keys
from tallyhouse.plans.crm.links import (
    CUSTOMER_KEY,
    LOCATION_ID_COLUMNS,
    LOCATION_NAME_COLUMNS,
    STATUS_COLUMN,
    filter_billable_invoices,
    select_customer_attributes,
    join_locations,
    join_regions,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace

TOP_UNMAPPED = 50

# Relationship name -> (child table, foreign key columns, parent table, parent key columns).
FOREIGN_KEYS = {
    "package_contract": ("pacotesdiarios", ["idcontrato"], "contratos", ["id"]),
    "contract_customer": (
        "contratos",
        ["cidade", "codigodocliente"],
        "clientes",
        ["cidade", "codigocliente"],
    ),
    "contract_city": ("contratos", ["cidade"], "cidade", ["codigodacidade"]),
    "invoice_customer": (
        "docreceber",
        ["codigodacidade", "cliente"],
        "clientes",
        ["cidade", "codigocliente"],
    ),
    "invoice_city": ("docreceber", ["codigodacidade"], "cidade", ["codigodacidade"]),
    "city_region": ("cidade", ["codigo_regional"], "regional", ["codigo"]),
}


def crm_orphan_check(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the child rows that match zero, one or multiple parents for each CRM foreign key."""
    read = Workspace(spark, source, warehouse).read
    return union_by_name(
        profile_referential_integrity(
            read(child), child_keys, read(parent), parent_keys
        ).select(lit(relationship).alias("link"), "*")
        for relationship, (
            child,
            child_keys,
            parent,
            parent_keys,
        ) in FOREIGN_KEYS.items()
    )


def customer_key_conflicts(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List duplicate CRM customer keys and the revenue overstatement they cause.

    Revenue counts a billable invoice once per customer row, and under both taxpayer types when
    ``mixed_types`` is true. Fixing the largest ``overstated`` amounts first removes most of the
    discrepancy.
    """
    workspace = Workspace(spark, source, warehouse)
    duplicates = materialize(
        select_customer_attributes(workspace.read("clientes"))
        .dropna(subset=CUSTOMER_KEY)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("customer_rows"),
            count_if(col("tipo_documento") == rules.COMPANY).alias("companies"),
        )
        .filter("customer_rows > 1")
    )
    invoices = filter_billable_invoices(workspace.read("docreceber"))
    row_count = F.sum("customer_rows")
    billed = total("valordocumento")
    return (
        union_by_name(
            [duplicates, lookup_join(invoices, duplicates, CUSTOMER_KEY, "left_semi")]
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            row_count.alias("customer_rows"),
            F.sum("companies").between(1, row_count - 1).alias("mixed_types"),
            count("id").alias("invoices"),
            billed.alias("billed"),
            (billed * (row_count - 1)).cast(TOTAL_TYPE).alias("overstated"),
        )
    )


def status_domain_check(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List unknown contract statuses, which the customer fact table does not count.

    ``resembles`` is the known status that differs only in case, accents or whitespace.
    """
    packages = Workspace(spark, source, warehouse).read("pacotesdiarios")
    unknown_statuses = (
        packages.filter(~null_safe_isin(STATUS_COLUMN, rules.STATUSES))
        .groupBy(STATUS_COLUMN, idsets.bitmap_block("idcontrato"))
        .agg(
            count("*").alias("packages"),
            idsets.count_distinct_in_block("idcontrato").alias("contracts"),
            F.min("dataposicao").alias("first_day"),
            F.max("dataposicao").alias("last_day"),
            F.sum("valorpacotedesconto").alias("valor"),
        )
        .groupBy(STATUS_COLUMN)
        .agg(
            sum_counts("packages").alias("packages"),
            sum_counts("contracts").alias("contracts"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            total("valor").alias("valor"),
        )
    )
    known_statuses = create_literal_df(spark, zip(rules.STATUSES), "resembles string")
    joined = unknown_statuses.withColumn("folded", folded(STATUS_COLUMN)).join(
        known_statuses.withColumn("folded", folded("resembles")), "folded", "left"
    )
    return joined.select(*unknown_statuses.columns[:-1], "resembles", "valor")


def unmapped_keys_top(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    top: int = TOP_UNMAPPED
) -> DataFrame:
    """Rank the regions, cities and dates that the customer and revenue loads cannot map."""
    workspace = Workspace(spark, source, warehouse)
    null_location_names = dict.fromkeys(LOCATION_NAME_COLUMNS, lit(None).cast("string"))
    flows = {
        "customers": (CUSTOMERS, CUSTOMERS.stage_all(workspace)),
        "revenue": (
            REVENUE,
            REVENUE.stage_all(workspace).withColumns(null_location_names),
        ),
    }
    return union_by_name(
        unmapped_keys(fact.judge(staged, workspace), fact.period).select(
            lit(flow).alias("flow"), "*"
        )
        for flow, (fact, staged) in flows.items()
    ).filter(col("place") <= top)


def customer_stage_audit(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the input and dropped rows at each customer pipeline stage, per snapshot date."""
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    package_keys = ("dataposicao", STATUS_COLUMN, "codigodacidade", "tipo_documento")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("packages", "matches", "external")
    ]
    with limit_split_size(packages):
        package_counts = customers.package_totals(packages, workspace)
        package_counts = materialize(
            package_counts.groupBy(*package_keys).agg(*sum_exprs)
        )
    group_keys = (
        "dataposicao",
        *LOCATION_ID_COLUMNS,
        "tipo_documento",
        *LOCATION_NAME_COLUMNS,
    )
    is_extracted = col("kept") > 0
    group_counts = (
        join_locations(package_counts, workspace, "left")
        .groupBy(*group_keys, STATUS_COLUMN)
        .agg(
            sum_counts("matches").alias("matches"),
            sum_counts("external", ~customers.is_test_city()).alias("kept"),
        )
        .groupBy(*group_keys)
        .agg(
            sum_counts("matches").alias("matches"),
            sum_counts("kept").alias("kept"),
            count_if(is_extracted).alias("extracted"),
            count_if(is_extracted & customers.is_pivotable()).alias("pivoted"),
        )
    )
    source_counts = package_counts.select("dataposicao", "packages")
    in_pivot = col("pivoted") > 0
    is_bookkeeping = customers.is_bookkeeping()
    return (
        union_by_name([source_counts, group_counts])
        .groupBy(col("dataposicao").alias("data"))
        .agg(
            sum_counts("packages").alias("packages"),
            sum_counts("matches").alias("matches"),
            (sum_counts("matches") - sum_counts("kept")).alias("name_excluded"),
            sum_counts("extracted").alias("extract_rows"),
            (sum_counts("extracted") - sum_counts("pivoted")).alias("null_dropped"),
            count_if(in_pivot).alias("pivot_rows"),
            count_if(in_pivot & is_bookkeeping).alias("list_excluded"),
            count_if(in_pivot & ~is_bookkeeping).alias("final_rows"),
        )
    )


def revenue_leakage_audit(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile invoiced amounts with reported revenue by month.

    ``fate`` is the first category an invoice matches, in this order: ``no_date``, ``equipment``,
    ``reinstalment``, ``no_city``, ``no_region``, ``no_customer``, ``multiplied``, ``counted``.
    """
    workspace = Workspace(spark, source, warehouse)
    crm_customers = workspace.read("clientes")
    customer_counts = (
        select_customer_attributes(crm_customers)
        .groupBy(*CUSTOMER_KEY)
        .agg(count("*").alias("owners"))
    )
    location_counts = (
        join_regions(workspace.read("cidade"), workspace, "left")
        .groupBy("codigodacidade")
        .agg(count("id_regional_crm").alias("places"))
    )
    invoice_totals = (
        lookup_join(
            workspace.read("docreceber"),
            customer_counts,
            CUSTOMER_KEY,
            sized_like=crm_customers,
        )
        .groupBy(
            month_start("d_datafaturamento").alias("mes"),
            is_flag_unset("boletoequipamento").alias("not_equipment"),
            is_flag_unset("reparcelamento").alias("not_reinstalment"),
            "codigodacidade",
            "owners",
        )
        .agg(count("*").alias("invoices"), F.sum("valordocumento").alias("amount"))
    )
    join_fanout = col("owners") * col("places")
    outcome = (
        when(isnull("mes"), "no_date")
        .when(~col("not_equipment"), "equipment")
        .when(~col("not_reinstalment"), "reinstalment")
        .when(isnull("places"), "no_city")
        .when(col("places") == 0, "no_region")
        .when(isnull("owners"), "no_customer")
        .when(join_fanout > 1, "multiplied")
        .otherwise("counted")
    )
    is_reported = col("fate").isin("multiplied", "counted")
    return (
        invoice_totals.join(
            broadcast_if_small(location_counts), "codigodacidade", "left"
        )
        .withColumn("fate", outcome)
        .groupBy("mes", "fate")
        .agg(
            F.sum("invoices").alias("invoices"),
            total("amount").alias("source_amount"),
            total(col("amount") * join_fanout, is_reported).alias("reported_amount"),
        )
    )
