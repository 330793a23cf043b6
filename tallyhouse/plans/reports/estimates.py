"""Approximate invoice metrics for dashboards, trading bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from tallyhouse import rules
from tallyhouse.functions.money import AMOUNT_TYPE, from_cents, to_cents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.crm.links import (
    CUSTOMER_KEY,
    filter_billable_invoices,
    select_customer_attributes,
)
from tallyhouse.workspace import Workspace

# A theta sketch of 2**13 entries is exact up to that many customers, and beyond it has a
# standard error of 1.1%.
SKETCH_SIZE_BITS = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def build_customer_sketches(invoices: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of billed customers per city code and month."""
    return (
        filter_billable_invoices(invoices)
        .dropna(subset=CUSTOMER_KEY)
        .groupBy("mes", "codigodacidade")
        .agg(
            count("*").alias("invoices"),
            theta_sketch_agg(xxhash64(*CUSTOMER_KEY), SKETCH_SIZE_BITS).alias("sketch"),
        )
    )


def estimate_customers_by_grain(sketches: DataFrame) -> DataFrame:
    """Merge monthly city sketches into city and company-wide estimates by month and year."""
    grains = [
        struct(
            lit(f"{scope}_{period}").alias("grain"),
            trunc("mes", period).alias("period_start"),
            when(lit(scope == "city"), col("codigodacidade")).alias("codigodacidade"),
        )
        for scope in ("city", "all")
        for period in ("month", "year")
    ]
    merged_sketch = theta_union_agg("sketch", SKETCH_SIZE_BITS)
    return (
        sketches.select(inline(array(*grains)), "invoices", "sketch")
        .groupBy("grain", "period_start", "codigodacidade")
        .agg(
            F.sum("invoices").alias("invoices"),
            theta_sketch_estimate(merged_sketch).alias("customers"),
        )
    )


def approx_billed_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct billed customers at each grain."""
    workspace = Workspace(spark, source, warehouse)
    sketches = build_customer_sketches(workspace.read("docreceber"))
    return estimate_customers_by_grain(
        workspace.table("delivery/customer_sketches").replace(sketches)
    )


def approx_invoice_quantiles(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of invoice amounts per month and taxpayer type.

    Each invoice is counted once, as a company invoice if any matching customer row is a company.
    Every estimate is an observed amount; count, minimum and maximum are exact.
    """
    workspace = Workspace(spark, source, warehouse)
    customers = workspace.read("clientes")
    companies = (
        select_customer_attributes(customers)
        .filter(col("tipo_documento") == rules.COMPANY)
        .select(*CUSTOMER_KEY, "tipo_documento")
        .distinct()
    )
    invoices = filter_billable_invoices(workspace.read("docreceber")).filter(
        "valordocumento IS NOT NULL"
    )
    cents = to_cents("valordocumento")
    quantiles = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lookup_join(invoices, companies, CUSTOMER_KEY, sized_like=customers)
        .fillna({"tipo_documento": rules.PERSON})
        .groupBy("mes", "tipo_documento")
        .agg(
            count("*").alias("invoices"),
            F.min("valordocumento").alias("minimum"),
            F.max("valordocumento").alias("maximum"),
            *[
                from_cents(quantiles[index]).cast(AMOUNT_TYPE).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )
