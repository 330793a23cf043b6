"""CRM billing breakdowns and reconciliations against the ledger and contracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, isnotnull, isnull, when

from tallyhouse import rules
from tallyhouse.functions.dates import in_calendar
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    prorate,
    safe_divide,
    total,
)
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.filters import in_months
from tallyhouse.periods import Calendar
from tallyhouse.plans.crm.links import (
    CUSTOMER_KEY,
    filter_billable_invoices,
    select_contract_owners,
)
from tallyhouse.plans.crm.positions import SnapshotCalendar, get_active_positions
from tallyhouse.plans.crm.revenue import monthly_revenue
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.plans.masterdata import with_warehouse_id
from tallyhouse.workspace import Workspace


def get_city_billing(workspace: Workspace) -> DataFrame:
    """Return the monthly revenue rows whose CRM city maps to a warehouse ``id_cidade``."""
    revenue = monthly_revenue(workspace.read("docreceber"), workspace)
    with_city_id = with_warehouse_id(revenue, workspace.read("dim_membros"), "cidade")
    return with_city_id.filter("id_cidade IS NOT NULL").select(
        "mes", "id_cidade", "tipo_documento", "valor_total"
    )


def revenue_share(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each taxpayer type's share of invoices and revenue per CRM city and month."""
    workspace = Workspace(spark, source, warehouse)
    by_taxpayer_type = (
        monthly_revenue(workspace.read("docreceber"), workspace)
        .groupBy("mes", "id_cidade_crm", "tipo_documento")
        .agg(
            F.sum("qtd_docs").alias("qtd_docs"),
            total("valor_total").alias("valor_total"),
        )
    )
    city_month_window = Window.partitionBy("mes", "id_cidade_crm")
    return by_taxpayer_type.withColumns(
        {
            "docs_share": safe_divide(
                "qtd_docs", F.sum("qtd_docs").over(city_month_window)
            ),
            "value_share": safe_divide(
                "valor_total", F.sum("valor_total").over(city_month_window)
            ),
            "average_invoice": safe_divide("valor_total", "qtd_docs"),
        }
    )


def billing_vs_ledger(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    tolerance_percent: int = 5
) -> DataFrame:
    """Reconcile each city's monthly CRM billing with the revenue booked in the ledger.

    ``verdict`` is ``ledger_only``, ``crm_only``, ``agrees`` (within the tolerance) or ``differs``.
    """
    workspace = Workspace(spark, source, warehouse)
    entries = read_booked_entries(workspace, "natureza", "id_cidade")
    revenue = entries.filter(
        isnotnull("id_cidade") & (col("natureza") == rules.REVENUE)
    )
    inputs = [
        revenue.select("mes", "id_cidade", "valor"),
        get_city_billing(workspace).filter(in_calendar("mes", Calendar.of(spark))),
    ]
    booked = total("valor")
    billed = total("valor_total")
    reconciliation_status = (
        when(count("tipo_documento") == 0, "ledger_only")
        .when(count("valor") == 0, "crm_only")
        .when(
            F.abs(booked - billed) * 100 <= F.abs(billed) * tolerance_percent, "agrees"
        )
        .otherwise("differs")
    )
    return (
        union_by_name(inputs)
        .groupBy("mes", "id_cidade")
        .agg(
            booked.alias("booked"),
            billed.alias("billed"),
            (booked - billed).cast(TOTAL_TYPE).alias("difference"),
            reconciliation_status.alias("verdict"),
        )
    )


def ledger_split_by_taxpayer(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Allocate each city's monthly ledger amounts to individuals and companies by billing share.

    The rounding remainder goes to individuals, so the allocations sum exactly. An amount stays
    ``unallocated`` if the city billed nothing that month or either type's billing is negative.
    """
    workspace = Workspace(spark, source, warehouse)
    ledger_totals = (
        read_booked_entries(workspace, "natureza", "id_cidade")
        .groupBy("mes", "id_cidade", "natureza")
        .agg(total("valor").alias("valor"))
    )
    is_company = col("tipo_documento") == rules.COMPANY
    billing = (
        get_city_billing(workspace)
        .groupBy("mes", "id_cidade")
        .agg(
            total("valor_total", ~is_company).alias("persons"),
            total("valor_total", is_company).alias("companies"),
        )
    )
    amount = col("valor")
    individual_total = col("persons")
    company_total = col("companies")
    can_allocate = (
        (individual_total >= 0)
        & (company_total >= 0)
        & (individual_total + company_total > 0)
    )
    allocated = ledger_totals.join(billing, ["mes", "id_cidade"], "left").withColumn(
        "share",
        when(
            can_allocate,
            prorate(amount, company_total, individual_total + company_total),
        ),
    )
    return allocated.select(
        *ledger_totals.columns,
        zero_if_null(amount - col("share")).alias("valor_cpf"),
        zero_if_null("share").alias("valor_cnpj"),
        zero_if_null(when(isnull("share"), amount)).alias("unallocated"),
    )


def contracted_vs_billed(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find customers whose monthly invoiced amount differs from their contracted amount.

    The expected amount is the value of the contracts active at the previous month's close.
    ``finding`` is ``unbilled``, ``uncontracted``, ``underbilled`` or ``overbilled``.
    """
    workspace = Workspace(spark, source, warehouse)
    packages = workspace.read("pacotesdiarios")
    snapshot_pairs = SnapshotCalendar.of(packages).monthly_steps
    positions = get_active_positions(
        packages, [earlier for earlier, _ in snapshot_pairs]
    )
    customer_positions = positions.join(
        select_contract_owners(workspace.read("contratos")), "idcontrato"
    )
    in_billing_months = in_months(
        "d_datafaturamento", [later for _, later in snapshot_pairs]
    )
    invoices = filter_billable_invoices(
        workspace.read("docreceber").filter(in_billing_months)
    )
    inputs = [
        customer_positions.select(
            add_months("mes", 1).alias("mes"), *CUSTOMER_KEY, "valor"
        ),
        invoices.select("mes", *CUSTOMER_KEY, "valordocumento"),
    ]
    expected = total("valor")
    billed = total("valordocumento")
    finding = (
        when(count("valor") == count("*"), "unbilled")
        .when(count("valor") == 0, "uncontracted")
        .when(billed < expected, "underbilled")
        .otherwise("overbilled")
    )
    return (
        union_by_name(inputs)
        .dropna(subset=CUSTOMER_KEY)
        .groupBy("mes", *CUSTOMER_KEY)
        .agg(
            expected.alias("expected"),
            billed.alias("billed"),
            (billed - expected).cast(TOTAL_TYPE).alias("difference"),
            finding.alias("finding"),
        )
        .filter("difference != 0")
        .withColumnsRenamed({"codigodacidade": "cidade", "cliente": "codigocliente"})
    )
