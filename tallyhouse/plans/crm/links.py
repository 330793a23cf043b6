"""Joins from CRM records to their customer, city and region.

The CRM has duplicate customer and city keys, and every match counts. To avoid fanning out
packages and invoices, duplicates are counted per key and applied after aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from tallyhouse import rules
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.taxpayer import normalize_tax_id, taxpayer_type
from tallyhouse.functions.text import contains_any
from tallyhouse.operators.filters import is_flag_unset
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.workspace import Workspace

STATUS_COLUMN = "descricaosituacaocontrato"
CUSTOMER_KEY = ("codigodacidade", "cliente")
LOCATION_ID_COLUMNS = ("id_regional_crm", "id_cidade_crm")
LOCATION_NAME_COLUMNS = ("regional", "cidade")


def is_billable() -> Column:
    """Match revenue invoices: dated, and neither an equipment charge nor a rescheduled payment."""
    has_billing_date = isnotnull("d_datafaturamento")
    return (
        has_billing_date
        & is_flag_unset("boletoequipamento")
        & is_flag_unset("reparcelamento")
    )


def filter_billable_invoices(invoices: DataFrame) -> DataFrame:
    """Filter to billable invoices and add the billing month as ``mes``."""
    return invoices.filter(is_billable()).withColumn(
        "mes", month_start("d_datafaturamento")
    )


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select each customer row's key, taxpayer type and ``internal`` account flag."""
    return customers.select(
        col("cidade").alias("codigodacidade"),
        col("codigocliente").alias("cliente"),
        taxpayer_type(normalize_tax_id("cpf_cnpj")).alias("tipo_documento"),
        contains_any("nome", rules.INTERNAL_CUSTOMER_KEYWORDS).alias("internal"),
    )


def join_customers(df: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Join to customer counts by taxpayer type, producing at most two rows per input row.

    ``matches`` counts the customer rows of that type, and ``external`` counts the non-internal ones.
    """
    customer_counts = (
        select_customer_attributes(customers)
        .groupBy(*CUSTOMER_KEY, "tipo_documento")
        .agg(count("*").alias("matches"), count_if(~col("internal")).alias("external"))
    )
    return lookup_join(df, customer_counts, CUSTOMER_KEY, how, sized_like=customers)


def select_contract_owners(contracts: DataFrame) -> DataFrame:
    """Select each ``idcontrato`` with its owner's city code and customer code."""
    return contracts.selectExpr(
        "id AS idcontrato", "cidade AS codigodacidade", "codigodocliente AS cliente"
    )


def select_contract_cities(contracts: DataFrame) -> DataFrame:
    """Select each ``idcontrato`` with its city code, ``cidade``."""
    return contracts.selectExpr("id AS idcontrato", "cidade")


def join_locations(df: DataFrame, workspace: Workspace, how: str) -> DataFrame:
    """Join aggregated rows on ``codigodacidade`` to every matching CRM city and its regions."""
    cities = workspace.read("cidade").selectExpr(
        "codigodacidade",
        "id AS id_cidade_crm",
        "nomedacidade AS cidade",
        "codigo_regional",
    )
    with_cities = df.join(broadcast_if_small(cities), "codigodacidade", how)
    return join_regions(with_cities, workspace, how)


def join_regions(df: DataFrame, workspace: Workspace, how: str) -> DataFrame:
    """Join on ``codigo_regional`` to every matching CRM region."""
    regions = workspace.read("regional").selectExpr(
        "codigo AS codigo_regional", "id AS id_regional_crm", "descricao AS regional"
    )
    return df.join(broadcast_if_small(regions), "codigo_regional", how)
