"""Parsing and enrichment of raw ledger entries: date, amount, account, city and dimension keys."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallyhouse import rules
from tallyhouse.functions.dates import in_calendar, month_start, parse_day
from tallyhouse.functions.money import parse_amount
from tallyhouse.functions.text import drop_float_suffix, folded, replace_aliases, tidy
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.glossary import DistinctValueLookup
from tallyhouse.operators.joins import lookup_join, drop_ambiguous_keys
from tallyhouse.periods import Calendar
from tallyhouse.plans import masterdata
from tallyhouse.plans.units import Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import LABEL_DIMENSIONS
from tallyhouse.workspace import Workspace

ACCOUNT_ATTRIBUTES = (
    *LABEL_DIMENSIONS,
    *(f"id_{dimension}" for dimension in LABEL_DIMENSIONS),
)
CITY_ATTRIBUTES = ("city_name", "id_cidade", "id_regcid", "id_regional")


def build_workbook_feed(*master_tables: str) -> Feed:
    """Build the per-workbook ledger feed for a job that also depends on the given master tables."""
    comment_columns = ("historico", "observacao")
    return Feed(
        "lancamentos",
        lambda: col("arquivo"),
        "recebido_em",
        master_tables,
        comment_columns,
    )


def account(cell: str) -> Column:
    """Normalize the account in a raw column. Accounts are case-sensitive."""
    return tidy(drop_float_suffix(cell))


def city_name(cell: str) -> Column:
    """Normalize the city name in a raw column and resolve aliases."""
    return replace_aliases(folded(cell), rules.CITY_ALIASES)


def is_out_of_scope() -> Column:
    """Return whether to drop an entry because its city is unmatched and listed as out of scope."""
    return isnull("id_cidade") & col("city_name").isin(*rules.OUT_OF_SCOPE_CITIES)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's date (``data``) and amount (``valor``), null where parsing fails."""
    return with_pushdown_barrier(
        entries, data=parse_day("data_lancamento"), valor=parse_amount("total_re")
    )


def is_booked(calendar: Calendar) -> Column:
    """Return whether a parsed entry has an amount and a date within the calendar."""
    return isnotnull("valor") & isnotnull("data") & in_calendar("data", calendar)


def filter_booked(entries: DataFrame) -> DataFrame:
    """Return the booked entries, with ``data``, ``valor`` and the month ``mes`` added."""
    calendar = Calendar.of(entries.sparkSession)
    return (
        parse_entries(entries)
        .filter(is_booked(calendar))
        .withColumn("mes", month_start("data"))
    )


def read_booked_entries(workspace: Workspace, *attributes: str) -> DataFrame:
    """Read the booked ledger entries with the requested :func:`enrich_entries` attributes."""
    return filter_booked(
        enrich_entries(workspace.read("lancamentos"), workspace, *attributes)
    )


def enrich_entries(
    entries: DataFrame, workspace: Workspace, *attributes: str
) -> DataFrame:
    """Add the requested account and city attributes without dropping or duplicating entries.

    Account attributes: ``conta``, the labels ``natureza``, ``item`` and ``detalhe``, and
    ``id_item``, ``id_natureza``, ``id_detalhe`` and ``id_conta``. City attributes: ``city_name``,
    ``id_cidade``, ``id_regcid`` and ``id_regional``.
    """
    unknown = set(attributes).difference(ACCOUNT_ATTRIBUTES, CITY_ATTRIBUTES)
    if unknown:
        raise ValueError(f"ledger entries have no attributes {sorted(unknown)}")
    lookup_builders = []
    for column, add_attributes, available in (
        ("conta", _add_account_attributes, ACCOUNT_ATTRIBUTES),
        ("cidade_apos_rateio", _add_city_attributes, CITY_ATTRIBUTES),
    ):
        if requested := [name for name in attributes if name in available]:
            enrich = partial(add_attributes, workspace=workspace, wanted=requested)
            lookup_builders.append(
                partial(DistinctValueLookup, entries, column, enrich, requested)
            )
    for lookup in run_concurrently(workspace.spark, *lookup_builders):
        entries = lookup.apply(entries)
    return entries


def _add_account_attributes(
    rows: DataFrame, workspace: Workspace, wanted: Collection[str]
) -> DataFrame:
    rows = rows.withColumn("conta", account("spelling"))
    if set(wanted) - {"conta", "id_conta"}:
        rows = masterdata.classify_accounts(rows, workspace.read("plano_contas"))
    for dimension in LABEL_DIMENSIONS:
        if f"id_{dimension}" in wanted:
            rows = masterdata.with_member_id(
                rows, workspace.read("dim_membros"), dimension
            )
    return rows


def _add_city_attributes(
    rows: DataFrame, workspace: Workspace, wanted: Collection[str]
) -> DataFrame:
    rows = rows.withColumn("city_name", city_name("spelling"))
    if set(wanted) - {"city_name"}:
        cities = masterdata.get_city_names(workspace.read("dim_membros"))
        rows = lookup_join(rows, drop_ambiguous_keys(cities, "city_name"), "city_name")
    if set(wanted) - {"city_name", "id_cidade"}:
        regions = masterdata.get_current_regions(workspace.read("dim_regional_cidade"))
        rows = lookup_join(rows, regions, "id_cidade")
    return rows
