"""Many-to-one lookups against manually maintained master data.

Master data contains duplicate keys. The chart of accounts is deduplicated by row position;
elsewhere an ambiguous key is left unmatched, so it yields a null id instead of a double-counted
amount.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import calendar_key
from tallyhouse.functions.text import folded, label, tidy
from tallyhouse.operators.history import build_validity_intervals
from tallyhouse.operators.joins import (
    broadcast_if_small,
    keep_last_per_key,
    lookup_join,
    drop_ambiguous_keys,
)
from tallyhouse.periods import Calendar
from tallyhouse.workspace import Workspace


def filter_members(members: DataFrame, *dimensions: str) -> DataFrame:
    """Return the members of the given dimensions."""
    return members.filter(col("dimensao").isin(*dimensions))


def clean_chart(chart: DataFrame, clean: Callable[[str], Column] = label) -> DataFrame:
    """Normalize each chart row's account and apply ``clean`` to its nature, line and sub-line."""
    return chart.select(
        "linha",
        tidy("conta").alias("conta"),
        clean("natureza").alias("natureza"),
        clean("item_da_dre").alias("item"),
        clean("detalhes_do_item_da_dre").alias("detalhe"),
    )


def build_chart_lookup(
    chart: DataFrame, clean: Callable[[str], Column] = label
) -> DataFrame:
    """Clean and deduplicate the chart, keeping the last row in the sheet for each account."""
    return keep_last_per_key(clean_chart(chart, clean), ["conta"], ["linha"])


def classify_accounts(
    df: DataFrame, chart: DataFrame, clean: Callable[[str], Column] = label
) -> DataFrame:
    """Add the ``natureza``, ``item`` and ``detalhe`` of account ``conta``; null if unmatched."""
    return lookup_join(df, build_chart_lookup(chart, clean).drop("linha"), "conta")


def with_member_id(df: DataFrame, members: DataFrame, dimension: str) -> DataFrame:
    """Add ``id_<dimension>`` by joining column ``dimension`` to member names on the normalized label."""
    member_lookup = filter_members(members, dimension).select(
        label("nome").alias("_label"), col("id_membro").alias(f"id_{dimension}")
    )
    with_join_key = df.withColumn("_label", label(dimension))
    return lookup_join(
        with_join_key, drop_ambiguous_keys(member_lookup, "_label"), "_label"
    ).drop("_label")


def get_city_names(members: DataFrame) -> DataFrame:
    """Return each warehouse city's ``id_cidade`` and normalized ``city_name``."""
    return filter_members(members, "cidade").select(
        col("id_membro").alias("id_cidade"), folded("nome").alias("city_name")
    )


def get_current_regions(bridge: DataFrame) -> DataFrame:
    """Return ``id_regcid`` and ``id_regional`` for each city with exactly one current version."""
    current_versions = bridge.filter("flag_atual").select(
        "id_cidade", "id_regcid", "id_regional"
    )
    return drop_ambiguous_keys(current_versions, "id_cidade")


def with_warehouse_id(df: DataFrame, members: DataFrame, dimension: str) -> DataFrame:
    """Add the warehouse key ``id_<dimension>`` by looking up the CRM key ``id_<dimension>_crm``."""
    crm_key = f"id_{dimension}_crm"
    id_mapping = filter_members(members, dimension).selectExpr(
        f"id_crm AS {crm_key}", f"id_membro AS id_{dimension}"
    )
    return df.join(
        broadcast_if_small(drop_ambiguous_keys(id_mapping, crm_key)), crm_key, "left"
    )


def with_calendar_key(
    df: DataFrame, date_column: str, workspace: Workspace
) -> DataFrame:
    """Add ``id_tempo`` from the stored ``dim_tempo``, falling back to the session's calendar."""
    date_dimension = workspace.stored_calendar()
    if date_dimension is None:
        return df.withColumn(
            "id_tempo", calendar_key(date_column, Calendar.of(workspace.spark))
        )
    return lookup_join(
        df, date_dimension.withColumnRenamed("data", date_column), date_column
    )


def build_region_intervals(bridge: DataFrame) -> DataFrame:
    """Build non-overlapping date intervals per city, each with the version in effect."""
    return build_validity_intervals(bridge, "id_cidade", "id_regcid", ["id_regional"])
