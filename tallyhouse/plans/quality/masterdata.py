"""Data quality checks for manually maintained master data, weighted by affected ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import label, tidy
from tallyhouse.operators.checks import profile_key_uniqueness, sum_counts
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.fuzzy import edit_distance_join
from tallyhouse.operators.history import is_valid_version, join_as_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import Calendar
from tallyhouse.plans import masterdata
from tallyhouse.plans.ledger.entries import read_booked_entries, enrich_entries
from tallyhouse.sources.schemas import LABEL_DIMENSIONS, PLACE_DIMENSIONS
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace


def lookup_key_uniqueness(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Check that each of the eight lookups has unique join keys, normalized as in the jobs."""
    read = Workspace(spark, source, warehouse).read
    members = read("dim_membros")
    label_members = masterdata.filter_members(members, *LABEL_DIMENSIONS)
    location_members = masterdata.filter_members(members, *PLACE_DIMENSIONS)
    lookups = {
        "customer": read("clientes").select("cidade", "codigocliente"),
        "crm_city": read("cidade").select("codigodacidade"),
        "crm_region": read("regional").select("codigo"),
        "chart": read("plano_contas").select(tidy("conta").alias("conta")),
        "bridge": read("dim_regional_cidade").filter("flag_atual").select("id_cidade"),
        "city_name": masterdata.get_city_names(members).select("city_name"),
        "label": label_members.select("dimensao", label("nome").alias("label")),
        "crm_id": location_members.select("dimensao", "id_crm"),
    }
    return union_by_name(
        profile_key_uniqueness(keys).select(lit(name).alias("lookup"), "*")
        for name, keys in lookups.items()
    )


def chart_conflict_impact(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find chart of accounts rows silently overridden by a later row, and the amounts affected."""
    workspace = Workspace(spark, source, warehouse)
    chart = workspace.read("plano_contas")
    latest_mappings = masterdata.build_chart_lookup(chart).selectExpr(
        "conta", "linha AS winning_linha", "struct(natureza, item, detalhe) AS winner"
    )
    overridden = lookup_join(
        masterdata.clean_chart(chart), latest_mappings, "conta", "inner"
    ).filter("struct(natureza, item, detalhe) != winner")
    account_totals = (
        read_booked_entries(workspace, "conta")
        .groupBy("conta")
        .agg(count("*").alias("entries"), F.sum("valor").alias("valor"))
    )
    return overridden.join(account_totals, "conta", "left").select(
        "linha",
        "winning_linha",
        "conta",
        col("item").alias("old_item"),
        col("winner.item").alias("new_item"),
        expr("natureza != winner.natureza").alias("changes_natureza"),
        coalesce("entries", lit(0)).alias("entries"),
        zero_if_null("valor").alias("valor"),
    )


def city_alias_suggestions(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    max_distance: int = 2
) -> DataFrame:
    """Suggest the closest warehouse city, by edit distance, for each unmatched ledger city name.

    ``candidates`` counts the cities tied at the minimum distance; the lowest id breaks the tie.
    """
    workspace = Workspace(spark, source, warehouse)
    raw_name_counts = (
        workspace.read("lancamentos").groupBy("cidade_apos_rateio").count()
    )
    unmatched = (
        enrich_entries(
            materialize(raw_name_counts), workspace, "city_name", "id_cidade"
        )
        .filter("id_cidade IS NULL AND city_name != ''")
        .groupBy("city_name")
        .agg(F.sum("count").alias("entries"))
    )
    cities = masterdata.get_city_names(workspace.read("dim_membros"))
    cities = cities.withColumnRenamed("city_name", "suggested_name")
    candidates = edit_distance_join(
        unmatched, "city_name", cities, "suggested_name", max_distance
    )
    best_matches = (
        candidates.groupBy("city_name", "distance")
        .agg(
            F.min("id_cidade").alias("id_cidade"),
            min_by("suggested_name", "id_cidade").alias("suggested_name"),
            count("*").alias("candidates"),
        )
        .groupBy("city_name")
        .agg(
            F.min(
                struct("distance", "id_cidade", "suggested_name", "candidates")
            ).alias("best")
        )
    )
    return unmatched.join(best_matches, "city_name", "left").selectExpr(
        "city_name",
        "entries",
        "best.id_cidade",
        "best.suggested_name",
        "best.distance",
        "coalesce(best.candidates, 0) AS candidates",
    )


def bridge_validity_check(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Audit each city's region history for gaps, overlaps and incorrect current flags.

    ``exposed_entries`` counts the booked entries on dates with zero or multiple valid versions.
    """
    workspace = Workspace(spark, source, warehouse)
    bridge = workspace.read("dim_regional_cidade").filter("id_cidade IS NOT NULL")
    version_counts = bridge.groupBy("id_cidade").agg(
        count("*").alias("versions"),
        count_if("flag_atual").alias("current_rows"),
        count_if(~is_valid_version()).alias("invalid_rows"),
    )

    intervals = masterdata.build_region_intervals(bridge)
    start_day = unix_date(lit(Calendar.of(spark).first))
    end_day_exclusive = unix_date(lit(Calendar.of(spark).last)) + 1
    covered_days = greatest(
        least("span_end", end_day_exclusive) - greatest("span_start", start_day), lit(0)
    )
    coverage = intervals.select(
        "id_cidade",
        covered_days.alias("covered_days"),
        when(col("valid_versions") > 1, covered_days).alias("overlap_days"),
    )

    daily_counts = (
        read_booked_entries(workspace, "id_cidade").groupBy("id_cidade", "data").count()
    )
    affected_counts = (
        join_as_of(daily_counts, intervals, "id_cidade", "data")
        .filter("valid_versions != 1")
        .selectExpr("id_cidade", "count AS exposed_entries")
    )

    audit = (
        union_by_name([version_counts, coverage, affected_counts])
        .groupBy("id_cidade")
        .agg(
            *[
                sum_counts(name).alias(name)
                for name in ("versions", "current_rows", "invalid_rows")
            ],
            (end_day_exclusive - start_day - sum_counts("covered_days")).alias(
                "gap_days"
            ),
            *[
                sum_counts(name).alias(name)
                for name in ("overlap_days", "exposed_entries")
            ],
        )
    )
    is_valid = expr("current_rows = 1 AND invalid_rows + gap_days + overlap_days = 0")
    return audit.filter("versions > 0").withColumn("sound", is_valid)
