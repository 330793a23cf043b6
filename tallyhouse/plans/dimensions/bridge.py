"""The SCD Type 2 bridge table ``dim_regional_cidade``, which maps cities to regions over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse import rules
from tallyhouse.functions.dates import date_key
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.history import build_scd2_history, join_as_of
from tallyhouse.operators.joins import (
    keep_last_per_key,
    lookup_join,
    drop_ambiguous_keys,
)
from tallyhouse.operators.merge import assign_surrogate_keys
from tallyhouse.periods import DateLike, as_day
from tallyhouse.plans import masterdata
from tallyhouse.plans.crm.links import join_regions
from tallyhouse.plans.ledger.entries import enrich_entries, parse_entries
from tallyhouse.plans.ledger.fact import fact_table, stored_fact
from tallyhouse.sources.schemas import PLACE_DIMENSIONS
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace

BRIDGE_TABLE = "dim_regional_cidade"


def bridge_history_rebuild(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild and publish contiguous, non-overlapping versions from the bridge's start dates.

    Stored end dates and current flags are ignored, and redundant versions are dropped. Facts that
    reference a dropped version are remapped to its successor, as recorded in
    ``control/bridge_successors``. A referenced version with no successor is retained in the bridge
    but is not valid for any date.
    """
    workspace = Workspace(spark, source, warehouse)
    bridge = workspace.read(BRIDGE_TABLE)
    history = build_scd2_history(bridge, "id_cidade", "id_regional", "id_regcid")
    versions = history.withColumn("id_tempo", date_key("vigente_de"))
    fact_table(workspace).finish_rewrite()
    if fact_table(workspace).has_files():
        successors_table = workspace.versioned("control/bridge_successors")
        successors = successors_table.publish(find_successor_versions(bridge, history))
        versions = union_by_name([versions, _remap_fact_keys(successors, workspace)])
    published = workspace.dimension(BRIDGE_TABLE).publish(versions)
    return published.dropna(subset="vigente_de").drop("id_tempo")


def find_successor_versions(bridge: DataFrame, history: DataFrame) -> DataFrame:
    """Map each dropped version to a retained ``successor`` with the same city and region, if any.

    The successor is the latest version starting on or before the dropped version's start date,
    falling back to the latest version overall.
    """
    join_keys = ["id_cidade", "id_regional"]
    retained = history.selectExpr(
        *join_keys, "id_regcid AS successor", "vigente_de AS start"
    )
    candidates = bridge.join(history, "id_regcid", "left_anti").join(
        retained, join_keys, "left"
    )
    priority_expr = "start <= vigente_de AS fits"
    ranked = candidates.selectExpr(
        "id_regcid", *join_keys, priority_expr, "start", "successor"
    )
    return keep_last_per_key(ranked, ["id_regcid", *join_keys], ["fits", "start"]).drop(
        "fits", "start"
    )


def _remap_fact_keys(successors: DataFrame, workspace: Workspace) -> DataFrame:
    """Remap fact keys to their successors and return referenced versions with no successor."""
    table = fact_table(workspace)
    fact = stored_fact(workspace)
    keys_by_month = fact.select("id_regcid", *table.partition_by).distinct()
    referenced = materialize(keys_by_month.join(successors, "id_regcid"))
    partitions = table.partitions_of(referenced.filter("successor IS NOT NULL"))
    rows = lookup_join(
        fact.filter(table.partition_name().isin(partitions)), successors, "id_regcid"
    )
    remapped = rows.withColumn("id_regcid", coalesce("successor", "id_regcid"))
    table.rewrite(remapped.select(fact.columns), partitions)
    unmatched = referenced.filter("successor IS NULL")
    columns = "id_regcid", "id_cidade", "id_regional", "false AS flag_atual"
    return unmatched.selectExpr(*columns).distinct()


def get_crm_assignments(workspace: Workspace) -> DataFrame:
    """Return the CRM's city-to-region assignments as warehouse keys.

    Only cities with exactly one region are included, and both must exist in the warehouse.
    """
    cities = workspace.read("cidade").selectExpr(
        "id AS id_cidade_crm", "codigo_regional"
    )
    city_regions = join_regions(cities, workspace, "inner").select(
        "id_cidade_crm", "id_regional_crm"
    )
    assignments = drop_ambiguous_keys(city_regions, "id_cidade_crm")
    for dimension in PLACE_DIMENSIONS:
        assignments = masterdata.with_warehouse_id(
            assignments, workspace.read("dim_membros"), dimension
        )
    return assignments.select("id_cidade", "id_regional").dropna()


def merge_versions(
    bridge: DataFrame, assignments: DataFrame, effective: date
) -> DataFrame:
    """Insert a version for each new or changed assignment and expire the city's current ones."""
    keys = ["id_cidade", "id_regional"]
    changes = assignments.join(
        masterdata.get_current_regions(bridge), keys, "left_anti"
    )
    should_expire = col("flag_atual") & col("changes")
    flagged = bridge.join(
        changes.selectExpr("id_cidade", "true AS changes"), "id_cidade", "left"
    )
    existing_versions = flagged.withColumns(
        {
            "previous_id": col("id_regcid"),
            "vigente_ate": when(should_expire, effective - timedelta(days=1)).otherwise(
                col("vigente_ate")
            ),
            "flag_atual": when(should_expire, False).otherwise(col("flag_atual")),
            "outcome": when(should_expire, "closed").otherwise("kept"),
        }
    )
    new_versions = assign_surrogate_keys(
        changes, keys, bridge, "id_regcid"
    ).withColumns(
        {
            "id_tempo": date_key(lit(effective)),
            "vigente_de": lit(effective),
            "flag_atual": lit(True),
            "outcome": lit("opened"),
        }
    )
    return union_by_name([existing_versions.drop("changes"), new_versions])


def bridge_version_merge(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    effective: DateLike = rules.CLOSING_DAY + timedelta(days=1),
) -> DataFrame:
    """Merge the CRM's current city-to-region assignments into the bridge as of ``effective``.

    Returns the published bridge, with each version marked ``kept``, ``closed`` or ``opened``.
    """
    workspace = Workspace(spark, source, warehouse)
    merged = merge_versions(
        workspace.read(BRIDGE_TABLE), get_crm_assignments(workspace), as_day(effective)
    )
    table = workspace.dimension(BRIDGE_TABLE)
    if (
        table.latest_version() is None
        or not merged.filter("outcome != 'kept'").isEmpty()
    ):
        merged = table.publish(merged)
    return merged.select(
        "previous_id",
        "id_cidade",
        "id_regional",
        "vigente_de",
        "vigente_ate",
        "flag_atual",
        "outcome",
        "id_regcid",
    )


def ledger_region_as_of(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Join each ledger entry to its city's region as of the entry date.

    If versions overlap, the one with the latest start date is used and ``valid_versions`` holds
    the number of matches.
    """
    workspace = Workspace(spark, source, warehouse)
    entries = parse_entries(
        enrich_entries(workspace.read("lancamentos"), workspace, "id_cidade")
    )
    dated_entries = entries.select("arquivo", "linha", "data", "id_cidade", "valor")
    return join_as_of(
        dated_entries,
        masterdata.build_region_intervals(workspace.read(BRIDGE_TABLE)),
        "id_cidade",
        "data",
    )
