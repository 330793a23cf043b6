"""Upsert members into the flat dimensions.

Each dimension has its own warehouse table, and a merge publishes a new version of each table it
changes. Subsequent jobs on the same warehouse read that version, so a load that was rejected
because of a missing member succeeds when rerun.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import folded, label, tidy
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.glossary import get_distinct_values
from tallyhouse.operators.merge import find_changed_partitions, assign_surrogate_keys
from tallyhouse.plans.ledger.entries import account
from tallyhouse.plans.masterdata import classify_accounts, filter_members
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import LABEL_DIMENSIONS, PLACE_DIMENSIONS
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace


def publish_members(
    merged: DataFrame, dimensions: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Publish changed or unpublished dimensions and return the members of all ``dimensions``."""
    merged = materialize(filter_members(merged, *dimensions))
    existing = filter_members(workspace.read("dim_membros"), *dimensions)
    changed = find_changed_partitions(
        existing, merged.select(existing.columns), "dimensao"
    )
    write_tasks = []
    for dimension in dimensions:
        table = workspace.dimension(f"dim_{dimension}")
        if dimension in changed or table.latest_version() is None:
            columns = (f"id_membro AS id_{dimension}", "nome", "id_crm")
            members = filter_members(merged, dimension).selectExpr(*columns)
            write_tasks.append(partial(table.publish, members))
    run_concurrently(workspace.spark, *write_tasks)
    return merged


def get_distinct_labels(entries: DataFrame, chart: DataFrame) -> DataFrame:
    """Return the distinct non-empty labels used by the entries as ``dimensao`` and ``nome``."""
    accounts = get_distinct_values(entries, "conta").select(
        account("spelling").alias("conta")
    )
    classified = classify_accounts(accounts, chart).withColumn("conta", label("conta"))
    labels = classified.unpivot([], list(LABEL_DIMENSIONS), "dimensao", "nome")
    return labels.filter("nome != ''").distinct()


def merge_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return existing members with their ``previous_id``, plus a new member per unmatched label."""
    existing_labels = members.select("dimensao", label("nome").alias("nome"))
    new_labels = labels.join(existing_labels, ["dimensao", "nome"], "left_anti")
    new_members = assign_surrogate_keys(
        new_labels, ["dimensao", "nome"], members, "id_membro"
    )
    return union_by_name(
        [members.withColumn("previous_id", col("id_membro")), new_members]
    )


def label_dimension_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Add the accounts, lines, sub-lines and natures used in the ledger to their dimensions.

    Returns those four dimensions after the merge; ``previous_id`` is null for new members.
    """
    workspace = Workspace(spark, source, warehouse)
    labels = get_distinct_labels(
        workspace.read("lancamentos"), workspace.read("plano_contas")
    )
    merged = merge_labels(workspace.read("dim_membros"), labels)
    return publish_members(merged, LABEL_DIMENSIONS, workspace).select(
        "dimensao", label("nome").alias("member_label"), "previous_id", "id_membro"
    )


def get_crm_places(cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Return CRM cities and regions as ``dimensao``, ``id_crm`` and a cleaned ``crm_name``."""
    places = [
        cities.selectExpr(
            "'cidade' AS dimensao", "id AS id_crm", "nomedacidade AS crm_name"
        ),
        regions.selectExpr(
            "'regional' AS dimensao", "id AS id_crm", "descricao AS crm_name"
        ),
    ]
    return union_by_name(places).withColumn("crm_name", tidy("crm_name"))


def merge_places(members: DataFrame, places: DataFrame) -> DataFrame:
    """Upsert CRM places into ``members``, updating only names that differ after normalization."""
    keys = ["dimensao", "id_crm"]
    name_changed = (col("crm_name") != "") & (folded("crm_name") != folded("nome"))
    joined = members.join(places, keys, "left").withColumn("renamed", name_changed)
    existing = joined.selectExpr(
        "id_membro",
        "dimensao",
        "if(renamed, crm_name, nome) AS nome",
        "id_crm",
        "id_membro AS previous_id",
        "if(renamed, 'updated', 'kept') AS outcome",
    )
    new_places = places.join(members.select(keys), keys, "left_anti").selectExpr(
        *keys, "crm_name AS nome", "'inserted' AS outcome"
    )
    return union_by_name(
        [existing, assign_surrogate_keys(new_places, keys, members, "id_membro")]
    )


def geography_dimension_upsert(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert CRM cities and regions into their dimensions. Members are never deleted.

    Returns both merged dimensions, with each member marked ``kept``, ``updated`` or ``inserted``.
    """
    workspace = Workspace(spark, source, warehouse)
    places = get_crm_places(workspace.read("cidade"), workspace.read("regional"))
    merged = merge_places(workspace.read("dim_membros"), places)
    return publish_members(merged, PLACE_DIMENSIONS, workspace).select(
        "dimensao", "id_crm", "previous_id", "nome", "outcome", "id_membro"
    )
