"""Dimension merge tests. New surrogate keys are arbitrary, so SQL comparisons exclude them."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse import rules
from tallyhouse.errors import SchemaError, ValidationError
from tallyhouse.plans.dimensions.bridge import (
    bridge_history_rebuild,
    bridge_version_merge,
)
from tallyhouse.plans.dimensions.calendar import calendar_dimension
from tallyhouse.plans.dimensions.chart import chart_workbook_import
from tallyhouse.plans.dimensions.members import (
    geography_dimension_upsert,
    label_dimension_upsert,
)
from tallyhouse.plans.ledger.layers import ledger_classify
from tests.samples import COMPANY_TABLES, entry
from tests.support import run_named_sql, collect_multiset, rows
from tests.workbook_builder import build_workbook


def assert_ids_are_stable(merge, spark, source, warehouse, first_run, table):
    """Assert existing IDs are kept, new IDs are unique and higher, and the merge is idempotent."""
    existing = pq.read_table(f"{source}/{table}.parquet")
    id_column = existing.column_names[0]
    max_id = max(existing[0].to_pylist())
    id_pairs = rows(first_run, "previous_id", id_column)
    new_ids = [new for old, new in id_pairs if old is None]
    assert all(old == new for old, new in id_pairs if old is not None)
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max_id

    second_run = merge(spark, source, warehouse)
    assert all(old == new for old, new in rows(second_run, "previous_id", id_column))
    assert collect_multiset(
        second_run.drop("previous_id", "outcome")
    ) == collect_multiset(first_run.drop("previous_id", "outcome"))


def test_label_merge(spark, awkward_source, warehouse):
    merged = label_dimension_upsert(spark, awkward_source, warehouse)
    assert collect_multiset(merged.drop("id_membro")) == Counter(
        run_named_sql(awkward_source, "merged_labels")
    )
    assert_ids_are_stable(
        label_dimension_upsert, spark, awkward_source, warehouse, merged, "dim_membros"
    )


def test_geography_merge(spark, awkward_source, warehouse):
    merged = geography_dimension_upsert(spark, awkward_source, warehouse)
    actual = merged.select("dimensao", "id_crm", "previous_id", "outcome", "nome")
    assert collect_multiset(actual) == Counter(
        run_named_sql(awkward_source, "merged_places")
    )
    assert_ids_are_stable(
        geography_dimension_upsert,
        spark,
        awkward_source,
        warehouse,
        merged,
        "dim_membros",
    )


def test_bridge_merge(spark, data_dir, warehouse):
    source = data_dir / "sf0.001"
    merged = bridge_version_merge(spark, source, warehouse)
    assert collect_multiset(merged.drop("id_regcid", "vigente_de")) == Counter(
        run_named_sql(source, "merged_bridge")
    )
    assert (
        merged.filter("outcome = 'opened' AND vigente_de != '2026-01-01'").count() == 0
    )
    assert_ids_are_stable(
        bridge_version_merge, spark, source, warehouse, merged, "dim_regional_cidade"
    )


def test_bridge_merge_closes_duplicate_current_rows_and_skips_ambiguous_region(
    spark, source
):
    valid_from = date(2022, 1, 1)
    valid_to = date(2025, 12, 31)
    source_dir = source(
        regional=[*COMPANY_TABLES["regional"], (3, 20, "VALE AGAIN")],
        dim_regional_cidade=[
            (1, 21, 11, None, valid_from, None, True),
            (2, 21, 11, None, None, None, True),
            (3, 21, 12, None, valid_from, None, None),
            (4, 22, 11, None, valid_from, None, True),
            (5, None, 11, None, valid_from, None, True),
        ],
    )
    assert rows(bridge_version_merge(spark, source_dir).drop("id_regcid")) == [
        (1, 21, 11, valid_from, valid_to, False, "closed"),
        (2, 21, 11, None, valid_to, False, "closed"),
        (3, 21, 12, valid_from, None, None, "kept"),
        (4, 22, 11, valid_from, None, True, "kept"),
        (5, None, 11, valid_from, None, True, "kept"),
        (None, 21, 11, date(2026, 1, 1), None, True, "opened"),
    ]


def test_imported_chart_is_used_and_invalid_charts_are_rejected(
    spark, source, warehouse, tmp_path
):
    source_dir = source()
    chart_path = tmp_path / "chart.xlsx"
    header = list(rules.CHART_HEADERS)
    chart_path.write_bytes(
        build_workbook(
            header, ["3.1 Fibra", "Old"], ["3.1  Fibra", "New", None, "Receita"]
        )
    )
    chart_workbook_import(spark, source_dir, warehouse, workbook=chart_path)
    for content, error in [
        (build_workbook(header[:2]), SchemaError),
        (b"", ValidationError),
    ]:
        chart_path.write_bytes(content)
        with pytest.raises(error):
            chart_workbook_import(spark, source_dir, warehouse, workbook=chart_path)
    classified = ledger_classify(spark, source_dir, warehouse)
    assert rows(classified, "item", "detalhe", "natureza") == [("New", "", "Receita")]


def test_label_and_geography_merges_share_id_sequence(spark, source, warehouse):
    source_dir = source(lancamentos=[entry(account="9.9 Nova")])
    label_ids = rows(label_dimension_upsert(spark, source_dir, warehouse), "id_membro")
    new_geo_members = geography_dimension_upsert(spark, source_dir, warehouse).filter(
        "previous_id IS NULL"
    )
    assert min(rows(new_geo_members, "id_membro")) > max(label_ids)


def test_bridge_rebuild_is_idempotent(spark, awkward_source, warehouse):
    first_run = rows(bridge_history_rebuild(spark, awkward_source, warehouse))
    assert rows(bridge_history_rebuild(spark, awkward_source, warehouse)) == first_run


def test_calendar_has_one_row_per_day_including_leap_day(spark, source, warehouse):
    source_dir = source(lancamentos=[entry(day="15/06/2024")])
    calendar_dimension(spark, source_dir, warehouse)
    calendar_dimension(spark, source_dir, warehouse)
    date_keys = rows(spark.read.parquet(f"{warehouse}/dim_tempo"), "id_tempo")
    assert len(date_keys) == len(set(date_keys)) == 366 + 365
