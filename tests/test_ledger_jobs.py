"""Tests for ledger job query plans, logging and incremental writes."""

import json
import logging
from datetime import date
from pathlib import Path

from tallyhouse.plans.ledger import upkeep
from tallyhouse.plans.ledger.entries import read_booked_entries
from tallyhouse.plans.ledger.layers import ledger_classify, ledger_clean
from tallyhouse.plans.quality.ledger import ledger_repeated_entries
from tallyhouse.workspace import Workspace
from tests.samples import entry
from tests.support import data_files, physical_plan, rows


def test_key_lookup_avoids_shuffle_and_prunes_columns(spark, source):
    entries_df = read_booked_entries(
        Workspace(spark, source()), "id_item", "id_regional"
    )
    plan = physical_plan(entries_df.select("mes", "id_item", "id_regional", "valor"))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "observacao" not in plan


def test_oversized_lookup_falls_back_to_per_row_resolution_without_shuffle(
    spark, awkward_source, monkeypatch
):
    def resolve_keys():
        entries_df = read_booked_entries(
            Workspace(spark, awkward_source), "id_item", "id_regional"
        )
        return entries_df.select("arquivo", "linha", "id_item", "id_regional")

    expected = rows(resolve_keys())
    monkeypatch.setattr("tallyhouse.operators.glossary.fits_broadcast", lambda _: False)
    fallback_df = resolve_keys()
    assert rows(fallback_df) == expected
    plan = physical_plan(fallback_df)
    assert "SortMergeJoin" not in plan and "observacao" not in plan


def test_duplicate_entries_are_found_in_one_scan(spark, source):
    assert (
        physical_plan(ledger_repeated_entries(spark, source())).count("FileScan") == 1
    )


def test_cleaning_warns_if_no_date_can_be_parsed(spark, source, warehouse, caplog):
    ledger_clean(spark, source(), warehouse)
    cleaned_df = ledger_clean(
        spark, source(lancamentos=[entry(day="mar/25")]), warehouse
    )
    assert rows(cleaned_df, "city_name", "data", "nome_mes") == [("ITAUNA", None, None)]
    assert caplog.text.count("no entry has a readable date") == 1


def test_classification_logs_ten_examples_of_unknown_accounts(spark, source, caplog):
    entries = [entry(linha=number, account=f"9.{number:02d}") for number in range(12)]
    assert ledger_classify(spark, source(lancamentos=entries)).count() == 12
    assert (
        "12 accounts" in caplog.text
        and "'9.09'" in caplog.text
        and "'9.10'" not in caplog.text
    )


def test_entry_upsert_is_idempotent(spark, source, warehouse, caplog):
    source_dir = source(
        lancamentos=[
            entry("a", 2, document="kept", received="2024-05-01"),
            entry("a", 3, document="corrected", received="2024-05-01", amount="1"),
            entry("b", 2, document=" corrected", amount="2"),
            entry("b", 3, document="new"),
            entry("b", 4, document=" "),
        ]
    )
    upkeep.ledger_entry_upsert(spark, source_dir, warehouse, through="2024-12-31")
    with caplog.at_level(logging.INFO, "tallyhouse"):
        merged_df = upkeep.ledger_entry_upsert(spark, source_dir, warehouse)
    assert rows(merged_df, "documento", "valor", "outcome") == [
        ("corrected", 2, "updated"),
        ("kept", 10, "kept"),
        ("new", 10, "inserted"),
    ]
    assert "1 of 3 entries could not be merged" in caplog.text
    core_files = data_files(f"{warehouse}/core")
    rerun_df = upkeep.ledger_entry_upsert(spark, source_dir, warehouse)
    assert rows(rerun_df) == [(*row[:-1], "kept") for row in rows(merged_df)]
    assert data_files(f"{warehouse}/core") == core_files


def test_small_batches_merge_into_a_large_table(spark, source, warehouse):
    initial_entries = [
        entry(linha=n, document=f"D-{n}", received="2024-05-01") for n in range(20_000)
    ]
    upkeep.ledger_entry_upsert(spark, source(lancamentos=initial_entries), warehouse)
    batch = [
        entry(document="D-7", amount="1"),
        entry(document="new"),
        entry(document=None),
    ]
    merged_df = upkeep.ledger_entry_upsert(spark, source(lancamentos=batch), warehouse)
    totals = rows(merged_df.groupBy("outcome").sum("valor"))
    assert totals == [("inserted", 10), ("kept", 199_990), ("updated", 1)]
    assert len(list(Path(warehouse, "core/documentos/version=1").glob("bucket=*"))) <= 2


def test_reload_overwrites_only_selected_month_partitions(spark, source, warehouse):
    def make_month_entries(month, count):
        return [
            entry(f"m{month}", row, day=f"2025-0{month}-10") for row in range(count)
        ]

    month_range = {"first_month": "2025-02-01", "last_month": "2025-03-01"}
    initial_entries = (
        make_month_entries(1, 1) + make_month_entries(2, 1) + make_month_entries(3, 1)
    )
    upkeep.ledger_period_reload(spark, source(lancamentos=initial_entries), warehouse)
    january_files = data_files(f"{warehouse}/core/lancamentos/mes=2025-01-01")

    corrected_source = source(
        lancamentos=make_month_entries(1, 5) + make_month_entries(2, 2)
    )
    assert rows(
        upkeep.ledger_period_reload(spark, corrected_source, warehouse, **month_range)
    ) == [
        (date(2025, 1, 1), 1, 10, 1, False),
        (date(2025, 2, 1), 2, 20, 1, True),
    ]
    assert data_files(f"{warehouse}/core/lancamentos/mes=2025-01-01") == january_files


def test_view_refresh_rewrites_only_affected_months(spark, source, warehouse):
    view_path = f"{warehouse}/delivery/dre_mensal"
    entries = [entry("a", 2, day="2025-01-10"), entry("a", 3, day="2025-02-10")]
    upkeep.delivery_view_refresh(spark, source(lancamentos=entries), warehouse)
    january_files = data_files(f"{view_path}/mes=2025-01-01")

    late_source = source(
        lancamentos=[*entries, entry("b", 2, day="2025-02-11", received="2025-09-01")]
    )
    refreshed_df = upkeep.delivery_view_refresh(spark, late_source, warehouse)
    changes = rows(refreshed_df, "valor", "valor_before", "refreshed")
    assert changes == [(10, 10, False), (20, 10, True)]
    assert data_files(f"{view_path}/mes=2025-01-01") == january_files

    files_before = data_files(view_path)
    assert (
        upkeep.delivery_view_refresh(spark, late_source, warehouse)
        .filter("refreshed")
        .count()
        == 0
    )
    assert data_files(view_path) == files_before


def test_view_refresh_includes_workbook_staged_out_of_order(spark, source, warehouse):
    newer = entry("b", received="2025-09-01")
    older = entry("a", received="2025-05-01", amount="5")
    upkeep.delivery_view_refresh(spark, source(lancamentos=[newer]), warehouse)
    view_df = upkeep.delivery_view_refresh(
        spark, source(lancamentos=[newer, older]), warehouse
    )
    assert rows(view_df, "entries", "valor", "valor_before") == [(2, 15, 10)]
