"""Tests for fact table loads, backfills and refreshes, including failure recovery and reruns."""

from datetime import date

import pytest
from tallyhouse.operators.filters import in_months
from tallyhouse.plans import loaders, refresh
from tallyhouse.plans.dimensions.members import geography_dimension_upsert
from tallyhouse.sources.tables import Table
from tests.samples import COMPANY_TABLES, entry, make_package
from tests.support import data_files, rows

THREE_DAYS = [
    make_package("2025-12-29"),
    make_package("2025-12-30"),
    make_package("2025-12-30", contract=3),
    make_package("2025-12-31"),
]


def read_stored_rows(spark, warehouse, table, *columns):
    return rows(spark.read.parquet(f"{warehouse}/{table}"), *columns)


def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, source, warehouse, monkeypatch
):
    source_dir = source(pacotesdiarios=THREE_DAYS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loaders, "replace_periods", lambda *_: 1 / 0)
        refresh.warehouse_refresh(spark, source_dir, warehouse)
    failed_stages = spark.read.json(f"{warehouse}/control/refresh").filter(
        "outcome = 'failed'"
    )
    assert rows(failed_stages, "stage") == [
        ("merge_fato_clientes",),
        ("merge_fato_receita_doc",),
    ]
    staging_files = data_files(f"{warehouse}/staging")
    ledger_files = data_files(f"{warehouse}/fato_dre")

    expected = [
        ("fato_clientes", date(2025, 12, 1), 2, 20251231, 1),
        ("fato_dre", date(2025, 3, 1), 1, 20250304, 10),
        ("fato_receita_doc", date(2025, 12, 1), 1, 20251201, 100),
    ]
    assert rows(refresh.warehouse_refresh(spark, source_dir, warehouse)) == expected
    assert data_files(f"{warehouse}/staging") == staging_files
    assert rows(refresh.warehouse_refresh(spark, source_dir, warehouse)) == expected
    assert data_files(f"{warehouse}/fato_dre") == ledger_files
    stage_counts = (
        spark.read.json(f"{warehouse}/control/refresh")
        .groupBy("run", "outcome")
        .count()
    )
    assert rows(stage_counts) == [(1, "succeeded", 7), (2, "succeeded", 7)]


def test_refresh_replaces_resubmitted_workbooks_and_preserves_others(
    spark, source, warehouse
):
    entries = [entry("corrected", 2, day="2023-01-01"), entry("corrected", 3)]
    entries += [entry("absent"), entry("spoilt")]
    refresh.warehouse_refresh(spark, source(lancamentos=entries), warehouse)
    resubmitted_dir = source(
        lancamentos=[entry("corrected", amount="7"), entry("spoilt", amount="?")]
    )
    refresh.warehouse_refresh(spark, resubmitted_dir, warehouse)
    assert read_stored_rows(
        spark, warehouse, "fato_dre", "arquivo", "ano", "valor"
    ) == [
        ("absent", 2025, 10),
        ("corrected", 2025, 7),
    ]
