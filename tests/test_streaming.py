"""Streaming jobs: late data, duplicate rows, no-op runs and recovery from mid-batch failures."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import LayoutError
from tallyhouse.sources.tables import Journal, VersionedTable
from tallyhouse.streaming import crm, ledger
from tallyhouse.streaming.deliveries import merge_batch
from tests.samples import (
    ACTIVE,
    CANCELLED,
    COMPANY_TABLES,
    PAUSED,
    entry,
    make_invoice,
    make_package,
    write_table,
)
from tests.support import data_files, rows
from tests.workbook_builder import HEADER, build_workbook


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a helper that writes rows to one inbox file with an mtime older than all prior files."""
    file_counter = count()

    def write_input_file(table, *records):
        file_index = next(file_counter)
        write_table(inbox / f"{file_index}.parquet", table, records)
        mtime = datetime(2020 - file_index, 1, 1).timestamp()
        os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))

    return write_input_file


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that runs a job and injects a failure after its first call to a method."""

    def run_with_failure(target, method_name, job):
        original = getattr(target, method_name)

        def call_then_fail(*args, **kwargs):
            original(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        expected_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(target, method_name, call_then_fail)
            job()

    return run_with_failure


def test_merge_batch_rejects_out_of_sequence_batch_ids(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    for batch_id in (0, 1, 1):
        merge_batch(
            table,
            "id bigint",
            batch_id,
            lambda state_df: state_df.union(spark.range(1)),
        )
    assert table.read("id bigint").count() == 2
    for batch_id in (0, 3):
        with pytest.raises(LayoutError):
            merge_batch(table, "id bigint", batch_id, lambda state_df: state_df)


def test_each_ledger_file_is_staged_exactly_once(
    spark, source, warehouse, inbox, deliver, stop_after
):
    source_dir = source()

    def run_stream():
        return ledger.stream_ledger_load(
            spark, source_dir, warehouse, inbox=inbox, files_per_delivery=1
        )

    assert run_stream().count() == 0
    deliver("lancamentos", entry("a", 2), entry("a", 3, city="Caxambu"))
    stop_after(Journal, "record", run_stream)
    deliver("lancamentos", entry("a", 4, amount="junk"))
    assert rows(run_stream(), "linha", "id_regcid", "resolved") == [
        (2, 501, True),
        (4, 501, False),
    ]

    files_before = data_files(warehouse)
    assert run_stream().count() == 2 and data_files(warehouse) == files_before
    batch_log_df = spark.read.json(f"{warehouse}/control/ledger_deliveries")
    assert rows(batch_log_df, "delivery", "rows", "unresolved") == [
        (0, 1, 0),
        (1, 1, 1),
    ]


def test_corrupt_workbooks_are_reported_without_failing_the_stream(
    spark, source, warehouse, inbox
):
    def run_stream():
        return rows(
            ledger.stream_workbook_inbox(spark, source(), warehouse, inbox=inbox)
        )

    # The workbook and its corrupt copies are synthetic test data.
    workbook = build_workbook(
        HEADER, ["04/03/2025", "D", "1", "x", "2.5"], ["?", "D", "1", "x", "?"]
    )
    (inbox / "a.xlsx").write_bytes(workbook)
    (inbox / "cut.xlsx").write_bytes(workbook[:99])
    (inbox / "empty.xlsx").write_bytes(b"")
    run_stream()
    (inbox / "_b.xlsx").write_bytes(workbook)
    assert len(run_stream()) == 4
    (inbox / "b c.xlsx").write_bytes(workbook)
    (inbox / "done").mkdir()
    (inbox / "done/old.xlsx").write_bytes(workbook)
    totals = [(date(2025, 3, 1), 1, 0, Decimal("2.50")), (None, 1, 1, 0)]
    assert run_stream() == [
        (name, *row) for name in ("_b.xlsx", "a.xlsx", "b c.xlsx") for row in totals
    ]

    files_before = data_files(warehouse)
    assert len(run_stream()) == 6 and data_files(warehouse) == files_before
    unreadable_df = spark.read.parquet(f"{warehouse}/reports/inbox_intake").filter(
        "outcome != 'ok'"
    )
    assert rows(unreadable_df, "arquivo") == [("cut.xlsx",), ("empty.xlsx",)]
    assert len(list(inbox.glob("*.xlsx"))) == 5


def test_late_invoice_updates_its_month_exactly_once(
    spark, source, warehouse, inbox, deliver, stop_after
):
    source_dir = source(clientes=COMPANY_TABLES["clientes"] * 2)

    def run_stream():
        return crm.stream_monthly_revenue(spark, source_dir, warehouse, inbox=inbox)

    deliver("docreceber", make_invoice(1, "2024-01-05"), make_invoice(2, amount=None))
    run_stream()
    deliver(
        "docreceber", make_invoice(3, "2024-01-31", "1"), make_invoice(4, flags=(0, 2))
    )
    stop_after(VersionedTable, "publish", run_stream)
    assert rows(run_stream(), "mes", "qtd_docs", "valor_total") == [
        (date(2024, 1, 1), 2, 202),
        (date(2025, 12, 1), 1, 0),
    ]


def test_redelivered_packages_are_deduplicated(
    spark, source, warehouse, inbox, deliver, stop_after
):
    source_dir = source(contratos=[(1, 100, 1), (2, 100, 2), (3, None, 1)])

    def run_stream():
        return crm.stream_daily_status_counts(spark, source_dir, warehouse, inbox=inbox)

    first_batch = [
        make_package(),
        make_package(),
        make_package(contract=3),
        make_package(contract=9),
        make_package(status="?"),
    ]
    deliver("pacotesdiarios", *first_batch)
    run_stream()
    deliver(
        "pacotesdiarios",
        *first_batch,
        make_package(contract=2),
        make_package("2024-01-31", status=PAUSED),
    )
    stop_after(crm.idsets, "overlaps", run_stream)
    assert rows(run_stream()) == [
        (date(2024, 1, 31), 100, PAUSED, 1),
        (date(2025, 12, 31), 100, ACTIVE, 2),
        (date(2025, 12, 31), None, ACTIVE, 1),
    ]


def test_contract_state_sums_latest_snapshot_across_out_of_order_batches(
    spark, source, warehouse, inbox, deliver
):
    deliver("pacotesdiarios", make_package("2025-06-30", status=PAUSED))
    null_key_packages = [make_package(None), make_package(contract=None)]
    deliver(
        "pacotesdiarios", make_package("2025-01-31", price="99"), *null_key_packages
    )
    deliver(
        "pacotesdiarios",
        make_package("2025-06-30", status=CANCELLED),
        make_package("2025-03-31"),
    )
    state_df = crm.stream_contract_state(
        spark, source(), warehouse, inbox=inbox, files_per_delivery=1
    )
    first_seen = date(2025, 1, 31)
    last_seen = date(2025, 6, 30)
    last_active = date(2025, 3, 31)
    assert rows(state_df) == [(1, first_seen, last_seen, CANCELLED, 20, last_active)]


def test_small_batch_updates_only_affected_contracts(
    spark, source, warehouse, inbox, deliver
):
    deliver(
        "pacotesdiarios",
        *[make_package(contract=contract_id) for contract_id in range(20_000)],
    )
    crm.stream_contract_state(spark, source(), warehouse, inbox=inbox)
    deliver(
        "pacotesdiarios",
        make_package(contract=7),
        make_package(contract=-1),
        make_package(contract=None),
    )
    state_df = crm.stream_contract_state(spark, source(), warehouse, inbox=inbox)
    assert rows(state_df.groupBy("valor").count()) == [(10, 20_000), (20, 1)]
    assert (
        len(list(Path(warehouse, "incremental/contratos/version=1").glob("bucket=*")))
        <= 2
    )


def test_budget_alert_is_raised_once_and_persists_after_reversal(
    spark, source, warehouse, inbox, deliver, stop_after
):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    budget = [
        (date(2025, 3, 15), 42, 11, Decimal(-60)),
        (march, 42, None, Decimal(-40)),
    ]
    source_dir = source(
        orcamento=[*budget, (april, 42, 11, Decimal(-5)), (march, 41, 11, Decimal(9))]
    )

    def run_stream():
        return ledger.stream_budget_consumption(
            spark, source_dir, warehouse, inbox=inbox
        )

    def make_expense(received, amount):
        return entry(account="5.1 Postes", received=received, amount=str(-amount))

    deliver(
        "lancamentos", make_expense("2025-04-01", 150), make_expense("2025-04-01", -50)
    )
    assert rows(run_stream())[0] == (march, 42, 100, 100, None)
    deliver(
        "lancamentos",
        make_expense("2025-04-02 09:00", 1),
        make_expense("2025-04-02 10:00", -30),
    )
    stop_after(VersionedTable, "publish", run_stream)
    deliver(
        "lancamentos", make_expense("2025-05-01", 40), make_expense("2025-06-01", -40)
    )
    exceeded_at = datetime(2025, 4, 2, 9)
    assert rows(run_stream()) == [
        (march, 42, 100, 71, exceeded_at),
        (april, 42, 5, 0, None),
    ]
    alerts_df = spark.read.parquet(f"{warehouse}/alerts/budget_exceeded")
    assert rows(alerts_df, "mes", "exceeded_at") == [(march, exceeded_at)]
