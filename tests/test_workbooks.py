"""Tests for workbook ingestion using synthetic files, including corrupt ones."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.errors import MissingInputError
from tallyhouse.plans.ledger import inbox
from tallyhouse.sources.xlsx import iter_sheet_rows
from tallyhouse.streaming.ledger import stream_workbook_inbox
from tests import workbook_builder as build
from tests.support import rows
from tests.workbook_builder import (
    HEADER,
    Cell,
    inline_string_cell,
    number_cell,
    build_workbook,
)

VALID_ROW = [
    number_cell("45720", build.DATE),
    "D-1",
    "3.1 Fibra",
    "Itaúna",
    number_cell("10.5", build.MONEY),
]
STAGED_ROW = ("D-1", "3.1 Fibra", "Itaúna", "2025-03-04 00:00:00", "10.5", None, None)

FILES = {
    "plain.xlsx": build_workbook(
        HEADER, VALID_ROW, None, [Cell("", 's="3"'), ""], VALID_ROW
    ),
    "São João [1] 100%.XLSX": build_workbook(
        [*HEADER[::-1], "CONTA"], [*VALID_ROW[::-1], "ignored"]
    ),
    "_hidden.xlsx": build_workbook(HEADER, VALID_ROW),
    "faulty.xlsx": build_workbook(
        HEADER, VALID_ROW, [*VALID_ROW[:4], "a apurar"], [*VALID_ROW[:3], "Caxambu"]
    ),
    "partial.xlsx": build_workbook(["DOCUMENTO", "Conta", "DATA"], ["D-9", "x"]),
    "header only.xlsx": build_workbook(HEADER),
    "cut.xlsx": build_workbook(HEADER, VALID_ROW, cut_short=True),
    "truncated.xlsx": build_workbook(HEADER, VALID_ROW)[:200],
    "empty.xlsx": b"",
    "legacy.XLS": b"\xd0\xcf\x11\xe0",
    "copy.xlsx.bak": build_workbook(HEADER, VALID_ROW),
}


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "in box"
    (path / "year=2024").mkdir(parents=True)
    for name, content in {
        **FILES,
        "year=2024/archived.xlsx": FILES["plain.xlsx"],
    }.items():
        (path / name).write_bytes(content)
    return str(path)


def make_archive_rows(files: dict[str, bytes]) -> list[tuple]:
    return [(name, datetime(2026, 1, 5), content) for name, content in files.items()]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (" a <&>\n", " a <&>\n"),
        (inline_string_cell("Ita", "úna "), "Itaúna "),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        (number_cell("1.50E+3", build.MONEY), "1.50E+3"),
        (number_cell("45720", build.CUSTOM_NUMBER), "45720"),
        (number_cell("45720", build.CUSTOM_DATE), "2025-03-04 00:00:00"),
        (number_cell("45720.4375001", build.DATE_TIME), "2025-03-04 10:30:00"),
        (number_cell("45720.999999", build.DATE), "2025-03-05 00:00:00"),
        (number_cell("59", build.DATE), "1900-02-28 00:00:00"),
        (number_cell("61", build.DATE), "1900-03-01 00:00:00"),
        (number_cell("1E+30", build.DATE), "1E+30"),
        (Cell("<v>2025-03-04T10:30:00.000Z</v>", 't="d"'), "2025-03-04 10:30:00"),
        (Cell("<f>1+2</f><v>3</v>"), "3"),
        (Cell('<f>"a"</f><v>a</v>', 't="str" s="1"'), "a"),
    ],
)
def test_parses_cell_as_text(cell, expected):
    assert list(iter_sheet_rows(build_workbook([*[None] * 27, cell]))) == [
        (1, {28: expected})
    ]


def test_supports_1904_date_system():
    content = build_workbook([number_cell("1", build.DATE)], from_1904=True)
    assert list(iter_sheet_rows(content)) == [(1, {1: "1904-01-02 00:00:00"})]


def test_ingest_aligns_by_header_and_reports_every_file(
    spark, source, warehouse, folder
):
    staged_df = inbox.workbook_ingest(spark, source(), warehouse, inbox=folder)
    assert rows(staged_df.filter("arquivo != 'faulty.xlsx'")) == [
        ("São João [1] 100%.XLSX", 2, *STAGED_ROW),
        ("_hidden.xlsx", 2, *STAGED_ROW),
        ("partial.xlsx", 2, "D-9", *[None] * 6),
        ("plain.xlsx", 2, *STAGED_ROW),
        ("plain.xlsx", 5, *STAGED_ROW),
    ]
    report_df = spark.read.parquet(f"{warehouse}/reports/workbook_intake")
    assert rows(report_df, "arquivo", "bytes") == sorted(
        (name, len(content)) for name, content in FILES.items()
    )


def test_intake_report(spark, source):
    report_df = inbox.workbook_intake_report(
        spark, source(planilhas=make_archive_rows(FILES))
    )
    assert {row.arquivo: row[1:4] for row in report_df.collect()} == {
        "plain.xlsx": ("ok", 2, ""),
        "São João [1] 100%.XLSX": ("ok", 1, ""),
        "_hidden.xlsx": ("ok", 1, ""),
        "faulty.xlsx": ("ok", 3, ""),
        "partial.xlsx": ("missing_columns", 1, "CONTA,CIDADE APÓS RATEIO,TOTAL RE"),
        "header only.xlsx": ("no_rows", 0, ""),
        "cut.xlsx": ("unreadable", None, None),
        "truncated.xlsx": ("unreadable", None, None),
        "empty.xlsx": ("unreadable", None, None),
        "legacy.XLS": ("unsupported", None, None),
        "copy.xlsx.bak": ("ignored", None, None),
    }


def test_workbook_load_is_all_or_nothing(spark, source, warehouse, folder):
    result_df = inbox.ledger_workbooks_to_fact(spark, source(), warehouse, inbox=folder)
    assert rows(result_df.filter("NOT loaded"), "arquivo", "linha") == [
        ("faulty.xlsx", 2),
        ("faulty.xlsx", 3),
    ]
    fact_df = spark.read.parquet(f"{warehouse}/fato_dre").drop(
        "arquivo", "linha", "conta"
    )
    assert (
        rows(fact_df)
        == [(20250304, 41, 31, 51, 61, 501, Decimal("10.50"), 2025, 3)] * 4
    )


def test_missing_inbox_fails_and_empty_inbox_warns(
    spark, source, warehouse, tmp_path, caplog
):
    with pytest.raises(MissingInputError):
        inbox.ledger_workbooks_to_fact(
            spark, source(), warehouse, inbox=tmp_path / "inbox"
        )
    Path(tmp_path, "inbox").mkdir()
    result_df = inbox.ledger_workbooks_to_fact(
        spark, source(), warehouse, inbox=tmp_path / "inbox"
    )
    assert result_df.count() == 0
    assert "the inbox is empty" in caplog.text


def test_consolidation_casts_only_fully_numeric_columns(spark, source, warehouse):
    files = {
        "a.xlsx": build_workbook(
            ["code", "rate", "mixed", "huge", "Linha", "a.b`c"],
            ["007", "-0.0", "1.0", str(2**63), "x", "p"],
            ["7.0", "0", "1", "1", "x.0", "q"],
        ),
        "b.xlsx": build_workbook(
            ["rate", "mixed", "CODE", "Linha"], ["1.5", "n/a", "2", "x"]
        ),
        "c.xlsx": build_workbook(["unused", "rate"]),
        "d.xlsx": b"",
    }
    source_dir = source(planilhas=make_archive_rows(files))
    inbox.workbook_consolidate(spark, source_dir, warehouse)
    assert rows(inbox.workbook_consolidate(spark, source_dir, warehouse)) == [
        ("CODE", "bigint", 1, 3, 1, 1),
        ("Linha", "string", 2, 3, 3, 1),
        ("a.b`c", "string", 1, 3, 2, 3),
        ("code", "bigint", 1, 3, 2, 1),
        ("huge", "double", 1, 3, 2, 2),
        ("mixed", "string", 2, 3, 3, 2),
        ("rate", "double", 3, 3, 3, 2),
        ("unused", "string", 1, 3, 0, 1),
    ]
    consolidated_df = inbox.read_consolidated(spark, warehouse)
    assert rows(
        consolidated_df, "arquivo", "linha", "code_", "rate", "mixed", "unused"
    ) == [
        ("a.xlsx", 2, 7, 0.0, "1", ""),
        ("a.xlsx", 3, 7, 0.0, "1", ""),
        ("b.xlsx", 2, None, 1.5, "n/a", ""),
    ]


def test_consolidation_supports_more_columns_than_sheet_limit(spark, source, warehouse):
    files = {
        f"{prefix}.xlsx": build_workbook(
            [f"{prefix}{index}" for index in range(9000)], ["7", "x"]
        )
        for prefix in "ab"
    }
    profile_df = inbox.workbook_consolidate(
        spark, source(planilhas=make_archive_rows(files)), warehouse
    )
    assert profile_df.count() == 18_000
    selected_df = inbox.read_consolidated(spark, warehouse, ["a0", "b1"])
    assert rows(selected_df) == [("a.xlsx", 2, 7, ""), ("b.xlsx", 2, None, "x")]


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (inbox.workbook_ingest, "workbook_intake"),
        (stream_workbook_inbox, "inbox_intake"),
    ],
)
def test_files_with_special_names_are_read_exactly_once(
    spark, source, warehouse, tmp_path, job, report
):
    (inbox_dir := tmp_path / "inbox").mkdir()
    valid_files = dict.fromkeys(
        ["_v=2.xlsx", ".x.xlsx", "caixa 10:30.xlsx"], build_workbook(HEADER, VALID_ROW)
    )
    for name, content in {**valid_files, "empty.xlsx": b"", ".stray.crc": b""}.items():
        (inbox_dir / name).write_bytes(content)
    for _ in range(2):
        job(spark, source(), warehouse, inbox=inbox_dir)
    report_df = spark.read.parquet(f"{warehouse}/reports/{report}")
    assert rows(report_df, "arquivo", "outcome", "data_rows") == [
        (".stray.crc", "ignored", None),
        (".x.xlsx", "ok", 1),
        ("_v=2.xlsx", "ok", 1),
        ("caixa 10:30.xlsx", "ok", 1),
        ("empty.xlsx", "unreadable", None),
    ]
