"""Tests for delimited dumps and JDBC. The database is embedded, so it needs no server or port."""

import logging
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse.errors import MissingInputError, SchemaError
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.plans.ledger.dumps import DUMP_COLUMNS, erp_dump_load
from tallyhouse.sources import delimited
from tests.samples import COMPANY_TABLES, entry, write_tables
from tests.support import collect_multiset, rows


def test_dump_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        '"',
        '""',
        ";",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "ç",
        "😀",
        "null",
        "\0",
    ]
    texts = [None, "", *fragments, "x" * 50_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(1000)]
    records = [(rng.choice(texts), row_id, text) for row_id, text in enumerate(texts)]
    schema = {"first": "string", "id": "bigint", "last": "string"}
    df = create_literal_df(spark, records, "first string, id bigint, last string")
    delimited.write_dump(df, f"{tmp_path}/dump")
    loaded_df = delimited.read_dump(spark, f"{tmp_path}/dump", schema)
    assert collect_multiset(loaded_df) == Counter((*record, None) for record in records)


def test_invalid_rows_are_quarantined_with_rejection_reason(spark, tmp_path, warehouse):
    lines = [
        "total_re;data_lancamento;extra;arquivo;linha;documento;conta;cidade_apos_rateio;"
        "historico;observacao",
        "1.005;04/03/2025;x;a;2;;;;;",
        ";2025-03-04;x;a;3;;;;;",
        "1,5;2025-03-04;x;a;4;;;;;",
        "1,5;mar/25;x;a;5;;;;;",
        "1;2025-03-04;x;a;6",
    ]
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/ledger.csv").write_text("\n".join(lines))
    result = erp_dump_load(spark, tmp_path / "dump", warehouse)
    assert rows(result, "linha", "valor", "rejection") == [
        (2, Decimal("1.01"), None),
        (3, None, None),
        (4, None, "bad_amount"),
        (5, None, "bad_date"),
        (6, Decimal("1.00"), "malformed"),
    ]
    rejected = spark.read.parquet(f"{warehouse}/staging/erp/outcome=rejected")
    assert rows(rejected, "linha", "total_re") == [(4, "1,5"), (5, "1,5"), (6, "1")]


def test_required_columns_are_validated_in_every_dump_header(spark, tmp_path):
    with pytest.raises(MissingInputError):
        erp_dump_load(spark, tmp_path)
    header = ";".join(DUMP_COLUMNS)
    (tmp_path / "bad.csv").write_text(header.replace("total_re", "total") + "\n")
    with pytest.raises(SchemaError, match="total_re"):
        erp_dump_load(spark, tmp_path)
    for i in range(8):
        (tmp_path / f"good{i}.csv").write_text(header + "\n")
    with pytest.raises(Exception, match="total_re"):
        erp_dump_load(spark, tmp_path)


def _inject_insert_faults(monkeypatch, num_writes):
    original_jdbc = DataFrameWriter.jdbc

    def faulty_jdbc(writer, url, table, mode, properties):
        for _ in range(num_writes if "_in_" in table and mode == "append" else 1):
            original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", faulty_jdbc)
