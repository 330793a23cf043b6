"""Tests for schema enforcement, table storage and the snapshot store."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallyhouse.errors import (
    LayoutError,
    MissingInputError,
    SchemaError,
    WarehouseError,
)
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.sources import storage
from tallyhouse.sources.snapshots import SnapshotStore
from tallyhouse.sources.tables import Journal, Table, VersionedTable
from tallyhouse.workspace import Workspace
from tests.support import data_files, rows

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


def test_missing_table_or_column_raises(spark, source, tmp_path):
    with pytest.raises(MissingInputError, match="plano_contas"):
        Workspace(spark, tmp_path).read("plano_contas")
    path = f"{source()}/lancamentos.parquet"
    pq.write_table(pq.read_table(path).drop_columns("total_re"), path)
    with pytest.raises(SchemaError, match="total_re"):
        Workspace(spark, Path(path).parent).read("lancamentos")


def test_dimension_key_columns_accept_aliases(spark, source):
    source_dir = source()
    expected = rows(Workspace(spark, source_dir).read("dim_membros"))
    members = pq.read_table(f"{source_dir}/dim_membros.parquet")
    renamed_members = members.rename_columns({"id_membro": "id", "id_crm": "crm_id"})
    pq.write_table(renamed_members, f"{source_dir}/dim_membros.parquet")
    assert (
        rows(Workspace(spark, source_dir).read("dim_membros"), *members.column_names)
        == expected
    )


def test_source_table_may_be_partitioned(spark, source, tmp_path):
    packages_df = Workspace(spark, source()).read("pacotesdiarios")
    packages_df.write.partitionBy("dataposicao").parquet(
        f"{tmp_path}/pacotesdiarios.parquet"
    )
    assert rows(Workspace(spark, tmp_path).read("pacotesdiarios")) == rows(packages_df)


def test_scratch_tables_are_written_to_shared_folder(spark):
    scratch_df = storage.materialize(spark.range(3))
    assert rows(scratch_df) == [(0,), (1,), (2,)]
    shared_dir = storage.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in scratch_df.inputFiles())


def test_cluster_without_shared_folder_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )


def test_append_duplicates_rows_but_partition_overwrite_does_not(spark, warehouse):
    table = Table(spark, warehouse, ("year", "month"))
    df = create_literal_df(
        spark, [(2025, 1, "a"), (2025, 2, "b")], "year int, month int, v string"
    )
    table.append(df)
    table.append(df.filter("month = 2"))
    assert table.read().count() == 3
    january_files = data_files(table.partition(2025, 1).path)
    table.replace_partitions(df.filter("month = 2"))
    assert rows(table.read(df.schema)) == rows(df)
    assert data_files(table.partition(2025, 1).path) == january_files


def test_append_ignores_uncommitted_files_from_aborted_write(spark, warehouse):
    spark.range(5).write.parquet(
        f"{warehouse}/_temporary/0/task_202601010000_0001_m_000000"
    )
    Table(spark, warehouse).append(spark.range(1))
    assert spark.read.parquet(warehouse).count() == 1


@pytest.mark.parametrize("layout", [(), ("other",), ("year", "other")])
def test_append_rejects_mismatched_partition_layout(spark, warehouse, layout):
    df = create_literal_df(spark, [(2025, 1, "a")], "year int, other int, v string")
    Table(spark, warehouse, layout).append(df)
    with pytest.raises(LayoutError):
        Table(spark, warehouse, ("year",)).append(df)


def test_failed_publish_leaves_previous_version_readable(spark, warehouse):
    table = VersionedTable(spark, warehouse)
    assert table.read("id bigint").count() == 0
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).filter(assert_true(col("id") < 5).isNull()))
    assert rows(table.read("id bigint")) == [(0,), (1,)]
    table.publish(spark.range(1))
    assert (table.latest_version(), table.read("id bigint").count()) == (1, 1)


def test_journal_ignores_truncated_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.record("whole", day=JANUARY, city="Itaúna")
    (tmp_path / "cut.json").write_text('{"day": "20')
    assert journal.get("whole") == {"day": "2025-01-31", "city": "Itaúna"}
    assert journal.get("cut") is None and journal.get("absent") is None


@pytest.fixture
def store(spark, warehouse):
    snapshot_store = SnapshotStore(spark, warehouse)
    for batch in ([(FEBRUARY, 2)], [(JANUARY, 0), (None, 9)], [(JANUARY, 1)]):
        snapshot_store.write(
            create_literal_df(spark, batch, "day date, id bigint"), "day"
        )
    return snapshot_store


def test_snapshot_read_scans_only_selected_partition(spark, store):
    schema = spark.range(0).schema
    assert rows(store.read(schema)) == [(2, FEBRUARY)]
    assert rows(store.read(schema, JANUARY)) == [(1, JANUARY)]
    assert rows(store.read(schema, date(2025, 3, 1))) == []
    assert all(
        "2025-01-31" in file for file in store.read(schema, JANUARY).inputFiles()
    )


def test_missing_or_corrupt_snapshot_store_raises(spark, store, tmp_path):
    schema = spark.range(0).schema
    with pytest.raises(MissingInputError):
        SnapshotStore(spark, f"{tmp_path}/absent").read(schema)
    for file in data_files(f"{store.path}/data_ref={FEBRUARY}"):
        file.write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Py4JJavaError):
        store.read(schema).collect()
    Path(store.path, "data_ref=2025-13-01").mkdir()
    with pytest.raises(LayoutError, match="misnamed"):
        store.read(schema, JANUARY)


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = storage.materialize(spark.range(1))
    with storage.scratch_scope():
        files = storage.materialize(spark.range(1)).inputFiles()
    assert files and not any(storage.exists(spark, file) for file in files)
    assert outer_df.count() == 1
