"""Incremental warehouse loads: emptied periods, late data, out-of-range dates and no-op runs."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import refresh
from tallyhouse.plans.dimensions.calendar import calendar_dimension
from tallyhouse.workspace import Workspace
from tests.samples import (
    COMPANY_TABLES,
    entry,
    make_invoice,
    make_package,
    write_table,
    write_tables,
)
from tests.support import run_named_sql, data_files, rows

FACTS = ("fato_dre", "fato_clientes", "fato_receita_doc")
NOVEMBER, DECEMBER = "2025-11-30", "2025-12-31"


def read_stored_rows(spark, warehouse, table, *columns):
    return rows(spark.read.parquet(f"{warehouse}/{table}"), *columns)


def list_warehouse_files(warehouse, *folders):
    return {file for folder in folders for file in data_files(f"{warehouse}/{folder}")}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (refresh.warehouse_refresh, "fato_receita_doc"),
    ],
)
def test_refresh_clears_period_with_no_remaining_rows(
    spark, source, warehouse, job, table
):
    invoices = [make_invoice(1, NOVEMBER)]
    packages = [make_package(NOVEMBER)]
    initial_source = source(
        docreceber=[*invoices, make_invoice(2)],
        pacotesdiarios=[*packages, make_package()],
    )
    job(spark, initial_source, warehouse)
    november_file = min(data_files(f"{warehouse}/{table}"))

    updated_source = source(
        docreceber=[*invoices, make_invoice(2, flags=(0, 1))], pacotesdiarios=packages
    )
    result = rows(job(spark, updated_source, warehouse))
    months = {value.month for row in result for value in row if isinstance(value, date)}
    assert 11 in months and 12 not in months
    assert (
        len(read_stored_rows(spark, warehouse, table)) == 1 and november_file.exists()
    )


def test_incremental_refresh_matches_rebuild_and_rerun_writes_nothing(
    spark, source, tmp_path
):
    incremental_dir = tmp_path / "reused"
    rebuild_dir = tmp_path / "rebuilt"
    entries = [
        entry("a", received="2025-09-01"),
        entry("typo", day="2024-01-05", account="9.9"),
    ]
    refresh.warehouse_refresh(spark, source(lancamentos=entries), incremental_dir)
    unchanged_files = list_warehouse_files(incremental_dir, "fato_clientes")

    late_tables = {
        "lancamentos": [*entries, entry("late", received="2025-04-01", amount="5")],
        "docreceber": [make_invoice(1), make_invoice(2, "2025-12-01", "1")],
    }
    view_df = refresh.warehouse_refresh(spark, source(**late_tables), incremental_dir)
    assert rows(view_df, "total") == [(1,), (15,), (101,)]
    assert read_stored_rows(
        spark, incremental_dir, "staging/refresh/fato_dre", "arquivo"
    ) == [("late",)]

    unchanged_files |= list_warehouse_files(incremental_dir, "fato_dre")
    corrected_source = source(
        **late_tables,
        plano_contas=[
            *COMPANY_TABLES["plano_contas"],
            (4, "9.9", "Rede", "Postes", "Custo"),
        ],
        dim_membros=[*COMPANY_TABLES["dim_membros"], (63, "conta", "9.9", None)],
    )
    for warehouse in (incremental_dir, rebuild_dir):
        refresh.warehouse_refresh(spark, corrected_source, warehouse)
    for fact in FACTS:
        assert read_stored_rows(spark, incremental_dir, fact) == read_stored_rows(
            spark, rebuild_dir, fact
        )
    assert len(read_stored_rows(spark, incremental_dir, "fato_dre")) == 3

    files_before = list_warehouse_files(incremental_dir, "staging", "delivery", *FACTS)
    refresh.warehouse_refresh(spark, corrected_source, incremental_dir)
    assert (
        unchanged_files
        < files_before
        == list_warehouse_files(incremental_dir, "staging", "delivery", *FACTS)
    )


def test_facts_load_from_one_table_per_dimension(spark, source):
    source_dir = source()
    Path(source_dir, "dim_membros.parquet").unlink()
    for dimension in {member[1] for member in COMPANY_TABLES["dim_membros"]}:
        ids, _, names, crm_ids = zip(
            *(row for row in COMPANY_TABLES["dim_membros"] if row[1] == dimension)
        )
        columns = {f"id_{dimension}": pa.array(ids, pa.int32()), "nome": names}
        columns |= {"crm_id": crm_ids} if any(crm_ids) else {}
        pq.write_table(pa.table(columns), f"{source_dir}/dim_{dimension}.parquet")
    assert rows(refresh.warehouse_refresh(spark, source_dir), "total") == [
        (1,),
        (10,),
        (100,),
    ]


def test_daily_load_reprocesses_only_units_with_new_rows(spark, source, warehouse):
    source_dir = source(
        lancamentos=[
            entry("a", 2, received="2025-12-04 23:59"),
            entry("a", 3, received="2025-12-05", amount="?"),
            entry("elsewhere", received="2025-12-05", city="Caxambu"),
        ],
        pacotesdiarios=[
            make_package("2025-12-04"),
            make_package("2025-12-04"),
            make_package("2025-12-06"),
        ],
        docreceber=[
            make_invoice(1, "2025-12-04"),
            make_invoice(2, "2025-12-05", "5", city=200),
        ],
    )

    def run_daily_load(day):
        return rows(
            refresh.warehouse_daily_load(spark, source_dir, warehouse, day=day).drop(
                "run_day"
            )
        )

    assert run_daily_load("2025-12-04") == [
        ("fato_clientes", "2025-12-04", 2, True, 0, 1, 1),
        ("fato_dre", "a", 1, True, 0, 1, 10),
        ("fato_receita_doc", "2025-12-01", 1, True, 0, 1, 100),
    ]
    assert run_daily_load("2025-12-05") == [
        ("fato_dre", "a", 1, False, 1, 0, 0),
        ("fato_dre", "elsewhere", 1, True, 0, 0, 0),
        ("fato_receita_doc", "2025-12-01", 1, True, 1, 2, 105),
    ]
    files_before = list_warehouse_files(warehouse, *FACTS)
    assert (
        run_daily_load("2025-12-05") == []
        and list_warehouse_files(warehouse, *FACTS) == files_before
    )
    assert read_stored_rows(spark, warehouse, "fato_dre") == []


def test_replay_recovers_units_resolved_by_repaired_dimensions(
    spark, source, warehouse
):
    source_dir = source(
        lancamentos=[
            entry("a"),
            entry("ahead", day="2030-01-01"),
            entry("bad", amount="?"),
        ],
        pacotesdiarios=[make_package(), make_package(contract=3)],
        docreceber=[make_invoice(1), make_invoice(2, "2052-01-01")],
    )
    refresh.warehouse_refresh(spark, source_dir, warehouse)
    assert rows(refresh.refused_load_replay(spark, source_dir, warehouse)) == [
        ("fato_clientes", DECEMBER, "recovered", 1, 0, 2, 2),
        ("fato_dre", "a", "kept", 0, 0, 1, 10),
        ("fato_dre", "ahead", "recovered", 1, 0, 1, 10),
        ("fato_dre", "bad", "refused", 1, 1, 0, 0),
        ("fato_receita_doc", "2025-12-01", "kept", 0, 0, 1, 100),
        ("fato_receita_doc", "2052-01-01", "refused", 1, 1, 0, 0),
    ]
    assert read_stored_rows(
        spark, warehouse, "reports/blocking_values", "unit", "problem", "value"
    ) == [
        ("2052-01-01", "no_tempo", "2052-01-01"),
        ("bad", "bad_amounts", "?"),
    ]
    assert len(list(Path(warehouse, "dimensions").iterdir())) == 7
    files_before = list_warehouse_files(warehouse, "dim_tempo", "dimensions", *FACTS)
    refresh.refused_load_replay(spark, source_dir, warehouse)
    assert (
        list_warehouse_files(warehouse, "dim_tempo", "dimensions", *FACTS)
        == files_before
    )


def test_daily_loads_match_a_rebuild_on_each_day(spark, awkward_source, warehouse):
    workspace = Workspace(spark, awkward_source)
    previous_counts = {}
    arrival_columns = {
        "lancamentos": "recebido_em",
        "pacotesdiarios": "dataposicao",
        "docreceber": "d_datafaturamento",
    }
    for day in ("2025-10-20", "2026-12-31"):
        as_of_tables = {
            name: workspace.read(name).filter(f"date({column}) <= '{day}'")
            for name, column in arrival_columns.items()
        }
        expected = []
        for (
            *unit_key,
            input_count,
            _,
            error_count,
            loaded_count,
            total,
        ) in run_named_sql(awkward_source, "unit_outcomes", **as_of_tables):
            prev_input_count, prev_loaded_count = previous_counts.get(
                tuple(unit_key), (0, 0)
            )
            if input_count > prev_input_count:
                expected.append(
                    (
                        *unit_key,
                        input_count - prev_input_count,
                        error_count == 0,
                        prev_loaded_count,
                        loaded_count,
                        total,
                    )
                )
            previous_counts[tuple(unit_key)] = input_count, loaded_count
        result_df = refresh.warehouse_daily_load(
            spark, awkward_source, warehouse, day=day
        )
        assert rows(result_df.drop("run_day")) == sorted(expected)


def test_replay_matches_load_against_repaired_dimensions(spark, data_dir, warehouse):
    source_dir = data_dir / "sf0.001"
    refresh.warehouse_refresh(spark, source_dir, warehouse)
    result = rows(refresh.refused_load_replay(spark, source_dir, warehouse))
    workspace = Workspace(spark, source_dir, warehouse)
    repaired_dims = {
        name: workspace.read(name) for name in ("dim_membros", "dim_regional_cidade")
    }
    retry_metrics = {
        row[:2]: row[4:]
        for row in run_named_sql(source_dir, "unit_outcomes", 2035, **repaired_dims)
    }
    expected = []
    for fact, unit, _, row_count, error_count, *load_metrics in run_named_sql(
        source_dir, "unit_outcomes"
    ):
        if error_count:
            outcome = "refused" if retry_metrics[fact, unit][0] else "recovered"
            expected.append(
                (fact, unit, outcome, error_count, *retry_metrics[fact, unit])
            )
        elif row_count:
            expected.append((fact, unit, "kept", 0, 0, *load_metrics))
    assert result == sorted(expected)
    assert {row[2] for row in result} == {"kept", "recovered", "refused"}
