"""Tests for reports and audits against hand-calculated results for a small synthetic company."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs import JOBS
from tests.samples import (
    CANCELLED,
    COMPANY_TABLES,
    COMPANY_ID,
    entry,
    make_invoice,
    make_package,
    write_tables,
)
from tests.support import rows, get_selected_params, run_cases_concurrently

MAR, APR, NOV, DEC = (date(2025, month, 1) for month in (3, 4, 11, 12))
MAR_4, MAR_5, MAR_10 = (date(2025, 3, day) for day in (4, 5, 10))
NOV_30 = date(2025, 11, 30)
DEC_31 = date(2025, 12, 31)
JUNE = {"received": "2025-06-01"}

TABLES = COMPANY_TABLES | {
    "lancamentos": [
        entry("a", 2, amount="100"),
        entry(
            "a", 3, document="D-2", account="5.1 Postes", day="2025-03-10", amount="-40"
        ),
        entry(
            "b",
            2,
            document=" D-1",
            city="ITAUNA",
            day="04/03/2025",
            amount="100.00",
            **JUNE,
        ),
        entry("b", 3, account="9", city="Itauma", day=str(MAR_5), amount="-10", **JUNE),
        entry("b", 4, document="D-4", city="Caxambu", day="never", amount=None, **JUNE),
    ],
    "plano_contas": [
        (1, "5.1 Postes", "Pessoal", "Postes", "Despesa"),
        *COMPANY_TABLES["plano_contas"],
    ],
    "dim_regional_cidade": [
        (500, 21, 12, None, date(2022, 1, 1), MAR_4, False),
        (501, 21, 11, None, date(2025, 3, 11), None, True),
    ],
    "orcamento": [
        (date(2025, 3, 15), 41, 11, Decimal(250)),
        (MAR, 42, 11, Decimal(-30)),
        (date(2026, 2, 1), 41, 11, Decimal(300)),
    ],
    "clientes": [
        *COMPANY_TABLES["clientes"],
        (200, 1, "Vila-Açu 2º!", COMPANY_ID),
        (200, 2, "Eva", None),
    ],
    "pacotesdiarios": [
        make_package("2025-11-30"),
        make_package("2025-11-30", contract=2, price="20"),
        make_package(price="15"),
        make_package(status="cancelado ", price="1"),
        make_package(contract=2, status=CANCELLED, price="20"),
        make_package(contract=3, price="7"),
    ],
    "docreceber": [
        make_invoice(1),
        make_invoice(2, amount="5", city=200),
        make_invoice(3, amount="9", flags=(1, 0)),
        make_invoice(4, None, "3"),
        make_invoice(5, amount="2", customer=9),
        make_invoice(6, amount="30", city=200, customer=2),
    ],
}

# Filters that select the rows to check for jobs with large results.
RESULT_FILTERS = {
    "statement_features": "id_item = 41 AND mes IN ('2025-03-01', '2025-04-01')",
    "contract_base_projection": "months_ahead = 2 AND expected > 0 AND cidade < 300",
}


def approx_rows(actual_rows: list[tuple]) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in actual_rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_job(name):
        return rows(
            JOBS[name](spark, source_dir).filter(RESULT_FILTERS.get(name, "true"))
        )

    return run_cases_concurrently(
        run_job, get_selected_params(request, "test_worked_example", "name")
    )


def test_forecasts_on_linear_monthly_trend(spark, source):
    trend_entries = [
        entry(day=f"{2022 + t // 12}-{t % 12 + 1:02d}-15", amount=str(t))
        for t in range(48)
    ]
    source_dir = source(lancamentos=trend_entries, orcamento=TABLES["orcamento"])
    error_metrics = rows(
        JOBS["statement_forecast_backtest"](spark, source_dir), "model", "mae", "rmse"
    )
    assert approx_rows(error_metrics) == [
        ("last_year", 12, 12),
        ("recent_mean", 3, (29 / 3) ** 0.5),
        ("trend_season", 0, 0),
    ]
    assert approx_rows(rows(JOBS["forecast_vs_budget"](spark, source_dir))) == [
        (41, 11, 303, 300, 3, 0.01)
    ]
