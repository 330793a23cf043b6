"""Star schema reporting and fact table sync with the chart of accounts and bridge table."""

from datetime import datetime

import pytest

from tallyhouse import rules
from tallyhouse.plans.dimensions.bridge import bridge_history_rebuild
from tallyhouse.plans.dimensions.chart import chart_workbook_import
from tallyhouse.plans.ledger.star import ledger_fact_reclassify, star_income_statement
from tallyhouse.sources.tables import Table
from tests.samples import entry
from tests.support import rows
from tests.workbook_builder import build_workbook

HEADER = list(rules.CHART_HEADERS)
FIBRE_AS_COST = ["3.1 Fibra", "Rede", "Postes", "Custo"]


def test_latest_valid_chart_version_is_published(spark, source, warehouse):
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 2, 1)
    workbooks = [
        ("a.xlsx", earlier, build_workbook(HEADER, ["1"])),
        (
            "b.xlsx",
            earlier,
            build_workbook(HEADER, ["2", "x"], [" 2 ", "y"], [None, "z"]),
        ),
        ("c.xlsx", later, build_workbook(HEADER[:3], ["3"])),
    ]
    chart_df = chart_workbook_import(
        spark, source(planilhas_plano=workbooks), warehouse
    )
    assert rows(
        chart_df, "arquivo", "conta", "item_da_dre", "effective", "published"
    ) == [
        ("a.xlsx", "1", "", True, False),
        ("b.xlsx", "", "z", True, True),
        ("b.xlsx", "2", "x", False, True),
        ("b.xlsx", "2", "y", True, True),
    ]
    rejected_df = spark.read.parquet(f"{warehouse}/reports/chart_intake").filter(
        "outcome != 'ok'"
    )
    assert rows(rejected_df, "arquivo", "missing") == [("c.xlsx", "NATUREZA")]
