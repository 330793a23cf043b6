"""Boundary tests for reports and audits, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from tallyhouse.plans.crm.snapshots import contract_status_history
from tallyhouse.plans.quality.ledger import ledger_amount_outliers, missing_accruals
from tallyhouse.plans.reports import billing, concentration, statement
from tests.samples import (
    ACTIVE,
    COMPANY_TABLES,
    COMPANY_ID,
    PAUSED,
    entry,
    make_invoice,
    make_package,
)
from tests.support import rows


def test_income_statement_registers_revenue_and_cost_views(spark, source):
    entries = [
        entry(),
        entry(account="5.1 Postes", amount="-4"),
        entry(account="9.9", amount="1"),
    ]
    result_df = statement.income_statement_rollup(spark, source(lancamentos=entries))
    assert rows(result_df.filter("natureza IS NULL"), "nivel", "valor")[:2] == [
        (0, 7),
        (1, 1),
    ]
    assert rows(spark.table("dre_receitas"), "nivel", "valor") == [
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    assert rows(spark.table("dre_custos"), "valor") == [(-4,)] * 3


def test_pareto_threshold_is_met_at_exactly_eighty_percent(spark, source):
    costs = {"a": "-0.7", "b": "-0.1", "c": "-0.1", "d": "-0.1"}
    source_dir = source(
        lancamentos=[entry(account=name, amount=cost) for name, cost in costs.items()]
    )
    vital_flags = rows(concentration.cost_pareto(spark, source_dir), "conta", "vital")
    assert vital_flags == [("a", True), ("b", True), ("c", False), ("d", False)]
    [metrics] = concentration.cost_concentration(spark, source_dir).collect()
    assert (
        metrics.entries_for_80,
        round(metrics.herfindahl, 9),
        round(metrics.gini, 9),
    ) == (2, 0.52, 0.45)


def test_revenue_ranking_breaks_ties_by_customer_key(spark, source):
    source_dir = source(
        docreceber=[make_invoice(number, customer=number) for number in range(1, 21)]
    )
    rankings = rows(
        concentration.customer_revenue_pareto(spark, source_dir),
        "cliente",
        "place",
        "abc",
    )
    assert rankings == [
        (n, n, abc_class) for n, abc_class in enumerate("A" * 16 + "BBBC", 1)
    ]


def test_reconciliation_tolerance_includes_exactly_five_percent(spark, source):
    entries = [
        entry(day="2025-11-01", amount="105"),
        entry(day="2025-12-01", amount="94.99"),
    ]
    source_dir = source(
        lancamentos=entries,
        docreceber=[
            make_invoice(1, "2025-10-05", None),
            make_invoice(2, "2025-11-05"),
            make_invoice(3),
        ],
    )
    statuses = [row[-1] for row in rows(billing.billing_vs_ledger(spark, source_dir))]
    assert statuses == ["crm_only", "agrees", "differs"]


def test_split_allocates_rounding_remainder_to_companies_and_preserves_total(
    spark, source
):
    source_dir = source(
        lancamentos=[entry(day="2025-11-01"), entry(day="2025-12-01", amount="-0.03")],
        clientes=[*COMPANY_TABLES["clientes"], (100, 2, "Loja", COMPANY_ID)],
        docreceber=[make_invoice(1), make_invoice(2, customer=2)],
    )
    allocations = [
        row[-3:] for row in rows(billing.ledger_split_by_taxpayer(spark, source_dir))
    ]
    assert allocations == [(0, 0, 10), (Decimal("-0.01"), Decimal("-0.02"), 0)]


def test_outliers_must_exceed_ten_deviations(spark, source):
    amounts = ["99"] * 9 + ["101"] * 9 + ["110", "89.99"]
    entries = [entry(linha=row, amount=amount) for row, amount in enumerate(amounts)]
    outliers_df = ledger_amount_outliers(spark, source(lancamentos=entries))
    assert [row[3:] for row in rows(outliers_df)] == [
        (Decimal("89.99"), 100, 1, -10.01)
    ]


def test_recurring_account_missing_from_closing_month_gets_an_accrual(spark, source):
    months_by_account = {
        "lapsed": [5, 6, 9, 11],
        "booked": [9, 10, 11, 12],
        "rare": [4, 5, 10, 11],
    }
    entries = [
        entry(account=account, day=f"2025-{month:02d}-10", amount=f"-{month}")
        for account, months in months_by_account.items()
        for month in months
    ]
    expected = ("lapsed", 11, 3, date(2025, 11, 1), Decimal("-8.67"))
    assert rows(missing_accruals(spark, source(lancamentos=entries))) == [expected]


def test_status_interval_ends_on_skipped_snapshot_but_spans_days_without_snapshots(
    spark, source
):
    packages = [
        make_package("2025-12-01"),
        make_package("2025-12-03"),
        make_package("2025-12-03", status=PAUSED),
    ]
    packages += [make_package("2025-12-10", status="?"), make_package("2025-12-11")]
    assert rows(contract_status_history(spark, source(pacotesdiarios=packages))) == [
        (1, date(2025, 12, 1), ACTIVE, date(2025, 12, 9), 2, False),
        (1, date(2025, 12, 11), ACTIVE, None, 1, True),
    ]
