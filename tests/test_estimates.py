"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

from tallyhouse.plans.reports import estimates
from tests.support import run_named_sql, rows


def test_customer_count_is_exact_at_low_cardinality(spark, awkward_source):
    estimated = estimates.approx_billed_customers(spark, awkward_source)
    assert rows(estimated) == run_named_sql(awkward_source, "exact_billed_customers")


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_customers(invoices_per_customer):
        invoices = spark.range(60_000 * invoices_per_customer).selectExpr(
            "id % 2 AS codigodacidade",
            "id % 60000 AS cliente",
            "make_date(2025, 1 + id % 3, 1) AS d_datafaturamento",
            "0 AS boletoequipamento",
            "0 AS reparcelamento",
        )
        sketches = estimates.build_customer_sketches(invoices)
        return rows(estimates.estimate_customers_by_grain(sketches).drop("invoices"))

    exact = {
        "city_month": 10_000,
        "city_year": 30_000,
        "all_month": 20_000,
        "all_year": 60_000,
    }
    baseline = estimate_customers(1)
    assert all(
        abs(customers / exact[grain] - 1) < 0.05 for grain, _, _, customers in baseline
    )
    assert estimate_customers(3) == baseline


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, awkward_source
):
    for source in (data_dir / "sf0.1", awkward_source):
        estimated = rows(estimates.approx_invoice_quantiles(spark, source))
        exact = run_named_sql(source, "sorted_invoice_amounts")
        for row, (month, kind, amounts) in zip(estimated, exact, strict=True):
            count = len(amounts)
            assert row[:5] == (month, kind, count, amounts[0], amounts[-1])
            for value, quantile in zip(row[5:], estimates.QUANTILES.values()):
                min_rank = bisect_left(amounts, value) + 1
                max_rank = bisect_right(amounts, value)
                tolerance = 0.005 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )
