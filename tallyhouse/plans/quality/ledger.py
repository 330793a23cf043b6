"""Data quality checks for ledger entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse import rules
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.money import TOTAL_TYPE, prorate, safe_divide, to_cents, total
from tallyhouse.functions.text import tidy
from tallyhouse.operators.columns import with_pushdown_barrier
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import compute_median_bounds
from tallyhouse.periods import DateLike, add_months, as_month
from tallyhouse.plans.ledger.entries import (
    account,
    filter_booked,
    read_booked_entries,
    city_name,
)
from tallyhouse.plans.ledger.fact import keyed_entries, unmatched_values, violations
from tallyhouse.sources.storage import materialize
from tallyhouse.workspace import Workspace


def _read_keyed_ledger(
    spark: SparkSession, source: str, warehouse: str | None
) -> DataFrame:
    workspace = Workspace(spark, source, warehouse)
    return keyed_entries(workspace.read("lancamentos"), workspace)


def ledger_load_gate(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report whether each workbook would pass load validation, with violation counts per rule.

    Dropped entries and ``null_amounts`` do not count as violations.
    """
    in_scope = ~col("dropped")
    return (
        _read_keyed_ledger(spark, source, warehouse)
        .groupBy("arquivo")
        .agg(
            count("*").alias("rows_in"),
            count_if("dropped").alias("rows_dropped"),
            *[
                count_if(in_scope & is_violated).alias(rule)
                for rule, is_violated in violations().items()
            ],
            count_if(in_scope & expr("valor IS NULL AND NOT bad_amount")).alias(
                "null_amounts"
            ),
            bool_and(expr("dropped OR sound")).alias("passed"),
        )
    )


def ledger_reconciliation(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile entry counts and amounts between the source and the fact table by month.

    An entry's ``fate`` is ``dropped`` (out of scope), ``faulty`` (invalid), ``held`` (valid, but
    in a workbook with an invalid entry) or ``loaded``.
    """
    by_workbook = (
        _read_keyed_ledger(spark, source, warehouse)
        .groupBy(
            "arquivo",
            month_start("data").alias("mes"),
            "dropped",
            expr("NOT (dropped OR sound)").alias("faulty"),
        )
        .agg(
            count("*").alias("entries"),
            total("valor", col("valor") > 0).alias("credits"),
            total("valor", col("valor") < 0).alias("debits"),
        )
    )
    outcome = (
        when(col("dropped"), "dropped")
        .when(col("faulty"), "faulty")
        .when(bool_or("faulty").over(Window.partitionBy("arquivo")), "held")
        .otherwise("loaded")
    )
    return (
        by_workbook.withColumn("fate", outcome)
        .groupBy("mes", "fate")
        .agg(
            F.sum("entries").alias("entries"),
            count("*").alias("workbooks"),
            total("credits").alias("credits"),
            total("debits").alias("debits"),
        )
    )


def ledger_unmatched_values(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """List the city names, cities and accounts that fail master data lookups, and their impact.

    ``problem`` is ``city`` (unknown city), ``region`` (the city has no unique current region) or
    ``account`` (not in the chart of accounts).
    """
    return unmatched_values(_read_keyed_ledger(spark, source, warehouse))


def ledger_repeated_entries(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Find duplicate booked entries and the ``excess`` amount they add.

    Duplicates have the same document, account, city, date and amount after normalization.
    """
    entries = Workspace(spark, source, warehouse).read("lancamentos")
    cleaned = with_pushdown_barrier(
        filter_booked(entries),
        documento=tidy("documento"),
        conta=account("conta"),
        city_name=city_name("cidade_apos_rateio"),
    )
    dedup_keys = ("documento", "conta", "city_name", "data", "valor")
    by_workbook = (
        cleaned.filter("documento != ''")
        .groupBy(*dedup_keys, "arquivo")
        .agg(
            count("*").alias("copies"),
            F.min(struct("recebido_em", "linha")).alias("first"),
        )
    )
    duplicates = (
        by_workbook.groupBy(*dedup_keys)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("workbooks"),
            F.min(struct("first.recebido_em", "arquivo", "first.linha")).alias("first"),
        )
        .filter("copies > 1")
    )
    return duplicates.selectExpr(
        *dedup_keys,
        "copies",
        "workbooks",
        "first.arquivo AS first_arquivo",
        "first.linha AS first_linha",
        f"CAST(valor * (copies - 1) AS {TOTAL_TYPE}) AS excess",
    )


def ledger_late_entries(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize each month's entries by arrival lag in months, with cumulative completeness."""
    lag_months = (month_index("recebido_em") - month_index("mes")).alias("lag_months")
    totals_by_lag = (
        read_booked_entries(Workspace(spark, source, warehouse))
        .groupBy("mes", lag_months)
        .agg(count("*").alias("entries"), total("valor").alias("valor"))
    )
    month_window = Window.partitionBy("mes")
    running_window = month_window.orderBy("lag_months")
    return totals_by_lag.withColumns(
        {
            "known_valor": F.sum("valor").over(running_window).cast(TOTAL_TYPE),
            "completeness": safe_divide(
                F.sum("entries").over(running_window),
                F.sum("entries").over(month_window),
            ),
        }
    )


def missing_accruals(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    month: DateLike = rules.CLOSING_DAY,
    lookback: int = 6,
    min_months: int = 3,
) -> DataFrame:
    """Find each region's recurring accounts that have no entries in the closing month.

    An account is recurring if it has entries in at least ``min_months`` of the previous
    ``lookback`` months. The ``suggested`` accrual is the mean total of the months with entries.
    """
    month = as_month(month)
    months_booked = count("*")
    return (
        read_booked_entries(Workspace(spark, source, warehouse), "conta", "id_regional")
        .filter(col("mes").between(add_months(month, -lookback), month))
        .groupBy("conta", "id_regional", "mes")
        .agg(F.sum("valor").alias("valor"))
        .groupBy("conta", "id_regional")
        .agg(
            months_booked.alias("months_booked"),
            F.max("mes").alias("last_month"),
            prorate(total("valor"), lit(1), months_booked).alias("suggested"),
        )
        .filter((col("months_booked") >= min_months) & (col("last_month") < month))
    )


def find_amount_outliers(
    entries: DataFrame, threshold: int, min_entries: int
) -> DataFrame:
    """Return entries more than ``threshold`` median absolute deviations from the account median.

    Medians are expressed in half cents and median absolute deviations in quarter cents. Both are
    whole numbers in those units, so the comparison uses exact integer arithmetic.
    """
    amount_counts = materialize(
        entries.groupBy("conta", to_cents("valor").alias("cents")).count()
    )
    medians = materialize(
        compute_median_bounds(amount_counts, ["conta"], "cents")
        .filter(col("size") >= min_entries)
        .selectExpr("conta", "low + high AS median_halves")
    )
    deviations = lookup_join(amount_counts, medians, "conta", "inner").selectExpr(
        "conta", "median_halves", "abs(2 * cents - median_halves) AS halves", "count"
    )
    account_stats = materialize(
        compute_median_bounds(deviations, ["conta", "median_halves"], "halves")
        .selectExpr("conta", "median_halves", "low + high AS deviation_quarters")
        .filter("deviation_quarters > 0")
    )
    diff_quarter_cents = to_cents("valor") * 4 - col("median_halves") * 2
    return (
        lookup_join(entries, account_stats, "conta", "inner")
        .filter(F.abs(diff_quarter_cents) > col("deviation_quarters") * threshold)
        .select(
            "arquivo",
            "linha",
            "conta",
            "valor",
            (col("median_halves") / 200).alias("median_amount"),
            (col("deviation_quarters") / 400).alias("median_deviation"),
            safe_divide(diff_quarter_cents, "deviation_quarters").alias("score"),
        )
    )


def ledger_amount_outliers(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    *,
    threshold: int = 10,
    min_entries: int = 20,
) -> DataFrame:
    """Flag booked entries whose amount is an outlier for their account.

    Uses the exact median and median absolute deviation (MAD), which are robust to outliers.
    Accounts with fewer than ``min_entries`` entries or a MAD of zero are skipped.
    """
    entries = read_booked_entries(Workspace(spark, source, warehouse), "conta")
    return find_amount_outliers(entries, threshold, min_entries)
