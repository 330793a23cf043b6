"""Data profiles of the large source tables, for review before a load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lag, lit

from tallyhouse.functions.dates import in_calendar, month_index, month_start, parse_day
from tallyhouse.operators.checks import profile_nulls
from tallyhouse.operators.columns import union_by_name
from tallyhouse.periods import Calendar
from tallyhouse.workspace import Workspace

PROFILED_TABLES = (
    "lancamentos",
    "pacotesdiarios",
    "docreceber",
    "contratos",
    "clientes",
    "orcamento",
)

# Source table -> date column.
DATE_COLUMNS = {
    "lancamentos": "data_lancamento",
    "pacotesdiarios": "dataposicao",
    "docreceber": "d_datafaturamento",
}


def count_rows_by_day(workspace: Workspace) -> DataFrame:
    """Return the row ``count`` per ``source_table`` and raw date value, parsed as ``day``.

    String dates are aggregated before parsing, so each distinct string is parsed only once.
    """
    table_counts = []
    for table, column in DATE_COLUMNS.items():
        df = workspace.read(table)
        day = parse_day(column) if dict(df.dtypes)[column] == "string" else col(column)
        counts = df.groupBy(column).count()
        table_counts.append(
            counts.select(lit(table).alias("source_table"), day.alias("day"), "count")
        )
    return union_by_name(table_counts)


def period_coverage(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Report monthly coverage per source, including gaps, missing dates and out-of-range dates."""
    monthly_counts = (
        count_rows_by_day(Workspace(spark, source, warehouse))
        .groupBy("source_table", month_start("day").alias("mes"))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("day").alias("days_present"),
        )
    )
    current_index = month_index("mes")
    previous_index = lag(current_index).over(
        Window.partitionBy("source_table").orderBy("mes")
    )
    return monthly_counts.withColumns(
        {
            "in_calendar": coalesce(in_calendar("mes", Calendar.of(spark)), lit(False)),
            "months_skipped": current_index - previous_index - 1,
        }
    )


def source_null_profile(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Count the null and blank values in every column of the large source tables."""
    read = Workspace(spark, source, warehouse).read
    return union_by_name(
        profile_nulls(read(table)).select(lit(table).alias("source_table"), "*")
        for table in PROFILED_TABLES
    )
