"""SCD Type 2 history: rows valid from ``vigente_de`` through ``vigente_ate`` (null: open-ended)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    dense_rank,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from tallyhouse.operators.joins import keep_last_per_key, lookup_join

_OPEN_END_DAY = 2**31 - 1


def is_valid_version() -> Column:
    """Match versions that have a start date and do not end before it."""
    return expr(
        "vigente_de IS NOT NULL AND (vigente_ate IS NULL OR vigente_ate >= vigente_de)"
    )


def build_scd2_history(
    assignments: DataFrame, key: str, value_column: str, version_id: str
) -> DataFrame:
    """Build contiguous versions with ``vigente_ate`` and ``flag_atual`` from dated assignments.

    Assignments are deduplicated per key and date, keeping the highest ``version_id``. An
    assignment that repeats the previous value does not start a new version.
    """
    non_null = assignments.select(version_id, key, value_column, "vigente_de").dropna()
    key_window = Window.partitionBy(key).orderBy("vigente_de")
    changes = (
        keep_last_per_key(non_null, [key, "vigente_de"], [version_id])
        .withColumn(
            "_repeats", lag(value_column).over(key_window).eqNullSafe(col(value_column))
        )
        .filter("NOT _repeats")
    )
    next_start = lead("vigente_de").over(key_window)
    return changes.select(
        *non_null.columns,
        date_sub(next_start, 1).alias("vigente_ate"),
        next_start.isNull().alias("flag_atual"),
    )


def build_validity_intervals(
    versions: DataFrame, key: str, version_id: str, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten possibly overlapping versions into disjoint validity intervals.

    Each interval is ``[span_start, span_end)`` in epoch days. It includes the number of
    ``valid_versions`` covering it, and the id and values of the one with the latest start date.
    Ties are broken by the highest id.
    """
    start = unix_date("vigente_de")
    end = coalesce(unix_date("vigente_ate") + 1, lit(_OPEN_END_DAY))
    endpoints = versions.filter(is_valid_version()).select(
        key,
        struct("vigente_de", version_id, *value_columns).alias("version"),
        explode(array(start, end)).alias("day"),
    )
    key_window = Window.partitionBy(key).orderBy("day")
    ranked = endpoints.withColumn("span", dense_rank().over(key_window))
    bounds = (
        ranked.select(key, "span", "day")
        .distinct()
        .withColumn("span_end", lead("day").over(key_window))
        .withColumnRenamed("day", "span_start")
    )
    coverage = (
        ranked.groupBy(key, "version")
        .agg(sequence(F.min("span"), F.max("span") - 1).alias("spans"))
        .select(key, "version", explode("spans").alias("span"))
        .groupBy(key, "span")
        .agg(count("*").alias("valid_versions"), F.max("version").alias("version"))
    )
    version_columns = [f"version.{name}" for name in (version_id, *value_columns)]
    return coverage.join(bounds, [key, "span"]).select(
        key, "span_start", "span_end", "valid_versions", *version_columns
    )


def join_as_of(
    df: DataFrame, intervals: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left-join each row by key to the interval containing its date, preserving the row count."""
    epoch_day = unix_date(date_column)
    in_interval = (epoch_day >= col("span_start")) & (epoch_day < col("span_end"))
    joined = lookup_join(df, intervals, key, where=in_interval)
    return joined.drop("span_start", "span_end").fillna(0, ["valid_versions"])
