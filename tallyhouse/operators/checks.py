"""Data quality metrics. All are computed as aggregates, without collecting the input rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.errors import ValidationError
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.filters import null_safe_isin


def sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    """Sum the counts, optionally filtered by ``condition``, returning 0 if there are none."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(
        F.sum(count if condition is None else when(condition, count)), lit(0)
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when none of the columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (``rows``) and ``metrics`` on the returned DataFrame's next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )


def violation_counts(
    not_null: Iterable[str], allowed_values: Mapping[str, Iterable[str]] | None = None
) -> dict[str, Column]:
    """Build one aggregate per rule, counting rows with a null key or a disallowed value."""
    counts = {f"null_{name}": count_if(isnull(name)) for name in not_null}
    for name, allowed in (allowed_values or {}).items():
        counts[f"unknown_{name}"] = count_if(~null_safe_isin(name, allowed))
    return counts


def validate(
    df: DataFrame,
    dataset_name: str,
    not_null: Iterable[str],
    allowed_values: Mapping[str, Iterable[str]] | None = None,
) -> int:
    """Count the rows in one pass, and raise if any has a null key or a disallowed value."""
    counts = violation_counts(not_null, allowed_values)
    row_count, *rule_counts = df.agg(F.count("*"), *counts.values()).first()
    violations = {rule: count for rule, count in zip(counts, rule_counts) if count}
    if violations:
        raise ValidationError(f"{dataset_name} cannot be loaded: {violations}")
    return row_count


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and blank string counts, in a single pass."""
    metrics = [
        struct(
            lit(name).alias("source_column"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(is_blank(name) if dtype == "string" else lit(False)).alias(
                "blank_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    profile_df = df.agg(array(*metrics).alias("columns")).select(inline("columns"))
    return profile_df.withColumns(
        {
            "null_share": safe_divide("null_count", "row_count"),
            "all_null": expr("row_count > 0 AND null_count = row_count"),
        }
    )


def profile_key_uniqueness(keys_df: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicates in ``keys_df``, ignoring keys that contain a null."""
    key_counts_df = keys_df.dropna().groupBy(keys_df.columns).count()
    return key_counts_df.agg(
        sum_counts("count").alias("keyed_rows"),
        F.count("*").alias("distinct_keys"),
        count_if(col("count") > 1).alias("repeated_keys"),
        coalesce(F.max("count"), lit(0)).alias("largest_repeat"),
    ).withColumn("passed", col("repeated_keys") == 0)


def profile_referential_integrity(
    child_df: DataFrame,
    child_columns: Sequence[str],
    parent_df: DataFrame,
    parent_columns: Sequence[str],
) -> DataFrame:
    """Return a one-row summary of child rows by the number of parent rows they reference.

    Both sides are counted per key in one aggregation instead of being joined, so a hot key is
    reduced before the shuffle and duplicate parent keys cause no fan-out.
    """
    tagged_dfs = [
        child_df.select(*child_columns, lit(True).alias("is_child")),
        parent_df.select(*parent_columns, lit(False)).toDF(*child_columns, "is_child"),
    ]
    key_counts_df = (
        union_by_name(tagged_dfs)
        .groupBy(*child_columns)
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    key_not_null = all_not_null(*child_columns)
    parent_count = col("parents")
    return key_counts_df.agg(
        sum_counts("children").alias("child_rows"),
        sum_counts("children", ~key_not_null).alias("null_refs"),
        sum_counts("children", key_not_null & (parent_count == 0)).alias("orphan_rows"),
        sum_counts("children", key_not_null & (parent_count == 1)).alias("single_rows"),
        sum_counts("children", key_not_null & (parent_count > 1)).alias("multi_rows"),
        count_if(key_not_null & (parent_count == 0)).alias("orphan_keys"),
    )
