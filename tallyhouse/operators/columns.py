"""Helpers for resolving, casting and aligning columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaError


def resolve_columns(
    available: Iterable[str],
    required: Iterable[str],
    dataset_name: str,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> list[str]:
    """Resolve each required column to its first name or alias found in ``available``.

    Matching is case-insensitive, as in Spark. Raises ``SchemaError`` if a column is not found
    under any of its names.
    """
    name_lookup = {name.lower(): name for name in available}
    resolved, missing = [], []
    for column in required:
        names = (column, *(aliases or {}).get(column, ()))
        matches = [
            name_lookup[name.lower()] for name in names if name.lower() in name_lookup
        ]
        if matches:
            resolved.append(matches[0])
        else:
            missing.append(" or ".join(names))
    if missing:
        raise SchemaError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )
    return resolved


def strict_cast(
    df: DataFrame, types: Mapping[str, str], dataset_name: str
) -> DataFrame:
    """Select and cast only the columns in ``types``, in order; an invalid value fails the job."""
    resolve_columns(df.columns, types, dataset_name)
    source_types = dict(df.dtypes)
    columns = []
    for name, dtype in types.items():
        value = col(name)
        if source_types.get(name) != dtype:
            converted = value.try_cast(dtype)
            cast_error = raise_error(
                f"{dataset_name}: column {name} holds a value that is not {dtype}"
            )
            value = when(value.isNotNull() & converted.isNull(), cast_error).otherwise(
                converted
            )
        columns.append(value.alias(name))
    return df.select(columns)


def lenient_cast(
    df: DataFrame, types: Mapping[str, str], default: int | None = None
) -> DataFrame:
    """Cast numeric columns, falling back to ``default`` for null or invalid values.

    Values are cast to decimal first, so that the string "12.0" becomes the integer 12.
    """
    converted = {
        name: coalesce(
            col(name).try_cast("decimal(38,10)").try_cast(dtype),
            lit(default).cast(dtype),
        )
        for name, dtype in types.items()
    }
    return df.withColumns(converted)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, **columns) -> DataFrame:
    """Add expensive columns that will be filtered on or reused, blocking predicate pushdown.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It
    cannot push these filters below a generator, so the columns are evaluated exactly once per row.
    """
    computed = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(0).select(*null_cols).limit(0)
