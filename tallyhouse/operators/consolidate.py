"""Union sheets by header, and infer numeric types for columns that contain only numbers.

The input comes from ``sources.workbooks.decode``: a map of ``cells`` per row, plus one row with
a null ``linha`` per file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    map_from_entries,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.money import is_plain_number
from tallyhouse.functions.text import drop_float_suffix
from tallyhouse.operators.joins import lookup_join

# Inferred type -> the map column that holds the cells of that type, keyed by header.
MAP_COLUMN_BY_TYPE = {"bigint": "integers", "double": "numbers", "string": "texts"}


def _cast_cell(cell: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return regexp_extract(cell, r"\A(-?\d++)(?:\.0++)?\z", 1).try_cast("bigint")
    if dtype == "double":
        # Adding zero turns -0.0 into 0.0.
        return cell.try_cast("double") + 0.0
    return drop_float_suffix(cell)


def _explode_cells(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.select("linha", explode("cells").alias("header", "cell"))


def describe_columns(decoded_df: DataFrame) -> DataFrame:
    """Return the ``inferred_type``, ``workbooks`` count and ``filled`` cell count per ``header``.

    A single non-numeric cell in any file makes the whole column a string. ``row_count`` is the
    total number of data rows across all files.
    """
    cell = col("cell")
    is_number = is_plain_number(cell)
    is_integer = when(is_number, _cast_cell(cell, "bigint").isNotNull())
    numeric_type = when(bool_and(is_integer), "bigint").otherwise("double")
    return (
        _explode_cells(decoded_df)
        .groupBy("header")
        .agg(
            when(bool_and(is_number), numeric_type)
            .otherwise("string")
            .alias("inferred_type"),
            count_if(isnull("linha")).alias("workbooks"),
            count(cell).alias("filled"),
        )
        .withColumn("row_count", decoded_df.agg(count("linha")).scalar())
    )


def consolidate(decoded_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return all data rows, with their non-empty cells cast and collected into one map per type."""
    cells_df = decoded_df.filter("linha IS NOT NULL").select(
        "arquivo", "linha", explode_outer("cells").alias("header", "cell")
    )
    typed_df = lookup_join(
        cells_df, profile_df.select("header", "inferred_type"), "header"
    )
    map_cols = []
    for dtype, name in MAP_COLUMN_BY_TYPE.items():
        entry = struct("header", _cast_cell(col("cell"), dtype))
        entries = collect_list(when(col("inferred_type") == dtype, entry))
        map_cols.append(map_from_entries(sort_array(entries)).alias(name))
    return typed_df.groupBy("arquivo", "linha").agg(*map_cols)


def expand_map_columns(
    consolidated_df: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Expand the maps into one typed column per header. Null strings become empty strings.

    Spark column names are case-insensitive, so a colliding header gets trailing underscores.
    """
    selected = {name: col(name) for name in ("arquivo", "linha")}
    for header, dtype in sorted(types.items()):
        name, cell = header, col(MAP_COLUMN_BY_TYPE[dtype])[header]
        while name.lower() in selected:
            name += "_"
        filled = coalesce(cell, lit("")) if dtype == "string" else cell
        selected[name.lower()] = filled.alias(name)
    return consolidated_df.select(*selected.values())


def with_distinct_counts(decoded_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Add ``distinct_values``, each column's distinct count after casting, to the profile."""
    cell = col("cell")
    dtype = col("inferred_type")
    value = (
        when(dtype == "bigint", _cast_cell(cell, "bigint").cast("string"))
        .when(dtype == "double", _cast_cell(cell, "double").cast("string"))
        .when(
            cell.isNotNull() | (col("filled") < col("row_count")),
            _cast_cell(cell, "string"),
        )
    )
    joined_df = lookup_join(_explode_cells(decoded_df), profile_df, "header", "inner")
    return joined_df.groupBy(profile_df.columns).agg(
        count_distinct(value).alias("distinct_values")
    )
