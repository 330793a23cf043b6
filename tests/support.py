"""Helpers for running jobs and comparing their results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import MAX_BROADCAST_BYTES_CONF
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.specs import load_sql_statement


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def data_files(directory: str) -> set[Path]:
    """Return the Parquet files under a directory. Names are unique, so rewrites change the set."""
    return set(Path(directory).rglob("part-*.parquet"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Create a session that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def run_sql(source: str, statement: str, **overrides: DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the source tables, optionally overriding some with DataFrames."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        for table, df in overrides.items():
            connection.from_arrow(df.toArrow()).create_view(table)
        return connection.sql(statement).to_arrow_table()


def run_named_sql(
    source: str, name: str, last_year: int = 2026, **overrides: DataFrame
) -> list[tuple]:
    """Return the rows of a packaged SQL statement, with the calendar ending in ``last_year``."""
    statement = load_sql_statement(name).replace(
        "2022 AND 2026", f"2022 AND {last_year}"
    )
    return [
        tuple(row.values())
        for row in run_sql(source, statement, **overrides).to_pylist()
    ]


def assert_matches_sql(df: DataFrame, source: str, name: str) -> None:
    assert_same_table(df.toArrow(), run_sql(source, load_sql_statement(name)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order; floats use a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        for name in float_columns:
            pair = actual_row[name], expected_row[name]
            if None not in pair and math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-7):
                actual_row[name] = expected_row[name]
        assert actual_row == expected_row


def run_cases_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Run the cases in a thread pool, since jobs on small tables mostly wait on Spark stages."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def get_selected_params(request, test_name: str, param_name: str) -> list:
    """Return the values of a test parameter selected in the current pytest session."""
    items = [item for item in request.session.items if item.module is request.module]
    return [
        item.callspec.params[param_name]
        for item in items
        if item.originalname == test_name
    ]
