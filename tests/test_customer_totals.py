"""Tests for the package totals used by the customer extract and its audit, on synthetic data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, spark_partition_id
from tallyhouse.operators import joins
from tests.samples import ACTIVE
from tests.support import rows


def make_packages(spark, num_rows: int, contract_expr: str):
    return spark.range(0, num_rows, 1, 6).selectExpr(
        "DATE '2025-12-31' AS dataposicao",
        f"{contract_expr} AS idcontrato",
        f"'{ACTIVE}' AS descricaosituacaocontrato",
        "CAST(10 AS decimal(14,2)) AS valorpacotedesconto",
    )


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4000)
    lookup = spark.range(10).toDF("idcontrato")
    for num_rows in (20_000, 100_000):
        packages = make_packages(spark, num_rows, "id")
        count_agg = count("*").alias("held")
        groups = joins.grouped_lookup_join(
            packages, lookup, ["idcontrato"], ["dataposicao"], count_agg
        )
        partition_sizes = [
            size
            for _, size in groups.groupBy(spark_partition_id()).sum("held").collect()
        ]
        assert sum(partition_sizes) == num_rows and max(partition_sizes) < 5000
