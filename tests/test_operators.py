"""Test the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import accumulate
from statistics import median_high, median_low

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tallyhouse.errors import SchemaError, ValidationError
from tallyhouse.operators import (
    checks,
    columns,
    filters,
    history,
    idsets,
    joins,
    merge,
    running,
)
from tallyhouse.operators.columns import create_literal_df
from tallyhouse.operators.fuzzy import edit_distance_join
from tests.support import collect_multiset, physical_plan, rows, without_broadcasts


@pytest.fixture
def dice():
    return random.Random(3)


def test_resolve_columns_uses_first_matching_alias():
    aliases = {"key": ["id", "code"]}
    assert columns.resolve_columns(["code", "ID"], ["key"], "t", aliases) == ["ID"]
    with pytest.raises(SchemaError, match="key or id or code"):
        columns.resolve_columns(["name"], ["key"], "t", aliases)


def test_lenient_cast_defaults_where_strict_cast_fails(spark):
    strings_df = create_literal_df(spark, zip(["12.0", "junk", None]), "n string")
    assert rows(columns.lenient_cast(strings_df, {"n": "bigint"})) == [
        (12,),
        (None,),
        (None,),
    ]
    assert rows(columns.lenient_cast(strings_df, {"n": "bigint"}, default=0)) == [
        (0,),
        (0,),
        (12,),
    ]
    with pytest.raises(PySparkException, match="not bigint"):
        columns.strict_cast(strings_df, {"n": "bigint"}, "texts").collect()


def test_month_filter_merges_adjacent_months_and_skips_gaps(spark):
    days = [date(2025, 10, 30) + timedelta(days=n) for n in range(160)]
    df = create_literal_df(spark, zip([*days, None]), "day date")
    predicate = filters.in_months("day", ["2026-03-31", "2025-12-15", "2026-01-01"])
    assert rows(df.filter(predicate)) == [
        (day,) for day in days if day.month in (12, 1, 3)
    ]
    assert df.filter(filters.in_months("day", [])).count() == 0


def test_validation_reports_failed_rules(spark):
    facts_df = create_literal_df(
        spark, [(1, "CPF"), (None, "CPF"), (2, None)], "id int, kind string"
    )
    assert (
        checks.validate(facts_df.filter("id = 1"), "facts", ["id"], {"kind": ["CPF"]})
        == 1
    )
    with pytest.raises(ValidationError, match="'null_id': 1, 'unknown_kind': 1"):
        checks.validate(facts_df, "facts", ["id"], {"kind": ["CPF"]})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(spark, how):
    session = without_broadcasts(spark)
    facts_df = session.range(0, 6000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key"
    )
    values = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    lookup_df = create_literal_df(session, values, "key int, v string")
    assert collect_multiset(
        joins.lookup_join(facts_df, lookup_df, "key", how)
    ) == collect_multiset(facts_df.join(lookup_df, "key", how))


def test_salting_splits_identical_rows_of_a_hot_key(spark):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(0, 60_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 1, id) AS key"
    )
    joined_df = joins.lookup_join(
        facts_df, session.range(60_000).toDF("key"), "key", "inner"
    )
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 1)).collect()
    )
    assert max(count for _, count in hot_key_counts) < 20_000 / 3


def test_grouped_lookup_splits_only_hot_keys_and_shuffles_each_side_once(spark):
    session = without_broadcasts(spark)
    key_expr = "if(id % 3 = 0, 1, nullif(id % 500, 7)) AS key"
    facts_df = session.range(0, 60_000, 1, 8).selectExpr(key_expr, "id % 7 AS day")
    values = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    lookup_df = create_literal_df(session, values, "key int, v string")
    grouped_df = joins.grouped_lookup_join(
        facts_df, lookup_df, ["key"], ["day"], F.count("*").alias("n")
    )
    assert physical_plan(grouped_df).count("Exchange") == 2
    expected_df = (
        facts_df.join(lookup_df, "key", "left").groupBy("key", "day", "v").count()
    )
    split_df = grouped_df.filter("is_split")
    assert collect_multiset(split_df.select("key")) == {(1,): 8 * 7 * 2}
    unsplit_df = grouped_df.filter("NOT is_split").select("key", "day", "v", "n")
    assert collect_multiset(
        unsplit_df.union(split_df.groupBy("key", "day", "v").sum("n"))
    ) == collect_multiset(expected_df)


def test_lookup_with_too_many_rows_is_not_broadcast(spark):
    facts_df = spark.range(10)
    assert "Broadcast" in physical_plan(
        joins.lookup_join(facts_df, spark.range(1000), "id")
    )
    assert not joins.fits_broadcast(spark.range(joins.MAX_BROADCAST_ROWS + 1))


def test_only_tiny_tables_are_broadcast_when_auto_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert joins.fits_broadcast(spark.range(500_000)) and joins.fits_broadcast(
        session.range(500)
    )
    assert not joins.fits_broadcast(session.range(500_000))


def test_id_bitmaps_round_trip_and_intersect(spark, dice):
    ids = [dice.randint(-200, 200) for _ in range(500)] + [-(2**63), 2**63 - 1, None]
    ids_df = create_literal_df(spark, zip(ids), "id bigint")
    bitmaps_df = idsets.build_bitmaps(ids_df, "id")
    distinct_ids = sorted(set(ids) - {None})
    assert rows(idsets.explode_bitmaps(bitmaps_df, col("members"), "id"), "id") == list(
        zip(distinct_ids)
    )

    group_bitmaps_df = idsets.build_bitmaps(
        spark.range(0, 150).withColumn("rest", col("id") % 3), "id", "rest"
    )
    overlap_df = (
        idsets.overlaps(bitmaps_df, group_bitmaps_df).groupBy("rest").sum("shared")
    )
    assert dict(overlap_df.collect()) == Counter(
        n % 3 for n in distinct_ids if 0 <= n < 150
    )


@pytest.mark.parametrize("slicing", ["magnitude", "range"])
def test_running_totals_match_sequential_cumulative_sum(spark, dice, slicing):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = [
        (dice.choice(["a", None]), dice.choice([5, dice.randint(-99, 99)]), n)
        for n in range(400)
    ]
    df = create_literal_df(session, data, "g string, v bigint, n int")
    if slicing == "range":
        sliced_df = running.with_range_slices(df, ["g", "v", "n"])
        assert (
            sliced_df.filter("v = 5 AND g = 'a'").select("slice").distinct().count() > 1
        )
    else:
        sliced_df = df.withColumn("slice", running.magnitude_slice(col("v")))
    result = rows(running.with_running_totals(sliced_df, ["g"], ["v", "n"], v=col("v")))
    for group in ("a", None):
        values = sorted(v for g, v, _ in data if g == group)
        expected = [
            (running_total, sum(values)) for running_total in accumulate(values)
        ]
        assert [row[3:] for row in result if row[0] == group] == expected


def test_median_bounds_are_exact(spark, dice):
    groups = {
        size: [dice.randint(-size, size) ** 3 for _ in range(size)]
        for size in range(1, 40)
    }
    groups |= {100: [7] * 10, 101: [-(10**13)] * 5 + [10**13] * 5}
    pairs = [(group, value) for group, values in groups.items() for value in values]
    histogram_df = (
        create_literal_df(spark, pairs, "g int, v bigint").groupBy("g", "v").count()
    )
    expected = [
        (group, len(values), median_low(values), median_high(values))
        for group, values in groups.items()
    ]
    assert rows(running.compute_median_bounds(histogram_df, ["g"], "v")) == expected


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, dice, limit):
    names, targets = (
        {"".join(dice.choices("AB’😀", k=dice.randint(0, 8))) for _ in range(80)}
        for _ in range(2)
    )
    matches_df = edit_distance_join(
        create_literal_df(spark, zip(names), "name string"),
        "name",
        create_literal_df(spark, zip(targets), "target string"),
        "target",
        limit,
    )
    distances = [(a, b, edit_distance(a, b)) for a in names for b in targets]
    assert rows(matches_df) == sorted(pair for pair in distances if pair[2] <= limit)


def test_as_of_join_picks_the_latest_of_overlapping_versions(spark, dice):
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(15)]
    bounds = [*days, None]
    versions = [(n, n % 4, dice.choice(bounds), dice.choice(bounds)) for n in range(40)]
    schema = "version int, key int, vigente_de date, vigente_ate date"
    intervals_df = history.build_validity_intervals(
        create_literal_df(spark, versions, schema), "key", "version"
    )
    probes = [(key, day) for key in range(5) for day in days]

    expected = []
    for key, day in probes:
        valid_versions = [
            (start, n)
            for n, k, start, end in versions
            if k == key and start and start <= day <= (end or day)
        ]
        expected.append(
            (
                key,
                day,
                len(valid_versions),
                max(valid_versions)[1] if valid_versions else None,
            )
        )
    probes_df = create_literal_df(spark, probes, "key int, day date")
    assert rows(history.join_as_of(probes_df, intervals_df, "key", "day")) == expected


def test_surrogate_keys_are_unique_above_existing_keys_and_partition_independent(spark):
    names_df = spark.range(500).toDF("name")
    existing_df = spark.range(1000).toDF("key")
    single_partition_rows, multi_partition_rows = (
        rows(
            merge.assign_surrogate_keys(
                names_df.repartition(num_partitions), ["name"], existing_df, "key"
            )
        )
        for num_partitions in (1, 7)
    )
    keys = {key for _, key in single_partition_rows}
    assert (
        single_partition_rows == multi_partition_rows
        and len(keys) == 500
        and min(keys) > 999
    )


@pytest.mark.parametrize(("size", "passes_through"), [(5, False), (5000, True)])
def test_upsert_of_a_small_batch_bypasses_untouched_rows(spark, size, passes_through):
    def sum_by_id(target_df, updates_df):
        return target_df.union(updates_df).groupBy("id").agg(F.sum("n").alias("n"))

    target_df = spark.range(size).selectExpr("id", "1L AS n")
    updates_df = create_literal_df(
        spark, [(1, 5), (1, 5), (-1, 7)], "id bigint, n bigint"
    )
    merged_df = merge.upsert(target_df, updates_df, "id", sum_by_id)
    assert dict(merged_df.collect()) == dict.fromkeys(range(size), 1) | {1: 11, -1: 7}
    assert ("LeftAnti" in physical_plan(merged_df)) == passes_through


def test_find_changed_partitions_detects_modified_missing_and_duplicate_rows(spark):
    stored_df = create_literal_df(
        spark, [(1, 5), (2, 5), (3, 5), (4, 5)], "part int, v int"
    )
    incoming_df = create_literal_df(
        spark, [(1, 5), (2, 6), (4, 5), (4, 5), (5, 5)], "part int, v int"
    )
    assert sorted(merge.find_changed_partitions(stored_df, incoming_df, "part")) == [
        2,
        3,
        4,
        5,
    ]


def test_large_explode_of_small_table_is_not_broadcast(spark):
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("explode(sequence(1, 600000))")
    )
