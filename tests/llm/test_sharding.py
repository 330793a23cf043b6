import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from tallyhouse.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    make_edge_case_documents,
)
from tests.support import rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 40, 100_000])
def test_jump_hash_matches_published_algorithm(shards):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    expected = [reference_jump_hash(int(key) % 2**64, shards) for key in keys]
    assert jump_hash(keys, shards).tolist() == expected


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_df = find_rows_to_reshard(spark.range(41_000).toDF("doc_id"), 40, 41)
    assert rows(moved_df.groupBy("grown_shard").count()) == [
        (40, pytest.approx(1000, rel=0.1))
    ]


def test_slots_are_contiguous_deterministic_and_written_in_order(spark, tmp_path):
    corpus_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    sharded_df = assign_shards(corpus_df, 5)
    for _, slots in rows(
        sharded_df.groupBy("shard").agg(sort_array(collect_list("slot")))
    ):
        assert slots == list(range(len(slots)))
    write_shards(
        assign_shards(corpus_df.repartition(7), 5),
        f"{tmp_path}/shards",
        rows_per_file=200,
    )
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(stored_df, *sharded_df.columns) == rows(sharded_df)
    for _, slots in rows(
        stored_df.groupBy("_metadata.file_path").agg(collect_list("slot"))
    ):
        assert slots == sorted(slots) and len(slots) <= 200


def test_edge_case_rows(spark):
    actual = check_and_collect(
        assign_shards(make_edge_case_documents(spark, "slot"), 40),
        "doc_id",
        "shard",
        "slot",
    )
    assert len({(shard, slot) for _, shard, slot in actual}) == len(EDGE_CASE_ROWS)
    assert len({shard for doc_id, shard, _ in actual if doc_id == 5}) == 1


def test_empty_table(spark):
    assert rows(assign_shards(documents(spark, []), 40)) == []
