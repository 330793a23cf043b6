import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tallyhouse.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.llm.test_toxicity import abusive, sample

ITEM = prose("item", 20)


def write_corpus(corpus_dir, docs) -> str:
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = pa.array([text for _, text in docs], pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": pa.nulls(len(ids), pa.string()),
        },
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([n % 5 == 0 for n, _ in docs]).cast("int32"),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output for the edge-case rows plus one row for each filter to drop."""
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), sample(range(200)))
    injected_rows = [
        (6, abusive(6, 200)),
        (7, replace_words(prose("twice", 80), [0])),
        (8, f"See {ITEM}."),
    ]
    source_col = when(~col("doc_id").eqNullSafe(4), "short")
    docs_df = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS + injected_rows), "shard"
    ).withColumn("source", source_col)
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, corpus_dir))
    return results


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("toxicity", [1, 2, 3, 4, 5, 5, 5, 7, 8, None]),
        ("near_duplicates", [1, 4, 5, 5, 8, None]),
        ("decontamination", [1, 4, 5, 5, None]),
        ("mixing", [4, *[5] * 6, *[None] * 3]),
    ],
)
def test_stage_returns_expected_rows_and_preserves_columns(stages, name, ids):
    assert stages[name].columns == stages["input"].columns
    assert check_and_collect(stages[name], "doc_id") == [(doc_id,) for doc_id in ids]


def test_sharding_assigns_unique_shard_slot_pairs(stages):
    assert (
        len(set(check_and_collect(stages["sharding"], "shard", "slot")))
        == stages["mixing"].count()
    )


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "text", "source", "shard", "slot"]
        and result_df.isEmpty()
    )
