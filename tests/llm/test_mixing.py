from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources, van_der_corput
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    LONG_DOCUMENT_WORDS,
    check_and_collect,
    make_edge_case_documents,
)
from tests.support import physical_plan, rows, without_broadcasts

# Words per source. Weights 5, 2 and 1 would allocate 625 of 1,000 words to "a", but its cap is 300.
SIZES = {"a": 100, "b": 300, None: 600}
TARGETS = {"a": 300, "b": 700 * 2 / 3, None: 700 / 3}
SCHEMA = "doc_id long, text string, source string"
CORPUS = [
    (size + start // 20, " ".join(f"{source}:{start + i}" for i in range(20)), source)
    for source, size in SIZES.items()
    for start in range(0, size, 20)
]


def planned(session, corpus):
    corpus_df = create_literal_df(session, corpus, SCHEMA)
    return mix_sources(
        corpus_df, assign_cyclic_weights(corpus_df, (5, 2, 1)), block_words=7
    )


@pytest.fixture(scope="module")
def mix(spark):
    return planned(spark, CORPUS)


def test_van_der_corput_sequence(spark):
    points_df = spark.range(8).select("id", van_der_corput(col("id"), 3))
    assert [point for _, point in rows(points_df)] == [0, 4, 2, 6, 1, 5, 3, 7]


def test_sources_meet_targets_and_excess_is_redistributed(mix):
    usage_df = mix.usage()
    by_source = usage_df.groupBy("source", "source_size", "target")
    for source, size, target, total_taken, max_taken in rows(
        by_source.agg(F.sum("taken"), F.max("taken"))
    ):
        assert (size, target, total_taken) == (
            SIZES[source],
            pytest.approx(TARGETS[source]),
            round(target),
        )
        assert max_taken == 20 * -(-total_taken // size)
    assert "Python" not in physical_plan(usage_df) and "Arrow" not in physical_plan(
        usage_df
    )


def test_every_stream_prefix_matches_target_proportions(spark, mix):
    stream = rows(mix.blocks())
    blocks = [" ".join(texts).split() for _, texts in stream]
    block_counts = Counter()
    assert sum(map(len, blocks)) == 1000 and sum(
        len(block) != 7 for block in blocks
    ) <= len(SIZES)
    for count, block in enumerate(blocks, start=1):
        [block_source] = {word.partition(":")[0] for word in block}
        block_counts[block_source] += 1
        assert all(
            abs(block_counts[str(source)] - count * TARGETS[source] / 1000) < 3
            for source in SIZES
        )
    assert rows(planned(without_broadcasts(spark), CORPUS[::-1]).blocks()) == stream


def test_edge_case_rows(spark):
    source_col = expr(
        "CASE doc_id WHEN 4 THEN 'long' WHEN 5 THEN NULL ELSE 'unweighted' END"
    )
    weights = [("long", 1), ("long", 2), (None, 1), ("absent", 5)]
    mix = mix_sources(
        make_edge_case_documents(spark, "size", "taken").withColumn(
            "source", source_col
        ),
        create_literal_df(spark, weights, "source string, weight int"),
        share=0.5,
    )
    assert check_and_collect(mix.usage(), "doc_id", "size", "taken") == [
        *[(doc_id, 0, 0) for doc_id in (1, 2, 3)],
        (4, LONG_DOCUMENT_WORDS, (LONG_DOCUMENT_WORDS + 4 * 80) // 2 - 9 * 80),
        *[(5, 80, 240)] * 3,
        (None, 80, 0),
    ]
    assert check_and_collect(mix.documents(), "doc_id", "taken") == [(5, "mine")] * 9


def test_empty_table(spark):
    assert rows(planned(spark, []).usage()) == []
