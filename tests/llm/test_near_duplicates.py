import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyhouse.llm.bagminhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_jaccard,
)
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    prose,
    with_colliding_columns,
)
from tests.support import physical_plan, rows, without_broadcasts


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def classes_by_brute_force(texts: list[str]) -> list[int]:
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(map(shingles, texts)), 2):
        if similarity(left, right) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [([3], [7]), ([1, 1000, 5], [2, 600, 5]), ([1] * 99 + [40], [1] * 100)],
)
def test_signatures_estimate_weighted_jaccard_without_bias(ours, theirs):
    elements = np.tile(np.arange(len(ours), dtype=np.uint64), 2)
    bags = ShingleBags(np.repeat([0, 1], len(ours)), elements, np.array(ours + theirs))
    signatures = compute_signatures(bags, 20_000)
    expected = np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = [prose(1, 300).encode(), b"a " * 50, b""]
    unbatched_signatures = [
        compute_signatures(build_shingle_bags([text], 5), 125)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(texts, 5), 125), unbatched_signatures
    )


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [
        "a " * 14,
        "a " * 12,
        "a b",
        "",
        prose(1, 9000),
        replace_words(prose(1, 9000), [7, 99]),
    ]
    actual = weighted_jaccard(build_shingle_bags([text.encode() for text in texts], 5))
    assert actual.tolist() == [
        [similarity(shingles(a), shingles(b)) for a in texts] for b in texts
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in pairwise(chain)]
    edges += [(999, node) for node in range(100, 200)]
    components_df = connected_components(
        create_literal_df(spark, edges, "node long, root long")
    )
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 200), 999], 100),
    }
    assert rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize(("block_texts", "broadcasts"), [(512, True), (2, False)])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, block_texts, broadcasts
):
    session = spark if broadcasts else without_broadcasts(spark)
    rng = random.Random(5)
    texts = [f"{prose('footer', 90)} {prose(n, rng.randint(3, 40))}" for n in range(40)]
    for i in range(160):
        positions = rng.sample(range(120), rng.randint(0, 4))
        texts.append(replace_words(prose(("base", min(i % 40, 20)), 120), positions, i))
    texts += ["a " * 14, "A " * 12, "a " * 6]
    clusters_df = cluster_near_duplicates(
        documents(session, enumerate(texts)), block_texts=block_texts
    )
    expected = classes_by_brute_force(texts)
    assert rows(clusters_df) == [
        (n, cluster_id, expected.count(cluster_id))
        for n, cluster_id in enumerate(expected)
    ]


def test_edge_case_rows(spark):
    long_copy = replace_words(EDGE_CASE_ROWS[3][1], range(0, 900, 3))
    null_id_copy = EDGE_CASE_ROWS[-1][1]
    docs_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, long_copy), (7, null_id_copy)])
    )
    assert rows(cluster_near_duplicates(docs_df)) == [
        *[(doc_id, 1, 3) for doc_id in (1, 2, 3)],
        *[
            (4, 4, 2),
            (5, 5, 1),
            (5, 5, 2),
            (5, 5, 2),
            (6, 4, 2),
            (7, 7, 2),
            (None, 7, 2),
        ],
    ]
    assert check_and_collect(drop_near_duplicates(docs_df), "doc_id") == [
        (1,),
        (4,),
        (5,),
        (5,),
        (7,),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_keeps_one_row_per_duplicate_cluster(spark, broadcasts):
    session = spark if broadcasts else without_broadcasts(spark)
    docs = [(n, prose(n, 30), n) for n in range(300)] + [(300, prose(7, 30), 300)]
    docs += [(None, prose("repeated", 30), 1000 + n // 2) for n in range(600)]
    docs_df = create_literal_df(session, docs, "doc_id long, text string, mark long")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert rows(deduplicated_df, "mark") == [(mark,) for mark in (*range(300), 1000)]
    assert "Partial" in physical_plan(deduplicated_df)


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(n, prose(n % 9, 30)) for n in range(10)])
    )
    assert "hashpartitioning" not in physical_plan(deduplicated_df)
    assert rows(deduplicated_df, "doc_id") == [(n,) for n in range(9)]


def test_empty_table(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
    assert rows(drop_near_duplicates(documents(spark, []))) == []
