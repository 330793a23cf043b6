import random
from itertools import combinations

import pytest

from tallyhouse.llm import decontamination as search
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    replace_words,
    make_edge_case_documents,
    prose,
)
from tests.support import physical_plan, rows, without_broadcasts


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def overlap_by_brute_force(text: str, item: str) -> bool:
    doc_terms, item_terms = text.split(), item.split()
    min_matches = min(search.AGREEING, len(item_terms))
    for offset in range(-len(item_terms), len(doc_terms)):
        matches = [
            0 <= i < len(doc_terms) and doc_terms[i] == term
            for i, term in enumerate(item_terms, offset)
        ]
        if any(
            sum(matches[i : i + search.WINDOW]) >= min_matches
            for i in range(len(matches))
        ):
            return len(item_terms) >= search.MIN_ITEM_TERMS
    return False


def test_seed_masks_cover_all_allowed_substitutions():
    for substituted_positions in combinations(
        range(search.WINDOW), search.WINDOW - search.AGREEING
    ):
        assert any(
            all(
                bit == "0" or start + i not in substituted_positions
                for i, bit in enumerate(mask)
            )
            for mask in search.SEED_MASKS
            for start in range(search.WINDOW - len(mask) + 1)
        )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_overlaps_match_brute_force(spark, broadcasts):
    session = spark if broadcasts else without_broadcasts(spark)
    rng = random.Random(1)
    items = [(size, prose(size, size)) for size in (6, 7, 12, 13, 16, 24, 40)]
    docs = []
    for doc_id in range(210):
        size, item = items[doc_id % len(items)]
        words = replace_words(
            item, rng.sample(range(size), rng.randint(0, size // 3))
        ).split()
        prefix, suffix = (prose((doc_id, side), rng.choice([0, 9])) for side in "ab")
        docs.append((doc_id, " ".join([prefix, *words[rng.randint(0, 1) :], suffix])))
    expected = [
        (n, size)
        for n, text in docs
        for size, item in items
        if overlap_by_brute_force(text, item)
    ]
    overlaps_df = search.find_overlaps(
        documents(session, docs), make_benchmark(session, items)
    )
    assert 40 < len(expected) < 170
    assert rows(overlaps_df, "doc_id", "item_id") == expected


def test_matching_ignores_case_and_punctuation(spark):
    item = prose("item", 20)
    docs = [(1, item.upper().replace(" ", "!! \n")), (2, prose("clean", 50))]
    cleaned_df = search.decontaminate(
        documents(spark, docs), make_benchmark(spark, [(1, item)])
    )
    assert rows(cleaned_df) == docs[1:]
    assert "Python" not in physical_plan(cleaned_df) and "Arrow" not in physical_plan(
        cleaned_df
    )


def test_edge_case_rows(spark):
    suffix = " ".join(EDGE_CASE_ROWS[3][1].split()[-13:])
    items = [
        (9, suffix),
        (8, suffix),
        (8, suffix),
        (None, prose("twice", 80)),
        (7, None),
        (6, ""),
    ]
    flagged_df = search.flag_contamination(
        make_edge_case_documents(spark, "item_id"), make_benchmark(spark, items)
    )
    actual = check_and_collect(
        flagged_df, "contaminated", "doc_id", "n_items", "item_id"
    )
    assert actual[:5] == [(False, doc_id, 0, None) for doc_id in (1, 2, 3, 5, None)]
    assert actual[5:] == [(True, 4, 2, 8), (True, 5, 1, None), (True, 5, 1, None)]


def test_empty_tables(spark):
    records = [(1, prose(1, 20))]
    assert (
        rows(search.decontaminate(documents(spark, records), make_benchmark(spark, [])))
        == records
    )
    assert (
        rows(
            search.flag_contamination(
                documents(spark, []), make_benchmark(spark, records)
            )
        )
        == []
    )
