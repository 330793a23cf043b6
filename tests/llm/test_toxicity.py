"""Tests for toxicity scoring and filtering. The insults are made-up words."""

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.toxicity import (
    CompressionDictionaries,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    LONG_DOCUMENT_WORDS,
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import rows

INSULTS = ["grub", "snorkelhead", "blagh"]


def abusive(seed: int, count: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, count).split()
    for _ in range(2 + count // 50):
        words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


def sample(doc_ids: range) -> list[tuple]:
    """Generate (doc_id, text) rows, with toxic text for IDs divisible by five."""
    return [(n, (prose if n % 5 else abusive)(n, 20 + n % 13 * 25)) for n in doc_ids]


def make_labels(spark, label_rows):
    return create_literal_df(spark, label_rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(10, 400)]
    label_rows += [(1, 0), (2, 1), (4, None), (None, 1), (10, 0), (10, 1), (9999, 1)]
    return fit_toxicity(
        documents(spark, sample(range(10, 400)) + EDGE_CASE_ROWS),
        make_labels(spark, label_rows),
    )


def test_savings_are_nonzero_only_for_windows_with_entries_unique_to_one_dictionary():
    dictionaries = CompressionDictionaries(
        toxic=["grub", "snorke-", "the"], ordinary=["kind", "the"]
    )
    texts = pa.array(
        ["skipped", "the " * 20 + "grub", "", "the grubs", "snorkeler", "the kind"]
    )
    doc_indices, savings = dictionaries.savings(texts[1:])
    assert doc_indices.tolist() == [0, 0, 2, 3, 4]
    assert savings.clip(-2, 2).tolist() == [0, 2, 0, 2, -2]


def test_classifies_unseen_documents(spark, model):
    scored = rows(
        score_toxicity(documents(spark, sample(range(1000, 1200))), model).drop("text")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, *_ in scored
    )
    assert [doc_id for doc_id, _, predicted, *_ in scored if predicted] == [
        *range(1000, 1200, 5)
    ]


def test_drops_document_ending_in_uppercase_toxic_text(spark, model):
    texts = [(1, f"{prose(1, 1500)} {abusive(2, 1500).upper()}!"), (2, prose(3, 3000))]
    assert rows(drop_toxic(documents(spark, texts), model)) == texts[1:]


def test_handles_edge_case_documents(spark, model):
    results = check_and_collect(
        score_toxicity(make_edge_case_documents(spark, "score"), model),
        "windows",
        "score",
    )
    assert results[:3] == [(0, 0)] * 3 and results[-1][0] == LONG_DOCUMENT_WORDS // 16
    assert len(
        check_and_collect(drop_toxic(make_edge_case_documents(spark), model))
    ) == len(EDGE_CASE_ROWS)


def test_empty_tables(spark, model):
    assert rows(score_toxicity(documents(spark, []), model)) == []
    corpus = documents(spark, sample(range(5)))
    assert drop_toxic(corpus, fit_toxicity(corpus, make_labels(spark, []))).count() == 5
