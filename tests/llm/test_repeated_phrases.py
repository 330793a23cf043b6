import random

import numpy as np
import pytest

from tallyhouse.llm import packs, repeated_phrases
from tallyhouse.llm.repeated_phrases import find_occurrences, remove_repeated_phrases
from tests.llm.corpus import (
    LONG_DOCUMENT_WORDS,
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import rows, without_broadcasts


def deduplicate_by_brute_force(docs: list[tuple[int, str]], window: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(docs):
        words, removed_positions = text.split(" "), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sorted(results)


def test_pack_unpack_round_trip():
    dtype = np.dtype([("hash", "u8"), ("flag", "?")])
    hashes = (
        np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64).repeat(2)
    )
    records = np.rec.fromarrays([hashes, hashes % 3 == 0], dtype)
    packed = packs.pack_records(records, hashes, 7)
    partitions = [
        packs.unpack_records(packed[i : i + 1], dtype).tolist() for i in range(7)
    ]
    assert sorted(sum(partitions, [])) == sorted(records.tolist())
    assert sum(len(set(partition)) for partition in partitions) == 500


def test_automata_find_all_whole_word_matches(monkeypatch):
    monkeypatch.setattr(repeated_phrases, "WORDS_PER_AUTOMATON", 3)
    passages = [b"a a".split(), b"a b".split(), prose(1, 2000).encode().split()]
    texts = [b"a a a b aa b".split(), [], [b"z", *passages[2]]]
    assert sorted(find_occurrences(passages, texts)) == [
        (0, 0, 2),
        (0, 0, 3),
        (0, 1, 4),
        (2, 2, 2001),
    ]


@pytest.mark.parametrize(
    ("window", "words"), [(13, ["a", "A"]), (4, [*"abcdefé😀", "a\u00a0b"])]
)
def test_phrase_removal_matches_brute_force(spark, window, words):
    rng, docs = random.Random(window), []
    for _ in range(120):
        doc_words = rng.choices(words, k=rng.randint(1, 50))
        docs.append(
            (
                rng.randint(-30, 60),
                " ".join(doc_words + doc_words[: rng.randint(0, 25)]),
            )
        )
    cleaned_rows = remove_repeated_phrases(documents(spark, docs), window).collect()
    actual = [
        (row.doc_id, row.n_removed, [*filter(None, row.text.split(" "))])
        for row in cleaned_rows
    ]
    assert sorted(actual) == deduplicate_by_brute_force(docs, window)


def test_preserves_whitespace_between_remaining_words(spark):
    docs = [(1, "a b c a b c"), (2, "Title\n\na\tb  c\nrest\tof it")]
    cleaned_df = remove_repeated_phrases(documents(spark, docs), 3)
    assert rows(cleaned_df, "doc_id", "text", "removed") == [
        (1, "a b c a b c", []),
        (2, "Title\n\nrest\tof it", [[1, 4]]),
    ]


def test_frequent_passage_is_deduplicated_across_all_shards(spark):
    boilerplate = prose("licence", 300)
    docs = [
        (n, f"{prose(n, 20)} {boilerplate}" if n % 3 == 0 else prose(n, 20))
        for n in range(900)
    ]
    cleaned_rows = remove_repeated_phrases(
        documents(without_broadcasts(spark), docs)
    ).collect()
    actual = [(row.doc_id, row.n_removed, row.text.split()) for row in cleaned_rows]
    assert sorted(actual) == deduplicate_by_brute_force(docs, 13)


def test_edge_case_rows(spark):
    duplicates = [
        (6, f"new {EDGE_CASE_ROWS[3][1]}"),
        (7, prose("nameless", 80)),
        (None, prose("twice", 80)),
    ]
    cleaned_df = remove_repeated_phrases(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS + duplicates), "removed")
    )
    assert check_and_collect(cleaned_df, "doc_id", "n_words", "n_removed") == [
        *[(doc_id, 0, 0) for doc_id in (1, 2, 3)],
        (4, LONG_DOCUMENT_WORDS, 0),
        *[(5, 80, 0)] * 3,
        (6, LONG_DOCUMENT_WORDS + 1, LONG_DOCUMENT_WORDS),
        *[(doc_id, 80, 0) for doc_id in (7, None, None)],
    ]


def test_empty_table(spark):
    assert rows(remove_repeated_phrases(documents(spark, []))) == []
