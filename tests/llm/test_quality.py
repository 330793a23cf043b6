import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.quality import (
    LabelingRule,
    assess_quality,
    fit_label_model,
    compute_text_stats,
)
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    LONG_DOCUMENT_WORDS,
    check_and_collect,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import rows


def counts_by_brute_force(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "é😀\t",
        "#|",
        "\u00a0",
        "\x0b",
        "\r\n",
        "\x1c",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 60)))) for n in range(300)
    ]
    stats_df = documents(spark, docs).select(
        "doc_id", compute_text_stats(col("text")).alias("counts")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(stats_df.select("doc_id", "counts.*"), *columns)
    assert actual == [(doc_id, *counts_by_brute_force(text)) for doc_id, text in docs]


def test_rule_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(3)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.55}
    votes = [
        [
            (rng.random() > 0.2) * true_label * (1 if rng.random() < accuracy else -1)
            for accuracy in accuracies.values()
        ]
        for true_label in rng.choices([1, -1], [7, 3], k=8000)
    ]
    rules = [LabelingRule(name, name, good=1, bad=-1) for name in accuracies]
    schema = "a int, b int, c int, d int"
    model = fit_label_model(create_literal_df(spark, votes, schema), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for estimates in (model.right_on_good, model.right_on_bad):
        assert estimates == pytest.approx(list(accuracies.values()), abs=0.05)
    conflicting_votes_df = create_literal_df(
        spark, [(1, 0, 0, -1), (-1, 0, 0, 1)], schema
    )
    assert rows(conflicting_votes_df.select("a", model.probability() > 0.5)) == [
        (-1, False),
        (1, True),
    ]


def test_rejects_low_quality_docs_but_tolerates_one_negative_vote(spark):
    # The low-quality documents are ordinary synthetic text with noise deliberately injected.
    noise_tokens = [" | ", "### ", "!! "]
    noisy_docs = [
        (-n, prose(-n, 200).replace(" ", noise_tokens[n % 3])) for n in range(1, 19)
    ]
    noisy_docs = [(n, text.upper() if "!" in text else text) for n, text in noisy_docs]
    clean_docs = [(n, prose(n, 200) + "\nfin" * 9 * (n % 10 == 0)) for n in range(120)]
    assessed_df = assess_quality(documents(spark, noisy_docs + clean_docs))
    assert rows(assessed_df.filter("kept"), "doc_id") == [(n,) for n, _ in clean_docs]
    assert assessed_df.filter("base_failed").count() == 0


def test_edge_case_rows(spark):
    assessed_df = assess_quality(make_edge_case_documents(spark, "kept", "n_words"))
    assert check_and_collect(
        assessed_df, "doc_id", "n_words", "base_failed", "kept"
    ) == [
        *[(doc_id, 0, True, False) for doc_id in (1, 2, 3)],
        (4, LONG_DOCUMENT_WORDS, False, True),
        *[(doc_id, 80, False, True) for doc_id in (5, 5, 5, None)],
    ]


def test_empty_table(spark):
    assert rows(assess_quality(documents(spark, []))) == []
