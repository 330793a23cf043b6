import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language import (
    sum_ngram_profiles,
    fit_language_model,
    identify_languages,
    letter_hypervector,
)
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    check_and_collect,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import rows

# Synthetic languages. The first two use the same letters, with each syllable reversed.
SYLLABLES = {
    "ba": "ba de ki lo mu na pe ri so tu",
    "ab": "ab ed ik ol um an ep ir os ut",
    "ру": "да не то ли по ра 語 文",
}


def fitted(spark, training_rows):
    return fit_language_model(
        create_literal_df(spark, training_rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (lang, prose(n, 100, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return fitted(
        spark, [*training_rows, (None, "abc"), ("nothing", None), ("digits", "12 34")]
    )


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
        bipolar_vectors = [
            1 - 2 * letter_hypervector(ord(letter), dimensions) for letter in trigram
        ]
        trigram_vector = np.prod(
            [np.roll(vector, i) for i, vector in enumerate(bipolar_vectors)], axis=0
        )
        profile += count.bit_length() * trigram_vector
    return profile


def test_ngram_profiles_match_reference_implementation():
    texts = [
        "Ärger, ÄRGER 42 ärger",
        "",
        "a",
        "?!",
        prose(1, 900, " ".join("abcdefghijklm𝐚")),
    ]
    actual = sum_ngram_profiles(pa.array(texts), np.arange(len(texts)), 64)
    assert np.array_equal(actual, [reference_profile(text, 64) for text in texts])


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 20
    docs = [
        (n, prose(-n, 15, SYLLABLES[lang]).upper()) for n, lang in enumerate(languages)
    ]
    predictions = rows(
        identify_languages(documents(spark, docs), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == languages
    assert all(0 < score <= 1 for _, _, score in predictions)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fitted(spark, [("zz", "same text"), ("aa", "same text")])
    predictions_df = identify_languages(
        documents(spark, [(1, "same text"), (2, "1 + 2")]), tied_model
    )
    assert rows(predictions_df, "lang_pred", "score") == [("aa", 1), ("und", 0)]


def test_edge_case_rows(spark, model):
    predictions_df = identify_languages(
        make_edge_case_documents(spark, "score", "LANG_PRED"), model
    )
    assert [
        lang for _, lang in check_and_collect(predictions_df, "doc_id", "lang_pred")
    ] == ["und"] * 3 + ["ba"] * 5


def test_empty_tables(spark, model):
    assert rows(identify_languages(documents(spark, []), model)) == []
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), fitted(spark, [])
    )
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0)]
