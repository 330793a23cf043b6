"""Tests for secret scanning. All keys, tokens, passwords and numbers are fake."""

import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import convnet
from tallyhouse.llm.secret_scan import (
    fit_secret_model,
    label_candidates,
    redact_secrets,
    scan_secrets,
)
from tallyhouse.operators.columns import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    check_and_collect,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import rows

HEX = string.digits + "abcdef"
ALPHANUMERIC = string.digits + string.ascii_letters


def random_string(seed: object, alphabet: str, length: int) -> str:
    return "".join(random.Random(str(seed)).choices(alphabet, k=length))


def embed_in_prose(seed: object, snippet: str) -> str:
    return f"{prose(seed, 8)} {snippet} {prose((seed, 'after'), 8)}"


def harmless(number: int) -> str:
    long_word = prose(number, 5).replace(" ", "")
    benign_tokens = [
        random_string(number, string.digits, 16),
        f"555-{number:04d}",
        long_word,
    ]
    return benign_tokens[number % 3]


@pytest.fixture(scope="module")
def model(spark):
    snippets = [f'token = "{random_string(n, HEX, 40)}"' for n in range(100)] + [
        *map(harmless, range(300))
    ]
    corpus = [(n, embed_in_prose(n, snippet)) for n, snippet in enumerate(snippets)]
    return fit_secret_model(label_candidates(documents(spark, corpus + EDGE_CASE_ROWS)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = convnet.Network(*(w.astype(float) for w in convnet.init_network(rng)))
    examples = [("key ", "a1b2c3", " x"), ("", "word", "é")]
    labels = np.array([1.0, 0.0])

    def compute_loss(weights):
        logits = convnet.Network(*weights).logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradient in enumerate(network.gradient(examples, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weights + delta if i == layer else weights
            for i, weights in enumerate(network)
        ]
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_regex_patterns_match_expected_spans(spark):
    cases = {
        f"😀 API_Key' : \"{'ab' * 12}\"": [("assign", 14, 38), ("hex", 14, 38)],
        "token: token: abcdefgh": [],
        "passwd=12345 secret=a.b-c/": [("assign", 20, 26)],
        "to\u212aen=abcdefgh": [],
        f"AKIA{'A' * 15} xAKIA{'B' * 16}": [("access", 21, 41)],
        f"{'f' * 23}g{'0' * 24}": [("hex", 24, 48)],
    }
    scanned_rows = scan_secrets(documents(spark, enumerate(cases)), None).collect()
    assert {
        row.text: [span[:3] for span in row.secrets] for row in scanned_rows
    } == cases


def test_model_detects_unseen_key_formats_and_ignores_benign_tokens(spark, model):
    secret_docs = [
        (n, embed_in_prose(n, random_string(n, ALPHANUMERIC, 20 + n % 30)))
        for n in range(1000, 1100)
    ]
    benign_docs = [(-n, embed_in_prose(n, harmless(n))) for n in range(1000, 1300)]
    scanned_df = scan_secrets(documents(spark, secret_docs + benign_docs), model)
    flagged_ids = [
        row.doc_id
        for row in scanned_df.filter("secrets.kind = array('model')").collect()
    ]
    assert sum(doc_id > 0 for doc_id in flagged_ids) >= 97
    assert sum(doc_id < 0 for doc_id in flagged_ids) <= 3


def test_threshold_is_lowered_to_meet_target_recall(spark):
    # 10% of the secrets are indistinguishable from the much more frequent benign numbers.
    secrets = [
        random_string(n, HEX if n % 10 else string.digits, 16) for n in range(600)
    ]
    benign_numbers = [random_string(-n, string.digits, 16) for n in range(1, 1200)]
    candidates = [
        ("", token, None, token in secrets) for token in secrets + benign_numbers
    ]
    schema = "before string, token string, after string, is_secret boolean"
    candidates_df = create_literal_df(
        spark, [*candidates, (None, None, None, None)], schema
    )
    high_recall_model = fit_secret_model(candidates_df, recall=0.99)
    held_out = rows(
        candidates_df.filter("is_secret AND pmod(xxhash64(token), 4) = 0"), "token"
    )
    probabilities = high_recall_model.probabilities(
        [("", token, "") for (token,) in held_out]
    )
    assert (
        np.mean(probabilities >= 0.5)
        < 0.99
        <= np.mean(probabilities >= high_recall_model.threshold)
    )


def test_long_token_is_fully_detected_and_redacted(spark, model):
    key = random_string(0, ALPHANUMERIC, 50_000)
    scanned_df = scan_secrets(
        documents(spark, [(1, f"é {key} password=hunter22")]), model
    )
    redacted_df = scanned_df.select(redact_secrets(col("text"), col("secrets")))
    assert rows(redacted_df) == [(f"é {'*' * len(key)} password=********",)]


def test_edge_case_rows(spark, model):
    scanned_df = scan_secrets(make_edge_case_documents(spark, "secrets"), model)
    assert check_and_collect(scanned_df, "secrets") == [([],)] * len(EDGE_CASE_ROWS)


def test_empty_table(spark, model):
    assert fit_secret_model(label_candidates(documents(spark, []))) is None
    assert rows(scan_secrets(documents(spark, []), model)) == []
