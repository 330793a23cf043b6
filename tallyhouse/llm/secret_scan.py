"""Finding credentials: three fixed patterns, and a character network for what they miss.

Every token that could be a credential is a candidate. A convolutional network reads it together
with its surroundings. Its score is calibrated to a probability on held-out labelled findings, and
the threshold is lowered from one half as far as the required recall on those findings demands.

Findings are rows of ``before``, ``token``, ``after`` and ``is_secret``. Where nobody has triaged
any yet, :func:`pattern_findings` labels the corpus's own candidates by the fixed patterns.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    lit,
    overlay,
    pmod,
    repeat,
    xxhash64,
)

from tallyhouse.llm.calibration import fit_logistic, sigmoid
from tallyhouse.llm.convnet import Example, Network, train
from tallyhouse.llm.frames import annotated, settle, spread
from tallyhouse.llm.hashing import chunks

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
SHORTEST_ASSIGNED = 6
BARE_KEYS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
# A run of the characters that keys are made of: 20 or more, or 8 or more that include a digit.
_KEY = "[A-Za-z0-9+/_=-]"
CANDIDATE = re.compile(
    rf"(?<!{_KEY})(?={_KEY}{{8}})(?={_KEY}{{20}}|[A-Za-z+/_=-]*+[0-9]){_KEY}+"
)

BEFORE, AFTER, PIECE = 24, 8, 256
HELD_OUT_EVERY = 4
# Alphabets of machine-made keys. Training redraws known secrets in them, to learn the kind of
# string and not the few patterns that found the first ones.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "_-",
)
_FINDING = pa.struct(
    {
        "before": pa.string(),
        "token": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SPAN_TYPE = "struct<kind: string, start: long, end: long, probability: double, match_start: long>"


@dataclass(frozen=True)
class SecretModel:
    """The network, the line that calibrates its score, and the least probability to report."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """The probability that each token is a secret."""
        return sigmoid(self.slope * _scores(self.network, examples) + self.intercept)


def pattern_findings(documents: DataFrame) -> DataFrame:
    """All candidates of the corpus as findings, secret where a fixed pattern touches them."""

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                found = [
                    (*_in_context(text, start, end), is_matched)
                    for text in batch["text"][rows].to_pylist()
                    for start, end, is_matched in _search(text)[1]
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(found, _FINDING))

    texts = spread(documents.select("text").dropna())
    schema = "before string, token string, after string, is_secret boolean"
    return texts.mapInArrow(findings, schema)


def fit_secret_model(
    findings: DataFrame,
    *,
    recall: float = 0.99,
    max_examples: int = 5000,
    seed: int = 0,
) -> SecretModel | None:
    """Train on at most ``max_examples`` findings of each class, and calibrate on all held out.

    A quarter of the tokens is held out. If that leaves out a class, all findings calibrate.
    Repeated findings count once, and those without a token or label are ignored. There is no
    model unless both classes are there to train on.
    """
    usable = findings.select(*_FINDING.names).filter(
        "token <> '' AND is_secret IS NOT NULL"
    )
    held_out = pmod(xxhash64("token"), lit(HELD_OUT_EVERY)) == 0
    stored = settle(usable.fillna("").distinct())
    shuffled = stored.filter(~held_out).orderBy(xxhash64(*_FINDING.names, lit(seed)))
    secrets, harmless = (
        [
            tuple(row[:3])
            for row in shuffled.filter(col("is_secret") == label).take(max_examples)
        ]
        for label in (True, False)
    )
    if not secrets or not harmless:
        return None
    random = np.random.default_rng(seed)
    network = train(_with_redrawn(secrets, harmless, random), harmless, random)

    tallies = _score_tallies(stored.filter(held_out), network)
    if len({is_secret for _, is_secret, _ in tallies}) < 2:
        tallies = _score_tallies(stored, network)
    scores, labels, counts = np.array(tallies, float).T
    (slope, intercept), _ = fit_logistic(
        np.c_[scores, np.ones(len(scores))], labels, counts
    )
    missed = np.cumsum(counts * labels) / (counts @ labels)
    lowest = scores[np.argmax(missed > 1 - recall + 1e-12)]
    threshold = min(0.5, sigmoid(slope * lowest + intercept))
    return SecretModel(network, float(slope), float(intercept), float(threshold))


def scan_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add ``secrets``: spans of ``kind``, ``start``, ``end`` and the model's ``probability``.

    Places count code points from 0, the end exclusive. An assignment's ``start`` is that of its
    value, and its ``match_start`` that of its keyword; for other kinds the two are equal. The
    patterns' spans are always there; the model, if any, adds candidates that they do not touch.
    Spans are ordered by start, and ties by kind as in ``KINDS``.

    Null and empty texts have no spans, and long texts and tokens are read whole. Only the text
    is read, so repeated rows get equal results. An empty table gives no rows.
    """

    @arrow_udf(f"secrets array<{_SPAN_TYPE}>")
    def scan(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        spans = [
            each
            for rows in chunks(texts)
            for each in _spans(texts[rows].to_pylist(), model)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(spans, pa.list_(_SPAN))], ["secrets"]
        )

    return annotated(spread(documents), scan("text"))


def redacted(text: Column, secrets: Column, mask: str = "*") -> Column:
    """The text with every character of every span replaced by the mask character."""

    def hide(so_far: Column, span: Column) -> Column:
        cover = repeat(lit(mask), (span.end - span.start).cast("int"))
        return overlay(so_far, cover, (span.start + 1).cast("int"))

    return aggregate(secrets, text, hide)


def _search(
    text: str,
) -> tuple[list[tuple[str, int, int, int]], list[tuple[int, int, bool]]]:
    """The patterns' spans, and the candidates, each with whether one of those spans touches it."""
    candidates = [match.span() for match in CANDIDATE.finditer(text)]
    assignments = ASSIGN.finditer(text) if ":" in text or "=" in text else ()
    long_enough = (each for each in assignments if len(each[2]) >= SHORTEST_ASSIGNED)
    spans = [("assign", *each.span(2), each.start()) for each in long_enough]
    # A bare key is a long run of key characters, so it always lies inside a candidate.
    for kind, pattern in BARE_KEYS.items():
        keys = (key for ends in candidates for key in pattern.finditer(text, *ends))
        spans += [(kind, *key.span(), key.start()) for key in keys]
    covered = bytearray(len(text) if spans else 0)
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    return spans, [
        (start, end, covered.find(1, start, end) >= 0) for start, end in candidates
    ]


def _in_context(text: str, start: int, end: int) -> Example:
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def _spans(texts: Sequence[str], model: SecretModel | None) -> list[list[tuple]]:
    considered = []
    for row, text in enumerate(texts):
        spans, candidates = _search(text)
        if model:
            spans += [
                ("model", at, end, at)
                for at, end, is_matched in candidates
                if not is_matched
            ]
        spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
        considered += [(row, *span) for span in spans]
    examples = [
        _in_context(texts[row], start, end) for row, _, start, end, _ in considered
    ]
    probabilities = (
        model.probabilities(examples).tolist() if model else [None] * len(examples)
    )
    found = [[] for _ in texts]
    for (row, kind, start, end, match_start), probability in zip(
        considered, probabilities
    ):
        if kind != "model" or probability >= model.threshold:
            found[row].append((kind, start, end, probability, match_start))
    return found


def _pieces(example: Example) -> list[Example]:
    """A long token is read piece by piece, which bounds the network's memory."""
    text, start = "".join(example), len(example[0])
    end = start + len(example[1])
    return [
        _in_context(text, at, min(at + PIECE, end)) for at in range(start, end, PIECE)
    ]


def _scores(network: Network, examples: Sequence[Example]) -> np.ndarray:
    """The raw score of each example: that of its most suspicious piece."""
    cut = [_pieces(example) for example in examples]
    logits = network.logits([piece for pieces in cut for piece in pieces])
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    return np.maximum.reduceat(logits, np.cumsum(sizes) - sizes)


def _with_redrawn(
    secrets: list[Example], harmless: list[Example], random: np.random.Generator
) -> list[Example]:
    """Known secrets, and as many random keys in the surroundings of either class."""
    examples = []
    for _ in range(max(len(secrets), 2000)):
        alphabet = list(KEY_ALPHABETS[random.integers(len(KEY_ALPHABETS))])
        hosts = (secrets, harmless)[random.integers(2)]
        before, _, after = hosts[random.integers(len(hosts))]
        examples.append(
            (before, "".join(random.choice(alphabet, random.integers(16, 65))), after)
        )
        examples.append(secrets[random.integers(len(secrets))])
    return examples


def _score_tallies(
    findings: DataFrame, network: Network
) -> list[tuple[float, bool, int]]:
    """How many findings of each label have each score, rounded down to a tenth, in rising order."""

    @arrow_udf("double")
    def score(before: pa.Array, token: pa.Array, after: pa.Array) -> pa.Array:
        examples = list(zip(before.to_pylist(), token.to_pylist(), after.to_pylist()))
        return pa.array(np.floor(_scores(network, examples) * 10) / 10)

    scored = findings.select(
        score("before", "token", "after").alias("score"), "is_secret"
    )
    return sorted(map(tuple, scored.groupBy("score", "is_secret").count().collect()))
