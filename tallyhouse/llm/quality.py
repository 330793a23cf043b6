"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates each rule's accuracy on good and on bad documents from the agreement between rules,
without ground-truth labels. Documents are filtered on the resulting posterior probability, so a
single unreliable rule cannot reject one.

Text statistics and scores are column expressions, and no text is shuffled. Fitting uses only the
count of each vote pattern, and k rules have at most 3**k patterns.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.frames import (
    WORD_PATTERN,
    nest_row,
    let,
    empty_if_null,
    ensure_parallelism,
    unnest_row,
    words,
)
from tallyhouse.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
MAX_RULES = 12

# Priors: most documents are good, a rule rarely rejects a good one, and it detects only some
# kinds of bad ones. PRIOR_DOCUMENTS is the strength of the priors, as a document pseudo-count.
PRIOR_GOOD = 0.8
PRIOR_RIGHT_ON_GOOD = 0.98
PRIOR_RIGHT_ON_BAD = 0.4
PRIOR_DOCUMENTS = 20
MAX_STEPS, TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes on ``signal``, an SQL expression over the text statistics.

    The vote is +1 at or beyond the ``good`` threshold, -1 at or beyond the ``bad`` threshold, and
    0 (abstain) between them or if the signal is null.
    """

    name: str
    signal: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return the rule's vote, computed from a document's text statistics."""
        sign = 1 if self.good > self.bad else -1
        signal = expr(self.signal) * sign
        is_good = signal >= self.good * sign
        is_bad = signal <= self.bad * sign
        return when(is_good, 1).when(is_bad, -1).otherwise(0)


DEFAULT_RULES = (
    LabelingRule("length", "n_words", good=100, bad=30),
    LabelingRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 7)", good=3.5, bad=5
    ),
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.1),
    LabelingRule(
        "letters", "try_divide(n_non_letters, word_chars)", good=0.08, bad=0.2
    ),
    LabelingRule(
        "plain_words", "try_divide(n_plain_words, n_words)", good=0.9, bad=0.75
    ),
    LabelingRule("shouting", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.4),
    LabelingRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.25
    ),
    LabelingRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", good=0.15, bad=0.5
    ),
    LabelingRule(
        "repetition", "try_divide(n_repeat_words, n_words)", good=0.25, bad=0.5
    ),
    LabelingRule(
        "vocabulary", "try_divide(ln(n_distinct_words), ln(n_words))", good=0.8, bad=0.7
    ),
    LabelingRule(
        "stray_marks", "try_divide(n_stray_marks, n_words)", good=0.05, bad=0.2
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    rules: Sequence[LabelingRule]
    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def probability(self) -> Column:
        """Return the probability that a document is good given its votes, ignoring abstentions."""
        log_odds = lit(log(self.good_share / (1 - self.good_share)))
        for rule, good_accuracy, bad_accuracy in zip(
            self.rules, self.right_on_good, self.right_on_bad
        ):
            log_likelihood_ratios = [
                log((1 - good_accuracy) / bad_accuracy),
                0.0,
                log(good_accuracy / (1 - bad_accuracy)),
            ]
            log_odds += get(lit(log_likelihood_ratios), rule.vote() + 1)
        return 1 / (1 + exp(-log_odds))


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for a null text."""
    text = empty_if_null(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(tokens: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_plain_words": _count_word_matches(
                text, r"\p{P}?\p{L}[\p{L}\p{M}'’-]*+\p{P}?"
            ),
            "n_stray_marks": _count_word_matches(text, r"[\p{P}\p{S}]++"),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in stats.items()]
        )

    return let(
        words(text), lambda tokens: let(lines, lambda lines: build_stats(tokens, lines))
    )


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[LabelingRule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents in ``stats_df``."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"more than {MAX_RULES} rules have too many vote patterns to collect"
        )
    patterns = stats_df.groupBy(
        *[rule.vote().alias(rule.name) for rule in rules]
    ).count()
    pattern_matrix = np.array(sorted(patterns.collect()), float).reshape(
        -1, len(rules) + 1
    )
    good_votes = pattern_matrix[:, :-1] > 0
    bad_votes = pattern_matrix[:, :-1] < 0
    counts = pattern_matrix[:, -1]

    def estimate_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, prior: float
    ) -> np.ndarray:
        total_votes = weights @ (good_votes | bad_votes)
        return (weights @ is_correct + PRIOR_DOCUMENTS * prior) / (
            total_votes + PRIOR_DOCUMENTS
        )

    good_share = PRIOR_GOOD
    posterior = np.zeros(len(counts))
    good_accuracy = np.full(len(rules), PRIOR_RIGHT_ON_GOOD)
    bad_accuracy = np.full(len(rules), PRIOR_RIGHT_ON_BAD)
    for _ in range(MAX_STEPS):
        joint_good = good_share * np.exp(
            good_votes @ np.log(good_accuracy) + bad_votes @ np.log1p(-good_accuracy)
        )
        joint_bad = (1 - good_share) * np.exp(
            bad_votes @ np.log(bad_accuracy) + good_votes @ np.log1p(-bad_accuracy)
        )
        prev_posterior = posterior
        posterior = joint_good / (joint_good + joint_bad)
        good_share = (counts @ posterior + PRIOR_DOCUMENTS * PRIOR_GOOD) / (
            counts.sum() + PRIOR_DOCUMENTS
        )
        good_accuracy = estimate_accuracy(
            counts * posterior, good_votes, PRIOR_RIGHT_ON_GOOD
        )
        # Clamp so that a rule can become uninformative but its votes are never inverted.
        bad_accuracy = np.maximum(
            estimate_accuracy(counts * (1 - posterior), bad_votes, PRIOR_RIGHT_ON_BAD),
            1 - good_accuracy,
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return LabelModel(
        tuple(rules), float(good_share), good_accuracy.tolist(), bad_accuracy.tolist()
    )


def assess_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = DEFAULT_RULES,
    *,
    threshold: float = 0.5,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the counts from :func:`compute_text_stats`, ``base_failed``, ``quality`` and ``kept``.

    A document fails the base filter if it has fewer than 50 words, or if more than half of its
    words are in repeated trigrams. Otherwise it is kept if ``quality``, the probability that it
    is good, is at least ``threshold``. ``carry`` lists the input columns to keep (default: all).

    Null and empty texts have no words and fail the base filter; long texts are not truncated.
    Only the text affects the score. Duplicate rows all count towards the fit and get the same
    result. Empty input returns no rows.
    """
    nested_df = nest_row(
        ensure_parallelism(documents), carry, counts=compute_text_stats(col("text"))
    )
    stats_df = materialize(nested_df.select("row", "counts.*"))
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    scored_df = stats_df.withColumns(
        {
            "base_failed": (num_words < MIN_WORDS)
            | (100 * num_repeated > MAX_REPEATED_PERCENT * num_words),
            "quality": fit_label_model(stats_df, rules).probability(),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    return unnest_row(scored_df, *scored_df.columns[1:])


def _count_word_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(rf"(?<!\S){pattern}(?!\S)"))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is encoded as a long (hash in the high bits, position in the low), so a cheap sort
    rules out nearly all of them. The rest are compared by their words, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)
    candidates = _items_with_duplicate_keys(
        transform(starts, encode_ngram), lambda encoded: shiftright(encoded, 32)
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram.words
    )
    covered_positions = transform(
        repeated.start, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(tokens) > REPEAT_WINDOW, count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                [key(get(sorted_items, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(items), keep_duplicates)
