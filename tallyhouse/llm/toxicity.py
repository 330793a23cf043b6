"""Toxicity classification by compression distance, using two Zstandard dictionaries.

One dictionary is trained on toxic documents and one on ordinary documents. Every window of a text
is compressed with both. A window is suspect if the toxic dictionary saves enough bytes, and a
logistic model maps the suspect and total window counts to the document's probability. Both the
savings threshold and that model are calibrated out of fold on labelled documents.

Abuse is typically a few words in otherwise ordinary text. Two choices preserve that signal:

- Text is compressed as fixed-width hashes of each term and its stem. A match then saves the same
  number of bytes regardless of word length, and common syllables do not match.
- Dictionary entries are selected by relative frequency between the classes. Zstandard's built-in
  trainer picks the most frequent segments, which are the same in both.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expm1,
    get,
    greatest,
    left,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    posexplode_outer,
    split,
    when,
    xxhash64,
)

from tallyhouse.llm.calibration import fit_logistic, sigmoid
from tallyhouse.llm.frames import (
    with_struct_fields,
    nest_row,
    checkpoint_and_cleanup,
    ensure_parallelism,
    tokenize,
    unnest_row,
)
from tallyhouse.llm.hashing import iter_chunk_slices, ragged_indices, hash_words
from tallyhouse.operators.joins import lookup_join

WINDOW_TERMS = 16
STEM_LETTERS = 6
NUM_FOLDS = 4
# Candidate thresholds for calibration, in bytes saved. One matching hash saves about five bytes.
SAVINGS_THRESHOLDS = (2, 4, 7, 10, 16)
COMMON_ENTRIES, TOXIC_ENTRIES = 256, 4096
# Minimums for an entry to indicate toxicity: its toxic-to-ordinary frequency ratio, its share of
# toxic text, and its log-likelihood ratio against equal frequency in both classes.
MIN_CONTRAST = 25
MIN_SHARE = 5e-6
MIN_EVIDENCE = 6.0
# Added to every window and dictionary, so no window is stored uncompressed for lack of a match.
_PRIMER = bytes(range(32))
_CODE_BYTES = 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """The entries of the two dictionaries: terms and stems. Stems end in a hyphen."""

    toxic: Sequence[str]
    ordinary: Sequence[str]

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bytes saved for each window of space-separated terms."""
        terms = pc.split_pattern(texts, " ")
        counts = terms.value_lengths().to_numpy()
        is_nonempty = pc.binary_length(texts).to_numpy() > 0
        encoded_terms = terms.flatten().dictionary_encode()
        vocab = encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        hashes = _hash_entries(
            [f"{term[:STEM_LETTERS]}-" for term in vocab]
        ), _hash_entries(vocab)
        hash_bytes = (
            np.column_stack(hashes)
            .take(encoded_terms.indices.to_numpy(), axis=0)
            .tobytes()
        )
        text_indices, window_indices = ragged_indices(
            -(-counts // WINDOW_TERMS) * is_nonempty
        )
        ends = np.cumsum(counts)[text_indices]
        starts = ends - counts[text_indices] + window_indices * WINDOW_TERMS
        spans = (
            np.column_stack([starts, np.minimum(starts + WINDOW_TERMS, ends)])
            * _CODE_BYTES
        )
        windows = [
            _PRIMER + hash_bytes[start:end] + _PRIMER[:12]
            for start, end in spans.tolist()
        ]
        return text_indices, _compressed_sizes(
            windows, self.ordinary
        ) - _compressed_sizes(windows, self.toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the savings threshold for suspect windows, and the logistic coefficients."""

    dictionaries: CompressionDictionaries
    min_saving: int
    coefficients: Sequence[float]

    def judge(self, text: Column) -> Column:
        """Return a struct of ``score``, ``predicted``, ``windows`` and ``suspect_windows``."""

        @arrow_udf("score double, predicted int, windows long, suspect_windows long")
        def predict(texts: pa.Array) -> pa.Array:
            window_counts, [suspect_counts] = _count_windows(
                self.dictionaries, texts, [self.min_saving]
            )
            scores = sigmoid(
                _build_features(suspect_counts, window_counts) @ self.coefficients
            ) * (window_counts > 0)
            fields = [
                scores,
                (scores >= 0.5).astype(np.int32),
                window_counts,
                suspect_counts,
            ]
            names = ["score", "predicted", "windows", "suspect_windows"]
            return pa.StructArray.from_arrays(fields, names)

        return predict(array_join(tokenize(text), " "))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train and calibrate on all documents that ``labels`` marks as ``toxic`` 1 or 0.

    Labels with a null id or value are ignored. Texts with the same terms are deduplicated, and
    count as toxic if any of their labels is. With no labels, the model always predicts non-toxic.
    """
    labels_df = labels.select("doc_id", "toxic").dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max(col("toxic") > 0).alias("toxic"))
    joined_df = lookup_join(
        documents.select("doc_id", "text"), labels_df, "doc_id", "inner"
    )
    by_text = ensure_parallelism(joined_df).groupBy(
        array_join(tokenize("text"), " ").alias("text")
    )
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS))
    examples = checkpoint_and_cleanup(
        by_text.agg(F.max("toxic").alias("toxic")).withColumn("fold", fold)
    )

    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        checkpoint_and_cleanup(_entry_counts(examples))
    )
    histogram = _out_of_fold_counts(examples, fold_dictionaries).toArrow().to_pandas()
    if histogram.empty:
        return ToxicityModel(
            final_dictionaries, SAVINGS_THRESHOLDS[0], (-20.0, 0.0, 0.0, 0.0)
        )
    fits = {
        threshold: fit_logistic(
            _build_features(bins.suspect.to_numpy(), bins.windows.to_numpy()),
            bins.toxic.to_numpy(),
            bins["count"].to_numpy(),
        )
        for threshold, bins in histogram.sort_values(list(histogram)).groupby("saving")
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][1])
    return ToxicityModel(
        final_dictionaries, int(best_threshold), fits[best_threshold][0].tolist()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if >= 0.5), ``windows`` and ``suspect_windows``.

    Only the text is read, without truncation, so duplicate rows get identical results. A null or
    empty text has no windows and scores 0. Empty input returns no rows.
    """
    return with_struct_fields(ensure_parallelism(documents), model.judge(col("text")))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which :func:`score_toxicity` predicts 0, with their columns unchanged."""
    scored_df = nest_row(
        ensure_parallelism(documents), verdict=model.judge(col("text"))
    )
    return unnest_row(scored_df.where("verdict.predicted = 0"))


def _hash_entries(entries: Sequence[str]) -> np.ndarray:
    return hash_words([entries])[0]


def _compressed_sizes(windows: list[bytes], entries: Sequence[str]) -> np.ndarray:
    """Return each window's size when compressed independently with a dictionary of the entries."""
    content = _hash_entries(entries).tobytes() + _PRIMER
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        search_log=4,
        min_match=6,
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _count_windows(
    dictionaries: CompressionDictionaries, texts: pa.Array, thresholds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's total windows, and its suspect windows at each savings threshold."""
    window_counts = np.zeros(len(texts), np.int64)
    suspect_counts = np.zeros((len(thresholds), len(texts)), np.int64)
    for chunk in iter_chunk_slices(texts):
        text_indices, savings = dictionaries.savings(texts[chunk])
        np.add.at(window_counts[chunk], text_indices, 1)
        for counts, threshold in zip(suspect_counts, thresholds):
            np.add.at(counts[chunk], text_indices[savings >= threshold], 1)
    return window_counts, suspect_counts


def _build_features(
    suspect_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for the logistic model.

    Length applies only to texts with suspect windows, so length alone never makes a text toxic.
    """
    is_suspect = suspect_counts > 0
    columns = [
        np.ones(len(window_counts)),
        is_suspect,
        np.log1p(suspect_counts),
        is_suspect * np.log1p(window_counts),
    ]
    return np.column_stack(columns)


def _entry_counts(examples: DataFrame) -> DataFrame:
    """Count occurrences of each ``entry`` in ``toxic`` and ``ordinary`` text, as per-fold arrays.

    Toxic occurrences are deduplicated by their two neighbouring terms. Otherwise the rare words of
    one heavily duplicated document would appear typical of all toxic text.
    """
    tokenized_df = examples.withColumn("terms", split("text", " "))
    term = explode_outer("terms").alias("term")
    ordinary_df = tokenized_df.where("NOT toxic").select("toxic", "fold", term)
    context_hash = xxhash64(*[get("terms", col("at") + offset) for offset in (-1, 1)])
    toxic_df = (
        tokenized_df.where("toxic")
        .select("toxic", "fold", "terms", posexplode_outer("terms").alias("at", "term"))
        .groupBy("toxic", "term", context_hash)
        .agg(F.min("fold").alias("fold"))
    )
    term_counts_df = (
        ordinary_df.union(toxic_df.select(ordinary_df.columns))
        .groupBy(ordinary_df.columns)
        .count()
    )
    entries = array("term", concat(left("term", lit(STEM_LETTERS)), lit("-")))

    def sum_by_fold(is_class: Column) -> Column:
        conditions = (is_class & (col("fold") == fold) for fold in range(NUM_FOLDS))
        return array(
            *[F.sum(when(cond, col("count")).otherwise(0)) for cond in conditions]
        )

    return (
        term_counts_df.where("term <> ''")
        .withColumn("entry", explode(entries))
        .groupBy("entry")
        .agg(
            sum_by_fold(col("toxic")).alias("toxic"),
            sum_by_fold(~col("toxic")).alias("ordinary"),
        )
    )


def _train_dictionaries(counts_df: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds.

    The ordinary dictionary holds the most frequent entries of ordinary text. The toxic one holds
    the entries that indicate toxicity, then those frequent entries that also occur in toxic text.
    """

    def sum_training_folds(column: str, holdout_fold: int) -> Column:
        return sum(
            col(column)[fold] for fold in range(NUM_FOLDS) if fold != holdout_fold
        )

    count_pairs = [
        (sum_training_folds("toxic", fold), sum_training_folds("ordinary", fold))
        for fold in range(NUM_FOLDS + 1)
    ]
    totals = [
        array(*[coalesce(F.sum(count), lit(0)) + 1 for count in pair])
        for pair in count_pairs
    ]
    dictionaries = []
    for (toxic, ordinary), (toxic_total, ordinary_total) in zip(
        count_pairs, counts_df.agg(*totals).first()
    ):
        pooled_rate = (toxic + ordinary) / (toxic_total + ordinary_total)
        log_likelihood_ratio = sum(
            when(
                observed > 0, observed * log(observed / (pooled_rate * total))
            ).otherwise(0)
            for observed, total in ((toxic, toxic_total), (ordinary, ordinary_total))
        )
        min_share = greatest(lit(MIN_SHARE), MIN_CONTRAST * ordinary / ordinary_total)
        indicators = counts_df.where(
            (toxic / toxic_total >= min_share) & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
        indicators = (
            indicators.orderBy(log_likelihood_ratio.desc(), "entry")
            .select("entry")
            .take(TOXIC_ENTRIES)
        )
        common = counts_df.where(ordinary > 0).orderBy(ordinary.desc(), "entry")
        common = common.select("entry", toxic > 0).take(COMMON_ENTRIES)[::-1]
        shared = [entry for entry, is_shared in common if is_shared]
        ordinary_only = [entry for entry, is_shared in common if not is_shared]
        dictionaries.append(
            CompressionDictionaries(
                [row.entry for row in indicators] + shared, ordinary_only + shared
            )
        )
    return dictionaries


def _out_of_fold_counts(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> DataFrame:
    """Count examples by savings threshold, label and out-of-fold window counts.

    Window counts are binned on a log scale, so the result stays small for any corpus.
    """

    def count_holdout_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                holdout = batch.filter(pa.array(batch["fold"].to_numpy() == fold))
                window_counts, suspect_counts = _count_windows(
                    dictionaries, holdout["text"], SAVINGS_THRESHOLDS
                )
                suspect_counts = pa.array(list(suspect_counts.T), pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "toxic": holdout["toxic"],
                        "windows": window_counts,
                        "by": suspect_counts,
                    }
                )

    def round_log_scale(name: str) -> Column:
        return expm1(F.round(log1p(name), 1)).alias(name)

    counts_df = ensure_parallelism(examples).mapInArrow(
        count_holdout_windows, "toxic boolean, windows long, by array<long>"
    )
    exploded_df = counts_df.select(
        "toxic", "windows", posexplode("by").alias("at", "suspect")
    )
    threshold = get(lit(list(SAVINGS_THRESHOLDS)), "at").alias("saving")
    return exploded_df.groupBy(
        threshold, "toxic", round_log_scale("windows"), round_log_scale("suspect")
    ).count()
