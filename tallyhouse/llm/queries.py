"""Corpus jobs with their production settings, each a function of (spark, source).

``source`` is a directory containing the Parquet tables ``documents``, ``labels``, ``benchmark``
and ``pages``. Each job reads its entire input table and returns one row per input row.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.frames import empty_if_null, words
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.repeated_phrases import remove_repeated_phrases
from tallyhouse.llm.secret_scan import (
    SECRET_KINDS,
    fit_secret_model,
    label_candidates,
    scan_secrets,
)
from tallyhouse.llm.sharding import assign_shards, shard_id
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.sources import storage

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
REPEATED_PHRASES_SQL = (
    Path(__file__).with_name("repeated_phrases.sql").read_text(encoding="utf-8")
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    path = f"{str(source).rstrip('/')}/{name}.parquet"
    storage.require_path(spark, path, f"table {name}")
    return spark.read.parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with words changed."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, source, "benchmark")).drop(
        "text"
    )


def quality_votes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics, probability of being good and filter decision."""
    assessed = assess_quality(read_table(spark, source, "documents"), carry=["doc_id"])
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select("doc_id", *stat_cols, "base_failed", "kept", "quality")


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's credential spans and a digest of the fixed-pattern matches.

    Each span covers the full match, so the span of an assignment starts at its keyword.
    """
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    scanned = scan_secrets(documents, fit_secret_model(label_candidates(documents)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        rank = array_position(lit(list(SECRET_KINDS)), span.kind)
        formatted = concat_ws(":", span.kind, span.match_start, span.end)
        return struct(
            span.match_start.alias("at"), rank.alias("rank"), formatted.alias("written")
        )

    def format_spans(*kinds: str) -> Column:
        return array_join(
            sort_array(transform(filter_spans(*kinds), to_sortable_span)).written, ","
        )

    *pattern_kinds, learned_kind = SECRET_KINDS
    counts = {
        kind: size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    }
    return scanned.select(
        "doc_id",
        *[counts[kind] for kind in pattern_kinds],
        sha2(format_spans(*pattern_kinds), 256).alias("base_sha256"),
        format_spans(*SECRET_KINDS).alias("spans"),
        counts[learned_kind],
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    documents = read_table(spark, source, "documents")
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(documents, weights, carry=["doc_id"]).usage()


def language_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def repeated_phrases(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_phrases(documents).select(
        "doc_id", "n_words", "n_removed", digest
    )


def jump_shards(spark: SparkSession, source: str) -> DataFrame:
    """Return the shard manifest, with each document's assignment after adding one more shard."""
    records = read_table(spark, source, "documents").select(
        "doc_id",
        (
            octet_length(empty_if_null("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(empty_if_null("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        storage.materialize(records), NUM_SHARDS, tiebreak="text_crc32"
    )
    return assigned.withColumn("grown_shard", shard_id("doc_id", NUM_SHARDS + 1))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    model = fit_toxicity(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(read_table(spark, source, "pages"))
    num_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", num_chars)
