"""Detect benchmark contamination in training text with spaced seeds, tolerating substitutions.

A document overlaps a benchmark item if they match in at least 13 of 16 aligned, consecutive
tokens. Exact 13-gram matching misses this as soon as a name or number differs. A spaced seed
hashes only the tokens at a mask's 1 positions (Ma, Tromp and Li, 2002), so it can skip a
substitution. For any placement of three substitutions, one of the two masks used here avoids
them all, so no overlap is missed.

Corpus seeds are pre-filtered with a bounded-size Bloom filter during the scan. Only the few
remaining candidates are joined to the benchmark seeds and verified token by token, so the search
never shuffles the corpus. The implementation uses only DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    nest_row,
    null_safe_key,
    ensure_parallelism,
    tokenize,
    unnest_row,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.storage import materialize

WINDOW, AGREEING = 16, 13
SEED_MASKS = ("1110111", "110100000111")
MIN_ITEM_TERMS = min(map(len, SEED_MASKS))
# A window containing a seed starts at most this many tokens before it.
CONTEXT_PADDING = WINDOW - MIN_ITEM_TERMS
# Maximum number of 64-bit blocks, one per row. Ten million seeds give a 1% false positive rate.
BLOOM_FILTER_BLOCKS = 1 << 21
_DOCUMENT_KEY_COLUMNS = ["id_key", "text_key"]


def find_overlaps(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark ``item_id``.

    ``agreeing`` is the maximum number of matching tokens in a window. ``first_term`` and
    ``last_term`` are the zero-based document positions of the first and last verified seeds.
    """
    return _compute_overlaps(docs, benchmark_df).drop(*_DOCUMENT_KEY_COLUMNS)


def flag_contamination(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best-matching ``item_id`` (lowest id on ties).

    Tokens are lowercased runs of letters and digits, so matching ignores case, whitespace and
    punctuation. Items of 7 to 12 tokens must match in full; shorter or null items are not
    evidence of contamination and never match. Null and empty texts are never flagged, and long
    texts are searched in full. Each row is evaluated on its own text, even if ids are null or
    duplicated. Items with the same id count once. An empty benchmark flags nothing, and an empty
    corpus returns no rows.
    """
    best_item_id = F.min(struct(-col("agreeing"), "item_id")).item_id
    overlaps = _compute_overlaps(docs, benchmark_df).groupBy(*_DOCUMENT_KEY_COLUMNS)
    overlaps = materialize(
        overlaps.agg(count("*").alias("n_items"), best_item_id.alias("item_id"))
    )
    joined_df = lookup_join(
        nest_row(docs, **_document_key()), overlaps, _DOCUMENT_KEY_COLUMNS
    ).fillna(0, "n_items")
    flagged_df = joined_df.withColumn("contaminated", col("n_items") > 0)
    return unnest_row(flagged_df, "contaminated", "n_items", "item_id")


def decontaminate(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    contaminated_df = materialize(
        _compute_overlaps(docs, benchmark_df).select(*_DOCUMENT_KEY_COLUMNS).distinct()
    )
    return unnest_row(
        lookup_join(
            nest_row(docs, **_document_key()),
            contaminated_df,
            _DOCUMENT_KEY_COLUMNS,
            "left_anti",
        )
    )


def _document_key() -> dict[str, Column]:
    """Build a composite join key from the document id and text hash.

    Neither is enough alone: ids may be null or duplicated, and millions of rows may share a text.
    """
    return dict(zip(_DOCUMENT_KEY_COLUMNS, (null_safe_key("doc_id"), xxhash64("text"))))


def _compute_overlaps(docs: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    benchmark_seeds_df = materialize(_generate_benchmark_seeds(benchmark_df))
    corpus_df = ensure_parallelism(docs.select("doc_id", "text")).withColumns(
        _document_key()
    )
    candidates_df = _apply_bloom_filter(
        _generate_seeds(corpus_df), benchmark_seeds_df
    ).select(
        "doc_id",
        *_DOCUMENT_KEY_COLUMNS,
        "seed",
        "place",
        _seed_context().alias("around"),
    )
    # Materialize first: fused with verification, the token loop would be too large to JIT-compile.
    pairs_df = lookup_join(
        materialize(candidates_df), benchmark_seeds_df, "seed", "inner"
    )
    verified_df = (
        pairs_df.withColumn(
            "agreement", _match_bitmask(col("around"), col("item_around"))
        )
        .withColumn("agreeing", _max_window_matches(col("agreement")))
        .withColumn("place", when(col("agreeing") >= col("needed"), col("place")))
    )
    # Filter after aggregating so the predicate is not pushed down into the join condition.
    return (
        verified_df.groupBy("doc_id", *_DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(
            F.max("agreeing").alias("agreeing"),
            F.min("place").alias("first_term"),
            F.max("place").alias("last_term"),
        )
        .filter("first_term IS NOT NULL")
    )


def _generate_seeds(texts_df: DataFrame) -> DataFrame:
    """Emit a ``seed`` per position (``place``) and mask that fits, plus ``padded`` token hashes."""
    padding = array_repeat(lit(None).cast("long"), CONTEXT_PADDING)
    hashes = transform(tokenize("text"), lambda token: xxhash64(token))
    padded = col("padded")
    start = col("place") + CONTEXT_PADDING

    def hash_seed(mask_idx: int, mask: str) -> Column:
        masked_hashes = [
            get(padded, start + i) for i, bit in enumerate(mask) if bit == "1"
        ]
        return when(
            start + len(mask) <= size(padded), xxhash64(lit(mask_idx), *masked_hashes)
        )

    last_position = greatest(size(padded) - CONTEXT_PADDING - MIN_ITEM_TERMS, lit(0))
    return (
        texts_df.withColumn("padded", concat(padding, hashes))
        .withColumn("place", explode(sequence(lit(0), last_position)))
        .withColumn(
            "seed",
            explode(array(*[hash_seed(*args) for args in enumerate(SEED_MASKS)])),
        )
        .filter("seed IS NOT NULL")
    )


def _seed_context() -> Column:
    """Return the token hashes spanning all windows that can contain the seed at ``place``."""
    return F.slice("padded", col("place") + 1, CONTEXT_PADDING + WINDOW)


def _generate_benchmark_seeds(benchmark_df: DataFrame) -> DataFrame:
    min_matches = least(size("padded") - CONTEXT_PADDING, lit(AGREEING)).alias("needed")
    seeds_df = _generate_seeds(benchmark_df.select("item_id", "text"))
    return seeds_df.select(
        "seed", "item_id", min_matches, _seed_context().alias("item_around")
    ).distinct()


def _apply_bloom_filter(
    seeds_df: DataFrame, benchmark_seeds_df: DataFrame
) -> DataFrame:
    """Keep seeds that may be in the benchmark. Each benchmark seed sets three bits in one block."""
    block_idx = col("seed").bitwiseAND(BLOOM_FILTER_BLOCKS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    blocks_df = benchmark_seeds_df.groupBy(block_idx.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (block_idx == col("cell")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return seeds_df.join(broadcast(blocks_df), might_contain, "left_semi")


def _match_bitmask(left: Column, right: Column) -> Column:
    """Return a bitmask with bit k set if both arrays have the same token at index k."""
    matches = (get(left, i) == get(right, i) for i in range(CONTEXT_PADDING + WINDOW))
    return sum(
        when(is_match, 1 << i).otherwise(0) for i, is_match in enumerate(matches)
    )


def _max_window_matches(bitmask: Column) -> Column:
    windows = (
        shiftright(bitmask, i).bitwiseAND((1 << WINDOW) - 1)
        for i in range(CONTEXT_PADDING + 1)
    )
    return greatest(*map(bit_count, windows))
