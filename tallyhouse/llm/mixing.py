"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks
of words. Each output slot is assigned a point of the van der Corput sequence, which the cumulative
weights map to a source. A source's k-th slot receives its k-th block. Any contiguous range of n
slots then matches the target proportions to within a few blocks, whereas random sampling would
deviate by about sqrt(n). All steps are DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.frames import (
    nest_row,
    hash_slice,
    let,
    null_safe_key,
    slice_count,
    unnest_row,
    words,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals, with_range_slices
from tallyhouse.sources.storage import materialize

# Points are binned into cells of 2**8 so the range join to sources can run as an equi-join.
CELL_BITS = 8
SLICES_PER_OCTAVE = 64


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document segments to output blocks.

    ``pieces`` has one row per segment: the block's ``slot``, the ``offset`` within the block, the
    document's ``serial`` in ``rows``, the number of words to ``skip`` and the segment ``length``.
    """

    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return all documents with ``size``, ``source_size``, source ``target`` and ``taken``."""
        return unnest_row(self._taken(), "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return whole documents, repeated once for each time they are sampled.

        The document truncated at a source's target counts if at least half of it is sampled.
        """
        num_copies = F.round(try_divide("taken", "size")).cast("int")
        return unnest_row(
            self._taken().select("row", explode(array_repeat(lit(0), num_copies)))
        )

    def blocks(self) -> DataFrame:
        """Return training blocks with their ``slot`` and ``texts``, one text per document segment.

        Slots define the order and may have gaps. The plan must carry the ``text`` column.
        """

        def extract_segment(doc_words: Column, piece: Column) -> Column:
            text = array_join(
                F.slice(doc_words, piece.skip + 1, piece.length), " "
            ).alias("text")
            return struct(
                piece.slot.alias("slot"), struct(piece.offset, text).alias("part")
            )

        doc_pieces_df = self.pieces.groupBy("serial").agg(
            collect_list(struct("*")).alias("pieces")
        )
        segments = let(
            words("row.text"),
            lambda doc_words: transform("pieces", partial(extract_segment, doc_words)),
        )
        segments_df = doc_pieces_df.join(self.rows, "serial").select(inline(segments))
        return segments_df.groupBy("slot").agg(
            sort_array(collect_list("part")).text.alias("texts")
        )

    def _taken(self) -> DataFrame:
        usage_df = self.pieces.groupBy("serial").agg(F.sum("length").alias("taken"))
        return self.rows.join(usage_df, "serial", "left").fillna(0, "taken")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    order = [col("source").asc_nulls_last()]
    sources_df = with_range_slices(documents.select("source").distinct(), order)
    cycle_index = (col("running_rank") - 1) % len(cycle)
    weight = get(lit([float(weight) for weight in cycle]), cycle_index.cast("int"))
    ranked_df = with_running_totals(sources_df, [], order, rank=lit(1))
    return ranked_df.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    carry: Sequence[str] | None = None,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, sampling each ``source`` by ``weight``.

    Each source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed
    to the others by weight. A source contributes exactly its rounded target, and only its last
    block can be partial. The plan depends on the rows and the seed, not on partitioning. ``carry``
    lists the columns to keep (default: all).

    Null is treated as a distinct source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Duplicate rows and IDs are separate documents, and
    rows with the same ID and text are interchangeable. Empty input produces an empty mix.
    """
    docs_df = materialize(
        nest_row(
            documents,
            carry,
            origin=null_safe_key("source"),
            size=size(words("text")).cast("long"),
            content=xxhash64("doc_id", "text"),
            serial=monotonically_increasing_id(),
        )
    )
    targets_df = _compute_source_targets(docs_df, weights, share, max_epochs)
    sources_df = materialize(_with_quota_intervals(targets_df, block_words))
    joined_df = lookup_join(docs_df, sources_df, "origin", "inner")
    pieces_df = _split_into_blocks(joined_df, block_words, seed).join(
        _schedule_blocks(sources_df), ["origin", "block"]
    )
    return MixPlan(
        joined_df, pieces_df.select("slot", "offset", "serial", "skip", "length")
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Reverse the bits of ``index``, giving its van der Corput point scaled by ``2**bits``."""
    reversed_bits = (
        getbit(index, lit(bit)) * lit(1 << (bits - 1 - bit)) for bit in range(bits)
    )
    return sum(reversed_bits, lit(0).cast("long"))


def _compute_source_targets(
    docs_df: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` as ``min(weight * scale, capacity)`` by water-filling.

    Sources are sorted by capacity / weight. Capping the first k at their capacity gives a
    candidate scale for the rest, and the shared scale is the largest of these candidates.
    """
    source_weights_df = weights.groupBy(null_safe_key("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes_df = docs_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources_df = materialize(
        sizes_df.join(source_weights_df, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    total_words, num_docs = (
        sources_df.agg(F.sum("source_size"), F.sum("n")).fillna(0).first()
    )

    weight = col("weight")
    capacity = col("source_size") * max_epochs
    saturation_scale = capacity / weight
    sliced_df = sources_df.filter(weight > 0).withColumn(
        "slice", floor(log2(saturation_scale + 1) * SLICES_PER_OCTAVE)
    )
    cumulative_df = with_running_totals(
        sliced_df, [], [saturation_scale, "origin"], weight=weight, ceiling=capacity
    )
    remaining_words = total_words * share - (col("running_ceiling") - capacity)
    remaining_weight = greatest(
        col("total_weight") - col("running_weight") + weight, weight
    )
    [scale] = cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()
    return sources_df.select(
        "origin",
        "source_size",
        least(capacity, weight * (scale or 0.0)).alias("target"),
        ceil(col("n") * slice_count(docs_df) / max(num_docs, 1)).alias("slices"),
    )


def _with_quota_intervals(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, number of ``blocks`` and running block total."""
    quota = F.round("target").cast("long")
    quotas_df = targets_df.withColumns(
        {
            "quota": quota,
            "blocks": ceil(quota / block_words),
            "slice": hash_slice(xxhash64("origin"), slice_count(targets_df)),
        }
    )
    return with_running_totals(
        quotas_df, [], [xxhash64("origin"), "origin"], blocks=col("blocks")
    )


def _schedule_blocks(sources_df: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each (``origin``, ``block``) pair.

    The first 2**bits points are a permutation of the integers in [0, 2**bits), so each interval
    gets exactly one slot per block. Points beyond the last interval are skipped.
    """
    [total_blocks] = sources_df.agg(F.sum("blocks")).fillna(0).first()
    bits = max(total_blocks - 1, 1).bit_length()
    point = van_der_corput(col("id"), bits)
    slots_df = sources_df.sparkSession.range(1 << bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        shiftright(point, CELL_BITS).alias("cell"),
    )
    first = col("running_blocks") - col("blocks")
    last = col("running_blocks") - 1
    cells = sequence(shiftright(first, CELL_BITS), shiftright(last, CELL_BITS))
    intervals_df = sources_df.filter("blocks > 0").withColumn("cell", explode(cells))
    # Force a sort-merge join: the cells grow with the mix, but Spark estimates one row per source.
    assigned_df = slots_df.join(intervals_df.hint("merge"), "cell").filter(
        col("point").between(first, last)
    )
    num_slices = ceil(col("blocks") * slice_count(sources_df) / col("total_blocks"))
    slice_id = shiftright(col("slot") * num_slices, bits)
    sliced_df = assigned_df.select("origin", "slot", slice_id.alias("slice"))
    ranked_df = with_running_totals(sliced_df, ["origin"], ["slot"], rank=lit(1))
    return ranked_df.select("origin", "slot", (col("running_rank") - 1).alias("block"))


def _split_into_blocks(docs_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled documents up to its quota and split them into blocks."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")) - 1)
    sort_key = xxhash64("content", "epoch", lit(seed))
    shuffled_df = (
        docs_df.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(epochs))
        .select(
            "origin",
            "serial",
            "size",
            "quota",
            sort_key.alias("order"),
            (col("epoch") * col("slices") + hash_slice(sort_key, col("slices"))).alias(
                "slice"
            ),
        )
    )
    cumulative_df = with_running_totals(
        shuffled_df, ["origin"], ["order", "serial"], size=col("size")
    )
    doc_start = col("running_size") - col("size")
    doc_end = least("running_size", "quota")
    blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return (
        cumulative_df.filter(doc_start < doc_end)
        .withColumn("block", explode(blocks))
        .select(
            "origin",
            "block",
            "serial",
            (piece_start - block_start).alias("offset"),
            (piece_start - doc_start).alias("skip"),
            (least(doc_end, block_start + block_words) - piece_start).alias("length"),
        )
    )
