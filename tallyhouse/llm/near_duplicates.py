"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

1. Identical texts collapse into one node, identified by the 64-bit hash of the text.
2. BagMinHash signatures are split into LSH bands. The smallest node in a bucket is its pivot, and
   buckets that share a pivot form a candidate group. Every candidate pair lies within some group.
3. Groups are split into blocks of bounded size. A task computes the exact multiset intersections
   in a block and returns a spanning forest of the edges instead of all matching pairs.
4. A multi-block group may still have edges between its blocks. Texts with too many shingles unique
   to their own cluster are pruned, as they cannot reach the threshold, and so are pairs within
   the group's largest cluster. All remaining block pairs are verified.

Bucket sizes are not capped. Large sets of duplicates, or of texts that share boilerplate, take
linear work. Only texts just below the threshold with many others take more, in bounded tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.bagminhash import (
    ShingleBags,
    compute_band_hashes,
    build_shingle_bags,
    compute_signatures,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    nest_row,
    null_safe_key,
    empty_if_null,
    checkpoint_and_cleanup,
    ensure_parallelism,
    unnest_row,
)
from tallyhouse.llm.hashing import iter_chunk_slices, encode_utf8, splitmix64
from tallyhouse.llm.packs import (
    PACKED_SCHEMA,
    pack_records,
    partition_count,
    reduce_partitions,
    unpack_records,
)
from tallyhouse.operators.joins import lookup_join

SHINGLES_PER_BLOCK = 1 << 18
TEXTS_PER_BLOCK = 512
COLUMNS_PER_MATMUL = 4096
ELEMENTS_PER_PARTITION = 1 << 20
_ELEMENT_DTYPE = np.dtype(
    [("hash", "u8"), ("node", "i8"), ("root", "i8"), ("is_shared", "?")]
)
_OWNER_DTYPE = np.dtype([("node", "i8")])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for candidate generation.

    The default bands miss 1 in 20,000 pairs at exactly 0.8, and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_width: int = 5

    def bags(self, texts: pa.Array | pa.ChunkedArray) -> ShingleBags:
        """Lowercase the texts and convert them to multisets of shingles."""
        return build_shingle_bags(encode_utf8(pc.utf8_lower(texts)), self.shingle_words)


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each row, dropping other columns.

    A cluster is a connected component of matching texts, and its id is its smallest ``doc_id``
    (null if all its ids are null). Words are split on ASCII whitespace and lowercased. A text
    shorter than a shingle matches only texts with the same words, so null, empty and blank texts
    form one cluster. Long texts are not truncated. The threshold is inclusive. Duplicate rows and
    ids each get an output row, clustered by their own text. Empty input returns no rows.
    """
    members = _members(documents, config, block_texts)
    aggregations = [F.min("doc_id").alias("class_id"), count("*").alias("class_size")]
    duplicate_clusters = checkpoint_and_cleanup(
        members.groupBy("root").agg(*aggregations).where("class_size > 1")
    )
    return lookup_join(members, duplicate_clusters, "root").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, as defined by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash and then by the
    other columns. Only rows that tie on id and text are ranked, first within their own task, so
    a row can have any number of duplicates.
    """
    members = _members(documents, config, TEXTS_PER_BLOCK)
    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "node")
    clusters = members.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    duplicates = lookup_join(
        members, checkpoint_and_cleanup(clusters.where("size > 1")), "root", "inner"
    )
    join_keys = {"id_key": null_safe_key("doc_id"), "node": _node_id()}
    flagged = duplicates.withColumns(
        {"id_key": join_keys["id_key"], "is_first": sort_key == col("first")}
    )
    duplicate_keys = checkpoint_and_cleanup(
        flagged.groupBy(*join_keys, "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )

    rows = nest_row(documents, **join_keys)
    deduplicated = lookup_join(
        rows, duplicate_keys.select(*join_keys), list(join_keys), "left_anti"
    ).select("row")
    if not (tied_keys := duplicate_keys.where("is_first").select(*join_keys)).isEmpty():
        tiebreaker = to_json(col("row").dropFields("text"))
        rank = row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
        tied_rows = lookup_join(
            rows, checkpoint_and_cleanup(tied_keys), list(join_keys), "left_semi"
        ).withColumn("rank", rank)
        deduplicated = deduplicated.union(tied_rows.where("rank = 1").select("row"))
    return unnest_row(deduplicated)


def _node_id() -> Column:
    return xxhash64(empty_if_null("text"))


def _members(
    documents: DataFrame, config: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``node`` and ``root``, the smallest node in its cluster."""
    columns = "doc_id", _node_id().alias("node"), empty_if_null("text").alias("text")
    corpus = ensure_parallelism(documents.select(*columns))
    bucketed = checkpoint_and_cleanup(_compute_lsh_buckets(corpus, config))
    groups = checkpoint_and_cleanup(_build_candidate_groups(bucketed, block_texts))
    candidate_nodes = groups.select("node").distinct()
    candidate_texts = lookup_join(
        corpus.drop("doc_id"), candidate_nodes, "node", "left_semi", sized_like=groups
    )
    texts = checkpoint_and_cleanup(candidate_texts.distinct())

    block_counts = groups.groupBy("pivot").agg(
        _block_count(F.sum("load")).alias("blocks")
    )
    sized_groups = lookup_join(
        groups, block_counts, "pivot", "inner", sized_like=groups
    )
    tiles = sized_groups.select(
        xxhash64("pivot", _block_index("blocks")).alias("tile"), "node"
    )
    clusters = connected_components(_find_verified_edges(tiles, texts, config))

    multi_block_groups = sized_groups.where("blocks > 1")
    if multi_block_groups.count():
        multi_block_groups = checkpoint_and_cleanup(
            _with_roots(multi_block_groups, clusters)
        )
        pruned_groups = checkpoint_and_cleanup(
            _prune_candidates(multi_block_groups, texts, config)
        )
        edges = _find_verified_edges(_build_block_pairs(pruned_groups), texts, config)
        clusters = connected_components(clusters.unionByName(edges))
    return _with_roots(bucketed.select("doc_id", "node"), clusters)


def _with_roots(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return lookup_join(df, clusters, "node").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_lsh_buckets(corpus: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace the text with its ``shingles`` count and its LSH ``buckets``, one per band."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                bags = config.bags(batch["text"][chunk])
                signatures = compute_signatures(bags, config.bands * config.band_width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].cast(pa.int64()),
                        "node": batch["node"][chunk],
                        "shingles": np.bincount(bags.owners, bags.weights).astype(
                            np.int64
                        ),
                        "buckets": list(compute_band_hashes(signatures, config.bands)),
                    }
                )

    return corpus.mapInArrow(
        hash_batches, "doc_id long, node long, shingles long, buckets array<long>"
    )


def _build_candidate_groups(bucketed: DataFrame, block_texts: int) -> DataFrame:
    """Return the nodes of each ``pivot``, with their ``shingles`` count and block ``load``."""
    node_buckets = bucketed.select(
        "node", "shingles", explode("buckets").alias("bucket")
    )
    bucket_bounds = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = checkpoint_and_cleanup(
        bucket_bounds.where(col("pivot") < col("last")).drop("last")
    )
    groups = (
        lookup_join(node_buckets, pivots, "bucket", "inner").drop("bucket").distinct()
    )
    return groups.withColumn(
        "load", greatest("shingles", lit(SHINGLES_PER_BLOCK // block_texts))
    )


def _block_count(load: Column) -> Column:
    return ceil(load / SHINGLES_PER_BLOCK)


def _block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(block_count_col))


def _build_block_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group's blocks, one ``tile`` per pair, skipping pairs within its largest cluster."""
    cluster_loads = groups.groupBy("pivot", "root").agg(F.sum("load").alias("load"))
    main_cluster = F.max(struct("load", "root"))
    layout = cluster_loads.groupBy("pivot").agg(
        main_cluster.root.alias("main"),
        _block_count(main_cluster.load).alias("main_blocks"),
        _block_count(F.sum("load") - main_cluster.load).alias("other_blocks"),
    )
    multi_cluster_layout = layout.where("other_blocks > 0")
    members = lookup_join(
        groups, multi_cluster_layout, "pivot", "inner", sized_like=groups
    )
    is_main = col("root") == col("main")
    num_other_blocks = col("other_blocks")
    main_block = num_other_blocks + _block_index("main_blocks")
    block = when(is_main, main_block).otherwise(_block_index("other_blocks"))
    num_partners = when(is_main, num_other_blocks).otherwise(
        num_other_blocks + col("main_blocks")
    )
    paired = members.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile = xxhash64("pivot", least(block, "partner"), greatest(block, "partner"))
    return paired.select(tile.alias("tile"), "node")


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from each ``node`` to ``root``, the smallest node connected to it in a tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        adjacency = weighted_jaccard(config.bags(tile["text"])) >= config.threshold
        roots = nodes[_label_components(adjacency)]
        return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, "node long, root long")
    )


def weighted_jaccard(bags: ShingleBags) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix for a block of texts."""
    text_indices, elements = bags.elements()
    sizes = np.bincount(text_indices)
    element_ids = pd.factorize(elements)[0]
    is_shared = np.bincount(element_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[element_ids][is_shared[element_ids]]
    text_indices = text_indices[is_shared[element_ids]]
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, is_shared.sum(), COLUMNS_PER_MATMUL):
        width = min(COLUMNS_PER_MATMUL, is_shared.sum() - start)
        in_range = (start <= columns) & (columns < start + width)
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[text_indices[in_range], columns[in_range] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def _prune_candidates(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep only the group members that could still match another cluster.

    A text's similarity to any text in another cluster is at most the fraction of its shingles
    that also occur in other clusters. A shingle repeated within one chunk is shuffled once and
    assumed to be shared, which avoids skew from frequent shingles and can only loosen the bound.
    """
    members = groups.select("node", "root", "shingles").distinct()
    [total_shingles] = members.agg(F.sum("shingles")).first()
    num_partitions = partition_count(
        groups.sparkSession, total_shingles, ELEMENTS_PER_PARTITION
    )

    def pack_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 4 * ELEMENTS_PER_PARTITION):
                text_indices, hashes = config.bags(batch["text"][chunk]).elements()
                hashes, first_indices, counts = np.unique(
                    hashes, return_index=True, return_counts=True
                )
                owners = batch.select(["node", "root"])[chunk].take(
                    text_indices[first_indices]
                )
                fields = [hashes, *map(np.asarray, owners.columns), counts > 1]
                yield pack_records(
                    np.rec.fromarrays(fields, _ELEMENT_DTYPE), hashes, num_partitions
                )

    def pack_unshared_owners(packed: pa.Table) -> pa.RecordBatch:
        elements = unpack_records(packed, _ELEMENT_DTYPE)
        _, first_indices, element_ids = np.unique(
            elements["hash"], return_index=True, return_inverse=True
        )
        is_shared = elements["is_shared"] | (
            elements["root"] != elements["root"][first_indices[element_ids]]
        )
        owners = elements["node"][np.bincount(element_ids, is_shared)[element_ids] == 0]
        return pack_records(
            owners.view(_OWNER_DTYPE),
            splitmix64(owners.view(np.uint64)),
            num_partitions,
        )

    def count_unshared(packed: pa.Table) -> pa.RecordBatch:
        nodes, counts = np.unique(
            unpack_records(packed, _OWNER_DTYPE)["node"], return_counts=True
        )
        return pa.record_batch({"node": nodes, "private": counts})

    packed_elements = members.join(texts, "node").mapInArrow(
        pack_elements, PACKED_SCHEMA
    )
    packed_owners = reduce_partitions(
        packed_elements, num_partitions, pack_unshared_owners, PACKED_SCHEMA
    )
    unshared_counts = reduce_partitions(
        packed_owners, num_partitions, count_unshared, "node long, private long"
    )
    upper_bound = (col("shingles") - coalesce("private", lit(0))) / col("shingles")
    with_counts = groups.join(unshared_counts, "node", "left")
    return with_counts.where(upper_bound >= config.threshold).drop("private")
