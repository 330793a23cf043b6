"""Use fingerprints to find candidate passages that also occur in an earlier document.

Every sliding window of words is hashed. Windows are grouped by hash, and each occurrence is linked
to one under a smaller id. Links that are consecutive in both documents are merged into passages.

Each task first links its own documents map-side and emits one occurrence of each window. This
limits skew: even a window found in a third of the corpus produces at most one record per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.hashing import (
    iter_chunk_slices,
    encode_utf8,
    splitmix64,
    hash_windows,
)
from tallyhouse.llm.packs import (
    PACKED_SCHEMA,
    pack_records,
    partition_count,
    reduce_partitions,
    unpack_records,
)

TEXT_BYTES_PER_PARTITION = 6 << 20
TEXT_BYTES_PER_CHUNK = 4 << 20
# Longer runs are split into multiple passages, at the same source offsets for every copy.
WINDOWS_PER_PASSAGE = 128

# Ids may not be unique, so a row is keyed by its id and its variant, a short hash of its text.
_POSITION_FIELDS = [("doc_id", "i8"), ("variant", "i2"), ("start", "i4")]
_SOURCE_FIELDS = [("source_id", "i8"), ("source_variant", "i2"), ("source_start", "i4")]
# A window repeated within a document is emitted once and never merged (``alone``), so that
# searching for that single-window passage finds its other occurrences.
_WINDOW_DTYPE = np.dtype([("hash", "u8"), *_POSITION_FIELDS, ("alone", "?")])
_LINK_DTYPE = np.dtype([*_POSITION_FIELDS, ("alone", "?"), *_SOURCE_FIELDS])
_OPEN, _LINKED = 0, 1
_PASSAGES_SCHEMA = (
    "doc_id long, variant short, source_id long, source_variant short, source_start int,"
    " windows int"
)


def find_recurring_passages(
    texts: DataFrame, window_size: int, text_bytes: int
) -> DataFrame:
    """For each (``doc_id``, ``variant``, ``text``) row, locate its passages in earlier rows."""
    num_partitions = partition_count(
        texts.sparkSession, text_bytes, TEXT_BYTES_PER_PARTITION
    )

    def map_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_CHUNK):
                windows = _distinct_windows(batch[chunk], window_size)
                links, is_linked = _link_to_earliest(windows)
                unlinked = windows[~is_linked]
                yield pack_records(unlinked, unlinked["hash"], num_partitions, _OPEN)
                yield pack_records(links, _row_hashes(links), num_partitions, _LINKED)

    def reduce_to_links(packs: pa.Table) -> pa.RecordBatch:
        new_links, _ = _link_to_earliest(unpack_records(packs, _WINDOW_DTYPE, _OPEN))
        links = np.concatenate([new_links, unpack_records(packs, _LINK_DTYPE, _LINKED)])
        return pack_records(links, _row_hashes(links), num_partitions)

    texts_with_ids = texts.select("doc_id", "variant", "text").dropna(subset="doc_id")
    links = reduce_partitions(
        texts_with_ids.mapInArrow(map_windows, PACKED_SCHEMA),
        num_partitions,
        reduce_to_links,
        PACKED_SCHEMA,
    )
    return reduce_partitions(
        links, num_partitions, _merge_links_into_passages, _PASSAGES_SCHEMA
    )


def _row_hashes(records: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(records["doc_id"].astype("u8")) + records["variant"].astype("u8")
    )


def _distinct_windows(batch: pa.RecordBatch, window_size: int) -> np.ndarray:
    hashes, text_indices, starts = hash_windows(
        [text.split() for text in encode_utf8(batch["text"])], window_size
    )
    window_ids, _ = pd.factorize(hashes + text_indices.astype(np.uint64))
    counts = np.bincount(window_ids)
    last_indices = np.zeros(len(counts), np.int64)
    np.maximum.at(last_indices, window_ids, np.arange(len(window_ids)))
    key_columns = [
        batch[name].to_numpy()[text_indices[last_indices]]
        for name in ("doc_id", "variant")
    ]
    return np.rec.fromarrays(
        [hashes[last_indices], *key_columns, starts[last_indices], counts > 1],
        _WINDOW_DTYPE,
    )


def _link_to_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return links for windows whose hash also occurs under a smaller id, and a mask of them."""
    hash_ids, unique_hashes = pd.factorize(np.ascontiguousarray(windows["hash"]))
    doc_ids = np.ascontiguousarray(windows["doc_id"])
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_ids, doc_ids)
    is_later = doc_ids > min_doc_ids[hash_ids]
    source_indices = np.empty(len(unique_hashes), np.int64)
    source_indices[hash_ids[~is_later]] = np.flatnonzero(~is_later)
    later = windows[is_later]
    earliest = windows.take(source_indices[hash_ids[is_later]])
    position_fields, source_fields = (
        [records[name] for name, _ in _POSITION_FIELDS] for records in (later, earliest)
    )
    return (
        np.rec.fromarrays(
            [*position_fields, later["alone"], *source_fields], _LINK_DTYPE
        ),
        is_later,
    )


def _merge_links_into_passages(packs: pa.Table) -> pa.RecordBatch:
    links = unpack_records(packs, _LINK_DTYPE)
    links = links.take(np.lexsort([links["start"], links["variant"], links["doc_id"]]))
    current, previous = links[1:], links[:-1]
    is_continuation = (
        ~current["alone"]
        & ~previous["alone"]
        & (current["source_start"] % WINDOWS_PER_PASSAGE > 0)
    )
    for name in ("doc_id", "variant", "source_id", "source_variant"):
        is_continuation &= current[name] == previous[name]
    for name in ("start", "source_start"):
        is_continuation &= current[name] == previous[name] + 1
    first_indices = np.flatnonzero(np.r_[True, ~is_continuation][: len(links)])
    columns = ("doc_id", "variant", "source_id", "source_variant", "source_start")
    passages = {name: links[name][first_indices] for name in columns}
    return pa.record_batch(
        passages | {"windows": np.diff(first_indices, append=len(links)).astype("i4")}
    )
