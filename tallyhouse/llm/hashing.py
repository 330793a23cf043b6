"""Hashing the words and word windows of many texts at a time, inside a task."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 20
# What a row counts for besides its text, which bounds the rows in a chunk of tiny texts.
ROW_BYTES = 512
# 2**64 over the golden ratio: the increment of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut an array into runs of whole texts of about ``limit`` bytes, to bound working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(texts)]))


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts in UTF-8, null as empty. ``bytes.split`` cuts them at ASCII white space only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function, a bijection in which each bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths laid end to end, each item's list and its place in that list."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def hash_words(texts: Sequence[Sequence[bytes | str]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the split texts, end to end, and each text's number of words."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = map(xxh3_64_intdigest, chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, counts.sum()), counts


def hash_windows(
    texts: Sequence[Sequence[bytes]], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, text and first word of every run of ``length`` words within one split text."""
    hashes, counts = hash_words(texts)
    windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(windows, np.uint64)
    for offset in range(length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + windows]
    owners, starts = ragged_indices(np.maximum(counts - length + 1, 0))
    return (
        splitmix64(combined[(np.cumsum(counts) - counts)[owners] + starts]),
        owners,
        starts,
    )
