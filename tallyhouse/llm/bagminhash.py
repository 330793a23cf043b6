"""BagMinHash signatures (Ertl, 2018) of texts as multisets of word shingles.

Each shingle has a Poisson process per weight level 1, 2, 3, ..., and each point of a process maps
to a random signature component. A text containing a shingle w times uses the points of its first
w levels and keeps the earliest point per component. The probability that two texts match in a
component then equals their weighted Jaccard similarity.

Levels are grouped into tiers (0, 1], (1, 2], (2, 4], (4, 8], ... Each tier is simulated by one
process with a rate equal to its width, and each point is then assigned to a level in the tier. A
weight of w therefore needs only log w processes. A process stops once its arrival time passes the
largest per-component minimum for its text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.hashing import (
    GOLDEN_GAMMA,
    ragged_indices,
    splitmix64,
    hash_windows,
)


class ShingleBags(NamedTuple):
    """Distinct shingles per text, as parallel arrays of text index, shingle hash and count."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def elements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each shingle occurrence.

        Repeated occurrences are numbered, which reduces multiset intersection to set intersection.
        """
        entry_idx, repeat_idx = ragged_indices(self.weights)
        return (
            self.owners[entry_idx],
            self.shingles[entry_idx] + repeat_idx.astype(np.uint64) * GOLDEN_GAMMA,
        )


def build_shingle_bags(texts: Sequence[bytes], shingle_size: int) -> ShingleBags:
    """Count shingles of ``shingle_size`` words. Shorter or empty texts yield a single shingle."""
    padded = [
        words + [b""] * (shingle_size - len(words)) for words in map(bytes.split, texts)
    ]
    hashes, text_idx, _ = hash_windows(padded, shingle_size)
    keys = hashes ^ splitmix64(text_idx.astype(np.uint64))
    _, first_idx, weights = np.unique(keys, return_index=True, return_counts=True)
    return ShingleBags(text_idx[first_idx], hashes[first_idx], weights)


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return the hash of the earliest Poisson point for each text and signature component."""
    entry_idx, tiers = ragged_indices(np.frexp(bags.weights - 1)[1] + 1)
    lower_bounds = (1 << tiers) >> 1
    rates = (1 << tiers) - lower_bounds
    level_limits = bags.weights[entry_idx] - lower_bounds
    seeds = splitmix64(bags.shingles[entry_idx] ^ splitmix64(tiers.astype(np.uint64)))
    text_idx = bags.owners[entry_idx]
    last_times = np.zeros(len(entry_idx))

    min_times = np.full((bags.owners.max(initial=-1) + 1) * num_components, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    active, num_draws = np.arange(len(entry_idx)), 0
    while active.size:
        steps = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        points = splitmix64(seeds[active, None] + steps * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((points >> 11) + 1) * 2.0**-53) / rates[active, None]
        )
        times = last_times[active, None] + np.cumsum(interarrival_times, axis=1)
        last_times[active], num_draws = times[:, -1], num_draws + len(steps)

        random_bits = splitmix64(points).view(np.int64)
        is_accepted = (random_bits >> 32) & (rates[active, None] - 1) < level_limits[
            active, None
        ]
        flat_idx = text_idx[active, None] * num_components + (
            (random_bits & 0xFFFFFFFF) * num_components >> 32
        )
        flat_idx = flat_idx[is_accepted]
        times = times[is_accepted]
        points = points[is_accepted]
        np.minimum.at(min_times, flat_idx, times)
        is_min = times == min_times[flat_idx]
        signatures[flat_idx[is_min]] = points[is_min]

        stop_times = min_times.reshape(-1, num_components).max(axis=1)
        active = active[last_times[active] < stop_times[text_idx[active]]]
    return signatures.reshape(-1, num_components)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per text and LSH band of consecutive signature components."""
    band_hashes = np.arange(num_bands, dtype=np.uint64)
    for component in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), -1, 0
    ):
        band_hashes = splitmix64(band_hashes + component)
    return band_hashes.view(np.int64)
