"""Word shingles and their one-permutation MinHash signatures."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.texts import offsets_to_segment_ids, splitmix64, word_hashes


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words`` words produces a
    single shingle, and a text with no words produces none.
    """
    words, offsets = word_hashes(pc.ascii_lower(texts))
    n_remaining = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for shift in range(n_words):
        shingles = splitmix64(shingles + np.roll(words, -shift) * (shift < n_remaining))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes = np.sort(shingles[start : max(end - n_words + 1, min(start + 1, end))])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def choose_lsh_bands(
    threshold: float, miss_chance: float, max_bands: int = 40
) -> tuple[int, int]:
    """Return ``(bands, bins per band)`` for the widest bands that meet the false-negative target.

    A pair exactly at ``threshold`` is missed with probability at most ``miss_chance``.
    """

    def count_required_bands(width: int) -> int:
        return (
            math.ceil(math.log(miss_chance) / math.log1p(-(threshold**width)))
            if threshold < 1
            else 1
        )

    width = max(
        (width for width in range(1, 33) if count_required_bands(width) <= max_bands),
        default=1,
    )
    return count_required_bands(width), width


class OnePermutationHasher:
    """One-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin copies the first non-empty
    bin in its own random probe sequence, which is the same for all sets. The probability that two signatures match
    in a given bin then equals the Jaccard similarity of the sets.
    """

    def __init__(self, n_bins: int, seed: int = 0):
        self._bins = np.arange(n_bins)
        sort_keys = np.random.default_rng(seed).random((n_bins, n_bins))
        np.fill_diagonal(sort_keys, -1)
        self._probes = np.argsort(sort_keys, axis=1)
        # Entry (j, i) is the attempt at which bin i probes bin j, so all source bins are found in one vectorised step.
        self._attempts = np.ascontiguousarray(
            np.argsort(self._probes, axis=1).T, np.int16
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted shingle set, or all zeros if the set is empty."""
        if not len(shingles):
            return np.zeros(len(self._bins), np.uint64)
        bins = ((shingles >> 32) * np.uint64(len(self._bins)) >> 32).astype(np.int64)
        bin_starts = np.searchsorted(bins, self._bins)
        non_empty_bins = np.flatnonzero(np.bincount(bins))
        source_bins = self._probes[
            self._bins, self._attempts[non_empty_bins].min(axis=0)
        ]
        return shingles[bin_starts[source_bins]]


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature. Different bands never share a bucket."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for bin_index in range(bands.shape[2]):
        keys = splitmix64(keys + bands[:, :, bin_index])
    return keys.view(np.int64)
