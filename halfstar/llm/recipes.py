"""Compute sequence packing strategies from a histogram of piece lengths (Krell et al., 2021).

Run time and plan size depend on the sequence capacity rather than the number of pieces.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from halfstar.llm.nnls import nonnegative_least_squares


class PackingStrategy(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` given as ``(length, count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def n_tokens(self) -> int:
        return sum(length * count for length, count in self.contents)


class Slot(NamedTuple):
    """Space for ``n_pieces`` of one length, in runs of ``per_sequence``, starting at global token offset ``address``."""

    length: int
    address: int
    n_pieces: int
    per_sequence: int


def enumerate_exact_fills(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all combinations of up to ``depth`` observed lengths that fill a sequence, longest first and zero-padded."""
    is_allowed = np.append(True, histogram[1:] > 0)
    allowed_lengths = np.flatnonzero(is_allowed)
    capacity = len(histogram) - 1
    fills = np.empty((1, 0), np.int64)
    free_space = np.array([capacity])
    last_length = np.array([capacity])
    for n_remaining in range(depth, 1, -1):
        fits = (allowed_lengths <= np.minimum(free_space, last_length)[:, None]) & (
            allowed_lengths * n_remaining >= free_space[:, None]
        )
        rows, length_indices = np.nonzero(fits)
        last_length = allowed_lengths[length_indices]
        fills = np.column_stack([fills[rows], last_length])
        free_space = free_space[rows] - last_length
    return np.column_stack([fills, free_space])[is_allowed[free_space]]


def solve_strategies_nnls(
    histogram: np.ndarray, depth: int
) -> tuple[list[PackingStrategy], np.ndarray]:
    """Fit repeat counts for the exact fills with NNLS, and return the strategies and the residual histogram.

    Errors are weighted by piece length, since short pieces are easy to place later. Repeat counts are rounded and
    capped by the number of pieces available.
    """
    fills = enumerate_exact_fills(histogram, depth)
    residual = histogram.copy()
    strategies = []
    repeats = np.rint(
        nonnegative_least_squares(fills, histogram, np.linspace(0, 1, len(histogram)))
    )
    for fill_index in sorted(np.flatnonzero(repeats), key=lambda i: -repeats[i]):
        contents = tuple(Counter(filter(None, fills[fill_index].tolist())).items())
        if n_repeats := int(
            min(
                repeats[fill_index],
                *(residual[length] // count for length, count in contents),
            )
        ):
            strategies.append(PackingStrategy(contents, n_repeats))
            for length, count in contents:
                residual[length] -= n_repeats * count
    return strategies, residual


def build_greedy_strategies(histogram: np.ndarray) -> list[PackingStrategy]:
    """Pack the histogram with best-fit decreasing, filling identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space = defaultdict(list)
    by_free_space[capacity].append(PackingStrategy((), math.inf))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        for free_space in range(length, capacity + 1):
            while n_remaining and by_free_space[free_space]:
                contents, repeats = by_free_space[free_space].pop()
                count = min(free_space // length, n_remaining)
                n_filled = min(repeats, n_remaining // count)
                by_free_space[free_space - count * length].append(
                    PackingStrategy((*contents, (length, count)), n_filled)
                )
                if n_filled < repeats:
                    by_free_space[free_space].append(
                        PackingStrategy(contents, repeats - n_filled)
                    )
                n_remaining -= count * n_filled
    return [
        strategy
        for free_space in range(capacity)
        for strategy in by_free_space[free_space]
    ]


def assign_slots(
    strategies: Iterable[PackingStrategy], capacity: int, max_padding: int
) -> Iterator[Slot]:
    """Yield each strategy's slots. Pieces of strategies that exceed ``max_padding`` are concatenated last, unpadded."""
    address, leftover_counts = 0, Counter()
    for strategy in strategies:
        if capacity - strategy.n_tokens > max_padding:
            leftover_counts.update(
                {
                    length: count * strategy.repeats
                    for length, count in strategy.contents
                }
            )
            continue
        offset = 0
        for length, count in strategy.contents:
            yield Slot(length, address + offset, count * strategy.repeats, count)
            offset += length * count
        address += capacity * strategy.repeats
    for length, n_pieces in leftover_counts.items():
        yield Slot(length, address, n_pieces, n_pieces)
        address += length * n_pieces
