"""Byte-pair encoding (BPE) merges using a segment tree.

Leaf ``i`` of a word's tree stores ``rank * width + i`` for the token pair starting at byte ``i``, and each internal
node stores the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge
updates three leaves (the merged token, the previous remaining token and the removed token), each in logarithmic time.
A pair's rank is also the id of the merged token.
"""

from array import array

import numpy as np
import pandas as pd

NO_RANK = (1 << 31) - 1
NO_TOKEN = -1
# Vectorising with NumPy only pays off for at least this many words; batches are sized in leaves to fit the CPU cache.
MIN_VECTORISED_WORDS = 12
MERGE_BATCH_TOKENS = 1 << 17


def pair_key[T: (int, np.ndarray)](left: T, right: T) -> T:
    return (left << 32) + right


class PairRanks:
    """Lookup table from mergeable pairs of token ids to their merge ranks."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self._index = pd.Index(keys)
        self._ranks = np.append(ranks, NO_RANK)
        self._by_key = dict(zip(keys.tolist(), ranks.tolist(), strict=True))

    def of_one(self, left: int, right: int) -> int:
        return self._by_key.get(pair_key(left, right), NO_RANK)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._index.get_indexer(pair_key(left, right).ravel())
        ].reshape(left.shape)


def merge_words(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ranks: PairRanks
) -> None:
    """Apply BPE merges in place to each word ``tokens[start : start + size]``. Removed tokens become ``NO_TOKEN``."""
    # The extra leaf after each word is a sentinel for "no neighbour" on either side.
    widths = 1 << np.frexp(sizes)[1].astype(np.int64)
    for width in np.unique(widths[sizes > 1]).tolist():
        words = np.flatnonzero(widths == width)
        for batch in np.array_split(
            words, min(len(words), -(-len(words) * width // MERGE_BATCH_TOKENS))
        ):
            mask = np.arange(width) < sizes[batch, None]
            positions = (starts[batch, None] + np.arange(width))[mask]
            token_matrix = np.full(mask.shape, NO_TOKEN, np.int64)
            token_matrix[mask] = tokens[positions]
            if len(batch) >= MIN_VECTORISED_WORDS:
                token_matrix = merge_word_batch(token_matrix, ranks)
            else:
                token_matrix = np.array(
                    [merge_single_word(word, ranks) for word in token_matrix.tolist()]
                )
            tokens[positions] = token_matrix[mask]


def merge_single_word(tokens: list[int], ranks: PairRanks) -> list[int]:
    """Apply BPE merges to one word, which must be padded to a power-of-two length with at least one ``NO_TOKEN``."""
    width = len(tokens)
    next_pos = array("q", range(1, width + 1))
    prev_pos = array("q", range(-1, width - 1))
    next_pos[-1] = prev_pos[0] = width - 1

    def leaf_value(pos: int) -> int:
        return ranks.of_one(tokens[pos], tokens[next_pos[pos]]) * width + pos

    tree = array("q", [0]) * width + array("q", map(leaf_value, range(width)))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < NO_RANK * width:
        rank, pos = divmod(tree[1], width)
        removed = next_pos[pos]
        tokens[pos], tokens[removed] = rank, NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for leaf in (removed, prev_pos[pos], pos):
            node, value = width + leaf, leaf_value(leaf)
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1
    return tokens


def merge_word_batch(token_matrix: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Vectorised ``merge_single_word`` over matrix rows. Each iteration applies one merge per unfinished word."""
    n_words, width = token_matrix.shape
    positions = np.arange(width)
    trees = np.empty((n_words, 2 * width), np.int64)
    trees[:, width:] = (
        ranks.of_many(token_matrix, np.roll(token_matrix, -1, axis=1)) * width
        + positions
    )
    for level in reversed(range(width.bit_length() - 1)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    tokens = token_matrix.flatten()
    trees = trees.ravel()
    next_pos = np.tile(np.minimum(positions + 1, width - 1), n_words)
    prev_pos = np.tile((positions - 1) % width, n_words)
    word_offsets = np.arange(n_words) * width
    while len(
        word_offsets := word_offsets[trees[2 * word_offsets + 1] < NO_RANK * width]
    ):
        tree_offsets = 2 * word_offsets
        rank, pos = np.divmod(trees[tree_offsets + 1], width)
        removed = next_pos[word_offsets + pos]
        left = prev_pos[word_offsets + pos]
        right = next_pos[word_offsets + removed]
        tokens[word_offsets + pos], tokens[word_offsets + removed] = rank, NO_TOKEN
        next_pos[word_offsets + pos], prev_pos[word_offsets + right] = right, pos
        for leaf, new_rank in (
            (removed, NO_RANK),
            (left, ranks.of_many(tokens[word_offsets + left], rank)),
            (pos, ranks.of_many(rank, tokens[word_offsets + right])),
        ):
            node = width + leaf
            value = new_rank * width + leaf
            for _ in range(width.bit_length() - 1):
                flat_index = tree_offsets + node
                trees[flat_index] = value
                value = np.minimum(value, trees[flat_index ^ 1])
                node >>= 1
            trees[tree_offsets + 1] = value
    return tokens.reshape(token_matrix.shape)
