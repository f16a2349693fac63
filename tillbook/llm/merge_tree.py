"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children. The root is therefore the leftmost pair with the lowest rank.
A merge updates three leaves, each in logarithmic time, and merging stops when the root has no rank.
"""

import numpy as np

from tillbook.llm.words import lengths_to_offsets, concat_ranges

# Pieces up to this length are merged in batches, vectorized across all their trees.
_SHORT_PIECE = 128
_LEAVES_PER_BATCH = 2**17
_REMOVED_SYMBOL = -1


class MergeRules:
    """A vocabulary's BPE merges as (left ID, right ID, merged ID) rows, highest priority first."""

    def __init__(self, merges: np.ndarray):
        self._no_rank = len(merges)
        self._merged = merges[:, 2].astype(np.int32)
        pair_keys = _pair_key(merges[:, 0].astype(np.int64), merges[:, 1])
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each symbol sequence and return the tokens and their offsets."""
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        for depth in range(1, _SHORT_PIECE.bit_length()):
            width = 2**depth
            pieces = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            for batch_start in range(0, len(pieces), _LEAVES_PER_BATCH // width):
                batch = pieces[batch_start : batch_start + _LEAVES_PER_BATCH // width]
                symbol_indices = concat_ranges(offsets[batch], lengths[batch])
                grid_indices = concat_ranges(
                    np.arange(len(batch)) * 2 * width, lengths[batch]
                )
                grid = np.full(len(batch) * 2 * width, _REMOVED_SYMBOL)
                grid[grid_indices] = symbols[symbol_indices]
                self._merge_side_by_side(grid, depth)
                symbols[symbol_indices] = grid[grid_indices]

        if len(long_pieces := np.flatnonzero(lengths > _SHORT_PIECE)):
            ranks = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
            for start, end in zip(offsets[long_pieces], offsets[long_pieces + 1]):
                symbols[start:end] = self._merge_one(symbols[start:end].tolist(), ranks)
        is_token = symbols != _REMOVED_SYMBOL
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _pair_key(left, right)
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rank
        )

    def _merge_side_by_side(self, symbols: np.ndarray, depth: int) -> None:
        """Merge a batch of pieces in place.

        Each piece occupies ``2 * width`` entries of every array, starting at its ``base`` offset.
        """
        width = 2**depth
        grid = symbols.reshape(-1, 2 * width)
        trees = np.empty_like(grid)
        ranks = self._rank(grid[:, :width], grid[:, 1 : width + 1])
        trees[:, width:] = ranks * width + np.arange(width)
        for level in (2**n for n in reversed(range(depth))):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        tree = trees.reshape(-1)
        indices = np.arange(len(symbols))
        base = indices[:: 2 * width]
        next_idx, prev_idx = indices + 1, indices - 1
        prev_idx[base] = base

        def update_leaf(idx: np.ndarray, rank: np.ndarray | int) -> None:
            node = idx - base + width
            tree[base + node] = min_value = rank * width + idx - base
            for _ in range(depth):
                min_value = np.minimum(min_value, tree[base + (node ^ 1)])
                node >>= 1
                tree[base + node] = min_value

        while len(base := base[tree[base + 1] < self._no_rank * width]):
            root = tree[base + 1]
            left = base + (root & width - 1)
            right, previous = next_idx[left], prev_idx[left]
            symbols[left], symbols[right] = self._merged[root >> depth], _REMOVED_SYMBOL
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            update_leaf(right, self._no_rank)
            for idx in (left, previous):
                update_leaf(idx, self._rank(symbols[idx], symbols[next_idx[idx]]))

    def _merge_one(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one long piece in pure Python, since vectorizing a single tree gains nothing."""
        size = len(symbols)
        width = 1 << size.bit_length()
        symbols = symbols + [_REMOVED_SYMBOL] * (width + 1 - size)
        next_idx = list(range(1, width + 2))
        prev_idx = [0, *range(width)]

        def leaf_value(idx: int) -> int:
            pair_key = _pair_key(symbols[idx], symbols[next_idx[idx]])
            return ranks.get(pair_key, self._no_rank) * width + idx

        tree = [0] * width + list(map(leaf_value, range(width)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _REMOVED_SYMBOL
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for idx in (right, left, prev_idx[left]):
                node, min_value = width + idx, leaf_value(idx)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols[:size]


def _pair_key(left, right):
    """Pack two symbol IDs into a key, which is negative (so unranked) if either was removed."""
    return left << 32 | right
