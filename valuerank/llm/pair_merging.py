"""Byte-pair encoding (BPE) merges using a segment tree.

A word's tree has one leaf per position, storing ``rank * width + position`` for the pair that starts there. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A
merge updates three leaves and their paths to the root. Merging stops when the root contains no pair.
"""

from __future__ import annotations

import numpy as np

from valuerank.llm.batches import lengths_to_offsets

_DELETED_TOKEN = -1
_NO_PAIR = 2**62
_PAIR_BITS = 32

# Below this many words of the same width, merging one word at a time is faster than the vectorized path.
_MIN_WORDS_PER_BATCH = 32
_CELLS_PER_BATCH = 2**16


class PairMerger:
    """Applies BPE merge rules, given in rank order as rows of (left, right, merged) token ids."""

    def __init__(self, merges: np.ndarray) -> None:
        keys = merges[:, 0].astype(np.int64) << _PAIR_BITS | merges[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self._results = merges[:, 2].astype(np.int64)
        self._rank_by_key = dict(
            zip(self._keys.tolist(), self._ranks.tolist(), strict=True)
        )

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word. Both input and output are a flat symbol array and its word offsets."""
        merged = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            width = 2**height
            word_indices = np.flatnonzero(heights == height)
            batch_size = max(_CELLS_PER_BATCH // width, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                if len(batch) < _MIN_WORDS_PER_BATCH:
                    for start, end in zip(
                        offsets[batch], offsets[batch + 1], strict=True
                    ):
                        merged[start:end] = self._merge_alone(
                            merged[start:end].tolist(), width
                        )
                else:
                    is_symbol = np.arange(width) < lengths[batch, None]
                    indices = (offsets[batch, None] + np.arange(width))[is_symbol]
                    padded = np.full(is_symbol.shape, _DELETED_TOKEN)
                    padded[is_symbol] = merged[indices]
                    merged[indices] = self._merge_in_step(padded)[is_symbol]
        keep_mask = merged != _DELETED_TOKEN
        return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_alone(self, word: list[int], width: int) -> list[int]:
        """Merge one word, marking removed positions with ``_DELETED_TOKEN``. ``width`` must exceed its length."""
        tokens = word + [_DELETED_TOKEN] * (width - len(word))
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            rank = self._rank_by_key.get(
                tokens[pos] << _PAIR_BITS | tokens[next_pos[pos]]
            )
            return _NO_PAIR if rank is None else rank * width + pos

        tree = [_NO_PAIR] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._results[rank]), _DELETED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in prev_pos[left], left, right:
                node = width + pos
                tree[node] = compute_leaf(pos)
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return tokens[: len(word)]

    def _merge_in_step(self, words: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_alone`` for a matrix of padded words, applying one merge per word per iteration."""
        num_words, width = words.shape
        tokens = words.ravel()
        indices = np.arange(num_words * width).reshape(num_words, width)
        next_pos = np.roll(indices, -1, axis=1).ravel()
        prev_pos = np.roll(indices, 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            keys = tokens[pos] << _PAIR_BITS | tokens[next_pos[pos]]
            key_indices = np.searchsorted(self._keys, keys, side="right") - 1
            return np.where(
                self._keys[key_indices] == keys,
                self._ranks[key_indices] * width + pos % width,
                _NO_PAIR,
            )

        levels = [compute_leaves(indices)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()
        word_starts = indices[:, 0]
        while len(word_starts := word_starts[trees[2 * word_starts + 1] != _NO_PAIR]):
            tree_starts = 2 * word_starts
            rank, pos_in_word = np.divmod(trees[tree_starts + 1], width)
            left = word_starts + pos_in_word
            right = next_pos[left]
            tokens[left], tokens[right] = self._results[rank], _DELETED_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in prev_pos[left], left, right:
                node = width + pos - word_starts
                subtree_min = compute_leaves(pos)
                trees[tree_starts + node] = subtree_min
                for _ in levels[1:]:
                    subtree_min = np.minimum(
                        subtree_min, trees[tree_starts + (node ^ 1)]
                    )
                    node >>= 1
                    trees[tree_starts + node] = subtree_min
        return tokens.reshape(num_words, width)
