"""Vectorised byte-pair encoding (BPE) merges over contiguous arrays of word parts and merge ranks."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from careloom.llm.arrays import lengths_to_offsets

# Scanning for the minimum rank is quadratic in word length, so longer words keep their ranks in a heap.
MAX_SHORT_WORD_LENGTH = 64
_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's merge rules, mapping each pair of token ids to its merged id, highest priority first."""

    def __init__(self, rules: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        self._results = np.array(list(rules.values()), np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words. Each word's span in the result holds its tokens, padded with -1."""
        tokens = np.full(len(symbols), -1, np.int32)
        starts = lengths_to_offsets(lengths)[:-1]
        is_long = lengths > MAX_SHORT_WORD_LENGTH
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens[start : start + length] = self._merge_long(
                symbols[start : start + length]
            )
        self._merge_short(symbols, starts[~is_long], lengths[~is_long], tokens)
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, _NO_MERGE, indices)
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge short words into `tokens`. Each row of `parts` is a word, and `ranks` holds its adjacent pairs' ranks.

        Every step merges the lowest-ranked pair of each row, so all rows shrink together, and shorter
        words are added once the width equals their length. A row is done when no merge applies.
        """
        max_length = int(lengths.max(initial=1))
        offsets, parts, ranks = (
            starts[:0],
            np.empty((0, max_length), np.int32),
            np.empty((0, max_length - 1), np.uint32),
        )
        for width in range(max_length, 1, -1):
            new_offsets = starts[lengths == width]
            new_parts = symbols[new_offsets[:, None] + np.arange(width)]
            offsets, parts = np.concatenate([offsets, new_offsets]), np.concatenate(
                [parts, new_parts]
            )
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(offsets)), merge_pos]
            done = min_ranks == _NO_MERGE
            tokens[offsets[done, None] + np.arange(width)] = parts[done]
            offsets, parts, ranks, merge_pos, min_ranks = (
                array[~done] for array in (offsets, parts, ranks, merge_pos, min_ranks)
            )

            before_merge = np.arange(width - 1) < merge_pos[:, None]
            parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            parts[np.arange(len(offsets)), merge_pos] = self._results[min_ranks]
            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                cols = neighbour[rows]
                ranks[rows, cols] = self._ranks(
                    parts[rows, cols], parts[rows, cols + 1]
                )
        tokens[offsets] = parts[:, 0]
        tokens[starts[lengths == 1]] = symbols[starts[lengths == 1]]

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one long word using a heap and a linked list, in the same merge order as `_merge_short`."""
        parts, length = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[right] = (
                int(self._results[rank]),
                -1,
                _NO_MERGE,
            )
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = (
                    parts[left] << 32 | parts[next_pos[left]]
                    if next_pos[left] < length
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                )
                if ranks[left] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return parts
