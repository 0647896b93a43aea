"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes of one task.

Multikey quicksort orders the suffixes by their leading bytes, and blind tries sort each group that is still
tied. Every step is vectorized across all groups. A suffix's sort position is stored as its rank, the number
of smaller suffixes, so equal suffixes share a rank.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from careloom.llm.arrays import uint64_windows, lengths_to_offsets

_RADIX_BYTES = 2
_SHALLOW_BYTES = _RADIX_BYTES + 3 * 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, prefix_bytes: int
) -> np.ndarray:
    """Rank suffixes by their first `prefix_bytes` bytes. Every suffix must be at least that long.

    A rank is the number of strictly smaller suffixes. Sorting `starts` by rank gives the suffix array.
    """
    shallow_bytes = min(_SHALLOW_BYTES, prefix_bytes)
    ranks = _multikey_quicksort(data, starts, shallow_bytes)
    tied_idx = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if shallow_bytes < prefix_bytes and len(tied_idx):
        ranks[tied_idx] += _BlindTries(
            data,
            starts[tied_idx] + shallow_bytes,
            prefix_bytes - shallow_bytes,
            ranks[tied_idx],
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, prefix_bytes: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on eight-byte keys. Only the equal partition advances to the next key."""
    words = uint64_windows(data, ">")
    ranks = np.zeros(len(starts), np.int64)

    def read_keys(suffixes: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        excess_bytes = np.maximum(depth + 8 - prefix_bytes, 0).astype(np.uint64)
        return words[starts[suffixes] + depth].astype(np.uint64) >> 8 * excess_bytes

    # The last member of a group is its pivot, so a shuffled order makes the pivots random.
    suffixes = np.random.default_rng(0).permutation(len(starts))
    groups = data[starts[suffixes]].astype(np.int64) << 8 | data[starts[suffixes] + 1]
    sizes = np.bincount(groups)
    base_ranks = lengths_to_offsets(sizes)[:-1]
    depths = np.full(len(sizes), _RADIX_BYTES)
    keys = read_keys(suffixes, _RADIX_BYTES)
    while len(suffixes):
        is_active_group = (sizes > 1) & (depths < prefix_bytes)
        is_active = is_active_group[groups]
        finished_idx = np.flatnonzero(~is_active)
        active_idx = np.flatnonzero(is_active)
        ranks[suffixes[finished_idx]] = base_ranks[groups[finished_idx]]
        suffixes, keys, groups = (
            suffixes[active_idx],
            keys[active_idx],
            lengths_to_offsets(is_active_group)[groups[active_idx]],
        )
        base_ranks = base_ranks[is_active_group]
        depths = depths[is_active_group]

        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[groups] = keys
        pivots = pivots[groups]
        equal_idx = np.flatnonzero(keys == pivots)
        groups = 3 * groups + (keys >= pivots) + (keys > pivots)
        partition_sizes = np.bincount(groups, minlength=3 * len(base_ranks)).reshape(
            -1, 3
        )
        sizes = partition_sizes.ravel()
        base_ranks = (
            base_ranks[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        depths = np.minimum(depths[:, None] + [0, 8, 0], prefix_bytes).ravel()
        keys[equal_idx] = read_keys(suffixes[equal_idx], depths[groups[equal_idx]])
    return ranks


class _BlindTries:
    """One compacted binary trie per group of strings. A node stores only the position of the bit it branches on.

    A lookup tests only those bits, then compares the full string with the single leaf it reaches.
    `_edges` stores the roots followed by two edges per node. An edge points to a node or, as `~string`, a leaf.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray
    ):
        self._data = data
        self._starts = starts
        self._length = length
        self._roots = lengths_to_offsets(np.bincount(groups) > 0)[groups]
        self._first_edge = int(self._roots.max()) + 1
        self._edges = np.empty(self._first_edge + 2 * len(starts), np.int64)
        self._bits = np.empty(len(starts), np.int64)
        self._nodes = 0
        pending = np.arange(len(starts))
        self._leaves = pending.copy()
        self._edges[self._roots] = ~pending
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its group: the number of strings in the leaves to its left."""
        leaf_counts = np.bincount(self._leaves, minlength=len(self._leaves))
        leaves = np.flatnonzero(leaf_counts)
        subtree_counts = np.zeros(len(self._edges), np.int64)
        leaf_ranks = np.zeros(len(leaf_counts), np.int64)
        for active_idx, edges, _ in self._steps(leaves):
            np.add.at(subtree_counts, edges, leaf_counts[leaves[active_idx]])
        for active_idx, edges, directions in self._steps(leaves):
            leaf_ranks[leaves[active_idx]] += directions * subtree_counts[edges - 1]
        return leaf_ranks[self._leaves]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Map duplicates to existing leaves and insert at most one new leaf per edge. Return the pending strings."""
        leaves = ~self._edges[self._descend(string_ids)]
        windows = sliding_window_view(self._data, self._length)
        differences = windows[self._starts[string_ids]] ^ windows[self._starts[leaves]]
        mismatch_offsets = (differences != 0).argmax(axis=1)
        differences = differences[np.arange(len(string_ids)), mismatch_offsets]
        self._leaves[string_ids] = np.where(differences == 0, leaves, string_ids)
        unmatched_idx = np.random.default_rng(0).permutation(
            np.flatnonzero(differences)
        )
        string_ids = string_ids[unmatched_idx]
        bits = (
            8 * mismatch_offsets[unmatched_idx]
            + _LEADING_ZEROS[differences[unmatched_idx]]
        )

        edges, insert_idx = np.unique(
            self._descend(string_ids, bits), return_index=True
        )
        nodes = self._nodes + np.arange(len(edges))
        directions = self._bit_of(string_ids[insert_idx], bits[insert_idx])
        self._bits[nodes] = bits[insert_idx]
        self._edges[self._first_edge + 2 * nodes + directions] = ~string_ids[insert_idx]
        self._edges[self._first_edge + 2 * nodes + 1 - directions] = self._edges[edges]
        self._edges[edges] = nodes
        self._nodes += len(nodes)
        return np.delete(string_ids, insert_idx)

    def _descend(
        self, string_ids: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the last edge that each string follows."""
        last_edges = self._roots[string_ids]
        for active_idx, edges, _ in self._steps(string_ids, stop_bits):
            last_edges[active_idx] = edges
        return last_edges

    def _steps(
        self, string_ids: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active indices, edges and branch directions per level, testing only bits before `stop_bits`."""
        active_idx = np.arange(len(string_ids))
        edges = self._roots[string_ids]
        while len(active_idx):
            nodes = self._edges[edges]
            can_descend = nodes >= 0
            if stop_bits is not None:
                can_descend &= self._bits[np.maximum(nodes, 0)] < stop_bits[active_idx]
            active_idx = active_idx[can_descend]
            nodes = nodes[can_descend]
            directions = self._bit_of(string_ids[active_idx], self._bits[nodes])
            edges = self._first_edge + 2 * nodes + directions
            yield active_idx, edges, directions

    def _bit_of(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[string_ids] + (bits >> 3)] >> (7 - (bits & 7)) & 1
        )
