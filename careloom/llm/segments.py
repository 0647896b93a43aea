"""Split texts into segments that can be suffix-sorted independently.

A window is the first `width` bytes of a suffix, and its anchor is the minimum hash of its short substrings.
Equal windows have equal anchors, so suffixes can be partitioned by anchor. Adjacent windows usually share an
anchor too, and are shuffled together as one segment: about four bytes are shuffled per byte of text, rather
than `width`. In genomics, anchors and segments are known as minimizers and super-k-mers.

Segment tables have `LOCATION_COLUMNS`, which locate each segment in its source document, and `text`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from careloom.llm.arrays import (
    byte_view,
    uint64_windows,
    mix64,
    binary_from_ranges,
    ragged_indices,
)

LOCATION_COLUMNS = ("doc_id", "variant", "start", "length")

_ANCHOR_BYTES = 16
_BLOCK_BYTES = 1 << 16
_MULTIPLIERS = mix64(np.arange(1, 65)) | 1


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window. `width` must be at least eight bytes."""
    hashes = uint64_windows(data)[: len(data) - 7] * _MULTIPLIERS[0]
    hashes ^= hashes >> 32
    multipliers = iter(_MULTIPLIERS[1:])
    return _expand_windows(
        hashes, 8, width, lambda left, right: left * next(multipliers) + right
    )


def split_segments(
    docs: pa.RecordBatch,
    width: int,
    hot_anchors: np.ndarray,
    pass_index: int = 0,
    num_passes: int = 1,
) -> Iterator[pa.Table]:
    """Yield tables of segments, with their `anchor`, that cover every window of the texts exactly once.

    A window whose anchor is in `hot_anchors` (which must be sorted) uses its full hash as the anchor instead.
    If anchors are split across `num_passes`, each window is emitted for exactly one `pass_index`.
    """
    data, offsets = byte_view(docs["text"])
    doc_ids = docs["doc_id"].to_numpy()
    variants = docs["variant"].to_numpy()
    for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + width - 1]
        starts, lengths, anchors = _find_anchor_runs(
            block, offsets - block_start, width, hot_anchors
        )
        doc_idx = np.searchsorted(offsets, block_start + starts, side="right") - 1
        mask = (block_start + starts + lengths <= offsets[doc_idx + 1]) & (
            mix64(~anchors) % num_passes == pass_index
        )
        starts = starts[mask]
        lengths = lengths[mask]
        anchors = anchors[mask]
        doc_idx = doc_idx[mask]
        if not len(starts):
            continue
        columns = [
            doc_ids[doc_idx],
            variants[doc_idx],
            block_start + starts - offsets[doc_idx],
            lengths,
            anchors.view(np.int64),
        ]
        yield pa.table(
            [*columns, _copy_byte_ranges(block, starts, lengths)],
            [*LOCATION_COLUMNS, "anchor", "text"],
        )


def _expand_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine per-window values from `current_width` up to `width` bytes, at most doubling the width per step."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    block: np.ndarray, text_bounds: np.ndarray, width: int, hot_anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, byte length and anchor of each run of windows. Runs are split at text boundaries."""
    anchor_bytes = min(_ANCHOR_BYTES, width)
    max_windows = width - anchor_bytes + 1
    anchors = _expand_windows(
        window_hashes(block, anchor_bytes), 1, max_windows, np.minimum
    )
    breaks = np.concatenate([text_bounds, text_bounds - width + 1]).clip(
        0, len(anchors)
    )
    bounds = _find_run_starts(anchors, breaks)
    if len(hot_anchors):
        is_hot = (
            hot_anchors.take(
                np.searchsorted(hot_anchors, anchors[bounds[:-1]]), mode="clip"
            )
            == anchors[bounds[:-1]]
        )
        anchors = np.where(
            np.repeat(is_hot, np.diff(bounds)), window_hashes(block, width), anchors
        )
        bounds = _find_run_starts(anchors, breaks)
    # Periodic text has the same anchor throughout. Fixed-size chunks keep the number of distinct segments low.
    run_idx, chunk_idx = ragged_indices(-(-np.diff(bounds) // max_windows))
    starts = bounds[run_idx] + max_windows * chunk_idx
    return (
        starts,
        np.minimum(bounds[run_idx + 1] - starts, max_windows) + width - 1,
        anchors[starts],
    )


def _find_run_starts(values: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[breaks] = True
    return np.flatnonzero(is_run_start)


def _copy_byte_ranges(
    block: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into a binary column."""
    max_length = int(lengths.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([block, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    row_offsets = max_length * np.arange(len(starts))
    return binary_from_ranges(rows.ravel(), row_offsets, row_offsets + lengths)
