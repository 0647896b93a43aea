"""Compute exact Jaccard similarity within each tile (`careloom.llm.tiles`), using words rather than hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    find_run_boundaries,
    union_sets,
)
from careloom.llm.lsh_forest import LshForest
from careloom.llm.words import tokenize_on_whitespace

LINKS_SCHEMA = "doc_id bigint, root bigint, links bigint"

_MATRIX_CELLS = 1 << 20
_STRIP_ROWS = 256
_ROUNDING_MARGIN = 1e-9


def link_tiles(
    tiles: pa.Table, bounds: np.ndarray, forest: LshForest
) -> pa.RecordBatch:
    """Return the number of similar documents (`links`) and the component `root` for each linked text in each tile."""
    doc_ids, copies, blocks = (
        tiles[name].to_numpy() for name in ("doc_id", "copies", "block")
    )
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    roots = np.arange(len(tiles))
    link_counts = np.zeros(len(tiles), np.int64)
    for tile, adjacency in _link_matrices(tiles, bounds, forest):
        roots[tile] = tile.start + _roots(adjacency)
        # A pair from the same block appears in many tiles, so count it only in that block's diagonal tile.
        counted_links = adjacency & (
            is_diagonal[tile.start] | (blocks[tile, None] != blocks[tile])
        )
        link_counts[tile] = np.concatenate(
            [
                counted_links[strip] @ copies[tile]
                for strip in _row_strips(len(counted_links))
            ]
        )
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "doc_id": doc_ids[has_links],
            "root": doc_ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def near_the_centre(
    tiles: pa.Table, bounds: np.ndarray, forest: LshForest
) -> np.ndarray:
    """Return a mask of texts that form a clique across the tiles that share the same `in_panel` texts.

    The centre is the set of shingles found in a majority of the panel texts. Jaccard distance satisfies the triangle
    inequality, so any two texts within half the maximum distance of the centre are linked.
    """
    sizes, text_indices, columns = _shared_shingles(
        tiles["text"], bounds, forest.shingle_words
    )
    in_panel = tiles["in_panel"].to_numpy()
    tile_ids = _tile_numbers(bounds)
    panel_frequencies = np.bincount(columns, in_panel[text_indices])
    panel_sizes = np.bincount(tile_ids, in_panel)
    in_centre = (
        panel_frequencies[columns]
        > np.maximum(panel_sizes / 2, 1)[tile_ids[text_indices]]
    )
    text_indices = text_indices[in_centre]
    columns = columns[in_centre]
    centre_sizes = np.bincount(
        tile_ids[text_indices[find_run_boundaries(columns)[:-1]]],
        minlength=len(panel_sizes),
    )
    intersections = np.bincount(text_indices, minlength=len(tiles))
    distances = 1 - intersections / (sizes + centre_sizes[tile_ids] - intersections)
    return 2 * distances + _ROUNDING_MARGIN <= 1 - forest.threshold


def connected_to_the_hub(
    tiles: pa.Table, bounds: np.ndarray, forest: LshForest
) -> np.ndarray:
    """Return a mask of texts in the hub's connected component, across the tiles that share the same `in_panel` texts.

    The hub is the panel text with the most links within the panel.
    """
    in_panel = tiles["in_panel"].to_numpy()
    connected = np.zeros(len(tiles), bool)
    for tile, adjacency in _link_matrices(tiles, bounds, forest):
        panel = np.flatnonzero(in_panel[tile])
        roots = _roots(adjacency)
        hub = panel[adjacency[np.ix_(panel, panel)].sum(axis=1).argmax()]
        connected[tile] = roots == roots[hub]
    return connected


def _link_matrices(
    tiles: pa.Table, bounds: np.ndarray, forest: LshForest
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and adjacency matrix of each tile that has at least one shared shingle."""
    sizes, text_indices, columns = _shared_shingles(
        tiles["text"], bounds, forest.shingle_words
    )
    cell_bounds = lengths_to_offsets(np.bincount(text_indices, minlength=len(tiles)))[
        bounds
    ]
    for (start, end), (start_cell, end_cell) in zip(
        pairwise(bounds), pairwise(cell_bounds)
    ):
        if start_cell == end_cell:
            continue
        tile = slice(start, end)
        cells = slice(start_cell, end_cell)
        intersections = _intersection_counts(
            text_indices[cells] - start,
            columns[cells] - columns[start_cell],
            end - start,
        )
        set_sizes = sizes[tile]
        adjacency = np.empty(intersections.shape, bool)
        for strip in _row_strips(len(set_sizes)):
            adjacency[strip] = (
                intersections[strip]
                / (set_sizes[strip, None] + set_sizes - intersections[strip])
                >= forest.threshold
            )
        np.fill_diagonal(adjacency, False)
        yield tile, adjacency


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's component. Merging one edge per row first leaves few to enumerate."""
    rows = np.flatnonzero(adjacency.any(axis=1))
    roots = union_sets(np.arange(len(adjacency)), rows, adjacency.argmax(axis=1)[rows])
    return union_sets(roots, *np.nonzero(adjacency & (roots[:, None] < roots)))


def _tile_numbers(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _shared_shingles(
    texts: pa.ChunkedArray, bounds: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingle count, and the text and column indices of shingles shared within a tile.

    Column indices are sorted in ascending order and are contiguous within each tile.
    """
    words = tokenize_on_whitespace(pc.utf8_lower(texts))
    text_indices, word_columns = words.shingles(words.codes(), shingle_words)
    cells = np.sort(
        factorize_rows([_tile_numbers(bounds)[text_indices], *word_columns])
        * len(texts)
        + text_indices
    )
    shingles, text_indices = np.divmod(
        cells[find_run_boundaries(cells)[:-1]], len(texts)
    )
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    return (
        np.bincount(text_indices),
        text_indices[shared_mask],
        lengths_to_offsets(is_shared)[shingles[shared_mask]],
    )


def _intersection_counts(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows, given the nonzero cells sorted by column."""
    intersections = np.zeros((n_rows, n_rows), np.int32)
    for start, end in pairwise(
        find_run_boundaries(columns // (_MATRIX_CELLS // n_rows))
    ):
        incidence = np.zeros(
            (n_rows, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        for strip in _row_strips(n_rows):
            intersections[strip] += (incidence[strip] @ incidence.T).astype(np.int32)
    return intersections


def _row_strips(n_rows: int) -> list[slice]:
    """Split a tile's rows into slices, to avoid allocating the full pairwise matrix in a wide dtype."""
    return [
        slice(start, start + _STRIP_ROWS) for start in range(0, n_rows, _STRIP_ROWS)
    ]
