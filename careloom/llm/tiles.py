"""Run pairwise comparisons within each group in tasks of bounded size, without materializing the pairs.

A large group is partitioned into blocks, and a tile is one block or a pair of blocks. `compare` receives
several tiles at a time, each sorted by `doc_id`, along with their offsets. A row's `block` is its tile's
`low_block` or `high_block`. The last column of `members` must be the text or binary payload.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careloom.llm.batches import map_batches, rebatch_by_group
from careloom.operators.joins import get_shuffle_partitions

Comparison = Callable[[pa.Table, np.ndarray], pa.RecordBatch]

_TILE_KEYS = ("group", "low_block", "high_block")
_BATCH_BYTES = 1 << 20


def map_blocks(members: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    """Apply `compare` to each `block` of each `group` as a separate tile, so every row is shuffled once."""
    return _compare_tiles(
        members.selectExpr("block AS low_block", "block AS high_block", "*"),
        compare,
        schema,
    )


def map_tiles(members: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    """Apply `compare` to tiles covering every pair in a `group`, except pairs where both rows are `settled`.

    Settled rows are hash-partitioned into the group's `settled_blocks` blocks and the rest into `open_blocks`.
    Each open block forms one tile by itself and one with every other block.
    """
    payload_col = members.columns[-1]
    block_expr = "IF(settled, open_blocks + pmod(xxhash64(doc_id), settled_blocks), pmod(xxhash64(doc_id), open_blocks))"
    paired_blocks_expr = (
        "sequence(0L, open_blocks + IF(settled, 0, settled_blocks) - 1)"
    )
    exploded_df = members.filter("open_blocks > 0").selectExpr(
        "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS other"
    )
    tiled_df = exploded_df.selectExpr(
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        f"* EXCEPT (open_blocks, settled_blocks, settled, other, {payload_col})",
        payload_col,
    )
    return _compare_tiles(tiled_df, compare, schema)


def _compare_tiles(tiled_df: DataFrame, compare: Comparison, schema: str) -> DataFrame:
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, bounds in rebatch_by_group(batches, _TILE_KEYS, _BATCH_BYTES):
            yield compare(tiles, bounds)

    # Near-duplicates compress to almost nothing, so set the partition count to stop AQE from coalescing by size.
    partitioned_df = tiled_df.repartition(get_shuffle_partitions(tiled_df), *_TILE_KEYS)
    return map_batches(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS, "doc_id"),
        compare_partition,
        schema,
    )
