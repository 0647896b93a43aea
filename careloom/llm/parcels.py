"""Shuffle segments to their buckets in compressed chunks (parcels) that stay large regardless of the bucket count.

With millions of buckets, one chunk per bucket would hold a single segment, too small to compress. Instead, each
task sorts several buckets, and each task's fan-out is capped. If that fan-out doesn't reach all tasks, the
chunks are unpacked and split again for another shuffle, as in a butterfly network.

Which segments one task sends to another never depends on their arrival order, so any task can be safely
retried. Segments are tables of `LOCATION_COLUMNS`, `bucket` and `text`; one with an empty text is sent as metadata only.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from careloom.llm.arrays import (
    byte_view,
    binary_from_offsets,
    lengths_to_offsets,
    find_run_boundaries,
)
from careloom.llm.batches import coalesce_tables, map_batches
from careloom.llm.segments import LOCATION_COLUMNS

PACKED_SEGMENTS_SCHEMA = "address bigint, places binary, text binary"
# A task buffers this many bytes of segments before packing or comparing them.
BUFFER_BYTES = 16 << 20

_MOST_DIRECTIONS = 2048
_MAX_BUCKETS_PER_TASK = 16
_NUMERIC_COLUMNS = (*LOCATION_COLUMNS, "bucket")


@dataclass(frozen=True)
class Route:
    """A plan of `shuffles` shuffle stages, each with a fan-out of `directions`, ending with `task_buckets` buckets per task."""

    shuffles: int
    directions: int
    task_buckets: int

    @classmethod
    def to(cls, buckets: int, parallelism: int) -> "Route":
        """Plan the route with the fewest shuffles that covers at least `buckets` buckets."""
        n_tasks = max(
            -(-buckets // _MAX_BUCKETS_PER_TASK), min(parallelism, _MOST_DIRECTIONS)
        )
        n_shuffles = next(n for n in count(1) if _MOST_DIRECTIONS**n >= n_tasks)
        fan_out = next(n for n in count(1) if n**n_shuffles >= n_tasks)
        return cls(n_shuffles, fan_out, max(1, -(-buckets // fan_out**n_shuffles)))

    @property
    def buckets(self) -> int:
        """The total number of destination buckets."""
        return self.directions**self.shuffles * self.task_buckets

    def post(self, segments: pa.Table) -> pa.RecordBatch:
        """Pack segments into compressed chunks for the first shuffle."""
        return pack_segments(segments, self.buckets // self.directions)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle the chunks from `post` until each task has all segments of its buckets."""
        n_tasks = self.directions**self.shuffles
        for stage in range(self.shuffles):
            # Number of tasks that share a destination address at this stage.
            tasks_per_address = n_tasks // self.directions ** (stage + 1)
            if stage:
                parcels = map_batches(
                    parcels,
                    partial(_split, tasks_per_address * self.task_buckets),
                    PACKED_SEGMENTS_SCHEMA,
                )
            partition_expr = f"int(address * {tasks_per_address} + spark_partition_id() % {tasks_per_address}) AS task"
            parcels = parcels.selectExpr(
                partition_expr, "places", "text"
            ).repartitionById(n_tasks, "task")
        return parcels


def pack_segments(segments: pa.Table, span: int) -> pa.RecordBatch:
    """Pack segments into one compressed chunk per non-empty range of `span` consecutive buckets."""
    addresses = segments["bucket"].to_numpy() // span
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    data, offsets = byte_view(segments["text"].take(order))
    metadata = np.column_stack(
        [
            *(segments[name].to_numpy()[order] for name in _NUMERIC_COLUMNS),
            np.diff(offsets) > 0,
        ]
    )
    bounds = find_run_boundaries(addresses[order])
    compress = zstandard.ZstdCompressor(level=3).compress
    # Transpose the integers into byte planes, which produces long runs of zeros that compress well.
    packed_metadata = [
        compress(metadata[start:end].view(np.uint8).T.tobytes())
        for start, end in pairwise(bounds)
    ]
    packed_texts = [
        compress(data[start:end]) for start, end in pairwise(offsets[bounds])
    ]
    columns = [
        addresses[order[bounds[:-1]]],
        pa.array(packed_metadata, pa.binary()),
        pa.array(packed_texts, pa.binary()),
    ]
    return pa.record_batch(columns, names=["address", "places", "text"])


def unpack_segments(parcels: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Decompress chunks into segment tables of about `BUFFER_BYTES` each."""
    decompress = zstandard.ZstdDecompressor().decompress

    def unpack_chunk(packed_metadata: bytes, packed_text: bytes) -> pa.Table:
        byte_planes = np.frombuffer(decompress(packed_metadata), np.uint8).reshape(
            8 * (len(_NUMERIC_COLUMNS) + 1), -1
        )
        *metadata, has_text = np.ascontiguousarray(byte_planes.T).view(np.int64).T
        offsets = lengths_to_offsets(
            metadata[_NUMERIC_COLUMNS.index("length")] * has_text
        )
        return pa.table(
            [
                *metadata,
                binary_from_offsets(
                    np.frombuffer(decompress(packed_text), np.uint8), offsets
                ),
            ],
            [*_NUMERIC_COLUMNS, "text"],
        )

    chunks = (
        chunk
        for batch in parcels
        for chunk in zip(batch["places"].to_pylist(), batch["text"].to_pylist())
    )
    return coalesce_tables((unpack_chunk(*chunk) for chunk in chunks), BUFFER_BYTES)


def _split(span: int, parcels: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pack_segments(segments, span) for segments in unpack_segments(parcels))
