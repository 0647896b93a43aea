"""Exact substring deduplication across documents, using a partitioned suffix array.

Suffixes are bucketed so that those with the same first `min_bytes` are co-located (`careloom.llm.segments`,
`careloom.llm.parcels`). Each bucket is sorted independently (`careloom.llm.suffix_sort`), and a window that
matches one in an earlier document is marked for removal. Hashes are used only to partition suffixes and to
prune non-matches before the sort; every removal is verified by a byte comparison.

Bucket skew is limited in two ways. Segments are deduplicated before and after the shuffle, keeping the
earliest copy, and the suffixes of a hot anchor (one with many distinct contexts) are partitioned individually.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careloom.llm.arrays import (
    byte_view,
    binary_from_offsets,
    mix64,
    lengths_to_offsets,
    find_run_boundaries,
)
from careloom.llm.batches import coalesce_tables, map_batches, slice_batches
from careloom.llm.parcels import (
    BUFFER_BYTES,
    PACKED_SEGMENTS_SCHEMA,
    Route,
    pack_segments,
    unpack_segments,
)
from careloom.llm.segments import LOCATION_COLUMNS, split_segments, window_hashes
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.storage import releasing_shuffles
from careloom.llm.suffix_sort import rank_suffixes
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import get_shuffle_partitions
from careloom.runtime import materialize

_HASHED_BYTES = 1 << 16
# Bytes sampled per bucket to detect hot anchors. An anchor is hot if it would fill half a bucket.
_SAMPLE_BYTES_PER_BUCKET = 1 << 14
_HOT_SHARE = 0.5
# Once this many of the heaviest anchors are split up, no other anchor can hold a millionth of the corpus.
_MAX_HOT_ANCHORS = 1 << 20

_SPANS_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint,"
    " spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    bucket_bytes: int = 2 << 20,
    passes: int = 2,
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` that also occurs under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes against the original input, and repeats within one document are kept.
    Each output row has `doc_id`, `n_bytes`, `n_removed`, the maximal removed ranges as `spans`, their count
    `n_spans`, and the remaining bytes as `kept`, which may begin or end mid-character. `bucket_bytes` is the
    amount of text per sort. The corpus is scanned `passes` times; each pass shuffles and sorts a subset of the
    buckets and then deletes its shuffle files. Neither setting affects the result.

    Null text is treated as empty. Rows with a null `doc_id` are not compared with any other row, and rows that
    share a `doc_id` are not compared with each other; each still gets an output row. Other columns are ignored.
    """
    if min_bytes < 8 or passes < 1:
        raise ValueError("min_bytes must be at least 8, and passes at least 1.")
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    agg_exprs = (
        "coalesce(sum(length(text)), 0)",
        "count(doc_id) > count(DISTINCT doc_id)",
    )
    total_bytes, has_duplicate_ids = aggregate(texts, [], *agg_exprs).first()
    # The variant distinguishes texts that share an id. If ids are unique it is constant, so it adds no shuffle cost.
    texts = texts.selectExpr(
        "doc_id",
        f"{'xxhash64(text)' if has_duplicate_ids else '0L'} AS variant",
        "text",
    )
    eligible_df = texts.filter(f"doc_id IS NOT NULL AND length(text) >= {min_bytes}")
    route = Route.to(
        -(-total_bytes // (bucket_bytes * passes)), get_shuffle_partitions(docs)
    )
    hot_anchors = _find_hot_anchors(
        eligible_df, min_bytes, total_bytes / (route.buckets * passes)
    )

    def partition_segments(
        pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for segments in _segment_tables(
            batches, min_bytes, hot_anchors, pass_index, passes
        ):
            yield route.post(_assign_buckets(segments, route.buckets))

    def find_spans(pass_index: int) -> DataFrame:
        packed_df = route.deliver(
            map_batches(
                eligible_df,
                partial(partition_segments, pass_index),
                PACKED_SEGMENTS_SCHEMA,
            )
        )
        return materialize(
            map_batches(
                packed_df, partial(_find_repeats_in_task, min_bytes), _SPANS_SCHEMA
            )
        )

    join_keys = ["doc_id", "variant"]
    with releasing_shuffles(docs.sparkSession):
        spans = union_all(map(find_spans, range(passes)))
        spans_by_doc = materialize(
            aggregate(
                spans.repartition(*join_keys),
                join_keys,
                "collect_list(struct(start, end)) AS spans",
            )
        )
    candidate_df, unmatched_df = split_by_bloom_filter(texts, spans_by_doc)
    # Force a sort-merge join: Spark decides to broadcast by file size, but the span lists are far larger in memory.
    joined_df = candidate_df.join(
        spans_by_doc.hint("merge"), join_keys, "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)
    return map_batches(
        joined_df.select("doc_id", "spans", "text"),
        lambda batches: map(_remove_spans, slice_batches(batches)),
        _RESULT_SCHEMA,
    )


def _segment_tables(
    batches: Iterable[pa.RecordBatch],
    width: int,
    hot_anchors: np.ndarray,
    pass_index: int = 0,
    num_passes: int = 1,
) -> Iterator[pa.Table]:
    tables = (
        table
        for batch in slice_batches(batches)
        for table in split_segments(batch, width, hot_anchors, pass_index, num_passes)
    )
    return coalesce_tables(tables, BUFFER_BYTES)


def _find_hot_anchors(
    texts: DataFrame, width: int, bytes_per_bucket: float
) -> np.ndarray:
    """Sample the texts to find anchors that would skew a bucket. They affect partitioning only, not the result."""
    no_hot_anchors = np.empty(0, np.uint64)

    def get_segment_lengths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in _segment_tables(batches, width, no_hot_anchors):
            yield from segments.select(["anchor", "length"]).filter(
                ~_has_earlier_copy(segments)
            ).to_batches()

    fraction = _SAMPLE_BYTES_PER_BUCKET / max(
        bytes_per_bucket, _SAMPLE_BYTES_PER_BUCKET
    )
    sample_df = map_batches(
        texts.sample(fraction=fraction, seed=0),
        get_segment_lengths,
        "anchor bigint, length bigint",
    )
    window_counts = aggregate(
        sample_df, ["anchor"], f"sum(length - {width - 1}) AS windows"
    )
    hot_df = window_counts.filter(
        f"windows >= {_HOT_SHARE * _SAMPLE_BYTES_PER_BUCKET}"
    ).orderBy("windows", ascending=False)
    return np.sort(
        np.array([row.anchor for row in hot_df.take(_MAX_HOT_ANCHORS)], np.int64).view(
            np.uint64
        )
    )


def _seen_in_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group also occurs in an earlier document."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _has_earlier_copy(segments: pa.Table) -> np.ndarray:
    codes = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    return _seen_in_earlier_doc(codes, segments["doc_id"].to_numpy())


def _assign_buckets(segments: pa.Table, num_buckets: int) -> pa.Table:
    """Assign each segment a `bucket` by anchor. Duplicates have their text emptied and are bucketed by `doc_id`."""
    is_duplicate = _has_earlier_copy(segments)
    bucket_ids = (
        mix64(
            np.where(
                is_duplicate,
                segments["doc_id"].to_numpy(),
                segments["anchor"].to_numpy(),
            )
        )
        % num_buckets
    )
    texts = pc.if_else(
        is_duplicate, pa.scalar(b"", segments["text"].type), segments["text"]
    )
    return pa.table(
        [*segments.select(LOCATION_COLUMNS).columns, bucket_ids.view(np.int64), texts],
        [*LOCATION_COLUMNS, "bucket", "text"],
    )


def _split_duplicate_segments(segments: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Return the spans of segments that also occur in an earlier document, and the remaining segments."""
    is_duplicate = _has_earlier_copy(segments) | (
        pc.binary_length(segments["text"]).to_numpy() == 0
    )
    doc_ids, variants, starts, lengths = (
        segments[name].to_numpy()[is_duplicate] for name in LOCATION_COLUMNS
    )
    return _merge_spans(doc_ids, variants, starts, starts + lengths), segments.filter(
        ~is_duplicate
    )


def _find_repeats_in_task(
    width: int, parcels: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a task's buckets, keeping each bucket compressed until it is processed."""
    batches_by_bucket: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for unpacked in unpack_segments(parcels):
        spans, segments = _split_duplicate_segments(unpacked)
        yield spans
        packed = pack_segments(segments, 1)
        for i, bucket in enumerate(packed["address"].to_pylist()):
            batches_by_bucket[bucket].append(packed.slice(i, 1))
    for bucket_batches in batches_by_bucket.values():
        yield from _find_repeats_in_bucket(bucket_batches, width)


def _find_repeats_in_bucket(
    parcels: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.Table] = []
    for unpacked in unpack_segments(parcels):
        spans, segments = _split_duplicate_segments(
            pa.concat_tables([*buffered, unpacked])
        )
        yield spans
        buffered = [segments]
    for segments in buffered:
        data, offsets = byte_view(segments["text"])
        doc_ids, variants, starts, _ = (
            segments[name].to_numpy() for name in LOCATION_COLUMNS
        )
        suffixes, segment_idx = _find_candidate_suffixes(data, offsets, doc_ids, width)
        is_duplicate = _seen_in_earlier_doc(
            rank_suffixes(data, suffixes, width), doc_ids[segment_idx]
        )
        segment_idx = segment_idx[is_duplicate]
        span_starts = (
            starts[segment_idx] + suffixes[is_duplicate] - offsets[segment_idx]
        )
        yield _merge_spans(
            doc_ids[segment_idx],
            variants[segment_idx],
            span_starts,
            span_starts + width,
        )


def _find_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and segment indices of suffixes whose window hash also occurs in another document."""
    window_counts = np.diff(offsets) - width + 1
    run_lengths = np.column_stack(
        [window_counts, np.full_like(window_counts, width - 1)]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(window_counts)), run_lengths)
    position_bits = len(data).bit_length()
    keys = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - width + 1, _HASHED_BYTES):
        hashes = window_hashes(
            data[block_start : block_start + _HASHED_BYTES + width - 1], width
        )
        positions = np.flatnonzero(
            is_window_start[block_start : block_start + len(hashes)]
        )
        keys.append(
            hashes[positions] >> position_bits << position_bits
            | (block_start + positions).view(np.uint64)
        )
    keys = np.concatenate(keys)
    keys.sort()
    same_hash = np.zeros(len(keys) + 1, bool)
    same_hash[1:-1] = keys[1:] ^ keys[:-1] < 1 << position_bits
    keys = keys[same_hash[1:] | same_hash[:-1]]
    suffixes = (keys & (1 << position_bits) - 1).view(np.int64)
    segment_by_offset = np.repeat(
        np.arange(len(window_counts), dtype=np.int32), np.diff(offsets)
    )
    bounds = find_run_boundaries(keys >> position_bits)
    suffix_doc_ids = doc_ids[segment_by_offset[suffixes]]
    in_multiple_docs = np.minimum.reduceat(
        suffix_doc_ids, bounds[:-1]
    ) < np.maximum.reduceat(suffix_doc_ids, bounds[:-1])
    suffixes = np.sort(suffixes[np.repeat(in_multiple_docs, np.diff(bounds))])
    return suffixes, segment_by_offset[suffixes]


def _merge_spans(
    doc_ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. Sorting starts and ends independently preserves their union."""
    by_start, by_end = (
        np.lexsort([endpoints, variants, doc_ids]) for endpoints in (starts, ends)
    )
    doc_ids, variants, starts, ends = (
        doc_ids[by_start],
        variants[by_start],
        starts[by_start],
        ends[by_end],
    )
    bounds = find_run_boundaries(
        doc_ids, variants, np.cumsum(starts > np.roll(ends, 1))
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    columns = [
        doc_ids[first_idx],
        variants[first_idx],
        starts[first_idx],
        ends[last_idx],
    ]
    return pa.record_batch(columns, names=["doc_id", "variant", "start", "end"])


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = byte_view(batch["text"])
    doc_offsets = offsets[batch["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        np.sort(doc_offsets + endpoints.to_numpy())
        for endpoints in batch["spans"].flatten().flatten()
    )
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    runs = find_run_boundaries(doc_idx, np.cumsum(starts > np.roll(ends, 1)))
    doc_idx = doc_idx[runs[:-1]]
    starts = starts[runs[:-1]]
    ends = ends[runs[1:] - 1]

    span_bounds = np.searchsorted(doc_idx, np.arange(len(offsets)))
    removed_before = lengths_to_offsets(ends - starts)[span_bounds]
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_before),
            "n_spans": np.diff(span_bounds),
            "spans": pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), spans),
            "kept": binary_from_offsets(remaining_bytes, offsets - removed_before).cast(
                batch["text"].type
            ),
        }
    )
