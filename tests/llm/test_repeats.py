"""Test suffix sorting against `sorted` and substring deduplication against a brute-force sliding window search."""

import bisect
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm import jobs, parcels
from careloom.llm.repeats import remove_repeats
from careloom.llm.segments import split_segments
from careloom.llm.suffix_sort import rank_suffixes
from tests.llm.texts import make_documents_df, random_words, read_sample_rows
from tests.support import to_multiset

BLOCKS = st.sampled_from(
    [b"a" * 30, b"ab" * 15, b"\x00" * 9, b"\xff", b"a", b"b"]
) | st.binary(max_size=2)


def brute_force(rows: list[tuple], min_bytes: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[offset : offset + min_bytes], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + min_bytes]] < doc_id:
                duplicate_mask[offset : offset + min_bytes] = b"\x01" * min_bytes
        spans = tuple(run.span() for run in re.finditer(b"\x01+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(data), sum(duplicate_mask), len(spans), spans, deduplicated)
        )
    return results


def assert_same_as_brute_force(docs_df, rows, **options) -> None:
    result_rows = remove_repeats(docs_df, **options).collect()
    actual = [
        (*row[:4], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force(rows, options.get("min_bytes", 50))
    )


@settings(deadline=None)
@given(st.lists(BLOCKS, max_size=40).map(b"".join), st.sampled_from([8, 26, 27, 50]))
def test_suffix_ranks_match_sorted_prefixes(data, prefix_length):
    starts = np.arange(max(0, len(data) - prefix_length + 1))
    prefixes = [data[start : start + prefix_length] for start in starts]
    sorted_prefixes = sorted(prefixes)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, prefix_length)
    assert ranks.tolist() == [
        bisect.bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


def test_handles_boundaries_and_edge_case_rows(spark):
    shared_text, other_text = (
        "".join(random_words(seed, 40)).replace("é", "e") for seed in (1, 2)
    )
    long_text = " ".join(random_words(3, 30_000))
    rows = [
        (-5, shared_text),
        (2, f"<{shared_text[:49]}>"),
        (3, f"<{shared_text[:50]}>"),
        (3, f"<{shared_text[:50]}>"),
        (3, f"same id, other text {shared_text[10:70]}"),
        (4, shared_text[100:150] + shared_text[:50]),
        (5, other_text[:60] * 2),
        (6, other_text[100:130]),
        (7, other_text[130:160]),
        (8, other_text[100:160]),
        (9, "è" * 30 + "é"),
        (10, "è" * 30 + "à"),
        (11, "a" * 100_000),
        (12, "b" + "a" * 70),
        (13, long_text),
        (14, f"{long_text[:70_000]}|{long_text[60_000:]}"),
        (15, None),
        (16, ""),
        (None, shared_text),
    ]
    assert_same_as_brute_force(
        make_documents_df(spark, rows).selectExpr("*", "1 AS spans", "2 AS variant"),
        rows,
    )


@pytest.mark.parametrize(
    "min_bytes, passes", [(8, 2), (20, 2), (50, 2), (50, 1), (50, 5)]
)
def test_deduplicates_texts_with_overlapping_substrings(spark, min_bytes, passes):
    rng, texts = random.Random(min_bytes), ["ab" * 40]
    for _ in range(150):
        substrings = [
            text[rng.randrange(len(text)) :][: rng.randrange(120)]
            for text in rng.choices(texts, k=3)
        ]
        texts.append(
            "".join(
                substring + "".join(rng.choices("abc", k=rng.randint(1, 15)))
                for substring in substrings
            )
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_as_brute_force(
        make_documents_df(spark, rows),
        rows,
        min_bytes=min_bytes,
        bucket_bytes=500,
        passes=passes,
    )


def test_multi_stage_shuffle_routes_segments_to_correct_buckets(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_MOST_DIRECTIONS", 2)
    rows = [
        (
            doc_id,
            " ".join(
                random_words(doc_id, 30) + random_words(doc_id % 7, 40)[doc_id % 5 :]
            ),
        )
        for doc_id in range(100)
    ]
    num_buckets = sum(len(text.encode()) for _, text in rows) // 500
    assert parcels.Route.to(num_buckets, 8).shuffles >= 3
    assert_same_as_brute_force(
        make_documents_df(spark, rows).repartition(5), rows, bucket_bytes=500, passes=1
    )


def test_packing_overhead_stays_bounded_as_bucket_count_grows():
    doc_ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "variant": [0] * len(texts), "text": texts}
    )
    segments = pa.concat_tables(split_segments(batch, 50, np.empty(0, np.uint64)))
    packed_sizes = []
    for num_buckets in (250, 25_000_000):
        route = parcels.Route.to(num_buckets, 250)
        bucketed = segments.set_column(
            4, "bucket", pa.array(segments["anchor"].to_numpy() % route.buckets)
        )
        packed = route.post(bucketed)
        assert route.buckets >= num_buckets and route.shuffles <= 2
        sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
        assert (
            pa.concat_tables(parcels.unpack_segments([packed]))
            .sort_by(sort_keys)
            .equals(bucketed.sort_by(sort_keys))
        )
        packed_sizes.append(packed.nbytes)
    assert packed_sizes[1] < 1.5 * packed_sizes[0]


def test_mitigates_boilerplate_skew_without_changing_results(spark):
    boilerplate = "All rights reserved by the publisher of this."
    rows = [
        (doc_id, f" {boilerplate} ".join(random_words(doc_id, 3)))
        for doc_id in range(1500)
    ]
    assert_same_as_brute_force(make_documents_df(spark, rows), rows)

    batch = pa.record_batch(
        {
            "doc_id": range(1500),
            "variant": [0] * 1500,
            "text": [text for _, text in rows],
        }
    )

    def count_segments_by_anchor(hot_anchors: list[int]) -> Counter:
        segments = pa.concat_tables(
            split_segments(
                batch, 50, np.sort(np.array(hot_anchors, np.int64).view(np.uint64))
            )
        )
        return Counter(
            anchor
            for anchor, _ in set(
                zip(segments["anchor"].to_pylist(), segments["text"].to_pylist())
            )
        )

    skewed_counts = count_segments_by_anchor([])
    assert max(skewed_counts.values()) > 1000
    assert (
        max(
            count_segments_by_anchor(
                [anchor for anchor, count in skewed_counts.items() if count > 200]
            ).values()
        )
        <= 200
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, small):
    expected = brute_force(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert to_multiset(jobs.remove_repeated_passages(spark, small)) == to_multiset(
        (*row[:4], hashlib.sha256(row[-1]).hexdigest()) for row in expected
    )
