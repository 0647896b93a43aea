"""Test the token length histogram against aggregates computed directly from document lengths."""

import math
import os
import random
from fractions import Fraction

import pytest
from tokenizers import Tokenizer

from careloom.llm import jobs
from careloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from careloom.runtime import materialize
from tests.llm.texts import read_sample_rows
from tests.support import to_multiset, make_df

RNG = random.Random(1)
GROUPS = {
    "wide": [
        0,
        0,
        1023,
        1024,
        1025,
        10**9,
        *(int(RNG.expovariate(1 / 2000)) for _ in range(94)),
    ],
    "ties": [7] * 50,
    None: [3, 5000],
}


def histogram_rows(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            min((length for length in lengths if length > limit), default=None),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]


@pytest.fixture(scope="module")
def histogram(spark):
    rows = [
        (group, length or None, -1)
        for group, lengths in GROUPS.items()
        for length in lengths
    ]
    return materialize(
        length_histogram(
            make_df(spark, "source n_tokens:bigint n_docs:int", rows), ["source"]
        )
    )


def test_histogram_matches_reference(histogram):
    assert to_multiset(histogram) == to_multiset(
        (group, *row)
        for group, lengths in GROUPS.items()
        for row in histogram_rows(lengths)
    )


def test_truncated_totals_for_limits_between_and_beyond_observed_lengths(histogram):
    limits = [0, 1, 6, 7, 8, 1024, 4096, 10**10]
    assert to_multiset(truncated_totals(histogram, limits, ["source"])) == to_multiset(
        (
            group,
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            len(lengths),
            sum(lengths),
        )
        for group, lengths in GROUPS.items()
        for limit in limits
    )


def test_quantiles_are_exact(histogram):
    probabilities = [0, 0.07, 0.5, 0.99, 1]
    assert to_multiset(
        length_quantiles(histogram, probabilities, ["source"])
    ) == to_multiset(
        (
            group,
            prob,
            sorted(lengths)[max(1, math.ceil(Fraction(str(prob)) * len(lengths))) - 1],
        )
        for group, lengths in GROUPS.items()
        for prob in probabilities
    )


def test_handles_empty_input(spark):
    assert length_histogram(make_df(spark, "n_tokens:bigint", [])).isEmpty()


def test_job_token_counts_match_tokenizers_library(spark, small):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = read_sample_rows("documents", "text", scale="sf0.001")
    lengths = [
        len(tokenizer.encode(text, add_special_tokens=False)) for (text,) in texts
    ]
    assert to_multiset(jobs.token_length_histogram(spark, small)) == to_multiset(
        histogram_rows(lengths)
    )


def test_jobs_handle_null_empty_duplicate_and_long_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "a a"), (None, "a a"), (3, "a " * 500_000)]
    docs_df = make_df(spark, "doc_id text", rows).selectExpr("*", "-1 AS n_tokens")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        jobs.token_length_histogram(spark, str(tmp_path))
    ) == to_multiset(histogram_rows([0, 0, 2, 2, 500_000]))
    assert to_multiset(
        jobs.context_limit_totals(spark, str(tmp_path), limits=["10"])
    ) == to_multiset([(10, 1, 14, 5, 500_004)])
    assert to_multiset(
        jobs.token_length_quantiles(spark, str(tmp_path))
    ) == to_multiset([(0.5, 2), (0.9, 500_000), (0.99, 500_000)])
