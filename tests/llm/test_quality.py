"""Test quality metrics against a Python reference and likelihood ratios against held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from careloom.llm import jobs, quality
from careloom.llm.quality import fit_log_ratios, judge_quality, keep_quality
from tests.llm.texts import make_documents_df, random_words, read_sample_rows
from tests.support import to_multiset, sample_data_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n \n",
    "a a a a",
    "a b c x a b c",
    "one\none\n one\none\r\n\n\n#*$%&|<>!",
    "né ici 😀\x0b\x1c",
    " ".join(random_words(1, 49)),
    " ".join(random_words(2, 50)),
    " ".join(random_words(3, 25) * 2 + random_words(4, 50)),
    " ".join(random_words(3, 25) * 2 + random_words(4, 49)),
    " ".join(random_words(5, 200_000)),
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "a a a a"),
        *read_sample_rows("documents", "doc_id", "text"),
    ]
    metrics_df = judge_quality(
        make_documents_df(spark, rows), np.zeros(16), keep=["doc_id"]
    ).drop("log_ratio")
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *metrics, not metrics[-1])
        for doc_id, text in rows
        for metrics in [reference_quality_metrics(text)]
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, "a !!")])
    num_buckets = 1 << 12
    log_ratios = fit_log_ratios(
        docs_df, docs_df.filter("doc_id = 1"), buckets=num_buckets
    )

    def log_ratio(trusted_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (6 + num_buckets)
        return math.log(
            (trusted_count + num_buckets * raw_prob) / (3 + num_buckets) / raw_prob
        )

    scores = dict(
        judge_quality(docs_df, log_ratios).select("doc_id", "log_ratio").collect()
    )
    assert scores == pytest.approx(
        {
            1: (log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3,
            2: (log_ratio(1, 2) + 2 * log_ratio(0, 1)) / 3,
        }
    )


def test_scores_match_reference_on_sample_data(spark):
    texts = [
        text[:1500]
        for (text,) in read_sample_rows("documents", "text", scale="sf0.001")
    ]
    num_buckets = 500
    punctuation = r"\x00-\x08\x0e-\x1f!-/:-@\[-`{-\xbf\u2000-\u2fff"
    tokens = [
        re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0d]+", text)
        for text in texts
    ]
    ngrams = [
        doc_tokens + list(map(" ".join, pairwise(doc_tokens))) for doc_tokens in tokens
    ]
    # Reuse only the production hash. When an n-gram is hashed as a document, the last n-gram emitted is itself.
    distinct_ngrams = sorted({ngram for doc_ngrams in ngrams for ngram in doc_ngrams})
    row_indices, bucket_ids = quality._hash_ngrams(
        pa.array(distinct_ngrams), num_buckets
    )
    bucket_by_ngram = {
        distinct_ngrams[row_index]: bucket
        for row_index, bucket in zip(row_indices, bucket_ids)
    }
    raw_counts, trusted_counts = (
        Counter(bucket_by_ngram[ngram] for doc_ngrams in corpus for ngram in doc_ngrams)
        for corpus in (ngrams, ngrams[::3])
    )
    raw_probs = {
        bucket: (count + 1) / (raw_counts.total() + num_buckets)
        for bucket, count in raw_counts.items()
    }
    trusted_probs = {
        bucket: (trusted_counts[bucket] + num_buckets * prob)
        / (trusted_counts.total() + num_buckets)
        for bucket, prob in raw_probs.items()
    }
    log_ratios = [
        [
            math.log(
                trusted_probs[bucket_by_ngram[ngram]]
                / raw_probs[bucket_by_ngram[ngram]]
            )
            for ngram in doc_ngrams
        ]
        for doc_ngrams in ngrams
    ]

    docs_df = make_documents_df(spark, enumerate(texts))
    scored_df = judge_quality(
        docs_df,
        fit_log_ratios(docs_df, docs_df.filter("doc_id % 3 = 0"), buckets=num_buckets),
    )
    expected = {
        doc_id: sum(doc_ratios) / max(len(doc_ratios), 1)
        for doc_id, doc_ratios in enumerate(log_ratios)
    }
    assert dict(scored_df.select("doc_id", "log_ratio").collect()) == pytest.approx(
        expected
    )


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data_path("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = judge_quality(
        docs_df,
        jobs.fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0")),
        keep=["doc_id"],
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = to_multiset(held_out_df.select("quality", "kept"))
    assert confusion_matrix[0, False] > 5 and confusion_matrix[1, True] > 100
    assert confusion_matrix[0, True] == confusion_matrix[1, False] == 0


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, " ".join(random_words(1, 60))), (2, "short")]
    ).selectExpr("*", "'mine' AS kept", "1 AS `a.b`")
    filtered_df = keep_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.kept) for row in filtered_df.collect()] == [(1, "mine")]


def test_handles_empty_input_and_column_name_collision(spark):
    docs_df = make_documents_df(spark, []).selectExpr("*", "'mine' AS Kept")
    scored_df = judge_quality(docs_df, fit_log_ratios(docs_df, docs_df))
    assert (
        dict(scored_df.dtypes)["kept"] == "boolean"
        and scored_df.filter("kept").isEmpty()
    )
