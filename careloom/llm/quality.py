"""Filter documents by similarity to a trusted sample, using a hashed n-gram likelihood ratio.

Unigrams (words and punctuation runs) and bigrams are hashed into buckets. One multinomial over the
buckets models the trusted documents and another the whole corpus (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A document's score is the mean log ratio of the two
over its n-grams. Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, struct

from careloom.llm.arrays import mix64, factorize_rows
from careloom.llm.batches import (
    TEXT_EXPR,
    add_computed_columns,
    map_batches,
    slice_batches,
)
from careloom.llm.words import (
    WHITESPACE,
    tokenize_on_whitespace,
    tokenize_with_punctuation,
)
from careloom.operators.frames import aggregate

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3

_BROADCAST_IDS = 1_000_000
_VERDICT_COLUMNS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "log_ratio": "double",
}


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, *, buckets: int = 10_000
) -> np.ndarray:
    """Return each bucket's log ratio of its probability in the trusted documents to that in all of `docs`.

    `trusted` may hold any number of `doc_id`s. Both models count every matching row of `docs`, including
    duplicates. The trusted model is smoothed towards the corpus, so without trusted text every log ratio is 0.
    """
    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().withColumn("trusted", lit(True))
    )
    lookup = (
        broadcast(trusted_ids) if trusted_ids.count() <= _BROADCAST_IDS else trusted_ids
    )
    flagged_docs = docs.select("doc_id", "text").join(lookup, "doc_id", "left")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for batch in slice_batches(batches):
            doc_indices, features = _hash_ngrams(batch["text"], buckets)
            raw_counts += np.bincount(features, minlength=buckets)
            target_counts += np.bincount(
                features[np.asarray(batch["trusted"])[doc_indices]], minlength=buckets
            )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "target": target_counts[nonzero],
            }
        )

    texts = flagged_docs.selectExpr(
        "trusted IS NOT NULL AS trusted", f"{TEXT_EXPR} AS text"
    )
    counts = map_batches(
        texts, count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    raw_counts, target_counts = np.zeros((2, buckets))
    for bucket, raw_count, target_count in aggregate(
        counts, ["bucket"], "sum(raw)", "sum(target)"
    ).collect():
        raw_counts[bucket], target_counts[bucket] = raw_count, target_count
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    return np.log(
        (target_counts / raw_probs + buckets) / (target_counts.sum() + buckets)
    )


def judge_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    threshold: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add quality metrics, a score and pass/fail flags to the `keep` columns (all columns by default).

    Words are delimited by ASCII whitespace. `word_chars` counts their code points,
    `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words in trigrams that occur more than once. `base_failed` flags too few
    words or too much repetition. `kept` is true if `base_failed` is false and `log_ratio`, in nats per
    n-gram, is at least `threshold`; the default allows for the sampling noise of a small trusted set.

    Null or empty text gets all-zero metrics and fails. Rows are scored independently, so duplicate rows and
    null ids are preserved. Input columns with the same names as the new ones are overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        n_words, n_repeat_words = _count_repeated_words(texts)
        surface_counts = np.array(
            [
                _count_surface_features(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        doc_indices, features = _hash_ngrams(texts, len(log_ratios))
        n_features = np.bincount(doc_indices, minlength=len(texts))
        scores = np.bincount(
            doc_indices, log_ratios[features], len(texts)
        ) / np.maximum(n_features, 1)
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        return [
            n_words,
            *surface_counts.T,
            n_repeat_words,
            failed,
            ~failed & (scores >= threshold),
            scores,
        ]

    return add_computed_columns(docs, TEXT_EXPR, score_batch, _VERDICT_COLUMNS, keep)


def keep_quality(
    docs: DataFrame, log_ratios: np.ndarray, **thresholds: float
) -> DataFrame:
    """Return the rows that pass `judge_quality`, with only their original columns."""
    packed = docs.select(struct("*").alias("document"), "text")
    return (
        judge_quality(packed, log_ratios, keep=["document"], **thresholds)
        .filter("kept")
        .select("document.*")
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every unigram and bigram."""
    tokens = tokenize_with_punctuation(texts)
    hashes = tokens.hashes()
    doc_indices = tokens.owners
    same_doc = doc_indices[1:] == doc_indices[:-1]
    ngrams = np.concatenate([hashes, mix64(3 * hashes[:-1] + hashes[1:])[same_doc]])
    return np.concatenate([doc_indices, doc_indices[1:][same_doc]]), (
        (ngrams >> 32) * buckets >> 32
    ).view(np.int64)


def _count_surface_features(text: bytes) -> tuple[int, int, int]:
    """Count non-whitespace code points, symbols and duplicate lines."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    word_chars = len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of words in n-grams that repeat within that text."""
    tokens = tokenize_on_whitespace(texts)
    codes = tokens.codes()
    doc_indices = tokens.owners
    max_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_indices[max_offset:] == doc_indices[:-max_offset])
    ngram_ids = factorize_rows(
        [
            doc_indices[starts],
            *(codes[starts + offset] for offset in range(_REPEAT_WINDOW)),
        ]
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return tokens.counts, np.bincount(doc_indices[is_repeated], minlength=len(texts))
