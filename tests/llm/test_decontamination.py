"""Test contamination retrieval against brute-force search, and its components against exact algorithms."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm import jobs
from careloom.llm.cells import CellIndex
from careloom.llm.decontamination import (
    MatchThresholds,
    PatternIndex,
    drop_contaminated,
    find_contamination,
)
from careloom.llm.latent import (
    Passages,
    fit_latent_space,
    tokenize_normalized,
    normalize_rows,
)
from tests.llm.texts import make_documents_df, random_words, read_sample_rows
from tests.support import to_multiset, make_df, sample_data_path

SCALE_FACTOR = "sf0.01"


def normalize_text(text: str) -> str:
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


def lcs_length(pattern: list, words: list) -> int:
    row = [0] * (len(pattern) + 1)
    for word in words:
        prev_row = row.copy()
        for i, pattern_word in enumerate(pattern):
            row[i + 1] = (
                prev_row[i] + 1
                if word == pattern_word
                else max(row[i], prev_row[i + 1])
            )
    return row[-1]


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(
        jobs.read_table(spark, sample_data_path(SCALE_FACTOR), "documents")
    )


@pytest.fixture(scope="module")
def items(spark):
    return jobs.read_table(spark, sample_data_path(SCALE_FACTOR), "benchmark")


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=64),
    st.lists(st.integers(1, 4), min_size=1, max_size=90),
)
def test_lcs_lengths_match_dynamic_programming(pattern, words):
    index = PatternIndex(np.array(pattern * 2, np.uint64), np.array([len(pattern)] * 2))
    spans = np.array([0, 0]), np.array([len(words), 1])
    lengths = index.common_subsequences(
        np.arange(2), np.array(words, np.uint64), *spans
    )
    assert lengths.tolist() == [lcs_length(pattern, words), words[0] in pattern]


def test_singular_values_match_full_svd(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(random_words(i % 4, 12), k=60)) for i in range(80)]
    words = tokenize_normalized(pa.array(texts))
    terms = Passages.cut(words.hashes(), words.counts, 12, 512).terms()
    counts = np.stack(
        [np.bincount(row, minlength=1025)[:-1].reshape(-1, 2) for row in terms]
    )
    idf = np.log((len(terms) + 2) / (counts.any(axis=2).sum(axis=0) + 1))
    expected = np.linalg.svd((counts[..., 0] - counts[..., 1]) * idf, compute_uv=False)
    fitted = fit_latent_space(
        make_documents_df(spark, enumerate(texts)),
        rank=4,
        features=512,
        power_iterations=1,
    )
    assert fitted.singular_values == pytest.approx(expected[:4], rel=1e-3)


def test_fit_uses_every_passage_of_large_corpus(spark):
    rng, num_features = random.Random(2), 12
    texts = [" ".join(rng.choices(random_words(i % 40, 30), k=i)) for i in range(1100)]
    words = tokenize_normalized(pa.array(texts))
    terms = Passages.cut(words.hashes(), words.counts, 2, num_features).terms()
    counts = (
        (terms[..., None] == np.arange(2 * num_features))
        .sum(axis=1)
        .reshape(-1, num_features, 2)
    )
    idf = np.log((len(terms) + 2) / (counts.any(axis=2).sum(axis=0) + 1))
    expected = np.linalg.svd((counts[..., 0] - counts[..., 1]) * idf, compute_uv=False)
    fitted = fit_latent_space(
        make_documents_df(spark, enumerate(texts)),
        rank=4,
        features=num_features,
        block_words=2,
    )
    assert len(terms) > 250_000 and fitted.singular_values == pytest.approx(
        expected[:4], rel=1e-3
    )


def test_matches_substring_search_on_sample_data(spark, space, items):
    rows = read_sample_rows("documents", "doc_id", "text")
    patterns = [(item_id, normalize_text(text)) for item_id, text in items.collect()]
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for normalized in [normalize_text(text)]
        for item_id, pattern in patterns
        if pattern in normalized
    ]
    matches = find_contamination(
        make_documents_df(spark, rows), items, space, block_bytes=6000
    )
    assert len(expected) > 15 and to_multiset(
        matches.select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_recall_of_paraphrases(spark, space, items):
    rng, rows = random.Random(2), []
    contexts = [
        text.split()
        for (text,) in read_sample_rows("conversations", "text")
        if len(text.split()) > 60
    ]
    for item_id, text in items.collect() * 5:
        # Synthetic paraphrases: replace every sixth word and insert one extra word.
        words = [
            rng.choice(rng.choice(contexts)) if i % 6 == 5 else word
            for i, word in enumerate(text.split())
        ]
        words.insert(rng.randrange(len(words)), "indeed")
        context = rng.choice(contexts)
        offset = rng.randrange(60)
        rows.append(
            (item_id, " ".join(context[:offset] + words + context[offset:]).upper())
        )
    matches = find_contamination(make_documents_df(spark, rows), items, space).collect()
    assert all(row.doc_id == row.item_id and row.lcs_share < 1 for row in matches)
    assert len(matches) >= 0.95 * len(rows)


def test_weak_match_requires_answer(spark, space):
    question = random_words(1, 20)
    reordered = " ".join(question[8:] + question[:8][::-1])
    benchmark = make_df(
        spark, "item_id text answer", [(7, " ".join(question), "forty two")]
    )
    docs = make_documents_df(
        spark, [(1, f"{reordered}? Forty-two."), (2, f"{reordered}? Two, not forty.")]
    )
    matches = find_contamination(docs, benchmark, space)
    assert to_multiset(matches.drop("cosine")) == to_multiset([(1, 7, 0.6, True, 0.6)])


def test_short_items_require_exact_match_including_answer(spark, space):
    rng = random.Random(5)
    benchmark_rows = []
    rows = []
    contexts = [
        text.split()
        for (text,) in read_sample_rows("conversations", "text")
        if len(text.split()) > 60
    ]
    for item_id in range(100):
        question = random_words(100 + item_id, 3 + item_id % 5)
        answer = random_words(300 + item_id, 2 * (item_id % 2))
        benchmark_rows.append((item_id, " ".join(question), " ".join(answer)))
        near_miss = question if answer else [*question[:2], "indeed", *question[2:]]
        for doc_id, words in ((item_id, question + answer), (-1 - item_id, near_miss)):
            context = rng.choice(contexts)
            offset = rng.randrange(60)
            rows.append((doc_id, " ".join(context[:offset] + words + context[offset:])))
    matches = find_contamination(
        make_documents_df(spark, rows),
        make_df(spark, "item_id text answer", benchmark_rows),
        space,
    ).collect()
    assert all(row.doc_id == row.item_id for row in matches) and len(matches) >= 95


def test_shared_instruction_prefix_is_not_contamination(spark, space):
    preamble = random_words(6, 36)
    questions = [random_words(500 + item_id, 5 + item_id) for item_id in range(50)]
    benchmark = make_df(
        spark,
        "item_id text",
        enumerate(" ".join(preamble + question) for question in questions),
    )
    texts = [
        preamble,
        preamble + random_words(7, 12),
        preamble + questions[0],
        preamble + questions[15],
        questions[31],
    ]
    matches = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark, space
    )
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        [(2, 0), (3, 15), (4, 31)]
    )
    assert matches.filter("doc_id = 4").first().item_share == 0.5


def test_recall_against_exhaustive_lcs_search(spark, space):
    rng = random.Random(8)
    patterns = [
        normalize_text(text).split()[:30]
        for (text,) in read_sample_rows("benchmark", "text")
    ]
    contexts = [
        normalize_text(text).split()[:20]
        for (text,) in read_sample_rows("conversations", "text")
        if len(text.split()) > 20
    ]
    # Synthetic paraphrases: replace each word with a probability of up to 40%.
    texts = [
        rng.choice(contexts)
        + [
            rng.choice(rng.choice(contexts)) if rng.random() < edit_rate else word
            for word in pattern
        ]
        for pattern in patterns
        for edit_rate in (0.1, 0.25, 0.4)
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(patterns)
        if lcs_length(pattern, text) >= 0.7 * len(pattern)
    }
    benchmark = make_df(
        spark,
        "item_id text answer",
        [
            (item_id, " ".join(pattern), "none")
            for item_id, pattern in enumerate(patterns)
        ],
    )
    matches = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark, space
    )
    pairs = set(to_multiset(matches.select("doc_id", "item_id")))
    assert pairs <= expected and len(pairs) >= 0.95 * len(expected) > 50


@pytest.mark.parametrize("count, copies", [(0, 1), (1, 1), (500, 1), (2, 1500)])
def test_cell_index_finds_all_close_pairs_for_few_or_duplicate_vectors(count, copies):
    unique_vectors = normalize_rows(
        np.random.default_rng(count).standard_normal((count + 20, 16), np.float32)
    )
    vectors = np.tile(unique_vectors[:count], (copies, 1))
    queries = unique_vectors[:20]
    batches = CellIndex(vectors, np.full(len(vectors), 0.6, np.float32), 3).close_pairs(
        queries
    )
    pairs = [
        pair
        for query_indices, vector_indices, _ in batches
        for pair in zip(query_indices, vector_indices)
    ]
    assert to_multiset(pairs) == to_multiset(np.argwhere(queries @ vectors.T >= 0.6))


def test_recall_of_default_probes_against_probing_all_cells(spark, space):
    rng = random.Random(9)
    words = " ".join(
        sorted(
            {
                text
                for (text,) in read_sample_rows("conversations", "text", scale="sf0.1")
            }
        )
    ).split()
    patterns = [words[30 * item_id : 30 * item_id + 30] for item_id in range(8000)]
    # Synthetic paraphrases: replace each word with a probability of up to 25%.
    texts = [
        rng.choices(words, k=item_id % 24)
        + [rng.choice(words) if rng.random() < edit_rate else word for word in pattern]
        for item_id, (pattern, edit_rate) in enumerate(
            zip(patterns, [0, 0.1, 0.25] * 200)
        )
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, "item_id text", enumerate(map(" ".join, patterns)))
    approximate, exhaustive = (
        set(
            to_multiset(
                find_contamination(docs, benchmark, space, thresholds).select(
                    "doc_id", "item_id"
                )
            )
        )
        for thresholds in (MatchThresholds(), MatchThresholds(probes=len(patterns)))
    )
    assert (
        len(patterns[-1]) == 30
        and approximate <= exhaustive
        and len(approximate) >= 0.95 * len(exhaustive) > 450
    )


def test_handles_edge_case_rows(spark, space):
    short_text = " ".join(random_words(2, 15))
    long_item_words = random_words(3, 500)
    benchmark_rows = [
        (1, short_text),
        (1, short_text),
        (None, " ".join(long_item_words)),
        (2, None),
        (3, ""),
        (4, "the of"),
    ]
    benchmark = make_df(spark, "item_id text", benchmark_rows)
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "the of"),
        (None, "harmless"),
        (5, "same id, clean text"),
    ]
    padding = " spam " * 30
    contaminated = [
        (5, short_text),
        (5, short_text),
        (None, padding + short_text + padding),
        (6, " ".join(random_words(4, 150_000) + long_item_words[200:290])),
    ]
    docs = make_documents_df(spark, clean + contaminated).selectExpr(
        "*", "'mine' AS text_hash"
    )
    matches = find_contamination(docs, benchmark, space)
    assert to_multiset(matches.select("doc_id", "item_id")) == to_multiset(
        [(5, 1), (5, 1), (None, 1), (6, None)]
    )
    assert to_multiset(drop_contaminated(docs, benchmark, space)) == to_multiset(
        (*row, "mine") for row in clean
    )
    assert find_contamination(
        make_documents_df(spark, contaminated[:1]), benchmark.limit(0), space
    ).isEmpty()


def test_empty_table(spark, items):
    docs = make_documents_df(spark, [])
    assert find_contamination(
        docs, items, fit_latent_space(docs, rank=8, features=64)
    ).isEmpty()
