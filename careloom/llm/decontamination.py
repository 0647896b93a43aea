"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Each corpus passage is embedded in a latent semantic space (`careloom.llm.latent`) and compared by cosine
similarity with its nearest benchmark cells (`careloom.llm.cells`). The benchmark is sent to the tasks in blocks
of bounded size. Candidates are verified by word-level longest common subsequence (LCS), and weaker matches also
require the item's answer to appear nearby. The search does not shuffle documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row

from careloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_run_boundaries,
    ragged_indices,
)
from careloom.llm.batches import (
    TEXT_EXPR,
    add_computed_columns,
    map_batches,
    slice_batches,
)
from careloom.llm.cells import CellIndex
from careloom.llm.latent import (
    LatentSpace,
    Passages,
    tokenize_normalized,
    signed_terms,
    sum_rows,
    normalize_rows,
    deduplicate_terms,
)
from careloom.llm.sieve import split_by_bloom_filter
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import null_safe_join, lookup_join
from careloom.runtime import materialize

# Maximum size of an item chunk, in word blocks and in words. Each word needs one bit of a 64-bit mask.
_PIECE_BLOCKS, _PIECE_WORDS = 3, 64
_EMBED_BATCH_SIZE = 1 << 13
_VERIFY_BATCH_SIZE = 2048
_ENDING_WORDS = 6

_MATCHES_SCHEMA = """
    doc_id bigint, item_id bigint, cosine double, lcs_share double, answer_found boolean, item_share double,
    text_hash bigint"""


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for matching a passage to a benchmark item, or to one chunk of a long item.

    A passage is a candidate if its similarity is at least `cosine`. This threshold is lowered for chunks with too
    little weight to dominate a passage's embedding. A candidate matches if `lcs_share` of the chunk's words occur
    in order around it, or if `lcs_share_with_answer` of them do and the item's answer is also present. Both cases
    require at least `min_words` matching words.

    An item shorter than `min_words` must occur verbatim, as must its answer. If it has no answer, its surprisal
    under the corpus frequencies must be at least `surprise` nats, since a few common words can match by chance.

    An n-gram of `min_words` words shared by at least `sharing_items` items is treated as instruction boilerplate.
    The LCS thresholds must also hold for a chunk's non-boilerplate words. Chunks with too few such words are
    skipped, unless their item has no better chunk.

    With thousands of chunks, a passage is only compared with those in its `probes` nearest cells. More probes
    improve recall but take longer, and with enough probes the search is exhaustive.
    """

    cosine: float = 0.42
    lcs_share: float = 0.7
    lcs_share_with_answer: float = 0.5
    min_words: int = 8
    surprise: float = 20.0
    sharing_items: int = 4
    probes: int = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id` and the best match's metrics for each row of `docs` and each item it contains.

    `lcs_share` is the matched fraction of the best chunk, and `item_share` is that of the whole item. Ties on
    `lcs_share` prefer a match that includes the answer, then the higher cosine similarity.

    `benchmark` has `item_id`, `text` and optionally `answer`. An item without an answer is treated as a completion
    task whose answer is its last six words. The corpus is scanned once per `block_bytes` of items.

    Null and empty texts never match. Null ids are reported as null. Duplicate documents are reported once per
    occurrence, while items are deduplicated. Other columns are ignored.
    """
    return _find_matches(docs, benchmark, space, thresholds, block_bytes).drop(
        "text_hash"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    thresholds: MatchThresholds = MatchThresholds(),
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    matches = _find_matches(docs, benchmark, space, thresholds, block_bytes).select(
        *join_keys
    )
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS document"
    )
    candidates, clean = split_by_bloom_filter(keyed_docs, matches)
    return (
        null_safe_join(candidates, matches, join_keys, "left_anti")
        .union(clean)
        .select("document.*")
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    space: LatentSpace,
    thresholds: MatchThresholds,
    block_bytes: int,
) -> DataFrame:
    answer_expr = (
        "make_valid_utf8(coalesce(string(answer), ''))"
        if "answer" in benchmark.columns
        else "''"
    )
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT)", f"{TEXT_EXPR} AS text", f"{answer_expr} AS answer"
    ).distinct()
    items = materialize(_with_shared_runs(items, thresholds))
    total_bytes = aggregate(
        items, [], "coalesce(sum(8 + octet_length(text) + octet_length(answer)), 0)"
    ).first()[0]
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "xxhash64(text) AS text_hash", f"{TEXT_EXPR} AS text"
    )
    n_blocks = 1 + total_bytes // block_bytes
    block_matches = []
    for block in range(n_blocks):
        index = _ItemIndex(
            items.where(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
            ).collect(),
            space,
            thresholds,
        )
        block_matches.append(
            materialize(map_batches(texts, index.search, _MATCHES_SCHEMA))
        )
    return union_all(block_matches)


def _with_shared_runs(items: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Add a `shared` column with the start positions of the n-grams that an item shares with many others."""

    def hash_ngrams(texts: pa.Array) -> list[pa.Array]:
        words = tokenize_normalized(texts)
        text_indices, columns = words.shingles(words.hashes(), thresholds.min_words)
        hashes = sum(
            mix64(column + position) for position, column in enumerate(columns)
        ).view(np.int64)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                hashes,
            )
        ]

    keyed = items.selectExpr("*", "xxhash64(text) AS text_hash")
    hashed = add_computed_columns(
        keyed.dropDuplicates(["text"]),
        "text",
        hash_ngrams,
        {"runs": "array<bigint>"},
        ["text_hash"],
    )
    ngrams = materialize(
        hashed.selectExpr("text_hash", "posexplode(runs) AS (place, run)")
    )
    ngram_counts = aggregate(ngrams, ["run"], "count(DISTINCT text_hash) AS items")
    shared = lookup_join(
        ngrams,
        ngram_counts.where(f"items >= {thresholds.sharing_items}"),
        ["run"],
        "left_semi",
    )
    joined = keyed.join(
        aggregate(shared, ["text_hash"], "collect_list(place) AS shared"),
        "text_hash",
        "left",
    )
    return joined.selectExpr(*items.columns, "coalesce(shared, array()) AS shared")


def _contains_run(pattern: np.ndarray, words: np.ndarray) -> bool:
    return (
        len(words) >= len(pattern)
        and (sliding_window_view(words, len(pattern)) == pattern).all(axis=1).any()
    )


class _ItemIndex:
    """Search index over one benchmark block, with items split into roughly passage-sized chunks."""

    def __init__(
        self, items: list[Row], space: LatentSpace, thresholds: MatchThresholds
    ):
        self._space, self._evidence = space, thresholds
        self._item_ids = pa.array([item.item_id for item in items], pa.int64())
        words = tokenize_normalized(
            pa.array([item.text for item in items], pa.string())
        )
        answers = tokenize_normalized(
            pa.array([item.answer for item in items], pa.string())
        )
        hashes = words.hashes()
        self._item_words = words.counts
        self._texts = np.split(hashes, words.bounds[1:])
        answer_hashes = np.split(answers.hashes(), answers.bounds[1:])
        self._answers = [
            answer if len(answer) else text[-_ENDING_WORDS:]
            for text, answer in zip(self._texts, answer_hashes)
        ]
        max_chunk_words = min(_PIECE_BLOCKS * space.block_words, _PIECE_WORDS)
        n_chunks = -(-words.counts // max_chunk_words)
        self._items, chunk_positions = ragged_indices(n_chunks)
        counts = words.counts[self._items]
        n_chunks = n_chunks[self._items]
        starts = counts * chunk_positions // n_chunks
        self._lengths = counts * (chunk_positions + 1) // n_chunks - starts
        self._words_to_end = counts - starts

        chunks, columns = ragged_indices(self._lengths)
        is_content = np.ones(len(hashes), bool)
        for item, item_mask in zip(items, np.split(is_content, words.bounds[1:])):
            for position in item.shared:
                item_mask[position : position + thresholds.min_words] = False
        self._own_lengths = np.bincount(chunks[is_content], minlength=len(self._items))
        self._patterns = PatternIndex(hashes, self._lengths)
        self._own_patterns = PatternIndex(hashes[is_content], self._own_lengths)

        terms = np.full((len(self._items), max_chunk_words), 2 * len(space.vectors))
        terms[chunks, columns] = signed_terms(hashes, len(space.vectors))
        vectors = sum_rows(
            space.signed_vectors(), deduplicate_terms(terms, len(space.vectors))
        )
        weights = np.square(vectors).sum(axis=1)
        passage_weight = 2 * space.block_words * weights.sum() / max(len(hashes), 1)
        min_cosines = thresholds.cosine * np.sqrt(
            np.minimum(weights / passage_weight, 1)
        )
        surprisals = np.bincount(
            chunks, space.surprises()[terms[chunks, columns] >> 1], len(self._items)
        )
        is_distinctive = (self._lengths >= thresholds.min_words) | (
            answers.counts[self._items] > 0
        )
        is_searchable = (
            is_distinctive | (surprisals >= thresholds.surprise)
        ) & self._has_own_words()
        min_cosines = np.where(is_searchable, min_cosines, np.inf).astype(np.float32)
        self._cells = CellIndex(normalize_rows(vectors), min_cosines, thresholds.probes)

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches in the given document batches."""
        for batch in slice_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            passages = Passages.cut(
                hashes, words.counts, self._space.block_words, len(self._space.vectors)
            )
            matches = [
                self._confirm(hashes, words.bounds, passages, *candidates)
                for candidates in self._candidates(passages)
            ]
            if not matches:
                continue
            doc_indices, chunks, cosines, lcs_lengths, answer_found = map(
                np.concatenate, zip(*matches)
            )
            items = self._items[chunks]
            lcs_shares = lcs_lengths / self._lengths[chunks]
            order = np.lexsort(
                [-cosines, ~answer_found, -lcs_shares, items, doc_indices]
            )
            order = order[
                np.sort(
                    np.unique(
                        (doc_indices * len(self._items) + chunks)[order],
                        return_index=True,
                    )[1]
                )
            ]
            group_starts = find_run_boundaries(doc_indices[order], items[order])[:-1]
            best = order[group_starts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices[best]),
                    "item_id": self._item_ids.take(items[best]),
                    "cosine": cosines[best].astype(np.float64).round(3),
                    "lcs_share": lcs_shares[best],
                    "answer_found": answer_found[best],
                    "item_share": np.add.reduceat(lcs_lengths[order], group_starts)
                    / self._item_words[items[best]],
                    "text_hash": batch["text_hash"].take(doc_indices[best]),
                }
            )

    def _has_own_words(self) -> np.ndarray:
        """Return a mask of chunks with enough non-boilerplate words, or the most of any chunk in their item."""
        max_per_item = np.zeros(len(self._item_words), np.int64)
        np.maximum.at(max_per_item, self._items, self._own_lengths)
        return self._own_lengths >= np.minimum(
            max_per_item[self._items], self._evidence.min_words
        )

    @cached_property
    def _signed_vectors(self) -> np.ndarray:
        return self._space.signed_vectors()

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as passage indices, chunk indices and cosine similarities."""
        for batch_start in range(0, len(passages.firsts), _EMBED_BATCH_SIZE):
            first_blocks = passages.firsts[
                batch_start : batch_start + _EMBED_BATCH_SIZE
            ]
            block_vectors = sum_rows(
                self._signed_vectors,
                passages.blocks[first_blocks[0] : first_blocks[-1] + 2],
            )
            embeddings = normalize_rows(
                (block_vectors[:-1] + block_vectors[1:])[first_blocks - first_blocks[0]]
            )
            for passage_indices, chunks, cosines in self._cells.close_pairs(embeddings):
                for start in range(0, len(chunks), _VERIFY_BATCH_SIZE):
                    batch = slice(start, start + _VERIFY_BATCH_SIZE)
                    yield batch_start + passage_indices[batch], chunks[batch], cosines[
                        batch
                    ]

    def _confirm(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        passages: Passages,
        passage_indices: np.ndarray,
        chunks: np.ndarray,
        cosines: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Verify candidates and return each match's document index, chunk, cosine, LCS length and answer flag."""
        doc_indices = passages.owners[passage_indices]
        lengths = self._lengths[chunks]
        thresholds = self._evidence
        passage_words = 2 * self._space.block_words
        passage_starts = bounds[doc_indices] + passages.offsets[passage_indices]
        starts = np.maximum(passage_starts - lengths, bounds[doc_indices])
        ends = np.minimum(
            passage_starts + passage_words + lengths, bounds[doc_indices + 1]
        )
        lcs_lengths = self._patterns.common_subsequences(chunks, hashes, starts, ends)
        lcs_shares = np.where(
            lcs_lengths >= np.minimum(lengths, thresholds.min_words),
            lcs_lengths / lengths,
            0,
        )
        mixed = np.flatnonzero(
            (lcs_shares > 0) & (self._own_lengths[chunks] % lengths > 0)
        )
        content_lcs = self._own_patterns.common_subsequences(
            chunks[mixed], hashes, starts[mixed], ends[mixed]
        )
        lcs_shares[mixed] = np.minimum(
            lcs_shares[mixed], content_lcs / self._own_lengths[chunks[mixed]]
        )

        answer_found = np.zeros(len(chunks), bool)
        is_short = lengths < thresholds.min_words
        for i in np.flatnonzero(lcs_shares >= thresholds.lcs_share_with_answer):
            text, answer = (
                sequences[self._items[chunks[i]]]
                for sequences in (self._texts, self._answers)
            )
            end = min(
                ends[i] + self._words_to_end[chunks[i]] + len(answer),
                bounds[doc_indices[i] + 1],
            )
            window = hashes[starts[i] : end]
            answer_found[i] = _contains_run(answer, window) and (
                not is_short[i] or _contains_run(text, window)
            )
        is_match = answer_found | ((lcs_shares >= thresholds.lcs_share) & ~is_short)
        return (
            doc_indices[is_match],
            chunks[is_match],
            cosines[is_match],
            lcs_lengths[is_match],
            answer_found[is_match],
        )


class PatternIndex:
    """Index of patterns of up to 64 word hashes, storing a position bitmask for each word in each pattern."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        pattern_ids, positions = ragged_indices(lengths)
        codes, keys = pd.factorize(words + mix64(pattern_ids))
        self._keys = pd.Index(keys)
        self._places = np.zeros(len(keys) + 1, np.uint64)
        np.bitwise_or.at(
            self._places, codes, np.uint64(1) << positions.astype(np.uint64)
        )

    def common_subsequences(
        self,
        pattern_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the LCS length between each given pattern and its corresponding slice of `words`.

        Uses the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001): a column of the dynamic
        programming table fits in one integer, and one addition advances it by a word.
        """
        positions = starts + np.arange((ends - starts).max(initial=0))[:, None]
        keys = words.take(positions, mode="clip") + mix64(pattern_ids)
        unmatched = np.full(len(pattern_ids), np.iinfo(np.uint64).max, np.uint64)
        for matches in self._places[self._keys.get_indexer(keys.ravel())].reshape(
            keys.shape
        ) * (positions < ends):
            unmatched = (unmatched + (unmatched & matches)) | (unmatched & ~matches)
        return np.bitwise_count(~unmatched).astype(np.int64)
