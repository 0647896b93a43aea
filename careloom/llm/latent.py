"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

Texts are split into blocks of a few words, and a passage is two consecutive blocks, so passages overlap by
half. The SVD follows Halko, Martinsson and Tropp (2011): each task multiplies its passages by a thin matrix,
Spark sums the partial products, and only that thin matrix is factorised on the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from careloom.llm.arrays import lengths_to_offsets, ragged_indices
from careloom.llm.batches import TEXT_EXPR, map_batches, slice_batches
from careloom.llm.words import TokenSpans, tokenize_alphanumeric
from careloom.operators.frames import aggregate
from careloom.runtime import materialize, scratch_space

_OVERSAMPLING = 8
_EPSILON = 1e-6
_BLOCKS_PER_ROW = 256
_TERMS_PER_SUM = 3072


def tokenize_normalized(texts: pa.Array) -> TokenSpans:
    """Tokenize texts into lowercase words without punctuation, for comparing passages."""
    return tokenize_alphanumeric(pc.utf8_lower(texts))


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. Passage i consists of rows `firsts[i]` and `firsts[i] + 1` of `blocks`.

    It belongs to text `owners[i]` and starts at word offset `offsets[i]`. A block holds signed terms, encoded as
    twice the word's hash bucket, plus one if its sign is negative. The value `2 * features` marks padding.
    """

    blocks: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        hashes: np.ndarray,
        word_counts: np.ndarray,
        block_words: int,
        features: int,
    ) -> "Passages":
        """Build passages from word hashes and per-text word counts. Any text with words yields at least one."""
        n_blocks = np.maximum(-(-word_counts // block_words), 2 * (word_counts > 0))
        block_bounds = lengths_to_offsets(n_blocks)
        blocks = np.full(block_bounds[-1] * block_words, 2 * features, np.int32)
        padding_offsets = (
            block_bounds[:-1] * block_words - lengths_to_offsets(word_counts)[:-1]
        )
        blocks[np.arange(len(hashes)) + np.repeat(padding_offsets, word_counts)] = (
            signed_terms(hashes, features)
        )
        text_indices, positions = ragged_indices(np.maximum(n_blocks - 1, 0))
        blocks = deduplicate_terms(blocks.reshape(-1, block_words), features)
        return cls(
            blocks,
            block_bounds[text_indices] + positions,
            text_indices,
            positions * block_words,
        )

    def terms(self) -> np.ndarray:
        """Return one row of signed terms per passage."""
        return np.hstack([self.blocks[self.firsts], self.blocks[self.firsts + 1]])


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space. `vectors` holds one embedding per hash bucket, whose norm is the bucket's IDF weight."""

    vectors: np.ndarray
    singular_values: np.ndarray
    block_words: int

    def signed_vectors(self) -> np.ndarray:
        """Return the vector of every signed term, plus a zero vector for padding."""
        return _to_signed_matrix(self.vectors)

    def surprises(self) -> np.ndarray:
        """Return the approximate surprisal, in nats, of a corpus word falling into each hash bucket."""
        return np.linalg.norm(self.vectors, axis=1) + np.log(2 * self.block_words)


@dataclass(frozen=True)
class _PassageLayout:
    """Storage format for passages between fitting passes: chunks of blocks, with passage starts flagged."""

    block_words: int
    features: int

    @property
    def term_type(self) -> np.dtype:
        """The smallest integer dtype that holds every signed term."""
        return np.min_scalar_type(2 * self.features)

    def packed(self, passages: Passages) -> Iterator[bytes]:
        """Yield bounded chunks. Each ends with the next chunk's first block, unflagged, so no passage is split."""
        flagged_blocks = np.zeros(
            (len(passages.blocks), 1 + self.block_words), self.term_type
        )
        flagged_blocks[passages.firsts, 0], flagged_blocks[:, 1:] = 1, passages.blocks
        for start in range(0, len(flagged_blocks) - 1, _BLOCKS_PER_ROW):
            chunk = flagged_blocks[start : start + _BLOCKS_PER_ROW + 1].copy()
            chunk[-1, 0] = 0
            yield chunk.tobytes()

    def unpacked(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of blocks, each with a mask of passage starts that covers all but its last block."""
        for batch in slice_batches(batches):
            flagged_blocks = np.frombuffer(
                b"".join(batch["blocks"].to_pylist()), self.term_type
            )
            flagged_blocks = flagged_blocks.reshape(-1, 1 + self.block_words)
            yield flagged_blocks[:, 1:], flagged_blocks[:-1, 0] > 0


def signed_terms(hashes: np.ndarray, features: int) -> np.ndarray:
    """Map each word hash to its signed term."""
    return ((hashes >> 32) * (2 * features) >> 32).astype(np.int32)


def deduplicate_terms(terms: np.ndarray, features: int) -> np.ndarray:
    """Sort each row and replace duplicate terms with padding, so that a repeated word can't dominate."""
    terms = np.sort(terms, axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 2 * features
    return terms


def sum_rows(matrix: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` indexed by each row of `terms`."""
    sums = np.empty((len(terms), matrix.shape[1]), matrix.dtype)
    chunk_size = max(_TERMS_PER_SUM // max(terms.shape[1], 1), 1)
    for start in range(0, len(terms), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.add.reduce(matrix.take(terms[chunk].T, axis=0), axis=0, out=sums[chunk])
    return sums


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix)).clip(1e-12)[:, None]


def fit_latent_space(
    docs: DataFrame,
    *,
    rank: int = 128,
    features: int = 1 << 14,
    block_words: int = 12,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit a latent space of `rank` dimensions to the `text` column.

    Both the passage frequencies and the SVD cover every passage of every row. Term vectors are then scaled to
    their IDF weight (Husbands, Simon and Ding, 2005), since the truncation would otherwise erase the rare words
    that identify a passage. Null and empty texts have no passages, and unseen words get random directions.
    """
    spark = docs.sparkSession
    layout = _PassageLayout(block_words, features)

    def pack_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_normalized(batch["text"])
            passages = Passages.cut(words.hashes(), words.counts, block_words, features)
            yield pa.record_batch(
                {"blocks": pa.array(layout.packed(passages), pa.binary())}
            )

    def count_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The padding bucket holds the total passage count.
        bucket_counts = np.zeros(features + 1, np.int64)
        for blocks, is_passage_start in layout.unpacked(batches):
            terms = np.hstack([blocks[:-1], blocks[1:]])[is_passage_start].astype(
                np.int32
            )
            buckets = deduplicate_terms(terms & ~1, features) >> 1
            bucket_counts[:-1] += np.bincount(buckets.ravel(), minlength=features + 1)[
                :-1
            ]
            bucket_counts[-1] += len(terms)
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(bucket_counts),
                "passages": bucket_counts[bucket_counts > 0],
            }
        )

    random_matrix = np.random.default_rng(0).standard_normal(
        (features, rank + _OVERSAMPLING), np.float32
    )
    frequencies = np.zeros(features + 1)
    with scratch_space(spark):
        packed_passages = materialize(
            map_batches(
                docs.selectExpr(f"{TEXT_EXPR} AS text"), pack_passages, "blocks binary"
            )
        )
        # Each task's partial sums have a fixed size regardless of its input, so one task per core minimises the shuffle.
        packed_passages = packed_passages.coalesce(
            spark.sparkContext.defaultParallelism
        )
        counts = aggregate(
            map_batches(
                packed_passages, count_passages, "bucket bigint, passages bigint"
            ),
            ["bucket"],
            "sum(passages)",
        )
        for bucket, frequency in counts.collect():
            frequencies[bucket] = frequency
        idf = np.log((frequencies[-1] + 2) / (frequencies[:-1, None] + 1)).astype(
            np.float32
        )
        product = idf * _gram_product(packed_passages, idf * random_matrix, layout)
        for _ in range(power_iterations + 1):
            basis = _orthonormalize(product)
            product = idf * _gram_product(packed_passages, idf * basis, layout)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    singular_values = np.sqrt(eigenvalues[: -rank - 1 : -1].clip(0))
    # Project passages as rows of U (LSA fold-in). With A @ V, all passages in one language would look alike.
    projection = basis @ eigenvectors[:, : -rank - 1 : -1] / singular_values.clip(1)
    directions = np.where(
        product.any(axis=1)[:, None], projection, random_matrix[:, :rank]
    )
    return LatentSpace(idf * normalize_rows(directions), singular_values, block_words)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for a tall matrix's columns, padded with zero columns if it is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    norms = np.sqrt(
        np.where(eigenvalues > _EPSILON * eigenvalues[-1], eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / norms)


def _to_signed_matrix(matrix: np.ndarray) -> np.ndarray:
    signed = np.zeros((2 * len(matrix) + 1, matrix.shape[1]), matrix.dtype)
    signed[:-1:2], signed[1::2] = matrix, -matrix
    return signed


def _add_to_terms(sums: np.ndarray, blocks: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add each block's row of `values` into `sums` at the block's terms. `values` must end with a zero row.

    Each term's posting list of blocks is padded to a power of two, so terms of similar frequency are summed together.
    """
    flat_terms = blocks.ravel()
    block_indices = np.append(
        np.argsort(flat_terms, kind="stable") // blocks.shape[1], len(blocks)
    )
    counts = np.bincount(flat_terms, minlength=len(sums))[: len(sums)]
    starts = lengths_to_offsets(counts)
    present_terms = np.flatnonzero(counts)
    exponents = np.frexp(counts[present_terms] - 1)[1]
    for exponent in np.unique(exponents):
        terms = present_terms[exponents == exponent]
        positions = np.arange(1 << exponent)
        postings = block_indices[
            np.where(
                positions < counts[terms, None], starts[terms, None] + positions, -1
            )
        ]
        sums[terms] += sum_rows(values, postings)


def _gram_product(
    packed_passages: DataFrame, matrix: np.ndarray, layout: _PassageLayout
) -> np.ndarray:
    """Compute `A.T @ A @ matrix`, where A holds the signed term counts of the passages."""
    features, width = matrix.shape

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        signed = _to_signed_matrix(matrix)
        term_sums = np.zeros((2 * features, width), np.float32)
        for blocks, is_passage_start in layout.unpacked(batches):
            # Sum each passage's two blocks, then sum the two passages that contain each block.
            sums = np.zeros((len(blocks) + 2, width), np.float32)
            sums[1:-1] = sum_rows(signed, blocks)
            sums[:-1] += sums[1:]
            sums[~np.pad(is_passage_start, (1, 2))] = 0
            sums[:-1] += sums[1:]
            _add_to_terms(term_sums, blocks, sums[:-1])
        for column_index, sums in enumerate((term_sums[::2] - term_sums[1::2]).T):
            yield pa.record_batch({"number": [column_index], "sums": [sums.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(features)
        for batch in batches:
            sums = sum(
                (
                    np.frombuffer(partial_sum, np.float32)
                    for partial_sum in batch["sums"].to_pylist()
                ),
                sums,
            )
        yield pa.record_batch(
            {"number": batch["number"][:1], "sums": [sums.astype(np.float32).tobytes()]}
        )

    schema = "number bigint, sums binary"
    product = np.zeros((features, width), np.float32)
    for column_index, sums in (
        map_batches(packed_passages, multiply_partition, schema)
        .groupBy("number")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        product[:, column_index] = np.frombuffer(sums, np.float32)
    return product
