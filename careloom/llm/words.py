"""Tokenize a text column into spans of byte offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from careloom.llm.arrays import (
    byte_view,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    binary_from_ranges,
    ragged_indices,
)

WHITESPACE = b" \t\n\v\f\r"

_GAP, _LETTER, _MARK = range(3)
# UTF-8 lead bytes and sequence lengths for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_MULTIBYTE_PUNCTUATION_LENGTHS = {0xC2: 2, 0xE2: 3}
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenSpans:
    """Byte spans of the tokens in a text column.

    Token i is `data[starts[i]:ends[i]]`. Text t contains tokens `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the tokens as positive integers, comparable only within this column."""
        return (
            binary_from_ranges(self.data, self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        long_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_indices] - 1) // 8
        token_indices, chunk_indices = ragged_indices(tail_chunk_counts)
        token_indices = long_indices[token_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        tails = (
            windows[self.starts[token_indices] + byte_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[token_indices] - byte_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tails + mix64(byte_offsets)),
            lengths_to_offsets(tail_chunk_counts)[:-1],
        )
        return mix64(hashes)

    def shingles(
        self, values: np.ndarray, size: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the text index of each `size`-token shingle, and one array of token `values` per shingle position.

        A text with at least one but fewer than `size` tokens produces a single zero-padded shingle.
        """
        padding, counts = size - 1, self.counts
        padded = np.zeros(len(values) + padding * len(counts), values.dtype)
        padded[np.arange(len(values)) + padding * self.owners] = values
        text_indices, positions = ragged_indices(
            np.maximum(counts - padding, counts > 0)
        )
        shingle_starts = self.bounds[text_indices] + padding * text_indices + positions
        return text_indices, [padded[offset:][shingle_starts] for offset in range(size)]


def tokenize_on_whitespace(texts: pa.Array) -> TokenSpans:
    """Split texts on ASCII whitespace."""
    return _tokenize_by_char_class(texts, marks=_LETTER)


def tokenize_alphanumeric(texts: pa.Array) -> TokenSpans:
    """Split texts into alphanumeric tokens, dropping punctuation."""
    return _tokenize_by_char_class(texts, marks=_GAP)


def tokenize_with_punctuation(texts: pa.Array) -> TokenSpans:
    """Split texts into alphanumeric tokens, keeping runs of punctuation as separate tokens."""
    return _tokenize_by_char_class(texts, marks=_MARK)


def _tokenize_by_char_class(texts: pa.Array, marks: int) -> TokenSpans:
    data, offsets = byte_view(texts)
    class_table = bytes(
        (
            _GAP
            if byte in WHITESPACE
            else _LETTER if byte > 127 or chr(byte).isalnum() else marks
        )
        for byte in range(256)
    )
    char_classes = np.frombuffer(bytearray(data).translate(class_table), np.uint8)
    for lead_byte, length in _MULTIBYTE_PUNCTUATION_LENGTHS.items():
        char_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            marks
        )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    in_token = char_classes != _GAP
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
    return TokenSpans(data, starts, ends, np.searchsorted(starts, offsets))
