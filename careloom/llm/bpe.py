"""Byte-pair encoding (BPE) and decoding that match the `tokenizers` library for the same tokenizer file.

Each task splits its texts at whitespace and encodes each distinct chunk once. The library is used only to
normalize and pre-tokenize uncached chunks, since its Unicode tables define the result; merges are applied by
`careloom.llm.merges`. No shuffle is needed.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from careloom.llm.arrays import byte_view, binary_from_offsets, lengths_to_offsets
from careloom.llm.batches import TEXT_EXPR, add_computed_columns
from careloom.llm.merges import MergeTable
from careloom.llm.words import WHITESPACE

_SLICE_BYTES = 1 << 20
# Per-task memory budget for the chunk cache, and the overhead of each entry beyond its text and ids.
_REMEMBERED_BYTES, _ENTRY_BYTES = 48 << 20, 130

# Byte-level vocabularies map these bytes to the same code point and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)))
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_CHUNKING_PROBE = "It's 12 o'clock.\n\n  Né ici,\r\n\tthen  a\nb !\n"


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. Other tokenizer types are rejected."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._known_bytes = 0
        self._merges = MergeTable(
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in pairs}
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(map(ord, _UNICODE_TO_BYTE)) + 1), np.int32
        )
        for char in _UNICODE_TO_BYTE:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + word_suffix],
            )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = Tokenizer.from_str(
            json.dumps(
                config
                | {
                    "added_tokens": [],
                    "model": {"type": "BPE", "vocab": {}, "merges": []},
                }
            )
        )
        chunks = [
            chunk.decode()
            for chunk in _split_at_whitespace(pa.array([_CHUNKING_PROBE]))[
                0
            ].to_pylist()
        ]
        if self._split(chunks)[0] != self._split([_CHUNKING_PROBE])[0]:
            raise ValueError("The tokenizer's words must end where white space begins.")

        # Without a decoder, the library joins the raw token strings with spaces.
        self._joint = b"" if config["decoder"] else b" "
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks, text_offsets = _split_at_whitespace(texts)
        dict_array = chunks.dictionary_encode()
        distinct_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = self._known_chunks
        if self._known_bytes > _REMEMBERED_BYTES:
            cache.clear()
            self._known_bytes = 0
        uncached = [chunk for chunk in distinct_chunks if chunk not in cache]
        encoded = self._encode_chunks([chunk.decode() for chunk in uncached])
        cache.update(zip(uncached, encoded))
        self._known_bytes += _ENTRY_BYTES * len(uncached) + sum(
            map(len, uncached + encoded)
        )
        encodings = pa.array(
            [cache[chunk] for chunk in distinct_chunks], pa.large_binary()
        )
        packed, byte_offsets = byte_view(encodings.take(dict_array.indices))
        return pa.ListArray.from_arrays(
            pa.array(byte_offsets[text_offsets] // 4, pa.int32()), packed.view(np.int32)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(token_lists, pa.scalar(self._joint, tokens.type))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _known_chunks(self) -> dict[bytes, bytes]:
        """Per-task cache mapping each chunk to its packed token ids."""
        return {}

    def _split(
        self, chunks: Sequence[str]
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize chunks and return the words, each chunk's end offset, and added-token ids by word index."""
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        words, chunk_ends, added_ids = [], [], {}
        for chunk in chunks:
            for i, segment in enumerate(self._added_pattern.split(chunk)):
                if i % 2:
                    added_ids[len(words)] = self._added[segment]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(segment))]
            chunk_ends.append(len(words))
        return words, chunk_ends, added_ids

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        words, chunk_ends, added_ids = self._split(chunks)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        ids = self._merges.apply(symbols, lengths)
        valid = ids >= 0
        packed = binary_from_offsets(
            ids[valid].view(np.uint8),
            4 * lengths_to_offsets(valid)[offsets[[0, *chunk_ends]]],
        )
        return packed.to_numpy(zero_copy_only=False).tolist()


def encode(
    docs: DataFrame, codec: BytePairCodec, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode `text` and append the result as `token_ids` to the `keep` columns (all by default).

    No special tokens, truncation or padding are applied, but a special token that appears literally in the text
    gets its id. Null text is treated as empty and has no tokens. Rows are encoded independently, so duplicate rows
    and null ids are preserved. Throughout this module, new columns replace input columns of the same name.
    """
    return add_computed_columns(
        docs,
        TEXT_EXPR,
        lambda texts: [codec.encode(texts)],
        {"token_ids": "array<int>"},
        keep,
        _SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame, codec: BytePairCodec, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `decoded`, the text of `token_ids` including special tokens. Null decodes to an empty string."""
    token_ids_expr = "coalesce(CAST(token_ids AS ARRAY<INT>), array())"
    return add_computed_columns(
        encoded_df,
        token_ids_expr,
        lambda ids: [codec.decode(ids)],
        {"decoded": "string"},
        keep,
    )


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return add_computed_columns(
        docs,
        TEXT_EXPR,
        round_trip,
        {"token_ids": "array<int>", "decoded": "string"},
        keep,
        _SLICE_BYTES,
    )


def count_tokens(
    docs: DataFrame, codec: BytePairCodec, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `n_tokens`, the number of tokens `encode` produces, without sending the ids back to Spark."""

    def compute_counts(texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts).value_lengths().cast(pa.int64())]

    return add_computed_columns(
        docs, TEXT_EXPR, compute_counts, {"n_tokens": "bigint"}, keep, _SLICE_BYTES
    )


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a whitespace run unambiguously starts. Return the chunks and each text's chunk offsets."""
    data, offsets = byte_view(texts)
    candidates = np.flatnonzero((data[2:] <= 0x20) & (data[1:-1] > 0x20)) + 2
    after_word = (data[candidates - 1] < 0x80) | ~np.isin(
        data[candidates - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[after_word & np.isin(data[candidates], list(WHITESPACE))]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_from_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def _token_to_bytes(token: str) -> bytes:
    if all(char in _UNICODE_TO_BYTE for char in token):
        return bytes(_UNICODE_TO_BYTE[char] for char in token)
    return token.encode()


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("The tokenizer must be a byte-level BPE model.")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("The tokenizer must have a byte-level decoder or none.")
    if unsupported := [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]:
        raise ValueError(f"The tokenizer's options {unsupported} aren't supported.")
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config["normalizer"]
        has_space = token["content"].split() != [token["content"]]
        if (
            is_normalized
            or has_space
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        ):
            raise ValueError(
                f"The added token {token['content']!r} must match literally and hold no white space."
            )
