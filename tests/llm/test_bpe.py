"""Test byte-pair encoding and decoding against the `tokenizers` library."""

import functools
import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careloom.llm import bpe, jobs
from tests.llm.texts import make_documents_df, random_words, read_sample_rows
from tests.support import to_multiset, make_df

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "It's THEY'RE 1234.50, isn't it?!",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ǅ ß é ́x 한국어 日本語 😀👍🏽",
    "no   break　 \x1c\x00\x85 end \n x",
    "a" * 64,
    "a" * 65,
    "!" * 3001,
    "".join(random_words(1, 3000)),
]
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", " ", "'s", "'", "é", "the", "Σ", "9", "<|endoftext|>"]
)


@functools.cache
def both(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.BytePairCodec(path), Tokenizer.from_file(path)


def assert_same_as_library(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    encoded = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_reference_on_edge_cases(name):
    assert_same_as_library(name, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        max_size=4,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_same_as_library(name, texts)


def test_job_digests_match_reference(spark, small):
    reference = both(TOKENIZER_FILES[0])[1]
    expected = []
    for doc_id, text in read_sample_rows(
        "documents", "doc_id", "text", scale="sf0.001"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert to_multiset(jobs.tokenize_documents(spark, small)) == to_multiset(expected)


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (2, EDGE_CASE_TEXTS[2]),
        (99, " ".join(random_words(2, 500) * 600)),
    ]
    codec = both(TOKENIZER_FILES[1])[0]
    docs = make_documents_df(spark, rows).selectExpr("*", "'mine' AS token_ids")
    decoded = bpe.decode(bpe.encode(docs, codec), codec, keep=["doc_id"])
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert bpe.encode_and_decode(docs.limit(0), codec).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark):
    encoded = make_df(
        spark, "token_ids:array<bigint>", [(None,), ([64, None, 999_999, -1, 65],)]
    )
    assert to_multiset(
        bpe.decode(encoded, both(TOKENIZER_FILES[1])[0], keep=[])
    ) == to_multiset([("",), ("ab",)])


@pytest.mark.parametrize(
    "part, change",
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"add_prefix_space": True})],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]).read_text(
            encoding="utf-8"
        )
    )
    config[part] |= change
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="tokenizer's"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))
