"""Test tokenization and batching against Python reference results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.arrays import binary_from_ranges, union_sets
from careloom.llm.batches import rebatch_by_group
from careloom.llm.words import (
    tokenize_alphanumeric,
    tokenize_on_whitespace,
    tokenize_with_punctuation,
)

TEXTS = st.lists(st.text("ab é– \t\n.😀", max_size=40), max_size=6)


def decode_words(words) -> list[str]:
    return [
        word.decode()
        for word in binary_from_ranges(words.data, words.starts, words.ends).to_pylist()
    ]


@settings(deadline=None)
@given(TEXTS)
def test_words_codes_and_hashes_match_regex_tokenization(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected_flat = sum(expected, [])
    assert (decode_words(words), words.counts.tolist()) == (
        expected_flat,
        list(map(len, expected)),
    )
    for word_ids in (words.codes(), words.hashes()):
        assert (
            len(set(zip(expected_flat, word_ids)))
            == len(set(expected_flat))
            == len(set(word_ids))
        )


def test_punctuation_is_dropped_or_tokenized_separately():
    texts = pa.array(["«Né» ici—oui!! 3x"])
    assert decode_words(tokenize_alphanumeric(texts)) == ["Né", "ici", "oui", "3x"]
    assert decode_words(tokenize_with_punctuation(texts)) == [
        "«",
        "Né",
        "»",
        "ici",
        "—",
        "oui",
        "!!",
        "3x",
    ]


def test_rebatching_never_splits_groups():
    keys = np.repeat(np.arange(30), np.arange(30) % 7 * 5 + 1)
    batches = pa.table({"key": keys, "text": ["x" * 20] * len(keys)}).to_batches(17)
    groups = [
        group.tolist()
        for table, bounds in rebatch_by_group(batches, ["key"], 300)
        for group in np.split(table["key"].to_numpy(), bounds[1:-1])
    ]
    assert groups == [keys[keys == key].tolist() for key in range(30)]


def test_union_sets_uses_smallest_member_as_representative():
    assert union_sets(
        np.arange(7), np.array([5, 4, 3, 6]), np.array([4, 3, 1, 2])
    ).tolist() == [0, 1, 2, 1, 1, 1, 2]
