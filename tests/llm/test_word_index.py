"""Test that WordIndex lookups are exact, even with hash collisions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from waveloom.llm import word_index
from waveloom.llm.word_index import WordIndex


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_lookup_matches_linear_search_despite_hash_collisions(monkeypatch, hash_bits):
    original_hash_fn = word_index._hashes
    monkeypatch.setattr(
        word_index, "_hashes", lambda words: original_hash_fn(words) >> 64 - hash_bits
    )
    edge_cases = [
        "",
        "\x00",
        "a\x00",
        "é",
        "\U0001f600",
        *("w" * size for size in range(1, 70)),
    ]
    words = [*edge_cases, *dict.fromkeys(generate_text(random.Random(36), 500).split())]
    for indexed_words in (words[::2], words[1::2], []):
        index = WordIndex(pa.array(["sliced off", *indexed_words])[1:])
        expected = [
            indexed_words.index(word) if word in indexed_words else len(indexed_words)
            for word in words
        ]
        assert (
            index.rows_of(pa.array(words * 2, pa.large_string())).tolist()
            == expected * 2
        )
        assert index.rows_of(pa.array([], pa.string())).tolist() == []


def test_long_words_with_same_prefix_and_suffix_have_distinct_hashes():
    words = pa.array([f"{'a' * 20}{n:05}{'z' * 20}" for n in range(20_000)])
    assert len(np.unique(word_index._hashes(words))) == len(words)
