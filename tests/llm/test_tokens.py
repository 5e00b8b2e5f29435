"""Test that cached encoding matches the tokenizer library and that token length statistics are exact."""

import math
import random
from dataclasses import replace
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from waveloom.llm import tokens
from waveloom.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from waveloom.llm.tokens import Vocabulary

FRAGMENTS = [
    *" " * 12,
    *"\n\t\r\x1c\x85    　.,;:!?'<=-_aZé1É̸́Σİ日\U0001f600\x00",
    *[
        "'s",
        "'ll",
        "the",
        "Word",
        "42",
        "...",
        "$#(",
        '"',
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = vocabulary.encode(pa.array(["before the slice", *texts])[1:])
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_encoding_matches_reference_when_cache_overflows(
    request, monkeypatch, name, special_as_text
):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 50_000)
    monkeypatch.setattr(tokens, "_encoder", cache(tokens._Encoder))
    vocabulary = replace(request.getfixturevalue(name), special_as_text=special_as_text)
    texts = generate_edge_case_texts(5_000)
    actual = [
        token_ids
        for start in range(0, len(texts), 250)
        for token_ids in encode_to_lists(vocabulary, texts[start : start + 250])
    ]
    assert actual == reference_token_ids(vocabulary, texts)
    assert encode_to_lists(vocabulary, ["", ""]) == [[], []]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_batched_words_and_pieces_too_long_to_cache_match_reference(request, name):
    vocabulary = request.getfixturevalue(name)
    rng = random.Random(3)
    texts = ["".join(rng.choices("  \nabestZéßΣ日", k=80)) for _ in range(300)]
    texts += ["from İzmir", *(char * n for char in "a7\x00日" for n in range(30))]
    for _ in range(2):
        assert encode_to_lists(vocabulary, texts) == reference_token_ids(
            vocabulary, texts
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_vocabulary, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_vocabulary.path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    prefixed_vocabulary = Vocabulary.named("prefixed.json", str(tmp_path))
    texts = generate_edge_case_texts(300)
    assert encode_to_lists(prefixed_vocabulary, texts) == reference_token_ids(
        prefixed_vocabulary, texts
    )


def test_histogram_statistics_match_reference_lengths(spark, byte_vocabulary):
    rng = random.Random(2)
    rows = (
        [(n, generate_text(rng, rng.randrange(30))) for n in range(187)]
        + build_edge_case_rows()
        + [(-1, "long text " * 200_000)]
    )
    lengths = sorted(
        map(len, reference_token_ids(byte_vocabulary, (text for _, text in rows)))
    )
    histogram_df = length_histogram(
        with_conflicting_columns(create_corpus_df(spark, rows)), byte_vocabulary
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_histogram_row(length):
        tail_lengths = [other for other in lengths if other >= length]
        quantile = sum(other <= length for other in lengths) / len(lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            count_retained_tokens(length),
            quantile,
            len(rows),
            sum(lengths),
        )

    assert_rows_equal(histogram_df, map(build_histogram_row, set(lengths)))
    probabilities = [percent / 100 for percent in range(101)]
    expected_quantiles = [
        (
            probability,
            lengths[max(math.ceil(Fraction(str(probability)) * len(lengths)), 1) - 1],
        )
        for probability in probabilities
    ]
    assert_rows_equal(length_quantiles(histogram_df, probabilities), expected_quantiles)
    limits = [*range(80), 2048, 10**9]
    expected_truncation = [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert_rows_equal(truncation_stats(histogram_df, limits), expected_truncation)


def test_empty_corpus_returns_empty_statistics(spark, byte_vocabulary):
    histogram_df = length_histogram(create_corpus_df(spark, []), byte_vocabulary)
    assert all(
        df.isEmpty()
        for df in (
            histogram_df,
            length_quantiles(histogram_df, [0.5]),
            truncation_stats(histogram_df, [8]),
        )
    )
