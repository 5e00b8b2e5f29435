"""Test repetition metrics against a brute-force n-gram count."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan
from waveloom.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
    build_suffix_array,
)


def reference_repetition_metrics(text: str | None, rules: RepetitionRules) -> tuple:
    words = split_words(text)
    covered = set()
    longest_repeat = 0
    for size in range(rules.min_repeat_words, len(words)):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts = Counter(ngrams)
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            covered.update(range(start, start + size))
            longest_repeat = size
    covered_runs = (
        list(indices)
        for is_covered, indices in groupby(range(len(words)), covered.__contains__)
        if is_covered
    )
    spans = [{"start": indices[0], "end": indices[-1] + 1} for indices in covered_runs]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_chars, num_symbols = sum(map(len, words)), sum(
        character in "#*$%&|<>" for character in text or ""
    )
    covered_fraction = sum(len(words[index]) for index in covered) / max(num_chars, 1)
    base_failed = len(words) < rules.min_words or 100 * len(
        covered
    ) > rules.max_repeat_percent * len(words)
    is_kept = (
        not base_failed
        and covered_fraction <= rules.max_covered_fraction
        and longest_repeat <= rules.max_repeat_words
    )
    counts = (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )
    return *counts, base_failed, is_kept, covered_fraction, longest_repeat, spans


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(0)
    for size in range(80):
        symbols = np.append(rng.integers(1, 2 + size % 3, size), 0)
        assert build_suffix_array(symbols)[0].tolist() == sorted(
            range(size + 1), key=lambda start: symbols[start:].tolist()
        )


@pytest.mark.parametrize(
    "rules", [RepetitionRules(), RepetitionRules(2, 3, 90, 0.6, 3)]
)
def test_metrics_match_brute_force_reference(spark, rules):
    rng = random.Random(4)
    fragments = ["a ", "b\n", "A ", "é#|\t", "longer\r\n", " \n", "<i>* "]
    rows = [
        (n, "".join(rng.choices(fragments[: 1 + n % 7], k=rng.randrange(70))))
        for n in range(400)
    ] + build_edge_case_rows()
    metrics_df = measure_repetition(create_corpus_df(spark, rows), rules)
    assert_rows_equal(
        metrics_df,
        [(*row, *reference_repetition_metrics(row[1], rules)) for row in rows],
    )
    assert get_physical_plan(metrics_df).count("measure_texts(") == 1


def test_thresholds_are_independent_and_inclusive(spark):
    def build_text(repeated_words: list[str], num_filler_words: int) -> str:
        return " ".join(
            [
                *repeated_words,
                *(f"x{n:03}" for n in range(num_filler_words)),
                *repeated_words,
            ]
        )

    short_words = [f"r{n:03}" for n in range(51)]
    long_words = [f"r{n:030}" for n in range(5)]
    texts = [
        build_text(short_words[:5], 40),
        build_text(short_words[:5], 39),
        build_text(long_words, 90),
        build_text(short_words[:50], 900),
        build_text(short_words, 900),
    ]
    metrics_df = measure_repetition(create_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        metrics_df,
        [
            (0, False, True),
            (1, True, False),
            (2, False, False),
            (3, False, True),
            (4, False, False),
        ],
    )


def test_long_texts_are_not_truncated(spark):
    passage = generate_text(random.Random(5), 60)
    filler = generate_text(random.Random(6), 700_000)
    docs_df = create_corpus_df(
        spark,
        [(1, "again " * 300_000), (2, f"{passage} {filler} {passage}"), (3, filler)],
    )
    metrics_df = measure_repetition(docs_df.coalesce(1)).select(
        "doc_id", "n_repeat_words", "longest_repeat", "kept"
    )
    assert_rows_equal(
        metrics_df, [(1, 300_000, 299_999, False), (2, 120, 60, False), (3, 0, 0, True)]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, build_edge_case_rows()))
    assert_rows_equal(drop_repetitive(docs_df), docs_df.where("doc_id = 1100"))
    assert_rows_equal(
        measure_repetition(docs_df).where("kept").select("n_words", "rank"),
        [(30, "mine")] * 3,
    )
    assert measure_repetition(create_corpus_df(spark, [])).isEmpty()
