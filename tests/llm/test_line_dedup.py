"""Tests that the distributed suffix array and line deduplication match brute-force reference implementations."""

import random
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal
from waveloom.llm import suffix_array
from waveloom.llm.line_dedup import drop_repeated_runs, remove_repeated_runs
from waveloom.sources.folders import materialise


def reference_line_dedup(texts: list[str], min_lines: int, min_chars: int) -> list[str]:
    seen_suffixes, cleaned_texts = [], []
    for text in texts:
        lines = text.split("\n")
        non_blank_line_nos, removed_line_nos = [
            line_no for line_no, line in enumerate(lines) if split_words(line)
        ], set()
        for index, line_no in enumerate(non_blank_line_nos):
            suffix = [lines[i] for i in non_blank_line_nos[index:]]
            longest_match = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if (
                len(longest_match) >= min_lines
                or sum(map(len, longest_match)) >= min_chars
            ):
                removed_line_nos.update(
                    range(
                        line_no, non_blank_line_nos[index + len(longest_match) - 1] + 1
                    )
                )
            seen_suffixes.append(suffix)
        cleaned_texts.append(
            "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_line_nos
            )
        )
    return cleaned_texts


def test_suffix_array_lcps_and_earlier_matches_are_correct_across_blocks(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(suffix_array, "BLOCK_SLOTS", 8)
    rng, rows, suffixes = random.Random(7), [], []
    for sequence in [
        [1] * 13,
        *(rng.choices([1, 2], k=rng.randint(1, 16)) for _ in range(40)),
    ]:
        start = len(rows)
        rows += [
            (start + index, start, start + len(sequence), symbol)
            for index, symbol in enumerate(sequence)
        ]
        suffixes += [sequence[index:] for index in range(len(sequence))]
    symbols_df = create_corpus_df(
        spark, rows, "position long, start long, end long, rank long"
    )
    suffix_array_df = materialise(suffix_array.suffix_array(symbols_df), "test")

    slots, positions, lcps = zip(*sorted(suffix_array_df.collect()))
    ordered_suffixes = [suffixes[position] for position in positions]
    assert list(slots) == sorted(positions) == list(range(len(rows)))
    assert ordered_suffixes == sorted(suffixes)
    assert list(lcps) == [
        len(commonprefix(pair))
        for pair in zip(ordered_suffixes, [[], *ordered_suffixes])
    ]
    match_lengths = [
        max(len(commonprefix([suffix, earlier])) for earlier in [[], *suffixes[:i]])
        for i, suffix in enumerate(suffixes)
    ]
    assert_rows_equal(
        suffix_array.longest_earlier_matches(suffix_array_df, len(rows)),
        enumerate(match_lengths),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_line_dedup_matches_reference_without_broadcast_joins(spark):
    rng = random.Random(8)
    lines = ["a", "b", "a ", "", " \r", "a longer line"]
    texts = [
        "\n".join(
            rng.choice([*lines, *lines, f"only {n}.{k}"])
            for k in range(rng.randrange(9))
        )
        for n in range(90)
    ]
    texts += [texts[5]] * 45
    result_df = remove_repeated_runs(
        create_corpus_df(spark, rng.sample(list(enumerate(texts)), len(texts))), 4, 15
    )
    expected = reference_line_dedup(texts, 4, 15)
    assert 20 < sum(before != after for before, after in zip(texts[:90], expected)) < 70
    assert_rows_equal(result_df.drop("removed_runs"), enumerate(expected))


def test_keeps_only_first_occurrence_of_short_header_and_footer(spark):
    docs_df = create_corpus_df(
        spark, ((n, f"Home\nbody {n}\nThanks for reading.") for n in range(50))
    )
    expected = [
        (0, "Home\nbody 0\nThanks for reading."),
        *((n, f"body {n}") for n in range(1, 50)),
    ]
    assert_rows_equal(remove_repeated_runs(docs_df).drop("removed_runs"), expected)
    assert_rows_equal(drop_repeated_runs(docs_df), expected)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    passage = generate_text(random.Random(9), 60)
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    cases = [
        ((1, f"Hello.\n{passage}"), f"Hello.\n{passage}", []),
        ((2, "Hello.\nA short line may repeat."), "A short line may repeat.", [(0, 0)]),
        (
            (3, f"{long_text}\n{passage}\nend"),
            f"{long_text}\nend",
            [(100_000, 100_000)],
        ),
        ((4, "x\nx\n\nx\nx"), "x", [(1, 4)]),
        *[((5, f"Hello.\n{passage}"), "", [(0, 1)])] * 2,
        ((None, f"{passage}\nlast"), "last", [(0, 0)]),
        *(
            (row, "\n\n\n", [(2, 2)]) if row[1] == "\n\nx\n\n" else (row, row[1], [])
            for row in build_edge_case_rows()
        ),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [row for row, *_ in cases])
    )
    expected = [
        (
            doc_id,
            text,
            [{"first_line": first, "last_line": last} for first, last in runs],
            "mine",
        )
        for (doc_id, _), text, runs in cases
    ]
    assert_rows_equal(
        remove_repeated_runs(docs_df).select(
            "doc_id", "text", "removed_runs", "document"
        ),
        expected,
    )
    retained_df = create_corpus_df(
        spark,
        [
            (doc_id, text)
            for (doc_id, _), text, runs in cases
            if split_words(text) or not runs
        ],
    )
    assert_rows_equal(
        drop_repeated_runs(docs_df), with_conflicting_columns(retained_df)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_runs(create_corpus_df(spark, [])).isEmpty()
