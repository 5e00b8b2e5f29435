"""Tests for language identification: n-gram profiles, rank distances and predictions on held-out text."""

import random
from collections import Counter

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from waveloom.llm.language_id import identify_language, build_language_profiles

SCHEMA = "doc_id long, text string, lang string"
# Syllables for each synthetic language. The first two share the same alphabet.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru"],
    "ak": ["akt", "orm", "iu", "kr"],
    "zh": ["жи", "да", "ö", "日本", "\U00010428"],
}


def generate_language_text(rng: random.Random, lang: str, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" ", ", ", "-", "7", "\n"]) for word in words
    ).capitalize()


def reference_profile(texts: list[str | None], profile_size: int) -> list[str]:
    normalised_text = "".join(
        char.lower()[0] if char.isalpha() else " "
        for char in " ".join(filter(None, texts))
    )
    padded_words = [f" {word} " for word in normalised_text.split()]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        ngram_counts.keys() - {" "}, key=lambda ngram: (-ngram_counts[ngram], ngram)
    )[:profile_size]


def test_profiles_and_scores_match_reference(spark):
    rng, profile_size = random.Random(18), 30
    train_rows = [
        (n, generate_language_text(rng, lang, 20), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    train_rows += [
        train_rows[0],
        (50, None, "ka"),
        (51, "123", "digits"),
        (52, "unlabelled words", None),
    ]
    rows = (
        [row[:2] for row in train_rows]
        + build_edge_case_rows()
        + [(60, "ka " * 9 + generate_language_text(rng, "ak", 50_000))]
    )
    profiles = {
        lang: reference_profile(
            [text for _, text, label in train_rows if label == lang], profile_size
        )
        for lang in SYLLABLES
    }

    def predict(text):
        if not (doc_profile := reference_profile([text], profile_size)):
            return "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(rank - ngrams.index(ngram)) if ngram in ngrams else profile_size
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        return lang, 1 - distance / (len(doc_profile) * profile_size)

    profiles_df = build_language_profiles(
        with_conflicting_columns(create_corpus_df(spark, train_rows, SCHEMA)),
        profile_size,
    )
    assert_rows_equal(
        profiles_df,
        [
            (lang, ngram, rank)
            for lang, ngrams in profiles.items()
            for rank, ngram in enumerate(ngrams)
        ],
    )
    result_df = identify_language(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        profiles_df,
        profile_size,
    )
    assert_rows_equal(
        result_df.select("doc_id", "lang_pred", "score", "rank"),
        [(n, *predict(text), "mine") for n, text in rows],
    )


def test_identifies_language_of_held_out_texts(spark):
    rng = random.Random(19)
    docs_df = create_corpus_df(
        spark,
        [
            (n, generate_language_text(rng, lang, 6), lang)
            for n, lang in enumerate([*SYLLABLES] * 100)
        ],
        SCHEMA,
    )
    result_df = identify_language(
        docs_df.where("doc_id >= 150"),
        build_language_profiles(docs_df.where("doc_id < 150")),
    )
    assert result_df.where("lang_pred = lang").count() == 150


def test_handles_ties_empty_profiles_and_empty_input(spark):
    tied_df = create_corpus_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    empty_df = create_corpus_df(spark, [], SCHEMA)
    assert_rows_equal(
        identify_language(tied_df, build_language_profiles(tied_df)).select(
            "lang_pred", "score"
        ),
        [("a", 1.0)] * 2,
    )
    assert_rows_equal(
        identify_language(tied_df, build_language_profiles(empty_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)] * 2,
    )
    assert identify_language(empty_df, build_language_profiles(tied_df)).isEmpty()
