"""Tests for the class-based language model: class recovery, scoring and held-out performance against unigrams."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal
from waveloom.llm import class_lm, exchange
from waveloom.llm.class_lm import score_documents, train_class_model
from waveloom.llm.exchange import run_exchange_clustering

# Synthetic language in which each sentence has one word from each class, in order.
WORD_CLASSES = [
    [f"{prefix}{n}" for n in range(size)]
    for prefix, size in [("the", 3), ("red", 8), ("cat", 20), ("ran", 12)]
]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(words) for _ in range(count) for words in WORD_CLASSES)


def generate_unseen_word_per_suffix_bucket() -> list[str]:
    candidates = [
        f"unseen{a}{b}"
        for a, b in product(map(chr, [*range(33, 65), *range(91, 127)]), repeat=2)
    ]
    word_by_bucket = dict(
        zip(class_lm._hash_suffixes(pa.array(candidates)), candidates)
    )
    assert len(word_by_bucket) == class_lm.NUM_SUFFIX_BUCKETS
    return list(word_by_bucket.values())


def test_recovers_true_classes_and_predicts_held_out_text(spark):
    rng = random.Random(15)
    model = train_class_model(
        create_corpus_df(spark, ((n, generate_sentences(rng, 12)) for n in range(300))),
        n_classes=9,
    )
    classes = [set(model.classes_of(words)) for words in WORD_CLASSES]
    assert sum(map(len, classes)) == len(set.union(*classes))

    text = generate_sentences(rng, 200)
    shuffled_text = " ".join(rng.sample(text.split(), 800))
    original, shuffled = (
        score_documents(create_corpus_df(spark, [(1, text), (2, shuffled_text)]), model)
        .orderBy("doc_id")
        .collect()
    )
    # Each sentence is one uniform choice per class, times the 11/12 probability that the document continues.
    assert original.perplexity == pytest.approx(
        (math.prod(map(len, WORD_CLASSES)) * 12 / 11) ** (1 / 4), rel=0.05
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(original.base_score)
    assert original.base_score < original.score


def test_clusters_all_frequent_words_individually_beyond_lexicon_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(class_lm, "LEXICON_WORDS", 100)
    nouns, verbs = (
        [f"{prefix}{n}ing" for n in range(2_000)] for prefix in ("noun", "verb")
    )
    texts = [f"the {noun} is" for noun in nouns] + [f"we {verb} it" for verb in verbs]
    model = train_class_model(create_corpus_df(spark, enumerate(texts * 10)))
    assert model.lexicon.value.clustered == 4_004
    assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))


def test_exchange_clustering_converges_to_local_optimum(spark):
    sequence = [
        0,
        *random.Random(16).choices(range(12), weights=range(12, 0, -1), k=400),
        0,
    ]
    bigrams = Counter(pairwise(sequence))

    def log_likelihood(classes):
        pair_counts = Counter(pairwise(classes[sequence].tolist()))
        class_counts = Counter(classes[sequence[1:]].tolist())
        return sum(
            n * math.log(n / class_counts[left] / class_counts[right])
            for (left, right), n in pair_counts.items()
        )

    bigrams_df = create_corpus_df(
        spark,
        ((*pair, n) for pair, n in bigrams.items()),
        "left int, right int, n long",
    )
    classes = run_exchange_clustering(
        bigrams_df, n_units=12, n_classes=4, tolerance=0
    ).classes
    assert (classes == 0).tolist() == [True] + [False] * 11
    for unit, target_class in product(range(1, 12), range(1, 4)):
        assert (
            log_likelihood(np.where(np.arange(12) == unit, target_class, classes))
            <= log_likelihood(classes) + 1e-6
        )


@pytest.mark.parametrize("lexicon_words", [class_lm.LEXICON_WORDS, 25])
def test_scores_match_reference_regardless_of_lexicon_size(
    spark, monkeypatch, lexicon_words
):
    monkeypatch.setattr(class_lm, "LEXICON_WORDS", lexicon_words)
    rng = random.Random(17)
    train_rows = [
        (
            n,
            f"{generate_sentences(rng, 5).title()} {generate_text(rng, 9, 300)} {'w' * 99}",
        )
        for n in range(80)
    ]
    train_rows += build_edge_case_rows()
    rows = [*train_rows, (500, generate_text(rng, 100_000))]
    model = train_class_model(
        with_conflicting_columns(create_corpus_df(spark, train_rows)),
        6,
        clustered_words=20,
        tolerance=0.05,
    )

    tokens = [
        token
        for _, text in train_rows
        for token in (*split_words(text, lower=True), "")
    ]
    token_counts = Counter(tokens)
    outcomes = [*(set(tokens) - {""}), *generate_unseen_word_per_suffix_bucket()]
    words = list({*outcomes, *split_words(rows[-1][1])})
    class_by_word = dict(zip(words, model.classes_of(words))) | {"": 0}
    pair_counts = Counter(pairwise(map(class_by_word.get, ["", *tokens])))
    class_counts = Counter(map(class_by_word.get, tokens))
    type_counts = Counter(map(class_by_word.get, ["", *outcomes]))

    def bigram_probability(prev_token: str, token: str) -> float:
        a = class_by_word[prev_token]
        b = class_by_word[token]
        return (
            (pair_counts[a, b] + 1)
            / (class_counts[a] + len(type_counts))
            * (token_counts[token] + 1)
            / (class_counts[b] + type_counts[b])
        )

    def reference_scores(text):
        doc_tokens = [*split_words(text, lower=True), ""]
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(tokens) + len(token_counts) + 1)
            )
            for token in doc_tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise(["", *doc_tokens])
        )
        return (
            len(doc_tokens),
            sum(token in token_counts for token in doc_tokens),
            len(tokens),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    assert sum(
        bigram_probability("the0", token) for token in ["", *outcomes]
    ) == pytest.approx(1)
    result_df = score_documents(
        with_conflicting_columns(create_corpus_df(spark, rows)), model
    )
    assert_rows_equal(
        result_df, [(doc_id, *reference_scores(text)) for doc_id, text in rows]
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_class_model(create_corpus_df(spark, []))
    (row,) = score_documents(
        create_corpus_df(spark, [(1, "two words")]), model
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0)
    assert -20 < row.score < 0
    assert score_documents(create_corpus_df(spark, []), model).isEmpty()


def test_bigram_count_arrays_are_exact_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "_TOKENS_PER_BUCKET", 500)
    rng = random.Random(18)
    words = [word for word_class in WORD_CLASSES for word in word_class]
    texts = [generate_sentences(rng, 10) for _ in range(100)]
    lexicon = spark.sparkContext.broadcast(
        class_lm.Lexicon(pa.array(words), np.ones(len(words), int), len(words))
    )
    rows = class_lm._build_bigram_table(
        create_corpus_df(spark, enumerate(texts)).repartition(3), lexicon, 4_100
    ).collect()
    sequences = (
        [0, *(1 + words.index(word) for word in text.split()), 0] for text in texts
    )
    expected = Counter(pair for sequence in sequences for pair in pairwise(sequence))
    assert len(rows) == 9
    assert_rows_equal(
        [bigram for row in rows for bigram in zip(*row)],
        [(*pair, n) for pair, n in expected.items()],
    )


def test_tiles_use_four_bytes_per_neighbour_and_preserve_large_counts(spark):
    bigrams = [
        (unit, (unit * 7 + step) % 600, step)
        for unit in range(600)
        for step in (1, 2, 3)
    ]
    bigrams += [(5, 9, 10**10), (8, 8, 2**22)]
    tiles = exchange._build_tiles(
        create_corpus_df(spark, bigrams, "left int, right int, n long"), 600
    )
    assert sum(
        len(tile.after) + len(tile.before) for tile in tiles.collect()
    ) < 2 * 4 * (len(bigrams) + 2_400)
    classes = np.arange(600) % 5
    expected = np.zeros((5, 5))
    for left, right, n in bigrams:
        expected[classes[left], classes[right]] += n
    assert (
        exchange._aggregate_class_bigrams(tiles, classes, 5).transitions == expected
    ).all()


def test_repeated_lookup_does_not_rehash_lexicon(monkeypatch):
    lexicon = class_lm.Lexicon(
        pa.array([f"word{n}" for n in range(100_000)]),
        np.arange(100_000, 0, -1),
        100_000,
    )
    words = pa.array(["word7", "unseen", "word99999"])
    original_index_in = class_lm.pc.index_in
    value_set_sizes = []
    lexicon.look_up(words)

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set=value_set)

    monkeypatch.setattr(class_lm.pc, "index_in", spy_index_in)
    tracemalloc.start()
    units, counts = lexicon.look_up(words)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert units[::2].tolist() == [8, 100_000] and units[1] > 100_000
    assert counts.tolist() == [99_993, 0, 1]
    assert sum(value_set_sizes) == 0 and peak_bytes < 50_000
