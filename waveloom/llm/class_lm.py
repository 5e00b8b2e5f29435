"""Score texts with a class-based bigram model (Brown et al., 1992) trained on the corpus itself.

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenised into its words, with A-Z lowercased, followed by one end-of-text token. Classes are
assigned by exchange clustering, where each frequent word is its own unit. Rare words have too little
context for that, so they are clustered by suffix bucket, which also gives out-of-vocabulary words a class.
Every training word keeps its exact count for its emission probability. Both factors use add-one smoothing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from waveloom.llm.batches import (
    ColumnArrays,
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    id_column,
    map_batches,
    apply_to_groups,
    sizes_to_offsets,
    apply_text_udf,
    reduce_segments,
    run_start_mask,
    slice_batches,
    text_column,
)
from waveloom.llm.exchange import BOUNDARY_UNIT, run_exchange_clustering
from waveloom.llm.word_index import WordIndex
from waveloom.operators.relational import join_salted
from waveloom.sources.folders import materialise

# The broadcast lexicon holds all clustered words and is topped up within these limits. Other words need a join.
LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 64
NUM_SUFFIX_BUCKETS = 509
_SLICES_PER_COUNT = 10
_TOKENS_PER_BUCKET = 1 << 19
_BIGRAMS_PER_ROW = 1 << 14
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. The first `clustered` are units 1, 2, ...; suffix buckets follow."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def n_units(self) -> int:
        return 1 + self.clustered + NUM_SUFFIX_BUCKETS

    @cached_property
    def _index(self) -> WordIndex:
        """The word index, built lazily on each worker and cached with its copy of the broadcast."""
        return WordIndex(self.words)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is zero for words missing from the lexicon."""
        rows = self._index.rows_of(words)
        units = 1 + np.where(
            rows < self.clustered, rows, self.clustered + _hash_suffixes(words)
        )
        counts = np.zeros(len(rows), np.int64)
        in_lexicon = rows < len(self.words)
        counts[in_lexicon] = self.counts[rows[in_lexicon]]
        return units, counts


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. `vocabulary` holds every training `word` and its count `n`.

    `log_steps[a, b]` is log10 of P(class b | class a) divided by class b's smoothed token count, so adding
    log10(count + 1) of a word in class b gives that word's log probability after class a.
    """

    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    log_steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        return self.classes[
            self.lexicon.value.look_up(pa.array(words, pa.string()))[0]
        ].tolist()


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    clustered_words: int | None = None,
    tolerance: float = 1e-3,
    min_count: int = 10,
) -> ClassModel:
    """Train a model on each row's full `text`. Nulls are treated as empty, and duplicate rows all count.

    `n_classes` includes the class reserved for the end-of-text token. Words seen at least `min_count` times
    are clustered individually; `clustered_words` limits this to the most frequent ones, with ties broken
    by byte order. Empty input gives a model for which every word is out of vocabulary.
    """
    texts = docs.select(text_column())
    grouped_counts = map_batches(
        texts, _count_words, "word string, ending int, n long"
    ).groupBy("word", "ending")
    token_counts = materialise(grouped_counts.agg(F.sum("n").alias("n")), "vocabulary")
    # The end-of-text token is counted as the empty word, and aggregated here in its own suffix bucket.
    suffix_bucket = when(col("word") == "", NUM_SUFFIX_BUCKETS).otherwise(col("ending"))
    type_counts, token_totals = np.zeros((2, NUM_SUFFIX_BUCKETS + 1), np.int64)
    for bucket, n_types, n_tokens in (
        token_counts.groupBy(suffix_bucket).agg(count("*"), F.sum("n")).collect()
    ):
        type_counts[bucket], token_totals[bucket] = n_types, n_tokens

    vocabulary = token_counts.where(col("word") != "").select("word", "n")
    lexicon = _build_lexicon(
        vocabulary, int(token_totals.sum()), clustered_words, min_count
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    clustering = run_exchange_clustering(
        _build_bigram_table(texts, lexicon_bc, int(token_totals.sum())),
        lexicon.n_units,
        n_classes,
        tolerance,
    )

    # Each suffix bucket gets one extra type to represent its out-of-vocabulary words.
    rare_types = (
        type_counts[:NUM_SUFFIX_BUCKETS]
        - np.bincount(
            _hash_suffixes(lexicon.words[: lexicon.clustered]),
            minlength=NUM_SUFFIX_BUCKETS,
        )
        + 1
    )
    class_types = np.bincount(
        clustering.classes,
        np.append(np.ones(1 + lexicon.clustered), rare_types),
        n_classes,
    )
    log_transitions = _compute_log_transitions(clustering.transitions, class_types)
    corpus_stats = (
        int(token_totals[NUM_SUFFIX_BUCKETS]),
        int(token_totals.sum()),
        int(type_counts.sum()),
    )
    return ClassModel(
        vocabulary, lexicon_bc, clustering.classes, log_transitions, *corpus_stats
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (log10 probability of its full text) and per-token `perplexity`.

    The output also has `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and `base_score`,
    an add-one unigram baseline. A null or empty text is scored as just the end-of-text token. Rows with
    null ids and duplicate rows are preserved, other columns are ignored, and empty input gives no rows.
    """
    score_fn = partial(
        _score_texts, model.lexicon, model.classes, model.log_steps, model.n_texts
    )
    scored = docs.select(
        id_column(), apply_text_udf(score_fn, _PARTIAL_SCORE_SCHEMA).alias("parts")
    ).select("doc_id", "parts.*")
    scored = materialise(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_tokens = scored.select("row", explode("rare").alias("word"))
    # Salt the join against skew: a word that is rare in training, or too long for the lexicon, can be frequent here.
    rare_word_counts = (
        rare_tokens.groupBy("word")
        .agg(count("*").alias("uses"))
        .join(model.vocabulary, "word", "left")
    )
    rare_scores = (
        join_salted(
            rare_tokens, materialise(rare_word_counts, "rare-words"), ["word"], "uses"
        )
        .groupBy("row")
        .agg(
            count("n").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    score = log_counts + col("log_classes")
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        n_tokens,
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(model.n_tokens + model.n_types + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into one of `NUM_SUFFIX_BUCKETS` buckets."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.append(np.zeros(2, np.uint8), data)
    lengths = np.diff(offsets)
    last_byte = padded[offsets[1:] + 1] * (lengths > 0)
    prev_byte = padded[offsets[1:]] * (lengths > 1)
    return (prev_byte.astype(np.int32) * 31 + last_byte) % NUM_SUFFIX_BUCKETS


def _build_lexicon(
    vocabulary: DataFrame, n_tokens: int, clustered_words: int | None, min_count: int
) -> Lexicon:
    top_words = (
        vocabulary.where(col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    n_clustered = len(top_words[:clustered_words])
    if len(top_words) < LEXICON_WORDS:
        # At most 16 * LEXICON_WORDS words can be this frequent, which bounds the input to the sort.
        is_candidate = (col("n") >= n_tokens / (16 * LEXICON_WORDS)) & (
            col("n") < min_count
        )
        candidates = vocabulary.where(
            is_candidate & (octet_length("word") <= LEXICON_WORD_BYTES)
        )
        top_words = pa.concat_tables(
            [
                top_words,
                candidates.orderBy(desc("n"), "word")
                .limit(LEXICON_WORDS - len(top_words))
                .toArrow(),
            ]
        )
    top_words = top_words[: max(n_clustered, LEXICON_WORDS)]
    return Lexicon(
        top_words["word"].combine_chunks(), top_words["n"].to_numpy(), n_clustered
    )


def _compute_log_transitions(
    transitions: np.ndarray, class_types: np.ndarray
) -> np.ndarray:
    n_nonempty_classes = np.count_nonzero(class_types)
    transition_probs = (transitions + 1) / (
        transitions.sum(1, keepdims=True) + n_nonempty_classes
    )
    return np.log10(transition_probs / np.maximum(transitions.sum(0) + class_types, 1))


def _insert_boundaries(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the units as one sequence, with `BOUNDARY_UNIT` before, between and after the texts."""
    return np.insert(units, offsets, BOUNDARY_UNIT)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = Words.of(pc.ascii_lower(batch["text"]))
        tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        )
        return pa.table(
            {"word": tokens, "n": np.append(np.bincount(words.ids), len(batch))}
        )

    for partial_counts in batched(
        map(count_batch, slice_batches(batches)), _SLICES_PER_COUNT
    ):
        merged = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        words = merged["word"].combine_chunks()
        yield {
            "word": words,
            "ending": _hash_suffixes(words),
            "n": merged["n_sum"].to_numpy(),
        }


def _build_bigram_table(
    texts: DataFrame, lexicon: Broadcast, n_tokens: int
) -> DataFrame:
    """Count bigrams of units, returning the array columns `left`, `right` and `n`.

    Most bigrams are rare, so one row per bigram would be nearly one row per token. Instead they are hashed
    into buckets, whose number scales with the token count, and shuffled as packed arrays.
    """
    n_units = lexicon.value.n_units

    def aggregate_bucket(bucket: pa.Table) -> ColumnArrays:
        pairs = get_bytes_and_offsets(bucket["pairs"].combine_chunks())[0].view(
            np.int64
        )
        counts = get_bytes_and_offsets(bucket["counts"].combine_chunks())[0].view(
            np.uint32
        )
        order = np.argsort(pairs)
        starts = np.flatnonzero(run_start_mask(pairs[order]))
        left, right = np.divmod(pairs[order[starts]], n_units)
        columns = {
            "left": left,
            "right": right,
            "n": np.add.reduceat(counts[order], starts, dtype=np.int64),
        }
        offsets = np.append(np.arange(0, len(starts), _BIGRAMS_PER_ROW), len(starts))
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }

    count_fn = partial(
        _count_bigrams, lexicon=lexicon, n_buckets=n_tokens // _TOKENS_PER_BUCKET + 1
    )
    partial_counts = map_batches(
        texts, count_fn, "bucket int, pairs binary, counts binary"
    )
    return apply_to_groups(
        partial_counts,
        "bucket",
        aggregate_bucket,
        "left array<int>, right array<int>, n array<long>",
    )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, n_buckets: int
) -> Iterator[ColumnArrays]:
    n_units = lexicon.value.n_units

    def encode_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(pc.ascii_lower(batch["text"]))
        units = lexicon.value.look_up(words.vocabulary)[0].astype(
            np.min_scalar_type(n_units**2)
        )
        sequence = _insert_boundaries(units[words.ids], words.offsets)
        return sequence[:-1] * n_units + sequence[1:]

    for codes in batched(
        map(encode_bigrams, slice_batches(batches)), _SLICES_PER_COUNT // 2
    ):
        pairs, counts = np.unique(
            np.concatenate(codes, dtype=np.uint64), return_counts=True
        )
        buckets = ((pairs * np.uint64(0x9E3779B97F4A7C15) >> 32) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
        yield {
            "bucket": buckets[order[offsets[:-1]]],
            "pairs": to_binary_array(pairs[order], offsets),
            "counts": to_binary_array(counts.astype(np.uint32)[order], offsets),
        }


def _score_texts(
    lexicon: Broadcast,
    classes: np.ndarray,
    log_transitions: np.ndarray,
    n_texts: int,
    texts: pa.Array,
) -> ColumnArrays:
    """Compute partial scores. Words missing from the lexicon are returned in `rare` so their counts can be joined."""
    words = Words.of(pc.ascii_lower(texts))
    units, counts = lexicon.value.look_up(words.vocabulary)
    class_ids = classes[_insert_boundaries(units[words.ids], words.offsets)]
    is_rare = (counts == 0)[words.ids]
    n_words = np.diff(words.offsets)
    n_rare = reduce_segments(np.add, is_rare, words.offsets)
    return {
        "n_tokens": n_words + 1,
        "n_known": n_words - n_rare + (n_texts > 0),
        "log_counts": reduce_segments(
            np.add, np.log10(counts + 1)[words.ids], words.offsets
        )
        + math.log10(n_texts + 1),
        "log_classes": reduce_segments(
            np.add,
            log_transitions[class_ids[:-1], class_ids[1:]],
            sizes_to_offsets(n_words + 1),
        ),
        "rare": pa.ListArray.from_arrays(
            sizes_to_offsets(n_rare), words.vocabulary.take(words.ids[is_rare])
        ),
    }
