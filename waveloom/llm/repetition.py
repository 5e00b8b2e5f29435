"""Quality filters that reject repetitive texts using a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, forming an interval whose longest common
prefix (LCP) is a repeated phrase. The deepest interval containing a suffix gives the longest repeat that
starts there. The spans of those repeats are merged, and the rules limit the fraction of the text they
cover and the length of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waveloom.llm.batches import (
    Words,
    offsets_to_segment_ids,
    apply_text_udf,
    reduce_segments,
    run_start_mask,
)

# Characters that are common in markup and tables but rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, covered_fraction double, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a phrase of at least `min_repeat_words` words that occurs more than once in a text.
    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of them
    in repeats. In addition, repeats may cover at most `max_covered_fraction` of the word characters, and
    no repeat may be longer than `max_repeat_words`.
    """

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 50


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and filter flags for each row's full text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters matching `SYMBOL_PATTERN`);
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `repeat_spans`: the merged spans of all repeats as word indices `[start, end)`, including first and
      overlapping occurrences, and `n_repeat_words`, the number of words in those spans;
    - `covered_fraction`: the spans' share of `word_chars`; `longest_repeat`: length in words, or zero if none;
    - `base_failed`, and `kept`, which is true if the text passes every rule. Thresholds are inclusive.

    Null and empty texts have no words and fail the filter. Rows are evaluated independently, so null ids
    and duplicate rows are preserved. Other columns are kept unless a metric has the same name, and empty
    input gives empty output. Memory use scales with the longest text, and no shuffle is needed.
    """
    metrics = apply_text_udf(partial(_compute_metrics, rules=rules), _METRICS_SCHEMA)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(_METRICS_SCHEMA).names}
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `measure_repetition` marks as `kept`, with all columns unchanged."""
    return docs.where(
        apply_text_udf(partial(_compute_metrics, rules=rules), "kept boolean")["kept"]
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and, for k = 0, 1, ..., each suffix's rank by its first 2**k symbols.

    The last symbol must be unique. Each prefix-doubling round sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    tied_indices = suffix_array.copy()
    sort_keys = symbols
    rank = np.zeros(len(symbols), np.int32)
    ranks_by_level = []
    while len(tied_indices):
        sort_order = np.argsort(sort_keys)
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][sort_order]
        is_run_start = run_start_mask(sort_keys[sort_order])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied_indices, 0))
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        sort_keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank)
    return suffix_array, ranks_by_level


def find_longest_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the depth of each position's deepest LCP interval, or zero if it is below `min_length`."""
    suffix_array, ranks_by_level = build_suffix_array(symbols)
    prefix_ranks = ranks_by_level[
        min(min_length.bit_length(), len(ranks_by_level)) - 1
    ][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcp = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp[rank[left + lcp] == rank[right + lcp]] += 1 << level
    lcp[lcp < min_length] = 0
    depth = np.zeros(len(symbols), np.int64)
    depth[left] = lcp
    depth[right] = np.maximum(depth[right], lcp)
    return depth


def _compute_word_repeat_lengths(words: Words, min_length: int) -> np.ndarray:
    """Return the length of the longest repeat starting at each word.

    All texts can share one suffix array because each gets a disjoint alphabet and its own end sentinel.
    """
    text_indices = np.arange(len(words.offsets) - 1)
    alphabet_size = len(words.vocabulary) + 1
    symbols = np.insert(
        offsets_to_segment_ids(words.offsets) * alphabet_size + words.ids + 1,
        words.offsets[1:],
        text_indices * alphabet_size,
    )
    return np.delete(
        find_longest_repeats(symbols, min_length), words.offsets[1:] + text_indices
    )


def _find_covered_spans(is_covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the contiguous spans of words covered by repeats in each text."""
    continues_span = np.append(is_covered, False) & np.append(False, is_covered)
    continues_span[offsets] = False
    starts = np.flatnonzero(is_covered & ~continues_span[:-1])
    ends = np.flatnonzero(is_covered & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = offsets[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (pc.list_parent_indices(lines_per_text).to_numpy() << 32 | line_ids)[
            has_word[line_ids]
        ]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> dict:
    words = Words.of(texts)
    repeat_lengths = _compute_word_repeat_lengths(words, rules.min_repeat_words)
    positions = np.arange(len(repeat_lengths))
    is_covered = np.maximum.accumulate(positions + repeat_lengths) > positions
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]

    n_words = np.diff(words.offsets)
    word_chars = reduce_segments(np.add, word_lengths, words.offsets)
    n_repeat_words = reduce_segments(np.add, is_covered, words.offsets)
    covered_fraction = reduce_segments(
        np.add, word_lengths * is_covered, words.offsets
    ) / np.maximum(word_chars, 1)
    longest_repeat = reduce_segments(np.maximum, repeat_lengths, words.offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": _find_covered_spans(is_covered, words.offsets),
    }
