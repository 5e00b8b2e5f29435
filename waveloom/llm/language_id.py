"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

N-grams of one to three characters are extracted from each run of letters, lowercased and padded with a
space on both sides. A profile ranks the most frequent n-grams, with ties broken by code point order. A text
is assigned the language whose profile has the smallest out-of-place distance from its own.
"""

import sys
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from waveloom.llm.batches import (
    ColumnArrays,
    Words,
    get_bytes_and_offsets,
    map_batches,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    slice_batches,
    text_column,
)
from waveloom.sources.small_tables import collect_bounded

UNDETERMINED = "und"
PROFILE_SIZE = 400
# An upper bound on the number of living languages.
MAX_LANGUAGES = 8000
_CODE_POINT_BITS = 21


class _WordNgrams(NamedTuple):
    """The n-grams of distinct words: word `i` has `codes[ids[offsets[i]:offsets[i + 1]]]`. `codes` is sorted."""

    codes: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


class _ProfileIndex(NamedTuple):
    """The entries of all language profiles, sorted by n-gram code."""

    names: list[str]
    codes: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray
    size: int


def build_language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `size` most frequent n-grams in each language's full texts as `lang`, `gram` and zero-based `rank`.

    Rows with a null `lang` or no letters are ignored, and duplicate rows all count.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_column()
    ).dropna()
    counts = (
        map_batches(labelled, _count_ngrams, "lang string, gram string, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("sum(n)"), "gram")
    )
    top_ngrams = counts.withColumn("place", row_number).where(col("place") <= size)
    return top_ngrams.selectExpr("lang", "gram", "place - 1 AS rank")


def identify_language(
    docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add `lang_pred`, the closest language to each row's full `text`, and a `score` from 0 to 1.

    The distance is the sum of absolute rank differences over the text's `size` most frequent n-grams, with
    a penalty of `size` for each one missing from the language profile. The score is
    `1 - distance / maximum distance`. Ties go to the language whose name sorts first.

    A text that is null or has no letters gets `und` with score zero, as does every text if there are no
    profiles. The prediction depends only on `text`. Existing `lang_pred` and `score` columns are overwritten,
    other columns and duplicate rows are preserved, and empty input gives no rows.
    """
    rows = collect_bounded(
        profiles.where(col("rank") < size), MAX_LANGUAGES * size, "profile entries"
    )
    names, language_ids = np.unique(
        np.array([row["lang"] for row in rows], object), return_inverse=True
    )
    code_points = (
        np.array([row["gram"] for row in rows], "<U3")
        .view("<u4")
        .reshape(-1, 3)
        .astype(np.int64)
    )
    codes = _pack_ngrams(*code_points.T)
    ranks = np.array([row["rank"] for row in rows], np.int64)
    order = np.argsort(codes)
    model = _ProfileIndex(
        names.tolist(), codes[order], language_ids[order], ranks[order], size
    )
    predict_fn = partial(
        _predict_languages, shared=docs.sparkSession.sparkContext.broadcast(model)
    )
    prediction = apply_text_udf(predict_fn, "lang_pred string, score double")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


@cache
def _get_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _pack_ngrams(
    first: np.ndarray, second: np.ndarray | int = 0, third: np.ndarray | int = 0
) -> np.ndarray:
    return (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third


def _unpack_ngrams(codes: np.ndarray) -> list[str]:
    code_points = (
        codes[:, None] >> np.array([2, 1, 0]) * _CODE_POINT_BITS
        & (1 << _CODE_POINT_BITS) - 1
    )
    return code_points.astype("<u4").view("<U3").ravel().tolist()


def _extract_ngrams(words: pa.Array) -> _WordNgrams:
    padded = pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " ")
    code_points = np.frombuffer(
        (get_bytes_and_offsets(padded)[0].tobytes().decode() + "  ").encode(
            "utf-32-le"
        ),
        "<u4",
    )
    is_letter = _get_letter_mask()[code_points]
    chars = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    first = chars[:-2]
    second = chars[1:-1]
    third = chars[2:]
    codes = np.stack(
        [
            _pack_ngrams(first),
            _pack_ngrams(first, second),
            _pack_ngrams(first, second, third),
        ],
        axis=1,
    )
    is_valid = np.stack(
        [is_letter[:-2], is_letter[:-2] | is_letter[1:-1], is_letter[1:-1]], axis=1
    )
    encoded = pa.array(codes[is_valid]).dictionary_encode()
    unique_codes, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    offsets = sizes_to_offsets(is_valid.ravel())[
        3 * sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    ]
    return _WordNgrams(
        unique_codes, inverse.astype(np.int32)[encoded.indices.to_numpy()], offsets
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in slice_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                words = Words.of(chunk["text"])
                ngrams = _extract_ngrams(words.vocabulary)
                counts = np.bincount(
                    ngrams.ids,
                    np.repeat(np.bincount(words.ids), np.diff(ngrams.offsets)),
                )
                yield {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": _unpack_ngrams(ngrams.codes),
                    "n": counts.astype(np.int64),
                }


def _predict_languages(texts: pa.Array, shared: Broadcast) -> ColumnArrays:
    profiles: _ProfileIndex = shared.value
    words = Words.of(texts)
    ngrams = _extract_ngrams(words.vocabulary)
    ngram_starts = ngrams.offsets[words.ids]
    ngram_counts = np.diff(ngrams.offsets)[words.ids]
    entry_starts = np.searchsorted(profiles.codes, ngrams.codes)
    entry_counts = np.searchsorted(profiles.codes, ngrams.codes, "right") - entry_starts

    predictions = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    for i, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        ngram_ids, counts = np.unique(
            ngrams.ids[concat_ranges(ngram_starts[start:end], ngram_counts[start:end])],
            return_counts=True,
        )
        if len(ngram_ids) and profiles.names:
            top_ids = np.sort(-counts << 32 | ngram_ids)[: profiles.size] & 0xFFFFFFFF
            entries = concat_ranges(entry_starts[top_ids], entry_counts[top_ids])
            rank_diffs = np.abs(
                profiles.ranks[entries]
                - np.repeat(np.arange(len(top_ids)), entry_counts[top_ids])
            )
            similarity = np.bincount(
                profiles.languages[entries],
                profiles.size - rank_diffs,
                len(profiles.names),
            )
            predictions[i], scores[i] = profiles.names[
                similarity.argmax()
            ], similarity.max() / (len(top_ids) * profiles.size)
    return {"lang_pred": predictions, "score": scores}
