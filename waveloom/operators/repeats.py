"""Prefilter a very large table to candidate duplicate keys, shuffling only four bytes per row.

Each key is hashed to a bucket and a 32-bit fingerprint. Tasks shuffle their fingerprints as one array per
bucket, and each bucket adds its duplicate fingerprints to a Bloom filter. Equal keys have equal
fingerprints, so there are no false negatives. Hash collisions and saturated filters only add false
positives. If there are enough duplicates to crowd the filters, the candidates are filtered again with a new seed.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    broadcast,
    col,
    explode,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    xxhash64,
)

from waveloom.session import store_with_shuffle_cleanup
from waveloom.sources.folders import create_temp_folder
from waveloom.sources.small_tables import MAX_BROADCAST_BYTES

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKET_BITS = 10
_ROWS_PER_RUN = 1 << 20
# Keep the combined size of the filters within the broadcast limit, regardless of the number of duplicates.
_WORDS_PER_FILTER = MAX_BROADCAST_BYTES // 8 >> _BUCKET_BITS
# Three 6-bit slices of a fingerprint each select a bit within a word; the remaining bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
# Filtering stops once the cumulative false positive rate reaches this target, or a single pass's rate exceeds 50%.
_FALSE_POSITIVE_RATE = 0.01


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate `key`, plus some false positives.

    Nulls compare as equal. `df` is scanned at least twice.
    """
    cumulative_fpp = 1.0
    for seed in count():
        df, fpp = _prefilter_by_hash(df, xxhash64(lit(seed), *key))
        cumulative_fpp *= fpp
        if cumulative_fpp <= _FALSE_POSITIVE_RATE or fpp > 0.5:
            return df


def _prefilter_by_hash(df: DataFrame, key_hash: Column) -> tuple[DataFrame, float]:
    """Return the rows whose hash may be duplicated, and the estimated false positive probability (FPP)."""
    hashed_df = df.withColumn("_hash", shiftrightunsigned(key_hash, 32 - _BUCKET_BITS))
    packed_df = hashed_df.select("_hash").mapInArrow(
        _pack_fingerprints, "_bucket long, fingerprints array<int>"
    )
    bloom_filters = packed_df.groupBy("_bucket").applyInArrow(
        _build_bucket_filter, "_bucket long, _words array<long>"
    )
    bloom_filters = store_with_shuffle_cleanup(
        bloom_filters, f"{create_temp_folder(df.sparkSession, 'repeats')}/rows"
    )

    fingerprint = col("_hash").bitwiseAND(0xFFFFFFFF)
    word = get(
        "_words", shiftright(fingerprint, _WORD_SHIFT).cast("int") % size("_words")
    )
    might_contain = shiftright("_hash", 32) == col("_bucket")
    for shift in _BIT_SHIFTS:
        might_contain &= (
            bit_get(word, shiftright(fingerprint, shift).bitwiseAND(63).cast("int"))
            == 1
        )
    words_df = bloom_filters.coalesce(1).select(explode("_words").alias("word"))
    (fpp,) = words_df.agg(avg((bit_count("word") / 64) ** len(_BIT_SHIFTS))).first()
    return (
        hashed_df.join(broadcast(bloom_filters), might_contain, "left_semi").drop(
            "_hash"
        ),
        fpp or 0.0,
    )


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch["_hash"].to_numpy())
        row_count += len(batch)
        if row_count >= _ROWS_PER_RUN:
            yield np.sort(np.concatenate(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield np.sort(np.concatenate(buffer))


def _pack_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group fingerprints by bucket. Each is emitted at most twice per sorted run, so hot keys do not cause skew."""
    for run in _sorted_runs(batches):
        hashes = np.concatenate([run[:2], run[2:][run[2:] != run[:-2]]])
        bucket_starts = np.flatnonzero(np.diff(hashes >> 32, prepend=-1))
        offsets = np.append(bucket_starts, len(hashes)).astype(np.int32)
        fingerprints = pa.ListArray.from_arrays(offsets, hashes.astype(np.int32))
        yield pa.record_batch(
            {"_bucket": hashes[bucket_starts] >> 32, "fingerprints": fingerprints}
        )


def _build_bucket_filter(bucket: pa.Table) -> pa.Table:
    fingerprints = np.sort(
        bucket["fingerprints"].combine_chunks().flatten().to_numpy().view(np.uint32)
    )
    duplicates = np.unique(
        fingerprints[1:][fingerprints[1:] == fingerprints[:-1]]
    ).astype(np.int64)
    words = np.zeros(min(len(duplicates) // 2 + 1, _WORDS_PER_FILTER), np.int64)
    for shift in _BIT_SHIFTS:
        np.bitwise_or.at(
            words,
            (duplicates >> _WORD_SHIFT) % len(words),
            1 << (duplicates >> shift & 63),
        )
    return pa.table(
        {
            "_bucket": bucket["_bucket"][:1],
            "_words": pa.ListArray.from_arrays([0, len(words)], words),
        }
    )
