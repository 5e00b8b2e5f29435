"""Helpers for running vectorised Arrow and NumPy code on text in Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waveloom.session import ship_library

SLICE_BYTES = 2 << 20

ColumnArrays = dict[str, Iterable]


def text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def id_column() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        id_column(),
        xxhash64(text_column()).alias("text_hash"),
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _iter_slice_bounds(values: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = sizes_to_offsets(sizes)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its allocations.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `SLICE_BYTES` plus one value in each slice."""
    for batch in batches:
        yield from (batch[bounds] for bounds in _iter_slice_bounds(batch[column]))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, using the types and column order of `schema`."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def map_batches(
    df: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a task that yields named arrays."""
    ship_library(df.sparkSession.sparkContext)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in task(batches)),
        ddl,
    )


def apply_to_groups(
    df: DataFrame, key: Column | str, task: Callable[[pa.Table], ColumnArrays], ddl: str
) -> DataFrame:
    """Run `applyInArrow` with a task that returns named arrays. The caller must bound the group size."""
    ship_library(df.sparkSession.sparkContext)
    schema = arrow_schema(ddl)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_batches([to_record_batch(task(group), schema)]), ddl
    )


def apply_text_udf(func: Callable[[pa.Array], ColumnArrays], ddl: str) -> Column:
    """Apply `func` to `text` as an Arrow UDF that returns a struct. `func` must return one value per text for each field."""
    ship_library(SparkSession.active().sparkContext)
    schema = arrow_schema(ddl)

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                to_record_batch(func(texts[bounds]), schema).to_struct_array()
                for bounds in _iter_slice_bounds(texts)
            )

    return arrow_udf(measure_texts, StructType.fromDDL(ddl))(text_column())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each consecutive segment of `values` with `operation`. Empty segments reduce to zero."""
    is_non_empty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros(len(is_non_empty), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array, and each value's offset into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of consecutive segments of a numeric array as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), sizes_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, offsets = split_into_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)
