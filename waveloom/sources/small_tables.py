"""Helpers for small tables. Every collect and broadcast is guarded by a size check."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, size, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 16 << 20
# Spark's size estimate for a file is based on its compressed size.
_COMPRESSION_MARGIN = 64
_HASH_ENTRY_BYTES = 32


class RowLimitExceededError(ValueError):
    """Raised when a table that must be small exceeds its row limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df`, or raise `RowLimitExceededError` if it exceeds `max_rows`. At most one extra row is fetched."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise RowLimitExceededError(f"more than {max_rows:,} {description}")
    return rows


def _estimate_variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes within a row, excluding its fixed 8-byte slot."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_variable_length_bytes(value[field.name], field.dataType) + 8
                for field in kind
            ),
            lit(8),
        )
    if isinstance(kind, ArrayType | MapType):
        return coalesce(
            size(value).cast("long") * 8 + octet_length(to_json(value)), lit(0)
        )
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value).cast("long"), lit(0))
    return lit(0)


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether `df` can be broadcast: Spark's size estimate is tiny, or its rows total at most `max_bytes`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes <= max_bytes // _COMPRESSION_MARGIN:
        return True
    field_sizes = (
        _estimate_variable_length_bytes(df[index], field.dataType) + 8
        for index, field in enumerate(df.schema)
    )
    return (
        df.agg(F.sum(sum(field_sizes, lit(_HASH_ENTRY_BYTES)))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if it is small; otherwise the join shuffles as usual."""
    return broadcast(df) if is_small(df, max_bytes) else df


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows and a DDL schema, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
