"""A merge-on-read table with one current row per respondent, where upsert cost scales with the size of the changes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from waveloom.operators.relational import deduplicate_by_key
from waveloom.sources.folders import (
    list_child_names,
    create_folder,
    overwrite_partitions,
    store,
)
from waveloom.sources.small_tables import broadcast_if_small

KEY_COLUMN = "survey_response_id"
# Pending changes are compacted into the base once they reach its row count or this many batches.
MAX_PENDING_BATCHES = 256


def newest_batch_wins(rows: DataFrame) -> DataFrame:
    """Deduplicate by respondent, keeping the row from the latest `batch`."""
    return deduplicate_by_key(rows, [KEY_COLUMN], ["batch"])


class _BaseSnapshot(NamedTuple):
    """The `generation` of a base snapshot and the last batch compacted into it."""

    generation: int
    last_batch: int


class RespondentTable:
    """A table keyed by `survey_response_id`: a base snapshot plus numbered change batches that are merged on read.

    An upsert writes only its own batch. Batches are periodically compacted into a new base, which is
    written alongside the old one and then committed under `generations`. Folders of superseded bases and
    batches are reused. A crash at any point leaves the table readable, with or without the last batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        combine: Callable[[DataFrame], DataFrame] = newest_batch_wins,
    ) -> None:
        """Open a table. `schema` is required if it has no base yet. `combine` reduces rows to one per respondent."""
        self.spark = spark
        self.folder = folder
        self._combine = combine
        self.schema = (
            schema
            or spark.read.parquet(self._base_path(self._base().generation)).schema
        )

    def read(self) -> DataFrame:
        """Return the current rows. Only keys with pending changes are aggregated."""
        base = self._base()
        base_rows = self._base_rows(base)
        changes = self._changes(base)
        changed_keys = broadcast_if_small(changes.select(KEY_COLUMN))
        matched_rows = base_rows.join(changed_keys, KEY_COLUMN, "left_semi").withColumn(
            "batch", lit(base.last_batch)
        )
        merged = self._combine(matched_rows.unionByName(changes)).select(
            *self.schema.names
        )
        return merged.unionByName(base_rows.join(changed_keys, KEY_COLUMN, "left_anti"))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with a new base snapshot."""
        new_base = _BaseSnapshot(self._base().generation + 1, self._last_batch())
        store(rows.select(*self.schema.names), self._base_path(new_base.generation))
        create_folder(
            self.spark,
            f"{self.folder}/generations/{new_base.generation}_{new_base.last_batch}",
        )

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert `changes`, one row per respondent, as the next `batch`. Replaying a batch is idempotent."""
        base = self._base()
        batch = self._last_batch() + 1 if batch is None else batch
        if (slot := batch - base.last_batch) > 0:
            batch_columns = lit(batch).cast("long").alias("batch"), lit(slot).alias(
                "slot"
            )
            batch_rows = changes.select(*self.schema.names, *batch_columns)
            overwrite_partitions(batch_rows, f"{self.folder}/changes", "slot")
            if (
                slot >= MAX_PENDING_BATCHES
                or slot > 1
                and self._changes(base).count() >= self._base_rows(base).count()
            ):
                self.replace(self.read())

    def _base(self) -> _BaseSnapshot:
        snapshots = (
            _BaseSnapshot(*map(int, name.split("_")))
            for name in list_child_names(self.spark, f"{self.folder}/generations")
        )
        return max(snapshots, default=_BaseSnapshot(0, -1))

    def _base_path(self, generation: int) -> str:
        return f"{self.folder}/base_{generation % 2}"

    def _base_rows(self, base: _BaseSnapshot) -> DataFrame:
        return self._stored(self._base_path(base.generation), self.schema)

    def _changes(self, base: _BaseSnapshot) -> DataFrame:
        all_changes = self._stored(
            f"{self.folder}/changes", StructType([*self.schema]).add("batch", "long")
        )
        return all_changes.where(col("batch") > base.last_batch).drop("slot")

    def _last_batch(self) -> int:
        base = self._base()
        return (
            self._changes(base)
            .agg(coalesce(F.max("batch"), lit(base.last_batch)))
            .first()[0]
        )

    def _stored(self, path: str, schema: StructType) -> DataFrame:
        create_folder(self.spark, path)
        return self.spark.read.schema(schema).parquet(path)
