"""Storage for a data model: published tables, data dictionary, violations and intermediate data."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, concat_ws, count, isnull, lit
from pyspark.sql.types import StructType

from waveloom.functions.columns import quoted
from waveloom.schemas import RESPONDENT_TABLES, Table, model_tables
from waveloom.session import with_aggregate_pushdown, with_concurrent_writers
from waveloom.sources.folders import (
    log,
    overwrite_partitions_in_scope,
    store,
    overwrite_via_staging,
)
from waveloom.sources.small_tables import create_dataframe
from waveloom.spec import STANDARD_SPEC, SurveySpec

FULL_BUILD = "full"
# Jobs whose temporary storage grows with row count process whole partitions in batches of about this many rows.
ROWS_PER_STEP = 40_000_000
_WITHOUT_ID = "without id"
_ANONYMOUS_RESPONSES = "anonymous_responses"
_PARTITION_COLUMNS = ["load", "wave_name"]
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The tables are mostly hex keys, which Zstandard compresses by half and the default codec does not compress.
# Higher levels only find coincidental matches. Small row groups let a task write to many waves at once.
# Parquet v2 encodes lengths separately from the digits, and a key similar to the previous one takes almost no space.
# Column statistics provide the null counts that `ModelStore.key_counts` needs.
KEY_FILE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.column.statistics.enabled": "true",
}
_MAX_OPEN_FILES = 32
_VIOLATIONS_SCHEMA = "assertion string, model string, key_value string, occurrences bigint, column_name string"


def write_data_dictionary(
    spark: SparkSession, tables: Iterable[Table], path: str
) -> DataFrame:
    """Write a data dictionary. A row with a null `column_name` describes the table itself."""
    rows = []
    for table in tables:
        rows.append((table.name, None, None, table.description))
        rows.extend(
            (table.name, column.name, column.data_type, column.description)
            for column in table.fields
        )
    schema = (
        "table_name string, column_name string, data_type string, description string"
    )
    return store(create_dataframe(spark, rows, schema).coalesce(1), path)


def batch_partitions_by_row_count(
    row_counts: Mapping[str | None, int],
) -> list[list[str | None]]:
    """Group partitions into batches of at most `ROWS_PER_STEP` rows. A larger partition gets its own batch."""
    batches, remaining_capacity = [], -1
    for partition in sorted(row_counts, key=row_counts.get):
        if row_counts[partition] > remaining_capacity:
            batches.append([])
            remaining_capacity = ROWS_PER_STEP
        batches[-1].append(partition)
        remaining_capacity -= row_counts[partition]
    return batches


class WriteScope(NamedTuple):
    """The rows that a write replaces: all rows, those of specific `waves`, or those of one incremental `load`."""

    waves: Collection[str] | None = None
    load: str = FULL_BUILD

    def covers(self, load: str, wave: str) -> bool:
        return self.load in (FULL_BUILD, load) and (
            self.waves is None or wave in self.waves
        )


class ModelStore:
    """Reads and writes a model's folder: `published/<table>`, `descriptions`, `violations` and `work`.

    The three respondent-level tables are partitioned by `load` (a full build or a question added
    later) and by `wave_name`. Writes are staged and committed only when complete, so a table stays
    readable during a rebuild and a failed job leaves the existing rows intact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: SurveySpec = STANDARD_SPEC
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = model_tables(spec)

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_partitions(name).select(*self.tables[name].columns)

    def path(self, name: str) -> str:
        """Return the path of a published table."""
        return f"{self.folder}/published/{self.tables[name].name}"

    def work_path(self, name: str) -> str:
        """Return a path for intermediate data, separate from the published tables."""
        return f"{self.folder}/work/{name}"

    def with_partitions(self, name: str) -> DataFrame:
        """Read a published table with its `load` and `wave_name` columns, which allow partition pruning."""
        return self._read(name, self.path(name))

    def key_counts(self, name: str) -> DataFrame:
        """Return the `count` of a table's non-null keys by `load` and `wave_name`, using Parquet footer statistics."""
        rows = (
            with_aggregate_pushdown(self.spark)
            .read.schema(self._schema(name))
            .parquet(self.path(name))
        )
        return rows.groupBy(*_PARTITION_COLUMNS).agg(
            count(self.tables[name].key[0]).alias("count")
        )

    def _schema(self, name: str) -> StructType:
        return self.tables[name].schema.add("load", "string").add("wave_name", "string")

    def _read(self, name: str, path: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(path)

    def replace(
        self, name: str, df: DataFrame, part: WriteScope = WriteScope()
    ) -> None:
        """Overwrite a table. For respondent-level tables, `part` sets the scope and `df` must have `wave_name`."""
        table = self.tables[name]
        if name not in RESPONDENT_TABLES:
            overwrite_via_staging(
                table.conform(df), self.path(name), **KEY_FILE_WRITE_OPTIONS
            )
            return
        rows = table.conform(df, "wave_name").withColumn("load", lit(part.load))
        if name == "question_responses":
            rows = self._pool_anonymous_responses(rows, part)

        def should_overwrite(load: str, wave: str) -> bool:
            return load == _WITHOUT_ID or part.covers(load, wave)

        overwrite_partitions_in_scope(
            with_concurrent_writers(rows, _MAX_OPEN_FILES),
            self.path(name),
            _PARTITION_COLUMNS,
            should_overwrite,
            **KEY_FILE_WRITE_OPTIONS,
        )

    def remove(self, name: str, condition: Column) -> None:
        """Delete the rows that match `condition`. Partitions with no matching rows are not rewritten."""
        if name not in RESPONDENT_TABLES:
            self.replace(name, self[name].where(~condition.eqNullSafe(True)))
            return
        if name == "question_responses":
            self._rewrite_without(name, self.work_path(_ANONYMOUS_RESPONSES), condition)
        self._rewrite_without(name, self.path(name), condition)

    def _rewrite_without(self, name: str, path: str, condition: Column) -> None:
        rows = self._read(name, path)
        partition_key = concat_ws(
            "/", "load", coalesce("wave_name", lit(_NULL_PARTITION))
        )
        partition_stats = rows.groupBy(*_PARTITION_COLUMNS).agg(
            count("*").alias("size"), bool_or(condition).alias("is_touched")
        )
        # Old and new files coexist until the commit, so batching limits the extra storage to one batch of rows.
        for partition_batch in batch_partitions_by_row_count(
            dict(
                partition_stats.where("is_touched")
                .select(partition_key, "size")
                .collect()
            )
        ):
            remaining_rows = with_concurrent_writers(
                rows.where(
                    partition_key.isin(partition_batch) & ~condition.eqNullSafe(True)
                ),
                _MAX_OPEN_FILES,
            )
            overwrite_partitions_in_scope(
                remaining_rows,
                path,
                _PARTITION_COLUMNS,
                lambda *values: "/".join(values) in partition_batch,
                **KEY_FILE_WRITE_OPTIONS,
            )

    def _pool_anonymous_responses(self, rows: DataFrame, part: WriteScope) -> DataFrame:
        """Deduplicate responses with a null id across waves.

        They count as a single respondent, so each wave's rows are also stored in a work table.
        """
        path = self.work_path(_ANONYMOUS_RESPONSES)
        is_anonymous = isnull("survey_response_id")
        overwrite_partitions_in_scope(
            rows.where(is_anonymous), path, _PARTITION_COLUMNS, part.covers
        )
        anonymous_rows = (
            self.spark.read.schema(rows.schema)
            .parquet(path)
            .drop(*_PARTITION_COLUMNS)
            .distinct()
        )
        anonymous_rows = anonymous_rows.withColumn("load", lit(_WITHOUT_ID))
        return rows.where(~is_anonymous).unionByName(
            anonymous_rows, allowMissingColumns=True
        )

    def describe(self) -> DataFrame:
        """Write and return the data dictionary for all tables and columns."""
        return write_data_dictionary(
            self.spark, self.tables.values(), f"{self.folder}/descriptions"
        )

    def record_violations(self, name: str, violations: DataFrame) -> None:
        """Overwrite the stored violations of one table and warn if there are any."""
        if row_count := overwrite_via_staging(
            violations, f"{self.folder}/violations/{name}"
        ).count():
            log.warning("violations in %s: %s", self.path(name), f"{row_count:,}")

    def violations(self) -> DataFrame:
        """Read the stored violations of all tables, as of each table's last validation."""
        return self.spark.read.schema(_VIOLATIONS_SCHEMA).parquet(
            f"{self.folder}/violations", recursiveFileLookup=True
        )

    def register_views(self) -> None:
        """Register the published tables as temporary views in this session."""
        for name in self.tables:
            self[name].createOrReplaceTempView(name)

    def register_tables(self, database: str) -> None:
        """Register the published tables, with their descriptions, as external tables in `database`."""
        for name, table in self.tables.items():
            qualified_name = f"{quoted(database)}.{quoted(name)}"
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.catalog.refreshTable(qualified_name)
            else:
                self.spark.catalog.createTable(
                    qualified_name,
                    self.path(name),
                    "parquet",
                    table.schema,
                    table.description,
                    recursiveFileLookup="true",
                )
