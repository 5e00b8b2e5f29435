"""Read and write cleaned exports as UTF-8 CSV.

Each export is a folder, `table_name=<table>/file_path=<export>`, with one CSV file per block of the
source file. Every file starts with the repaired header and preserves record order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    struct,
    transform,
    url_decode,
    when,
)

from waveloom.functions.columns import (
    quoted,
    select_exprs,
    array_to_columns_sql,
    bind_once,
)
from waveloom.functions.fields import split_fields
from waveloom.functions.waves import extract_table_name
from waveloom.sources.folders import list_child_names, exists, get_overwrite_writer
from waveloom.sources.small_tables import broadcast_if_small, create_dataframe

_PART_KEY = ["table_name", "file_path", "block"]
_SCHEMA = "clean_line string, table_name string, file_path string, block bigint"
# Exports have different schemas, so each line is treated as a single column. Spark passes it through
# unchanged because cleaning has removed every character that is special under these options.
_WHOLE_LINE_CSV_OPTIONS = {
    "sep": "\t",
    "quote": "\x1f",
    "escape": "\x1f",
    "comment": "\x1e",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def header_line(names: Column | str) -> Column:
    """Build the header line of a clean export. Valid column names never need quoting."""
    return array_join(names, ",")


def _quote_if_blank(line: Column) -> Column:
    """Quote a single-cell line that looks blank, since CSV readers would otherwise drop it."""
    return when(
        line.rlike(r"\A[\x00-\x20]*+\z"), concat(lit('"'), line, lit('"'))
    ).otherwise(line)


def written_bytes(line: Column) -> Column:
    """Return the size in bytes of a line in a clean export, including the newline."""
    return octet_length(_quote_if_blank(line)) + 1


def repartition_with_headers(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a header row for each block and repartition the records by file and block."""
    headers = layouts.select(
        "file_path",
        "block",
        lit(0).alias("line_no"),
        header_line("names").alias("clean_line"),
    )
    return headers.unionByName(records.select(*headers.columns)).repartition(
        "file_path", "block"
    )


def with_headers_in_place(line_log: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a header row for each block without repartitioning.

    `line_log` must have a row for every line, with each block in a single partition. A block's header is
    emitted with its first line, even if that line is skipped. Blocks missing from `layouts` are dropped.
    """
    headers = layouts.select(
        "file_path", "block", "first_line_no", header_line("names").alias("header")
    )
    header = struct(
        lit(0).cast("long").alias("line_no"), col("header").alias("clean_line")
    )
    header_if_first_line = when(col("line_no") == col("first_line_no"), header)
    lines = (
        line_log.join(broadcast_if_small(headers), ["file_path", "block"])
        .select(
            "file_path",
            "block",
            inline(array(header_if_first_line, struct("line_no", "clean_line"))),
        )
        .dropna(subset="clean_line")
    )
    empty_block_headers = headers.where(isnull("first_line_no")).select(
        "file_path", "block", inline(array(header))
    )
    return lines.unionByName(empty_block_headers)


def write_clean_csv(blocks: DataFrame, folder: str) -> None:
    """Overwrite `folder` with the `clean_line` values. Each block must include its header and be in one partition."""
    lines = (
        blocks.withColumn("table_name", extract_table_name("file_path"))
        .sortWithinPartitions(*_PART_KEY, "line_no")
        .select(*_PART_KEY, _quote_if_blank(col("clean_line")).alias("clean_line"))
    )
    writer = get_overwrite_writer(lines, folder).partitionBy(*_PART_KEY)
    writer.options(**_WHOLE_LINE_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        folder, compression="none"
    )


def parse_export_path(path: Column | str) -> Column:
    """Extract the source export path from the escaped `file_path` partition in a clean file's path."""
    escaped = regexp_extract(path, r"/file_path=([^/]*)/[^/]+/[^/]+\z", 1)
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def read_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `clean_line` in a folder of clean exports, including headers, with file size and split offset."""
    if exists(spark, folder) and not any(
        "=" in name for name in list_child_names(spark, folder)
    ):
        return create_dataframe(
            spark, [], f"{_SCHEMA}, file_size bigint, file_block_start bigint"
        )
    lines = spark.read.schema(_SCHEMA).text(folder, lineSep="\n")
    return lines.select(
        "clean_line", *_PART_KEY, "_metadata.file_size", "_metadata.file_block_start"
    )


def read_clean_headers(
    spark: SparkSession, folder: str, tables: Sequence[str] | None = None
) -> DataFrame:
    """Read the header `names`, row count and size of each clean CSV file, optionally filtered to `tables`."""
    lines = read_clean_text(spark, folder)
    if tables is not None:
        lines = lines.where(col("table_name").isin(list(tables)))
    return (
        lines.withColumn(
            "place", when(col("file_block_start") == 0, monotonically_increasing_id())
        )
        .groupBy(*_PART_KEY)
        .agg(
            min_by("clean_line", "place").alias("header"),
            (count("*") - 1).alias("written_rows"),
            collect_set("file_size")[0].alias("size_bytes"),
        )
        .withColumn("names", array_remove(split_fields(col("header")), ""))
        .drop("header")
    )


def read_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `clean_line` of every record in a folder of clean exports.

    Spark skips each file's header and logs a harmless warning that it does not match `clean_line`.
    """
    lines = (
        spark.read.schema(_SCHEMA)
        .options(**_WHOLE_LINE_CSV_OPTIONS, header=True)
        .csv(folder)
    )
    return lines.select(*_PART_KEY, "clean_line")


def cells_at(clean_line: Column, indexes: Column | str) -> Column:
    """Return the cells of a clean line at `indexes`. An empty cell or an index of -1 yields null."""

    def select_cells(cells: Column) -> Column:
        return transform(
            indexes, lambda index: when(get(cells, index) != "", get(cells, index))
        )

    return bind_once(split_fields(clean_line), select_cells)


def align_cells(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a `cells` array with each line's cells in the order of its block's target `columns`.

    Columns are matched by name against the block's header `names`. Missing columns and empty cells are null.
    """

    def find_column_indexes(names: Column) -> Column:
        return transform(
            "columns", lambda name: array_position(names, name).cast("int") - 1
        )

    lookup = layouts.select(
        *_PART_KEY, bind_once(col("names"), find_column_indexes).alias("indexes")
    )
    aligned = records.join(broadcast_if_small(lookup), _PART_KEY)
    return aligned.select(
        *records.columns, cells_at(col("clean_line"), "indexes").alias("cells")
    )


def expand_cells_to_columns(
    aligned: DataFrame, columns: Sequence[str], keep: dict[str, str]
) -> DataFrame:
    """Expand the aligned `cells` array into `columns`. `keep` maps extra output names to their source columns."""
    passthrough_exprs = (
        f"{quoted(source)} AS {quoted(alias)}" for alias, source in keep.items()
    )
    return select_exprs(
        aligned, [*array_to_columns_sql("cells", columns), *passthrough_exprs]
    )
