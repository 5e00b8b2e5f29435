"""Index a delivery of export files so that each block of lines can be processed independently."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    max_by,
    min_by,
    raise_error,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from waveloom.functions.columns import string_array_literal
from waveloom.functions.fields import ends_in_quotes, reopen_quoted_field, split_fields
from waveloom.functions.headers import (
    normalise_names,
    clean_header_line,
    sanitise_names,
    deduplicate_names,
)
from waveloom.functions.text import blank_to_null
from waveloom.functions.waves import is_export
from waveloom.operators.relational import RunningTotal, with_running_totals
from waveloom.sources.exports import (
    LINES_PER_BLOCK,
    read_archive_lines,
    read_export_lines,
)
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import broadcast_if_small

BLOCK_KEY = ["file_path", "block"]


def is_sensitive(base_name: Column, sensitive_columns: Collection[str]) -> Column:
    """Return whether a column is sensitive and must be dropped. Duplicate columns share the same base name."""
    return array_contains(
        string_array_literal(name.lower() for name in sensitive_columns), base_name
    )


def with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's quote state transition, computed without knowing the line's starting state.

    `opens`: the line ends inside quotes if it starts outside them. `settles`: the end state does not
    depend on the starting state. If `settles` is false, the line toggles the state when `opens` is
    true and preserves it otherwise.
    """
    line = col("line")
    stays_open = ~line.contains('"') | ends_in_quotes(reopen_quoted_field(line))
    return lines.withColumn("opens", ends_in_quotes(line)).withColumn(
        "settles", col("opens") == stays_open
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per block, with the combined quote state transition in `settles` and `flips`."""
    reset_seq = when(col("settles"), col("seq"))
    blocks = (
        with_quote_transitions(lines)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            count("seq").alias("block_lines"),
            count_if(~is_valid_utf8("line")).alias("invalid_lines"),
            min_by("line", when(col("block") == 0, col("seq"))).alias("first_line"),
            F.max(reset_seq).alias("settled_at"),
            max_by("opens", reset_seq).alias("settled_open"),
            collect_list(when(col("opens") & ~col("settles"), col("seq"))).alias(
                "flipped_at"
            ),
        )
    )
    # The header is always one line, even with unbalanced quotes, so it resets the state to unquoted.
    header_seq = when(col("block") == 0, col("first_seq")).otherwise(-1)
    flips_after_reset = F.filter(
        "flipped_at", lambda seq: seq > greatest("settled_at", header_seq)
    )
    state_at_reset = when(
        col("settled_open") & (col("settled_at") > header_seq), 1
    ).otherwise(0)
    return blocks.withColumns(
        {
            "settles": col("settled_at").isNotNull(),
            "flips": state_at_reset + size(flips_after_reset),
        }
    )


def _index_blocks(lines: DataFrame) -> DataFrame:
    blocks = with_running_totals(
        _summarise_blocks(lines),
        ["file_path"],
        "block",
        lines_before=RunningTotal(lit(False), col("block_lines")),
        flips_before=RunningTotal(col("settles"), col("flips")),
    )
    file_window = Window.partitionBy("file_path")
    file_error = when(col("invalid_lines") > 0, "the file is not valid UTF-8").when(
        blank_to_null(col("header")).isNull(), "the file has no header"
    )
    return (
        blocks.select(
            *BLOCK_KEY,
            "first_seq",
            "block_lines",
            "lines_before",
            "flips_before",
            F.sum("block_lines").over(file_window).alias("file_lines"),
            F.sum("invalid_lines").over(file_window).alias("invalid_lines"),
            clean_header_line(F.max("first_line").over(file_window)).alias("header"),
        )
        .withColumn("problem", file_error)
        .withColumn("raw_names", when(isnull("problem"), split_fields(col("header"))))
        .withColumns(
            {
                "width": array_size("raw_names"),
                "base_names": normalise_names("raw_names"),
            }
        )
        .withColumn("column_names", sanitise_names("base_names"))
        .withColumn("column_names", deduplicate_names(col("column_names")))
        .drop("header")
    )


class Delivery:
    """The lines of a set of export files, plus a materialised index with one row per block of lines.

    The index is built in a single pass. For each block, it stores what would otherwise require reading
    the file from the start: the first line number, whether that line starts inside quotes, the file's
    header, and the `problem` that makes the file unreadable, if any.
    """

    def __init__(self, lines: DataFrame, paths: DataFrame | None = None) -> None:
        """Index `lines` (see `sources.exports`). Entries in `paths` with no lines are treated as empty files."""
        self.spark = lines.sparkSession
        self.lines = lines
        if paths is not None:
            lines = lines.unionByName(
                paths.withColumn("block", lit(0)), allowMissingColumns=True
            )
        self.blocks = materialise(_index_blocks(lines), "blocks")

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        include_paths: Sequence[str] | None = None,
    ) -> Self:
        """Read the exports under `folder` recursively, optionally limited to `include_paths` within it."""
        lines, paths = read_export_lines(spark, folder, include_paths)
        return cls(lines.where(is_export("file_path")), paths)

    @classmethod
    def from_archive(
        cls, archive: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> Self:
        """Read the exports from a table of `file_path, line_no, line_bytes`."""
        return cls(
            read_archive_lines(archive, lines_per_block).where(is_export("file_path"))
        )

    @property
    def files(self) -> DataFrame:
        """One row per export. The header's width and names are null for files with a `problem`."""
        return self.blocks.where(col("block") == 0).select(
            "file_path",
            "file_lines",
            "problem",
            "width",
            "raw_names",
            "base_names",
            "column_names",
        )

    def numbered_lines(self, by_block: bool = False) -> DataFrame:
        """Return all export lines with their `line_no`. `by_block` repartitions so each block is in one task."""
        block_index = self.blocks.drop("raw_names", "base_names", "column_names")
        lines = self.lines.repartition(*BLOCK_KEY) if by_block else self.lines
        position_in_block = col("seq") - col("first_seq") + 1
        line_no = when(
            position_in_block.between(1, col("block_lines")),
            col("lines_before") + position_in_block,
        ).otherwise(
            raise_error(
                concat(lit("export no longer matches its index: "), "file_path")
            )
        )
        return lines.join(
            broadcast_if_small(block_index), BLOCK_KEY, "left"
        ).withColumn("line_no", line_no)

    def layouts(self, sensitive_columns: Collection[str]) -> DataFrame:
        """Return each readable block's header `width`, and the `names` and `runs` of its non-sensitive columns.

        A run is a contiguous range of non-sensitive columns, stored as a struct of its `last` position and
        `length`. `first_line_no` is the block's first non-header line, or null if it has none.
        """
        sensitive_positions = transform(
            "base_names",
            lambda name, index: when(is_sensitive(name, sensitive_columns), index + 1),
        )
        boundaries = concat(
            array(lit(0)), array_compact(sensitive_positions), array(col("width") + 1)
        )

        def build_run(left: Column, right: Column) -> Column:
            return when(
                right > left + 1,
                struct((right - 1).alias("last"), (right - left - 1).alias("length")),
            )

        runs = array_compact(
            zip_with("fences", F.slice("fences", 2, size("fences")), build_run)
        )
        names = F.filter(
            "column_names",
            lambda _, index: ~is_sensitive(get("base_names", index), sensitive_columns),
        )
        first_data_line = greatest(col("lines_before") + 1, lit(2))
        first_line_no = when(
            first_data_line <= col("lines_before") + col("block_lines"), first_data_line
        )
        return (
            self.blocks.where(isnull("problem"))
            .withColumn("fences", boundaries)
            .select(
                *BLOCK_KEY,
                "width",
                runs.alias("runs"),
                names.alias("names"),
                first_line_no.alias("first_line_no"),
            )
        )
