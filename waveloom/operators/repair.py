"""Repair and redact records, and report the changes made to each export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from waveloom.functions.fields import (
    count_fields,
    is_single_field,
    quote_field,
    split_segments,
    take_fields,
    unquote,
)
from waveloom.functions.text import clean_cell
from waveloom.functions.waves import extract_wave_number, extract_file_name
from waveloom.operators.delivery import BLOCK_KEY, Delivery, is_sensitive
from waveloom.operators.records import read_records
from waveloom.sources.clean_csv import cells_at, header_line, written_bytes
from waveloom.sources.exports import BYTES_PER_MIB
from waveloom.sources.small_tables import broadcast_if_small
from waveloom.spec import IngestRules

REPORT_SCHEMA = (
    "file_path string, wave bigint, filename string, status string, rows_processed bigint, "
    "jagged_rows_fixed bigint, cells_cleaned bigint, rows_skipped bigint, text_columns_removed string, "
    "output_size_mb double, error string"
)
# Replaces commas inside cells while delimiters are counted. Safe because cleaned cells never contain a line feed.
_QUOTED_COMMA_PLACEHOLDER = "\n"


def repair_exports(delivery: Delivery, rules: IngestRules) -> DataFrame:
    """Read and repair every record of a delivery; see `repair_records`."""
    return repair_records(read_records(delivery, rules), delivery, rules)


def repair_records(
    records: DataFrame, delivery: Delivery, rules: IngestRules
) -> DataFrame:
    """Replace each record's text with `is_skipped, field_count, is_jagged, changed_cells, clean_line`.

    `clean_line` holds the cleaned cells, padded or truncated to the header's width. Sensitive columns
    are dropped so they never reach downstream steps. The last four columns are null for a skipped record.
    """

    def needs_cleaning(segment: Column) -> Column:
        return is_single_field(segment) & (
            clean_cell(unquote(segment), rules.delete_commas) != unquote(segment)
        )

    def clean_segment(segment: Column) -> Column:
        field = quote_field(clean_cell(unquote(segment), rules.delete_commas))
        return when(
            is_single_field(segment),
            replace(field, lit(","), lit(_QUOTED_COMMA_PLACEHOLDER)),
        ).otherwise(segment)

    text, line = col("text"), col("cleaned")
    field_count = when(text == "", 0).otherwise(col("in_line")) + col("surplus_fields")
    redacted_line = replace(
        take_fields(line, col("in_line"), "runs"),
        lit(_QUOTED_COMMA_PLACEHOLDER),
        lit(","),
    )
    return (
        records.join(
            broadcast_if_small(
                delivery.layouts(rules.sensitive).select(*BLOCK_KEY, "width", "runs")
            ),
            BLOCK_KEY,
        )
        .withColumn("stretches", split_segments(text))
        .withColumn("cleaned", array_join(transform("stretches", clean_segment), ","))
        .withColumn("in_line", count_fields(line))
        .select(
            *records.drop("text", "surplus_fields", "surplus_changes").columns,
            text.isNull().alias("is_skipped"),
            field_count.alias("field_count"),
            (field_count != col("width")).alias("is_jagged"),
            (
                array_size(F.filter("stretches", needs_cleaning))
                + col("surplus_changes")
            ).alias("changed_cells"),
            when(text.isNotNull(), redacted_line).alias("clean_line"),
        )
    )


def export_report(
    repaired_df: DataFrame, delivery: Delivery, rules: IngestRules
) -> DataFrame:
    """Return one row per export with its load status and repair metrics.

    `output_size_mb` counts the cleaned header once, regardless of how many part files are written.
    """
    counts_df = repaired_df.groupBy("file_path").agg(
        count_if(~col("is_skipped")).alias("rows_processed"),
        count_if("is_jagged").alias("jagged_rows_fixed"),
        F.sum("changed_cells").alias("cells_cleaned"),
        count_if("is_skipped").alias("rows_skipped"),
        F.sum(written_bytes(col("clean_line"))).alias("record_bytes"),
    )
    headers_df = (
        delivery.layouts(rules.sensitive)
        .where(col("block") == 0)
        .select("file_path", written_bytes(header_line("names")).alias("header_bytes"))
    )
    skip_limit_error = when(
        col("rows_skipped") > rules.max_skipped,
        f"over {rules.max_skipped} records were skipped",
    )
    removed_columns = array_distinct(
        F.filter("base_names", lambda name: is_sensitive(name, rules.sensitive))
    )
    success_metrics = {
        **{
            name: zeroifnull(name)
            for name in counts_df.drop("file_path", "record_bytes").columns
        },
        "text_columns_removed": array_join(sort_array(removed_columns), ","),
        "output_size_mb": (col("header_bytes") + zeroifnull("record_bytes"))
        / BYTES_PER_MIB,
    }
    succeeded = isnull("error")
    return (
        delivery.files.join(counts_df, "file_path", "left")
        .join(headers_df, "file_path", "left")
        .withColumn("error", coalesce("problem", skip_limit_error))
        .select(
            "file_path",
            extract_wave_number("file_path").alias("wave"),
            extract_file_name("file_path").alias("filename"),
            when(succeeded, "success").otherwise("error").alias("status"),
            *(
                when(succeeded, value).alias(name)
                for name, value in success_metrics.items()
            ),
            "error",
        )
    )


def successful_exports(report: DataFrame) -> DataFrame:
    """Filter the report to the exports that can be loaded."""
    return report.where(col("status") == "success")


def exclude_failed_exports(df: DataFrame, report: DataFrame) -> DataFrame:
    """Drop rows whose `file_path` belongs to a failed export."""
    failed_files = report.where(col("status") != "success").select("file_path")
    return df.join(broadcast_if_small(failed_files), "file_path", "left_anti")


def with_named_cells(
    repaired_df: DataFrame, delivery: Delivery, rules: IngestRules
) -> DataFrame:
    """Add `cells`: the non-empty cells of each cleaned line as `name=value` pairs, sorted by name."""
    sorted_columns = sort_array(
        transform(
            "names", lambda name, index: struct(name.alias("name"), index.alias("at"))
        )
    )
    layouts = delivery.layouts(rules.sensitive).select(
        *BLOCK_KEY,
        sorted_columns["name"].alias("sorted_names"),
        sorted_columns["at"].alias("indexes"),
    )
    cells = cells_at(col("clean_line"), "indexes")
    pairs = zip_with(
        "sorted_names",
        cells,
        lambda name, cell: when(cell.isNotNull(), concat_ws("=", name, cell)),
    )
    joined_df = repaired_df.join(broadcast_if_small(layouts), BLOCK_KEY)
    return joined_df.select(*repaired_df.columns, array_join(pairs, "|").alias("cells"))


def preview_records(
    delivery: Delivery, rules: IngestRules, records_per_file: int = 5
) -> DataFrame:
    """Return the first records of every loadable export, repaired and redacted.

    Each task emits only its first few records per file, and only the previewed records are repaired.
    """
    records = read_records(delivery, rules)
    failed_files = (
        records.where(isnull("text"))
        .groupBy("file_path")
        .count()
        .where(col("count") > rules.max_skipped)
    )
    first_records = (
        records.dropna(subset="text")
        .withColumn(
            "record_no",
            row_number().over(Window.partitionBy("file_path").orderBy("line_no")),
        )
        .where(col("record_no") <= records_per_file)
        .join(failed_files, "file_path", "left_anti")
    )
    preview_df = with_named_cells(
        repair_records(first_records, delivery, rules), delivery, rules
    )
    return preview_df.select("file_path", "record_no", "line_no", "cells")
