"""Pre-load checks on exports: header profiles, invalid lines, malformed records and sensitive data leaks."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    inline_outer,
    is_valid_utf8,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from waveloom.functions.columns import string_array_literal
from waveloom.functions.fields import has_oversized_field
from waveloom.operators.delivery import BLOCK_KEY, Delivery, is_sensitive
from waveloom.operators.records import (
    continuation_lines,
    read_records,
    trimmed_line,
    with_fields,
)
from waveloom.sources.clean_csv import parse_export_path
from waveloom.sources.exports import read_text_with_stable_splits
from waveloom.sources.folders import escape_glob, materialise
from waveloom.sources.small_tables import broadcast_if_small
from waveloom.spec import IngestRules


def profile_headers(
    delivery: Delivery, sensitive_columns: Collection[str]
) -> DataFrame:
    """Return each readable header's column count, and its sensitive and duplicate names exactly as written."""
    duplicates = F.filter(
        "raw_names", lambda name, index: array_position("raw_names", name) <= index
    )
    duplicate_names = sort_array(array_distinct(duplicates))
    sensitive_names = sort_array(
        array_intersect("raw_names", string_array_literal(sensitive_columns))
    )
    return delivery.files.where(isnull("problem")).select(
        "file_path",
        col("width").cast("bigint").alias("header_cols"),
        array_join(sensitive_names, "|").alias("text_columns"),
        array_join(duplicate_names, "|").alias("duplicate_names"),
        size(duplicate_names).cast("bigint").alias("duplicate_count"),
    )


def header_columns(delivery: Delivery, sensitive_columns: Collection[str]) -> DataFrame:
    """Return one row per field of each readable header, with the column name it is loaded as."""
    names = arrays_zip("raw_names", "base_names", "column_names")
    return delivery.files.select(
        "file_path", posexplode(names).alias("index", "name")
    ).select(
        "file_path",
        (col("index") + 1).alias("position"),
        col("name.raw_names").alias("raw_name"),
        col("name.column_names").alias("column_name"),
        is_sensitive(col("name.base_names"), sensitive_columns).alias("is_sensitive"),
    )


def validate_lines(delivery: Delivery, rules: IngestRules) -> DataFrame:
    """Return every numbered line with the `reason` it cannot be parsed on its own, or null if it is valid."""
    is_oversized = (col("line_no") > 1) & has_oversized_field(
        trimmed_line(), rules.max_field_chars
    )
    reason = when(~is_valid_utf8("line"), "invalid_utf8").when(
        is_oversized, "oversized_field"
    )
    return delivery.numbered_lines().select(
        "file_path", "line_no", "line", reason.alias("reason")
    )


def _shape_issues(records: DataFrame) -> Column:
    """Return the issues that would make a strict loader reject a record with `fields`, `field_count` and `width`."""

    def build_issue(position: Column, name: str) -> Column:
        return struct(position.alias("position"), lit(name).alias("issue"))

    line_break_issues = transform(
        records["fields"],
        lambda field, index: when(
            field.rlike(r"[\r\n]"), build_issue(index + 1, "line_break")
        ),
    )
    return when(
        records["field_count"] != records["width"],
        array(build_issue(lit(0), "wrong_width")),
    ).when(records["text"].rlike(r"[\r\n]"), array_compact(line_break_issues))


def find_malformed_records(delivery: Delivery, rules: IngestRules) -> DataFrame:
    """Find records with the wrong field count, and cells containing a line break, in loadable exports."""
    widths = broadcast_if_small(delivery.blocks.select(*BLOCK_KEY, "width"))
    records = with_fields(read_records(delivery, rules).join(widths, BLOCK_KEY))
    # Skipped records have a null field count. Keep them for now to check each file against `max_skipped`.
    is_skipped = isnull("field_count")
    issues = materialise(
        records.select(
            "file_path", "line_no", inline_outer(_shape_issues(records)), "field_count"
        ).where(col("issue").isNotNull() | is_skipped),
        "shapes",
    )
    failed_files = (
        issues.where(is_skipped)
        .groupBy("file_path")
        .count()
        .where(col("count") > rules.max_skipped)
    )
    return issues.where(~is_skipped).join(
        broadcast_if_small(failed_files), "file_path", "left_anti"
    )


def verify_clean_csv(spark: SparkSession, clean_folder: str) -> DataFrame:
    """Read back each clean export and count its records and the issues that would fail a strict loader.

    Each CSV file is parsed as a loader would parse it, so a quoted line break stays in its cell.
    """
    part_files = Delivery(
        read_text_with_stable_splits(
            spark, clean_folder, [escape_glob(clean_folder)], recursiveFileLookup="true"
        )
    )
    widths = broadcast_if_small(part_files.blocks.select(*BLOCK_KEY, "width"))
    records = with_fields(
        read_records(part_files, IngestRules()).join(widths, BLOCK_KEY)
    )
    line_break_cells = when(
        col("text").rlike(r"[\r\n]"),
        size(F.filter("fields", lambda field: field.rlike(r"[\r\n]"))),
    )
    counts = records.groupBy("file_path").agg(
        count("*").alias("written_rows"),
        count_if(~col("field_count").eqNullSafe(col("width"))).alias(
            "wrong_width_rows"
        ),
        F.sum(line_break_cells).alias("line_break_cells"),
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in counts.drop("file_path").columns
    )
    export_path = parse_export_path("file_path").alias("file_path")
    return (
        part_files.files.join(counts, "file_path", "left")
        .groupBy(export_path)
        .agg(*totals)
    )


def find_leaking_lines(
    delivery: Delivery, sensitive_columns: Collection[str]
) -> DataFrame:
    """Find lines that start inside a sensitive answer, where line-by-line parsing would leak the rest of it."""
    columns = delivery.blocks.select(
        *BLOCK_KEY, posexplode("base_names").alias("field_index", "column_name")
    )
    sensitive_fields = columns.where(
        is_sensitive(col("column_name"), sensitive_columns)
    )
    return (
        continuation_lines(delivery)
        .join(sensitive_fields, [*BLOCK_KEY, "field_index"])
        .select("file_path", "line_no", "record_line_no", "column_name")
    )
