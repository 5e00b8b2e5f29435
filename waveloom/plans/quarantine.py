"""Quarantine unparseable export lines and interviews that fail validation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnull, octet_length, when

from waveloom.operators.delivery import Delivery
from waveloom.operators.export_checks import validate_lines
from waveloom.operators.relational import join_groups
from waveloom.operators.respondents import validate_interviews
from waveloom.session import rebind_with_settings, with_concurrent_writers
from waveloom.sources.folders import materialise, get_overwrite_writer, store
from waveloom.sources.small_tables import broadcast_if_small
from waveloom.spec import IngestRules

# Spark skips whole-stage codegen for tables with hundreds of columns, so every projection copies each cell again.
_WIDE_ROW_SETTINGS = {
    # Inline common expressions, such as the verdict, instead of adding a separate projection for them.
    "spark.sql.alwaysInlineCommonExpr": True,
    "spark.sql.optimizer.collapseProjectAlwaysInline": True,
    # The default of 1,024 characters generates several methods per column, adding compile and call overhead.
    "spark.sql.codegen.methodSplitThreshold": 16_384,
}


class Split(NamedTuple):
    """The rows that passed validation, and the stored quarantined rows with their rejection reason."""

    passed: DataFrame
    quarantine: DataFrame


def quarantine_lines(delivery: Delivery, rules: IngestRules, folder: str) -> Split:
    """Write the locations of unparseable lines, and return the valid lines of files that pass validation.

    A file fails if it contains any invalid UTF-8, or more oversized lines than the rules allow. Lines are
    not redacted yet, so their text is never written, whether they are quarantined or valid.
    """
    lines_df = validate_lines(delivery, rules)
    size_bytes = octet_length("line").cast("bigint").alias("size_bytes")
    invalid_df = materialise(
        lines_df.where(col("reason").isNotNull()).select(
            "file_path", "line_no", "reason", size_bytes
        ),
        "bad",
    )
    file_stats_df = invalid_df.groupBy("file_path").agg(
        count("*").alias("bad_lines"),
        (
            bool_or(col("reason") == "invalid_utf8") | (count("*") > rules.max_skipped)
        ).alias("file_fails"),
    )
    quarantine_df = store(
        join_groups(invalid_df, file_stats_df, ["file_path"], "bad_lines").drop(
            "bad_lines"
        ),
        f"{folder}/quarantine",
    )
    failed_files_df = broadcast_if_small(file_stats_df.where("file_fails"))
    return Split(
        lines_df.where(isnull("reason"))
        .drop("reason")
        .join(failed_files_df, "file_path", "left_anti"),
        quarantine_df,
    )


def quarantine_interviews(staged_df: DataFrame, folder: str) -> Split:
    """Write staged interviews with their `verdict` to the `screened/fit=valid` or `screened/fit=quarantine` partition."""
    path = f"{folder}/screened"
    validated_df = validate_interviews(staged_df).withColumn(
        "fit", when(col("verdict") == "valid", "valid").otherwise("quarantine")
    )
    # Spark falls back to sorting once the concurrent writer limit is reached, so set it above the two partitions.
    get_overwrite_writer(
        with_concurrent_writers(
            rebind_with_settings(validated_df, _WIDE_ROW_SETTINGS), 3
        ),
        path,
    ).partitionBy("fit").parquet(path)
    stored_df = staged_df.sparkSession.read.schema(validated_df.schema).parquet(path)
    return Split(
        *(
            stored_df.where(col("fit") == partition).drop("fit")
            for partition in ("valid", "quarantine")
        )
    )
