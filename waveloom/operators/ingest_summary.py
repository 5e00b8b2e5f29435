"""Summaries of an ingest report, which has one row per export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    min_by,
    row_number,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waveloom.operators.repair import successful_exports


def _aggregate_by_wave(report: DataFrame) -> DataFrame:
    """Aggregate totals per file name. Failed exports have null counts, so they only contribute to `failed`."""
    totals = report.groupBy("filename", "wave").agg(
        count_if(col("status") == "success").alias("succeeded"),
        count_if(col("status") != "success").alias("failed"),
        F.sum("rows_processed").alias("rows_processed"),
        F.sum("jagged_rows_fixed").alias("jagged_rows"),
        F.sum("output_size_mb").alias("output_mb"),
    )
    return totals.withColumn(
        "jagged_pct", try_divide(col("jagged_rows") * 100, col("rows_processed"))
    )


def run_totals(report: DataFrame) -> DataFrame:
    """Summarise the run in one row. The worst and cleanest waves are chosen by jagged row count, not rate."""
    jagged_rows = col("jagged_rows")
    is_loaded = col("succeeded") > 0
    return _aggregate_by_wave(report).agg(
        zeroifnull(F.sum("succeeded")).alias("files_succeeded"),
        zeroifnull(F.sum("failed")).alias("files_failed"),
        count_if(is_loaded).alias("waves"),
        zeroifnull(F.sum("rows_processed")).alias("total_rows"),
        zeroifnull(F.sum(jagged_rows)).alias("total_jagged_rows"),
        try_divide(F.sum("output_mb"), F.sum("succeeded")).alias("mean_output_mb"),
        avg("jagged_pct").alias("mean_jagged_pct"),
        min_by("wave", when(is_loaded, struct(-jagged_rows, "filename"))).alias(
            "worst_wave"
        ),
        min_by("wave", when(is_loaded, struct(jagged_rows, "filename"))).alias(
            "cleanest_wave"
        ),
    )


def jagged_rates(report: DataFrame) -> DataFrame:
    """Rank waves by the number of rows whose field count had to be repaired."""
    rank_window = Window.orderBy(desc("jagged_rows"), "filename")
    return (
        _aggregate_by_wave(successful_exports(report))
        .select("filename", "wave", "rows_processed", "jagged_rows", "jagged_pct")
        .withColumn("jagged_rank", row_number().over(rank_window))
        .withColumn("in_top_three", col("jagged_rank") <= 3)
    )


def top_jagged_exports(report: DataFrame, limit: int = 3) -> DataFrame:
    """Return the individual exports with the most repaired rows, breaking ties by file path."""
    ranked = successful_exports(report).orderBy(desc("jagged_rows_fixed"), "file_path")
    return ranked.limit(limit).select(
        "file_path", "wave", "rows_processed", "jagged_rows_fixed"
    )


def removed_columns(report: DataFrame) -> DataFrame:
    """Count the waves and files that each sensitive column was removed from."""
    names = array_remove(split("text_columns_removed", ","), "")
    return (
        successful_exports(report)
        .select("wave", explode(names).alias("column_name"))
        .groupBy("column_name")
        .agg(count_distinct("wave").alias("waves"), count("*").alias("files"))
    )


def status_counts(report: DataFrame) -> DataFrame:
    """Count exports by status and failure reason."""
    return report.groupBy("status", "error").agg(count("*").alias("files"))
