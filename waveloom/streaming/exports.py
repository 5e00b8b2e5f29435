"""Streaming ingestion of export files from a delivery folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from waveloom.functions.columns import count_non_null
from waveloom.functions.waves import extract_table_name, is_export
from waveloom.operators.delivery import Delivery
from waveloom.operators.repair import REPORT_SCHEMA
from waveloom.plans.ingest import load_clean_exports, repair_delivery
from waveloom.sources.exports import (
    RECURSIVE_READ_OPTIONS,
    relative_path,
    build_recursive_glob,
)
from waveloom.sources.folders import store
from waveloom.sources.small_tables import collect_bounded
from waveloom.sources.wave_tables import TABLE, WaveTables
from waveloom.spec import IngestRules
from waveloom.streaming.runner import Feed, arrival_options, read_stored, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_export_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: IngestRules,
    trigger_interval: str | None = None,
    max_files_per_batch: int = 1_000,
) -> Feed:
    """Repair and redact incoming exports, and append their rows to the wave tables under `tables`.

    The stream contains only the paths of new files; each micro-batch then reads the files in splits,
    using each file's own header. Failed exports are recorded under `reports` without stopping the job.
    Files must be moved into the input folder atomically. Spark's file source skips zero-byte files.
    """
    tables = WaveTables(spark, f"{output_folder}/tables")
    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**RECURSIVE_READ_OPTIONS, **arrival_options(max_files_per_batch))
        .load(build_recursive_glob(spark, input_folder))
        .select(
            relative_path(spark, "_metadata.file_path", input_folder).alias("file_path")
        )
        .where(is_export("file_path"))
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [
            row.file_path
            for row in collect_bounded(
                batch_df, max_files_per_batch, "files in a batch"
            )
        ]:
            delivery = Delivery.from_folder(spark, input_folder, paths)
            repair_result = repair_delivery(
                delivery, rules, f"{output_folder}/repairs/batch={batch_id}"
            )
            clean_folder = f"{output_folder}/clean/batch={batch_id}"
            repair_result.write_csv(clean_folder)
            load_clean_exports(clean_folder, tables, batch=batch_id)
            store(repair_result.report, f"{output_folder}/reports/batch={batch_id}")

    query = start(
        new_files_df.writeStream.foreachBatch(ingest_batch),
        output_folder,
        trigger_interval,
    )
    return Feed(
        query, partial(_summarize_wave_tables, tables, f"{output_folder}/reports")
    )


def _summarize_wave_tables(tables: WaveTables, reports_folder: str) -> DataFrame:
    """Count loaded and failed exports, loaded and jagged rows, and non-null cells per wave table."""
    file_stats_df = (
        read_stored(tables.spark, reports_folder, REPORT_SCHEMA)
        .groupBy(extract_table_name("file_path").alias("table_name"))
        .agg(
            count_if(col("status") == "success").alias("files_loaded"),
            count_if(col("status") != "success").alias("files_failed"),
            F.sum("jagged_rows_fixed").alias("jagged_rows"),
        )
    )
    columns = tables.columns()
    waves_df = tables.scan(columns)
    cell_counts_df = waves_df.select(
        col(TABLE).alias("table_name"), count_non_null(waves_df, columns).alias("cells")
    )
    table_stats_df = cell_counts_df.groupBy("table_name").agg(
        count("*").alias("rows_loaded"), F.sum("cells").alias("filled_cells")
    )
    summary_df = file_stats_df.join(table_stats_df, "table_name", "left").fillna(0)
    return summary_df.select(
        "table_name",
        "files_loaded",
        "files_failed",
        "rows_loaded",
        "jagged_rows",
        "filled_cells",
    )
