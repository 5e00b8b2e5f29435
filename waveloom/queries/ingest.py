"""Queries over delivered exports, whose lines are archived in the `export_lines` table.

Queries that load data restore the archive to a folder of files and run the real job on it. Queries
that only inspect the exports read the archive directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waveloom.functions.waves import extract_table_name
from waveloom.operators import export_checks, ingest_summary
from waveloom.operators.delivery import Delivery
from waveloom.operators.repair import (
    export_report,
    preview_records,
    repair_exports,
    with_named_cells,
)
from waveloom.operators.staging import wave_name_column
from waveloom.plans import end_to_end
from waveloom.plans.correct import correct_waves
from waveloom.plans.ingest import (
    Ingest,
    Repair,
    ingest_exports,
    reload_waves,
    repair_delivery,
)
from waveloom.plans.merge import merge_exports, store_respondents
from waveloom.plans.publish import publish_model
from waveloom.plans.quarantine import quarantine_lines
from waveloom.queries.display import format_row
from waveloom.sources.exports import list_exports, unpack_archive
from waveloom.sources.folders import create_temp_folder
from waveloom.sources.survey import Survey
from waveloom.sources.wave_tables import TABLE, WaveTables
from waveloom.spec import IngestRules


def restore_delivery_folder(survey: Survey) -> str:
    """Restore the survey's archived exports to a temporary folder and return its path."""
    folder = f"{create_temp_folder(survey.spark, 'delivery')}/exports"
    unpack_archive(survey["export_lines"], folder)
    return folder


def _load_archived_delivery(
    spark: SparkSession, data_dir: str, record_mode: str = "quoted"
) -> tuple[Delivery, IngestRules]:
    survey = Survey(spark, data_dir)
    return Delivery.from_archive(survey["export_lines"]), IngestRules(
        survey.roles.sensitive, record_mode
    )


def _run_ingest(spark: SparkSession, data_dir: str, record_mode: str) -> Ingest:
    survey = Survey(spark, data_dir)
    rules = IngestRules(survey.roles.sensitive, record_mode)
    return ingest_exports(
        spark,
        restore_delivery_folder(survey),
        create_temp_folder(spark, "ingest"),
        rules,
    )


def _line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for a dry run of a line-by-line ingest, without writing any output."""
    delivery, rules = _load_archived_delivery(spark, data_dir, "line")
    return export_report(repair_exports(delivery, rules), delivery, rules)


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wave exports in a delivery, with wave number and file size."""
    return list_exports(spark, restore_delivery_folder(Survey(spark, data_dir)))


def profile_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw header's column count, sensitive column names and duplicate column names."""
    delivery, rules = _load_archived_delivery(spark, data_dir)
    return export_checks.profile_headers(delivery, rules.sensitive)


def normalise_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique, normalised name of every export column, and whether it is sensitive."""
    delivery, rules = _load_archived_delivery(spark, data_dir)
    return export_checks.header_columns(delivery, rules.sensitive)


def preview_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of every export, with sensitive text redacted."""
    return preview_records(*_load_archived_delivery(spark, data_dir))


def check_record_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that a strict loader would reject for a wrong field count or a line break in a cell."""
    delivery = Delivery.from_archive(Survey(spark, data_dir)["export_lines"])
    return export_checks.find_malformed_records(delivery, IngestRules())


def sensitive_text_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where line-by-line parsing would leave part of a sensitive answer unredacted."""
    delivery, rules = _load_archived_delivery(spark, data_dir)
    return export_checks.find_leaking_lines(delivery, rules.sensitive)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable lines, and whether they cause their file to fail."""
    delivery = Delivery.from_archive(Survey(spark, data_dir)["export_lines"])
    return quarantine_lines(
        delivery, IngestRules(records="line"), create_temp_folder(spark, "quarantine")
    ).quarantine


def _write_clean_exports(spark: SparkSession, data_dir: str) -> tuple[Repair, str]:
    survey = Survey(spark, data_dir)
    output_folder = create_temp_folder(spark, "clean")
    delivery = Delivery.from_folder(spark, restore_delivery_folder(survey))
    repair = repair_delivery(
        delivery,
        IngestRules(survey.roles.sensitive, "line"),
        f"{output_folder}/repairs",
    )
    repair.write_csv(f"{output_folder}/clean")
    return repair, f"{output_folder}/clean"


def write_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair exports line by line, write them as clean CSV files, and return the clean lines."""
    repair, _ = _write_clean_exports(spark, data_dir)
    return repair.log.where(~col("is_skipped")).drop("block", "is_skipped")


def verify_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean CSV files, read them back, and count the records that a strict loader would still reject."""
    _, clean_folder = _write_clean_exports(spark, data_dir)
    return export_checks.verify_clean_csv(spark, clean_folder)


def ingest_wave_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports line by line into clean CSV and wave tables, and return the per-file report."""
    return _run_ingest(spark, data_dir, "line").repair.report


def load_wave_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports line by line into one table of string columns per wave, and return the stored rows."""
    tables = _run_ingest(spark, data_dir, "line").tables
    columns = tables.columns()
    df = tables.scan(columns)
    return df.select(col(TABLE).alias("table_name"), *format_row(df, columns))


def check_rows_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's row count at every stage: delivered, repaired, written and loaded."""
    return _run_ingest(spark, data_dir, "line").row_counts


def ingest_quoted_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports with multiline quoted answers, and return one row per respondent."""
    repair = _run_ingest(spark, data_dir, "quoted").repair
    return with_named_cells(repair.records, repair.delivery, repair.rules).select(
        "file_path",
        "line_no",
        extract_table_name("file_path").alias("table_name"),
        "is_jagged",
        "cells",
    )


def reload_corrected_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded waves, overwrite them with the delivery, and report the outcome for each table."""
    survey = Survey(spark, data_dir)
    output_folder = create_temp_folder(spark, "reload")
    tables = WaveTables(spark, f"{output_folder}/tables")
    tables.replace_stacked(survey["raw_waves"].drop("loaded_at"))
    return reload_waves(
        tables,
        restore_delivery_folder(survey),
        output_folder,
        IngestRules(survey.roles.sensitive, "line"),
    )


def merge_resent_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered interviews into the respondent table, and report the merge action for each row."""
    survey = Survey(spark, data_dir)
    output_folder = create_temp_folder(spark, "merge")
    table = store_respondents(survey["raw_waves"], f"{output_folder}/respondents")
    merge_result = merge_exports(
        table,
        restore_delivery_folder(survey),
        output_folder,
        IngestRules(survey.roles.sensitive),
    )
    merged_df = (
        table.read()
        .join(merge_result.actions, "survey_response_id", "left")
        .fillna({"action": "kept"})
    )
    return merged_df.select(
        "survey_response_id", "wave_name", "src_response_id", "weight", "action"
    )


def exports_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw exports to the seven published tables, and return per-wave totals."""
    survey = Survey(spark, data_dir)
    build = end_to_end.exports_to_model(
        survey, restore_delivery_folder(survey), create_temp_folder(spark, "model")
    )
    table_names_df = build.ingest.repair.report.select(
        extract_table_name("file_path").alias("table_name")
    )
    return end_to_end.wave_totals(
        build.model,
        table_names_df.select(wave_name_column(table_names_df)),
        build.suspects,
    )


def correct_published_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded waves, replace the redelivered ones, and report the outcome for each."""
    survey = Survey(spark, data_dir)
    return correct_waves(
        publish_model(survey, create_temp_folder(spark, "model")),
        survey,
        restore_delivery_folder(survey),
    ).changes


def ingest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a line-by-line ingest in one row: file, row and repair counts, and the worst and cleanest wave."""
    return ingest_summary.run_totals(_line_report(spark, data_dir))


def ingest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful exports, and failed exports by failure reason."""
    return ingest_summary.status_counts(_line_report(spark, data_dir))


def removed_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the waves and files from which each sensitive column is removed."""
    return ingest_summary.removed_columns(_line_report(spark, data_dir))


def jagged_rates_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank waves by jagged rows, meaning rows whose field count had to be repaired."""
    return ingest_summary.jagged_rates(_line_report(spark, data_dir))


def most_jagged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three export files with the most repaired rows, for follow-up with their provider."""
    return ingest_summary.top_jagged_exports(_line_report(spark, data_dir))
