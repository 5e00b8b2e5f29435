"""Upsert late and corrected interviews into a table with one current row per respondent."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, isnull, lit

from waveloom.functions.columns import string_array_literal
from waveloom.functions.waves import extract_table_name
from waveloom.operators.delivery import Delivery
from waveloom.operators.relational import deduplicate_by_key
from waveloom.operators.respondents import get_latest_rows, drop_null_ids
from waveloom.operators.staging import stage_attributes
from waveloom.plans.ingest import repair_delivery, write_report
from waveloom.sources.clean_csv import align_cells, expand_cells_to_columns
from waveloom.sources.folders import store
from waveloom.sources.respondent_table import RespondentTable
from waveloom.spec import STANDARD_SPEC, IngestRules, SurveySpec


class MergeResult(NamedTuple):
    """The `action` applied to each delivered id, the locations of null-id records, and the per-export report."""

    actions: DataFrame
    without_key: DataFrame
    report: DataFrame


def store_respondents(
    raw_df: DataFrame, folder: str, spec: SurveySpec = STANDARD_SPEC
) -> RespondentTable:
    """Write the staged attributes of each respondent's most recently loaded interview."""
    latest_df = get_latest_rows(stage_attributes(raw_df, spec, ["loaded_at"])).drop(
        "first_loaded_at"
    )
    table = RespondentTable(raw_df.sparkSession, folder, latest_df.schema)
    table.replace(latest_df)
    return table


def merge_exports(
    table: RespondentTable,
    input_folder: str,
    output_folder: str,
    rules: IngestRules,
    spec: SurveySpec = STANDARD_SPEC,
) -> MergeResult:
    """Upsert the interviews in a folder of exports into a table created by `store_respondents`.

    Records are deduplicated by id, keeping the last record of the latest delivery. That record overwrites
    the entire stored row, including with nulls. No rows are deleted. Reports are written to `output_folder`.
    """
    repair = repair_delivery(
        Delivery.from_folder(table.spark, input_folder),
        rules,
        f"{output_folder}/repairs",
    )
    table_name = extract_table_name("file_path").alias("table_name")
    layouts_df = repair.layouts.select(
        "*", table_name, string_array_literal(spec.source_columns).alias("columns")
    )
    location_cols = ["file_path", "line_no"]
    aligned_df = align_cells(repair.records.select("*", table_name), layouts_df)
    raw_df = expand_cells_to_columns(
        aligned_df,
        spec.source_columns,
        keep={name: name for name in ("table_name", *location_cols)},
    )
    staged_df = store(
        stage_attributes(raw_df, spec, location_cols), f"{output_folder}/staged"
    )

    latest_df = deduplicate_by_key(
        drop_null_ids(staged_df),
        ["survey_response_id"],
        location_cols,
        copies=count("*"),
    )
    existing_ids_df = table.read().select(
        "survey_response_id", lit("updated").alias("action")
    )
    changes_df = store(
        latest_df.join(existing_ids_df, "survey_response_id", "left")
        .fillna({"action": "inserted"})
        .withColumn("loaded_at", current_timestamp()),
        f"{output_folder}/changes",
    )
    table.upsert(changes_df)
    write_report(repair.report, f"{output_folder}/report")
    null_key_df = store(
        staged_df.where(isnull("survey_response_id")).select(*location_cols),
        f"{output_folder}/without_key",
    )
    return MergeResult(
        changes_df.select("survey_response_id", "action"), null_key_df, repair.report
    )
