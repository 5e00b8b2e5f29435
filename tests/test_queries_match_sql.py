"""Test that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import pytest

from tests.support import assert_matches_sql, prefetch_query_results
from waveloom.queries import (
    catalog,
    catalog_sql,
    ingest,
    ingest_sql,
    model,
    model_sql,
    quality,
    quality_sql,
    results,
    results_sql,
)

QUERIES_AND_SQL = [
    (ingest.export_file_manifest, ingest_sql.EXPORT_MANIFEST),
    (ingest.profile_export_headers, ingest_sql.HEADER_PROFILE),
    (ingest.normalise_export_headers, ingest_sql.HEADER_COLUMNS),
    (ingest.preview_export_records, ingest_sql.RECORD_PREVIEW),
    (ingest.check_record_shape, ingest_sql.MALFORMED_RECORDS),
    (ingest.sensitive_text_leak_audit, ingest_sql.LEAKING_LINES),
    (ingest.quarantine_bad_records, ingest_sql.BAD_LINES),
    (ingest.write_clean_exports, ingest_sql.CLEAN_LINES),
    (ingest.ingest_wave_exports, ingest_sql.INGEST_REPORT),
    (ingest.verify_clean_exports, ingest_sql.CLEAN_EXPORT_SHAPES),
    (ingest.ingest_run_totals, ingest_sql.RUN_TOTALS),
    (ingest.ingest_status_counts, ingest_sql.STATUS_COUNTS),
    (ingest.load_wave_tables, ingest_sql.WAVE_TABLE_ROWS),
    (ingest.check_rows_preserved, ingest_sql.ROW_COUNTS_BY_STAGE),
    (ingest.ingest_quoted_exports, ingest_sql.QUOTED_RECORDS),
    (ingest.reload_corrected_waves, ingest_sql.RELOADED_TABLES),
    (ingest.merge_resent_respondents, ingest_sql.MERGED_RESPONDENTS),
    (ingest.exports_to_model, ingest_sql.DELIVERED_WAVE_TOTALS),
    (ingest.removed_column_counts, ingest_sql.REMOVED_COLUMNS),
    (ingest.jagged_rates_by_wave, ingest_sql.JAGGED_RATES),
    (ingest.most_jagged_exports, ingest_sql.MOST_JAGGED_EXPORTS),
    (model.load_lookups, model_sql.LOOKUP_SUMMARY),
    (model.stage_respondents, model_sql.STAGED_RESPONDENTS),
    (model.unpivot_answers, model_sql.UNPIVOTED_ANSWERS),
    (model.answer_map, model_sql.ANSWER_MAP),
    (model.decode_answers, model_sql.DECODED_ANSWERS),
    (model.publish_survey_waves, model_sql.SURVEY_WAVES),
    (model.publish_survey_responses, model_sql.SURVEY_RESPONSES),
    (model.publish_questions, model_sql.QUESTIONS),
    (model.publish_question_response_choices, model_sql.QUESTION_RESPONSE_CHOICES),
    (model.publish_survey_wave_questions, model_sql.SURVEY_WAVE_QUESTIONS),
    (model.publish_question_responses, model_sql.QUESTION_RESPONSES),
    (
        model.publish_question_response_selections,
        model_sql.QUESTION_RESPONSE_SELECTIONS,
    ),
    (model.rebuild_survey_model, model_sql.MODEL_SUMMARY),
    (model.retire_question, model_sql.MODEL_WITHOUT_QUESTION),
    (catalog.column_catalog, catalog_sql.COLUMN_CATALOG),
    (catalog.master_column_manifest, catalog_sql.MASTER_COLUMN_MANIFEST),
    (catalog.wave_plan_manifest, catalog_sql.WAVE_PLAN_MANIFEST),
    (catalog.infer_wave_questions, catalog_sql.INFERRED_WAVE_QUESTIONS),
    (catalog.schema_drift_between_waves, catalog_sql.SCHEMA_DRIFT),
    (catalog.wave_row_counts, catalog_sql.WAVE_ROW_COUNTS),
    (catalog.column_null_profile, catalog_sql.COLUMN_NULL_PROFILE),
    (catalog.null_profile_summary, catalog_sql.NULL_PROFILE_SUMMARY),
    (quality.run_assertion_suite, quality_sql.ASSERTION_SUMMARY),
    (quality.check_unique_keys, quality_sql.DUPLICATE_KEYS),
    (quality.check_required_values, quality_sql.MISSING_VALUES),
    (quality.check_intermediate_tables, quality_sql.INTERMEDIATE_VIOLATIONS),
    (quality.check_code_domains, quality_sql.INVALID_CODES),
    (quality.check_measure_casts, quality_sql.INVALID_MEASURES),
    (ingest.correct_published_wave, ingest_sql.CORRECTED_WAVES),
    (model.flatten_survey_model, model_sql.FLAT_SELECTIONS),
    (catalog.columns_by_table, catalog_sql.COLUMNS_BY_TABLE),
    (quality.compare_workspace_build, quality_sql.WORKSPACE_DIFFERENCES),
    (quality.check_attribute_labels, quality_sql.DISALLOWED_LABELS),
    (quality.check_wave_counts, quality_sql.WAVE_COUNT_MISMATCHES),
    (quality.check_expected_columns, quality_sql.COLUMN_DISCREPANCIES),
    (quality.check_undeclared_questions, quality_sql.UNDECLARED_QUESTIONS),
    (quality.check_unanswered_questions, quality_sql.UNANSWERED_QUESTIONS),
    (quality.answered_wave_questions, quality_sql.ANSWERED_QUESTIONS),
    (quality.planned_wave_questions, quality_sql.PLANNED_QUESTIONS),
    (quality.latest_row_per_respondent, quality_sql.LATEST_ROWS),
    (quality.screen_respondents, quality_sql.VERDICT_COUNTS),
    (quality.unmapped_answer_values, quality_sql.UNMAPPED_VALUES),
    (quality.choice_selection_counts, quality_sql.CHOICE_COUNTS),
    (quality.single_choice_conflicts, quality_sql.SINGLE_CHOICE_CONFLICTS),
    (quality.follow_up_routing_audit, quality_sql.ROUTING_AUDIT),
    (quality.straightlining_respondents, quality_sql.STRAIGHTLINERS),
    (quality.copied_interviews, quality_sql.COPIED_INTERVIEWS),
    (results.weighted_answer_shares, results_sql.WEIGHTED_SHARES),
    (results.demographic_crosstabs, results_sql.CROSSTABS),
    (results.wave_on_wave_change, results_sql.WAVE_ON_WAVE),
    (results.pooled_region_shares, results_sql.POOLED_REGION_SHARES),
    (results.question_response_rates, results_sql.RESPONSE_RATES),
    (results.scale_score_summary, results_sql.SCORE_SUMMARY),
    (results.option_co_selection, results_sql.CO_SELECTION),
    (results.question_association, results_sql.QUESTION_ASSOCIATION),
    (results.weighting_efficiency, results_sql.WEIGHTING_EFFICIENCY),
    (results.sample_composition_cube, results_sql.COMPOSITION_CUBE),
    (results.sample_against_population, results_sql.SAMPLE_AGAINST_POPULATION),
    (results.disclosure_risk_by_wave, results_sql.DISCLOSURE_RISK),
]


@pytest.fixture(scope="module")
def results_by_query(request, spark, survey_dir):
    yield from prefetch_query_results(request, spark, survey_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(results_by_query, survey_dir, query, sql):
    assert_matches_sql(results_by_query.pop(query).result(), sql, survey_dir)
