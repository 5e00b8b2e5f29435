"""Data quality queries. The `check_*` queries return violations, so an empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from waveloom.analysis import answer_quality
from waveloom.analysis.sample import build_questionnaire, get_valid_respondents
from waveloom.operators import checks, decode, model_checks
from waveloom.operators.catalog import column_catalog
from waveloom.operators.model import SurveyModel
from waveloom.operators.respondents import get_latest_rows
from waveloom.operators.staging import (
    stage_attributes,
    stage_interviews,
    survey_columns,
)
from waveloom.plans.assertions import run_assertions
from waveloom.plans.publish import publish_model
from waveloom.plans.quarantine import quarantine_interviews
from waveloom.plans.workspace import regenerate_inputs, try_in_workspace
from waveloom.sources.folders import create_temp_folder
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import INPUT_SCHEMAS, Survey

# Maps each follow-up column to the parent column that triggers it, for the journey and errand questions.
FOLLOW_UPS = {
    **{f"q2_{journey}": f"q1_{journey}" for journey in range(1, 13)},
    **{f"q7_{errand}": f"q6_{errand}" for errand in range(1, 10)},
}

# Allowed published labels for each demographic attribute, regardless of provider.
ALLOWED_LABELS = {
    "gender": ["Male", "Female", "Self-described", "Withheld"],
    "age_group": [
        "17 to 26",
        "27 to 36",
        "37 to 46",
        "47 to 56",
        "57 to 66",
        "67 to 76",
        "77 and up",
    ],
    "ethnicity": [
        *(f"Heritage {letter}" for letter in "ABCDEFGHIJKLMNOP"),
        "Unlisted heritage",
        "Withheld",
    ],
    "qualification": [f"Schooling tier {tier}" for tier in range(1, 10)],
    "government_office_region": [
        "Ambrel Quay",
        "Brackmoor Fen",
        "Côte Vellune",
        "Dunnowick",
        "Eskerreach",
        "Fallowmere Isles",
        "Gannetholm",
        "Hithergate",
        "Ivel Sound",
        "Jorrow Downs",
        "Kelpmarket",
        "Løvenskar",
    ],
    "is_english_main_language": ["Main language", "Further language", "Withheld"],
}


def _with_allowed_labels(spark: SparkSession, data_dir: str) -> Survey:
    rows = (
        (attribute, label)
        for attribute, labels in ALLOWED_LABELS.items()
        for label in labels
    )
    return Survey(
        spark,
        data_dir,
        allowed_labels=create_dataframe(spark, rows, INPUT_SCHEMAS["allowed_labels"]),
    )


def _stored_model(spark: SparkSession, data_dir: str) -> SurveyModel:
    return SurveyModel(Survey(spark, data_dir)).stored_at(
        f"{create_temp_folder(spark, 'checks')}/interviews"
    )


def run_assertion_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine standard assertions against a single model build and return the violation count for each."""
    return run_assertions(
        Survey(spark, data_dir),
        create_temp_folder(spark, "assertions"),
        standard_only=True,
    ).summary


def compare_workspace_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a regenerated column list and wave plan in a workspace, and diff against production."""
    survey = _with_allowed_labels(spark, data_dir)
    production_store = publish_model(
        survey, f"{create_temp_folder(spark, 'builds')}/model"
    )
    return try_in_workspace(
        production_store, regenerate_inputs(survey), "regenerated"
    ).differences


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the published tables and the decoded answers."""
    return model_checks.find_duplicate_keys(
        model_checks.keyed_tables(_stored_model(spark, data_dir))
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the published tables, including unresolved foreign keys."""
    return model_checks.find_missing_values(
        model_checks.published_tables(_stored_model(spark, data_dir))
    )


def check_intermediate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and missing values in the staged interviews, answer map and decoded answers."""
    return model_checks.violations(
        model_checks.intermediate_tables(_stored_model(spark, data_dir))
    )


def check_attribute_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demographic lookup rows whose label is not allowed for their attribute."""
    survey = _with_allowed_labels(spark, data_dir)
    return checks.check_attribute_labels(
        survey["attribute_codes"], survey["allowed_labels"]
    )


def check_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demographic codes outside their allowed values."""
    return checks.check_code_domains(
        stage_attributes(Survey(spark, data_dir)["raw_waves"])
    )


def check_measure_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-numeric weight and quartile values, which would fail a strict build."""
    return checks.check_measure_casts(Survey(spark, data_dir)["raw_waves"])


def check_wave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves whose row count differs from the expected count in their delivery notes."""
    survey = Survey(spark, data_dir)
    return checks.check_wave_counts(survey["raw_waves"], survey["delivery_notes"])


def check_expected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master columns missing from every wave, and wave columns missing from the master list."""
    survey = Survey(spark, data_dir)
    return checks.check_columns(
        column_catalog(survey["wave_columns"], survey.roles.reserved),
        survey.roles.master,
    )


def check_undeclared_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions that were answered in a wave but are not in its plan."""
    return model_checks.find_undeclared_questions(SurveyModel(Survey(spark, data_dir)))


def check_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned questions with no answers in their wave."""
    return model_checks.find_unanswered_questions(SurveyModel(Survey(spark, data_dir)))


def answered_wave_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions answered in each registered wave."""
    return SurveyModel(Survey(spark, data_dir)).answered_questions


def planned_wave_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered questions planned for each published wave."""
    return SurveyModel(Survey(spark, data_dir)).planned_questions


def latest_row_per_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the most recently loaded row per respondent, with the number of rows received."""
    staged_df = stage_attributes(
        Survey(spark, data_dir)["raw_waves"], keep=["loaded_at"]
    )
    output_columns = [
        "survey_response_id",
        "wave_name",
        "src_response_id",
        "loaded_at",
        "weight",
    ]
    return get_latest_rows(staged_df.select(*output_columns)).select(
        *output_columns, "copies"
    )


def screen_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined interviews separately, and count both by wave and verdict."""
    survey = Survey(spark, data_dir)
    raw_df = survey["raw_waves"]
    answer_columns = [
        name
        for name in survey_columns(raw_df)
        if name not in survey.spec.source_columns
    ]
    valid_df, quarantined_df = quarantine_interviews(
        stage_interviews(raw_df, answer_columns), create_temp_folder(spark, "screen")
    )
    return (
        valid_df.unionByName(quarantined_df)
        .groupBy("wave_name", "verdict")
        .agg(count("*").alias("row_count"))
    )


def unmapped_answer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer values dropped during decoding, by wave, column and reason."""
    survey = Survey(spark, data_dir)
    return decode.unmapped_values(
        decode.unpivot_answers(survey["raw_waves"], survey.roles.answers),
        survey["codebook"],
    )


def choice_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and in which waves each option was selected, including options never selected."""
    survey = Survey(spark, data_dir)
    raw_df = survey["raw_waves"]
    questionnaire = build_questionnaire(survey)
    interviews_df = stage_attributes(raw_df, keep=[questionnaire.selected_in(raw_df)])
    return answer_quality.count_choices(
        interviews_df, questionnaire, survey["codebook"]
    )


def single_choice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents with more than one answer to a single-choice question."""
    survey = Survey(spark, data_dir)
    raw_df = survey["raw_waves"]
    single_choice_questions = build_questionnaire(survey).of_type("single")
    return answer_quality.find_conflicting_answers(
        stage_attributes(raw_df, keep=[single_choice_questions.selected_in(raw_df)]),
        single_choice_questions,
    )


def follow_up_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each follow-up was answered by exactly the respondents who selected its parent option."""
    return answer_quality.audit_routing(
        Survey(spark, data_dir)["raw_waves"], FOLLOW_UPS
    )


def straightlining_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents who gave the same code to every row of a question grid."""
    survey = Survey(spark, data_dir)
    grid_questions = answer_quality.get_grid_questions(build_questionnaire(survey))
    return answer_quality.find_straightliners(
        get_valid_respondents(survey, grid_questions), grid_questions
    )


def copied_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews within a wave that have identical answers but different IDs."""
    survey = Survey(spark, data_dir)
    questionnaire = build_questionnaire(survey)
    return answer_quality.find_duplicate_interviews(
        get_valid_respondents(survey, questionnaire), questionnaire
    )
