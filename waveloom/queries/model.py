"""Queries that stage, decode and publish the raw waves."""

from pyspark.sql import DataFrame, SparkSession

from waveloom.operators import decode
from waveloom.operators.checks import check_measure_casts
from waveloom.operators.model import SurveyModel
from waveloom.operators.model_checks import find_duplicate_keys
from waveloom.operators.staging import stage_interviews
from waveloom.plans import assertions, retire
from waveloom.plans.publish import publish_model, summarise_model
from waveloom.plans.reporting import publish_report
from waveloom.queries.display import format_row
from waveloom.schemas import ANSWER_MAP
from waveloom.sources.folders import write_check_findings, create_temp_folder
from waveloom.sources.survey import Survey

RETIRED_QUESTION = "q13"


def _publish(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return publish_model(
        Survey(spark, data_dir), create_temp_folder(spark, "model"), [table_name]
    )[table_name]


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten manually maintained lookups as typed tables and return violation counts for each."""
    return assertions.load_lookups(
        Survey(spark, data_dir), create_temp_folder(spark, "lookups")
    )


def stage_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and key every interview, and concatenate its answers into a single string."""
    survey = Survey(spark, data_dir)
    raw_df = survey["raw_waves"]
    answer_columns = survey.roles.answers
    write_check_findings(
        check_measure_casts(raw_df),
        f"{create_temp_folder(spark, 'staging')}/unreadable_measures",
    )
    staged_df = stage_interviews(raw_df, answer_columns)
    return staged_df.select(
        "survey_response_id",
        "survey_wave_id",
        "wave_name",
        "src_response_id",
        "weight",
        "imd_quartile_country",
        "gender_code",
        "age_code",
        "qualification_code",
        "government_office_region_code",
        "ethnicity_code",
        "is_english_main_language_code",
        "employmentstatus",
        "socioeconomicgrade",
        format_row(staged_df, answer_columns).cells.alias("answers"),
    )


def unpivot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the answer columns into one row per non-blank cell, without decoding the values."""
    survey = Survey(spark, data_dir)
    return decode.unpivot_answers(survey["raw_waves"], survey.roles.answers).select(
        "survey_response_id", *decode.CELL_KEY
    )


def answer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from source column and answer code to question and label."""
    answer_map_df = SurveyModel(Survey(spark, data_dir)).answer_map
    write_check_findings(
        find_duplicate_keys([(ANSWER_MAP, answer_map_df)]),
        f"{create_temp_folder(spark, 'answer-map')}/repeated_keys",
    )
    return answer_map_df.select(
        "question_id", *decode.CELL_KEY, "selection_text", "question_type"
    )


def decode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per option selected in each interview."""
    return SurveyModel(Survey(spark, data_dir)).decoded_answers.select(
        "survey_response_id",
        "src_question_response_column_name",
        "question_id",
        "question_type",
        "selection_value",
        "selection_text",
    )


def labelled_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selections table without any writes or shuffles."""
    return SurveyModel(Survey(spark, data_dir))["question_response_selections"]


def publish_survey_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the waves that have data, with provider and fieldwork dates."""
    return _publish(spark, data_dir, "survey_waves")


def publish_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every interview with its weight and demographic labels."""
    return _publish(spark, data_dir, "survey_responses")


def publish_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registered questions with their keys."""
    return _publish(spark, data_dir, "questions")


def publish_question_response_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every option offered for each question."""
    return _publish(spark, data_dir, "question_response_choices")


def publish_survey_wave_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the planned questions for each wave."""
    return _publish(spark, data_dir, "survey_wave_questions")


def publish_question_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per respondent and answered question."""
    return _publish(spark, data_dir, "question_responses")


def publish_question_response_selections(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Publish every option that each respondent selected."""
    return _publish(spark, data_dir, "question_response_selections")


def rebuild_survey_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven tables and return the row count, key counts and key checksum of each."""
    return summarise_model(
        publish_model(Survey(spark, data_dir), create_temp_folder(spark, "model"))
    )


def retire_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, delete one question, and return each table's row count, key counts and key checksum."""
    survey = Survey(spark, data_dir)
    store = publish_model(survey, create_temp_folder(spark, "model"))
    retire.retire_question(store, survey, RETIRED_QUESTION)
    return summarise_model(store)


def flatten_survey_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model and a denormalised report joining each selection to its respondent, question and wave."""
    return publish_report(
        publish_model(Survey(spark, data_dir), create_temp_folder(spark, "model"))
    ).selections
