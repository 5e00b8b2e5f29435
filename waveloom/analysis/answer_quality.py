"""Response quality checks for straightlining, duplicates, conflicting answers, routing errors and unused options."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    inline_outer,
    sha2,
    size,
    sort_array,
    unhex,
    when,
    zeroifnull,
)

from waveloom.functions.columns import columns_to_array, string_array_literal
from waveloom.functions.text import blank_to_null, unicode_trim
from waveloom.functions.waves import wave_number
from waveloom.operators.questionnaire import Questionnaire, explode_computed_array
from waveloom.operators.relational import join_groups
from waveloom.operators.respondents import flag_id_problems, drop_null_ids
from waveloom.operators.staging import wave_name_column
from waveloom.sources.folders import materialise


def count_choices(
    interviews_df: DataFrame, questionnaire: Questionnaire, codebook_df: DataFrame
) -> DataFrame:
    """Return every codebook row with its selection count, wave count, and first and last wave selected."""
    counts_df = (
        explode_computed_array(interviews_df, "choices", "choice", "wave_name")
        .groupBy("choice", "wave_name")
        .count()
        .groupBy("choice")
        .agg(
            F.sum("count").alias("selections"),
            collect_set(wave_number("wave_name")).alias("waves"),
        )
        .withColumn("choice", questionnaire.describe("choice"))
        .select("choice.*", "selections", "waves")
        .withColumnRenamed("selection_value", "choice_value")
    )
    join_keys = ["src_question_id", "src_column_name", "choice_value"]
    return codebook_df.join(counts_df, join_keys, "left").select(
        *join_keys,
        "choice_text",
        zeroifnull("selections").alias("selections"),
        zeroifnull(array_size("waves")).cast("bigint").alias("waves"),
        array_min("waves").alias("first_wave"),
        array_max("waves").alias("last_wave"),
    )


def find_conflicting_answers(
    interviews_df: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Find respondents with multiple labels for one question, within an interview or across duplicates.

    Only the few interviews that could contain a conflict are unpivoted and shuffled.
    """
    options = questionnaire.options
    has_row_conflict = size(options.among("choices")) > size(
        questionnaire.questions.among("choices")
    )
    flagged_df = flag_id_problems(drop_null_ids(interviews_df))
    candidate_options = when(
        col("id_problem").isNotNull() | has_row_conflict, options.among("choices")
    )
    labels = sort_array(collect_set("option.selection_text"))
    return (
        explode_computed_array(
            flagged_df, candidate_options, "option", "survey_response_id"
        )
        .withColumn("option", options.describe("option"))
        .groupBy("survey_response_id", "option.src_question_id")
        .agg(
            size(labels).cast("bigint").alias("label_count"),
            array_join(labels, "|").alias("labels"),
        )
        .where(col("label_count") > 1)
    )


def audit_routing(raw_df: DataFrame, follow_ups: Mapping[str, str]) -> DataFrame:
    """Count skip-logic violations by wave: follow-ups skipped when eligible or answered when ineligible.

    `follow_ups` maps each follow-up column to the checkbox column that triggers it.
    """
    routing_cells = arrays_zip(
        string_array_literal(follow_ups).alias("follow_up_column"),
        columns_to_array(raw_df, list(follow_ups.values())).alias("tick"),
        columns_to_array(raw_df, list(follow_ups)).alias("answer"),
    )
    is_eligible = col("eligible")
    is_answered = col("answered")
    return (
        raw_df.select(wave_name_column(raw_df), routing_cells.alias("cells"))
        .select("wave_name", inline_outer("cells"))
        .withColumns(
            {
                "eligible": unicode_trim(col("tick")).eqNullSafe("1"),
                "answered": blank_to_null(col("answer")).isNotNull(),
            }
        )
        .groupBy("wave_name", "follow_up_column")
        .agg(
            count_if(is_eligible).alias("eligible_rows"),
            count_if(is_eligible & ~is_answered).alias("skipped_rows"),
            count_if(is_answered & ~is_eligible).alias("intruding_rows"),
        )
        .where(col("eligible_rows") + col("intruding_rows") > 0)
    )


def get_grid_questions(questionnaire: Questionnaire) -> Questionnaire:
    """Return the single-choice questions that belong to a question group."""
    return questionnaire.of_type("single").where(
        lambda choice: bool(choice.question_group_text)
    )


def find_straightliners(
    respondents_df: DataFrame, grid_questions: Questionnaire, min_questions: int = 5
) -> DataFrame:
    """Find respondents who answered at least `min_questions` questions in a grid, all with the same code."""
    question_groups = grid_questions.grouped_by("question_group_text")
    codes = grid_questions.grouped_by("selection_value")
    grid_choices = F.filter(
        "choices", lambda choice: question_groups.of_choice(choice) == col("grid")
    )
    distinct_codes = codes.among("in_grid")
    return (
        explode_computed_array(
            respondents_df,
            question_groups.among("choices"),
            "grid",
            "survey_response_id",
            "wave_name",
            "choices",
        )
        .withColumn("in_grid", grid_choices)
        .where(size(distinct_codes) == 1)
        .select(
            "survey_response_id",
            question_groups.describe("grid").question_group_text.alias(
                "question_group_text"
            ),
            "wave_name",
            size(grid_questions.questions.among("in_grid"))
            .cast("bigint")
            .alias("questions_answered"),
            codes.describe(get(distinct_codes, 0)).selection_value.alias(
                "selection_value"
            ),
        )
        .where(col("questions_answered") >= min_questions)
    )


def find_duplicate_interviews(
    respondents_df: DataFrame, questionnaire: Questionnaire, min_answers: int = 20
) -> DataFrame:
    """Find respondents whose decoded answers are identical to another respondent's in the same wave.

    Interviews are grouped by a SHA-256 digest of their answers to avoid pairwise comparison. Those
    with fewer than `min_answers` answers are ignored, since short interviews can match by chance.
    """
    cells = questionnaire.grouped_by("src_column_name", "selection_value")
    digest = unhex(sha2(concat("wave_name", col("cells").cast("string")), 256))
    patterns_df = materialise(
        respondents_df.withColumn("cells", cells.among("choices")).select(
            "survey_response_id",
            "wave_name",
            size("cells").cast("bigint").alias("pattern_size"),
            digest.alias("pattern"),
        ),
        "patterns",
    ).where(col("pattern_size") >= min_answers)
    duplicate_groups_df = (
        patterns_df.groupBy("pattern")
        .agg(
            F.min("survey_response_id").alias("group_id"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    return (
        join_groups(patterns_df, duplicate_groups_df, ["pattern"], "group_size")
        .where(col("group_id").isNotNull())
        .select(
            "survey_response_id", "wave_name", "group_id", "group_size", "pattern_size"
        )
    )
