"""The seven published tables and their intermediate stages, as DataFrames.

    raw waves -- interviews -+- survey_responses
          |                  +- question_responses
          |                  +- decoded answers -- question_response_selections
          +- survey_waves -+- survey_wave_questions
    questions -------------+- question_response_choices

Every surrogate key is a hash of natural keys, so child rows compute their foreign keys without a join.
"""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif

from waveloom.functions.keys import (
    hash_key,
    question_response_key,
    respondent_key,
    selection_key,
)
from waveloom.operators import decode
from waveloom.operators.questionnaire import Questionnaire, explode_computed_array
from waveloom.operators.respondents import flag_id_problems, drop_null_ids
from waveloom.operators.staging import (
    label_attributes,
    stage_attributes,
    wave_row_counts,
)
from waveloom.schemas import model_tables
from waveloom.session import store_with_shuffle_cleanup
from waveloom.sources.survey import Survey


def survey_waves(raw: DataFrame, wave_registry: DataFrame) -> DataFrame:
    """Return the waves that have rows. Name, provider and dates are null for unregistered waves."""
    waves = wave_row_counts(raw).join(
        wave_registry, col("wave_name") == col("name"), "left"
    )
    return waves.select(
        hash_key("wave_name").alias("survey_wave_id"),
        "name",
        "provider",
        "start_date",
        "end_date",
    )


def questions(question_registry: DataFrame) -> DataFrame:
    """Return every registered question with its surrogate key. Empty group text becomes null."""
    return question_registry.select(
        hash_key("src_question_id").alias("question_id"),
        "src_question_id",
        nullif("question_group_text", lit("")).alias("question_group_text"),
        "question_text",
        "question_type",
    )


def question_response_choices(codebook: DataFrame, questions: DataFrame) -> DataFrame:
    """Return every answer choice, keyed by question and label. Both keys are null for unregistered questions."""
    return codebook.join(questions, "src_question_id", "left").select(
        hash_key("question_id", "choice_text").alias("question_response_choice_id"),
        "question_id",
        "choice_text",
        "choice_value",
    )


def survey_wave_questions(
    wave_plan: DataFrame, survey_waves: DataFrame, questions: DataFrame
) -> DataFrame:
    """Map the wave plan to surrogate keys. Unpublished waves and unregistered questions produce null keys."""
    return (
        wave_plan.join(survey_waves, col("wave_name") == col("name"), "left")
        .join(questions, "src_question_id", "left")
        .select(
            hash_key("survey_wave_id", "question_id").alias("survey_wave_question_id"),
            "survey_wave_id",
            "question_id",
        )
    )


def question_response_selections(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per selection, with a foreign key to its question response."""
    return decoded.select("*", question_response_key()).select(
        selection_key(),
        "question_response_id",
        "src_question_response_column_name",
        "selection_text",
        *extra_columns
    )


class SurveyModel:
    """Data model for one survey. `model[name]` returns a published table; answers are decoded within each row."""

    def __init__(self, survey: Survey) -> None:
        self.survey = survey
        self.tables = model_tables(survey.spec)

    def __getitem__(self, name: str) -> DataFrame:
        df = (
            self._responses(lit(None).cast("string"))
            if name == "question_responses"
            else self.by_wave(name)
        )
        return self.tables[name].conform(df)

    def by_wave(self, name: str) -> DataFrame:
        """Return a table as it is passed to the store, with `wave_name` on rows derived from interviews."""
        return getattr(self, self.tables[name].name)

    @cached_property
    def answer_map(self) -> DataFrame:
        return decode.answer_map(
            self.survey["codebook"], self.survey["question_registry"]
        )

    @cached_property
    def questionnaire(self) -> Questionnaire:
        return Questionnaire.of(
            decode.filter_decodable(self.answer_map, self.survey.roles.answers)
        )

    @cached_property
    def staged(self) -> DataFrame:
        """Each interview's keys, measures and codes."""
        return stage_attributes(self.survey["raw_waves"], self.survey.spec)

    @cached_property
    def interviews(self) -> DataFrame:
        """`staged` with each interview's `choices`."""
        raw = self.survey["raw_waves"]
        return stage_attributes(
            raw, self.survey.spec, [self.questionnaire.selected_in(raw)]
        )

    @cached_property
    def marked_interviews(self) -> DataFrame:
        """`interviews` with an `id_problem` column."""
        return flag_id_problems(self.interviews)

    def stored_at(self, path: str, answers_only: bool = False) -> Self:
        """Materialise the interviews at `path` and return a model backed by them.

        This way the wide raw table is decoded only once. The narrow interview rows are rebalanced by wave,
        and the much larger tables derived from them inherit that clustering. With `answers_only`, only the
        columns needed for responses and selections are stored.
        """
        model = type(self)(self.survey)
        model.questionnaire = self.questionnaire
        # The two hex keys would take more space than all other columns combined, and are cheap to recompute.
        df = self.marked_interviews.drop("survey_response_id", "survey_wave_id")
        if answers_only:
            df = df.select("wave_name", "src_response_id", "choices", "id_problem")
        if len(self.questionnaire.choices) <= 1 << 15:
            df = df.withColumn("choices", col("choices").cast("array<smallint>"))
        materialised = (
            store_with_shuffle_cleanup(
                df.hint("rebalance", "wave_name"), path, compression="zstd"
            )
            .withColumn("choices", col("choices").cast("array<int>"))
            .select(
                respondent_key(), hash_key("wave_name").alias("survey_wave_id"), "*"
            )
        )
        model.staged = model.interviews = model.marked_interviews = materialised
        return model

    @cached_property
    def decoded_answers(self) -> DataFrame:
        """One row per selected option, with the staged attributes and every field of its choice."""
        attribute_columns = self.interviews.drop("choices").columns
        return (
            explode_computed_array(
                self.interviews, "choices", "choice", *attribute_columns
            )
            .withColumn("choice", self.questionnaire.describe("choice"))
            .select(*attribute_columns, "choice.*")
            .withColumnRenamed("src_column_name", "src_question_response_column_name")
        )

    @cached_property
    def survey_waves(self) -> DataFrame:
        return survey_waves(self.survey["raw_waves"], self.survey.waves)

    @cached_property
    def survey_responses(self) -> DataFrame:
        survey = self.survey
        return label_attributes(
            self.staged, survey.waves, survey["attribute_codes"], survey.spec
        )

    @cached_property
    def questions(self) -> DataFrame:
        return questions(self.survey["question_registry"])

    @cached_property
    def question_response_choices(self) -> DataFrame:
        return question_response_choices(self.survey["codebook"], self.questions)

    @cached_property
    def survey_wave_questions(self) -> DataFrame:
        return survey_wave_questions(
            self.survey["wave_plan"], self.survey_waves, self.questions
        )

    @cached_property
    def question_responses(self) -> DataFrame:
        """Question responses by wave. Interviews with a null id are deduplicated per wave, not yet across waves."""
        return self._responses(col("wave_name"))

    def _responses(self, wave: Column) -> DataFrame:
        """Build the distinct question responses. Interviews with a unique id skip the deduplication shuffle."""
        question_lookup = self.questionnaire.questions

        def explode_questions(condition: Column) -> DataFrame:
            key_columns = ("survey_response_id", wave.alias("wave_name"))
            return explode_computed_array(
                self.marked_interviews.where(condition),
                question_lookup.among("choices"),
                "question",
                *key_columns
            )

        return (
            explode_questions(isnull("id_problem"))
            .unionByName(explode_questions(isnotnull("id_problem")).distinct())
            .withColumn("question_id", question_lookup.describe("question").question_id)
            .select(
                question_response_key(),
                "survey_response_id",
                "question_id",
                "wave_name",
            )
        )

    @cached_property
    def question_response_selections(self) -> DataFrame:
        return question_response_selections(self.decoded_answers, "wave_name")

    @cached_property
    def answered_questions(self) -> DataFrame:
        """Distinct `wave_name, src_question_id` pairs answered in registered waves by respondents with an id."""
        selected_choices = explode_computed_array(
            drop_null_ids(self.interviews), "choices", "choice", "wave_name"
        ).distinct()
        wave_questions = selected_choices.select(
            "wave_name",
            self.questionnaire.describe("choice").src_question_id.alias(
                "src_question_id"
            ),
        )
        return wave_questions.distinct().join(
            self.survey["wave_registry"], col("wave_name") == col("name"), "left_semi"
        )

    @cached_property
    def planned_questions(self) -> DataFrame:
        """Distinct `wave_name, src_question_id` pairs in the plan, for published waves and registered questions."""
        return (
            self.survey["wave_plan"]
            .join(self.survey_waves, col("wave_name") == col("name"), "left_semi")
            .join(self.questions, "src_question_id", "left_semi")
            .select("wave_name", "src_question_id")
            .distinct()
        )
