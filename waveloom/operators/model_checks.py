"""Data quality checks from `checks`, applied to the model's declared tables and lookups."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from waveloom.operators.checks import (
    check_conditions,
    check_not_null,
    check_unique,
    format_key,
)
from waveloom.operators.model import SurveyModel
from waveloom.operators.relational import tagged_union, union_all
from waveloom.operators.repeats import find_duplicate_candidates
from waveloom.schemas import (
    ANSWER_MAP,
    ANSWER_TABLES,
    DECODED_ANSWERS,
    LOOKUPS,
    STAGED,
    Table,
    attribute_lookup,
)
from waveloom.sources.survey import Survey

TableWithData = tuple[Table, DataFrame]
DuplicatePrefilter = Callable[[Table, DataFrame], DataFrame]

# These tables have dozens of rows per interview, so shuffling all of their keys is too expensive.
_LONG_TABLES = (*ANSWER_TABLES, DECODED_ANSWERS.name)


def published_tables(
    model: SurveyModel, names: Iterable[str] | None = None
) -> list[TableWithData]:
    """Return the seven published tables with all their rows, or only the tables in `names`."""
    return [
        (model.tables[name], model[name])
        for name in (model.tables if names is None else names)
    ]


def keyed_tables(model: SurveyModel) -> list[TableWithData]:
    """Return the seven published tables and the decoded answers, from which the two largest are derived."""
    return [*published_tables(model), (DECODED_ANSWERS, model.decoded_answers)]


def intermediate_tables(model: SurveyModel) -> list[TableWithData]:
    """Return the intermediate tables between the raw waves and the published tables."""
    return [
        (STAGED, model.staged),
        (ANSWER_MAP, model.answer_map),
        (DECODED_ANSWERS, model.decoded_answers),
    ]


def lookup_tables(survey: Survey) -> list[TableWithData]:
    """Return the manually maintained lookups, conformed to their schemas, with one per demographic attribute."""
    lookups = [(table, survey[table.name]) for table in LOOKUPS]
    for attribute in survey.spec.labels:
        table = attribute_lookup(attribute)
        lookups.append(
            (table, survey["attribute_codes"].where(col("attribute_name") == attribute))
        )
    return [(table, table.conform(df)) for table, df in lookups]


def suspect_rows(table: Table, df: DataFrame) -> DataFrame:
    """Prefilter a long-format table to the rows whose key may be duplicated."""
    return find_duplicate_candidates(df, table.key)


def find_duplicate_keys(
    tables: Iterable[TableWithData], prefilter: DuplicatePrefilter = suspect_rows
) -> DataFrame:
    """Return `model, key_value, occurrences` for each key that occurs more than once in its table."""
    duplicates_by_table = {
        table.name: check_unique(
            prefilter(table, df) if table.name in _LONG_TABLES else df, table.key
        )
        for table, df in tables
    }
    return tagged_union(duplicates_by_table, "model")


def find_missing_values(tables: Iterable[TableWithData]) -> DataFrame:
    """Return `model, row_key, column_name` for each null in a required column. This also detects orphaned rows."""
    nulls_by_table = {
        table.name: check_not_null(df, table.required).select(
            col(table.key[0]).alias("row_key"), "column_name"
        )
        for table, df in tables
    }
    return tagged_union(nulls_by_table, "model")


def violations(
    tables: Iterable[TableWithData], prefilter: DuplicatePrefilter = suspect_rows
) -> DataFrame:
    """Return unique-key and not-null violations in one DataFrame: `assertion, model, key_value, ...`."""
    tables = list(tables)
    duplicates_df = find_duplicate_keys(tables, prefilter).withColumn(
        "column_name", lit(None).cast("string")
    )
    nulls_df = (
        find_missing_values(tables)
        .withColumnRenamed("row_key", "key_value")
        .withColumn("occurrences", lit(1))
    )
    return tagged_union(
        {"unique_key": duplicates_df, "not_null": nulls_df}, "assertion"
    )


def find_lookup_violations(lookups: Iterable[TableWithData]) -> DataFrame:
    """Return `problem, lookup_name, key_value` for each duplicate key, row with a required null, and invalid row."""
    lookups_df = tagged_union(
        {table.name: _normalise_lookup(table, df) for table, df in lookups},
        "lookup_name",
    )
    conditions = {
        "rows_with_nulls": col("is_complete"),
        "invalid_rows": col("is_allowed"),
    }
    duplicates_df = (
        lookups_df.groupBy("lookup_name", "key", "key_value")
        .count()
        .where(col("count") > 1)
    )
    results = [
        check_conditions(lookups_df, conditions),
        duplicates_df.withColumn("condition", lit("repeated_keys")),
    ]
    return union_all(
        df.select(col("condition").alias("problem"), "lookup_name", "key_value")
        for df in results
    )


def _normalise_lookup(table: Table, df: DataFrame) -> DataFrame:
    """Project a lookup onto a common schema so that a single aggregation can check all lookups."""
    is_complete = is_allowed = lit(True)
    for name in table.required:
        is_complete &= col(name).isNotNull()
    for name, values in table.allowed_values.items():
        is_allowed &= col(name).isin(*values)
    return df.select(
        array(*table.key).alias("key"),
        format_key(table.key).alias("key_value"),
        is_complete.alias("is_complete"),
        is_allowed.alias("is_allowed"),
    )


def find_undeclared_questions(model: SurveyModel) -> DataFrame:
    """Return questions that were answered in a wave but are missing from its plan."""
    return model.answered_questions.subtract(
        model.survey["wave_plan"].select("wave_name", "src_question_id")
    )


def find_unanswered_questions(model: SurveyModel) -> DataFrame:
    """Return planned questions that have no answers in their wave."""
    return model.planned_questions.subtract(model.answered_questions)
