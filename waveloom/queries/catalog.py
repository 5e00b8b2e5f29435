"""Queries about the schemas and sizes of the wave tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from waveloom.functions.waves import wave_number
from waveloom.operators import catalog, profile, staging
from waveloom.sources.survey import Survey


def _build_catalog(survey: Survey) -> DataFrame:
    return catalog.column_catalog(survey["wave_columns"], survey.roles.reserved)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-reserved columns of every wave table, in lower case."""
    return _build_catalog(Survey(spark, data_dir))


def columns_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave table's non-reserved column names as a sorted list, with the column count."""
    return catalog.columns_by_table(column_catalog(spark, data_dir)).select(
        "table_name",
        array_join("columns", ",").alias("columns"),
        size("columns").cast("bigint").alias("column_count"),
    )


def master_column_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master column list derived from the wave schemas, as formatted text."""
    return catalog.column_manifest(column_catalog(spark, data_dir))


def wave_plan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each wave's column and question tuples as text, for review before adding them to the wave plan."""
    survey = Survey(spark, data_dir)
    return catalog.wave_manifest(_build_catalog(survey), survey["codebook"])


def infer_wave_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each wave's questions from its columns, and flag whether they are in the wave plan."""
    survey = Survey(spark, data_dir)
    return catalog.infer_wave_questions(
        _build_catalog(survey), survey["codebook"], survey["wave_plan"]
    )


def schema_drift_between_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that each wave added or dropped relative to the previous wave."""
    return catalog.schema_drift(column_catalog(spark, data_dir))


def wave_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded interviews per wave, ordered by wave number."""
    return staging.wave_row_counts(Survey(spark, data_dir)["raw_waves"]).orderBy(
        wave_number("wave_name")
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every column of every source table as always, sometimes or never null."""
    survey = Survey(spark, data_dir)
    return profile.null_profile(survey["raw_waves"], survey["wave_columns"])


def null_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the always-null, mixed and never-null columns in each source table."""
    return profile.null_profile_summary(column_null_profile(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per wave table and column."""
    return profile.column_cardinality(Survey(spark, data_dir)["raw_waves"])
