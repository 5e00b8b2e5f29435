"""Validate and deduplicate interviews with missing or duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from waveloom.functions.columns import quoted, select_exprs
from waveloom.functions.keys import respondent_key
from waveloom.operators.relational import join_groups, deduplicate_by_key

# `survey_response_id` is the hash of these columns. Grouping by them is equivalent and shuffles fewer bytes.
NATURAL_KEY = ["src_response_id", "wave_name"]


def drop_null_ids(staged_df: DataFrame) -> DataFrame:
    """Drop interviews whose `survey_response_id` is null."""
    return staged_df.where(
        col("src_response_id").isNotNull() & col("wave_name").isNotNull()
    )


def _with_duplicate_counts(staged_df: DataFrame) -> DataFrame:
    """Add `copies`, the row count of each duplicate id. Only the id columns are scanned to compute the counts."""
    duplicates_df = (
        drop_null_ids(staged_df)
        .groupBy(*NATURAL_KEY)
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_groups(staged_df, duplicates_df, NATURAL_KEY, size="copies")


def flag_id_problems(staged_df: DataFrame) -> DataFrame:
    """Add `id_problem`: `missing_id`, `repeated_id`, or null if the id is unique."""
    id_problem = when(isnull("survey_response_id"), "missing_id").when(
        col("copies") > 1, "repeated_id"
    )
    flagged_df = _with_duplicate_counts(staged_df).withColumn("id_problem", id_problem)
    return select_exprs(flagged_df, map(quoted, [*staged_df.columns, "id_problem"]))


def validate_interviews(staged_df: DataFrame) -> DataFrame:
    """Add `verdict`, the first status that applies: `missing_id`, `repeated_id`, `bad_weight` or `valid`."""
    weight_status = when(col("weight") > 0, "valid").otherwise("bad_weight")
    return (
        flag_id_problems(staged_df)
        .withColumn("verdict", coalesce("id_problem", weight_status))
        .drop("id_problem")
    )


def filter_valid(staged_df: DataFrame) -> DataFrame:
    """Return the rows that `validate_interviews` marks as valid."""
    return (
        _with_duplicate_counts(drop_null_ids(staged_df))
        .where(isnull("copies") & (col("weight") > 0))
        .drop("copies")
    )


def get_latest_rows(staged_df: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each respondent, breaking ties by highest weight.

    `first_loaded_at` and `copies` are aggregated over all rows with the same id. Rows without an id are dropped.
    """
    return merge_latest_rows(
        drop_null_ids(staged_df).withColumns(
            {"first_loaded_at": col("loaded_at"), "copies": lit(1)}
        )
    )


def merge_latest_rows(partial_results: DataFrame) -> DataFrame:
    """Merge the unioned `get_latest_rows` results of several batches into the latest row for each respondent."""
    latest_df = deduplicate_by_key(
        partial_results.drop("survey_response_id"),
        NATURAL_KEY,
        order_by=["loaded_at", "weight"],
        first_loaded_at=F.min("first_loaded_at"),
        copies=F.sum("copies"),
    )
    return latest_df.select(respondent_key(), "*")
