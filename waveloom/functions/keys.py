"""Surrogate keys for the data model. Each is a hash of natural keys, so any task can compute it without a lookup.

A key is null if any of its components is null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5


def hash_key(first: Column | str, *others: Column | str) -> Column:
    """Return the lowercase hex MD5 of the components joined by `-`."""
    return md5(
        concat(first, *(part for component in others for part in (lit("-"), component)))
    )


def respondent_key() -> Column:
    """Build `survey_response_id`. It includes the wave because provider ids are only meaningful within a wave."""
    return hash_key("wave_name", "src_response_id").alias("survey_response_id")


def question_response_key() -> Column:
    """Build `question_response_id` from the respondent key and the question id."""
    return hash_key("survey_response_id", "question_id").alias("question_response_id")


def selection_key(question_id: Column | str = "question_id") -> Column:
    """Build `question_response_selection_id`. The question id and column name are joined without a separator."""
    source_key = concat(question_id, "src_question_response_column_name")
    return hash_key("question_response_id", source_key).alias(
        "question_response_selection_id"
    )
