"""Build the answer map, unpivot wide coded answers into long format, and report unmapped values.

All question types are decoded the same way: by looking up the column name and cell value in the codebook.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    count,
    get,
    isnull,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from waveloom.functions.columns import columns_to_array, string_array_literal
from waveloom.functions.keys import hash_key
from waveloom.functions.text import blank_to_null
from waveloom.operators.staging import stage_attributes
from waveloom.sources.small_tables import broadcast_if_small
from waveloom.spec import QUESTION_TYPES, STANDARD_SPEC, SurveySpec

CELL_KEY = ["src_column_name", "selection_value"]


def answer_map(codebook: DataFrame, question_registry: DataFrame) -> DataFrame:
    """Join each codebook row to its question. Unregistered questions have a null id, type and group."""
    questions = question_registry.withColumn("question_id", hash_key("src_question_id"))
    return codebook.join(questions, "src_question_id", "left").select(
        "src_question_id",
        "question_id",
        "question_type",
        "question_group_text",
        "src_column_name",
        col("choice_value").alias("selection_value"),
        col("choice_text").alias("selection_text"),
    )


def filter_decodable(answer_map: DataFrame, answer_columns: Sequence[str]) -> DataFrame:
    """Filter the answer map to registered single- or multi-choice questions in `answer_columns`."""
    is_answer = array_contains(
        string_array_literal(answer_columns), col("src_column_name")
    )
    return answer_map.where(col("question_type").isin(*QUESTION_TYPES) & is_answer)


def unpivot_answers(
    raw: DataFrame, answer_columns: Sequence[str], spec: SurveySpec = STANDARD_SPEC
) -> DataFrame:
    """Return one row per non-blank answer cell, with the staged attributes, column name and trimmed value.

    Exploding one array costs the same for any number of columns, whereas `unpivot` generates a
    projection per column. Using `posexplode_outer` stops Catalyst from building the array a second
    time just to check whether it is empty.
    """
    staged = stage_attributes(
        raw, spec, [columns_to_array(raw, answer_columns).alias("cells")]
    )
    attribute_columns = staged.drop("cells").columns
    return (
        staged.select(
            *attribute_columns, posexplode_outer("cells").alias("index", "cell")
        )
        .where(col("cell").isNotNull())
        .select(
            *attribute_columns,
            get(string_array_literal(answer_columns), "index").alias("src_column_name"),
            blank_to_null(col("cell")).alias("selection_value"),
        )
        .where(col("selection_value").isNotNull())
    )


def unmapped_values(cells: DataFrame, codebook: DataFrame) -> DataFrame:
    """Summarise the values dropped by decoding, per wave, column and reason.

    A `0` in a column whose only code is `1` is an `unticked` box and is expected. An `unknown_code` or
    `unknown_column` indicates bad data or a missing codebook entry.
    """
    known_values = broadcast_if_small(
        codebook.withColumnRenamed("choice_value", "selection_value")
    )
    known_columns = codebook.groupBy("src_column_name").agg(
        bool_and(col("choice_value") == "1").alias("is_tick_box")
    )
    reason = (
        when(isnull("is_tick_box"), "unknown_column")
        .when(col("is_tick_box") & (col("selection_value") == "0"), "unticked")
        .otherwise("unknown_code")
    )
    return (
        cells.groupBy("wave_name", *CELL_KEY)
        .count()
        .join(known_values, CELL_KEY, "left_anti")
        .join(broadcast_if_small(known_columns), "src_column_name", "left")
        .groupBy("wave_name", "src_column_name", reason.alias("reason"))
        .agg(
            F.sum("count").alias("cell_count"),
            count("*").alias("distinct_values"),
            min_by("selection_value", struct(-col("count"), "selection_value")).alias(
                "commonest_value"
            ),
        )
    )
