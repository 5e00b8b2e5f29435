"""Answer co-occurrence statistics, computed from products of respondent-by-answer matrices.

Answer pairs are never exploded per respondent: each task multiplies the indicator matrix of its
rows by its transpose, and Spark sums the partial products.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import StructType

from waveloom.analysis.kernels import totals_by_pair
from waveloom.analysis.tally import OPTION, QUESTION, ItemIndex
from waveloom.functions.columns import nested_literal
from waveloom.operators.questionnaire import Questionnaire


def count_co_occurrences(
    respondents_df: DataFrame,
    by: Sequence[str],
    families: Sequence[int] | None = None,
    max_items: int = 1_024,
) -> DataFrame:
    """Count respondents and sum weights per group for each pair of indices `a <= b` that co-occur in `items`.

    `families` maps each item to a family and restricts the result to pairs in the same family. Rows are
    multiplied in chunks of at most `max_items` distinct items, which bounds memory use per task.
    """
    family_ids = None if families is None else np.array(families, dtype=np.int64)
    compute_pair_totals = partial(
        totals_by_pair, by=list(by), families=family_ids, max_items=max_items
    )
    totals_schema = StructType.fromDDL(
        "a int, b int, respondents bigint, weight double"
    )
    return (
        respondents_df.select(*by, "items", "weight")
        .mapInArrow(
            compute_pair_totals,
            StructType([*respondents_df.select(*by).schema, *totals_schema]),
        )
        .groupBy(*by, "a", "b")
        .agg(F.sum("respondents").alias("respondents"), F.sum("weight").alias("weight"))
    )


def _get_question_indices(item_index: ItemIndex) -> list[int]:
    index_by_question: dict[str, int] = {}
    return [
        index_by_question.setdefault(item["src_question_id"], len(index_by_question))
        for item in item_index.details
    ]


def compute_co_selection(
    respondents_df: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Compute, by wave, how often each pair of a question's options is selected together, and the pair's lift."""
    item_index = ItemIndex(questionnaire)
    pairs_df = count_co_occurrences(
        respondents_df.select("*", item_index.of_choices()),
        ["wave_name"],
        _get_question_indices(item_index),
    )
    item_a, item_b = col("first"), col("second")

    def marginal_weight(condition: Column, *partition_cols: str) -> Column:
        """Return an item's marginal weight, read from the diagonal (`a == b`) of the co-occurrence matrix."""
        window = Window.partitionBy("wave_name", "src_question_id", *partition_cols)
        return F.max(when(condition & (col("a") == col("b")), col("weight"))).over(
            window
        )

    weighted_base = marginal_weight(item_a.level == QUESTION)
    return (
        pairs_df.withColumns(
            {"first": item_index.describe("a"), "second": item_index.describe("b")}
        )
        .withColumn("src_question_id", item_a.src_question_id)
        .withColumn("base", weighted_base)
        .withColumns(
            {
                f"share_{side}": marginal_weight(lit(True), side) / col("base")
                for side in "ab"
            }
        )
        .where((col("a") < col("b")) & (item_b.level == OPTION))
        .withColumn("pair_share", col("weight") / col("base"))
        .select(
            "wave_name",
            "src_question_id",
            item_a.selection_text.alias("text_a"),
            item_b.selection_text.alias("text_b"),
            "respondents",
            "pair_share",
            (col("pair_share") / col("share_a") / col("share_b")).alias("lift"),
        )
    )


def compute_question_association(
    respondents_df: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Compute unweighted Pearson's chi-square and Cramer's V for each pair of questions, across all waves.

    Each pair uses only the respondents who selected exactly one label for each of the two questions.
    """
    item_index = ItemIndex(questionnaire, [OPTION])
    question_by_item = nested_literal(_get_question_indices(item_index), "array<int>")

    def is_only_label(_: Column, index: Column) -> Column:
        return (
            size(array_remove("questions", get("questions", index)))
            == size("questions") - 1
        )

    single_label_df = (
        respondents_df.select(item_index.of_choices())
        .withColumn(
            "questions", transform("items", lambda item: get(question_by_item, item))
        )
        .select(
            F.filter("items", is_only_label).alias("items"), lit(1.0).alias("weight")
        )
    )
    pair_keys = ["question_a", "question_b"]
    observed = col("weight")
    contingency_df = (
        count_co_occurrences(single_label_df, [])
        .withColumns(
            {
                f"question_{side}": item_index.describe(side).src_question_id
                for side in "ab"
            }
        )
        .where(col("a") < col("b"))
        .repartition(*pair_keys)
        .withColumns(
            {
                f"total_{side}": F.sum(observed).over(
                    Window.partitionBy(*pair_keys, side)
                )
                for side in "ab"
            }
        )
    )
    # This form of the statistic accounts for empty contingency table cells without materialising them.
    inertia = greatest(
        F.sum(observed * observed / col("total_a") / col("total_b")) - 1, lit(0.0)
    )
    min_label_count = least(size(collect_set("a")), size(collect_set("b")))
    return (
        contingency_df.groupBy(*pair_keys)
        .agg(
            F.sum("respondents").alias("respondents"),
            inertia.alias("inertia"),
            min_label_count.alias("labels"),
        )
        .where(col("labels") > 1)
        .select(
            *pair_keys,
            "respondents",
            (col("inertia") * col("respondents")).alias("chi_square"),
            sqrt(col("inertia") / (col("labels") - 1)).alias("cramers_v"),
        )
    )
