"""Aggregation of respondent counts and weights for all options and question bases in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode_outer,
    row_number,
    shiftright,
    sort_array,
    transform,
    when,
)

from waveloom.functions.columns import (
    nested_literal,
    string_array_literal,
    string_structs_literal,
)
from waveloom.operators.questionnaire import Questionnaire, explode_computed_array
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import broadcast_if_small

OPTION = "option"
QUESTION = "question"
EVERYONE = "everyone"
_ITEM_FIELDS = ("level", "src_question_id", "selection_text")


class ItemIndex:
    """Integer ids for the items that a respondent counts towards: options, questions and the overall total."""

    def __init__(
        self, questionnaire: Questionnaire, levels: Sequence[str] = (OPTION, QUESTION)
    ) -> None:
        item_ids: dict[tuple, int] = {}
        self._by_level = []
        for level in levels:
            if level != EVERYONE:
                keys = (
                    (
                        level,
                        choice.src_question_id,
                        choice.selection_text if level == OPTION else None,
                    )
                    for choice in questionnaire.choices
                )
                self._by_level.append(
                    nested_literal(
                        [item_ids.setdefault(key, len(item_ids)) for key in keys],
                        "array<int>",
                    )
                )
        self._always = (
            [item_ids.setdefault((EVERYONE, None, None), len(item_ids))]
            if EVERYONE in levels
            else []
        )
        self.details = [dict(zip(_ITEM_FIELDS, key)) for key in item_ids]

    def of_choices(self) -> Column:
        """Return an `items` column with the distinct item ids that a row's `choices` count towards."""

        def lookup_items(choice_to_item: Column) -> Column:
            return transform("choices", lambda choice: get(choice_to_item, choice))

        item_arrays = [
            *map(lookup_items, self._by_level),
            nested_literal(self._always, "array<int>"),
        ]
        return array_distinct(concat(*item_arrays)).alias("items")

    def describe(self, item: Column | str) -> Column:
        """Return a struct of the item's `level`, `src_question_id` and `selection_text`."""
        return get(string_structs_literal(self.details, _ITEM_FIELDS), item)


def aggregate_items(
    respondents: DataFrame, items: ItemIndex, by: Sequence[str]
) -> DataFrame:
    """Compute `respondents`, `weight` and `squared_weight` per group and item. Supports streaming input.

    The output size is bounded by the groups and the questionnaire. Each task partially aggregates
    to that size before the shuffle, so one very large wave does not cause skew.
    """
    weight = col("weight")
    with_items = respondents.select("*", items.of_choices())
    return (
        explode_computed_array(with_items, "items", "item", *by, "weight")
        .groupBy(*by, "item")
        .agg(
            count("*").alias("respondents"),
            F.sum(weight).alias("weight"),
            F.sum(weight * weight).alias("squared_weight"),
        )
        .withColumn("item", items.describe("item"))
        .select(*by, "item.*", "respondents", "weight", "squared_weight")
    )


def aggregate_overlapping_groups(
    respondents: DataFrame,
    questionnaire: Questionnaire,
    memberships: Column,
    groups: DataFrame,
) -> DataFrame:
    """Compute `respondents` and `weight` per group and option or question. Groups with a null key are dropped.

    `memberships` is a generator expression that produces some of the group columns, one row per group that a
    respondent belongs to. Every choice is counted in each group, so groups get integer ids and the aggregation
    key is packed into a single integer. Question bases are rolled up afterwards from each respondent's first
    option in the question.
    """
    by = groups.columns
    group_id = row_number().over(Window.orderBy(*by)).cast("long")
    group_lookup = broadcast_if_small(
        materialise(groups.distinct().dropna().withColumn("group", group_id), "groups")
    )
    members = respondents.withColumn("choices", sort_array("choices")).select(
        "*", memberships
    )

    options = questionnaire.options
    questions = questionnaire.questions
    n_options = max(len(options.groups), 1)
    previous_choice = get("choices", col("place") - 1)
    is_first_in_question = ~questions.of_choice("choice").eqNullSafe(
        questions.of_choice(previous_choice)
    )
    packed_key = (
        col("group") * n_options + options.of_choice("choice")
    ) * 2 + is_first_in_question.cast("int")
    cell_totals = (
        members.join(group_lookup, by)
        .select(
            "group",
            "weight",
            "choices",
            posexplode_outer("choices").alias("place", "choice"),
        )
        .where(
            ~options.of_choice("choice").eqNullSafe(options.of_choice(previous_choice))
        )
        .groupBy(packed_key.alias("cell"))
        .agg(count("*").alias("respondents"), F.sum("weight").alias("weight"))
    )

    option = options.describe((shiftright("cell", 1) % n_options).cast("int"))
    levels = F.slice(
        string_array_literal([OPTION, QUESTION]), 1, (col("cell") % 2 + 1).cast("int")
    )
    unpacked_keys = {
        "group": expr(f"cell div {2 * n_options}"),
        "src_question_id": option.src_question_id,
        "selection_text": when(col("level") == OPTION, option.selection_text),
    }
    return (
        cell_totals.withColumn("level", explode(levels))
        .withColumns(unpacked_keys)
        .groupBy("group", *_ITEM_FIELDS)
        .agg(*(F.sum(name).alias(name) for name in ("respondents", "weight")))
        .join(group_lookup, "group")
        .select(*by, *_ITEM_FIELDS, "respondents", "weight")
    )


def compute_option_shares(item_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the option-level rows with their `share` and their question's `base_respondents` and `base_weight`."""
    question_window = Window.partitionBy(*by, "src_question_id")
    is_base = col("level") == QUESTION
    base_columns = {
        f"base_{name}": F.max(when(is_base, col(name))).over(question_window)
        for name in ("respondents", "weight")
    }
    return (
        item_totals.withColumns(base_columns)
        .where(col("level") == OPTION)
        .withColumn("share", least(col("weight") / col("base_weight"), lit(1.0)))
    )
