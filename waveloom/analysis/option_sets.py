"""Option set analysis: incremental reach (TURF) and frequent itemset mining."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
)

from waveloom.analysis.kernels import item_bitmaps, totals_by_extension
from waveloom.operators.questionnaire import Questionnaire, options_by_question
from waveloom.operators.relational import union_all
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import (
    broadcast_if_small,
    collect_bounded,
    create_dataframe,
)

_ALL_OPTIONS = -1
_SETS_PER_BUNDLE = 5_000
# Bitmap rows are megabytes in size and expensive to process, so small row groups limit the rows per task.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def rank_by_incremental_reach(
    respondents: DataFrame, questionnaire: Questionnaire, picks: int = 5
) -> DataFrame:
    """Greedily rank each question's options by incremental weighted reach.

    Respondents are pre-aggregated by distinct option set. Each pick is then a single aggregation
    over those sets, covering all questions. Ties are broken by label in code point order.
    """
    options = questionnaire.options
    questions = questionnaire.questions
    unreached = materialise(
        options_by_question(respondents, questionnaire, "weight")
        .groupBy("question", "options")
        .agg(count("*").alias("respondents"), F.sum("weight").alias("weight")),
        "option-sets",
    )

    rows, base_weights, reached_weights = [], {}, {}
    for pick_no in range(1, picks + 1):
        gains = (
            unreached.withColumn(
                "option", explode(array_append("options", _ALL_OPTIONS))
            )
            .groupBy("question", "option")
            .agg(
                F.sum("respondents").alias("respondents"),
                F.sum("weight").alias("weight"),
            )
        )
        candidates = collect_bounded(
            gains, len(options.groups) + len(questions.groups), "options"
        )
        best_gains = {}
        for gain in sorted(
            candidates, key=lambda gain: (-round(gain.weight, 6), gain.option)
        ):
            if gain.option == _ALL_OPTIONS:
                base_weights.setdefault(gain.question, gain.weight)
            else:
                best_gains.setdefault(gain.question, gain)
        if not best_gains:
            break
        for question, gain in best_gains.items():
            reached_weights[question] = reached_weights.get(question, 0.0) + gain.weight
            option = options.groups[gain.option]
            reach = min(reached_weights[question] / base_weights[question], 1.0)
            rows.append(
                (
                    option["src_question_id"],
                    pick_no,
                    option["selection_text"],
                    gain.respondents,
                    reach,
                )
            )
        unreached = unreached.where(
            ~arrays_overlap(
                "options", lit([gain.option for gain in best_gains.values()])
            )
        )

    schema = "src_question_id string, pick_no int, selection_text string, new_respondents bigint, reach double"
    return create_dataframe(respondents.sparkSession, rows, schema)


def find_frequent_itemsets(
    respondents: DataFrame,
    questionnaire: Questionnaire,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return every set of answer columns selected by at least `min_support` of all respondents.

    Itemsets are mined level by level, as in Apriori. Each task counts candidates against bitmaps of its own
    respondents, so only counts are shuffled and the itemsets stay distributed.
    """
    columns = questionnaire.grouped_by("src_column_name")
    baskets = materialise(
        respondents.select(columns.among("choices").alias("items")), "baskets"
    )
    basket_count = max(baskets.count(), 1)
    min_count = max(math.ceil(basket_count * min_support), 1)
    item_count = len(columns.groups)
    is_frequent = col("respondents") >= min_count
    bitmap_blocks = baskets.mapInArrow(
        partial(item_bitmaps, item_count=item_count), "bitmaps binary"
    )
    bitmap_blocks = materialise(bitmap_blocks, "bitmaps", **_SMALL_ROW_GROUP_OPTIONS)

    singletons = (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("respondents"))
    )
    itemsets_by_size = [
        materialise(
            singletons.where(is_frequent).select(
                array("item").alias("items"), "respondents"
            ),
            "sets",
        )
    ]
    while (itemset_count := itemsets_by_size[-1].count()) > 1:
        candidates = _count_candidate_itemsets(
            itemsets_by_size[-1],
            math.ceil(itemset_count / _SETS_PER_BUNDLE),
            bitmap_blocks,
            item_count,
        )
        itemsets_by_size.append(materialise(candidates.where(is_frequent), "sets"))
    column_names = transform(
        "items", lambda item: columns.describe(item).src_column_name
    )
    return union_all(itemsets_by_size).select(
        array_join(sort_array(column_names), ",").alias("option_set"),
        size("items").alias("set_size"),
        "respondents",
        (col("respondents") / basket_count).alias("support"),
    )


def _count_candidate_itemsets(
    itemsets: DataFrame, num_buckets: int, bitmap_blocks: DataFrame, item_count: int
) -> DataFrame:
    """Return the sorted `items` and `respondents` count for each union of two itemsets that differ only in their last item."""
    prefix_groups = materialise(
        itemsets.groupBy(F.slice("items", 1, size("items") - 1).alias("stem"))
        .agg(sort_array(collect_list(element_at("items", -1))).alias("ends"))
        .where(size("ends") > 1)
        .withColumn("family", monotonically_increasing_id()),
        "families",
    )
    buckets = prefix_groups.groupBy(pmod(F.hash("family"), lit(num_buckets))).agg(
        collect_list(struct("family", "stem", "ends")).alias("families")
    )
    return (
        bitmap_blocks.crossJoin(broadcast_if_small(buckets.select("families")))
        .mapInArrow(
            partial(totals_by_extension, item_count=item_count),
            "family long, a int, b int, respondents long",
        )
        .groupBy("family", "a", "b")
        .agg(F.sum("respondents").alias("respondents"))
        .join(prefix_groups, "family")
        .select(concat("stem", array("a", "b")).alias("items"), "respondents")
    )
