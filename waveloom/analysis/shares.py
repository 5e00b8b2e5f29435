"""Weighted results: headline shares, crosstabs, trends and response rates.

The `respondents` input needs `wave_name`, `weight` and `choices` from the given questionnaire. Each
respondent is counted once per option, and once in the base of each question that they answered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    explode,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waveloom.analysis.tally import (
    EVERYONE,
    OPTION,
    QUESTION,
    ItemIndex,
    compute_option_shares,
    aggregate_items,
    aggregate_overlapping_groups,
)
from waveloom.functions.waves import wave_number
from waveloom.operators.questionnaire import Questionnaire


def _when_level(level: str, value: Column) -> Column:
    return when(col("level") == level, value)


def compute_weighted_shares(
    respondents: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Compute each option's weighted share of the respondents who answered its question, per wave."""
    shares = compute_option_shares(
        aggregate_items(respondents, ItemIndex(questionnaire), ["wave_name"]),
        ["wave_name"],
    )
    return shares.select(
        "wave_name",
        "src_question_id",
        "selection_text",
        "respondents",
        col("weight").alias("weighted_count"),
        col("base_weight").alias("weighted_base"),
        "share",
    )


def compute_crosstabs(
    respondents: DataFrame,
    questionnaire: Questionnaire,
    attributes: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute weighted shares per wave for each label of each demographic attribute.

    `groups` lists every possible `wave_name`, `attribute_name` and `attribute_label`. If omitted, they are
    derived by an extra scan of the respondents, which does not read the answer columns.
    """
    group_keys = ["wave_name", "attribute_name", "attribute_label"]
    labels = (
        struct(lit(name).alias(group_keys[1]), col(name).alias(group_keys[2]))
        for name in attributes
    )
    memberships = inline(array(*labels))
    groups = (
        respondents.select("wave_name", memberships)
        if groups is None
        else groups.select(*group_keys)
    )
    shares = compute_option_shares(
        aggregate_overlapping_groups(respondents, questionnaire, memberships, groups),
        group_keys,
    )
    # An option and its base sum their weights in different orders, so floating-point rounding may differ.
    share = (
        when(col("respondents") == col("base_respondents"), 1.0)
        .otherwise(col("share"))
        .alias("share")
    )
    return shares.select(
        *group_keys,
        "src_question_id",
        "selection_text",
        "respondents",
        "base_respondents",
        share
    )


def compute_wave_on_wave_change(
    respondents: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Compute each share's change since the question was last answered, with a z-score using effective sample sizes."""
    totals = struct("respondents", "weight", "squared_weight")
    wave_totals = (
        aggregate_items(respondents, ItemIndex(questionnaire), ["wave_name"])
        .groupBy("src_question_id", "wave_name")
        .agg(
            F.max(_when_level(QUESTION, totals)).alias("base"),
            map_from_entries(
                collect_list(_when_level(OPTION, struct("selection_text", totals)))
            ).alias("options"),
        )
        .select("src_question_id", struct("wave_name", "base", "options").alias("now"))
    )
    current, previous = col("now"), col("before")
    question_window = Window.partitionBy("src_question_id").orderBy(
        wave_number(current.wave_name), current.wave_name
    )

    def option_share(wave: Column) -> Column:
        option_totals = wave.options[col("selection_text")]
        fraction = least(zeroifnull(option_totals.weight) / wave.base.weight, lit(1.0))
        return when(option_totals.respondents == wave.base.respondents, 1.0).otherwise(
            fraction
        )

    def share_variance(wave: Column, share: Column) -> Column:
        return (
            share
            * (1 - share)
            * (wave.base.squared_weight / wave.base.weight / wave.base.weight)
        )

    change = col("share") - col("previous_share")
    std_error = sqrt(
        share_variance(current, col("share"))
        + share_variance(previous, col("previous_share"))
    )
    return (
        wave_totals.withColumn("before", lag(current).over(question_window))
        .withColumn(
            "selection_text",
            explode(array_union(map_keys(current.options), map_keys(previous.options))),
        )
        .withColumns(
            {"share": option_share(current), "previous_share": option_share(previous)}
        )
        .select(
            current.wave_name.alias("wave_name"),
            "src_question_id",
            "selection_text",
            previous.wave_name.alias("previous_wave_name"),
            "share",
            "previous_share",
            change.alias("change"),
            try_divide(change, std_error).alias("z_score"),
        )
    )


def compute_pooled_shares(
    respondents: DataFrame, questionnaire: Questionnaire, group: str, waves: int = 3
) -> DataFrame:
    """Compute weighted shares per value of `group`, pooled over a trailing window of `waves` wave numbers.

    Each wave is aggregated once, and only the aggregates are replicated into the windows that include it.
    """
    with_group = respondents.where(col(group).isNotNull()).withColumn(
        "own_wave", wave_number("wave_name")
    )
    pool_keys = ["wave_number", group]
    pooled_totals = (
        aggregate_items(
            with_group,
            ItemIndex(questionnaire, (OPTION, QUESTION, EVERYONE)),
            ["own_wave", group],
        )
        .withColumn(
            "wave_number", explode(sequence("own_wave", col("own_wave") + waves - 1))
        )
        .groupBy(*pool_keys, "level", "src_question_id", "selection_text")
        .agg(
            *(F.sum(name).alias(name) for name in ("respondents", "weight")),
            F.max("own_wave").alias("last")
        )
        .withColumn("last", F.max("last").over(Window.partitionBy("wave_number")))
        .where(col("last") == col("wave_number"))
    )
    return compute_option_shares(pooled_totals, pool_keys).select(
        *pool_keys, "src_question_id", "selection_text", "base_respondents", "share"
    )


def compute_response_rates(
    respondents: DataFrame, questionnaire: Questionnaire, wave_plan: DataFrame
) -> DataFrame:
    """Compute the share of each wave's respondents who answered each planned question, regardless of routing."""
    totals = struct("respondents", "weight")
    wave_totals = (
        aggregate_items(
            respondents, ItemIndex(questionnaire, (QUESTION, EVERYONE)), ["wave_name"]
        )
        .groupBy("wave_name")
        .agg(
            F.max(_when_level(EVERYONE, totals)).alias("everyone"),
            map_from_entries(
                collect_list(_when_level(QUESTION, struct("src_question_id", totals)))
            ).alias("bases"),
        )
    )
    overall = col("everyone")
    base = col("bases")[col("src_question_id")]
    return wave_totals.join(wave_plan.distinct(), "wave_name").select(
        "wave_name",
        "src_question_id",
        overall.respondents.alias("respondents"),
        zeroifnull(base.respondents).alias("answered"),
        (zeroifnull(base.respondents) / overall.respondents).alias("response_rate"),
        (zeroifnull(base.weight) / overall.weight).alias("weighted_rate"),
    )
