"""Impute the deprivation quartile where it is missing for individual respondents or entire waves."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    log,
    posexplode,
    regexp_extract,
    substring,
    to_json,
    when,
    zip_with,
)

from waveloom.analysis.sample import get_valid_respondents
from waveloom.functions.columns import cell
from waveloom.operators.relational import join_stored_groups
from waveloom.sources.folders import materialise
from waveloom.sources.survey import Survey
from waveloom.spec import CodedColumn

QUARTILES = (1, 2, 3, 4)


def impute_quartile(
    survey: Survey, holdout_prefixes: tuple[str, ...] = ("0", "1", "2")
) -> DataFrame:
    """Return each valid respondent's observed and predicted quartile, using naive Bayes on demographic codes.

    Respondents whose id starts with one of `holdout_prefixes` are excluded from training so they can be
    used to measure accuracy. Every staged value, including null, is treated as a category. Training is a
    single aggregation whose counts are joined back for scoring. Uninformative features are dropped by BIC.
    """
    provider = regexp_extract(
        cell(survey["raw_waves"], "table_name"), r"\Asrc_(.*)_wave_", 1
    ).alias("provider")
    quartile = col("imd_quartile_country")
    features_df = materialise(
        get_valid_respondents(survey, keep=[provider]).select(
            "survey_response_id",
            when(quartile.isin(*QUARTILES), quartile)
            .cast("int")
            .alias("observed_quartile"),
            substring("survey_response_id", 1, 1)
            .isin(*holdout_prefixes)
            .alias("held_out"),
            array(*map(_category_join_key, survey.spec.codes)).alias("categories"),
        ),
        "features",
    )
    output_cols = features_df.drop("categories").columns
    training_df = features_df.where(
        col("observed_quartile").isNotNull() & ~col("held_out")
    )
    counts_by_quartile = array(
        *(count_if(col("observed_quartile") == q) for q in QUARTILES)
    )
    class_totals = training_df.agg(counts_by_quartile).first()[0]
    if not any(class_totals):
        return features_df.select(
            *output_cols, lit(None).cast("int").alias("predicted_quartile")
        )

    priors = [
        (total + 1) / (sum(class_totals) + len(class_totals)) for total in class_totals
    ]
    counts_df = materialise(
        training_df.select(
            "observed_quartile", posexplode("categories").alias("feature", "category")
        )
        .groupBy("feature", "category")
        .agg(counts_by_quartile.alias("counts"), F.count("*").alias("size")),
        "category-counts",
    )
    scored_df = features_df.withColumn(
        "scores", lit([math.log(prior) for prior in priors])
    )
    for feature in _select_informative_features(counts_df, priors):
        likelihood_df = counts_df.where(col("feature") == feature).select(
            "category", "size", _log_likelihood_ratios(priors).alias("evidence")
        )
        keyed_df = scored_df.withColumn("category", col("categories")[feature])
        joined_df = join_stored_groups(keyed_df, likelihood_df, ["category"], "size")
        updated_scores = zip_with(
            "scores", "evidence", lambda score, log_ratio: score + log_ratio
        )
        scored_df = joined_df.select(
            *features_df.columns, coalesce(updated_scores, "scores").alias("scores")
        )
    predicted_quartile = array_position("scores", array_max("scores")).cast("int")
    return scored_df.select(
        *output_cols, predicted_quartile.alias("predicted_quartile")
    )


def _category_join_key(code: CodedColumn) -> Column:
    """Build a non-null join key for a code. Labelled codes include the provider, as numbering differs by provider."""
    return to_json(array(code.name, "provider") if code.label else array(code.name))


def _log_likelihood_ratios(priors: list[float]) -> Column:
    """Return a category's log-likelihood ratio per quartile. Additive smoothing shrinks rare categories towards zero."""
    counts = col("counts")
    size = col("size")
    pseudocount = len(priors)
    return array(
        *(
            log((counts[index] / prior + pseudocount) / (size + pseudocount))
            for index, prior in enumerate(priors)
        )
    )


def _select_informative_features(counts: DataFrame, priors: list[float]) -> list[int]:
    """Return the features that improve on an independence model under the Bayesian information criterion (BIC)."""
    size = col("size")
    class_counts = [col("counts")[index] for index in range(len(priors))]
    log_likelihood_gain = sum(
        when(count > 0, count * log(count / size / prior)).otherwise(0)
        for count, prior in zip(class_counts, priors)
    )
    penalised_gain_df = counts.groupBy("feature").agg(
        F.sum(log_likelihood_gain - log(size + 1) * (len(priors) - 1) / 2).alias(
            "worth"
        )
    )
    return sorted(row.feature for row in penalised_gain_df.where("worth > 0").collect())
