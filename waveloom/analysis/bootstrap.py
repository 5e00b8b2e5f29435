"""Bootstrap standard errors and confidence intervals for weighted shares."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    percentile,
    size,
    stddev_samp,
    when,
    xxhash64,
)

from waveloom.analysis.kernels import totals_by_resample
from waveloom.operators.questionnaire import (
    Questionnaire,
    explode_computed_array,
    options_by_question,
)

_OPTION_KEYS = ["wave_name", "question", "option"]
_TOTALS_SCHEMA = "wave_name string, question int, option int, resample int, respondents bigint, weight double, base_part double"


def share_intervals(
    respondents_df: DataFrame,
    questionnaire: Questionnaire,
    resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Compute each option's weighted share by wave, with a bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each respondent's draw count is independent, so no task needs to
    read a whole wave. Draws are derived from a hash of the respondent id, which makes them
    deterministic across reruns and task retries.
    """
    options = questionnaire.options
    seeded_df = respondents_df.withColumn(
        "seed", xxhash64("survey_response_id", lit(seed))
    )
    # Split each respondent's weight evenly across their selected options so it counts once in the base.
    responses_df = options_by_question(
        seeded_df, questionnaire, "wave_name", "weight", "seed"
    ).withColumn("base_part", col("weight") / size("options"))
    is_original_sample = col("resample") == 0
    weighted_base = F.sum("base_part").over(
        Window.partitionBy("wave_name", "question", "resample")
    )
    shares_df = (
        explode_computed_array(
            responses_df, "options", "option", *responses_df.drop("options").columns
        )
        .mapInArrow(
            partial(totals_by_resample, by=_OPTION_KEYS, resamples=resamples),
            _TOTALS_SCHEMA,
        )
        .groupBy(*_OPTION_KEYS, "resample")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("respondents", "weight", "base_part")
            )
        )
        .withColumn("base", weighted_base)
        .where(col("base") > 0)
        .withColumn("share", least(col("weight") / col("base"), lit(1.0)))
    )
    resampled_share = when(~is_original_sample, col("share"))
    estimates = {
        "share": F.max(when(is_original_sample, col("share"))),
        "std_error": stddev_samp(resampled_share),
        "ci_low": percentile(resampled_share, 0.025),
        "ci_high": percentile(resampled_share, 0.975),
    }
    # Round for reproducibility: the last digits of a floating-point sum depend on task completion order.
    rounded_estimates = (
        F.round(value, 12).alias(name) for name, value in estimates.items()
    )
    return (
        shares_df.groupBy("wave_name", "option")
        .agg(F.max("respondents").alias("respondents"), *rounded_estimates)
        .withColumn("option", options.describe("option"))
        .select("wave_name", "option.*", "respondents", *estimates)
    )
