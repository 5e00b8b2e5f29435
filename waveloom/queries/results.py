"""Survey result queries over valid respondents: those with a positive weight and a unique, non-null ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waveloom.analysis import (
    co_occurrence,
    option_sets,
    ratings,
    shares,
    small_areas,
    weighting,
)
from waveloom.analysis.bootstrap import share_intervals
from waveloom.analysis.imputation import impute_quartile
from waveloom.analysis.sample import (
    get_demographic_groups,
    build_questionnaire,
    get_valid_respondents,
)
from waveloom.analysis.segments import segment
from waveloom.operators.questionnaire import Questionnaire
from waveloom.operators.staging import stage_attributes
from waveloom.sources.survey import Survey
from waveloom.spec import STANDARD_SPEC

SATISFACTION_QUESTION = "q8"
SERVICE_ATTITUDE_QUESTIONS = [f"q10_{item}" for item in range(1, 9)]
RATING_QUESTIONS = [f"q12_{topic}" for topic in range(1, 5)]
REGION = "government_office_region"


def _load_answers(
    survey: Survey, question_type: str | None = None, labels: Sequence[str] = ()
) -> tuple[DataFrame, Questionnaire]:
    questionnaire = build_questionnaire(survey)
    if question_type:
        questionnaire = questionnaire.of_type(question_type)
    return get_valid_respondents(survey, questionnaire, labels), questionnaire


def weighted_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topline results: each option's weighted share of respondents who answered, by wave."""
    return shares.compute_weighted_shares(*_load_answers(Survey(spark, data_dir)))


def demographic_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted crosstabs of every question by each demographic attribute, per wave."""
    survey = Survey(spark, data_dir)
    attributes = STANDARD_SPEC.labels
    return shares.compute_crosstabs(
        *_load_answers(survey, labels=attributes),
        attributes,
        get_demographic_groups(survey),
    )


def wave_on_wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's change and z-score against the last wave in which its question was answered."""
    return shares.compute_wave_on_wave_change(*_load_answers(Survey(spark, data_dir)))


def pooled_region_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional shares, pooled over a rolling three-wave window to reduce variance."""
    pooled_df = shares.compute_pooled_shares(
        *_load_answers(Survey(spark, data_dir), labels=[REGION]), REGION
    )
    return pooled_df.withColumnRenamed(REGION, "region")


def question_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each wave's respondents who answered each planned question."""
    survey = Survey(spark, data_dir)
    return shares.compute_response_rates(*_load_answers(survey), survey["wave_plan"])


def scale_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean and median of the 0-10 ratings, by wave."""
    return ratings.summarise_scores(Survey(spark, data_dir), RATING_QUESTIONS)


def option_co_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-selection share and lift for pairs of options within each multi-select question."""
    return co_occurrence.compute_co_selection(
        *_load_answers(Survey(spark, data_dir), "multi")
    )


def question_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V for each pair of single-choice questions."""
    return co_occurrence.compute_question_association(
        *_load_answers(Survey(spark, data_dir), "single")
    )


def option_reach_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five options of each multi-select question by incremental reach."""
    return option_sets.rank_by_incremental_reach(
        *_load_answers(Survey(spark, data_dir), "multi")
    )


def frequent_option_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of selected options with at least 2% support."""
    return option_sets.find_frequent_itemsets(
        *_load_answers(Survey(spark, data_dir), "multi")
    )


def bootstrap_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap standard errors and 95% confidence intervals for each wave's satisfaction shares."""
    survey = Survey(spark, data_dir)
    questionnaire = build_questionnaire(survey).where(
        lambda choice: choice.src_question_id == SATISFACTION_QUESTION
    )
    return share_intervals(
        get_valid_respondents(survey, questionnaire), questionnaire
    ).drop("src_question_id")


def weighting_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wave's effective sample size and design effect due to weighting."""
    return weighting.compute_weighting_efficiency(
        get_valid_respondents(Survey(spark, data_dir))
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each wave's parseable weights, valid or not, to detect outliers."""
    return weighting.compute_weight_quantiles(
        stage_attributes(Survey(spark, data_dir)["raw_waves"])
    )


def sample_composition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate respondent counts and weights by wave, gender, age group and region, with all subtotals."""
    respondents = get_valid_respondents(
        Survey(spark, data_dir), labels=weighting.MARGIN_ATTRIBUTES
    )
    return weighting.build_composition_cube(
        respondents, ["wave_name", *weighting.MARGIN_ATTRIBUTES]
    )


def sample_against_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wave's unweighted and weighted composition with the population targets."""
    survey = Survey(spark, data_dir)
    respondents = get_valid_respondents(survey, labels=weighting.MARGIN_ATTRIBUTES)
    return weighting.compare_to_population(respondents, survey["population_targets"])


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raked weights that match each wave to the population margins for gender, age group and region."""
    survey = Survey(spark, data_dir)
    return weighting.rake(
        get_valid_respondents(survey, labels=weighting.MARGIN_ATTRIBUTES),
        survey["population_targets"],
    )


def disclosure_risk_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents at risk of re-identification from their published demographic labels, by wave."""
    attributes = STANDARD_SPEC.labels
    return weighting.assess_disclosure_risk(
        get_valid_respondents(Survey(spark, data_dir), labels=attributes), attributes
    )


def satisfaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress overall satisfaction on the eight service attitude ratings."""
    return ratings.fit_rating_regression(
        Survey(spark, data_dir), SATISFACTION_QUESTION, SERVICE_ATTITUDE_QUESTIONS
    )


def segment_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four segments by their service attitude ratings."""
    return segment(
        ratings.get_complete_ratings(
            Survey(spark, data_dir), SERVICE_ATTITUDE_QUESTIONS
        )
    )


def impute_deprivation_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a deprivation quartile for every respondent, with a holdout set for evaluation."""
    return impute_quartile(Survey(spark, data_dir))


def small_area_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate satisfaction for every region and age group in each wave, scaled to the population."""
    return small_areas.estimate_small_areas(
        Survey(spark, data_dir), SATISFACTION_QUESTION
    )
