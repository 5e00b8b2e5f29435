"""Test results with no SQL equivalent against brute-force references, error bounds or holdout accuracy."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import translate

from tests.support import assert_rows_equal, rows_of, run_sql, create_string_df
from tests.tiny_survey import make_interview, replace_table_rows
from waveloom import Survey
from waveloom.analysis import kernels, option_sets
from waveloom.analysis.co_occurrence import count_co_occurrences
from waveloom.analysis.imputation import impute_quartile
from waveloom.analysis.ratings import fit_rating_regression
from waveloom.analysis.segments import segment
from waveloom.analysis.small_areas import (
    VarianceComponents,
    estimate_variance_components,
    predict_cells,
    estimate_small_areas,
)
from waveloom.operators.questionnaire import Choice, Questionnaire
from waveloom.queries import catalog, catalog_sql, model_sql, results, results_sql
from waveloom.sources.small_tables import create_dataframe


def run_sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def load_complete_ratings(columns, data_dir):
    select_list = ", ".join(f"{model_sql.trim_sql(name)} AS {name}" for name in columns)
    ratings = run_sql_to_pandas(
        f"SELECT s.survey_response_id, s.weight, {select_list} FROM ({results_sql.VALID_INTERVIEWS})",
        data_dir,
    )
    ratings = ratings[ratings[columns].isin(list("12345")).all(axis=1)]
    return ratings.astype(dict.fromkeys(columns, float))


def test_raking_matches_respondent_level_fit(spark, survey_dir):
    targets = run_sql_to_pandas(
        "FROM population_targets WHERE population > 0", survey_dir
    )
    expected = []
    for wave, respondents in run_sql_to_pandas(
        results_sql.VALID_RESPONDENTS, survey_dir
    ).groupby("wave_name"):
        weights = np.ones(len(respondents))
        for attribute in ["gender", "age_group", "government_office_region"] * 10:
            attribute_targets = targets[targets.attribute_name == attribute]
            categories = [
                (respondents[attribute].to_numpy() == label, size)
                for _, label, size in attribute_targets.itertuples(index=False)
            ]
            non_empty = [(mask, size) for mask, size in categories if mask.any()]
            total_weight = sum(weights[mask].sum() for mask, _ in non_empty)
            population = sum(size for _, size in non_empty)
            for mask, size in non_empty:
                weights[mask] *= total_weight * size / population / weights[mask].sum()
        expected += [
            (key, wave, weight)
            for key, weight in zip(respondents.survey_response_id, weights.tolist())
        ]
    assert_rows_equal(results.rake_weights(spark, survey_dir), expected)


def test_reach_ranking_matches_greedy_search(spark, survey_dir):
    selections = run_sql_to_pandas(
        f"FROM ({results_sql.CHOSEN_OPTIONS}) WHERE question_type = 'multi'", survey_dir
    )
    expected = []
    for question, remaining in selections.groupby("src_question_id"):
        total_weight = remaining.drop_duplicates("survey_response_id").weight.sum()
        reached_weight = 0.0
        for rank in range(1, 6):
            if not remaining.empty:
                best_option = (
                    remaining.groupby("selection_text")
                    .weight.sum()
                    .round(6)
                    .sort_index()
                    .idxmax()
                )
                newly_reached = remaining[remaining.selection_text == best_option]
                reached_weight += newly_reached.weight.sum()
                expected.append(
                    (
                        question,
                        rank,
                        best_option,
                        len(newly_reached),
                        float(reached_weight / total_weight),
                    )
                )
                remaining = remaining[
                    ~remaining.survey_response_id.isin(newly_reached.survey_response_id)
                ]
    assert_rows_equal(results.option_reach_ranking(spark, survey_dir), expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    names, rng = "abcdefgh", random.Random(3)
    baskets = [
        [item for item in range(8) if rng.random() < 0.4] for _ in range(300)
    ] + [[]] * 50
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 9)
        for subset in combinations(basket, size)
    )
    assert 7 in subset_counts.values()
    expected = [
        (",".join(names[i] for i in items), len(items), n, n / 350)
        for items, n in subset_counts.items()
        if n >= 7
    ]

    questionnaire = Questionnaire(
        Choice("q", name, name, "1", "id", "multi", "") for name in names
    )
    respondents = create_dataframe(
        spark, ([basket] for basket in baskets), "choices array<int>"
    )
    assert_rows_equal(
        option_sets.find_frequent_itemsets(
            respondents, questionnaire, Fraction(2, 100)
        ),
        expected,
    )


def test_frequent_option_sets_match_depth_first_search(spark, sample_dir):
    selections = run_sql_to_pandas(
        f"FROM ({results_sql.VALID_SELECTIONS}) WHERE question_type = 'multi'",
        sample_dir,
    )
    total = len(run_sql(results_sql.VALID_IDS, sample_dir))

    def mine_itemsets(prefix, candidates):
        frequent = [(name, ids) for name, ids in candidates if len(ids) * 50 >= total]
        for index, (name, ids) in enumerate(frequent, 1):
            yield ",".join([*prefix, name]), len(prefix) + 1, len(ids), len(ids) / total
            yield from mine_itemsets(
                [*prefix, name],
                [
                    (other_name, ids & other_ids)
                    for other_name, other_ids in frequent[index:]
                ],
            )

    ids_by_column = sorted(
        selections.groupby("src_column_name").survey_response_id.agg(set).items()
    )
    assert_rows_equal(
        results.frequent_option_sets(spark, sample_dir),
        mine_itemsets([], ids_by_column),
    )


def test_co_occurrence_counts_are_independent_of_row_splitting(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["x", None]), rng.sample(range(30), rng.randrange(6)), 0.5)
        for _ in range(200)
    ]
    pair_counts = Counter(
        (group, a, b)
        for group, items, _ in rows
        for a in items
        for b in items
        if a <= b
    )
    respondents = create_dataframe(
        spark, rows, "group string, items array<int>, weight double"
    )
    actual = count_co_occurrences(respondents, ["group"], max_items=4)
    assert_rows_equal(
        actual, [(*pair, count, count / 2) for pair, count in pair_counts.items()]
    )


def test_weight_quantiles_are_within_rank_error_bound(spark, sample_dir):
    weights = (
        run_sql_to_pandas(
            f"FROM ({model_sql.STAGED}) WHERE weight IS NOT NULL", sample_dir
        )
        .groupby("wave_name")
        .weight
    )
    actual = rows_of(results.approx_weight_quantiles(spark, sample_dir))
    assert len(actual) == 7 * weights.ngroups
    for wave, percentile, count, weight in actual:
        ranks = np.flatnonzero(np.sort(weights.get_group(wave)) == weight) + 1
        assert count == len(weights.get_group(wave))
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_cardinality_estimates_are_within_tolerance(spark, sample_dir):
    exact = run_sql_to_pandas(
        f"FROM ({catalog_sql.EXACT_COLUMN_CARDINALITY}) WHERE non_null_count > 0",
        sample_dir,
    )
    joined = (
        catalog.approx_column_cardinality(spark, sample_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(joined) == len(exact)
    assert ((joined.approx_distinct - joined.texts).abs() <= 0.03 * joined.texts).all()


def test_poisson_draws_match_distribution_and_are_uncorrelated():
    draws = kernels.sample_poisson(
        np.random.default_rng(1).integers(-(2**63), 2**63, 5_000), 201
    ).astype(float)
    assert (draws.mean(), draws.var(), (draws == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.01
    )
    assert np.abs(np.corrcoef(draws.T) - np.eye(201)).max() < 0.08


def test_bootstrap_matches_linearised_std_error_and_is_deterministic(
    spark, set_conf, sample_dir
):
    actual = rows_of(results.bootstrap_share_intervals(spark, sample_dir))
    selections = run_sql_to_pandas(
        f"FROM ({results_sql.CHOSEN_OPTIONS}) WHERE src_question_id = 'q8'", sample_dir
    )
    assert len(actual) == selections.groupby(["wave_name", "selection_text"]).ngroups
    num_compared = 0
    for wave, label, num_respondents, share, std_error, lower, upper in actual:
        wave_selections = selections[selections.wave_name == wave]
        is_selected = wave_selections.selection_text == label
        assert (num_respondents, share) == (
            is_selected.sum(),
            pytest.approx(np.average(is_selected, weights=wave_selections.weight)),
        )
        assert 0 <= lower <= upper <= 1
        if min(is_selected.sum(), (~is_selected).sum()) >= 30:
            linearised_error = (
                np.linalg.norm(wave_selections.weight * (is_selected - share))
                / wave_selections.weight.sum()
            )
            assert std_error == pytest.approx(linearised_error, rel=0.3)
            assert linearised_error < share - lower < 3 * linearised_error
            assert linearised_error < upper - share < 3 * linearised_error
            num_compared += 1
    assert num_compared > 50
    set_conf("spark.sql.shuffle.partitions", 3)
    set_conf("spark.sql.adaptive.enabled", "false")
    assert rows_of(results.bootstrap_share_intervals(spark, sample_dir)) == actual


def test_regression_matches_weighted_least_squares(spark, survey_dir):
    predictors = results.SERVICE_ATTITUDE_QUESTIONS
    ratings = load_complete_ratings([*predictors, "q8"], survey_dir)
    sqrt_weights = np.sqrt(ratings.weight.to_numpy())
    design_matrix = np.column_stack([np.ones(len(ratings)), ratings[predictors]])
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], ratings.q8 * sqrt_weights
    )
    r_squared = (
        1
        - rss
        / (
            ratings.weight
            * (ratings.q8 - np.average(ratings.q8, weights=ratings.weight)) ** 2
        ).sum()
    )
    expected = [
        (term, value, len(ratings), float(r_squared))
        for term, value in zip(["intercept", *predictors], coefficients.tolist())
    ]
    assert_rows_equal(results.satisfaction_regression(spark, survey_dir), expected)


def test_regression_handles_collinear_predictors_and_constant_target(tiny):
    values = [("1", "1", "0.1"), ("2", "2", "0.7"), ("3", "3", "0.3")]
    rows = [
        make_interview(9, a, mood="4", fruit_1=a, fruit_2=b, weight=weight)
        for a, b, weight in values
    ]
    survey = replace_table_rows(tiny, raw_waves=rows)
    assert fit_rating_regression(survey, "mood", ["fruit_1", "fruit_2"]).isEmpty()
    assert_rows_equal(
        fit_rating_regression(survey, "mood", ["fruit_1"]),
        [("intercept", 4.0, 3, None), ("fruit_1", 0.0, 3, None)],
    )


def test_segmentation_finds_optimal_clustering_on_small_input(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(1, 6, (8, 3))
    counts = np.array([1, 1, 2, 3, 1, 40, 2, 1])

    def compute_inertia(labels):
        masks = (np.array(labels) == label for label in set(labels))
        return sum(
            counts[mask]
            @ ((points[mask] - np.average(points[mask], 0, counts[mask])) ** 2).sum(
                axis=1
            )
            for mask in masks
        )

    rows = [
        (str(index), "wave 1", point)
        for index, point in enumerate(np.repeat(points, counts, axis=0).tolist())
    ]
    schema = "survey_response_id string, wave_name string, ratings array<int>"
    actual = segment(create_dataframe(spark, rows, schema)).toPandas()
    assert actual.distance.sum() == pytest.approx(
        min(compute_inertia((0, *labels)) for labels in product(range(4), repeat=7))
    )
    assert_rows_equal(
        segment(create_dataframe(spark, rows[8:11], schema)).select(
            "segment", "distance"
        ),
        [(0, 0.0)] * 3,
    )


def test_segmentation_matches_multi_start_kmeans_cost_and_is_deterministic(
    spark, sample_dir
):
    feature_cols = results.SERVICE_ATTITUDE_QUESTIONS
    actual = results.segment_respondents(spark, sample_dir)
    joined = load_complete_ratings(feature_cols, sample_dir).merge(
        actual.toPandas(), how="outer"
    )
    segment_means = joined.groupby("segment")[feature_cols].transform("mean")
    assert set(joined.segment) == {0, 1, 2, 3}
    assert joined.distance.to_numpy() == pytest.approx(
        ((joined[feature_cols] - segment_means) ** 2).sum(axis=1).to_numpy()
    )

    points = joined[feature_cols].to_numpy()
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                joined[feature_cols].groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    assert joined.distance.sum() <= 1.01 * min(costs)
    assert rows_of(results.segment_respondents(spark, sample_dir)) == rows_of(actual)


@pytest.mark.parametrize("grades", ["123456", "ABCDEF"])
def test_imputation_is_at_least_as_accurate_as_mode_by_grade_baseline(
    spark, sample_dir, grades
):
    respondents = run_sql_to_pandas(results_sql.VALID_RESPONDENTS, sample_dir).fillna(
        {"socioeconomicgrade": "none"}
    )
    survey = Survey(spark, sample_dir)
    raw_df = survey["raw_waves"].withColumn(
        "socioeconomicgrade", translate("socioeconomicgrade", "123456", grades)
    )
    joined = respondents.merge(
        impute_quartile(survey.replace(raw_waves=raw_df)).toPandas(), how="outer"
    )
    assert len(joined) == len(respondents)
    assert joined.predicted_quartile.isin([1, 2, 3, 4]).all()
    assert (joined.held_out == (joined.survey_response_id < "3")).all()
    observed = joined[joined.imd_quartile_country.between(1, 4)]
    assert len(observed) == joined.observed_quartile.count()
    train = observed[~observed.held_out]
    test = observed[observed.held_out]
    mode_by_grade = train.groupby("socioeconomicgrade").observed_quartile.agg(
        lambda values: values.mode().min()
    )
    baseline_accuracy = (
        test.socioeconomicgrade.map(mode_by_grade).fillna(1) == test.observed_quartile
    ).mean()
    assert len(test) > 1_000
    assert (
        test.predicted_quartile == test.observed_quartile
    ).mean() >= baseline_accuracy


def test_imputation_excludes_holdout_from_training(tiny):
    survey = replace_table_rows(
        tiny,
        raw_waves=[make_interview(9, str(n), quartile_country="3") for n in range(40)],
    )
    assert_rows_equal(
        impute_quartile(survey).select("predicted_quartile").distinct(), [(3,)]
    )
    assert_rows_equal(
        impute_quartile(survey, tuple("0123456789abcdef"))
        .select("predicted_quartile")
        .distinct(),
        [(None,)],
    )


def test_small_area_estimates_outperform_direct_estimates_and_fill_empty_cells(
    spark, tiny
):
    rng = np.random.default_rng(4)
    waves = (8, 9, 10)
    regions = range(1, 9)
    ages = range(1, 6)
    true_means, rows = {}, []
    for wave, region, age in product(waves, regions, ages):
        rate = 0.3 + 0.05 * (wave - 8) + 0.02 * region + 0.04 * age
        true_means[f"wave {wave}", f"R{region}", f"A{age}"] = 1 + 4 * rate
        for rating in 1 + rng.binomial(4, rate, rng.integers(0, 9)):
            record = dict(
                respid=len(rows),
                weight=rng.uniform(0.5, 2),
                gor_code=region,
                age=age,
                mood=rating,
            )
            rows.append(
                {"table_name": f"src_acme_wave_{wave}"}
                | {name: str(value) for name, value in record.items()}
            )
    labels = [("government_office_region", n, f"R{n}") for n in regions] + [
        ("age_group", n, f"A{n}") for n in ages
    ]
    survey = replace_table_rows(
        Survey(
            spark,
            raw_waves=create_string_df(spark, *rows),
            wave_registry=tiny["wave_registry"],
        ),
        attribute_codes=[
            (name, "acme", str(code), label) for name, code, label in labels
        ],
        population_targets=[(name, label, 100 * code) for name, code, label in labels],
    )
    estimates = estimate_small_areas(survey, "mood")

    errors = defaultdict(list)
    for cell in estimates.collect():
        true_mean = true_means.pop((cell.wave_name, cell.region, cell.age_group))
        errors["model" if cell.respondents else "empty"].append(
            cell.estimated_mean - true_mean
        )
        errors["direct"] += [cell.direct_mean - true_mean] if cell.respondents else []
        errors["standardised"].append(
            (cell.estimated_mean - true_mean) / cell.mean_std_error
        )
        assert 0 <= cell.satisfied_population <= cell.population
    rmse = {
        name: np.sqrt(np.mean(np.square(values))) for name, values in errors.items()
    }
    assert not true_means
    assert max(rmse["model"], rmse["empty"]) < rmse["direct"] / 2
    assert 0.5 < rmse["standardised"] < 1.5
    assert_rows_equal(
        estimates.groupBy("wave_name").agg(F.sum("population")).drop("wave_name"),
        [(3_600.0,)] * 3,
    )


def simulate_cells(spark, sizes, variances, noise):
    """Simulate direct estimates on a wave x region x age grid, leaving some cells unobserved.

    Return each effect's level per cell, a mask of the observed cells and a DataFrame of their direct estimates.
    """
    rng = np.random.default_rng(6)
    grid = np.array(list(product(*map(range, sizes))))
    levels = [*grid.T, grid[:, 1] * sizes[2] + grid[:, 2], np.arange(len(grid))]
    sampling_variances = rng.uniform(noise / 2, noise * 2, len(grid))
    effects = (
        rng.normal(0, variance**0.5, level.max() + 1)[level]
        for level, variance in zip(levels, variances)
    )
    direct_estimates = 3 + sum(effects) + rng.normal(0, sampling_variances**0.5)
    is_observed = (rng.random(len(grid)) < 0.8) & (levels[3] != 1)
    rows = [
        (*grid[i].tolist(), float(direct_estimates[i]), float(sampling_variances[i]))
        for i in np.flatnonzero(is_observed)
    ]
    return (
        levels,
        is_observed,
        create_dataframe(
            spark, rows, "wave long, region long, age long, direct double, noise double"
        ),
    )


def test_cell_predictions_match_dense_matrix_solution(spark):
    sizes = (4, 3, 2)
    variances = VarianceComponents(0.3, 0.2, 0.1, 0.15, 0.05)
    levels, is_observed, cells = simulate_cells(spark, sizes, variances, noise=0.4)
    observed = cells.toPandas()
    prior_cov = (
        sum(
            variance * (level[:, None] == level)
            for level, variance in zip(levels, variances)
        )
        + 1e6
    )
    precision = np.bincount(
        np.flatnonzero(is_observed), 1 / observed.noise, len(is_observed)
    )
    posterior_cov = np.linalg.inv(np.linalg.inv(prior_cov) + np.diag(precision))
    actual = (
        predict_cells(cells, sizes, variances)
        .orderBy("wave", "region", "age")
        .toPandas()
    )
    assert actual.estimate.to_numpy() == pytest.approx(
        posterior_cov[:, is_observed] @ (observed.direct / observed.noise), abs=1e-4
    )
    assert actual.std_error.to_numpy() ** 2 == pytest.approx(
        np.diag(posterior_cov), abs=1e-4
    )


def test_variance_components_are_recovered_on_large_grid(spark):
    sizes = (60, 150, 8)
    variances = VarianceComponents(0.3, 0.2, 0.1, 0.05, 0.02)
    *_, cells = simulate_cells(spark, sizes, variances, noise=0.1)
    estimated = estimate_variance_components(cells)
    assert (estimated.pairing, estimated.cell) == pytest.approx(
        (variances.pairing, variances.cell), rel=0.2
    )
    assert (estimated.wave, estimated.region) == pytest.approx(
        (variances.wave, variances.region), rel=0.4
    )
    assert (
        predict_cells(cells, sizes, estimated)
        .where("std_error BETWEEN 0.05 AND 0.4")
        .count()
        == 60 * 150 * 8
    )


def test_small_area_estimates_cover_every_wave_region_and_age_group(spark, survey_dir):
    num_waves = run_sql_to_pandas(
        results_sql.VALID_RESPONDENTS, survey_dir
    ).wave_name.nunique()
    estimates = results.small_area_estimates(spark, survey_dir).toPandas()
    assert (
        len(estimates)
        == num_waves * estimates.region.nunique() * estimates.age_group.nunique()
        > 0
    )
    assert estimates.estimated_mean.between(1, 5).all()
    assert estimates.share_std_error.between(0, 0.5).all()
