"""Summary statistics and key driver regression for rating scale questions."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, posexplode, when

from waveloom.analysis.sample import get_valid_respondents
from waveloom.functions.columns import cell, columns_to_array, string_array_literal
from waveloom.functions.text import scale_point, unicode_trim
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import Survey

# Scores of 0 to 10 are coded 1 to 11, and code 97 means "can't tell".
_NUM_SCORE_CODES = 11
_UNSURE_CODE = "97"


def get_complete_ratings(
    survey: Survey, columns: Sequence[str], points: int = 5
) -> DataFrame:
    """Return valid respondents with a code from 1 to `points` in all `columns`, collected in a `ratings` array."""
    raw = survey["raw_waves"]
    aliases = [f"rating_{index}" for index in range(len(columns))]
    ratings = [
        scale_point(cell(raw, column), points).alias(alias)
        for column, alias in zip(columns, aliases)
    ]
    complete_cases = get_valid_respondents(survey, keep=ratings).dropna(subset=aliases)
    return complete_cases.withColumn("ratings", array(*aliases)).drop(*aliases)


def summarise_scores(survey: Survey, columns: Sequence[str]) -> DataFrame:
    """Compute the weighted mean and median of 0-10 scores per wave from an 11-bin histogram."""
    raw_values = columns_to_array(survey["raw_waves"], columns).alias("cells")
    score, weight = col("score"), col("weight")
    histogram = (
        get_valid_respondents(survey, keep=[raw_values])
        .select("wave_name", "weight", posexplode("cells").alias("index", "cell"))
        .withColumn("score", scale_point(col("cell"), _NUM_SCORE_CODES) - 1)
        .where(score.isNotNull() | (unicode_trim(col("cell")) == _UNSURE_CODE))
        .groupBy("wave_name", "index", "score")
        .agg(
            count("*").alias("respondents"),
            F.sum(when(score.isNotNull(), weight)).alias("weight"),
        )
    )
    question_window = Window.partitionBy("wave_name", "index")
    reaches_median = (
        F.sum(weight).over(question_window.orderBy("score"))
        >= F.sum(weight).over(question_window) / 2
    )
    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy("wave_name", "index")
        .agg(
            get(string_array_literal(columns), "index").alias("src_column_name"),
            F.sum(when(score.isNotNull(), col("respondents"))).alias("scored"),
            F.sum(when(score.isNull(), col("respondents")).otherwise(0)).alias(
                "unsure"
            ),
            (F.sum(score * weight) / F.sum(weight)).alias("mean_score"),
            F.min(when(col("past_half"), score)).alias("median_score"),
        )
        .where(col("scored") > 0)
        .drop("index")
    )


def fit_rating_regression(
    survey: Survey, outcome: str, predictors: Sequence[str], points: int = 5
) -> DataFrame:
    """Regress `outcome` on `predictors` by weighted least squares, pooling all waves.

    A single aggregation builds the normal equations, whose size depends only on the number of
    predictors. Returns an empty DataFrame if there is no unique solution.
    """
    size = len(predictors) + 2
    variables = ["1L", *(f"ratings[{index}]" for index in range(size - 1))]
    products = [
        f"{variables[i]} * {variables[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    ]
    moments = (
        get_complete_ratings(survey, [*predictors, outcome], points)
        .selectExpr(
            f"array({', '.join(f'zeroifnull(sum({product}))' for product in products)}) AS plain",
            f"array({', '.join(f'zeroifnull(sum(weight * ({product})))' for product in products)}) AS weighted",
        )
        .first()
    )
    gram = _build_symmetric_matrix(moments.plain, size, object)
    weighted_gram = _build_symmetric_matrix(moments.weighted, size, float)

    rows = []
    # Positive weights preserve rank, so check it on the exact unweighted sums to avoid rounding error.
    if _is_positive_definite(gram[:-1, :-1]):
        means = weighted_gram[0, 1:] / weighted_gram[0, 0]
        covariance = weighted_gram[1:, 1:] / weighted_gram[0, 0] - np.outer(
            means, means
        )
        slopes = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
        outcome_varies = _is_positive_definite(gram[np.ix_([0, -1], [0, -1])])
        r_squared = (
            float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
            if outcome_varies
            else None
        )
        terms = zip(
            ["intercept", *predictors], [means[-1] - slopes @ means[:-1], *slopes]
        )
        rows = [
            (term, float(coefficient), gram[0, 0], r_squared)
            for term, coefficient in terms
        ]
    return create_dataframe(
        survey.spark,
        rows,
        "term string, coefficient double, respondents bigint, r_squared double",
    )


def _build_symmetric_matrix(upper_triangle: list, size: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((size, size), dtype)
    rows, columns = np.triu_indices(size)
    matrix[rows, columns] = matrix[columns, rows] = upper_triangle
    return matrix


def _is_positive_definite(gram: np.ndarray) -> bool:
    """Check whether an integer Gram matrix has full rank, using Gaussian elimination with exact fractions."""
    submatrix = gram * Fraction(1)
    while submatrix.size:
        if submatrix[0, 0] == 0:
            return False
        submatrix = (
            submatrix[1:, 1:]
            - np.outer(submatrix[1:, 0], submatrix[0, 1:]) / submatrix[0, 0]
        )
    return True
