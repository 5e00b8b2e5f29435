"""Small area estimation of satisfaction for groups with too few respondents for a reliable direct estimate.

Uses the Fay-Herriot area-level model. The true value of a cell (wave, region, age group) is a sum of
random effects for its wave, region, age group, region-by-age interaction (`pairing`) and the cell
itself. Each cell's direct estimate is shrunk towards the prediction from the shared effects, with
more shrinkage for smaller samples.

The fit is non-iterative. Variance components are estimated by the method of moments. Each interaction
effect is then eliminated within its own task, leaving one equation per wave, region and age group to
solve. The cells are never collected to the driver.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from waveloom.analysis.sample import get_valid_respondents
from waveloom.analysis.weighting import collect_population_margins
from waveloom.functions.columns import cell, nested_literal, string_array_literal
from waveloom.functions.text import scale_point
from waveloom.session import run_concurrently, ship_library
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import Survey

_REGION = "government_office_region"
_AGE = "age_group"
_CELL_KEYS = ["wave", "region", "age"]
_EFFECT_KEYS = {
    "wave": ["wave"],
    "region": ["region"],
    "age": ["age"],
    "pairing": ["region", "age"],
    "cell": _CELL_KEYS,
}
_MIN_VARIANCE = 1e-9
_SCHEMA = (
    "wave_name string, region string, age_group string, respondents bigint, "
    "direct_mean double, estimated_mean double, mean_std_error double, "
    "direct_share double, estimated_share double, share_std_error double, "
    "population double, satisfied_population double"
)


class VarianceComponents(NamedTuple):
    """The variance of each random effect."""

    wave: float
    region: float
    age: float
    pairing: float
    cell: float


def estimate_small_areas(
    survey: Survey, column: str, points: int = 5, satisfied_from: int = 4
) -> DataFrame:
    """Estimate the mean rating in `column` and the share satisfied for every wave, region and age group.

    Cells without respondents are also estimated. Labels without a population target form an extra region
    or age group, which contributes to the fit but is excluded from the output. Only population margins
    are known, so a cell's `population` assumes the same age distribution in every region.
    """
    regions, ages = collect_population_margins(
        survey["population_targets"], [_REGION, _AGE]
    ).values()
    rating = col("rating")
    outcomes = {"mean": rating, "share": (rating >= satisfied_from).cast("int")}
    cell_totals = materialise(
        _aggregate_cells(survey, column, points, outcomes, list(regions), list(ages)),
        "cells",
    )
    wave_counts = sorted(cell_totals.groupBy("wave_name").sum("respondents").collect())
    if not (regions and ages and any(respondents for _, respondents in wave_counts)):
        return create_dataframe(survey.spark, [], _SCHEMA)

    wave_names = [name for name, _ in wave_counts]
    cell_totals = cell_totals.withColumn("wave", _label_index("wave_name", wave_names))
    sizes = len(wave_counts), len(regions) + 1, len(ages) + 1

    def estimate_outcome(
        outcome: str, lower_bound: float, upper_bound: float
    ) -> DataFrame:
        mean, mean_square = (
            F.sum(f"{outcome}_{suffix}") / F.sum("weight")
            for suffix in ("sum", "squares")
        )
        variance = max(cell_totals.agg(mean_square - mean**2).first()[0], _MIN_VARIANCE)
        cells = cell_totals.where("respondents > 0").select(
            *_CELL_KEYS,
            (col(f"{outcome}_sum") / col("weight")).alias("direct"),
            (variance * col("squared_weight") / col("weight") ** 2).alias("noise"),
        )
        return predict_cells(cells, sizes, estimate_variance_components(cells)).select(
            *_CELL_KEYS,
            col("direct").alias(f"direct_{outcome}"),
            least(greatest("estimate", lit(lower_bound)), lit(upper_bound)).alias(
                f"estimated_{outcome}"
            ),
            col("std_error").alias(f"{outcome}_std_error"),
        )

    means, shares = run_concurrently(
        survey.spark,
        [
            partial(estimate_outcome, "mean", 1, points),
            partial(estimate_outcome, "share", 0, 1),
        ],
    )
    region_populations, age_populations = (
        nested_literal(list(margin.values()), "array<double>")
        for margin in (regions, ages)
    )
    population = (
        get(region_populations, "region")
        * get(age_populations, "age")
        / float(sum(ages.values()))
    )
    return (
        means.join(shares, _CELL_KEYS)
        .where(population.isNotNull())
        .join(cell_totals.select(*_CELL_KEYS, "respondents"), _CELL_KEYS, "left")
        .select(
            get(string_array_literal(wave_names), "wave").alias("wave_name"),
            get(string_array_literal(regions), "region").alias("region"),
            get(string_array_literal(ages), "age").alias("age_group"),
            zeroifnull("respondents").alias("respondents"),
            *means.drop(*_CELL_KEYS).columns,
            *shares.drop(*_CELL_KEYS).columns,
            population.alias("population"),
            (population * col("estimated_share")).alias("satisfied_population"),
        )
    )


def estimate_variance_components(cells: DataFrame) -> VarianceComponents:
    """Estimate variance components from each cell's `direct` estimate and sampling variance `noise`.

    Follows DerSimonian and Laird. Effects are removed sequentially, and each component is the variance of its
    levels' weighted means in excess of sampling variance. Main effects absorb a little of the finer effects'
    variance, which is conservative.
    """
    weight = col("weight")
    residual = col("residual")
    residuals = cells.withColumn("weight", 1 / col("noise"))
    total_weight, mean = residuals.agg(
        F.sum(weight), F.sum(weight * col("direct")) / F.sum(weight)
    ).first()
    residuals = residuals.withColumn("residual", col("direct") - mean)
    moments = []
    for name, keys in _EFFECT_KEYS.items():
        level_window = Window.partitionBy(*keys)
        level_weight = col(f"{name}_weight")
        effect = col(f"{name}_effect")
        residuals = (
            residuals.withColumn(f"{name}_weight", F.sum(weight).over(level_window))
            .withColumn(
                f"{name}_effect",
                F.sum(weight * residual).over(level_window) / level_weight,
            )
            .withColumn("residual", residual - effect)
        )
        moments.append(
            array(
                F.sum(weight * effect**2),
                F.sum(weight / level_weight),
                F.sum(weight * level_weight),
            )
        )

    sums_of_squares, level_counts, squared_weight_sums = np.array(
        residuals.agg(*moments).first()
    ).T
    contrasts = level_counts.round() - 1
    wave_contrasts, region_contrasts, age_contrasts, pair_contrasts, _ = contrasts
    dof = contrasts - [
        0,
        0,
        0,
        region_contrasts + age_contrasts,
        wave_contrasts + pair_contrasts,
    ]
    scale = (
        (total_weight - squared_weight_sums / total_weight)
        * dof
        / np.maximum(contrasts, 1)
    )
    variances = np.divide(
        sums_of_squares - dof,
        scale,
        out=np.zeros(len(scale)),
        where=(dof > 0) & (scale > 0),
    )
    return VarianceComponents(*variances.clip(_MIN_VARIANCE).tolist())


def predict_cells(
    cells: DataFrame, sizes: tuple[int, int, int], variances: VarianceComponents
) -> DataFrame:
    """Return the best linear unbiased prediction (`estimate`) and `std_error` for every cell in a grid of `sizes`."""
    spark, (_, n_regions, n_ages) = cells.sparkSession, sizes
    ship_library(spark.sparkContext)
    model = _MixedModel(sizes, variances)
    region_age_pairs = spark.range(n_regions * n_ages).selectExpr(
        f"id div {n_ages} AS region", f"id % {n_ages} AS age"
    )
    grouped_cells = region_age_pairs.join(cells, ["region", "age"], "left").groupBy(
        "region", "age"
    )

    partial_entries = grouped_cells.applyInPandas(
        lambda pdf: model.equations(pdf), "row int, column int, value double"
    )
    entries = partial_entries.groupBy("row", "column").sum("value")
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    penalty = np.append(0, np.repeat(1 / np.array(variances[:3]), sizes))
    augmented_matrix = np.column_stack([np.diag(penalty), np.zeros(len(penalty))])
    augmented_matrix[rows, columns] += values
    covariance = np.linalg.inv(augmented_matrix[:, :-1])
    effects = covariance @ augmented_matrix[:, -1]
    schema = "wave long, region long, age long, direct double, estimate double, std_error double"
    return grouped_cells.applyInPandas(
        lambda pdf: model.predictions(pdf, effects, covariance), schema
    )


@dataclass(frozen=True)
class _MixedModel:
    """Model computations for one region-age pair. Shared terms are ordered: intercept, waves, regions, age groups."""

    sizes: tuple[int, int, int]
    variances: VarianceComponents

    def _lay_out(
        self, cells: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]:
        """Build the model inputs for one region-age pair.

        Returns the term indices, the design matrix, each wave's direct estimate and precision, and the
        conditional variance of the interaction effect.
        """
        n_waves, n_regions, _ = self.sizes
        terms = np.append(
            np.arange(1 + n_waves),
            1 + n_waves + np.array([cells.region[0], n_regions + cells.age[0]]),
        )
        design = np.column_stack(
            [np.ones(n_waves), np.eye(n_waves), np.ones((n_waves, 2))]
        )
        by_wave = (
            cells.dropna()
            .astype({"wave": int})
            .set_index("wave")
            .reindex(range(n_waves))
        )
        precision = (1 / (by_wave.noise + self.variances.cell)).fillna(0).to_numpy()
        return (
            terms,
            design,
            by_wave.direct.to_numpy(),
            precision,
            1 / (1 / self.variances.pairing + precision.sum()),
        )

    def equations(self, cells: pd.DataFrame) -> pd.DataFrame:
        """Return this pair's contribution to the shared terms' normal equations. Column -1 is the right-hand side."""
        terms, design, direct, precision, conditional_variance = self._lay_out(cells)
        weights = np.diag(precision) - conditional_variance * np.outer(
            precision, precision
        )
        block = design.T @ weights @ np.column_stack([design, np.nan_to_num(direct)])
        rows, columns = np.nonzero(block)
        entries = {
            "row": terms[rows],
            "column": np.append(terms, -1)[columns],
            "value": block[rows, columns],
        }
        return pd.DataFrame(entries)

    def predictions(
        self, cells: pd.DataFrame, effects: np.ndarray, covariance: np.ndarray
    ) -> pd.DataFrame:
        """Predict this pair's cell in every wave from the shared effects and their error covariance."""
        terms, design, direct, precision, conditional_variance = self._lay_out(cells)
        observed = np.nan_to_num(direct)
        loadings = design - conditional_variance * precision @ design
        synthetic_estimate = (
            loadings @ effects[terms] + conditional_variance * precision @ observed
        )
        synthetic_variance = (
            loadings @ covariance[np.ix_(terms, terms)] * loadings
        ).sum(axis=1) + conditional_variance
        direct_weight = self.variances.cell * precision
        return pd.DataFrame(
            {"wave": range(len(direct)), "region": cells.region[0], "age": cells.age[0]}
        ).assign(
            direct=direct,
            estimate=synthetic_estimate
            + direct_weight * (observed - synthetic_estimate),
            std_error=np.sqrt(
                (1 - direct_weight) * self.variances.cell
                + (1 - direct_weight) ** 2 * synthetic_variance
            ),
        )


def _label_index(column: str, labels: list[str]) -> Column:
    """Return the index of the column's value in `labels`, or `len(labels)` if it is unknown or null."""
    position = array_position(string_array_literal(labels), col(column))
    return when(position > 0, position - 1).otherwise(len(labels))


def _aggregate_cells(
    survey: Survey,
    column: str,
    points: int,
    outcomes: dict[str, Column],
    regions: list[str],
    ages: list[str],
) -> DataFrame:
    rating = scale_point(cell(survey["raw_waves"], column), points).alias("rating")
    weight = when(col("rating").isNotNull(), col("weight"))
    return (
        get_valid_respondents(survey, labels=[_REGION, _AGE], keep=[rating])
        .groupBy(
            "wave_name",
            _label_index(_REGION, regions).alias("region"),
            _label_index(_AGE, ages).alias("age"),
        )
        .agg(
            count("rating").alias("respondents"),
            F.sum(weight).alias("weight"),
            F.sum(weight * weight).alias("squared_weight"),
            *(
                F.sum(weight * value).alias(f"{name}_sum")
                for name, value in outcomes.items()
            ),
            *(
                F.sum(weight * value * value).alias(f"{name}_squares")
                for name, value in outcomes.items()
            ),
        )
    )
