"""Sample composition, weighting diagnostics, and raking to population margins."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waveloom.functions.columns import string_array_literal
from waveloom.operators.relational import join_groups
from waveloom.sources.folders import materialise

MARGIN_ATTRIBUTES = ("gender", "age_group", "government_office_region")


def compute_weighting_efficiency(respondents: DataFrame) -> DataFrame:
    """Compute Kish's effective sample size and design effect for each wave."""
    weight = col("weight")
    totals = respondents.groupBy("wave_name").agg(
        count("*").alias("respondents"),
        F.sum(weight).alias("total_weight"),
        F.min(weight).alias("min_weight"),
        F.max(weight).alias("max_weight"),
        try_divide(F.sum(weight) ** 2, F.sum(weight * weight)).alias("effective_size"),
    )
    return totals.withColumn(
        "design_effect", try_divide("respondents", "effective_size")
    )


def compute_weight_quantiles(
    staged: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate weight percentiles per wave, with a relative rank error of `1/accuracy`."""
    quantiles = percentile_approx(
        "weight", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_weights = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "weight"
    )
    return (
        staged.where(col("weight").isNotNull())
        .groupBy("wave_name")
        .agg(count("*").alias("row_count"), quantiles.alias("weight"))
        .select("wave_name", "row_count", inline(percentile_weights))
        .select("wave_name", "percentile", "row_count", "weight")
    )


def build_composition_cube(
    respondents: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate respondent counts and weights for every combination of the dimensions, with all subtotals.

    Null labels appear as `(none)` and subtotals as `(all)`. Rows are pre-aggregated, so the cube
    expands one row per cell rather than one per respondent.
    """
    cells = respondents.groupBy(
        *(coalesce(name, lit("(none)")).alias(name) for name in dimensions)
    ).agg(count("*").alias("respondents"), F.sum("weight").alias("weight"))
    return (
        cells.cube(*dimensions)
        .agg(
            F.sum("respondents").alias("respondents"),
            F.sum("weight").alias("total_weight"),
        )
        .fillna("(all)", list(dimensions))
    )


def assess_disclosure_risk(
    respondents: DataFrame, attributes: Sequence[str], min_cell_size: int = 5
) -> DataFrame:
    """Count respondents per wave whose label combination is unique or has fewer than `min_cell_size` members."""
    cell_size = col("count")
    risk = (
        respondents.groupBy("wave_name", *attributes)
        .count()
        .groupBy("wave_name")
        .agg(
            F.sum(cell_size).alias("respondents"),
            count("*").alias("cells"),
            count_if(cell_size == 1).alias("unique_respondents"),
            F.sum(when(cell_size < min_cell_size, cell_size).otherwise(0)).alias(
                "at_risk_respondents"
            ),
        )
    )
    return risk.withColumn(
        "at_risk_share", col("at_risk_respondents") / col("respondents")
    )


def _filter_positive_targets(
    population_targets: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    return population_targets.where(
        col("attribute_name").isin(*attributes) & (col("population") > 0)
    )


def collect_population_margins(
    population_targets: DataFrame, attributes: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Collect the positive population targets to the driver as `{attribute: {label: population}}`."""
    margins: dict[str, dict[str, int]] = {attribute: {} for attribute in attributes}
    for target in sorted(
        _filter_positive_targets(population_targets, attributes).collect()
    ):
        margins[target.attribute_name][target.attribute_label] = target.population
    return margins


def compare_to_population(
    respondents: DataFrame,
    population_targets: DataFrame,
    attributes: Sequence[str] = MARGIN_ATTRIBUTES,
) -> DataFrame:
    """Compare each target label's unweighted and weighted share of each wave with its population share."""
    population = col("population").cast("double")
    targets = _filter_positive_targets(population_targets, attributes).withColumn(
        "population_share",
        population / F.sum(population).over(Window.partitionBy("attribute_name")),
    )
    label_keys = ["attribute_name", "attribute_label"]
    label_map = map_from_arrays(string_array_literal(attributes), array(*attributes))
    bases = (
        respondents.groupBy("wave_name", *attributes)
        .agg(count("*").alias("respondents"), F.sum("weight").alias("weight"))
        .select(
            "wave_name", "respondents", "weight", explode(label_map).alias(*label_keys)
        )
        .join(targets, label_keys, "left_semi")
        .groupBy("wave_name", *label_keys)
        .agg(
            struct(
                F.sum("respondents").alias("respondents"),
                F.sum("weight").alias("weight"),
            ).alias("totals")
        )
        .groupBy("wave_name", "attribute_name")
        .agg(
            F.sum("totals.respondents").alias("base_respondents"),
            F.sum("totals.weight").alias("base_weight"),
            map_from_entries(collect_list(struct("attribute_label", "totals"))).alias(
                "by_label"
            ),
        )
    )
    label_totals = col("by_label")[col("attribute_label")]
    return bases.join(targets, "attribute_name").select(
        "wave_name",
        *label_keys,
        zeroifnull(label_totals.respondents).alias("respondents"),
        (zeroifnull(label_totals.respondents) / col("base_respondents")).alias(
            "sample_share"
        ),
        (zeroifnull(label_totals.weight) / col("base_weight")).alias("weighted_share"),
        "population_share",
    )


def rake(
    respondents: DataFrame,
    population_targets: DataFrame,
    attributes: Sequence[str] = MARGIN_ATTRIBUTES,
    iterations: int = 10,
) -> DataFrame:
    """Compute weights that match each wave to the population margins by iterative proportional fitting.

    Respondents with the same labels get the same weight, so the fit runs on each wave's contingency
    table, whose size is bounded by the lookup tables. Labels without a target are not adjusted.
    """
    margins = collect_population_margins(population_targets, attributes)

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        totals = cells["size"].to_numpy(dtype=float)
        adjustments = []
        for attribute, populations in margins.items():
            has_target = cells[attribute].isin(populations).to_numpy()
            label_codes, labels = pd.factorize(cells[attribute][has_target])
            target_totals = np.array(
                [populations[label] for label in labels], dtype=float
            )
            adjustments.append(
                (has_target, label_codes, target_totals / target_totals.sum())
            )
        for has_target, label_codes, target_shares in adjustments * iterations:
            current_totals = np.bincount(label_codes, totals[has_target])
            totals[has_target] *= (
                target_shares * current_totals.sum() / current_totals
            )[label_codes]
        return cells.assign(raked_weight=totals / cells["size"])

    labelled = materialise(
        respondents.select("survey_response_id", "wave_name", *attributes), "labelled"
    )
    cells = labelled.groupBy("wave_name", *attributes).agg(count("*").alias("size"))
    fitted = cells.groupBy("wave_name").applyInPandas(
        fit, f"{cells.schema.toDDL()}, raked_weight double"
    )
    # Use an array as a null-safe join key: unlike separate columns, arrays containing nulls compare equal.
    join_key = array("wave_name", *attributes).alias("cell")
    weighted = join_groups(
        labelled.select("*", join_key),
        fitted.select(join_key, "size", "raked_weight"),
        ["cell"],
        "size",
    )
    return weighted.select("survey_response_id", "wave_name", "raked_weight")
