"""Column profiles for the raw wave tables, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lower,
    when,
)

from waveloom.functions.columns import string_columns_sql, string_array_literal
from waveloom.functions.waves import extract_table_number
from waveloom.operators.staging import survey_columns

# 2^14 HyperLogLog registers give a standard error of about 0.8%; small sets are counted exactly.
_SKETCH_BITS = 14


def _aggregate_per_column(
    raw_df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per table and column, applying each SQL aggregate template with the column as `{0}`.

    The wide rows are aggregated first, so only the results need to be unpivoted.
    """
    agg_arrays = (
        expr(
            f"array({', '.join(template.format(sql) for sql in string_columns_sql(raw_df, columns))})"
        ).alias(name)
        for name, template in aggregates.items()
    )
    totals_df = raw_df.groupBy("table_name").agg(
        count("*").alias("total_rows"), *agg_arrays
    )
    zipped = arrays_zip(string_array_literal(columns).alias("column_name"), *aggregates)
    return totals_df.select("table_name", "total_rows", inline_outer(zipped))


def null_profile(raw_df: DataFrame, wave_columns: DataFrame) -> DataFrame:
    """Classify each catalogued column of each source table as always, sometimes or never null."""
    columns = [name.lower() for name in survey_columns(raw_df)]
    catalog_df = (
        wave_columns.where(col("table_name").startswith("src_"))
        .select("table_name", lower("column_name").alias("column_name"))
        .where(array_contains(string_array_literal(columns), col("column_name")))
        .distinct()
    )
    status = (
        when(col("non_null_count") == 0, "always_null")
        .when(col("non_null_count") == col("total_rows"), "no_nulls")
        .otherwise("mixed_null_and_non_null")
    )
    return (
        catalog_df.join(
            _aggregate_per_column(raw_df, columns, non_null_count="count({0})"),
            ["table_name", "column_name"],
            "left",
        )
        .fillna(0, ["total_rows", "non_null_count"])
        .withColumn("column_status", status)
    )


def null_profile_summary(profile_df: DataFrame) -> DataFrame:
    """Count each table's columns by null status, ordered by wave."""
    status = col("column_status")
    counts_df = profile_df.groupBy(
        "table_name", extract_table_number("table_name").alias("wave_number")
    ).agg(
        count_if(status == "always_null").alias("columns_with_always_null_response"),
        count_if(status == "mixed_null_and_non_null").alias(
            "columns_with_null_and_non_null"
        ),
        count_if(status == "no_nulls").alias("columns_with_no_nulls"),
    )
    return counts_df.orderBy("wave_number", "table_name")


def column_cardinality(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct string values per table and column, to distinguish codes from ids and free text."""
    # Hash the values first: the sketch ignores empty strings, and it also processes hashes much faster.
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {_SKETCH_BITS}))"
    profile_df = _aggregate_per_column(
        raw_df,
        survey_columns(raw_df),
        non_null_count="count({0})",
        approx_distinct=estimate_sql,
    )
    return profile_df.where(col("non_null_count") > 0).drop("total_rows")
