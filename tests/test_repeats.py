"""Test that all duplicate keys in long tables are found without shuffling most of the rows."""

from pyspark.sql.functions import col, lit, md5, when

from tests.support import assert_rows_equal, get_physical_plan
from waveloom.operators import repeats
from waveloom.operators.checks import check_unique
from waveloom.operators.model_checks import find_duplicate_keys
from waveloom.schemas import DECODED_ANSWERS


def test_only_duplicate_candidates_are_shuffled(spark):
    first_key_col, *other_key_cols = DECODED_ANSWERS.key
    key = when(col("id") < 50_100, md5((col("id") % 50_000).cast("string")))
    df = spark.range(0, 51_000, 1, 5).select(
        key.alias(first_key_col), *(lit("x").alias(name) for name in other_key_cols)
    )
    assert (
        1_100
        <= repeats.find_duplicate_candidates(df, DECODED_ANSWERS.key).count()
        < 1_300
    )

    duplicates_df = find_duplicate_keys([(DECODED_ANSWERS, df)])
    plan = get_physical_plan(duplicates_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert_rows_equal(
        duplicates_df.drop("model"), check_unique(df, DECODED_ANSWERS.key)
    )


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS_PER_FILTER", 1)
    df = spark.range(0, 150_000, 1, 3).select((col("id") % 100_000).alias("key"))
    assert (
        check_unique(repeats.find_duplicate_candidates(df, ["key"]), ["key"]).count()
        == 50_000
    )


def test_shuffle_files_are_removed_after_filters_are_stored(spark, shuffle_bytes_left):
    candidates_df = repeats.find_duplicate_candidates(
        spark.range(0, 20_010, 1, 3).selectExpr("id % 20000 AS key"), ["key"]
    )
    assert shuffle_bytes_left() == 0
    assert check_unique(candidates_df, ["key"]).count() == 10


def test_overloaded_filters_keep_false_positive_rate_low(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS_PER_FILTER", 1)
    df = spark.range(0, 211_000, 1, 3).select((col("id") % 200_000).alias("key"))
    candidates_df = repeats.find_duplicate_candidates(df, ["key"])
    assert candidates_df.where("key < 11000").count() == 22_000
    assert candidates_df.where("key >= 11000").count() < 2_500
