"""Test the skew-resistant relational operators and the guards on collects, broadcasts and writes."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.support import assert_rows_equal, get_physical_plan, write_files
from waveloom.operators import relational
from waveloom.session import run_concurrently
from waveloom.sources import small_tables
from waveloom.sources.folders import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialise,
    create_temp_folder,
    store,
)
from waveloom.sources.small_tables import create_dataframe


def test_deduplicate_by_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, 9.0, "old"),
        ("a", 2, None, "no weight"),
        ("a", 2, -1.0, None),
        (None, 1, None, "alone"),
    ]
    df = create_dataframe(
        spark, rows, "key string, day int, weight double, note string"
    )
    deduplicated_df = relational.deduplicate_by_key(
        df, ["key"], ["day", "weight"], copies=count("*")
    )
    assert_rows_equal(
        deduplicated_df, [("a", 2, -1.0, None, 3), (None, 1, None, "alone", 1)]
    )


@pytest.mark.parametrize("broadcast_all", [True, False])
def test_join_groups_with_hot_and_null_keys(
    spark, monkeypatch, set_conf, broadcast_all
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(relational, "is_small", lambda _: broadcast_all)
    monkeypatch.setattr(relational, "LARGEST_GROUPS", 2)
    keys = (
        [0] * 300
        + [None] * 300
        + [i // 2 for i in range(2, 200)]
        + list(range(500, 600))
    )
    df = create_dataframe(spark, enumerate(keys), "id int, key int")
    groups_df = df.dropna().groupBy("key").count().where("count > 1")
    group_sizes = Counter(key for key in keys if key is not None)
    expected = [
        (key, index, group_sizes[key] if group_sizes[key] > 1 else None)
        for index, key in enumerate(keys)
    ]
    assert_rows_equal(relational.join_groups(df, groups_df, ["key"], "count"), expected)


def test_join_groups_spreads_hot_key_across_partitions(spark, monkeypatch, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(relational, "is_small", lambda _: False)
    df = spark.range(0, 6_000, 1, 32).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = relational.join_groups(df, df.groupBy("key").count(), ["key"], "count")
    hot_key_counts = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    )
    assert hot_key_counts.total() == 2_000
    assert max(hot_key_counts.values()) < 1_000


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key in "ab":
        total = 0
        for position in range(200):
            row = (key, position // 7, position, rng.random() < 0.08, rng.randrange(5))
            rows.append(row)
            expected.append((*row, total))
            total = row[4] + (0 if row[3] else total)
    df = create_dataframe(
        spark,
        rng.sample(rows, len(rows)),
        "key string, block int, at int, restart boolean, amount int",
    )
    running_total = relational.RunningTotal(col("restart"), col("amount"))
    assert_rows_equal(
        relational.with_blockwise_running_totals(
            df, "key", "block", "at", total=running_total
        ),
        expected,
    )


def test_large_table_is_not_broadcast(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)

    def is_broadcast(df) -> bool:
        return "Broadcast" in get_physical_plan(
            spark.range(9).join(small_tables.broadcast_if_small(df), "id")
        )

    assert is_broadcast(spark.range(400_000))
    assert not is_broadcast(spark.range(500_000))
    text = repeat(col("id").cast("string"), 100)
    for wide_col in (text, array(text), struct(text.alias("text"))):
        assert not is_broadcast(spark.range(50_000).withColumn("wide", wide_col))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(small_tables.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(small_tables.RowLimitExceededError):
        small_tables.collect_bounded(spark.range(4), 3, "rows")


def test_materialise_writes_to_checkpoint_dir(spark, monkeypatch, tmp_path):
    conf = {CHECKPOINT_DIR_CONFIG_KEY: str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    assert all(
        str(tmp_path) in path
        for path in materialise(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONFIG_KEY):
        create_temp_folder(cluster_session, "numbers")


def test_run_concurrently_completes_other_actions_after_failure(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[lambda: completed.append(1)] * 20])
    assert len(completed) == 20


@pytest.mark.parametrize("name", ["notes.txt", "party.csv", "drop_1/export.csv"])
def test_store_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    folder = write_files(tmp_path / "mine", {name: "keep me"})
    for path in (folder, f"{folder}/{name}"):
        with pytest.raises(FileExistsError):
            store(spark.range(1), path)
    assert (tmp_path / "mine" / name).read_text() == "keep me"
