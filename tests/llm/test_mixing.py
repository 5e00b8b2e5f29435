"""Tests that source mixing follows earliest-deadline-first (EDF) scheduling, within one block of the target shares."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan
from waveloom.llm import deadlines
from waveloom.llm.mixing import (
    build_mix_schedule,
    mix_sources,
    compute_tempered_weights,
)
from waveloom.llm.ordering import with_exclusive_prefix_sums

SCHEMA = "doc_id long, text string, source string"


def create_sources_df(spark, **sizes: int):
    return create_corpus_df(
        spark,
        ((n, "text", source) for n, source in enumerate(Counter(sizes).elements())),
        SCHEMA,
    )


def reference_schedule(
    shares: dict[str, Fraction], block_counts: dict[str, int]
) -> list[tuple]:
    scheduled_counts, schedule = Counter(), []
    while True:
        ready_sources = [
            name
            for name, share in shares.items()
            if scheduled_counts[name] // share <= len(schedule)
        ]
        deadline, name = min(
            (math.ceil((scheduled_counts[name] + 1) / shares[name]), name)
            for name in ready_sources
        )
        if scheduled_counts[name] == block_counts[name]:
            return schedule
        schedule.append(
            (
                len(schedule),
                name,
                scheduled_counts[name],
                scheduled_counts[name] // shares[name],
                deadline,
            )
        )
        scheduled_counts[name] += 1


@pytest.mark.parametrize(
    ("weights", "block_docs"),
    [
        ({"a": 5, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}, 1),
        ({"a": 0.47, "b": 0.29, "c": 0.13, "d": 0.07, "e": 0.04}, 3),
    ],
)
def test_schedule_matches_edf_and_stays_within_one_block_of_target(
    spark, set_conf, weights, block_docs
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {name: 2_000 if name == "a" else 301 for name in weights}
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    shares = {
        name: weight / sum(exact_weights.values())
        for name, weight in exact_weights.items()
    }
    schedule = build_mix_schedule(
        create_sources_df(spark, **sizes), weights, block_docs
    ).collect()
    assert sorted(row.doc_id for row in schedule) == list(range(sum(sizes.values())))
    assert len({row.position for row in schedule}) == len(schedule)

    slots = sorted(
        {
            (row.slot, row.source, row.block, row.release, row.deadline)
            for row in schedule
            if row.selected
        }
    )
    assert slots == reference_schedule(
        shares, {name: math.ceil(size / block_docs) for name, size in sizes.items()}
    )
    assert len(slots) > 300
    scheduled_counts = Counter()
    for slot, source, _, release, deadline in slots:
        scheduled_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_default_weights_downsample_large_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    docs_df = create_sources_df(spark, large=3_600, medium=400, small=100, tiny=1)
    assert compute_tempered_weights(docs_df) == {
        "large": 2_704,
        "medium": 400,
        "small": 100,
        "tiny": 1,
    }
    mixed_df = mix_sources(docs_df, block_docs=1)
    # In the second period, the large source gets six slots before the exhausted medium source is due.
    assert_rows_equal(
        mixed_df.groupBy("source").count(),
        [("large", 2_710), ("medium", 400), ("small", 100), ("tiny", 1)],
    )
    for df in (mixed_df, build_mix_schedule(docs_df)):
        assert not re.search(
            "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(df)
        )


def test_preserves_weights_of_many_small_sources(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id < 10000, 'large', string(id)) AS source"
    )
    assert compute_tempered_weights(docs_df, exponent=1) == {"large": 10_000} | {
        str(n): 1 for n in range(10_000, 30_000)
    }


def test_tiny_sources_are_fully_selected_alongside_large_sources(spark):
    source_expr = "CASE WHEN id < 2 THEN string(id) WHEN id < 20000 THEN 'books' ELSE 'web' END AS source"
    schedule_df = build_mix_schedule(
        spark.range(50_000).selectExpr("id AS doc_id", "'text' AS text", source_expr)
    )
    selected_counts = dict(
        schedule_df.where("selected").groupBy("source").count().collect()
    )
    assert 27_000 < selected_counts.pop("web") < 28_000
    assert selected_counts == {"0": 1, "1": 1, "books": 19_998}
    assert schedule_df.where(
        "slot IS NULL OR slot < release OR slot >= deadline"
    ).isEmpty()


def test_edf_slots_across_spans_match_single_queue_reference(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "SPAN_BITS", 4)
    rng = random.Random(26)
    jobs = [
        (release + rng.randrange(1, 90), n, release)
        for n, release in enumerate(rng.choices(range(260), k=250))
    ]
    pending_jobs, expected = set(jobs), []
    for slot in range(600):
        if job := min((job for job in pending_jobs if job[2] <= slot), default=None):
            pending_jobs.remove(job)
            expected.append((*job, slot))
    assert_rows_equal(
        deadlines.assign_edf_slots(
            create_corpus_df(spark, jobs, "deadline long, job long, release long"),
            ["job"],
        ),
        expected,
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_interleaves_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, None) for row in build_edge_case_rows()] + [
        (n, "long " * 100_000, "web") for n in range(11)
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows, SCHEMA))
    mixed_rows = mix_sources(
        docs_df, {"web": 1, None: 1, "absent": 9}, block_docs=1
    ).collect()
    assert_rows_equal(mixed_rows, docs_df)
    assert [row.source for row in dict.fromkeys(mixed_rows)] == ["web", None] * 11


def test_skips_unweighted_sources_and_rejects_invalid_weights(spark):
    docs_df = create_sources_df(spark, a=2, b=1)
    result_df = build_mix_schedule(docs_df, {"a": 1}, block_docs=1).select(
        "source", "weight", "slot", "selected"
    )
    assert_rows_equal(
        result_df, [("a", 1.0, 0, True), ("a", 1.0, 1, True), ("b", None, None, False)]
    )
    assert mix_sources(docs_df, {}).isEmpty()
    assert build_mix_schedule(create_sources_df(spark)).isEmpty()
    for weights in ({"a": 1, "b": -1}, {"a": 1, "b": math.pi}):
        with pytest.raises(ValueError, match="weight"):
            build_mix_schedule(docs_df, weights)


def test_prefix_sums_are_correct_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(14)
    totals = Counter()
    expected = []
    for order in range(600):
        group = rng.choice("aaaaabc")
        amount = rng.randrange(9)
        expected.append((group, order, amount, totals[group]))
        totals[group] += amount
    input_df = create_corpus_df(
        spark,
        (row[:3] for row in rng.sample(expected, 600)),
        "group string, order int, amount int",
    )
    assert_rows_equal(
        with_exclusive_prefix_sums(input_df, ["order"], ["group"], total=col("amount")),
        expected,
    )
