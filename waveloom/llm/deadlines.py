"""Distributed earliest-deadline-first (EDF) scheduling of single-slot jobs in Spark SQL.

The higher-priority half of the jobs never waits for the other half, and the slots it fills do not depend
on its internal order, because a queue is busy whenever a released job is pending. Running sums can
therefore split the slots between the halves. Each half is split recursively, one bit of the job rank at
a time, until each slot maps to one job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    getbit,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.sources.folders import materialise

# A window partition covers 2**SPAN_BITS slots or ranks. This controls parallelism and does not affect the schedule.
SPAN_BITS = 10
_JOB, _SLOT = 1, -1


def assign_edf_slots(jobs: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add a `slot` column, giving each slot to the earliest-`deadline` job whose `release` time has been reached.

    `ties` lists the tie-breaker columns, which must uniquely order jobs with equal deadlines.
    """
    ranked = materialise(
        with_exclusive_prefix_sums(jobs, ["deadline", *ties], rank=lit(1)), "jobs"
    )
    releases = ranked.selectExpr("release AS time", "rank", f"{_JOB} AS step")
    events = releases.union(
        _find_busy_slots(ranked).selectExpr("time", "0L AS rank", f"{_SLOT} AS step")
    )
    n_bits = max(ranked.count() - 1, 0).bit_length()
    for bit in reversed(range(SPAN_BITS, n_bits)):
        events = _assign_rank_bit_across_spans(materialise(events, "events"), bit)
    events = events.withColumn("span", shiftright("rank", SPAN_BITS)).repartition(
        "span"
    )
    for bit in reversed(range(min(SPAN_BITS, n_bits))):
        events = _assign_rank_bit(_with_queue_deltas(events, bit), bit, backlog=lit(0))
    slots = events.where(col("step") == _SLOT).selectExpr("rank", "time AS slot")
    return materialise(ranked.join(slots, "rank").drop("rank"), "slots")


def _aggregate_preceding(
    agg_fn: Callable[[str], Column], column: str, window: WindowSpec
) -> Column:
    return coalesce(
        agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _find_busy_slots(jobs: DataFrame) -> DataFrame:
    """Return the `time` of every occupied slot, using FIFO scheduling, which fills the same slots as EDF."""
    queue = with_exclusive_prefix_sums(
        jobs.select("release", "rank"), ["release", "rank"], place=lit(1)
    )
    queue = queue.selectExpr(
        "place", "release - place AS idle", f"shiftright(place, {SPAN_BITS}) AS span"
    )
    spans = queue.groupBy("span").agg(F.max("idle").alias("idle"))
    preceding_idle = spans.select(
        "span",
        _aggregate_preceding(F.max, "idle", Window.orderBy("span")).alias("carried"),
    )
    idle = greatest(
        "carried", F.max("idle").over(Window.partitionBy("span").orderBy("place"))
    )
    return queue.join(preceding_idle, "span").select(
        (col("place") + idle).alias("time")
    )


def _with_queue_deltas(events: DataFrame, bit: int) -> DataFrame:
    """Add `group` (the rank bits above `bit`) and `change` (the event's delta to the group's high-priority queue)."""
    is_high_priority = getbit("rank", lit(bit)) == 0
    delta = when(is_high_priority, col("step")).otherwise(0)
    return events.withColumns({"group": shiftright("rank", bit + 1), "change": delta})


def _time_ordered_window() -> WindowSpec:
    return Window.partitionBy("span", "group").orderBy("time", desc("step"), "rank")


def _assign_rank_bit(deltas: DataFrame, bit: int, backlog: Column) -> DataFrame:
    """Set `bit` in the rank of slots where the high-priority queue is empty, i.e. the balance hits a new minimum."""
    balances = deltas.withColumn(
        "balance", F.sum("change").over(_time_ordered_window())
    )
    is_free = col("balance") < least(
        -backlog, _aggregate_preceding(F.min, "balance", _time_ordered_window())
    )
    return balances.select(
        "span",
        "time",
        (col("rank") + is_free.cast("long") * (1 << bit)).alias("rank"),
        "step",
    )


def _assign_rank_bit_across_spans(events: DataFrame, bit: int) -> DataFrame:
    """Apply `_assign_rank_bit` to large groups by partitioning on time span and carrying the backlog forward."""
    deltas = _with_queue_deltas(events, bit).withColumn(
        "span", shiftright("time", SPAN_BITS)
    )
    group_window = Window.partitionBy("group").orderBy("span")
    backlogs = (
        deltas.withColumn("balance", F.sum("change").over(_time_ordered_window()))
        .groupBy("span", "group")
        .agg(F.sum("change").alias("change"), F.min("balance").alias("low"))
        .withColumn("opening", _aggregate_preceding(F.sum, "change", group_window))
        .withColumn("low", least(col("opening") + col("low"), lit(0)))
        .select(
            "span",
            "group",
            (col("opening") - _aggregate_preceding(F.min, "low", group_window)).alias(
                "backlog"
            ),
        )
    )
    return _assign_rank_bit(
        deltas.join(backlogs, ["span", "group"]), bit, col("backlog")
    )
