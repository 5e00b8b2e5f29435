"""Generalised suffix array over multiple symbol sequences, built by prefix doubling with sorts and joins.

The input has one row per symbol: its `position` in the corpus, the range `[start, end)` of its
sequence, and its `rank` in the alphabet. Suffixes do not cross sequence boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    expr,
    floor,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from waveloom.llm.batches import ColumnArrays, apply_to_groups
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.operators.relational import join_salted, union_all
from waveloom.sources.folders import materialise

BLOCK_SLOTS = 4096
_LCP_SCAN_SCHEMA = "slot long, position long, lcp long, length long, open boolean"


def with_rank(rows: DataFrame, keys: Sequence[str], min_count: int = 1) -> DataFrame:
    """Replace `keys` with an order-preserving `rank`, keeping rows whose key occurs at least `min_count` times."""
    key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("count"))
        .where(col("count") >= min_count)
    )
    sorted_keys = key_counts.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranks = sorted_keys.withColumn("rank", monotonically_increasing_id())
    ranked = join_salted(rows, materialise(ranks, "distinct-ranks"), keys, "count")
    return ranked.where(col("rank").isNotNull()).drop("count", *keys)


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's sorted index (`slot`), `position` and longest common prefix length (`lcp`).

    `lcp` is measured against the suffix in the previous slot. Ties between equal suffixes are broken
    by a hash of their position, which distributes them across tasks.
    """
    levels = _prefix_doubling_levels(symbols)
    fully_ranked = (
        level.where(col("end") - col("start") <= 1 << k).selectExpr(
            "position", "end - position AS size", "history"
        )
        for k, level in enumerate(levels)
    )
    slots = with_exclusive_prefix_sums(
        union_all(fully_ranked), ["history", xxhash64("position")], slot=lit(1)
    )
    previous = slots.select(
        (col("slot") + 1).alias("slot"),
        struct("position", "size", "history").alias("above"),
    )
    is_equal = col("history").eqNullSafe(col("above.history"))
    # If two suffixes have equal ranks in exactly the first n levels, their LCP is in [2**(n - 1), 2**n).
    n_equal_levels = F.size(
        F.filter("history", lambda rank, level: rank == get("above.history", level))
    )
    neighbours = slots.join(previous, "slot", "left").select(
        "slot",
        "position",
        when(is_equal, col("size"))
        .otherwise(floor(F.pow(2, n_equal_levels - 1)))
        .alias("lcp"),
        (is_equal | (n_equal_levels < 2)).alias("exact"),
        col("above.position").alias("other"),
        least("size", "above.size").alias("shorter"),
    )
    neighbours = materialise(neighbours, "suffix-array")
    is_exact = col("exact") | (col("lcp") == col("shorter"))
    max_lower_bound = neighbours.where(~is_exact).agg(F.max("lcp")).first()[0] or 1
    extended = _extend_common_prefixes(
        neighbours.where(~is_exact), levels[: max_lower_bound.bit_length() - 1]
    )
    return (
        neighbours.where(is_exact)
        .unionByName(extended)
        .select("slot", "position", "lcp")
    )


def longest_earlier_matches(suffixes: DataFrame, n_slots: int) -> DataFrame:
    """Return the `length` of the longest previous factor (LPF) at each `position`.

    The LPF is the longest prefix of a suffix that also starts at an earlier position. Its length is the
    depth of the deepest LCP interval containing both the suffix and an earlier one. Blocks of the array
    are scanned independently. Only suffixes whose position is a prefix or suffix minimum of their block
    can affect other blocks. Their number is logarithmic, and they are rescanned in progressively larger blocks.
    """
    pending = suffixes.withColumn("length", lit(0))
    finished = []
    block_size = BLOCK_SLOTS
    while True:
        scanned = apply_to_groups(
            pending,
            expr(f"slot div {block_size}"),
            _scan_lcp_intervals,
            _LCP_SCAN_SCHEMA,
        )
        if block_size >= n_slots:
            return union_all([*finished, scanned]).select("position", "length")
        scanned = materialise(scanned, "intervals")
        finished.append(scanned.where("NOT open"))
        pending = scanned.where("open")
        block_size = block_size * BLOCK_SLOTS


def _prefix_doubling_levels(symbols: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per doubling level, where level k ranks suffixes by their first 2**k symbols.

    Fully ranked sequences are excluded from later levels. `history` holds a suffix's ranks up to the
    first level that covers the whole suffix, so sorting by it gives suffix order.
    """

    def with_second_half_rank(level: DataFrame, width: int) -> DataFrame:
        sequence_window = Window.partitionBy("start").orderBy("position")
        return level.withColumn("second", lead("rank", width, -1).over(sequence_window))

    size = col("end") - col("start")
    history = col("history")
    max_size = symbols.agg(F.max(size)).first()[0] or 0
    levels = [
        with_second_half_rank(
            symbols.select(
                "position", "start", "end", "rank", array("rank").alias("history")
            ),
            1,
        )
    ]
    width = 1
    while width < max_size:
        ranked = with_rank(
            levels[-1].where(size > width).withColumnRenamed("rank", "first"),
            ["first", "second"],
        )
        extended_history = when(
            col("end") - col("position") > width, array_append(history, col("rank"))
        )
        width *= 2
        level = ranked.withColumn("history", extended_history.otherwise(history))
        levels.append(materialise(with_second_half_rank(level, width), "ranks"))
    return levels


def _extend_common_prefixes(pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Extend each pair's `lcp` by binary lifting: from the top level down, add 2**k if the level-k ranks match."""
    lcp = col("lcp")
    for k, level in reversed(list(enumerate(levels))):
        full_width = level.where(col("end") - col("position") >= 1 << k)
        ranks = full_width.select(col("position").alias("at"), "rank")
        for side in ("position", "other"):
            joined = pairs.withColumn("at", col(side) + lcp).join(ranks, "at", "left")
            pairs = joined.withColumnRenamed("rank", f"{side}_rank").drop("at")
        is_match = (col("position_rank") == col("other_rank")) & (
            lcp + (1 << k) <= col("shorter")
        )
        pairs = pairs.withColumn("lcp", lcp + when(is_match, 1 << k).otherwise(0)).drop(
            "position_rank", "other_rank"
        )
    return pairs


def _scan_lcp_intervals(block: pa.Table) -> ColumnArrays:
    block = block.sort_by("slot")
    positions = block["position"].to_numpy()
    lcps = block["lcp"].to_numpy().copy()
    lengths = block["length"].to_numpy().tolist()
    # Monotonic stack holding the earliest suffix of each open interval and its LCP with the entry below it.
    stack = []
    for index, (position, depth) in enumerate(zip(positions.tolist(), lcps.tolist())):
        while stack and stack[-1][0] > position:
            _, popped_index, popped_depth = stack.pop()
            lengths[popped_index] = max(lengths[popped_index], depth)
            depth = min(depth, popped_depth)
        if stack:
            lengths[index] = max(lengths[index], depth)
        stack.append((position, index, depth))

    prefix_min = np.minimum.accumulate(positions)
    suffix_min = np.minimum.accumulate(positions[::-1])[::-1]
    is_open = (positions == prefix_min) | (positions == suffix_min)
    open_indices = np.flatnonzero(is_open)
    lcps[open_indices] = np.minimum.reduceat(lcps, np.append(0, open_indices[:-1] + 1))
    return {
        "slot": block["slot"].to_numpy(),
        "position": positions,
        "lcp": lcps,
        "length": lengths,
        "open": is_open,
    }
