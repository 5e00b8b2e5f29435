"""Generic DataFrame operations that handle data skew, so that a hot key never overloads a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import is_small

LARGEST_GROUPS = 10_000
SMALLEST_SALTED_GROUP = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def tagged_union(dfs_by_name: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `tag_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the row with the highest `order_by` per key (nulls rank lowest) and add aggregates over the key's rows.

    Unlike a ranking window, this uses partial aggregation before the shuffle and supports streaming.
    """
    payload = struct(
        *(df[f"`{name}`"] for name in df.columns if name not in (*keys, *aggregates))
    )
    top_row = max_by(payload, struct(*order_by)).alias("winner")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*keys)
        .agg(top_row, *agg_exprs)
        .select(*keys, "winner.*", *aggregates)
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Left-join `rows` to `groups`, which has one row per key and the key's row count in the `size` column.

    Uses a broadcast join if `groups` is small, and `join_salted` otherwise.
    """
    return join_stored_groups(rows, materialise(groups, "groups"), keys, size)


def join_stored_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join like `join_groups` when `groups` is already materialised and therefore cheap to read repeatedly."""
    if is_small(groups):
        return rows.join(broadcast(groups), list(keys), "left")
    return join_salted(rows, groups, keys, size)


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run the salted shuffle join behind `join_stored_groups`, for groups known to grow with the row count.

    A fixed number of the largest groups is broadcast. Their rows, and rows with a null key, then get
    a salt that distributes them across shuffle partitions and never matches in the second join.
    """
    payload = struct(*(name for name in groups.columns if name not in keys))
    large_groups = groups.where(col(size) >= SMALLEST_SALTED_GROUP)
    top_groups = (
        large_groups.orderBy(desc(size), *keys)
        .limit(LARGEST_GROUPS)
        .select(*keys, payload.alias("large_group"))
    )
    needs_salt = reduce(
        Column.__or__, (isnull(key) for key in keys), col("large_group").isNotNull()
    )
    # Avoid a literal: Catalyst would constant-fold it and drop the salt from the join keys.
    default_salt = when(col(size).isNotNull(), -1).alias("salt")
    return (
        rows.join(broadcast(top_groups), list(keys), "left")
        .withColumn("salt", when(needs_salt, spark_partition_id()).otherwise(-1))
        .join(
            groups.select(*keys, default_salt, payload.alias("group")),
            [*keys, "salt"],
            "left",
        )
        .withColumn("group", coalesce("large_group", "group"))
        .select("*", "group.*")
        .drop("salt", "large_group", "group")
    )


class RunningTotal(NamedTuple):
    """A running total of `amount` that resets at each row where `restart` is true."""

    restart: Column
    amount: Column


def with_running_totals(
    df: DataFrame, partition_by: Sequence[str], order: str, **totals: RunningTotal
) -> DataFrame:
    """Add each running total over the preceding rows, excluding the current row. Partitions must be bounded in size.

    `<name>_restarted` indicates whether an earlier row in the partition reset the total.
    """
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_sums = {
        name: coalesce(F.sum(total.amount).over(window), lit(0))
        for name, total in totals.items()
    }
    restart_offsets = {
        f"{name}_restarted": last(
            when(total.restart, col(name)), ignorenulls=True
        ).over(window)
        for name, total in totals.items()
    }
    running_totals = {
        name: col(name) - coalesce(f"{name}_restarted", lit(0)) for name in totals
    }
    restart_flags = {name: col(name).isNotNull() for name in restart_offsets}
    return (
        df.withColumns(cumulative_sums)
        .withColumns(restart_offsets)
        .withColumns(running_totals | restart_flags)
    )


def with_blockwise_running_totals(
    df: DataFrame, key: str, block: str, order: str, **totals: RunningTotal
) -> DataFrame:
    """Add totals like `with_running_totals` over all rows of `key`, which may be too many for one task.

    Totals are computed within each block, then carried into later blocks using one summary row per block.
    """
    local_df = with_running_totals(df, [key, block], order, **totals)
    block_summaries = local_df.groupBy(key, block).agg(
        *(
            struct(
                bool_or(total.restart).alias("restart"),
                max_by(
                    when(total.restart, 0).otherwise(col(name)) + total.amount, order
                ).alias("amount"),
            ).alias(name)
            for name, total in totals.items()
        )
    )
    carry_totals = {
        f"{name}_carried": RunningTotal(col(name).restart, col(name).amount)
        for name in totals
    }
    carry_df = with_running_totals(
        block_summaries, [key], block, **carry_totals
    ).select(key, block, *carry_totals)
    global_totals = {
        name: col(name)
        + when(col(f"{name}_restarted"), 0).otherwise(col(f"{name}_carried"))
        for name in totals
    }
    return (
        local_df.join(carry_df, [key, block])
        .withColumns(global_totals)
        .select(*df.columns, *totals)
    )
