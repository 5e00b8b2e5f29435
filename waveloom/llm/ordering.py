"""Distributed prefix sums that avoid moving the whole table into a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from waveloom.sources.folders import materialise


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    **value_cols: Column
) -> DataFrame:
    """Add a column for each of `value_cols` with its sum over the preceding rows of the same `within` group.

    `order_by` must be unique within a group, and the `within` columns must not be null. The table is
    range-partitioned, so a large group is spread across many tasks. Only a partition's first group can
    continue from an earlier partition, so the broadcast offsets have at most one row per partition.
    """
    partitioned = materialise(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    keys = [*within, "_range"]

    def sum_preceding(value: Column, window: Window) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    offset_window = Window.partitionBy(*within).orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .withColumn(
            "_carried",
            struct(
                *(
                    sum_preceding(col(name), offset_window).alias(name)
                    for name in value_cols
                )
            ),
        )
        .withColumn("_continues", row_number().over(offset_window) > 1)
        .where("_continues")
        .select(*keys, "_carried")
    )
    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    prefix_sums = {
        name: sum_preceding(value, local_window)
        + coalesce(col("_carried")[name], lit(0))
        for name, value in value_cols.items()
    }
    return (
        partitioned.join(broadcast(offsets), keys, "left")
        .withColumns(prefix_sums)
        .drop("_range", "_carried")
    )
