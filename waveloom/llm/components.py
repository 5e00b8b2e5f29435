"""Connected components by randomised contraction, implemented with aggregations and joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from waveloom.operators.relational import join_stored_groups
from waveloom.sources.folders import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another by the edges `(a, b)` with its `component`, a representative node.

    In each round, every node takes the label of the lowest-hash node among itself and its neighbours, and
    the edges are relabelled. This removes at least a quarter of the nodes on average for any graph, so
    even a long chain needs only a logarithmic number of rounds. `degree` is the node's edge count.
    """
    edges = _stored(
        edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    round_labels = [_propagate_labels(edges, seed=0)]
    while not (
        edges := _stored(
            _relabel_nodes(
                _relabel_nodes(edges, "a", round_labels[-1]), "b", round_labels[-1]
            )
        )
    ).isEmpty():
        round_labels.append(_propagate_labels(edges, seed=len(round_labels)))
    labels = round_labels.pop()
    for previous_labels in reversed(round_labels):
        labels = materialise(
            _relabel_nodes(previous_labels, "component", labels), "components"
        )
    return labels


def _stored(edges: DataFrame) -> DataFrame:
    return materialise(edges.where("a != b"), "links")


def _propagate_labels(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(priority_a < priority_b, col("a")).otherwise(col("b")).alias("winner"),
        least(priority_a, priority_b).alias("priority"),
    )
    labels = endpoints.groupBy("node").agg(
        min_by("winner", "priority").alias("component"), count("*").alias("degree")
    )
    return materialise(labels, "names")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        col("node").alias(column),
        col("component").alias("name"),
        col("degree").alias("uses"),
    )
    joined = join_stored_groups(df, lookup, [column], "uses")
    return joined.withColumn(column, coalesce("name", column)).select(*df.columns)
