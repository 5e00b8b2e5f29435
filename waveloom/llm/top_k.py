"""Exact top-k inner product search using term-at-a-time scoring.

Rows are partitioned into shards and queries into blocks, both of bounded size, and each (block, shard)
pair is processed in one task. The task builds an inverted index of the shard with one posting list per
term. Each query accumulates its terms' weighted postings into a dense score array and selects the
shard's top k with a partial sort. The per-shard results are then merged. Nothing is pruned or broadcast.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from waveloom.llm.batches import (
    arrow_schema,
    to_record_batch,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from waveloom.session import ship_library
from waveloom.sources.folders import materialise

_HITS_SCHEMA = "query_row long, query_id long, vec_id long, score long"


class _SparseRows(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_SparseRows":
        entries = table["entries"].combine_chunks()
        terms, weights = (field.to_numpy() for field in entries.flatten().flatten())
        return cls(
            terms, weights, sizes_to_offsets(pc.list_value_length(entries).to_numpy())
        )


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert dense `embedding` vectors to sparse rows of `vec_id` and `entries`.

    Each entry has a `term` and a `weight` = floor(scale * x). Vectors that are null, or have a null,
    infinite or NaN component, are dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        vector,
        lambda x, term: struct(term.alias("term"), floor(x * scale).alias("weight")),
    )
    return embeddings.where(is_finite).select("vec_id", entries.alias("entries"))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return up to `k` highest integer inner products per query as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have a `vec_id` and `entries`, an array of integer (term, weight). A query never matches
    its own id. Zero and negative scores are included, and ties go to the smaller `vec_id`. Missing terms
    have zero weight, so vectors may be empty or differ in length. The search fails if scores could
    overflow a long. Lower `shard_rows` and `block_queries` for vectors with many thousands of terms.

    Rows with a null id or null entries are skipped, as are entries containing a null. Duplicate rows are
    treated as separate candidates or queries. Other columns are ignored. If either input is empty, so is
    the result.
    """
    ship_library(rows.sparkSession.sparkContext)
    queries, n_blocks = _partition_vectors(queries, "block", block_queries)
    rows, n_shards = _partition_vectors(rows, "shard", shard_rows)
    schema = arrow_schema(_HITS_SCHEMA)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(_search_shard(block, shard, k), schema)]
        )

    hits = (
        queries.withColumn("shard", _explode_range(n_shards))
        .groupBy("block", "shard")
        .cogroup(
            rows.withColumn("block", _explode_range(n_blocks)).groupBy("block", "shard")
        )
        .applyInArrow(search, _HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Number the valid vectors and hash them into partitions of about `target_size` rows.

    Hashing the row number avoids skew from ids or values. Returns the vectors and the partition count.
    """
    entries = col("entries").cast("array<struct<term: long, weight: long>>")
    valid_vectors = vectors.dropna(subset=["vec_id", "entries"]).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long").alias("vec_id"),
        F.filter(
            entries, lambda entry: entry.term.isNotNull() & (entry.weight != 0)
        ).alias("entries"),
    )
    materialised = materialise(valid_vectors, "vectors")
    n_partitions = max(math.ceil(materialised.count() / target_size), 1)
    return (
        materialised.withColumn(
            partition_col, pmod(xxhash64("row"), n_partitions).cast("int")
        ),
        n_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> dict[str, np.ndarray]:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    rows = _SparseRows.of(shard)
    queries = _SparseRows.of(block)
    term_order = np.argsort(rows.terms, kind="stable")
    terms = rows.terms[term_order]
    posting_rows = offsets_to_segment_ids(rows.offsets)[term_order]
    posting_weights = rows.weights[term_order]
    bounds = (np.searchsorted(terms, queries.terms, side) for side in ("left", "right"))
    postings = np.column_stack([*bounds, queries.weights])

    query_l1_norms = np.bincount(
        offsets_to_segment_ids(queries.offsets), np.abs(queries.weights.astype(float))
    )
    if (
        query_l1_norms.max(initial=0)
        * np.abs(rows.weights.astype(float)).max(initial=0)
        >= 2.0**63
    ):
        raise OverflowError("inner products of these weights may not fit a long")

    hit_ids = [np.zeros(0, np.int64)]
    hit_scores = [np.zeros(0, np.int64)]
    for query_index, query_id in enumerate(query_ids):
        scores = np.zeros(len(vec_ids), np.int64)
        for start, end, weight in postings[
            queries.offsets[query_index] : queries.offsets[query_index + 1]
        ].tolist():
            np.add.at(
                scores, posting_rows[start:end], weight * posting_weights[start:end]
            )
        candidates = np.flatnonzero(vec_ids != query_id)
        top_indices = candidates[_top_k_indices(scores[candidates], k)]
        hit_ids.append(vec_ids[top_indices])
        hit_scores.append(scores[top_indices])
    hit_counts = [len(hits) for hits in hit_ids[1:]]
    return {
        "query_row": np.repeat(block["row"].to_numpy(), hit_counts),
        "query_id": np.repeat(query_ids, hit_counts),
        "vec_id": np.concatenate(hit_ids),
        "score": np.concatenate(hit_scores),
    }


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in linear time. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.append(
        np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)
    )[:k]
