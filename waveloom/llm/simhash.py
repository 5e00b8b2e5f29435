"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

Each bit position is labelled with a non-zero vector of `radius + 1` bits. Each such vector v defines one
hash table, whose mask selects the positions whose label has an odd inner product with v. The labels of
any `radius` positions are all orthogonal to some v, so two fingerprints that differ only at those positions
collide under that mask. There are therefore no false negatives within the Hamming radius (Pagh, 2016).
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    lower,
    lpad,
    size,
)

from waveloom.functions.columns import nested_literal
from waveloom.llm.batches import (
    ColumnArrays,
    document_key,
    map_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    concat_ranges,
    reduce_segments,
    split_into_words,
)
from waveloom.llm.components import connected_components
from waveloom.llm.copies import SALTED_JOIN_KEYS, prepare_salted_join
from waveloom.operators.relational import join_salted, union_all
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import broadcast_if_small

HASH_SEED = 42
_BUCKET_KEYS = ["mask", "bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size` for each row.

    Fingerprints within Hamming distance `radius` share an edge, and each connected component is identified
    by its smallest `doc_id`. Texts are never truncated. Null, empty and blank texts have fingerprint zero,
    which is matched like any other value. Duplicate rows are preserved. Rows with a null id are included,
    but `component_id` is null only if every id in the component is null. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id, unchanged."""
    decisions = (
        _assign_components(docs, shingle_words, radius)
        .where("component_size > 1")
        .groupBy("document", (col("document") == col("first")).alias("stays"))
        .agg(count("*").alias("copies"))
    )
    duplicates = materialise(decisions.where("NOT stays OR copies > 1"), "surplus")
    rows, duplicates = prepare_salted_join(
        docs, document_key(), duplicates, copies=duplicates
    )
    duplicates = broadcast_if_small(duplicates)
    retained_copies = rows.join(
        duplicates.where("stays"), SALTED_JOIN_KEYS, "left_semi"
    )
    deduplicated = retained_copies.groupBy("document").agg(first("row").alias("row"))
    return (
        rows.join(duplicates, SALTED_JOIN_KEYS, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of `text` as a long. A bit is set if more than half of the shingles' XXH64 hashes set it.

    Shingles are word n-grams with ASCII letters lowercased, and repeated shingles count every time.
    A text with fewer than `shingle_words` words forms a single shingle.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "bits long"
    )["bits"]


def build_covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return submasks of `free_bits` such that, for any `radius` bit positions, some mask excludes them all."""
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    positions = [position for position in range(64) if free_bits >> position & 1]
    labels = {
        position: vectors[index % len(vectors)]
        for index, position in enumerate(positions)
    }
    return [
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 512
) -> DataFrame:
    """Return edges `(a, b)` between distinct `fingerprint`s, with the same components as all pairs within `radius`.

    Members of a bucket are equal under its mask, so they can differ only in the unmasked bits. Buckets
    with more than `max_bucket` members are therefore split with covering masks over those bits, which
    loses no pairs, until none is oversized. Each final bucket is compared pairwise in memory and emits
    fewer edges than it has members.
    """
    max_bucket = max(max_bucket, 1 << radius)
    pending, masks, finished = (
        fingerprints.select("fingerprint", lit(0).alias("mask")),
        [0],
        [],
    )
    while True:
        refined_masks = {
            mask: [
                _to_signed_int64(mask | extra)
                for extra in build_covering_masks(~mask, radius)
            ]
            for mask in masks
        }
        table_masks = nested_literal(refined_masks, "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        entries = pending.select("fingerprint", explode(table_masks).alias("mask"))
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = entries.groupBy(*_BUCKET_KEYS).agg(count("*").alias("members"))
        oversized_buckets = materialise(
            bucket_sizes.where(col("members") > max_bucket), "overfull"
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        oversized_buckets = broadcast_if_small(oversized_buckets)
        finished.append(entries.join(oversized_buckets, _BUCKET_KEYS, "left_anti"))
        if not masks:
            break
        pending = materialise(
            entries.join(oversized_buckets, _BUCKET_KEYS, "left_semi"), "crowded"
        )
    buckets = (
        union_all(finished)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
    )
    candidate_buckets = buckets.where(size("members") > 1).select("members")
    return map_batches(
        candidate_buckets,
        partial(_link_bucket_members, radius=radius),
        "a long, b long",
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with its component's size and smallest key (`first`)."""
    keyed = docs.select(
        document_key().alias("document"),
        simhash_fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialise(keyed, "fingerprints")
    grouped = fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("copies")
    )
    distinct = materialise(grouped, "distinct-fingerprints")
    labels = connected_components(find_spanning_edges(distinct, radius)).select(
        "node", "component"
    )
    members = distinct.join(
        broadcast_if_small(labels), col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint",
        "first",
        "copies",
        coalesce("component", "fingerprint").alias("component"),
    )
    components = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    assignments = join_salted(
        members.drop("first"),
        materialise(components, "groups"),
        ["component"],
        "component_size",
    )
    return join_salted(
        fingerprints,
        materialise(assignments.drop("component"), "classes"),
        ["fingerprint"],
        "copies",
    )


def _to_signed_int64(bits: int) -> int:
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def _compute_fingerprints(texts: pa.Array, width: int) -> ColumnArrays:
    words, word_offsets = split_into_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary())
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    ends = np.repeat(word_offsets[1:], n_shingles)
    parts = (
        words.take(pa.array(starts + shift, mask=starts + shift >= ends))
        for shift in range(width)
    )
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip").to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingles),
    )

    offsets = sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.uint64)
    for low_bit in range(0, 64, 8):
        byte = (hashes >> low_bit).astype(np.uint8)
        for bit in range(8):
            bit_counts = reduce_segments(np.add, byte >> bit & 1, offsets)
            fingerprints[2 * bit_counts > n_shingles] |= np.uint64(1 << (low_bit + bit))
    return {"bits": fingerprints.view(np.int64)}


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[ColumnArrays]:
    """Compare all pairs within each bucket and emit an edge from each non-root member to its union-find root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        unsigned = members.view(np.uint64)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        for gap in range(1, np.diff(offsets).max(initial=0)):
            left = left[left + gap < bucket_ends[left]]
            matches = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + gap]) <= radius
            ]
            roots = _union_components(roots, matches, matches + gap)
        is_non_root = roots != np.arange(len(roots))
        yield {"a": members[is_non_root], "b": members[roots[is_non_root]]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
