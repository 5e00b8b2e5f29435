"""Test SimHash covering masks and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    create_corpus_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal
from waveloom.llm.components import connected_components
from waveloom.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_close_pairs(fingerprints, radius=3):
    return (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_flips_within_radius_are_excluded_by_at_least_one_mask(radius):
    for free_bits in (2**64 - 1, 0xF0F0_1234_8000_0001):
        masks = build_covering_masks(free_bits, radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(
            mask & ~free_bits == 0 and 2 * mask.bit_count() >= free_bits.bit_count() - 2
            for mask in masks
        )
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if free_bits >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng, fingerprints = random.Random(10), set()
    for cluster_size in (400, 60, 3, 2, 1):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.choice([1, *[2, 3, 4] * 4]))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    expected = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert 20 < len(set(expected.values())) < len(fingerprints) / 2
    edges = find_spanning_edges(
        create_corpus_df(
            spark, ([fingerprint] for fingerprint in fingerprints), "fingerprint long"
        ),
        3,
        max_bucket=30,
    ).collect()
    assert reference_components(fingerprints, edges) == expected


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(200)] + [(-1, -n) for n in range(2, 3_000)]
    edges += [(500, 501), (501, 500), (7_000, 7_000)]
    components_df = connected_components(
        create_corpus_df(spark, edges, "a long, b long")
    )
    assert_rows_equal(
        components_df.groupBy("component").count().drop("component"),
        [(201,), (2_999,), (2,)],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_groups_match_pairwise_reference_without_broadcast_joins(spark):
    rng, texts = random.Random(11), []
    for num_variants in (40, 5, 2, 1, 1):
        words = generate_text(rng, 300).split()
        for _ in range(num_variants):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    texts += [texts[3].upper().replace(" ", "\n ")] * 30 + [generate_text(rng, 40_000)]
    rows = rng.sample(list(enumerate(texts)), len(texts)) + build_edge_case_rows()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert max(map(len, groups.values())) > 4

    def summarize_group(fingerprint):
        doc_ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        return (
            f"{fingerprint:016x}",
            min((doc_id for doc_id in doc_ids if doc_id is not None), default=None),
            len(doc_ids),
        )

    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert_rows_equal(
        groups_df,
        [
            (doc_id, *summarize_group(fingerprint))
            for (doc_id, _), fingerprint in zip(rows, fingerprints)
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = (generate_text(random.Random(seed), 2_000) for seed in (12, 13))
    expected_rows = [(1, text), (4, other_text), (5, None), (None, "alone")]
    rows = [
        *expected_rows,
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, other_text),
        (6, " "),
        (5, None),
        (None, "alone"),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(create_corpus_df(spark, data))
        for data in (rows, expected_rows)
    )
    assert_rows_equal(drop_near_duplicates(docs_df), expected_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).isEmpty()
