"""Tests that nearest-neighbour search stays exact while pruning pairs and shuffling few candidates."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_corpus_df, reference_token_ids, generate_text
from waveloom.llm import packing
from waveloom.llm.batches import sizes_to_offsets
from waveloom.llm.packing import CorpusStatistics, ShardIndex, pack_documents
from waveloom.llm.tokens import Encoded


def test_multi_block_search_matches_brute_force_with_few_candidates(
    spark, word_vocabulary, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_map_batches = packing.map_batches
    candidate_count = spark.sparkContext.accumulator(0)
    neighbours = []

    def count_candidates(results):
        for columns in results:
            candidate_count.add(len(columns.get("best", ())))
            yield columns

    def assign_single_shard(numbered_df, neighbours_df, _):
        neighbours.extend(sorted(neighbours_df.collect()))
        return numbered_df.selectExpr("row", "0L AS shard")

    monkeypatch.setattr(
        packing,
        "map_batches",
        lambda df, task, ddl: original_map_batches(
            df, lambda b: count_candidates(task(b)), ddl
        ),
    )
    monkeypatch.setattr(packing, "_shards", assign_single_shard)
    rng = random.Random(31)
    translation_table = str.maketrans("etaoinshrd", "ukzyvbmgwp")
    texts = [
        generate_text(rng, rng.randint(5, 90), 300).translate(
            translation_table if n % 3 else {}
        )
        for n in range(240)
    ]
    pack_documents(
        create_corpus_df(spark, enumerate(texts)), word_vocabulary, 1, shard_tokens=800
    )

    term_freqs = np.array(
        [
            np.bincount([*ids, 1], minlength=1 << 16)
            for ids in reference_token_ids(word_vocabulary, texts)
        ]
    )
    term_freqs = term_freqs[:, term_freqs.any(axis=0)]
    doc_freqs = (term_freqs > 0).sum(axis=0)
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    idf = np.log1p((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    bm25_scores = (term_freqs > 0) @ (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    ).T
    np.fill_diagonal(bm25_scores, 0)
    assert [row.best for row in neighbours] == bm25_scores.argmax(axis=1).tolist()
    assert [row.score for row in neighbours] == pytest.approx(
        bm25_scores.max(axis=1), rel=1e-5
    )
    assert len(texts) <= candidate_count.value <= 4 * len(texts)


def test_score_bounds_prune_most_pairs_without_missing_matches_at_threshold(
    monkeypatch,
):
    rng = np.random.default_rng(32)
    statistics = CorpusStatistics(rng.random(400) + 0.5, 50.0)

    def build_index(first_id: int) -> ShardIndex:
        """Index synthetic documents drawn from 200 token IDs. Every tenth document uses the other 200 IDs."""
        doc_lengths = rng.integers(5, 100, 1_000)
        id_offsets = np.repeat(
            first_id + 200 * (np.arange(1_000) % 10 == 0), doc_lengths
        )
        return ShardIndex(
            Encoded(
                (rng.integers(0, 200, len(id_offsets)) + id_offsets) % 400,
                sizes_to_offsets(doc_lengths),
            ),
            statistics,
        )

    seeds = build_index(0)
    documents = build_index(200)
    scores = documents.scores_for(seeds)
    restored_index = documents.from_row(
        pa.record_batch(documents.to_row()).to_struct_array()[0], 1_000
    )
    scored_pair_counts = []
    original_scores_for = type(restored_index).scores_for

    def spy_scores_for(index, queries):
        scored_pair_counts.append(index.n_documents * queries.n_documents)
        return original_scores_for(index, queries)

    monkeypatch.setattr(type(restored_index), "scores_for", spy_scores_for)
    meets_threshold = np.arange(1_000) % 10 == 0
    best_scores = np.zeros(1_000)
    for rows, best, score in restored_index.offers_to(
        seeds, scores.max(axis=1) * np.where(meets_threshold, 1, 3)
    ):
        assert score == pytest.approx(scores[rows, best], rel=1e-5)
        best_scores[rows] = np.maximum(best_scores[rows], score)
    assert best_scores[meets_threshold] == pytest.approx(
        scores.max(axis=1)[meets_threshold], rel=1e-5
    )
    assert sum(scored_pair_counts) < scores.size / 3


def test_index_is_deserialised_once_for_all_seeds_and_excludes_unused_token_ids(
    monkeypatch,
):
    documents = Encoded(
        np.random.default_rng(34).integers(0, 300, 4_000, np.uint16) * 100,
        np.arange(0, 4_001, 40),
    )
    statistics = CorpusStatistics(np.random.default_rng(35).random(50_000) + 0.5, 40.0)
    full_index = ShardIndex(documents, statistics)
    scores = full_index.scores_for(full_index)
    np.fill_diagonal(scores, 0)
    table = pa.table(
        {
            "block": np.arange(100) // 25,
            "number": np.arange(100),
            "ids": documents.to_binary(),
        }
    )
    indexed_blocks = (
        packing._index_block(table.slice(n, 25), documents.ids.dtype, statistics)
        for n in range(0, 100, 25)
    )
    blocks = [pa.record_batch(block).to_struct_array() for block in indexed_blocks]
    original_read_block = packing._read_block
    original_scores_for = packing.Postings.scores_for
    block_reads = []
    vocab_sizes = []

    def spy_read_block(block):
        block_reads.append(block["block"])
        return original_read_block(block)

    def spy_scores_for(index, seeds):
        vocab_sizes.append(len(index._sizes))
        return original_scores_for(index, seeds)

    monkeypatch.setattr(packing, "_read_block", spy_read_block)
    monkeypatch.setattr(packing.Postings, "scores_for", spy_scores_for)
    results = packing._search_block_pairs(
        pa.record_batch([a, b], ["a", "b"]) for b in blocks for a in blocks
    )
    assert [best for block in results for best in block["best"]] == scores.argmax(
        axis=1
    ).tolist()
    assert len(block_reads) == len(blocks) ** 2 + len(blocks)
    assert max(vocab_sizes) <= 300
