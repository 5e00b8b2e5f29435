"""End-to-end tests that results propagate between stages and the built-in queries return their documented columns."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.llm.corpus import reference_token_ids
from tests.support import assert_matches_sql, assert_rows_equal
from waveloom.llm import queries, queries_sql
from waveloom.sources.folders import materialise

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_search_matches_sql(spark, sample_dir):
    result = queries.exact_top_k(spark, sample_dir).toArrow()
    assert_matches_sql(result, queries_sql.NEAREST_BY_INNER_PRODUCT, sample_dir)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = queries.load_documents(spark, sample_dir).select("doc_id", "lang")
    rows = (
        queries.language_by_rank_order(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = queries.class_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_checksums_match_reference_token_ids(
    spark, sample_dir, byte_vocabulary, word_vocabulary
):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    doc_ids = table["doc_id"].to_pylist()
    texts = table["text"].to_pylist()

    def crc32(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    byte_token_ids = [[*ids, 0] for ids in reference_token_ids(byte_vocabulary, texts)]
    offsets = np.cumsum([0, *map(len, byte_token_ids)]).tolist()
    expected = zip(
        doc_ids, offsets, map(len, byte_token_ids), map(crc32, byte_token_ids)
    )
    assert_rows_equal(queries.seekable_token_files(spark, sample_dir), expected)

    token_ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(doc_ids, reference_token_ids(word_vocabulary, texts))
    }
    segments = queries.retrieval_packing(spark, sample_dir).collect()
    assert all(
        segment.ids_crc32
        == crc32(token_ids_by_doc[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert sum(segment.length for segment in segments) > 0.99 * 2048 * len(
        {segment.sequence_id for segment in segments}
    )
