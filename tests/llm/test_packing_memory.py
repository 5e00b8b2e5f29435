"""Tests for packing memory usage: idle workers release their tokenizers and the search reads one block at a time."""

import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_corpus_df, generate_text
from waveloom.llm import packing, tokens
from waveloom.llm.packing import pack_documents


@pytest.fixture(autouse=True)
def one_shard(monkeypatch):
    monkeypatch.setattr(
        packing,
        "_shards",
        lambda numbered_df, *_: numbered_df.selectExpr("row", "0L AS shard"),
    )


def test_workers_release_cached_tokenizer_after_encoding(
    spark, word_vocabulary, monkeypatch
):
    original_map_batches = packing.map_batches
    cache_sizes = []

    def spy_map_batches(df, task, ddl):
        if df.sparkSession is not spark:
            return original_map_batches(df, task, ddl)
        cache_sizes.append(cached_tokenizer_count := spark.sparkContext.accumulator(0))

        def run_task(batches):
            assert word_vocabulary.size
            yield from task(batches)
            cached_tokenizer_count.add(tokens._encoder.cache_info().currsize)

        return original_map_batches(df, run_task, ddl)

    monkeypatch.setattr(packing, "map_batches", spy_map_batches)
    pack_documents(
        create_corpus_df(spark, [(1, "red cat"), (2, "red dog")]), word_vocabulary, 1
    )
    assert cache_sizes[0].value > 0 == cache_sizes[-1].value


def test_row_groups_stay_small_when_one_task_writes_many_blocks(
    spark, word_vocabulary, monkeypatch
):
    original_materialise = packing.materialise
    files = []

    def materialise_in_single_task(df, label, **options):
        if label != "blocks":
            return original_materialise(df, label, **options)
        replicated_df = df.crossJoin(df.sparkSession.range(150)).drop("id").coalesce(1)
        uncompressed_options = {
            "compression": "none",
            "parquet.enable.dictionary": "false",
        }
        files.extend(
            original_materialise(
                replicated_df, label, **options | uncompressed_options
            ).inputFiles()
        )
        return original_materialise(df, label, **options)

    monkeypatch.setattr(packing, "materialise", materialise_in_single_task)
    pack_documents(
        create_corpus_df(spark, [(1, generate_text(random.Random(33), 30_000))]),
        word_vocabulary,
        1,
    )
    (metadata,) = (pq.read_metadata(urlparse(file).path) for file in files)
    row_group_sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert max(row_group_sizes) < 5 << 20 and sum(row_group_sizes) > 10 << 20
