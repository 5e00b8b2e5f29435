"""Tests that salting spreads duplicate rows across join keys and each row gets its document's result exactly once."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count

from tests.llm.corpus import create_corpus_df, generate_text
from tests.support import assert_rows_equal
from waveloom.llm import copies
from waveloom.llm.batches import document_key
from waveloom.llm.line_dedup import drop_repeated_runs
from waveloom.llm.mixing import mix_sources
from waveloom.llm.simhash import drop_near_duplicates

pytestmark = pytest.mark.usefixtures("nothing_is_small")

FIRST, SECOND, THIRD = (generate_text(random.Random(seed), 30) for seed in range(3))


@pytest.fixture(autouse=True)
def few_copies_per_salt(monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_SALT", 50)


def test_salting_spreads_duplicate_rows_across_join_keys(spark):
    docs_df = create_corpus_df(
        spark, [(None, None)] * 400 + [(n, "text") for n in range(20)]
    ).repartition(8)
    counts_df = docs_df.groupBy(document_key().alias("document")).agg(
        count("*").alias("copies")
    )
    salted_docs_df, salted_counts_df = copies.prepare_salted_join(
        docs_df, document_key(), counts_df, counts_df
    )
    joined_rows = salted_docs_df.join(
        salted_counts_df, copies.SALTED_JOIN_KEYS
    ).collect()

    assert Counter(row.copies for row in joined_rows) == {400: 400, 1: 20}
    assert max(Counter((row.document, row.salt) for row in joined_rows).values()) <= 60


def test_line_dedup_edits_duplicate_rows_identically(spark):
    docs_df = create_corpus_df(
        spark, [(1, FIRST)] * 200 + [(2, f"{FIRST}\n{SECOND}")] * 200 + [(3, THIRD)]
    ).repartition(4)
    assert_rows_equal(
        drop_repeated_runs(docs_df),
        [(1, FIRST)] * 200 + [(2, SECOND)] * 200 + [(3, THIRD)],
    )


def test_near_dedup_keeps_one_row_per_duplicate_group(spark):
    docs_df = create_corpus_df(
        spark, [(1, FIRST)] * 200 + [(2, FIRST)] * 200 + [(3, THIRD)]
    ).repartition(4)
    assert_rows_equal(drop_near_duplicates(docs_df), [(1, FIRST), (3, THIRD)])


def test_mixing_keeps_duplicate_rows_adjacent(spark):
    docs_df = create_corpus_df(
        spark,
        [(2, SECOND, "web")] * 200 + [(1, FIRST, "books")],
        "doc_id long, text string, source string",
    )
    mixed_df = mix_sources(docs_df.repartition(4), {"books": 1, "web": 1}, block_docs=1)
    assert [row.doc_id for row in mixed_df.collect()] == [1] + [2] * 200
