"""Pack documents into training sequences, using BM25 to place related documents together.

First, each document's nearest neighbour is found across the whole corpus. The search is exact: a pair is pruned
only if a score bound rules it out. Runtime is still quadratic in corpus size, but storage and shuffle volume
are linear. The corpus is then sharded to co-locate documents with their nearest neighbours.
Each shard builds an inverted index over all token ids of its documents, weighted by corpus-wide statistics.
A window starts with a seed document and is filled with the seed's top-scoring unused neighbours in the shard.
A neighbour that overflows is split and its remainder seeds the next window, so only a shard's last sequence
has any padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from waveloom.llm.batches import (
    ColumnArrays,
    to_binary_array,
    id_column,
    map_batches,
    apply_to_groups,
    apply_text_udf,
    slice_batches,
)
from waveloom.llm.bm25 import CorpusStatistics, Postings, ShardIndex, find_best_per_row
from waveloom.llm.components import connected_components
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.llm.tokens import Encoded, Vocabulary, release_encoders
from waveloom.llm.topics import fit_topics, assign_topics
from waveloom.operators.relational import join_stored_groups
from waveloom.session import rebind_with_settings
from waveloom.sources.folders import escape_glob, materialise, create_temp_folder, store
from waveloom.sources.small_tables import broadcast_if_small

# Added to each document's token count when sizing shards, which also bounds the documents per shard.
_DOCUMENT_OVERHEAD = 256
# Maximum number of rows and columns in the score matrix used to compare two blocks.
_MAX_BLOCK_DOCUMENTS = 2048
# Number of tasks that share a document's search. Each scans one stripe of the corpus and emits one candidate.
_NUM_STRIPES = 4
# Each row holds entire blocks, so Spark's default batches and buffers of thousands of rows would exhaust memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    "spark.sql.parquet.columnarReaderBatchSize": 1,
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": 16,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
}
# Parquet would otherwise buffer 100 blocks in one page, and writers and readers hold a full page in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_BLOCK_SCHEMA = "block long, numbers binary, leader binary, top binary, sizes binary, holders binary, weights binary"
_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, bm25 double, ids binary
"""


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the ids into pieces packed into sequences of `window` tokens.

    Each output row is a piece: `length` token `ids` (little-endian uint32) taken from `start` in a document of
    `doc_tokens` tokens and placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not
    consecutive. `bm25` is the document's score against the seed that retrieved it, or null if it was not
    retrieved. All of a seed's tokens form the query, every unused document in its shard is a candidate, and
    ties go to the smaller `doc_id`. Shards average `shard_tokens` tokens and are assigned based on each
    document's nearest neighbour in the whole corpus.

    A null or empty text is encoded as just `end_id`, and a long text spans as many sequences as needed. Every
    row is packed, including null ids and duplicates. Other columns are ignored; empty input gives empty output.
    """
    tokens = apply_text_udf(
        partial(_encode_texts, vocabulary=vocabulary, end_id=end_id),
        "ids binary, n_tokens long",
    )
    encoded = docs.select(id_column(), tokens.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    encoded = encoded.withColumns(
        {"draw": xxhash64("doc_id", "ids"), "row": monotonically_increasing_id()}
    )
    encoded = materialise(encoded, "encoded")
    corpus = _compute_corpus_statistics(encoded, vocabulary)
    pack_fn = partial(
        _pack_shard, id_type=vocabulary.id_type, corpus=corpus, window=window
    )
    block_assignments = _assign_blocks(_with_topics(encoded, vocabulary), shard_tokens)
    blocked_docs = encoded.join(
        broadcast_if_small(block_assignments.select("row", "number", "block")), "row"
    )
    shards = _shards(
        block_assignments,
        _find_nearest_neighbours(blocked_docs, vocabulary.id_type, corpus),
        shard_tokens,
    )
    sharded_docs = encoded.join(broadcast_if_small(shards), "row").select(
        "shard", "doc_id", "draw", "ids"
    )
    return apply_to_groups(sharded_docs, "shard", pack_fn, _PIECE_SCHEMA)


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary, end_id: int) -> ColumnArrays:
    encoded = vocabulary.encode(texts).ended_by(end_id)
    return {"ids": encoded.to_binary(), "n_tokens": np.diff(encoded.offsets)}


def _compute_corpus_statistics(
    encoded: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    """Compute IDF and mean document length over the corpus. Collects at most one row per vocabulary id."""
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            ids, offsets = Encoded.from_binary(batch["ids"], id_type)
            for token_ids in np.split(ids.astype(np.intp), offsets[1:-1]):
                # Fancy-indexed assignment increments each id once, even if it repeats in the document.
                doc_freqs[token_ids] += 1
        yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        encoded.select("ids"), count_doc_freqs, "term long, holders long"
    )
    total_counts = partial_counts.groupBy("term").sum("holders")
    terms, counts = (column.to_numpy() for column in total_counts.toArrow().columns)
    doc_freqs = np.bincount(terms, counts, vocab_size)
    n_docs, mean_length = encoded.agg(count("*"), avg("n_tokens")).first()
    return CorpusStatistics(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length or 1.0
    )


def _with_topics(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each document's token ids with a `topic`. Topics speed up the search but do not restrict it."""
    profiles = fit_topics(encoded, vocabulary)
    id_type = vocabulary.id_type

    def add_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        # Encoding is finished, so free the encoders' memory for block indexing.
        release_encoders()
        for batch in slice_batches(batches, "ids"):
            topics = assign_topics(Encoded.from_binary(batch["ids"], id_type), profiles)
            yield dict(zip(batch.column_names, batch.columns), topic=topics)

    schema = "doc_id long, draw long, row long, n_tokens long, topic long"
    return materialise(map_batches(encoded, add_topics, schema), "topics")


def _assign_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each `row` a `number` in `doc_id` order, a `load`, and a `block` grouped by topic and length."""
    effective_size = greatest("n_tokens", lit(-(-block_tokens // _MAX_BLOCK_DOCUMENTS)))
    rows = with_exclusive_prefix_sums(
        documents, ["doc_id", "draw", "row"], number=lit(1)
    )
    rows = with_exclusive_prefix_sums(
        rows, ["topic", "n_tokens", "number"], before=effective_size
    )
    load = col("n_tokens") + _DOCUMENT_OVERHEAD
    block = floor(col("before") / block_tokens)
    return materialise(
        rows.select("row", "number", load.alias("load"), block.alias("block")),
        "numbered",
    )


def _index_block(
    block: pa.Table, id_type: np.dtype, corpus: CorpusStatistics
) -> ColumnArrays:
    """Index a block as one row, with each document's nearest in-block neighbour (`leader`) and score (`top`)."""
    block = block.sort_by("number")
    doc_numbers = block["number"].to_numpy().astype("<i8")
    index = ShardIndex(
        Encoded.from_binary(block["ids"].combine_chunks(), id_type), corpus
    )
    scores = index.scores_for(index)
    np.fill_diagonal(scores, 0)
    best_docs, best_scores = find_best_per_row(scores, doc_numbers)
    doc_columns = {
        "numbers": [doc_numbers.tobytes()],
        "leader": [best_docs.tobytes()],
        "top": [best_scores.astype("<f4").tobytes()],
    }
    return {"block": [block["block"][0].as_py()], **doc_columns, **index.to_row()}


def _unpack_array(packed: pa.BinaryScalar, kind: str) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), kind).copy()


def _read_block(block: pa.StructScalar) -> tuple[np.ndarray, Postings]:
    doc_numbers = _unpack_array(block["numbers"], "<i8")
    return doc_numbers, Postings.from_row(block, len(doc_numbers))


def _search_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    """For each document in a query block `a`, find its nearest neighbour across all paired blocks `b`."""
    release_encoders()
    best_by_block, cached_block_id = {}, None
    for a, b in (pair for batch in batches for pair in zip(batch["a"], batch["b"])):
        (query_docs, query_postings), query_block_id = (
            _read_block(a),
            a["block"].as_py(),
        )
        if cached_block_id != b["block"].as_py():
            (candidate_docs, index), cached_block_id = (
                _read_block(b),
                b["block"].as_py(),
            )
        if query_block_id not in best_by_block:
            best_by_block[query_block_id] = (
                query_docs,
                _unpack_array(a["leader"], "<i8"),
                _unpack_array(a["top"], "<f4"),
            )
        if query_block_id == b["block"].as_py():
            continue
        _, best_docs, best_scores = best_by_block[query_block_id]
        for rows, matches, scores in index.offers_to(query_postings, best_scores):
            is_better = (scores > best_scores[rows]) | (scores == best_scores[rows]) & (
                candidate_docs[matches] < best_docs[rows]
            )
            best_docs[rows[is_better]], best_scores[rows[is_better]] = (
                candidate_docs[matches[is_better]],
                scores[is_better],
            )
    for doc_numbers, best_docs, best_scores in best_by_block.values():
        yield {"number": doc_numbers, "best": best_docs, "score": best_scores}


def _find_nearest_neighbours(
    documents: DataFrame, id_type: np.dtype, corpus: CorpusStatistics
) -> DataFrame:
    """Return the nearest neighbour (`best`) and its `score` for each document `number` by cross-joining all blocks.

    Each block is indexed once. A task holds a few query blocks and streams through one stripe of the indexes.
    """
    # A table is read with the config of the session that opened it, so the cloned session also writes the blocks.
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    blocked_docs = rebind_with_settings(
        documents.select("block", "number", "ids"), cleanup_conf
    )
    indexed = apply_to_groups(
        blocked_docs,
        "block",
        partial(_index_block, id_type=id_type, corpus=corpus),
        _BLOCK_SCHEMA,
    )
    blocks = materialise(indexed, "blocks", **_SMALL_ROW_GROUP_OPTIONS)
    for key, value in _SMALL_BATCH_CONF.items():
        blocks.sparkSession.conf.set(key, value)
    query_blocks = blocks.drop("weights").select(struct("*").alias("a"))
    index_stripes = (
        blocks.drop("leader", "top")
        .select(struct("*").alias("b"))
        .coalesce(_NUM_STRIPES)
    )
    pairs = (
        index_stripes.hint("shuffle_replicate_nl")
        .crossJoin(query_blocks)
        .select("a", "b")
    )
    candidates = map_batches(
        pairs, _search_block_pairs, "number long, best long, score float"
    ).where("score > 0")
    best = min_by("best", struct(-col("score"), "best")).alias("best")
    path = f"{create_temp_folder(documents.sparkSession, 'neighbours')}/rows"
    stored = store(
        candidates.groupBy("number").agg(best, F.max("score").alias("score")), path
    )
    return documents.sparkSession.read.schema(stored.schema).parquet(escape_glob(path))


def _shards(
    block_assignments: DataFrame, neighbours: DataFrame, shard_tokens: int
) -> DataFrame:
    """Assign each `row` a `shard`: sort by connected component of the neighbour graph and split by cumulative load.

    A document that is another's nearest neighbour is the centre of a star cluster; every other document joins
    its nearest neighbour's cluster. A cluster that fits in a shard is never split. A larger one spans several
    shards, with the highest-scoring members closest to the centre.
    """
    components = connected_components(neighbours.selectExpr("number AS a", "best AS b"))
    centres = neighbours.selectExpr("best AS number", "best AS centre").distinct()
    clustered = (
        block_assignments.join(neighbours, "number", "left")
        .join(centres, "number", "left")
        .join(components.selectExpr("node AS number", "component"), "number", "left")
        .withColumn("centre", coalesce("centre", "best", "number"))
    )
    sort_keys = [
        "component",
        "centre",
        col("centre") != col("number"),
        -col("score"),
        "number",
    ]
    with_offsets = with_exclusive_prefix_sums(
        materialise(clustered, "linked"), sort_keys, before=col("load")
    )
    aggregates = (
        F.min("before").alias("start"),
        F.sum("load").alias("extent"),
        count("*").alias("members"),
    )
    clusters = materialise(with_offsets.groupBy("centre").agg(*aggregates), "stars")
    position = when(
        col("extent") <= shard_tokens, col("start") + col("extent") / 2
    ).otherwise(col("before"))
    joined = join_stored_groups(with_offsets, clusters, ["centre"], "members")
    return materialise(
        joined.select("row", floor(position / shard_tokens).alias("shard")), "shards"
    )


def _compute_retrieval_order(
    index: ShardIndex, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices in packing order, and the score at which each was retrieved."""
    lengths = index.lengths.tolist()
    unused = np.ones(len(lengths), bool)
    order, retrieval_scores = [], []
    n_packed_tokens = window_end = 0
    for _ in lengths:
        if n_packed_tokens % window == 0:
            doc_idx, score = unused.argmax(), np.nan
        else:
            if n_packed_tokens > window_end:
                candidate_scores = np.where(unused, index.scores(order[-1]), -np.inf)
                window_end = n_packed_tokens + -n_packed_tokens % window
            doc_idx = candidate_scores.argmax()
            score, candidate_scores[doc_idx] = candidate_scores[doc_idx], -np.inf
        unused[doc_idx] = False
        order.append(doc_idx)
        retrieval_scores.append(score)
        n_packed_tokens += lengths[doc_idx]
    return np.array(order), np.array(retrieval_scores)


def _pack_shard(
    shard: pa.Table, id_type: np.dtype, corpus: CorpusStatistics, window: int
) -> ColumnArrays:
    shard = shard.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
    ids = shard["ids"].combine_chunks()
    order, scores = _compute_retrieval_order(
        ShardIndex(Encoded.from_binary(ids, id_type), corpus), window
    )
    tokens, offsets = Encoded.from_binary(ids.take(order), id_type)
    boundaries = np.union1d(offsets, np.arange(0, len(tokens), window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "doc_id": shard["doc_id"].combine_chunks().take(order[doc_indices]),
        "start": starts - offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "sequence_id": (shard["shard"][0].as_py() << 32) + starts // window,
        "offset": starts % window,
        "bm25": pa.array(scores[doc_indices], from_pandas=True),
        "ids": to_binary_array(tokens.astype("<u4"), boundaries),
    }
