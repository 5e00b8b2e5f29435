"""Predefined corpus queries, each applying one operator to a full table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit

from waveloom.llm.batches import in_fold
from waveloom.llm.class_lm import score_documents, train_class_model
from waveloom.llm.language_id import identify_language, build_language_profiles
from waveloom.llm.line_dedup import remove_repeated_runs
from waveloom.llm.mixing import build_mix_schedule
from waveloom.llm.packing import pack_documents
from waveloom.llm.repetition import measure_repetition
from waveloom.llm.simhash import find_near_duplicate_groups
from waveloom.llm.token_counts import length_histogram
from waveloom.llm.token_files import read_token_files, write_token_files
from waveloom.llm.tokens import Vocabulary
from waveloom.llm.top_k import quantise, top_k
from waveloom.sources.folders import create_temp_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def line_run_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line runs, returning each document's cleaned text and removed line ranges."""
    cleaned = remove_repeated_runs(
        load_documents(spark, sf_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_runs",
        lit(0),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    return cleaned.select(
        "doc_id",
        "text",
        n_removed.cast("long").alias("n_removed_lines"),
        "removed_runs",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming radius 3)."""
    return find_near_duplicate_groups(
        load_documents(spark, sf_dir), shingle_words=3, radius=3
    )


def pfair_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's block, deadline and position in a mix weighted by the square root of source size."""
    return build_mix_schedule(load_documents(spark, sf_dir))


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated total at each length."""
    return length_histogram(
        load_documents(spark, sf_dir), Vocabulary.named(BYTE_VOCABULARY)
    )


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a class bigram model trained on six of seven folds."""
    docs = load_documents(spark, sf_dir)
    held_out = in_fold(7, 2)
    scores = score_documents(docs, train_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_repetition(
        load_documents(spark, sf_dir).select("doc_id", "text")
    ).drop("text")


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product after quantisation."""
    embeddings = quantise(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), scale=256)
    return top_k(embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5)


def language_by_rank_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using n-gram profiles trained on four of five folds."""
    docs = load_documents(spark, sf_dir)
    held_out = in_fold(5, 0)
    predictions = identify_language(
        docs.select("doc_id", "text"), build_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = pack_documents(
        docs, Vocabulary.named(WORD_VOCABULARY), end_id=1, window=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, filling each with its seed document's BM25 neighbours."""
    return build_packed_pieces(load_documents(spark, sf_dir))


def seekable_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum."""
    output_dir = create_temp_folder(spark, "tokens")
    write_token_files(
        load_documents(spark, sf_dir),
        output_dir,
        Vocabulary.named(BYTE_VOCABULARY),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
