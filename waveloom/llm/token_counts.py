"""Token count statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over those rows
give totals, quantiles and truncation statistics for any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, greatest, lit, when

from waveloom.llm.batches import apply_text_udf
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.llm.tokens import Vocabulary
from waveloom.sources.folders import materialise


def token_count(vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the untruncated `text`, or zero if it is null or empty."""
    return apply_text_udf(
        lambda texts: {"n": np.diff(vocabulary.encode(texts).offsets)}, "n long"
    )["n"]


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token `length`, with the number of documents of that length (`n_docs`).

    `docs_at_least` and `tokens_at_least` are suffix sums: the document and token counts over documents of
    this length or longer. `truncated_tokens` is the number of tokens left if every document is truncated
    to this length, and `quantile` is the fraction of documents of at most this length. Every row includes
    `total_docs` and `total_tokens`.

    Only `text` is read. Null and empty texts have length zero, duplicate rows are counted separately,
    texts are encoded without truncation, and empty input returns no rows.
    """
    by_length = docs.groupBy(token_count(vocabulary).alias("length"))
    counts = materialise(by_length.agg(count("*").alias("n_docs")), "lengths")
    length, n_docs = col("length"), col("n_docs")
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    cumulative = with_exclusive_prefix_sums(
        counts, [length.desc()], longer_docs=n_docs, longer_tokens=length * n_docs
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return cumulative.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + length * n_docs).alias("tokens_at_least"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank `length` quantile for each probability (`share`) in [0, 1].

    This is the smallest observed length that is not exceeded by at least that fraction of documents.
    """
    exact_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(13, 12)>"
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    shorter_docs = col("total_docs") - col("docs_at_least")
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .where((shorter_docs < rank) & (rank <= shorter_docs + col("n_docs")))
        .select(col("share").cast("double"), "length")
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of truncated documents, kept tokens and lost tokens for each `context_limit`."""
    limit = col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(when(col("length") > limit, col(suffix_sum_col)).otherwise(0))

    lost_tokens = total_above_limit("tokens_at_least") - limit * total_above_limit(
        "docs_at_least"
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            total_above_limit("docs_at_least").alias("truncated_docs"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
