"""Cluster documents into a few broad topics, such as languages, based on their token ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from waveloom.llm.batches import reduce_segments
from waveloom.llm.tokens import Encoded, Vocabulary

NUM_TOPICS = 16
# Limits on the training sample: the number of documents (sampled by hash) and of leading token ids per document.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 2048, 512
_ITERATIONS = 8
# Fraction of the sample's total counts spread across the topics, so that no token id has zero probability.
_SMOOTHING = 0.05


def fit_topics(encoded: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Fit per-topic token log probabilities from documents with token `ids` and a sampling hash, `draw`."""
    sampled = encoded.where(
        col("draw") % (encoded.count() // SAMPLE_DOCUMENTS + 1) == 0
    )
    prefixes = sampled.select(
        "draw",
        substring("ids", 1, SAMPLE_IDS * vocabulary.id_type.itemsize).alias("ids"),
    )
    rows = prefixes.orderBy("draw").limit(SAMPLE_DOCUMENTS).toArrow()
    sample = Encoded.from_binary(rows["ids"].combine_chunks(), vocabulary.id_type)
    topics = np.arange(len(rows)) % NUM_TOPICS
    for _ in range(_ITERATIONS):
        flat_indices = (
            np.repeat(topics, np.diff(sample.offsets)) * vocabulary.size + sample.ids
        )
        counts = (
            np.bincount(flat_indices, minlength=NUM_TOPICS * vocabulary.size)
            .reshape(NUM_TOPICS, -1)
            .astype(np.float32)
        )
        counts += (counts.sum(axis=0) + 1) * _SMOOTHING / NUM_TOPICS
        log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
        topics = assign_topics(sample, log_probs)
    return log_probs


def assign_topics(documents: Encoded, log_probs: np.ndarray) -> np.ndarray:
    """Return the maximum-likelihood topic for each document."""
    ids = documents.ids.astype(np.intp)
    return np.argmax(
        [
            reduce_segments(np.add, topic_log_probs.take(ids), documents.offsets)
            for topic_log_probs in log_probs
        ],
        axis=0,
    )
