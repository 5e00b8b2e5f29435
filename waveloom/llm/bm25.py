"""BM25 indexes over a few thousand documents, with exact search using another index's documents as queries."""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waveloom.llm.batches import (
    ColumnArrays,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from waveloom.llm.tokens import Encoded

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# Terms that occur in at least 1 in N of a shard's documents have their postings stored as a dense row.
_DENSE_TERM_DIVISOR = 6
# Terms shared by at least 1 in N query-document pairs are scored by matrix multiplication.
_MATMUL_TERM_DIVISOR = 512
_ROWS_PER_CHUNK = 512
_MATCHES_PER_CHUNK = 1 << 16
# Splitting a batch of documents is only worthwhile if it skips at least this many query-document pairs.
_PAIRS_PER_SPLIT = 1 << 17
# Prune a pair only if its upper bound misses the threshold by this fraction, which far exceeds rounding error.
_ROUNDING_TOLERANCE = 1e-3


class CorpusStatistics(NamedTuple):
    """The inverse document frequency of each token id, and the mean document length in tokens."""

    idf: np.ndarray
    mean_length: float


class Postings:
    """Posting lists in term order: `sizes` are list lengths, `holders` document indices and `weights` BM25 weights."""

    def __init__(
        self,
        n_documents: int,
        sizes: np.ndarray,
        holders: np.ndarray,
        weights: np.ndarray,
    ):
        self.n_documents = n_documents
        self._sizes = sizes
        self._holders = holders
        self._weights = weights

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self._sizes)

    def to_row(self) -> ColumnArrays:
        """Serialise to three binary values, sorting each posting list by descending weight. Requires under 65,536 documents."""
        order = np.lexsort((-self._weights, offsets_to_segment_ids(self._starts)))
        return {
            "sizes": [self._sizes.astype("<u2").tobytes()],
            "holders": [self._holders[order].astype("<u2").tobytes()],
            "weights": [self._weights[order].astype("<f4").tobytes()],
        }

    @staticmethod
    def from_row(row: pa.StructScalar, n_documents: int) -> "Postings":
        """Deserialise the output of `to_row`. Postings used only as queries may omit `weights`."""
        sizes, holders = (
            np.frombuffer(row[name].as_buffer(), "<u2").astype(np.intp)
            for name in ("sizes", "holders")
        )
        weights = (
            np.frombuffer(row["weights"].as_buffer(), "<f4")
            if "weights" in row
            else np.ones(len(holders), bool)
        )
        return Postings(n_documents, sizes, holders, weights)

    def scores_for(self, queries: "Postings") -> np.ndarray:
        """Return the query-by-document BM25 score matrix, using all terms of each document in `queries`."""
        scores = np.zeros((queries.n_documents, self.n_documents), np.float32)
        pair_counts = queries._sizes * self._sizes
        is_common = pair_counts * _MATMUL_TERM_DIVISOR >= scores.size
        for terms in _chunk_rows(np.flatnonzero(is_common)):
            query_matrix = queries._dense(terms, weighted=False).T
            weights = self._dense(terms)
            for score_chunk, query_chunk in zip(
                _chunk_rows(scores), _chunk_rows(query_matrix)
            ):
                score_chunk += query_chunk @ weights
        rare_terms = np.flatnonzero(~is_common & (pair_counts > 0))
        chunk_ids = np.cumsum(pair_counts[rare_terms]) // _MATCHES_PER_CHUNK
        for terms in np.split(
            rare_terms, np.flatnonzero(run_start_mask(chunk_ids))[1:]
        ):
            query_indices = queries._holders.take(
                concat_ranges(queries._starts[terms], queries._sizes[terms])
            ).astype(np.intp)
            query_terms = np.repeat(terms, queries._sizes[terms])
            postings = concat_ranges(
                self._starts[query_terms], self._sizes[query_terms]
            )
            flat_indices = np.repeat(
                query_indices * self.n_documents, self._sizes[query_terms]
            ) + self._holders.take(postings)
            np.add.at(
                scores.ravel(),
                flat_indices,
                self._weights.take(postings).astype(np.float32),
            )
        return scores

    def offers_to(
        self, queries: "Postings", thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate (queries, documents, scores) batches. A query's best match is included if it meets its threshold."""
        # Every later step scans all terms, so first drop those that occur on neither side.
        terms = np.flatnonzero(self._sizes + queries._sizes > 0)
        index = self._renumbered(terms)
        queries = queries._renumbered(terms)
        query_bounds, doc_bounds = index._bounds(queries)
        min_doc_bounds = thresholds * (1 - _ROUNDING_TOLERANCE) - query_bounds
        order = np.argsort(doc_bounds)
        query_counts = np.searchsorted(
            np.sort(min_doc_bounds), doc_bounds[order], "right"
        )
        for doc_indices in map(np.sort, _batch_by_query_count(order, query_counts)):
            query_indices = np.flatnonzero(
                min_doc_bounds <= doc_bounds[doc_indices].max()
            )
            yield query_indices, *find_best_per_row(
                index._only(doc_indices).scores_for(queries._only(query_indices)),
                doc_indices,
            )

    def _bounds(self, queries: "Postings") -> tuple[np.ndarray, np.ndarray]:
        """Return per-query and per-document values whose sum is an upper bound on each pair's score.

        Each term has a weight cutoff. A query contributes the sum of its terms' cutoffs, and a document the sum of
        its weights' excess over the cutoffs. The bound holds for any cutoffs. It is tightest when the fraction of
        documents above a term's cutoff equals the fraction of queries that contain the term.
        """
        ranks = queries._sizes * self.n_documents // queries.n_documents
        terms = np.flatnonzero(ranks < self._sizes)
        cutoffs = np.zeros(len(ranks))
        cutoffs[terms] = self._weights.take(self._starts[terms] + ranks[terms])
        excess = np.repeat(cutoffs, self._sizes)
        np.clip(np.subtract(self._weights, excess, out=excess), 0, np.inf, out=excess)
        query_bounds = np.bincount(
            queries._holders, np.repeat(cutoffs, queries._sizes), queries.n_documents
        )
        return query_bounds, np.bincount(self._holders, excess, self.n_documents)

    def _renumbered(self, terms: np.ndarray) -> "Postings":
        return Postings(
            self.n_documents, self._sizes.take(terms), self._holders, self._weights
        )

    def _only(self, doc_indices: np.ndarray) -> "Postings":
        if len(doc_indices) == self.n_documents:
            return self
        is_selected = np.bincount(doc_indices, minlength=self.n_documents) > 0
        postings = np.flatnonzero(is_selected.take(self._holders))
        sizes = np.zeros_like(self._sizes)
        present_terms = np.flatnonzero(self._sizes > 0)
        sizes[present_terms] = np.diff(
            np.searchsorted(postings, self._starts[present_terms]), append=len(postings)
        )
        holders = (np.cumsum(is_selected) - 1).take(self._holders.take(postings))
        return Postings(len(doc_indices), sizes, holders, self._weights.take(postings))

    def _dense(self, terms: np.ndarray, weighted: bool = True) -> np.ndarray:
        postings = concat_ranges(self._starts[terms], self._sizes[terms])
        rows = np.zeros((len(terms), self.n_documents), np.float32)
        flat_indices = np.repeat(
            np.arange(len(terms)) * self.n_documents, self._sizes[terms]
        ) + self._holders.take(postings)
        rows.ravel()[flat_indices] = self._weights.take(postings) if weighted else 1
        return rows


class ShardIndex(Postings):
    """An inverted index of one shard's documents, with BM25 weights stored in the postings.

    Summing dense rows is much faster than scatter-adding long posting lists, so even the most frequent terms are
    cheap to query. The dense rows hold at most `_DENSE_TERM_DIVISOR` entries per posting.
    """

    def __init__(self, documents: Encoded, corpus: CorpusStatistics):
        self._documents = documents
        self.lengths = np.diff(documents.offsets)
        terms, holders, term_frequency = _build_postings(documents, len(corpus.idf))
        length_norm = K1 * (1 - B + B * self.lengths / corpus.mean_length)
        weights = corpus.idf[terms]
        weights *= term_frequency
        weights *= K1 + 1
        weights /= length_norm[holders] + term_frequency
        super().__init__(
            len(self.lengths),
            np.bincount(terms, minlength=len(corpus.idf)),
            holders,
            weights,
        )
        self._is_dense = self._sizes * _DENSE_TERM_DIVISOR >= len(self.lengths)
        self._row_of = np.cumsum(self._is_dense) - 1

    @cached_property
    def _rows(self) -> np.ndarray:
        return self._dense(np.flatnonzero(self._is_dense))

    def scores(self, query_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document `query_index` as the query."""
        start, end = self._documents.offsets[query_index : query_index + 2]
        token_ids = np.sort(self._documents.ids[start:end].astype(np.int32))
        query_terms = token_ids[run_start_mask(token_ids)]
        dense_terms = query_terms[self._is_dense[query_terms]]
        sparse_terms = query_terms[~self._is_dense[query_terms]]
        postings = concat_ranges(self._starts[sparse_terms], self._sizes[sparse_terms])
        sparse_scores = np.bincount(
            self._holders.take(postings),
            self._weights.take(postings),
            len(self.lengths),
        )
        return sparse_scores + self._rows.take(self._row_of[dense_terms], axis=0).sum(
            axis=0
        )


def find_best_per_row(
    scores: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-scoring entry of `columns` and its score for each row. Ties resolve to the first column."""
    best = scores.argmax(axis=1)
    return columns[best], scores[np.arange(len(best)), best]


def _batch_by_query_count(
    doc_indices: np.ndarray, query_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Split documents sorted by ascending query count into batches, each scored against its last document's queries."""
    skipped_pairs = np.arange(1, len(doc_indices) + 1) * (
        query_counts[-1] - query_counts
    )
    if skipped_pairs.max() >= _PAIRS_PER_SPLIT:
        split_index = skipped_pairs.argmax() + 1
        yield from _batch_by_query_count(
            doc_indices[:split_index], query_counts[:split_index]
        )
        yield from _batch_by_query_count(
            doc_indices[split_index:], query_counts[split_index:]
        )
    elif query_counts[-1]:
        yield doc_indices[query_counts > 0]


def _build_postings(documents: Encoded, n_terms: int) -> list[np.ndarray]:
    """Return term, document index and term frequency arrays, sorted by term and document, in the smallest dtypes that fit."""
    lengths = np.diff(documents.offsets)
    keys = documents.ids.astype(np.min_scalar_type(n_terms * len(lengths))) * len(
        lengths
    )
    keys += np.repeat(np.arange(len(lengths), dtype=keys.dtype), lengths)
    keys.sort()
    is_first = run_start_mask(keys)
    term_frequency = np.diff(np.flatnonzero(np.append(is_first, True))).astype(
        np.uint32
    )
    columns = *np.divmod(keys[is_first], len(lengths)), term_frequency
    return [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in columns
    ]


def _chunk_rows(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    )
