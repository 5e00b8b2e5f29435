"""Exchange clustering: move each unit to the class that most increases a class bigram model's likelihood.

The bigram table stays distributed, partitioned by unit into tiles. Each task computes the moves for its tiles
against the shared class matrix, as in Uszkoreit and Brants (2008). Simultaneous moves interact, so the true
likelihood is measured by aggregating over all tiles. A round that gains far less than predicted is rolled
back and retried with half as many moves; the prediction for a single move is always exact.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from waveloom.llm.batches import (
    ColumnArrays,
    to_binary_array,
    map_batches,
    apply_to_groups,
    run_start_mask,
)
from waveloom.session import store_with_shuffle_cleanup, rebind_with_settings
from waveloom.sources.folders import create_temp_folder

BOUNDARY_UNIT = 0
_AFTER, _ITSELF, _BEFORE = _SIDES = range(3)
_UNITS_PER_TILE = 256
_BIGRAMS_PER_SORT = 1 << 19
# Minimum fraction of the predicted gain that a round must achieve to be accepted.
_MIN_REALISED_GAIN_RATIO = 0.25
# For the shuffle, each entry is bit-packed into one integer: tile row (side and unit), neighbour unit and count.
_ROW_SHIFT, _OTHER_SHIFT = 53, 22
# Size of the lookup tables that hold precomputed gains for small counts.
_TABLE_CELLS = 1 << 16
# Each row holds a whole tile, so Spark's default batches of thousands of rows would run out of memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 2,
}
# Tiles are read twice per round and are too dense to benefit from compression.
_TILE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


class Clustering(NamedTuple):
    """The class assignment of each unit, and the class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    def mutual_information(self) -> float:
        """Return the class model's training log-likelihood gain over a unigram model, in nats per token."""
        counts = self.transitions
        total = counts.sum()
        return float(
            (_xlogx(counts).sum() - 2 * _xlogx(counts.sum(1)).sum() + _xlogx(total))
            / max(total, 1)
        )


def run_exchange_clustering(
    bigrams: DataFrame, n_units: int, n_classes: int, tolerance: float
) -> Clustering:
    """Cluster units by bigram counts `(left, right, n)` until a round gains less than `tolerance` nats per token.

    `BOUNDARY_UNIT` marks the start and end of each text, and is the only member of the class with that id.
    The other units, most frequent first, are initially assigned to classes round-robin. Each row of
    `bigrams` holds either one count or many as three parallel arrays.
    """
    tiles = _build_tiles(bigrams, n_units)
    best = _aggregate_class_bigrams(
        tiles,
        np.append(BOUNDARY_UNIT, 1 + np.arange(n_units - 1) % (n_classes - 1)),
        n_classes,
    )
    n_tokens = best.transitions.sum()
    rng = np.random.default_rng(0)
    move_fraction = 0.5
    while True:
        units, targets, predicted_gains = _find_candidate_moves(tiles, best)
        if not len(units):
            return best
        order = rng.permutation(len(units))
        while True:
            selected = order[: max(1, int(move_fraction * len(units)))]
            classes = best.classes.copy()
            classes[units[selected]] = targets[selected]
            candidate = _aggregate_class_bigrams(tiles, classes, n_classes)
            gain = candidate.mutual_information() - best.mutual_information()
            if (
                gain * n_tokens
                >= _MIN_REALISED_GAIN_RATIO * predicted_gains[selected].sum()
                or len(selected) == 1
            ):
                break
            move_fraction /= 2
        if gain <= 0:
            return best
        # Scale the tolerance by the applied moves' share of the total predicted gain.
        if gain < tolerance * predicted_gains[selected].sum() / predicted_gains.sum():
            return candidate
        best = candidate
        move_fraction = min(1, 1.25 * move_fraction)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    counts = np.maximum(counts, 1)
    return counts * np.log(counts)


def _count_tiles(n_units: int) -> int:
    return -(-n_units // _UNITS_PER_TILE)


def _get_entry_layout(n_units: int) -> tuple[np.dtype, int]:
    """Return the dtype of a stored entry and the number of low bits holding its count. The rest hold a unit id."""
    dtype = np.dtype("<u4" if n_units < 1 << 24 else "<u8")
    return dtype, 8 * dtype.itemsize - n_units.bit_length()


def _entries(
    keys: np.ndarray, counts: np.ndarray, count_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack keys with positive counts in the low bits, splitting on overflow. Also return the entry count per key."""
    max_count = (1 << count_bits) - 1
    entries_per_key = (counts - 1) // max_count + 1
    entries = np.repeat(keys << count_bits | max_count, entries_per_key)
    entries[np.cumsum(entries_per_key) - 1] -= entries_per_key * max_count - counts
    return entries, entries_per_key


def _build_tiles(bigrams: DataFrame, n_units: int) -> DataFrame:
    """Pack each unit's neighbours into tiles that mix frequent and rare units.

    A unit has fewer than `2 * n_units` neighbours. Entries are sorted by side and unit, and `sizes` holds the
    entry count for each such pair. Aggregating class bigrams does not need to read the `before` column.
    """
    n_tiles, (dtype, count_bits) = _count_tiles(n_units), _get_entry_layout(n_units)

    def partition_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        buffer = []
        for batch in batches:
            if pa.types.is_list(batch["n"].type):
                batch = pa.record_batch(
                    [column.flatten() for column in batch.columns], batch.schema.names
                )
            for start in range(0, len(batch), _BIGRAMS_PER_SORT // 8):
                buffer.append(batch.slice(start, _BIGRAMS_PER_SORT // 8))
                if sum(map(len, buffer)) >= _BIGRAMS_PER_SORT:
                    yield _build_tile_fragments(pa.Table.from_batches(buffer), n_tiles)
                    buffer = []
        if buffer:
            yield _build_tile_fragments(pa.Table.from_batches(buffer), n_tiles)

    def pack_tile(tile: pa.Table) -> ColumnArrays:
        sorted_entries = np.sort(
            np.frombuffer(b"".join(tile["entries"].to_pylist()), np.int64)
        )
        neighbours = sorted_entries % (1 << _ROW_SHIFT) >> _OTHER_SHIFT
        counts = sorted_entries % (1 << _OTHER_SHIFT)
        entries, entries_per_key = _entries(neighbours, counts, count_bits)
        sizes = np.bincount(
            sorted_entries >> _ROW_SHIFT, entries_per_key, len(_SIDES) * _UNITS_PER_TILE
        ).astype(np.int64)
        after, before = np.split(
            entries.astype(dtype), [sizes[: _BEFORE * _UNITS_PER_TILE].sum()]
        )
        packed = {
            "sizes": [sizes.tobytes()],
            "after": [after.tobytes()],
            "before": [before.tobytes()],
        }
        return {"tile": [tile["tile"][0].as_py()], **packed}

    bigrams = rebind_with_settings(
        bigrams.select("left", "right", "n"), _SMALL_BATCH_CONF
    )
    fragments = map_batches(bigrams, partition_by_tile, "tile int, entries binary")
    tiles = apply_to_groups(
        fragments,
        "tile",
        pack_tile,
        "tile int, sizes binary, after binary, before binary",
    )
    return store_with_shuffle_cleanup(
        tiles,
        f"{create_temp_folder(tiles.sparkSession, 'bigram-tiles')}/rows",
        **_TILE_WRITE_OPTIONS,
    )


def _build_tile_fragments(bigrams: pa.Table, n_tiles: int) -> ColumnArrays:
    is_observed = bigrams["n"].to_numpy() > 0
    left, right, counts = (
        bigrams[name].to_numpy()[is_observed] for name in ("left", "right", "n")
    )
    off_diagonal = left != right
    positions, tile_ids = np.divmod(np.append(left, right[off_diagonal]), n_tiles)
    rows = (
        np.append(
            np.where(off_diagonal, _AFTER, _ITSELF),
            np.full(off_diagonal.sum(), _BEFORE),
        )
        * _UNITS_PER_TILE
        + positions
    )
    keys = rows << _ROW_SHIFT - _OTHER_SHIFT | np.append(right, left[off_diagonal])
    entries, entries_per_key = _entries(
        keys, np.append(counts, counts[off_diagonal]), _OTHER_SHIFT
    )
    tile_ids = np.repeat(tile_ids.astype(np.min_scalar_type(n_tiles)), entries_per_key)
    order = np.argsort(tile_ids, kind="stable")
    entries = entries[order]
    tile_ids = tile_ids[order]
    starts = np.flatnonzero(run_start_mask(tile_ids))
    return {
        "tile": tile_ids[starts],
        "entries": to_binary_array(entries, np.append(starts, len(tile_ids))),
    }


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's units and their bigram counts by side (after, itself and, if read, before), unit and class."""
    dtype, count_bits = _get_entry_layout(len(classes))

    def count_by_class(packed: pa.Scalar, sizes: np.ndarray) -> np.ndarray:
        entries = np.frombuffer(packed.as_buffer(), dtype)
        cells = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
        cells += classes.take((entries >> count_bits).astype(np.intp))
        return np.bincount(
            cells, entries & (1 << count_bits) - 1, len(sizes) * n_classes
        )

    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        units = np.arange(
            tile["tile"].as_py(), len(classes), _count_tiles(len(classes))
        )
        sizes = np.split(
            np.frombuffer(tile["sizes"].as_buffer(), np.int64),
            [_BEFORE * _UNITS_PER_TILE],
        )
        counts = [
            count_by_class(tile[side], side_sizes)
            for side, side_sizes in zip(("after", "before"), sizes)
            if side in tile
        ]
        yield units, np.concatenate(counts, dtype=float).reshape(
            -1, _UNITS_PER_TILE, n_classes
        )[:, : len(units)]


def _coalesce_to_cores(tiles: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism. Tasks stream their tiles, and many small tasks cost mostly overhead."""
    return tiles.coalesce(tiles.sparkSession.sparkContext.defaultParallelism)


def _broadcast_classes(tiles: DataFrame, classes: np.ndarray) -> Broadcast:
    return tiles.sparkSession.sparkContext.broadcast(
        classes.astype(np.min_scalar_type(classes.max()))
    )


def _aggregate_class_bigrams(
    tiles: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    classes_bc = _broadcast_classes(tiles, classes)
    count_fn = partial(
        _count_class_bigrams_in_tiles, classes=classes_bc, n_classes=n_classes
    )
    partial_counts = map_batches(
        _coalesce_to_cores(tiles.drop("before")), count_fn, "cell long, n double"
    )
    counts = np.zeros((n_classes, n_classes))
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        counts.flat[cell] = n
    classes_bc.unpersist()
    return Clustering(classes, counts)


def _count_class_bigrams_in_tiles(
    batches: Iterator[pa.RecordBatch], classes: Broadcast, n_classes: int
) -> Iterator[ColumnArrays]:
    counts = np.zeros((n_classes, n_classes))
    for units, contexts in _iter_context_counts(batches, classes.value, n_classes):
        counts += np.eye(n_classes)[classes.value[units]].T @ (
            contexts[_AFTER] + contexts[_ITSELF]
        )
    yield {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}


def _find_candidate_moves(tiles: DataFrame, clustering: Clustering) -> list[np.ndarray]:
    """Return the units whose move alone would improve the likelihood, their best classes, and the gains in nats."""
    classes_bc = _broadcast_classes(tiles, clustering.classes)
    find_moves = partial(
        _find_moves_in_tiles, classes=classes_bc, counts=clustering.transitions
    )
    moves = map_batches(
        _coalesce_to_cores(tiles), find_moves, "unit int, target int, gain double"
    ).toArrow()
    classes_bc.unpersist()
    return [column.to_numpy() for column in moves.sort_by("unit").columns]


def _find_moves_in_tiles(
    batches: Iterator[pa.RecordBatch], classes: Broadcast, counts: np.ndarray
) -> Iterator[ColumnArrays]:
    small_counts = np.arange(max(_TABLE_CELLS // counts.size, 1))[:, None]
    gain_tables = [
        _xlogx(matrix[:, None] + small_counts) - _xlogx(matrix[:, None])
        for matrix in (counts.T.copy(), counts)
    ]
    for units, contexts in _iter_context_counts(batches, classes.value, len(counts)):
        current_classes = classes.value[units]
        gains = _compute_gains(contexts, current_classes, counts, gain_tables)
        gains -= gains[np.arange(len(units)), current_classes, None]
        gains[:, BOUNDARY_UNIT] = -np.inf
        should_move = (gains.max(1) > 1e-6) & (units != BOUNDARY_UNIT)
        yield {
            "unit": units[should_move],
            "target": gains[should_move].argmax(1),
            "gain": gains[should_move].max(1),
        }


def _compute_gains(
    contexts: np.ndarray,
    current_classes: np.ndarray,
    counts: np.ndarray,
    gain_tables: list[np.ndarray],
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each unit to each class, once removed from its current class.

    `gain_tables` holds, per side, precomputed gains for small bigram counts with classes other than the unit's own.
    """
    after = contexts[_AFTER]
    before = contexts[_BEFORE]
    self_counts = contexts[_ITSELF].sum(1, keepdims=True)
    one_hot = np.eye(len(counts))[current_classes]
    unit_totals = after.sum(1, keepdims=True) + self_counts
    diagonal = counts.diagonal() - one_hot * (after + before + self_counts)
    class_totals = counts.sum(1) - one_hot * unit_totals
    gains = (
        _xlogx(diagonal + after + before + self_counts)
        - _xlogx(diagonal + after)
        - _xlogx(diagonal + before)
        + _xlogx(diagonal)
    )
    gains -= 2 * (_xlogx(class_totals + unit_totals) - _xlogx(class_totals))
    for side, opposite, matrix, table in zip(
        (after, before), (before, after), (counts.T, counts), gain_tables
    ):
        small_counts = side * ((side < table.shape[1]) & (one_hot == 0))
        lookup_gains = np.zeros_like(gains)
        for gains_by_count, n in zip(table, small_counts.T.astype(np.intp, order="C")):
            lookup_gains += gains_by_count.take(n, axis=0)
        current_class_gains = _xlogx(matrix.T)[current_classes] - _xlogx(
            matrix.T[current_classes] - small_counts
        )
        lookup_gains[np.arange(len(current_classes)), current_classes] = (
            current_class_gains.sum(1)
        )
        gains += lookup_gains

        units, context_classes = np.nonzero(side > small_counts)
        n = side[units, context_classes]
        remaining = matrix[context_classes]
        is_same_class = context_classes == current_classes[units]
        remaining[np.arange(len(units)), current_classes[units]] -= n
        remaining[is_same_class] -= (opposite + one_hot * self_counts)[
            units[is_same_class]
        ]
        starts = np.flatnonzero(run_start_mask(units))
        gains[units[starts]] += np.add.reduceat(
            _xlogx(remaining + n[:, None]) - _xlogx(remaining), starts
        )
    return gains
