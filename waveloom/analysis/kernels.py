"""NumPy partial aggregation kernels for `mapInArrow`.

Each kernel reduces a task's rows to partial sums that Spark then merges. The SQL equivalents would
have to explode every respondent into hundreds of rows first.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_ROWS = 50_000
_MAX_MATRIX_BYTES = 32 << 20
_DRAW_BATCH_ROWS = 1_024


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches into larger ones of bounded size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _split_batches_by_group(batches: Batches, by: Sequence[str]) -> Batches:
    """Regroup rows into batches of bounded size that each contain a single group."""
    for batch in _coalesce_batches(batches):
        if not by:
            yield batch
            continue
        indexed_keys = pa.table(batch.select(by)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        for row_indices in indexed_keys.group_by(by, use_threads=False).aggregate(
            [("row", "list")]
        )["row_list"]:
            yield batch.take(row_indices.values)


def _build_group_batch(
    batch: pa.RecordBatch, by: Sequence[str], **columns: np.ndarray
) -> pa.RecordBatch:
    """Build an output batch from the grouping keys of `batch`, followed by `columns`."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), np.int32)
    return pa.record_batch(
        {name: batch[name].take(first_row_indices) for name in by} | columns
    )


def _flatten_items(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened `items` column and the parent row index of each item."""
    return (
        batch["items"].flatten().to_numpy(),
        pc.list_parent_indices(batch["items"]).to_numpy(),
    )


def totals_by_pair(
    batches: Batches, by: Sequence[str], families: np.ndarray | None, max_items: int
) -> Batches:
    """Compute `respondents` and `weight` per group and item pair `a <= b` using matrix multiplication."""

    def aggregate_pairs(batch: pa.RecordBatch) -> Batches:
        items, row_indices = _flatten_items(batch)
        item_ids, column_indices = np.unique(items, return_inverse=True)
        if (
            len(item_ids) > max_items
            or 8 * len(batch) * len(item_ids) > _MAX_MATRIX_BYTES
        ) and len(batch) > 1:
            yield from aggregate_pairs(batch[: len(batch) // 2])
            yield from aggregate_pairs(batch[len(batch) // 2 :])
            return
        indicators = np.zeros((len(batch), len(item_ids)))
        indicators[row_indices, column_indices] = 1
        counts = (indicators.T @ indicators).astype(np.int64)
        weights = (indicators.T * batch["weight"].to_numpy()) @ indicators
        pair_mask = np.triu(counts > 0)
        if families is not None:
            pair_mask &= families[item_ids][:, None] == families[item_ids]
        a, b = np.nonzero(pair_mask)
        yield _build_group_batch(
            batch,
            by,
            a=item_ids[a],
            b=item_ids[b],
            respondents=counts[a, b],
            weight=weights[a, b],
        )

    for batch in _split_batches_by_group(batches, by):
        yield from aggregate_pairs(batch)


def sample_poisson(seeds: np.ndarray, count: int) -> np.ndarray:
    """Draw `count` samples from a Poisson distribution with mean 1 for each 64-bit seed.

    The constants are those of the SplitMix64 generator. Each sample uses 16 bits of its output.
    """
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64)
    bits = seeds.astype(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    cdf_thresholds = np.rint(
        np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
    ).astype(int)
    quantiles = np.repeat(
        np.arange(10, dtype=np.uint8), np.diff(cdf_thresholds, prepend=0)
    )
    return quantiles[(bits ^ bits >> 31).view(np.uint16)[:, :count]]


def totals_by_resample(batches: Batches, by: Sequence[str], resamples: int) -> Batches:
    """Compute `respondents`, `weight` and `base_part` per group and resample. Resample 0 is the original sample."""
    for batch in _split_batches_by_group(batches, by):
        values = np.stack([batch["weight"], batch["base_part"]])
        seeds = batch["seed"].to_numpy()
        sums = np.zeros((2, resamples + 1))
        sums[:, 0] = values.sum(axis=1)
        for start in range(0, len(batch), _DRAW_BATCH_ROWS):
            row_slice = slice(start, start + _DRAW_BATCH_ROWS)
            sums[:, 1:] += values[:, row_slice] @ sample_poisson(
                seeds[row_slice], resamples
            )
        resample_ids = np.arange(resamples + 1, dtype=np.int32)
        respondents = np.full(resamples + 1, len(batch), np.int64)
        yield _build_group_batch(
            batch,
            by,
            resample=resample_ids,
            respondents=respondents,
            weight=sums[0],
            base_part=sums[1],
        )


def item_bitmaps(batches: Batches, item_count: int) -> Batches:
    """Encode each block of rows as `bitmaps`: one bitmap per item, marking the rows whose `items` contain it."""
    max_block_rows = max(_MAX_MATRIX_BYTES // max(item_count, 1), 1)
    for batch in _coalesce_batches(batches):
        for start in range(0, len(batch), max_block_rows):
            block = batch[start : start + max_block_rows]
            indicators = np.zeros((item_count, math.ceil(len(block) / 64) * 64), bool)
            indicators[_flatten_items(block)] = True
            yield pa.record_batch({"bitmaps": [np.packbits(indicators).tobytes()]})


def totals_by_extension(batches: Batches, item_count: int) -> Batches:
    """Count the `respondents` per block and `family` who have the whole prefix (`stem`) and two `ends`, `a < b`."""
    for packed_bitmaps, families in (
        row for batch in batches for row in zip(batch["bitmaps"], batch["families"])
    ):
        bitmaps = np.frombuffer(packed_bitmaps.as_py(), np.uint64).reshape(
            item_count, -1
        )
        results = []
        for family in families.as_py():
            suffixes = np.array(family["ends"], np.int32)
            itemset_bitmaps = bitmaps[suffixes] & np.bitwise_and.reduce(
                bitmaps[family["stem"]], axis=0
            )
            counts = [
                np.bitwise_count(itemset_bitmaps[n:] & itemset_bitmaps[n - 1]).sum(
                    axis=1
                )
                for n in range(1, len(suffixes))
            ]
            a, b = np.nonzero(suffixes[:, None] < suffixes)
            results.append(
                (
                    np.full(len(a), family["family"]),
                    suffixes[a],
                    suffixes[b],
                    np.concatenate(counts).astype(np.int64),
                )
            )
        yield pa.record_batch(
            dict(
                zip(
                    ("family", "a", "b", "respondents"),
                    map(np.concatenate, zip(*results)),
                )
            )
        )
