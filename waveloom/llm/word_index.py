"""Hash index for repeated lookups in a large word list. Arrow's `index_in` would rehash the list on every call."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waveloom.llm.batches import get_bytes_and_offsets, sizes_to_offsets, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordIndex:
    """Index of distinct words, sorted once by hash. Matches are verified by comparing words, to handle collisions."""

    def __init__(self, words: pa.Array):
        hashes = _hashes(words)
        self._words = words
        self._rows = np.argsort(hashes)
        self._hashes = hashes[self._rows]
        # Binary search finds only the first word with a given hash, so track the other colliding rows separately.
        self._hidden = self._rows[~run_start_mask(self._hashes)]

    def rows_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's row index, or the length of the list if not found. `words` must not contain nulls."""
        words = words.cast(self._words.type)
        missing_index = len(self._words)
        rows = np.full(len(words), missing_index)
        if not missing_index:
            return rows
        hashes = _hashes(words)
        order = np.argsort(hashes)
        rows[order] = self._rows.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_mismatch = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        collision_indices = pc.index_in(
            words.filter(is_mismatch), value_set=self._words.take(self._hidden)
        )
        rows[is_mismatch] = np.append(self._hidden, missing_index)[
            collision_indices.fill_null(-1).to_numpy()
        ]
        return rows


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance from the word's end."""
    data, offsets = get_bytes_and_offsets(words)
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    n_chunks = np.maximum(np.diff(offsets) + 7 >> 3, 1)
    chunk_offsets = sizes_to_offsets(n_chunks)
    chunk_starts = np.repeat(
        offsets[:-1] - 8 * chunk_offsets[:-1], n_chunks
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = np.repeat(offsets[1:], n_chunks) - chunk_starts
    chunk_hashes = (
        byte_windows[chunk_starts] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    ) * _HASH_MULTIPLIER + remaining_bytes.view(np.uint64)
    for _ in range(2):
        chunk_hashes = (chunk_hashes ^ chunk_hashes >> 32) * _HASH_MULTIPLIER
    return np.add.reduceat(chunk_hashes, chunk_offsets[:-1])
