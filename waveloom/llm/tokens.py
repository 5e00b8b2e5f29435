"""Text encoding with a `tokenizers` vocabulary file and a per-worker cache of token ids for recent words."""

import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waveloom.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
)

MEMO_BYTES = 48 << 20
# Cells per cache slot for a piece's bytes and for its token ids. The first cell of each stores the length.
_KEY_CELLS, _ID_CELLS = 24, 12
_ENCODE_BATCH_SIZE = 256
_SINGLE_WORD_PATTERN = r"\A[ \n]\pL+\z"
# The characters that represent a space and a line feed in byte-level vocabularies.
_WORD_START_MARKERS = ("Ġ", "Ċ")

# ASCII punctuation, excluding characters commonly used in special tokens.
_BOUNDARY_PUNCTUATION = sorted(set(string.punctuation.encode()) - set(b"<>[]|/_"))
_IS_BOUNDARY_PUNCTUATION = np.isin(np.arange(256), _BOUNDARY_PUNCTUATION)
# Pre-tokenizer and normalizer steps known to process the two sides of a piece boundary independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


class Encoded(NamedTuple):
    """Token ids for a batch of texts. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, values: pa.Array, id_type: np.dtype) -> "Encoded":
        data, offsets = get_bytes_and_offsets(values)
        return cls(data.view(id_type), offsets // id_type.itemsize)

    @classmethod
    def concatenated(cls, parts: Sequence["Encoded"]) -> "Encoded":
        sizes = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]), sizes_to_offsets(sizes)
        )

    def take(self, rows: np.ndarray) -> "Encoded":
        sizes = np.diff(self.offsets).take(rows)
        return Encoded(
            self.ids.take(concat_ranges(self.offsets.take(rows), sizes)),
            sizes_to_offsets(sizes),
        )

    def to_binary(self) -> pa.Array:
        return to_binary_array(self.ids, self.offsets)

    def ended_by(self, end_id: int) -> "Encoded":
        """Return a copy with `end_id` appended to each text."""
        return Encoded(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON file, which must be available at the same path on every node.

    Special tokens are never added. One that appears literally in a text is encoded as its special id
    (the library default) unless `special_as_text` is set.
    """

    path: str
    special_as_text: bool = False

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Return the vocabulary `file_name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return _encoder(self).size

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if every id fits, otherwise uint32."""
        return _encoder(self).id_type

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the same token ids as `tokenizers` for each untruncated text. Texts must not be null."""
        return _encoder(self).encode(texts)


def release_encoders() -> None:
    """Free this process's tokenizers and caches. Workers outlive their tasks, and later steps may need the memory."""
    _encoder.cache_clear()
    pa.default_memory_pool().release_unused()


def _steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        yield from chain.from_iterable(
            map(_steps, step.get("normalizers") or step.get("pretokenizers") or ())
        )
    elif step:
        yield step


def _supports_piecewise_encoding(config: dict) -> bool:
    """Return whether encoding a text's pieces separately is known to give the same ids as encoding it whole."""

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    steps = [*_steps(config.get("normalizer")), *_steps(config.get("pre_tokenizer"))]
    first_pre_tokenizer = next(_steps(config.get("pre_tokenizer")), {})
    boundary_bytes = {*b" \n", *_BOUNDARY_PUNCTUATION}
    added_token_conflicts = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & boundary_bytes
        for token in config.get("added_tokens", ())
    )
    all_supported = all(
        matches_any(step, _WORD_PRE_TOKENIZERS + _LOCAL_NORMALIZERS) for step in steps
    )
    return (
        all_supported
        and matches_any(first_pre_tokenizer, _WORD_PRE_TOKENIZERS)
        and not any(added_token_conflicts)
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split UTF-8 texts into pieces.

    Splits occur before a space or line feed that follows non-whitespace, and between an ASCII letter
    and boundary punctuation.
    """
    splits = np.zeros(len(data) + 1, bool)
    current, previous = data[3:], data[2:-1]
    # Non-ASCII whitespace is either two bytes with lead byte C2, or three with lead byte E1, E2 or E3.
    after_non_space = (
        (previous > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - np.uint8(0xE1) > 2)
    )
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    splits[3:-1] = (((current == 0x20) | (current == 0x0A)) & after_non_space) | (
        _IS_BOUNDARY_PUNCTUATION[current] & after_letter
    )
    splits[text_offsets] = True
    return np.flatnonzero(splits)


def _to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, row_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each segment into a length-prefixed, zero-padded row.

    Returns the rows and a mask of the segments that fit. Rows for oversized segments are all zeros.
    """
    fits = np.diff(offsets) < row_width
    sizes = np.diff(offsets) * fits
    rows = np.zeros((len(sizes), row_width), values.dtype)
    rows[:, 0] = sizes
    rows[:, 1:][np.arange(row_width - 1, dtype=values.dtype) < rows[:, :1]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return rows, fits


def _merge_encoded_parts(parts: Sequence[Encoded], mask: np.ndarray) -> Encoded:
    """Merge `parts` back into input order. They must hold the texts where `mask` is true first, then the rest."""
    return Encoded.concatenated(parts).take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )


class _PieceCache:
    """A direct-mapped cache from short pieces to token ids, sized to `MEMO_BYTES`. Collisions evict the old entry."""

    def __init__(self, id_type: np.dtype):
        n_slots = MEMO_BYTES // (_KEY_CELLS + _ID_CELLS * id_type.itemsize)
        self._keys = np.zeros((n_slots, _KEY_CELLS // 8), np.uint64)
        self._ids = np.zeros((n_slots, _ID_CELLS), id_type)

    def recall(
        self, pieces: pa.Array, encode: Callable[[pa.Array], Encoded]
    ) -> Encoded:
        """Return token ids for distinct, non-empty pieces. Cache misses go to `encode` and are cached if they fit."""
        keys, key_fits = _to_padded_rows(*get_bytes_and_offsets(pieces), _KEY_CELLS)
        keys = keys.view(np.uint64)
        slots = self._slots(keys)
        is_hit = key_fits & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        cached_rows = self._ids.take(slots[is_hit], axis=0)
        misses = np.flatnonzero(~is_hit)
        encoded_misses = encode(pieces.take(misses))

        new_rows, ids_fit = _to_padded_rows(*encoded_misses, _ID_CELLS)
        cacheable = np.flatnonzero(key_fits[misses] & ids_fit)
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            new_rows[cacheable[first]],
        )

        cached_ids = cached_rows[:, 1:][
            np.arange(_ID_CELLS - 1, dtype=cached_rows.dtype) < cached_rows[:, :1]
        ]
        return _merge_encoded_parts(
            [Encoded(cached_ids, sizes_to_offsets(cached_rows[:, 0])), encoded_misses],
            is_hit,
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to cache slots with Fibonacci hashing, eight bytes at a time."""
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 32
        return ((hashes >> 32) * len(self._keys) >> 32).astype(np.intp)


class _Encoder:
    """A loaded tokenizer with a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(vocabulary.path, encoding="utf-8") as file:
            tokenizer_json = file.read()
        self.by_word = _supports_piecewise_encoding(json.loads(tokenizer_json))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = vocabulary.special_as_text
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.memo = _PieceCache(self.id_type)
        self.word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marks_word = np.zeros(self.size, bool)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.marks_word[token_id] = (
                token.endswith(self.word_end)
                if self.word_end
                else token[:1] in _WORD_START_MARKERS
            )

    def encode(self, texts: pa.Array) -> Encoded:
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        data, text_offsets = get_bytes_and_offsets(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, offsets = self.memo.recall(pieces.dictionary, self._encode_pieces).take(
            pieces.indices.to_numpy()
        )
        return Encoded(ids, offsets[np.searchsorted(piece_offsets, text_offsets)])

    def _encode_each(self, texts: list[str]) -> Encoded:
        ids, offsets = [], [0]
        for batch in _iter_batches(texts):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return Encoded(np.array(ids, self.id_type), np.array(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> Encoded:
        pieces = pieces.cast(pa.large_string())
        is_word = pc.match_substring_regex(pieces, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        texts = pieces.to_numpy(zero_copy_only=False)
        encoded_words = map(self._encode_words, _iter_batches(texts[is_word].tolist()))
        return _merge_encoded_parts(
            [*encoded_words, self._encode_each(texts[~is_word].tolist())], is_word
        )

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode the words as one string to amortise the tokenizer's per-text overhead, then split the ids by word.

        Each word should have one token that marks its start or end. If the number of markers differs from
        the number of words, fall back to encoding each word separately.
        """
        ids = self._encode_each(["".join(words)]).ids
        markers = np.flatnonzero(self.marks_word[ids])
        if len(markers) != len(words):
            return self._encode_each(words)
        return Encoded(
            ids,
            (
                np.append(0, markers + 1)
                if self.word_end
                else np.append(markers, len(ids))
            ),
        )


def _iter_batches(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )


_encoder = lru_cache(maxsize=2)(_Encoder)
