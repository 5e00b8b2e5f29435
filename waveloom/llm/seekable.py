"""Reader and writer for token files, which use the Zstandard seekable format with one frame per document.

    frame 0 .. frame n-1    each document's little-endian token ids, compressed independently
    document index          skippable frame: bytes per token id, each frame's doc_id, and a checksum of both
    seek table              skippable frame: compressed size, decompressed size and checksum of each
                            preceding frame, followed by a footer

Standard Zstandard tools ignore the skippable frames, so they decompress a file to its raw token id stream.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and descriptor flag of the seekable format. The index uses an unassigned skippable-frame magic.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_STRUCT = struct.Struct("<II")
_SEEK_ENTRY_STRUCT = struct.Struct("<III")
_FOOTER_STRUCT = struct.Struct("<IBI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER_STRUCT.pack(magic, len(content)) + content


class FrameWriter:
    """Appends documents to an open stream. Call `finish` to write the document index and seek table."""

    def __init__(self, stream: pa.NativeFile, bytes_per_id: int, level: int):
        self._stream = stream
        self._id_bytes = bytes_per_id
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._write(self._compressor.compress(ids), ids)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids) // self._id_bytes

    def finish(self) -> None:
        documents = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT_DTYPE
        )
        index = bytes([self._id_bytes]) + documents.tobytes()
        self._write(
            _build_skippable_frame(
                INDEX_MAGIC, index + _checksum(index).to_bytes(4, "little")
            ),
            b"",
        )
        footer = _FOOTER_STRUCT.pack(len(self.doc_ids) + 1, CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _SEEK_ENTRY_STRUCT.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Random-access reader for an open token file. Initialisation reads only the seek table and document index."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_pos = file.size() - _FOOTER_STRUCT.size
        self._require(footer_pos >= 0, "it has no footer")
        n_frames, descriptor, magic = _FOOTER_STRUCT.unpack(
            file.read_at(_FOOTER_STRUCT.size, footer_pos)
        )
        table_pos = footer_pos - n_frames * _SEEK_ENTRY_STRUCT.size
        self._require(
            (descriptor, magic) == (CHECKSUM_FLAG, FOOTER_MAGIC), "it has no seek table"
        )
        self._require(0 <= table_pos < footer_pos, "its seek table does not fit")
        seek_table = np.frombuffer(
            file.read_at(footer_pos - table_pos, table_pos), "<u4"
        ).astype(np.int64)
        compressed_sizes, decompressed_sizes, self._checksums = seek_table.reshape(
            -1, 3
        ).T
        self._offsets = [0, *np.cumsum(compressed_sizes).tolist()]
        self._require(
            self._offsets[-1] + _SKIPPABLE_HEADER_STRUCT.size == table_pos,
            "its frames do not add up",
        )

        index = file.read_at(int(compressed_sizes[-1]), self._offsets[-2])[
            _SKIPPABLE_HEADER_STRUCT.size :
        ]
        self._require(
            _checksum(index[:-4]) == int.from_bytes(index[-4:], "little"),
            "its index is damaged",
        )
        documents = np.frombuffer(index[1:-4], _DOCUMENT_DTYPE)
        self.id_type = np.dtype(f"<u{index[0]}")
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.n_tokens = decompressed_sizes[:-1] // self.id_type.itemsize

    def read(self, frames: Sequence[int]) -> np.ndarray:
        """Return the concatenated token ids of `frames`, verifying each frame's checksum.

        Frame indices must be in ascending order. Adjacent frames are fetched in a single read.
        """
        contents = []
        for run in (
            np.split(frames, np.flatnonzero(np.diff(frames) != 1) + 1)
            if len(frames)
            else ()
        ):
            run_start = self._offsets[run[0]]
            compressed = memoryview(
                self._file.read_at(self._offsets[run[-1] + 1] - run_start, run_start)
            )
            for frame in run.tolist():
                start, end = self._offsets[frame : frame + 2]
                contents.append(
                    self._decompress(
                        frame, compressed[start - run_start : end - run_start]
                    )
                )
        return np.frombuffer(b"".join(contents), self.id_type)

    def _decompress(self, frame: int, compressed: memoryview) -> bytes:
        try:
            size = zstandard.frame_content_size(compressed)
            self._require(
                size == self.n_tokens[frame] * self.id_type.itemsize,
                f"frame {frame} has the wrong size",
            )
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"{self._name}: frame {frame} cannot be decompressed"
            ) from error
        self._require(
            _checksum(content) == self._checksums[frame],
            f"frame {frame} fails its checksum",
        )
        return content

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptTokenFileError(f"{self._name}: {message}")
