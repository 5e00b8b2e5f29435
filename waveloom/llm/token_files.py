"""Write a corpus as seekable token files, and read back all or selected documents.

A token folder contains `frames/`, with data files in the `seekable` format, and `manifest/`, a Parquet
table listing them. Each task attempt uses unique file names, and only files from successful attempts are
added to the manifest, so failed or retried tasks cannot corrupt a file or duplicate a document.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from waveloom.llm.batches import (
    ColumnArrays,
    to_binary_array,
    id_column,
    map_batches,
    sizes_to_offsets,
    slice_batches,
    text_column,
)
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.llm.seekable import FrameReader, FrameWriter
from waveloom.llm.tokens import Vocabulary
from waveloom.sources.folders import (
    exists,
    get_qualified_uri,
    create_folder,
    materialise,
    rename_without_overwrite,
)

_TOKENS_PER_READ = 1 << 20
_MAX_FILE_DOCUMENTS = 1 << 18
_MANIFEST_SCHEMA = "task int, serial int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_tokens: int = 1 << 27,
    level: int = 1,
) -> DataFrame:
    """Write each text's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    The writer rolls over to a new file once the current one reaches `file_tokens` tokens. Documents are
    never split across files, regardless of length. `folder` must be on a file system supported by PyArrow
    and must not already contain a committed corpus.

    A null or empty text is written as just `end_id`. Null document ids sort last. Rows with the same id,
    including exact duplicates, are all written in a deterministic order. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    create_folder(spark, f"{folder}/frames")
    frames_uri = get_qualified_uri(spark, f"{folder}/frames")

    def encode_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in slice_batches(batches):
            ids = vocabulary.encode(batch["text"]).ended_by(end_id).to_binary()
            yield from zip(
                batch["task"].to_pylist(), batch["doc_id"].to_pylist(), ids.to_pylist()
            )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        file_system, root = FileSystem.from_uri(frames_uri)
        rows = encode_rows(batches)
        for file_index, first_row in enumerate(rows):
            partition_id = first_row[0]
            name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.zst"
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = FrameWriter(stream, vocabulary.id_type.itemsize, level)
                for _, doc_id, ids in chain([first_row], rows):
                    writer.add(doc_id, ids)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= _MAX_FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            non_null_ids = [
                doc_id for doc_id in writer.doc_ids if doc_id is not None
            ] or [None]
            yield {
                "task": [partition_id],
                "serial": [file_index],
                "file": [name],
                "first_doc_id": non_null_ids[:1],
                "last_doc_id": non_null_ids[-1:],
                "n_docs": [len(writer.doc_ids)],
                "n_tokens": [writer.n_tokens],
            }

    # The last sort key reduces skew by letting a heavily duplicated row span several partitions.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    sorted_docs = (
        docs.select(id_column(), text_column())
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("task"), "doc_id", "text")
    )
    files = materialise(
        map_batches(sorted_docs, write_files, _MANIFEST_SCHEMA), "token-files"
    )
    staging_path = f"{folder}/_manifest-{uuid.uuid4().hex}"
    manifest = with_exclusive_prefix_sums(
        files, ["task", "serial"], start=col("n_tokens")
    )
    manifest.drop("task", "serial").write.parquet(staging_path)
    rename_without_overwrite(spark, staging_path, f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids` (little-endian uint32).

    If `doc_ids` is given, files are pruned by their id range, and only matching frames are fetched and
    decompressed. Unknown ids return no rows. Corrupt files raise `CorruptTokenFileError`.
    """
    frames_uri = get_qualified_uri(spark, f"{folder}/frames")
    targets = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def should_read_file(entry: dict) -> bool:
        first = entry["first_doc_id"]
        last = entry["last_doc_id"]
        return (
            targets is None
            or first is not None
            and targets.searchsorted(first) < targets.searchsorted(last, "right")
        )

    def read_frames(reader: FrameReader, file_start: int) -> Iterator[ColumnArrays]:
        starts = file_start + sizes_to_offsets(reader.n_tokens)
        frames = np.arange(len(reader.doc_ids))
        if targets is not None:
            frames = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(targets)))
        chunk_ids = sizes_to_offsets(reader.n_tokens[frames])[:-1] // _TOKENS_PER_READ
        for chunk in np.split(frames, np.flatnonzero(np.diff(chunk_ids)) + 1):
            sizes = reader.n_tokens[chunk]
            ids = to_binary_array(
                reader.read(chunk).astype("<u4"), sizes_to_offsets(sizes)
            )
            yield {
                "doc_id": reader.doc_ids.take(chunk),
                "start": starts[chunk],
                "n_tokens": sizes,
                "ids": ids,
            }

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        file_system, root = FileSystem.from_uri(frames_uri)
        for entry in filter(
            should_read_file,
            chain.from_iterable(batch.to_pylist() for batch in batches),
        ):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                yield from read_frames(FrameReader(file, entry["file"]), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_files, _DOCUMENT_SCHEMA
    )
