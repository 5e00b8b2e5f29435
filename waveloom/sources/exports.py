"""Read exports as lines of text, from a folder tree or a line archive table.

Both sources produce `file_path, block, seq, line`. A block is a bounded range of consecutive lines; blocks
sort in file order, and block 0 contains the header. Within a block, `seq` increments by one from an
arbitrary start. Lines keep their raw bytes, so invalid UTF-8 can still be detected.
"""

import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
)

from waveloom.functions.waves import (
    EXPORT_GLOB,
    extract_wave_number,
    extract_file_name,
    is_export,
)
from waveloom.session import with_settings
from waveloom.sources.folders import (
    HIDDEN_NAME_GLOB,
    get_absolute_path,
    list_child_names,
    escape_glob,
    get_qualified_uri,
    list_hidden_folders,
    create_folder,
    create_temp_folder,
    get_tree_depth,
)
from waveloom.sources.small_tables import create_dataframe

BYTES_PER_MIB = 1 << 20
LINES_PER_BLOCK = 50_000
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": EXPORT_GLOB}
_MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"
_EXTRA_GLOB_DEPTH = 4


def list_input_roots(spark: SparkSession, folder: str) -> list[str]:
    """List the input paths needed to read a whole tree, including hidden folders such as `_late`."""
    return [escape_glob(path) for path in (folder, *list_hidden_folders(spark, folder))]


def build_recursive_glob(spark: SparkSession, folder: str) -> str:
    """Build a single-glob equivalent of `list_input_roots` for streaming, allowing for a few more levels of nesting."""
    parent, name = posixpath.split(escape_glob(folder.rstrip("/")))
    hidden_globs = (
        f"{name}{'/*' * depth}/{HIDDEN_NAME_GLOB}"
        for depth in range(get_tree_depth(spark, folder) + _EXTRA_GLOB_DEPTH)
    )
    return posixpath.join(parent, "{" + ",".join([name, *hidden_globs]) + "}")


def read_text_with_stable_splits(
    spark: SparkSession, folder: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the lines of text files under `folder` with deterministic file splits.

    Splits normally depend on the session config and the number of available cores. They are pinned here
    in a cloned session that is used only for this scan.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_CONFIG_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    scan = (
        with_settings(spark, {_MIN_PARTITIONS_CONFIG_KEY: min_partitions})
        .read.options(**options)
        .text(list(paths), lineSep="\n")
    )
    lines = scan.select(
        struct("_metadata.file_path", "_metadata.file_block_start", "value").alias(
            "read"
        )
    )
    # A union inherits the session of its left side, so this binds the result to the caller's session.
    return (
        create_dataframe(spark, [], lines.schema.toDDL())
        .union(lines)
        .select(
            relative_path(spark, "read.file_path", folder).alias("file_path"),
            col("read.file_block_start").alias("block"),
            monotonically_increasing_id().alias("seq"),
            col("read.value").alias("line"),
        )
    )


def relative_path(spark: SparkSession, uri: Column | str, folder: str) -> Column:
    """Convert a file URI reported by Spark to a path relative to `folder`."""
    encoded = regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return substr(path, lit(len(get_absolute_path(spark, folder)) + 2))


def _list_scanned_exports(scan: DataFrame, folder: str) -> DataFrame:
    """List the exports among a scan's input files, including zero-byte files that produce no rows."""
    spark = scan.sparkSession
    files = create_dataframe(spark, ([uri] for uri in scan.inputFiles()), "uri string")
    return files.select(relative_path(spark, "uri", folder).alias("file_path")).where(
        is_export("file_path")
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List the wave exports in a folder tree, with wave number and size, without opening any file."""
    scan = (
        spark.read.format("binaryFile")
        .options(**RECURSIVE_READ_OPTIONS)
        .load(list_input_roots(spark, folder))
    )
    sizes = scan.select(
        relative_path(spark, "_metadata.file_path", folder).alias("file_path"), "length"
    )
    size = coalesce("length", lit(0))
    return (
        _list_scanned_exports(scan, folder)
        .join(sizes, "file_path", "left")
        .select(
            "file_path",
            extract_file_name("file_path").alias("filename"),
            extract_wave_number("file_path").alias("wave"),
            size.alias("size_bytes"),
            bround(size / BYTES_PER_MIB, 1).alias("size_mb"),
        )
    )


def read_export_lines(
    spark: SparkSession, folder: str, relative_paths: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and paths of the exports in a folder tree, optionally limited to `relative_paths`.

    Each block is one Spark file split, so a large export is read by many tasks.
    """
    paths = (
        list_input_roots(spark, folder)
        if relative_paths is None
        else [escape_glob(f"{folder}/{path}") for path in relative_paths]
    )
    lines = read_text_with_stable_splits(spark, folder, paths, **RECURSIVE_READ_OPTIONS)
    return lines, _list_scanned_exports(lines, folder)


def read_archive_lines(
    archive: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read lines from an archive table of `file_path, line_no, line_bytes`, where `line_no` is 1-based."""
    return archive.select(
        "file_path",
        floor((col("line_no") - 1) / lines_per_block).alias("block"),
        col("line_no").alias("seq"),
        col("line_bytes").cast("string").alias("line"),
    )


def unpack_archive(
    archive: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Restore the files of a line archive, byte for byte, into an empty folder accessible to PyArrow.

    Blocks are sorted and written independently, so the only per-file work is concatenating them.
    Every attempt writes to a unique name, so tasks are safe to retry.
    """
    spark = archive.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    create_folder(spark, folder)
    target_uri = get_qualified_uri(spark, folder)
    parts_uri = get_qualified_uri(spark, create_temp_folder(spark, "unpack"))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(parts_uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (file_path, block), lines in groupby(rows, itemgetter(0, 1)):
            part_path = f"{root}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                part_path, compression=None, buffer_size=BYTES_PER_MIB
            ) as stream:
                stream.writelines(line + b"\n" for *_, line in lines)
            yield pa.record_batch(
                {"file_path": [file_path], "block": [block], "part": [part_path]}
            )

    def concatenate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (file_system, root), (parts_file_system, _) = FileSystem.from_uri(
            target_uri
        ), FileSystem.from_uri(parts_uri)
        for batch in batches:
            for file in batch.to_pylist():
                if (path := posixpath.normpath(file["file_path"])).split("/")[0] in (
                    "",
                    ".",
                    "..",
                ):
                    raise ValueError(f"archived path leaves the folder: {path}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    for part_path in file["parts"]:
                        with parts_file_system.open_input_stream(
                            part_path, compression=None
                        ) as source:
                            shutil.copyfileobj(source, stream, BYTES_PER_MIB)
                file_system.create_dir(posixpath.dirname(f"{root}/{path}"))
                file_system.move(temp_path, f"{root}/{path}")
            yield batch.select(["file_path"])

    (
        read_archive_lines(archive, lines_per_block)
        .repartition("file_path", "block")
        .sortWithinPartitions("file_path", "seq")
        .select("file_path", "block", col("line").cast("binary"))
        .mapInArrow(write_blocks, "file_path string, block long, part string")
        .groupBy("file_path")
        .agg(sort_array(collect_list(struct("block", "part")))["part"].alias("parts"))
        .mapInArrow(concatenate_blocks, "file_path string")
        .write.format("noop")
        .save(mode="append")
    )
