"""File system helpers and table writers for any Hadoop-compatible storage."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Partition column of single-partition tables that are overwritten in full via staging.
CURRENT = "current"
HIDDEN_NAME_GLOB = "{[._]*,*._COPYING_}"
# Matches non-hidden names that do not start with "part-".
_NON_PART_FILE_GLOB = "{[!._p],p[!a],pa[!r],par[!t],part[!-]}*"

log = logging.getLogger("waveloom")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme, host or trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename_without_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], destination
    ):
        raise OSError(f"cannot move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_tree_depth(spark: SparkSession, folder: str) -> int:
    """Return the number of levels of files and folders under `folder`."""
    file_system = _resolve_hadoop_path(spark, folder)[0]
    depth = 0
    while file_system.globStatus(
        _resolve_hadoop_path(spark, escape_glob(folder) + "/*" * (depth + 1))[1]
    ):
        depth += 1
    return depth


def list_hidden_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the folders under `folder` that Spark's file listing skips unless they are passed explicitly."""
    file_system = _resolve_hadoop_path(spark, folder)[0]
    patterns = (
        f"{escape_glob(folder)}{'/*' * depth}/{HIDDEN_NAME_GLOB}"
        for depth in range(get_tree_depth(spark, folder) - 1)
    )
    matches = (
        status
        for pattern in patterns
        for status in file_system.globStatus(_resolve_hadoop_path(spark, pattern)[1])
    )
    return [status.getPath().toString() for status in matches if status.isDirectory()]


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder that is accessible to all executors and deleted on application exit.

    It is created under the shared folder set by `spark.checkpoint.dir`, which may be left unset
    only in local mode.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="waveloom-"))
        root = context.getCheckpointDir()
    folder = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table at `path`. Raise if `path` holds anything but Spark output."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if file_system.exists(hadoop_path):
        pattern = _resolve_hadoop_path(
            df.sparkSession, f"{escape_glob(path)}/{_NON_PART_FILE_GLOB}"
        )[1]
        names = [
            status.getPath().getName() for status in file_system.globStatus(pattern)
        ]
        if file_system.isFile(hadoop_path) or any("=" not in name for name in names):
            raise FileExistsError(
                f"{path} is not a table that Spark wrote, so it is not replaced"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_partitions(
    df: DataFrame, path: str, *partition_columns: str, **options: str
) -> None:
    """Overwrite only the partitions of a Parquet table that `df` has rows for.

    Spark writes them to a staging folder and commits them only after every task has succeeded.
    """
    writer = df.write.partitionBy(*partition_columns).options(
        **options, partitionOverwriteMode="dynamic"
    )
    writer.parquet(path, mode="overwrite")


def overwrite_partitions_in_scope(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    scope: Callable[..., bool] = lambda *_: True,
    **options: str,
) -> None:
    """Run `overwrite_partitions`, then truncate the partitions in `scope` that `df` has no rows for.

    `scope` is a predicate on an existing partition's values. If computing `df` fails, the table is unchanged.
    """
    spark = df.sparkSession
    create_folder(spark, path)
    existing_partitions = {path: ()}
    for column in partition_columns:
        existing_partitions = {
            f"{folder}/{child}": (*values, unquote(child.removeprefix(f"{column}=")))
            for folder, values in existing_partitions.items()
            for child in list_child_names(spark, folder)
            if child.startswith(f"{column}=")
        }
    old_part_files = {
        folder: _find_part_file(spark, folder)
        for folder, values in existing_partitions.items()
        if scope(*values)
    }
    overwrite_partitions(df, path, *partition_columns, **options)
    for folder, file in old_part_files.items():
        if file is not None and exists(spark, file):
            store(df.drop(*partition_columns).limit(0), folder)


def _find_part_file(spark: SparkSession, folder: str) -> str | None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    files = file_system.listStatusIterator(hadoop_path)
    while files.hasNext():
        if (path := files.next().getPath()).getName().startswith("part-"):
            return path.toString()
    return None


def overwrite_via_staging(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a table like `store`, but keep the old rows readable until the new ones are fully written."""
    overwrite_partitions_in_scope(
        df.withColumn(CURRENT, lit(True)), path, [CURRENT], **options
    )
    return (
        df.sparkSession.read.schema(df.schema).parquet(escape_glob(path)).drop(CURRENT)
    )


def overwrite_parts_via_staging(
    spark: SparkSession, parts: Iterable[DataFrame], path: str, **options: str
) -> DataFrame:
    """Like `overwrite_via_staging`, but write the union of one or more `parts`, computed sequentially."""
    staging_path = f"{path}/.parts-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    try:
        for part in parts:
            part.write.options(**options).parquet(staging_path, mode="append")
        overwrite_via_staging(part.limit(0), path)
        for name in list_child_names(spark, staging_path):
            if name.startswith("part-"):
                rename_without_overwrite(
                    spark, f"{staging_path}/{name}", f"{path}/{CURRENT}=true/{name}"
                )
    finally:
        file_system.delete(hadoop_path, True)
    return spark.read.schema(part.schema).parquet(escape_glob(path)).drop(CURRENT)


def store(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    get_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialise(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write `df` to shared temporary storage and read it back, so it is computed once and survives executor loss."""
    return store(df, f"{create_temp_folder(df.sparkSession, prefix)}/rows", **options)


def write_check_findings(findings: DataFrame, path: str) -> int:
    """Overwrite the table at `path` with a check's findings, warn if there are any, and return the count."""
    if row_count := store(findings, path).count():
        log.warning("findings in %s: %s", path, f"{row_count:,}")
    return row_count
