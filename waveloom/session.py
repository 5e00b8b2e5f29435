"""Helpers to create and clone Spark sessions, ship the library to executors and run actions concurrently."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waveloom.sources.folders import escape_glob, create_temp_folder, store, write_bytes

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Coded answers compress about 40x, so even a small Parquet file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile methods above this size, and wide projections exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A model build generates several hundred classes, and the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each broadcast lookup allocates a full memory page (up to 64 MiB by default) regardless of row count.
    "spark.buffer.pageSize": "4m",
    # Recording a Python call site for every expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect query results."""
    builder = SparkSession.builder.appName("waveloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone a session with the given config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (inherited_settings | settings).items():
        new_session.conf.set(key, value)
    return new_session


def with_aggregate_pushdown(spark: SparkSession) -> SparkSession:
    """Clone a session with aggregate pushdown, so counts grouped by all partition columns use Parquet footers."""
    # Only the DataSource V2 Parquet reader supports aggregate pushdown.
    return with_settings(
        spark,
        {
            "spark.sql.sources.useV1SourceList": "",
            "spark.sql.parquet.aggregatePushdown": True,
        },
    )


def rebind_with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind `df` to a clone of its session so that its actions run with the given config overrides."""
    spark = df.sparkSession
    view_name = f"waveloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return with_settings(spark, settings).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_concurrent_writers(df: DataFrame, max_open_files: int) -> DataFrame:
    """Rebind `df` so that each task in a partitioned write keeps up to `max_open_files` open, one per partition.

    By default Spark sorts all of a task's rows, which buffers or spills them. With concurrent writers it sorts
    only the rows that remain once the task reaches the limit. Each open file buffers one row group.
    """
    return rebind_with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": max_open_files}
    )


def store_with_shuffle_cleanup(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Like `store`, but delete shuffle files when the write finishes instead of waiting for garbage collection."""
    rebound_df = rebind_with_settings(
        df, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
    return df.sparkSession.read.schema(
        store(rebound_df, path, **options).schema
    ).parquet(escape_glob(path))


def _iter_python_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_library(spark_context: SparkContext) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed on them."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_python_files(files("waveloom"), "waveloom"):
            archive.writestr(name, source)
    spark = SparkSession.active()
    path = f"{create_temp_folder(spark, 'library')}/waveloom-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark_context.addPyFile(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave the cluster idle.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
