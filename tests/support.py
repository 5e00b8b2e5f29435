"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from waveloom.sources.small_tables import create_dataframe


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def rows_of(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(map(tuple, table), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row!r:.900}, expected {expected_row!r:.900} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


def prefetch_query_results(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Submit the `query` of each selected test in a module to a thread pool, as serial runs leave cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    queries = [
        item.callspec.params["query"]
        for item in selected_tests
        if "query" in item.callspec.params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


def create_string_df(spark: SparkSession, *rows: Mapping[str, str | None]) -> DataFrame:
    """Create a DataFrame of string columns from the union of the rows' keys."""
    columns = list(dict.fromkeys(name for row in rows for name in row))
    schema = ", ".join(f"`{name}` string" for name in columns)
    return create_dataframe(
        spark, ([row.get(name) for name in columns] for row in rows), schema
    )


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a directory and return the directory's path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def get_data_file_mtimes(
    directory: Path | str, pattern: str = "part-*"
) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is lost")

    struct_df = df.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(fail_first_attempt, struct_df.schema).select("row.*")
