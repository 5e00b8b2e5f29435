"""Helpers that build expressions over hundreds of columns or literals with a single JVM call."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, lit, transform


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to an expression that Catalyst constant-folds into one literal."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal."""
    return nested_literal(list(values), "array<string>")


def string_structs_literal(rows: list[dict], fields: Iterable[str]) -> Column:
    """Build a literal array of structs whose fields are all strings."""
    return nested_literal(
        rows, f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a loop."""
    return transform(array(value), func)[0]


def string_columns_sql(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Build SQL that casts each named column to string. Names are case-insensitive; missing columns are null."""
    identifiers = {column.lower(): quoted(column) for column in df.columns}
    return [
        f"CAST({identifiers.get(name.lower(), 'NULL')} AS STRING)" for name in names
    ]


def cell(df: DataFrame, name: str) -> Column:
    """Return the named column cast to string, or null if it is missing from `df`."""
    return expr(string_columns_sql(df, [name])[0])


def columns_to_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Combine the named columns into a string array, so that one expression can process them all."""
    return expr(
        f"CAST(array({', '.join(string_columns_sql(df, names))}) AS ARRAY<STRING>)"
    )


def count_non_null(df: DataFrame, names: Sequence[str]) -> Column:
    """Count the non-null values among the named columns in each row, without reading their contents."""
    null_checks = ", ".join(
        [
            "true",
            *(f"{column_sql} IS NULL" for column_sql in string_columns_sql(df, names)),
        ]
    )
    return expr(f"size(array_remove(array({null_checks}), true))")


def select_exprs(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Select a long list of SQL expressions in one query; `selectExpr` would send them to the JVM one by one."""
    select_list = ", ".join(expressions).replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(f"SELECT {select_list} FROM {{rows}}", rows=df)


def array_to_columns_sql(array_column: str, names: Iterable[str]) -> list[str]:
    """Build SQL that unpacks the elements of an array column into named columns."""
    return [
        f"get({quoted(array_column)}, {index}) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
