"""Format wide rows as text so that the result schema does not depend on the questionnaire."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveloom.functions.columns import (
    string_columns_sql,
    count_non_null,
    string_literal_sql,
)


class RowText(NamedTuple):
    """A row's non-null cell count, and those cells as `name=value` pairs sorted by name."""

    filled_cells: Column
    cells: Column


def format_row(df: DataFrame, columns: Iterable[str]) -> RowText:
    """Build expressions that count and format the non-null values in the given columns of `df`."""
    column_names = sorted(columns)
    cell_exprs = string_columns_sql(df, column_names)
    concat_args = ", ".join(
        [
            "'|'",
            *(
                f"concat({string_literal_sql(f'{name}=')}, {expr})"
                for name, expr in zip(column_names, cell_exprs)
            ),
        ]
    )
    return RowText(
        count_non_null(df, column_names).cast("bigint").alias("filled_cells"),
        F.expr(f"concat_ws({concat_args})").alias("cells"),
    )
