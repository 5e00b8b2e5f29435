"""Drop newly sensitive columns from wave tables that are already loaded."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, size

from waveloom.functions.columns import columns_to_array
from waveloom.plans.ingest import RowsLost
from waveloom.session import run_concurrently
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.wave_tables import TABLE, WaveTables


def redact_columns(tables: WaveTables, sensitive_cols: Collection[str]) -> DataFrame:
    """Drop `sensitive_cols`, matched case-insensitively, by rewriting every table that contains any of them.

    Other tables are not touched, so the operation is idempotent. Returns a per-table report of what was removed
    and what remains on read-back; raises `RowsLost` if a table's row count has changed. The clean
    CSV and repair logs of earlier ingests are stored outside the tables and are not rewritten.
    """
    spark, table_names, sensitive_cols = (
        tables.spark,
        tables.names(),
        {name.lower() for name in sensitive_cols},
    )
    counts_before_df = materialise(
        _cell_counts(tables, sensitive_cols).toDF(
            "table_name", "rows_before", "removed_cells"
        ),
        "before",
    )

    def redact_table(name: str) -> tuple[set[str], set[str]]:
        columns = {column.lower() for column in tables.columns([name])}
        if not (removed_cols := columns & sensitive_cols):
            return removed_cols, columns
        tables.drop_columns(name, removed_cols)
        return removed_cols, {column.lower() for column in tables.columns([name])}

    results = dict(
        zip(
            table_names,
            run_concurrently(
                spark, (partial(redact_table, name) for name in table_names)
            ),
        )
    )
    report_rows = (
        (name, ",".join(sorted(removed_cols)), len(remaining_cols))
        for name, (removed_cols, remaining_cols) in results.items()
    )
    report_df = materialise(
        create_dataframe(
            spark,
            report_rows,
            "table_name string, removed_columns string, column_count bigint",
        )
        .join(counts_before_df, "table_name", "left")
        .join(
            _cell_counts(
                tables,
                {
                    column
                    for _, remaining_cols in results.values()
                    for column in remaining_cols
                },
            ),
            "table_name",
            "left",
        )
        .fillna(0),
        "redaction",
    )
    if mismatch := report_df.where(col("rows_before") != col("row_count")).first():
        raise RowsLost(
            f"{mismatch.table_name} had {mismatch.rows_before} rows, and now has {mismatch.row_count}"
        )
    return report_df.select(
        "table_name",
        "removed_columns",
        "removed_cells",
        "row_count",
        "column_count",
        "filled_cells",
    )


def _cell_counts(tables: WaveTables, columns: Collection[str]) -> DataFrame:
    """Count each table's rows and its non-null cells in `columns`, in a single scan."""
    df = tables.scan(sorted(columns))
    non_null_count = size(array_compact(columns_to_array(df, sorted(columns))))
    return df.groupBy(col(TABLE).alias("table_name")).agg(
        count("*").alias("row_count"), F.sum(non_null_count).alias("filled_cells")
    )
