"""Union wave tables with schema drift into one wide table that has the master columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from waveloom.functions.columns import string_columns_sql, quoted
from waveloom.functions.waves import wave_name
from waveloom.operators.relational import union_all
from waveloom.sources.wave_tables import TABLE, WaveTables


def _sorted_master(master_columns: Sequence[str]) -> list[str]:
    return sorted({name.lower() for name in master_columns})


def conform(wave: DataFrame, master_columns: Sequence[str]) -> DataFrame:
    """Select the sorted master columns as strings. Missing columns are null and extra columns are dropped."""
    names = _sorted_master(master_columns)
    return wave.selectExpr(
        *(
            f"{sql} AS {quoted(name)}"
            for sql, name in zip(string_columns_sql(wave, names), names)
        )
    )


def union_waves(
    waves: Mapping[str, DataFrame], master_columns: Sequence[str] | None = None
) -> DataFrame:
    """Union wave tables from any source, keyed by name, and tag each row with its `wave_name`.

    If `master_columns` is omitted, every column of every wave is kept.
    """
    if master_columns is None:
        master_columns = [name for wave in waves.values() for name in wave.columns]
    return union_all(
        conform(wave, master_columns).withColumn("wave_name", wave_name(lit(name)))
        for name, wave in waves.items()
    )


def harmonise_stored_waves(
    tables: WaveTables,
    master_columns: Sequence[str],
    table_names: Sequence[str] | None = None,
) -> DataFrame:
    """Union stored tables like `union_waves`, but in one scan so the query plan does not grow with the wave count."""
    return (
        tables.scan(_sorted_master(master_columns), table_names)
        .withColumn("wave_name", wave_name(TABLE))
        .drop(TABLE)
    )
