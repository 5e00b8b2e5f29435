"""Build the survey model from raw waves and lookup tables, and publish it."""

from collections.abc import Callable, Collection
from contextlib import nullcontext
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, substring, zeroifnull

from waveloom.operators.checks import check_measure_casts
from waveloom.operators.model import SurveyModel
from waveloom.operators.model_checks import DuplicatePrefilter, suspect_rows, violations
from waveloom.operators.relational import tagged_union
from waveloom.schemas import ANSWER_TABLES
from waveloom.session import run_concurrently
from waveloom.sources.model_store import ModelStore
from waveloom.sources.survey import Survey


class InvalidMeasureError(ValueError):
    """Raised when a strict build finds a non-numeric weight or other measure."""


def for_each_table(
    store: ModelStore, names: Collection[str], action: Callable[[str], None]
) -> None:
    """Run `action` on tables concurrently. The large answer tables run one at a time to limit peak scratch space."""
    answer_table_lock = Lock()

    def run_action(name: str) -> None:
        with answer_table_lock if name in ANSWER_TABLES else nullcontext():
            action(name)

    largest_first = sorted(names, key=list(store.tables).index, reverse=True)
    run_concurrently(store.spark, (partial(run_action, name) for name in largest_first))


def publish_model(
    survey: Survey,
    folder: str,
    tables: Collection[str] | None = None,
    strict: bool = False,
    prefilter: DuplicatePrefilter = suspect_rows,
) -> ModelStore:
    """Fully overwrite the published tables under `folder`: all seven, or only the named `tables`.

    Every row is validated after it is written. Rows with a duplicate key or a missing required value are
    still published, and are recorded under `violations`. With `strict`, a measure that cannot be cast fails
    the build before anything is overwritten. A table whose write fails keeps its previous rows, and a rerun
    recovers from an interrupted run. `prefilter` selects the rows of a large table that may have duplicate keys.
    """
    if strict and (
        cast_failure := check_measure_casts(survey["raw_waves"], survey.spec).first()
    ):
        raise InvalidMeasureError(
            f"cannot read {cast_failure.column_name} {cast_failure.raw_value!r} in {cast_failure.wave_name}"
        )

    store = ModelStore(survey.spark, folder, survey.spec)
    names = list(store.tables if tables is None else tables)
    model = SurveyModel(survey)
    if any(name in ANSWER_TABLES for name in names):
        model = model.stored_at(
            store.work_path("interviews"), answers_only=set(names) <= set(ANSWER_TABLES)
        )
    table_dfs = {name: model.by_wave(name) for name in names}

    def publish_table(name: str) -> None:
        store.replace(name, table_dfs[name])
        _verify_table(store, name, prefilter)

    run_concurrently(
        survey.spark,
        [partial(for_each_table, store, names, publish_table), store.describe],
    )
    return store


def verify_model(store: ModelStore) -> DataFrame:
    """Revalidate every row of every published table and return the recorded violations."""
    for_each_table(store, store.tables, partial(_verify_table, store))
    return store.violations()


def _verify_table(
    store: ModelStore, name: str, prefilter: DuplicatePrefilter = suspect_rows
) -> None:
    store.record_violations(
        name, violations([(store.tables[name], store.with_partitions(name))], prefilter)
    )


def key_checksum(key_col: str) -> Column:
    """Sum the first six hex digits of every key, as a checksum for comparing two builds."""
    return zeroifnull(
        F.sum(conv(substring(key_col, 1, 6), 16, 10).cast("bigint"))
    ).alias("key_checksum")


def summarise_model(store: ModelStore) -> DataFrame:
    """Return the row count, null key count, distinct key count and key checksum of each stored table.

    Duplicate key counts come from the recorded violations, which avoids shuffling the keys.
    """

    def summarise_table(name: str) -> DataFrame:
        key_col = store.tables[name].key[0]
        return store[name].agg(
            count("*").alias("row_count"),
            count(key_col).alias("keys"),
            key_checksum(key_col),
        )

    duplicate_counts_df = (
        store.violations()
        .where((col("assertion") == "unique_key") & (col("key_value") != ""))
        .groupBy(col("model").alias("table_name"))
        .agg(F.sum(col("occurrences") - 1).alias("repeats"))
    )
    table_stats_df = tagged_union(
        {name: summarise_table(name) for name in store.tables}, "table_name"
    )
    return table_stats_df.join(duplicate_counts_df, "table_name", "left").select(
        "table_name",
        "row_count",
        (col("row_count") - col("keys")).alias("null_keys"),
        (col("keys") - zeroifnull("repeats")).alias("distinct_keys"),
        "key_checksum",
    )
