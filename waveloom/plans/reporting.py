"""Build a denormalised table for dashboards, using only the published tables."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, lower, unhex

from waveloom.operators.relational import join_groups
from waveloom.session import rebind_with_settings
from waveloom.sources.folders import log, overwrite_parts_via_staging
from waveloom.sources.model_store import (
    KEY_FILE_WRITE_OPTIONS,
    ModelStore,
    batch_partitions_by_row_count,
)
from waveloom.sources.small_tables import broadcast_if_small

# By default, shuffle files are only deleted once garbage collection finds them unreferenced.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Report(NamedTuple):
    """The stored reporting table, and the number of selections that did not match exactly one interview."""

    selections: DataFrame
    left_out: int


def denormalise_selections(
    store: ModelStore, waves: Collection[str | None] | None = None
) -> DataFrame:
    """Join each selection to its respondent, question and wave, and flag whether the question was planned.

    Selections from interviews with a null or duplicate id are excluded. Values are as published, so rows
    from an unregistered wave are kept with null wave attributes. No join key spans waves, so a subset of
    `waves` can be processed independently.
    """
    wave_filter = lit(True)
    if waves is not None:
        non_null_waves = [wave for wave in waves if wave is not None]
        wave_filter = col("wave_name").isin(non_null_waves) | (
            isnull("wave_name") & lit(None in waves)
        )

    def read_with_binary_keys(name: str, join_key: str, *other_keys: str) -> DataFrame:
        """Read rows with a non-null `join_key`, converting keys from hex to binary to halve their shuffle size."""
        df = (
            store.with_partitions(name)
            .where(wave_filter & isnotnull(join_key))
            .select(*store.tables[name].columns)
        )
        return df.withColumns({key: unhex(key) for key in (join_key, *other_keys)})

    interviews_df = read_with_binary_keys("survey_responses", "survey_response_id")
    duplicate_ids_df = (
        interviews_df.groupBy("survey_response_id")
        .agg(count("*").alias("copies"))
        .where("copies > 1")
    )
    respondents_df = join_groups(
        interviews_df, duplicate_ids_df, ["survey_response_id"], "copies"
    ).where(isnull("copies"))
    question_id = unhex("question_id").alias("question_id")
    questions_df = store["questions"].withColumn("question_id", question_id)
    planned_df = store["survey_wave_questions"].select(
        "survey_wave_id", question_id, lit(True).alias("is_planned")
    )
    respondent_cols = (
        store["survey_responses"]
        .drop("survey_response_id", "survey_wave_id", "src_response_id")
        .columns
    )
    responses_df = read_with_binary_keys(
        "question_responses",
        "survey_response_id",
        "question_response_id",
        "question_id",
    )
    output_keys = ("question_response_selection_id", "survey_response_id")
    return (
        read_with_binary_keys(
            "question_response_selections",
            "question_response_id",
            "question_response_selection_id",
        )
        .join(responses_df, "question_response_id")
        .join(respondents_df, "survey_response_id")
        .withColumns({key: lower(F.hex(key)) for key in output_keys})
        .join(broadcast_if_small(questions_df.distinct()), "question_id", "left")
        .join(
            broadcast_if_small(store["survey_waves"].distinct()),
            "survey_wave_id",
            "left",
        )
        .join(
            broadcast_if_small(planned_df.distinct()),
            ["survey_wave_id", "question_id"],
            "left",
        )
        .fillna({"is_planned": False})
        .select(
            "question_response_selection_id",
            "survey_response_id",
            col("name").alias("wave_name"),
            "provider",
            "start_date",
            "end_date",
            *respondent_cols,
            *store.tables["questions"].columns[1:],
            "selection_text",
            "is_planned",
        )
    )


def publish_report(store: ModelStore) -> Report:
    """Overwrite `reporting/selections` with the output of `denormalise_selections`.

    The old rows stay readable until the write completes. Waves are joined in batches, and each batch
    releases its shuffle files before the next one starts.
    """
    row_counts = dict(
        store.with_partitions("question_response_selections")
        .groupBy("wave_name")
        .count()
        .collect()
    )
    batch_dfs = (
        rebind_with_settings(
            denormalise_selections(store, waves), _SHUFFLE_CLEANUP_SETTINGS
        )
        for waves in batch_partitions_by_row_count(row_counts) or [None]
    )
    stored_df = overwrite_parts_via_staging(
        store.spark,
        batch_dfs,
        f"{store.folder}/reporting/selections",
        **KEY_FILE_WRITE_OPTIONS,
    )
    if excluded_count := sum(row_counts.values()) - stored_df.count():
        log.warning(
            "selections that belong to no single interview: %s", f"{excluded_count:,}"
        )
    return Report(stored_df, excluded_count)
