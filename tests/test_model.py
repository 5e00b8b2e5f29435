"""Tests for publishing and incrementally updating the survey model."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, substring_index

from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    get_physical_plan,
    rows_of,
    write_files,
)
from tests.tiny_survey import (
    INTERVIEWS,
    LOOKUP_ROWS,
    make_interview,
    create_raw_waves_df,
    replace_table_rows,
)
from waveloom import IngestRules, Survey, SurveySpec
from waveloom.operators.model import SurveyModel
from waveloom.operators.staging import filter_by_waves, stage_attributes
from waveloom.plans.merge import merge_exports, store_respondents
from waveloom.plans.publish import InvalidMeasureError, publish_model, summarise_model
from waveloom.plans.reporting import publish_report
from waveloom.sources import respondent_table
from waveloom.sources.model_store import ModelStore
from waveloom.sources.respondent_table import RespondentTable
from waveloom.sources.survey import AmbiguousWaveError
from waveloom.spec import CodedColumn, MeasureColumn

DIRTY_INTERVIEWS = [
    *INTERVIEWS,
    make_interview(9, "b", mood="1"),
    make_interview(9, None, mood="1"),
    make_interview(10, None, mood="2", fruit_1="1"),
    make_interview(10, "d", weight="n/a"),
]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture(scope="module")
def dirty(tiny):
    return replace_table_rows(tiny, raw_waves=DIRTY_INTERVIEWS)


@pytest.fixture(scope="module")
def rebuilt(dirty, tmp_path_factory):
    return publish_model(dirty, str(tmp_path_factory.mktemp("model")))


def assert_tables_equal(actual: ModelStore, expected: ModelStore) -> None:
    for name in expected.tables:
        assert_rows_equal(actual[name], expected[name])
    assert_rows_equal(actual.violations(), expected.violations())


def make_crashing_store(store: ModelStore, table_name: str) -> ModelStore:
    class CrashingStore(ModelStore):
        def replace(self, name, *args):
            if name == table_name:
                raise SimulatedCrash
            super().replace(name, *args)

    return CrashingStore(store.spark, store.folder)


def test_joining_published_tables_gives_weighted_totals(spark, tiny, tmp_path):
    store = publish_model(tiny, str(tmp_path))
    store.register_views()
    totals = spark.sql("""
        SELECT name, selection_text, sum(weight)
        FROM question_response_selections JOIN question_responses USING (question_response_id)
        JOIN survey_responses USING (survey_response_id) JOIN survey_waves USING (survey_wave_id)
        JOIN survey_wave_questions USING (survey_wave_id, question_id)
        JOIN question_response_choices USING (question_id) WHERE choice_text = selection_text GROUP BY ALL
    """)
    wave_10_rows = [
        ("wave 10", "Good", 1.0),
        ("wave 10", "Bad", 1.0),
        ("wave 10", "Apple", 1.0),
        ("wave 10", "Pear", 2.0),
    ]
    assert_rows_equal(
        totals, [("wave 9", "Good", 3.0), ("wave 9", "Bad", 1.0), *wave_10_rows]
    )
    assert store.violations().isEmpty()


def test_tables_and_columns_have_descriptions(spark, rebuilt):
    stored_df = spark.read.parquet(rebuilt.path("survey_wave_questions")).drop(
        "current"
    )
    assert all(column.metadata["comment"] for column in stored_df.schema)
    assert (
        spark.read.parquet(f"{rebuilt.folder}/descriptions")
        .where("column_name IS NULL")
        .count()
        == 7
    )
    spark.sql("CREATE DATABASE described")
    rebuilt.register_tables("described")
    assert (
        spark.catalog.getTable("described.questions").description
        == rebuilt.tables["questions"].description
    )
    assert_rows_equal(spark.table("described.questions"), rebuilt["questions"])


def test_duplicate_row_written_for_valid_respondent_is_reported(
    tiny, tmp_path, monkeypatch
):
    original_replace = ModelStore.replace

    def replace_with_duplicates(store, name, df):
        original_replace(
            store,
            name,
            (
                df.union(df.where("selection_text = 'Apple'"))
                if "selection_text" in df.columns
                else df
            ),
        )

    monkeypatch.setattr(ModelStore, "replace", replace_with_duplicates)
    store = publish_model(tiny, str(tmp_path))
    assert_rows_equal(
        store.violations().select("model", "occurrences"),
        [("question_response_selections", 2)],
    )
    summary = summarise_model(store).select("row_count", "distinct_keys")
    assert_rows_equal(summary.where("row_count != distinct_keys"), [(8, 7)])


def test_duplicate_codebook_entry_causes_unique_key_violations(tiny, tmp_path):
    survey = replace_table_rows(
        tiny, codebook=[*LOOKUP_ROWS["codebook"], ("mood", "mood", "1", "Fine")]
    )
    store = publish_model(survey, str(tmp_path), ["question_response_selections"])
    assert_rows_equal(
        store.violations().select("assertion", "occurrences"), [("unique_key", 2)] * 2
    )


def test_rejects_wave_name_shared_by_two_providers(tiny, tmp_path):
    name, _, *dates = LOOKUP_ROWS["wave_registry"][1]
    survey = replace_table_rows(
        tiny, wave_registry=[*LOOKUP_ROWS["wave_registry"], (name, "other", *dates)]
    )
    with pytest.raises(AmbiguousWaveError, match=name):
        publish_model(survey, str(tmp_path))
    assert not get_data_file_mtimes(tmp_path / "published")


def test_strict_build_fails_before_overwriting_tables(dirty, rebuilt):
    files_before = rebuilt["survey_responses"].inputFiles()
    with pytest.raises(InvalidMeasureError, match="n/a"):
        publish_model(dirty, rebuilt.folder, strict=True)
    assert rebuilt["survey_responses"].inputFiles() == files_before
    with pytest.raises(SparkRuntimeException, match="cannot read weight"):
        stage_attributes(dirty["raw_waves"], strict=True).collect()


def test_wave_filters_are_pushed_down_to_scans(spark, survey_dir, rebuilt, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    raw_df = filter_by_waves(Survey(spark, survey_dir)["raw_waves"], ["wave 9"])
    assert "StringEndsWith(table_name,wave_9)" in get_physical_plan(raw_df)
    assert_rows_equal(
        raw_df.select(substring_index("table_name", "_", -1)).distinct(), [("9",)]
    )
    stored_df = rebuilt.with_partitions("question_response_selections").where(
        "wave_name = 'wave 9'"
    )
    assert "PartitionFilters: [isnotnull(wave_name" in get_physical_plan(stored_df)


def test_reporting_table_excludes_selections_without_unique_interview(rebuilt):
    selections, num_excluded = publish_report(rebuilt)
    wave_10_rows = [
        ("wave 10", "Male", text, True) for text in ("Good", "Apple", "Pear")
    ]
    wave_10_rows += [("wave 10", "Female", text, True) for text in ("Bad", "Pear")]
    actual = selections.select("wave_name", "gender", "selection_text", "is_planned")
    assert_rows_equal(actual, [("wave 9", "Male", "Good", True), *wave_10_rows])
    assert num_excluded == 5


def test_custom_spec_supports_different_export_schema(spark, tiny):
    spec = SurveySpec(
        ("serial",),
        (MeasureColumn("wt", "weight", "decimal"),),
        (CodedColumn("sex", "sex_code", "gender"),),
    )
    raw_df = tiny["raw_waves"].withColumnsRenamed(
        {"respid": "Serial", "weight": "wt", "gender": "sex"}
    )
    survey = Survey(
        spark, spec=spec, raw_waves=raw_df, **{name: tiny[name] for name in LOOKUP_ROWS}
    )
    responses = SurveyModel(survey)["survey_responses"].drop(
        "survey_response_id", "survey_wave_id"
    )
    assert_rows_equal(
        responses,
        [
            ("a", 3.0, "Male"),
            ("b", 1.0, "Male"),
            ("a", 1.0, "Male"),
            ("c", 1.0, "Female"),
        ],
    )


def test_merge_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    table = store_respondents(
        create_raw_waves_df(spark, INTERVIEWS), f"{tmp_path}/respondents"
    )
    wave_10_rows = rows_of(table.read().where("wave_name = 'wave 10'"))
    files = {
        "drop_1/src_acme_wave_9.csv": "respid,weight\na,7\nz,8\n,9\n",
        "drop_2/src_acme_wave_9.csv": "respid,weight\na,5\na,\n",
    }
    merge_args = (
        table,
        write_files(tmp_path / "in", files),
        f"{tmp_path}/out",
        IngestRules(),
    )
    result = merge_exports(*merge_args)
    assert_rows_equal(result.actions.select("action"), [("updated",), ("inserted",)])
    assert_rows_equal(result.without_key, [("drop_1/src_acme_wave_9.csv", 4)])
    merge_exports(*merge_args)
    merged_df = (
        table.read()
        .where("wave_name = 'wave 9'")
        .select("src_response_id", "weight", "gender_code")
    )
    assert_rows_equal(merged_df, [("a", None, None), ("b", 1.0, "1"), ("z", 8.0, None)])
    assert_rows_equal(table.read().where("wave_name = 'wave 10'"), wave_10_rows)


def test_upsert_writes_only_its_batch_and_recovers_from_crash_during_compaction(
    spark, tmp_path, monkeypatch
):
    table = store_respondents(create_raw_waves_df(spark, INTERVIEWS[:3]), str(tmp_path))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    updates_df = spark.createDataFrame(table.read().where("weight = 3").toArrow())

    def upsert(batch_id: int) -> None:
        table.upsert(updates_df.withColumn("weight", lit(10.0 + batch_id)), batch_id)

    def assert_batch_applied(batch_id: int) -> None:
        assert_rows_equal(
            RespondentTable(spark, str(tmp_path)).read().select("weight"),
            [(10.0 + batch_id,), (1.0,), (1.0,)],
        )

    def crash_after_partial_write(df, path):
        df.limit(1).write.parquet(path)
        raise SimulatedCrash

    upsert(0)
    (new_file,) = get_data_file_mtimes(tmp_path).items() - initial_mtimes.items()
    assert pq.read_metadata(new_file[0]).num_rows == 1
    upsert(1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(respondent_table, "store", crash_after_partial_write)
        upsert(2)
    assert_batch_applied(2)
    for batch_id in (2, 2, 3):
        upsert(batch_id)
        assert_batch_applied(batch_id)
    assert len(list(tmp_path.glob("generations/*"))) == 2
    assert len(list(tmp_path.glob("changes/slot=*"))) == 3
