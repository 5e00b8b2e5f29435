"""Test that jobs on the long and wide tables avoid unnecessary sorts, shuffles and intermediate storage."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    get_physical_plan,
    write_files,
)
from tests.tiny_survey import (
    INTERVIEWS,
    make_interview,
    create_raw_waves_df,
    replace_table_rows,
)
from waveloom.operators.model import SurveyModel
from waveloom.operators.respondents import validate_interviews
from waveloom.operators.staging import stage_interviews
from waveloom.plans.publish import publish_model, verify_model
from waveloom.plans.quarantine import quarantine_interviews
from waveloom.plans.reporting import denormalise_selections, publish_report
from waveloom.schemas import ANSWER_TABLES
from waveloom.sources import model_store
from waveloom.sources.folders import overwrite_parts_via_staging
from waveloom.spec import IngestRules
from waveloom.streaming.exports import start_export_stream


@pytest.fixture(scope="module")
def untidy(tiny, tmp_path_factory):
    """Publish a model with one duplicate interview and one with a null id."""
    interviews = [
        *INTERVIEWS,
        make_interview(9, "b", mood="2"),
        make_interview(9, None, mood="1"),
    ]
    return publish_model(
        replace_table_rows(tiny, raw_waves=interviews),
        str(tmp_path_factory.mktemp("model")),
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the physical plan and concurrent file writer limit of every Parquet write, keyed by path."""
    writes_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        max_writers = int(
            writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        writes_by_path.setdefault(path, []).append(
            (get_physical_plan(writer._df), max_writers)
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes_by_path


def test_selections_are_partitioned_without_sorting_or_changing_session_config(
    spark, tiny, tmp_path, writes
):
    store = publish_model(tiny, str(tmp_path), ["question_response_selections"])
    ((_, max_writers),) = writes[store.path("question_response_selections")]
    assert max_writers > 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert store["question_response_selections"].count() == 7


def test_reporting_table_is_joined_in_batches_and_fully_overwritten(
    untidy, writes, monkeypatch
):
    monkeypatch.setattr(model_store, "ROWS_PER_STEP", 1)
    for _ in range(2):
        selections_df, excluded_count = publish_report(untidy)
        assert excluded_count == 3
    assert_rows_equal(selections_df, denormalise_selections(untidy))
    assert [
        len(batch_writes) for path, batch_writes in writes.items() if "/.parts-" in path
    ] == [2, 2]


def test_failed_part_write_preserves_existing_table_and_leaves_no_partial_output(
    spark, tmp_path
):
    overwrite_parts_via_staging(spark, [spark.range(2), spark.range(1)], str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    failing_df = spark.range(0, 1, 1, 1).selectExpr(
        "if(id = 0, raise_error('lost'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        overwrite_parts_via_staging(spark, [spark.range(5), failing_df], str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("id"), [(0,), (0,), (1,)]
    )


def test_validated_interviews_are_written_without_sorting(tiny, tmp_path, writes):
    valid_df, quarantine_df = quarantine_interviews(
        stage_interviews(tiny["raw_waves"], ["mood"]), str(tmp_path)
    )
    ((_, max_writers),) = writes[f"{tmp_path}/screened"]
    assert max_writers > 2
    assert (valid_df.count(), quarantine_df.count()) == (4, 0)


def test_validation_projects_wide_rows_once_per_join_side(spark, tmp_path, writes):
    invalid_rows = [
        make_interview(9, "b", mood=" 2 "),
        make_interview(9, None, mood=""),
        make_interview(9, "", weight=None, mood="\xa0"),
    ]
    create_raw_waves_df(spark, [*INTERVIEWS, *invalid_rows]).write.parquet(
        f"{tmp_path}/raw"
    )
    staged_df = stage_interviews(
        spark.read.parquet(f"{tmp_path}/raw"), ["mood", "fruit_1"]
    )
    conf_before = spark.conf.getAll
    valid_df, quarantine_df = quarantine_interviews(staged_df, str(tmp_path))
    ((plan, _),) = writes[f"{tmp_path}/screened"]
    assert plan.count("Project [") == 2
    assert spark.conf.getAll == conf_before
    assert_rows_equal(
        valid_df.unionByName(quarantine_df), validate_interviews(staged_df)
    )
    expected_quarantine = [
        *[("repeated_id", "2")] * 2,
        ("missing_id", None),
        ("bad_weight", None),
    ]
    assert_rows_equal(quarantine_df.select("verdict", "mood"), expected_quarantine)
    assert all(
        df.isEmpty()
        for df in quarantine_interviews(staged_df.limit(0), f"{tmp_path}/empty")
    )


def test_answers_are_trimmed_without_higher_order_functions(spark, tmp_path):
    cases = {
        "1": "1",
        " ": None,
        "\t": None,
        "": None,
        None: None,
        "\u3000a b\xa0\n": "a b",
        "\x1f": "\x1f",
    }
    create_raw_waves_df(
        spark, [make_interview(9, "a", mood=raw_value) for raw_value in cases]
    ).write.parquet(f"{tmp_path}/raw")
    staged_df = stage_interviews(
        spark.read.parquet(f"{tmp_path}/raw"), ["mood", "absent"]
    )
    assert "lambdafunction" not in get_physical_plan(staged_df)
    assert_rows_equal(
        staged_df.select("mood", "absent"),
        [(cleaned, None) for cleaned in cases.values()],
    )


def test_storing_interviews_leaves_no_shuffle_files(tiny, tmp_path, request):
    model = SurveyModel(tiny)
    expected = model.marked_interviews.toArrow()
    shuffle_bytes_left = request.getfixturevalue("shuffle_bytes_left")
    stored_model = model.stored_at(f"{tmp_path}/interviews")
    assert shuffle_bytes_left() == 0
    assert_rows_equal(stored_model.marked_interviews, expected)


def test_selection_keys_use_delta_byte_array_encoding(tiny, tmp_path):
    store = publish_model(tiny, str(tmp_path), ["question_response_selections"])
    footers = list(
        map(
            pq.read_metadata,
            get_data_file_mtimes(store.path("question_response_selections")),
        )
    )
    assert footers and all(
        "DELTA_BYTE_ARRAY" in footer.row_group(0).column(0).encodings
        for footer in footers
    )


def track_concurrent_long_table_calls(monkeypatch, method_name: str) -> list[int]:
    """Patch a `ModelStore` method to record how many long-table calls are in flight as each one starts."""
    in_flight = set()
    counts = []
    original_method = getattr(model_store.ModelStore, method_name)

    def record_call(store, name, *args):
        if name in ANSWER_TABLES:
            in_flight.add(name)
            counts.append(len(in_flight))
        original_method(store, name, *args)
        in_flight.discard(name)

    monkeypatch.setattr(model_store.ModelStore, method_name, record_call)
    return counts


def test_long_table_key_checks_run_sequentially(untidy, monkeypatch):
    expected_violations = untidy.violations().toArrow()
    concurrent_calls = track_concurrent_long_table_calls(
        monkeypatch, "record_violations"
    )
    assert_rows_equal(verify_model(untidy), expected_violations)
    assert concurrent_calls == [1, 1]


def test_publishing_responses_prunes_keys_and_attributes_from_stored_interviews(
    spark, tiny, tmp_path
):
    store = publish_model(tiny, str(tmp_path), ["question_responses"])
    interviews_df = spark.read.parquet(store.work_path("interviews"))
    assert interviews_df.columns == [
        "wave_name",
        "src_response_id",
        "choices",
        "id_problem",
    ]
    assert_rows_equal(
        store["question_responses"], SurveyModel(tiny)["question_responses"]
    )


def test_streamed_cells_are_counted_without_higher_order_functions(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"src_acme_wave_9.csv": "respid,mood,age\na,1,\nb,,\n"}
    )
    totals_df = start_export_stream(
        spark, folder, f"{tmp_path}/out", IngestRules(records="line")
    ).result()
    assert "lambdafunction" not in get_physical_plan(totals_df)
    assert_rows_equal(totals_df, [("src_acme_wave_9", 1, 0, 2, 0, 3)])
