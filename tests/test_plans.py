"""Test physical plan properties that matter at scale: scans, shuffles and avoiding Python UDFs."""

import re

import pytest

from tests.support import get_physical_plan, write_files
from waveloom import IngestRules, Survey
from waveloom.operators.delivery import Delivery
from waveloom.operators.model import SurveyModel
from waveloom.operators.repair import preview_records, repair_exports
from waveloom.queries import catalog, model, quality, results


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.debug.maxToStringFields", 10_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_raw_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the raw waves table."""
    scans = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    return [
        columns
        for columns in scans
        if "table_name" in columns and "column_name" not in columns
    ]


@pytest.mark.parametrize(
    "query", [model.labelled_selections, model.decode_answers, model.unpivot_answers]
)
def test_reshaping_uses_single_scan_without_shuffle_join_or_python_udf(
    spark, survey_dir, query
):
    plan = get_physical_plan(query(spark, survey_dir))
    assert len(get_raw_scan_columns(plan)) == 1
    assert not re.search("Exchange|Join|Python|InArrow", plan)


def test_label_joins_use_two_broadcasts_and_no_shuffle(spark, survey_dir, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    plan = get_physical_plan(SurveyModel(Survey(spark, survey_dir))["survey_responses"])
    assert count_shuffles(plan) == 0
    assert plan.count("- BroadcastExchange") == 2
    assert not any(re.match(r"q\d", column) for column in get_raw_scan_columns(plan)[0])


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.check_wave_counts, set()),
        (results.weighting_efficiency, {"respid", "responseid", "weight"}),
        (results.bootstrap_share_intervals, {"respid", "responseid", "weight", "q8"}),
        (
            quality.latest_row_per_respondent,
            {"respid", "responseid", "weight", "loaded_at"},
        ),
    ],
)
def test_queries_use_single_scan_with_column_pruning(spark, survey_dir, query, columns):
    assert get_raw_scan_columns(get_physical_plan(query(spark, survey_dir))) == [
        {"table_name", *columns}
    ]


@pytest.mark.parametrize(
    "query",
    [
        results.weighted_answer_shares,
        results.wave_on_wave_change,
        results.pooled_region_shares,
        results.demographic_crosstabs,
    ],
)
def test_results_decode_each_interview_once(spark, survey_dir, query):
    plan = get_physical_plan(query(spark, survey_dir))
    assert len(get_raw_scan_columns(plan)) == plan.count("zip_with(") == 1
    assert not re.search("SortAggregate.*src_response_id|Python|InArrow", plan)


def test_weighted_shares_shuffle_only_aggregates(spark, survey_dir):
    plan = get_physical_plan(results.weighted_answer_shares(spark, survey_dir))
    assert "SortAggregate" not in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*src_response_id", plan)


def test_column_profiling_aggregates_before_unpivot(spark, survey_dir):
    plan = get_physical_plan(catalog.approx_column_cardinality(spark, survey_dir))
    assert count_shuffles(plan) == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_line_mode_repair_avoids_shuffle_and_splits_each_line_once(spark, survey_dir):
    delivery = Delivery.from_archive(Survey(spark, survey_dir)["export_lines"])
    plan = get_physical_plan(repair_exports(delivery, IngestRules(["note"], "line")))
    assert count_shuffles(plan) == 0
    assert plan.count("[!#-~]*") == 1
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(preview_records(delivery, IngestRules())),
    )


def test_multiline_record_repair_scans_input_once(spark, tmp_path):
    delivery = Delivery.from_folder(
        spark, write_files(tmp_path, {"src_acme_wave_1.csv": 'a,b\n1,2\n3,"x\ny"\n'})
    )
    repaired_df = repair_exports(delivery, IngestRules())
    repaired_df.collect()
    final_plan = get_physical_plan(repaired_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan text") == 1
