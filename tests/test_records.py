"""Test that export parsing and repair match Python's csv module, regardless of block boundaries."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import rand

from tests import plain_csv
from tests.awkward_survey import EDGE_CASE_FILES, to_export_line_rows
from tests.support import assert_rows_equal, write_files
from waveloom import IngestRules
from waveloom.operators.delivery import Delivery
from waveloom.operators.export_checks import find_leaking_lines, find_malformed_records
from waveloom.operators.repair import export_report, preview_records, repair_exports
from waveloom.plans.quarantine import quarantine_lines
from waveloom.sources.exports import unpack_archive
from waveloom.sources.small_tables import create_dataframe
from waveloom.sources.survey import INPUT_SCHEMAS

RANDOM_FILES = {
    f"drop_{seed}/src_acme_wave_1.csv": plain_csv.generate_corrupt_export(
        random.Random(seed), num_lines
    )
    for seed, num_lines in enumerate([0, 1, 2, 3, 5, 8, 40, 300, 1_500])
}


def create_export_lines_df(spark, files):
    return create_dataframe(
        spark,
        (row.values() for row in to_export_line_rows(files)),
        INPUT_SCHEMAS["export_lines"],
    )


def expected_repairs(files, rules):
    return [
        row
        for path, text in files.items()
        for row in plain_csv.reference_repaired_rows(path, text, rules)
    ]


@pytest.mark.parametrize(
    ("lines_per_block", "rules"),
    [
        (1, IngestRules(["note"], "quoted", max_field_chars=14)),
        (
            3,
            IngestRules(
                ["id", "last"], "quoted", delete_commas=False, max_field_chars=30
            ),
        ),
        (10_000, IngestRules([], "quoted")),
        (7, IngestRules(["note"], "line", max_field_chars=8)),
    ],
)
def test_repairs_archived_exports(spark, lines_per_block, rules):
    delivery = Delivery.from_archive(
        create_export_lines_df(spark, RANDOM_FILES), lines_per_block
    )
    assert_rows_equal(
        repair_exports(delivery, rules).drop("block"),
        expected_repairs(RANDOM_FILES, rules),
    )


def test_repairs_files_read_in_multiple_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 600)
    delivery = Delivery.from_folder(spark, write_files(tmp_path, RANDOM_FILES))
    assert delivery.blocks.count() > 25
    for mode in ("quoted", "line"):
        rules = IngestRules(["note"], mode, max_field_chars=20)
        assert_rows_equal(
            repair_exports(delivery, rules).drop("block"),
            expected_repairs(RANDOM_FILES, rules),
        )


def test_splits_ignore_later_config_changes_and_modified_file_raises(
    spark, set_conf, tmp_path
):
    delivery = Delivery.from_folder(
        spark, write_files(tmp_path, {"src_acme_wave_1.csv": "a,b\n" + "1,2\n" * 500})
    )
    set_conf("spark.sql.files.maxPartitionBytes", 600)
    assert_rows_equal(
        delivery.numbered_lines().select("line_no"),
        [(line_no,) for line_no in range(1, 502)],
    )
    write_files(tmp_path, {"src_acme_wave_1.csv": "a,b\n" + "1\n" * 1_000})
    with pytest.raises(SparkRuntimeException, match="no longer matches"):
        delivery.numbered_lines().collect()


def test_handles_multiline_records_spanning_most_of_a_file(spark):
    files = {
        "src_acme_wave_1.csv": 'a,b\n1,2\n3,"never closed\n' + "4,5\n" * 3_000,
        "src_acme_wave_2.csv": 'a,b\n"x\n' + 'y","z\n' * 3_000 + '"\n6,7\n',
    }
    rules = IngestRules(max_field_chars=100)
    repaired_df = repair_exports(
        Delivery.from_archive(create_export_lines_df(spark, files), 50), rules
    )
    assert_rows_equal(repaired_df.drop("block"), expected_repairs(files, rules))


def test_finds_leaking_lines_and_malformed_records_across_blocks(spark):
    expected_leaks, expected_malformed = [], []
    for path, text in RANDOM_FILES.items():
        for line_no, fields in plain_csv.records(text, "quoted"):
            note_start_line = line_no + "".join(fields[:2]).count("\n")
            note_end_line = min(
                line_no + "".join(fields[:3]).count("\n"), text.count("\n")
            )
            expected_leaks += [
                (path, line, line_no, "note")
                for line in range(note_start_line + 1, note_end_line + 1)
            ]
            line_breaks = [
                (position, "line_break")
                for position, field in enumerate(fields, 1)
                if "\n" in field
            ]
            issues = line_breaks if len(fields) == 4 else [(0, "wrong_width")]
            expected_malformed += [
                (path, line_no, *issue, len(fields)) for issue in issues
            ]
    assert len(expected_leaks) > 20
    delivery = Delivery.from_archive(create_export_lines_df(spark, RANDOM_FILES), 2)
    assert_rows_equal(find_leaking_lines(delivery, ["note"]), expected_leaks)
    assert_rows_equal(
        find_malformed_records(delivery, IngestRules()), expected_malformed
    )


def test_file_exceeding_max_skipped_is_rejected_in_all_outputs(spark, tmp_path):
    within_limit = "src_acme_wave_1.csv"
    over_limit = "src_acme_wave_2.csv"
    files = {
        within_limit: "a,b\n" + "too long\n" * 2 + "ok\n",
        over_limit: "a,b\n" + "too long\n" * 3 + "ok\n",
    }
    rules = IngestRules(max_field_chars=3, max_skipped=2)
    delivery = Delivery.from_archive(create_export_lines_df(spark, files))

    report_df = export_report(repair_exports(delivery, rules), delivery, rules)
    assert_rows_equal(
        report_df.select("file_path", "status", "rows_skipped"),
        [(within_limit, "success", 2), (over_limit, "error", None)],
    )
    assert_rows_equal(preview_records(delivery, rules), [(within_limit, 1, 4, "a=ok")])
    assert_rows_equal(
        find_malformed_records(delivery, rules),
        [(within_limit, 4, 0, "wrong_width", 1)],
    )
    valid_df, quarantine_df = quarantine_lines(delivery, rules, str(tmp_path))
    assert_rows_equal(valid_df, [(within_limit, 1, "a,b"), (within_limit, 4, "ok")])
    assert_rows_equal(
        quarantine_df.groupBy("file_path", "file_fails").count(),
        [(within_limit, False, 2), (over_limit, True, 3)],
    )


def test_unpack_archive_restores_files_byte_for_byte(spark, tmp_path):
    unpack_archive(
        create_export_lines_df(spark, EDGE_CASE_FILES).orderBy(rand(1)),
        str(tmp_path),
        lines_per_block=2,
    )
    for path, content in EDGE_CASE_FILES.items():
        assert Path(tmp_path, path).read_bytes() == (
            content.encode() if isinstance(content, str) else content
        )


def test_unpack_archive_rejects_path_traversal_and_overwrites(spark, tmp_path):
    folder = write_files(tmp_path / "inside", {"kept.csv": "mine\n"})
    with pytest.raises(PythonException, match="leaves the folder"):
        unpack_archive(
            create_export_lines_df(spark, {"a/../../out.csv": "x\n"}), f"{tmp_path}/new"
        )
    with pytest.raises(FileExistsError):
        unpack_archive(create_export_lines_df(spark, {"kept.csv": "x\n"}), folder)
    assert Path(folder, "kept.csv").read_text() == "mine\n"
