"""Test that streaming jobs give the same result regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import assert_rows_equal, rows_of, write_files
from tests.tiny_survey import make_interview
from waveloom import IngestRules
from waveloom.streaming.exports import start_export_stream

EARLY_INTERVIEWS = [
    make_interview(9, "a", day=20, mood="1", weight="2"),
    make_interview(9, None, mood="2", gender="7", weight="?"),
]
LATE_INTERVIEWS = [
    make_interview(9, "a", day=1, mood="2", weight="6"),
    make_interview(10, "b", day=9, fruit_1="1", fruit_2="1"),
]


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a job after it writes a micro-batch but before Spark commits that batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return original_foreach_batch(writer, write_then_fail)

    def run_until_failure(start_stream):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_stream().result()

    return run_until_failure


def test_exports_are_appended_exactly_once_using_per_file_headers(
    spark, tmp_path, crash_after_writing
):
    def start_stream():
        return start_export_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/job", IngestRules(["note"])
        )

    write_files(
        tmp_path / "in/drop_2",
        {"src_acme_wave_1.csv": "id,note\n1,x\n2\n", "src_acme_wave_2.csv": "\n"},
    )
    start_stream().result()
    write_files(
        tmp_path / "in/drop_1",
        {"_late/src_acme_wave_1.csv": "score,ID\n5,3\n", "readme.txt": "no export\n"},
    )
    crash_after_writing(start_stream)
    assert_rows_equal(
        start_stream().result(),
        [("src_acme_wave_1", 2, 0, 3, 1, 4), ("src_acme_wave_2", 0, 1, 0, 0, 0)],
    )
    assert len(list(Path(tmp_path, "job/tables").glob("*/load-batch=*"))) == 2
