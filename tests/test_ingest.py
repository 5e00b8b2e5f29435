"""Tests for ingest job output and for behaviour on reruns, interruptions and malformed files."""

import csv
import random

import pyarrow.parquet as pq
import pytest
from tests.support import assert_rows_equal, rows_of, write_files
from waveloom import IngestRules
from waveloom.operators.export_checks import verify_clean_csv
from waveloom.sources.exports import list_exports

RULES = IngestRules(["note"])

# Synthetic exports. PRIVATE marks sensitive text that must not appear in any output.
FILES = {
    "drop_1/src_acme_wave_9.csv": 'ID,Note,score,note\n007,"PRIVATE\nPRIVATE",5,PRIVATE\n,,,\n2,PRIVATE\n',
    "drop_2/src_acme_wave_9.csv": 'extra,id\n"say ""hi"", ok",3',
    "drop_2/src_acme_wave_10.csv": "id\n1,surplus\n2,surplus\n",
    "drop_2/src_acme_wave_11.csv": "id,later\n",
    "drop_2/src_acme_wave_12.csv": b"id\nPRIVATE\xff\n",
    "drop_2/src_acme_wave_13.csv": "",
    "drop_2/notes.txt": "PRIVATE\n",
}
EXPECTED_WAVE_9_ROWS = [
    (None, "007", "5"),
    (None, None, None),
    (None, "2", None),
    ('say "hi" ok', "3", None),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), FILES)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("ingest")


def test_verify_clean_csv_detects_malformed_files(spark, tmp_path):
    # These files are intentionally malformed.
    files = {"a%2Fb+c": 'a,b\n1,2\n1\n"x\ry",2\n', "feed": 'a,b\n1,"x\ny,z"\n'}
    write_files(
        tmp_path,
        {
            f"table_name=t/file_path={name}/block=0/part-0.csv": text
            for name, text in files.items()
        },
    )
    assert_rows_equal(
        verify_clean_csv(spark, str(tmp_path)), [("a/b+c", 3, 1, 1), ("feed", 1, 0, 1)]
    )


def test_manifest_includes_zero_byte_files(spark, exports):
    assert_rows_equal(
        list_exports(spark, exports).where("wave > 11").select("wave", "size_bytes"),
        [(12, 12), (13, 0)],
    )
