"""Test data quality checks and header validation for CSV lookup tables."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, length

from tests.support import assert_rows_equal, create_string_df, write_files
from waveloom import Survey
from waveloom.operators import checks


@pytest.mark.parametrize(
    ("value", "broken"),
    [("1", []), (None, []), ("22", ["short", "known"]), ("2", ["known"])],
)
def test_condition_fails_on_false_but_not_null(spark, value, broken):
    conditions = {"short": length("code") == 1, "known": col("code") == "1"}
    violations_df = checks.check_conditions(
        create_string_df(spark, {"code": value}), conditions
    )
    assert_rows_equal(violations_df, [(value, name) for name in broken])


def test_csv_lookup_tables_load_only_when_header_matches_schema(spark, tmp_path):
    files = {
        "wave_registry.csv": 'name,provider,start_date,end_date\nwave 1,"Acme, ""East""",2020-01-01,2020-01-02\n',
        "wave_plan.csv": "src_question_id,wave_name\nmood,wave 1\n",
    }
    survey = Survey(spark, write_files(tmp_path, files))
    assert_rows_equal(
        survey["wave_registry"],
        [("wave 1", 'Acme, "East"', date(2020, 1, 1), date(2020, 1, 2))],
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        survey["wave_plan"].collect()
