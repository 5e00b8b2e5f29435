"""Test that shuffle joins give the same results when no table is small enough to broadcast, as on a large survey."""

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_queries_match_sql import QUERIES_AND_SQL
from waveloom.queries import ingest, model, quality, results


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        ingest.load_wave_tables,
        ingest.quarantine_bad_records,
        model.publish_survey_responses,
        model.publish_question_responses,
        quality.screen_respondents,
        quality.copied_interviews,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_without_broadcasts(spark, survey_dir, query):
    assert_matches_sql(
        query(spark, survey_dir).toArrow(), dict(QUERIES_AND_SQL)[query], survey_dir
    )


def test_raked_weights_are_unchanged_without_broadcasts(request, spark, survey_dir):
    expected = results.rake_weights(spark, survey_dir).toArrow()
    request.getfixturevalue("nothing_is_small")
    assert_rows_equal(results.rake_weights(spark, survey_dir), expected)
