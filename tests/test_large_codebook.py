"""Test the model build and every query that decodes answers with a codebook of over 25,000 rows."""

import shutil
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_rows_equal, prefetch_query_results
from tests.test_queries_match_sql import QUERIES_AND_SQL
from waveloom.queries import model, quality, results

QUERIES = [
    model.rebuild_survey_model,
    results.weighted_answer_shares,
    results.demographic_crosstabs,
    results.wave_on_wave_change,
    results.pooled_region_shares,
    results.question_response_rates,
    results.option_co_selection,
    results.question_association,
    results.option_reach_ranking,
    results.frequent_option_sets,
    results.bootstrap_share_intervals,
    quality.choice_selection_counts,
    quality.single_choice_conflicts,
    quality.straightlining_respondents,
    quality.copied_interviews,
]


@pytest.fixture(scope="module")
def large_dir(survey_dir, tmp_path_factory):
    """Copy the sample survey and add 130 unused codes per column to its codebook."""
    data_dir = tmp_path_factory.mktemp("large-codebook")
    shutil.copytree(
        survey_dir, data_dir, dirs_exist_ok=True, copy_function=shutil.copyfile
    )
    codebook = pq.read_table(data_dir / "codebook.parquet")
    row_by_column = {row["src_column_name"]: row for row in codebook.to_pylist()}
    codes = [{"choice_value": f"c{n}", "choice_text": f"More {n}"} for n in range(130)]
    extra_rows = pa.Table.from_pylist(
        [row | code for row, code in product(row_by_column.values(), codes)],
        codebook.schema,
    )
    assert len(extra_rows) > 25_000
    pq.write_table(
        pa.concat_tables([codebook, extra_rows]), data_dir / "codebook.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results_by_query(request, spark, large_dir):
    yield from prefetch_query_results(request, spark, large_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_with_large_codebook(
    spark, results_by_query, survey_dir, large_dir, query
):
    result = results_by_query.pop(query).result()
    if sql := dict(QUERIES_AND_SQL).get(query):
        assert_matches_sql(result, sql, large_dir)
    else:
        assert_rows_equal(result, query(spark, survey_dir))
