"""DuckDB SQL equivalents of the final output of `queries.streams`, run against views named after the survey tables."""

from waveloom.queries.catalog_sql import WAVE_ROW_COUNTS
from waveloom.queries.ingest_sql import EXPORT_OUTCOMES
from waveloom.queries.model_sql import INTERVIEWS, KEYED_SELECTIONS, SELECTIONS, STAGED
from waveloom.queries.quality_sql import (
    EXPECTED_ROW_COUNTS,
    INVALID_CODES_BY_INTERVIEW,
    LATEST_INTERVIEWS,
)

WAVE_TABLE_TOTALS = f"""
SELECT table_name, count(*) FILTER (status = 'success') AS files_loaded,
    count(*) FILTER (status = 'error') AS files_failed, sum(rows_loaded)::BIGINT AS rows_loaded,
    sum(jagged_rows)::BIGINT AS jagged_rows, sum(filled_cells)::BIGINT AS filled_cells
FROM ({EXPORT_OUTCOMES}) GROUP BY ALL
"""

SELECTIONS_WITH_WAVE = f"SELECT * EXCLUDE src_question_id FROM ({KEYED_SELECTIONS})"

PROVISIONAL_SHARES = f"""
WITH chosen AS MATERIALIZED (
    SELECT DISTINCT interview, wave_name, weight, src_question_id, selection_text FROM ({SELECTIONS}) WHERE weight > 0
),
bases AS (
    SELECT wave_name, src_question_id, sum(weight) AS base
    FROM (SELECT DISTINCT * EXCLUDE selection_text FROM chosen) GROUP BY ALL
)
SELECT wave_name, src_question_id, selection_text, count(*) AS interviews, sum(weight) AS weighted_count,
    sum(weight) / max(base) AS share
FROM chosen JOIN bases USING (wave_name, src_question_id) GROUP BY ALL
"""

DAILY_LOADS = f"""
SELECT wave_name, load_day, row_count,
    sum(row_count) OVER (PARTITION BY wave_name ORDER BY load_day)::BIGINT AS rows_so_far,
    load_day > end_date + 7 AS is_late
FROM (SELECT wave_name, (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS row_count
    FROM ({STAGED}) GROUP BY ALL)
LEFT JOIN wave_registry ON name = wave_name
"""

CURRENT_RESPONDENTS = f"SELECT * EXCLUDE src_response_id FROM ({LATEST_INTERVIEWS})"

WAVE_QUALITY = f"""
WITH faults AS (
    SELECT s.wave_name, count(*) FILTER (s.survey_response_id IS NULL) AS missing_id_rows,
        count(*) FILTER (weight IS NOT NULL AND s.weight IS NULL
            OR quartile_country IS NOT NULL AND s.imd_quartile_country IS NULL) AS bad_measure_rows
    FROM ({INTERVIEWS}) GROUP BY ALL
),
codes AS (SELECT wave_name, count(DISTINCT interview) AS n FROM ({INVALID_CODES_BY_INTERVIEW}) GROUP BY ALL)
SELECT wave_name, row_count, missing_id_rows, coalesce(n, 0) AS bad_code_rows, bad_measure_rows, expected_rows,
    CASE WHEN expected_rows IS NULL THEN 'unannounced' WHEN row_count < expected_rows THEN 'short'
        WHEN row_count = expected_rows THEN 'complete' ELSE 'over' END AS status
FROM ({WAVE_ROW_COUNTS}) JOIN faults USING (wave_name) LEFT JOIN codes USING (wave_name)
LEFT JOIN ({EXPECTED_ROW_COUNTS}) USING (wave_name)
"""
