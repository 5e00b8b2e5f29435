"""DuckDB SQL equivalents of `queries.catalog`, run against views named after the survey's tables."""

from waveloom.queries.model_sql import RAW_CELLS, WAVE_NAME

_WAVE_NUMBER = "try_cast(regexp_extract(table_name, '_([0-9]+)$', 1) AS BIGINT)"

COLUMN_CATALOG = """
SELECT DISTINCT table_name, table_catalog, lower(column_name) AS column_name
FROM wave_columns
WHERE regexp_matches(table_name, 'wave_[0-9]+$')
    AND lower(wave_columns.column_name) NOT IN (SELECT column_name FROM column_spec WHERE column_role = 'reserved')
"""

COLUMNS_BY_TABLE = f"""
SELECT table_name, string_agg(column_name, ',' ORDER BY column_name) AS columns, count(*) AS column_count
FROM (SELECT DISTINCT table_name, column_name FROM ({COLUMN_CATALOG})) GROUP BY table_name
"""

MASTER_COLUMN_MANIFEST = rf"""
SELECT string_agg('"' || column_name || '"', e',\n' ORDER BY column_name) AS formatted_column_list
FROM (SELECT DISTINCT column_name FROM ({COLUMN_CATALOG}))
"""

WAVE_PLAN_MANIFEST = rf"""
SELECT wave_name, wave_number,
    string_agg(column_tuple, e',\n' ORDER BY column_name) AS columns_formatted,
    string_agg(DISTINCT question_tuple, e',\n' ORDER BY question_tuple) AS questions_formatted
FROM (
    SELECT {WAVE_NAME} AS wave_name, {_WAVE_NUMBER} AS wave_number, column_name,
        '    (''' || wave_name || ''', ''' || column_name || ''')' AS column_tuple,
        '    (''' || wave_name || ''', ''' || src_question_id || ''')' AS question_tuple
    FROM ({COLUMN_CATALOG}) LEFT JOIN codebook ON src_column_name = column_name
)
GROUP BY ALL
"""

INFERRED_WAVE_QUESTIONS = f"""
SELECT *,
    (SELECT count(DISTINCT src_column_name) FROM codebook WHERE src_question_id = found.src_question_id)
        AS columns_defined,
    EXISTS (FROM wave_plan WHERE wave_name = found.wave_name AND src_question_id = found.src_question_id) AS in_plan
FROM (
    SELECT {WAVE_NAME} AS wave_name, src_question_id, count(DISTINCT column_name) AS columns_present
    FROM ({COLUMN_CATALOG}) JOIN codebook ON src_column_name = column_name GROUP BY ALL
) found
"""

SCHEMA_DRIFT = f"""
WITH present AS (SELECT DISTINCT {_WAVE_NUMBER} AS wave, column_name FROM ({COLUMN_CATALOG})),
steps AS (
    SELECT wave AS wave_number, lag(wave) OVER (ORDER BY wave) AS previous_wave_number
    FROM (SELECT DISTINCT wave FROM present)
)
SELECT wave_number, previous_wave_number, column_name, if(max(wave) = wave_number, 'added', 'dropped') AS change
FROM steps JOIN present ON wave IN (wave_number, previous_wave_number)
WHERE previous_wave_number IS NOT NULL
GROUP BY wave_number, previous_wave_number, column_name HAVING count(*) = 1
"""

WAVE_ROW_COUNTS = f"SELECT {WAVE_NAME} AS wave_name, count(*) AS row_count FROM raw_waves GROUP BY ALL"

EXACT_COLUMN_CARDINALITY = f"""
SELECT table_name, column_name, count(*) AS total_rows, count(cell) AS non_null_count, count(DISTINCT cell) AS texts
FROM ({RAW_CELLS}) GROUP BY ALL
"""

COLUMN_NULL_PROFILE = f"""
WITH listed AS (
    SELECT DISTINCT table_name, lower(column_name) AS column_name FROM wave_columns
    WHERE starts_with(table_name, 'src_')
)
SELECT table_name, column_name, coalesce(counts.total_rows, 0) AS total_rows,
    coalesce(counts.non_null_count, 0) AS non_null_count,
    CASE WHEN coalesce(counts.non_null_count, 0) = 0 THEN 'always_null'
        WHEN counts.non_null_count = counts.total_rows THEN 'no_nulls'
        ELSE 'mixed_null_and_non_null' END AS column_status
FROM listed LEFT JOIN ({EXACT_COLUMN_CARDINALITY}) counts USING (table_name, column_name)
WHERE column_name IN (SELECT column_name FROM (DESCRIBE raw_waves)) AND column_name NOT IN ('table_name', 'loaded_at')
"""

NULL_PROFILE_SUMMARY = f"""
SELECT table_name, {_WAVE_NUMBER} AS wave_number,
    count(*) FILTER (column_status = 'always_null') AS columns_with_always_null_response,
    count(*) FILTER (column_status = 'mixed_null_and_non_null') AS columns_with_null_and_non_null,
    count(*) FILTER (column_status = 'no_nulls') AS columns_with_no_nulls
FROM ({COLUMN_NULL_PROFILE}) GROUP BY table_name
"""
