"""DuckDB SQL equivalents of `queries.ingest`, run against views named after the survey tables."""

from waveloom.queries.model_sql import (
    SELECTIONS,
    SOURCE_ID,
    STAGED,
    WAVE_NAME,
    WEIGHT,
    trim_sql,
)
from waveloom.queries.quality_sql import LATEST_ROWS

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"?'


def _unquote_sql(field: str) -> str:
    unescaped = f"""replace(regexp_extract({field}, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')"""
    return f"({unescaped} || regexp_replace({field}, '^{_QUOTED_FIELD_PATTERN}', ''))"


def _fields(text: str) -> str:
    raw_fields = (
        f"regexp_extract_all(',' || {text}, ',((?:{_QUOTED_FIELD_PATTERN})?[^,]*)', 1)"
    )
    return f"if({text} = '', [], [{_unquote_sql('field')} FOR field IN {raw_fields}])"


def _clean_field_sql(field: str) -> str:
    return f"trim(regexp_replace(replace({field}, ',', ''), '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


_EXPORT_CTES = rf"""
lines AS (
    SELECT *, try(decode(line_bytes)) AS line, string_split(file_path, '/')[-1] AS filename
    FROM export_lines WHERE regexp_full_match(filename, 'src_[a-z]+_wave_[0-9]{{1,9}}\.csv')
),
exports AS (
    SELECT file_path, filename, filename[:-5] AS table_name,
        regexp_extract(filename, '[0-9]+')::BIGINT AS wave, count(*) AS line_count,
        sum(octet_length(line_bytes) + 1)::BIGINT AS size_bytes, count(line) = count(*) AS is_utf8,
        regexp_replace(max(line) FILTER (line_no = 1), '^\x{{FEFF}}|\r$', '', 'g') AS header
    FROM lines GROUP BY file_path, filename
),
headers AS (
    SELECT *, len(raw_names) AS width, list_transform(raw_names, lambda name, position:
        if(regexp_matches(name, '[\pL\p{{Nd}}]'), lower({trim_sql("name")}), 'column_' || position)) AS bases
    FROM (SELECT *, {_fields("header")} AS raw_names FROM exports WHERE is_utf8 AND {trim_sql("header")} <> '')
),
readable AS MATERIALIZED (
    SELECT *, list_reduce(
        [[regexp_replace(regexp_replace(base, '[^\pL\p{{Nd}}_]', '_', 'g'), '^\p{{Nd}}', '_\0')] FOR base IN bases],
        lambda given, next: list_append(given, [
            name FOR name IN next || [next[1] || '_' || n FOR n IN generate_series(1, len(given))]
            IF NOT list_contains(given, name)
        ][1])
    ) AS names
    FROM headers
),
header_columns AS MATERIALIZED (
    SELECT *, base IN (SELECT column_name FROM column_spec WHERE column_role = 'sensitive') AS is_sensitive FROM (
        SELECT file_path, generate_subscripts(names, 1)::INTEGER AS position, unnest(raw_names) AS raw_name,
            unnest(bases) AS base, unnest(names) AS column_name
        FROM readable
    )
)
"""

_FILLED_CELL_CTES = f"""
filled AS (
    SELECT file_path, line_no, column_name, {_clean_field_sql("field")} AS cell
    FROM (SELECT file_path, line_no, generate_subscripts(fields, 1) AS position, unnest(fields) AS field FROM loaded)
    JOIN header_columns USING (file_path, position) WHERE NOT is_sensitive AND cell <> ''
),
shown AS (
    SELECT file_path, line_no, table_name, is_jagged, count(cell) AS filled_cells,
        coalesce(string_agg(column_name || '=' || cell, '|' ORDER BY column_name), '') AS cells
    FROM loaded LEFT JOIN filled USING (file_path, line_no) GROUP BY ALL
)
"""

_LINE_MODE_CTES = f"""
{_EXPORT_CTES},
split_lines AS MATERIALIZED (
    SELECT *, coalesce(list_max([length(field) FOR field IN fields]) > 131072, false) AS is_oversized FROM (
        SELECT file_path, line_no, {_fields("text")} AS fields
        FROM (SELECT *, regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS text FROM lines WHERE line_no > 1)
    )
),
kept AS (
    SELECT file_path, line_no, table_name, fields, len(fields) AS field_count, len(fields) <> width AS is_jagged,
        len([field FOR field IN fields IF field <> {_clean_field_sql("field")}]) AS changed_cells
    FROM split_lines JOIN readable USING (file_path) WHERE NOT is_oversized
),
succeeded AS MATERIALIZED (
    SELECT file_path, filename, readable.table_name, wave, line_count - 1 AS data_lines,
        count(line_no) AS rows_processed, count(*) FILTER (is_jagged) AS jagged_rows
    FROM readable LEFT JOIN kept USING (file_path) GROUP BY ALL HAVING data_lines - rows_processed <= 1000
),
loaded AS (FROM kept SEMI JOIN succeeded USING (file_path)),
{_FILLED_CELL_CTES}
"""

_QUOTED_MODE_CTES = rf"""
{_EXPORT_CTES},
tokens AS (
    SELECT file_path, generate_subscripts(found, 1) AS token_no, unnest(found) AS token FROM (
        SELECT file_path, regexp_extract_all(
            string_agg(line || chr(10), '' ORDER BY line_no), '(?:{_QUOTED_FIELD_PATTERN})?[^,\n]*[,\n]?') AS found
        FROM lines SEMI JOIN readable USING (file_path) WHERE line_no > 1 GROUP BY file_path
    )
),
placed_fields AS MATERIALIZED (
    SELECT *, row_number() OVER record AS position, min(line_no) OVER record AS record_line_no FROM (
        SELECT file_path, token_no, token, len(string_split(token, chr(10))) - 1 AS breaks,
            replace(regexp_extract(token, '^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_replace(regexp_replace(token, '^{_QUOTED_FIELD_PATTERN}', ''), '(,|\r?\n)$', '') AS field,
            2 + coalesce(sum(breaks) OVER earlier, 0)::BIGINT AS line_no,
            count(*) FILTER (ends_with(token, chr(10))) OVER earlier AS record_no
        FROM tokens WHERE token <> ''
        WINDOW earlier AS (PARTITION BY file_path ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WINDOW record AS (PARTITION BY file_path, record_no ORDER BY token_no)
),
records AS (
    SELECT file_path, record_line_no AS line_no, list(field ORDER BY position) AS fields,
        max(length(field)) > 131072 AS is_oversized
    FROM placed_fields WHERE NOT (position = 1 AND regexp_full_match(token, '\r?\n'))
    GROUP BY file_path, record_line_no
),
loaded AS MATERIALIZED (
    SELECT file_path, line_no, table_name, fields, len(fields) <> width AS is_jagged
    FROM records JOIN readable USING (file_path)
    QUALIFY count(*) FILTER (is_oversized) OVER (PARTITION BY file_path) <= 1000 AND NOT is_oversized
),
{_FILLED_CELL_CTES},
delivered AS (
    SELECT file_path, line_no, {WAVE_NAME} AS wave_name, {SOURCE_ID} AS src_response_id,
        md5(wave_name || '-' || src_response_id) AS survey_response_id, {WEIGHT} AS weight
    FROM (
        SELECT file_path, line_no, table_name, max(cell) FILTER (column_name = 'weight') AS weight,
            max(cell) FILTER (column_name = 'responseid') AS responseid,
            max(cell) FILTER (column_name = 'respid') AS respid
        FROM loaded LEFT JOIN filled USING (file_path, line_no) GROUP BY ALL
    )
)
"""

EXPORT_MANIFEST = f"""
WITH {_EXPORT_CTES}
SELECT file_path, filename, wave, size_bytes, round_even(size_bytes / 1048576, 1) AS size_mb FROM exports
"""

HEADER_COLUMNS = f"WITH {_EXPORT_CTES} SELECT file_path, position, raw_name, column_name, is_sensitive FROM header_columns"

HEADER_PROFILE = f"""
WITH {_EXPORT_CTES}
SELECT file_path, sum(copies)::BIGINT AS header_cols,
    coalesce(string_agg(raw_name, '|' ORDER BY raw_name) FILTER (column_role = 'sensitive'), '') AS text_columns,
    coalesce(string_agg(raw_name, '|' ORDER BY raw_name) FILTER (copies > 1), '') AS duplicate_names,
    count(*) FILTER (copies > 1) AS duplicate_count
FROM (SELECT file_path, raw_name, count(*) AS copies FROM header_columns GROUP BY ALL)
LEFT JOIN column_spec ON column_name = raw_name GROUP BY ALL
"""

BAD_LINES = f"""
WITH {_LINE_MODE_CTES}
SELECT file_path, line_no, if(line IS NULL, 'invalid_utf8', 'oversized_field') AS reason,
    octet_length(line_bytes) AS size_bytes, bool_or(line IS NULL) OVER file OR count(*) OVER file > 1000 AS file_fails
FROM lines LEFT JOIN split_lines USING (file_path, line_no) WHERE line IS NULL OR is_oversized
WINDOW file AS (PARTITION BY file_path)
"""

CLEAN_LINES = f"""
WITH {_LINE_MODE_CTES}
SELECT file_path, line_no, field_count, is_jagged, changed_cells, coalesce(array_to_string([
    if(contains(cell, '"'), '"' || replace(cell, '"', '""') || '"', cell)
    FOR cell IN [{_clean_field_sql("coalesce(fields[position], '')")} FOR position IN positions]
], ','), '') AS clean_line
FROM kept JOIN (
    SELECT file_path, list(position ORDER BY position) FILTER (NOT is_sensitive) AS positions
    FROM header_columns GROUP BY ALL
) USING (file_path)
"""

WAVE_TABLE_ROWS = (
    f"WITH {_LINE_MODE_CTES} SELECT table_name, filled_cells, cells FROM shown"
)

ROW_COUNTS_BY_STAGE = f"""
WITH {_LINE_MODE_CTES}
SELECT file_path, data_lines, rows_processed AS repaired_rows, rows_processed AS written_rows,
    rows_processed AS loaded_rows, data_lines = rows_processed AS preserved
FROM succeeded
"""

CLEAN_EXPORT_SHAPES = f"""
SELECT file_path, written_rows, 0::BIGINT AS wrong_width_rows, 0::BIGINT AS line_break_cells
FROM ({ROW_COUNTS_BY_STAGE})
"""

INGEST_REPORT = f"""
WITH {_LINE_MODE_CTES},
cleaned AS (
    SELECT file_path, sum(changed_cells) AS changed, sum(if(clean_line = '', 2, strlen(clean_line)) + 1) AS bytes
    FROM ({CLEAN_LINES}) GROUP BY ALL
),
redacted AS (
    SELECT file_path, coalesce(string_agg(DISTINCT base, ',' ORDER BY base) FILTER (is_sensitive), '') AS removed,
        coalesce(sum(strlen(column_name) + 1) FILTER (NOT is_sensitive), 3) AS header_bytes
    FROM header_columns GROUP BY ALL
),
counts AS (
    SELECT file_path, rows_processed, jagged_rows AS jagged_rows_fixed, coalesce(changed, 0)::BIGINT AS cells_cleaned,
        data_lines - rows_processed AS rows_skipped, removed AS text_columns_removed,
        (header_bytes + coalesce(bytes, 0)) / 1048576 AS output_size_mb
    FROM succeeded JOIN redacted USING (file_path) LEFT JOIN cleaned USING (file_path)
)
SELECT file_path, wave, filename, if(rows_processed IS NULL, 'error', 'success') AS status, counts.* EXCLUDE file_path,
    CASE WHEN NOT is_utf8 THEN 'the file is not valid UTF-8' WHEN {trim_sql("header")} = '' THEN 'the file has no header'
        WHEN rows_processed IS NULL THEN 'over 1000 records were skipped' END AS error
FROM exports LEFT JOIN counts USING (file_path)
"""

STATUS_COUNTS = (
    f"SELECT status, error, count(*) AS files FROM ({INGEST_REPORT}) GROUP BY ALL"
)

EXPORT_OUTCOMES = f"""
WITH {_LINE_MODE_CTES}
SELECT file_path, exports.wave, exports.table_name, if(rows_processed IS NULL, 'error', 'success') AS status,
    coalesce(rows_processed, 0) AS rows_loaded, coalesce(jagged_rows, 0) AS jagged_rows,
    (SELECT count(*) FROM filled WHERE filled.file_path = exports.file_path) AS filled_cells
FROM exports LEFT JOIN succeeded USING (file_path)
"""

REMOVED_COLUMNS = f"""
WITH {_LINE_MODE_CTES}
SELECT base AS column_name, count(DISTINCT wave) AS waves, count(DISTINCT file_path) AS files
FROM header_columns JOIN succeeded USING (file_path) WHERE is_sensitive GROUP BY base
"""

JAGGED_RATES = f"""
WITH {_LINE_MODE_CTES}
SELECT *, 100 * jagged_rows / nullif(rows_processed, 0) AS jagged_pct,
    row_number() OVER (ORDER BY jagged_rows DESC, filename)::INTEGER AS jagged_rank, jagged_rank <= 3 AS in_top_three
FROM (
    SELECT filename, wave, sum(rows_processed)::BIGINT AS rows_processed, sum(jagged_rows)::BIGINT AS jagged_rows
    FROM succeeded GROUP BY ALL
)
"""

RUN_TOTALS = f"""
WITH rates AS ({JAGGED_RATES})
SELECT count(*) FILTER (status = 'success') AS files_succeeded, count(*) FILTER (status = 'error') AS files_failed,
    (SELECT count(*) FROM rates) AS waves, coalesce(sum(rows_processed), 0)::BIGINT AS total_rows,
    coalesce(sum(jagged_rows_fixed), 0)::BIGINT AS total_jagged_rows, avg(output_size_mb) AS mean_output_mb,
    (SELECT avg(jagged_pct) FROM rates) AS mean_jagged_pct,
    (SELECT wave FROM rates ORDER BY jagged_rows DESC, filename LIMIT 1) AS worst_wave,
    (SELECT wave FROM rates ORDER BY jagged_rows, filename LIMIT 1) AS cleanest_wave
FROM ({INGEST_REPORT})
"""

MOST_JAGGED_EXPORTS = f"""
WITH {_LINE_MODE_CTES}
SELECT file_path, wave, rows_processed, jagged_rows AS jagged_rows_fixed
FROM succeeded ORDER BY jagged_rows DESC, file_path LIMIT 3
"""

RELOADED_TABLES = f"""
WITH {_LINE_MODE_CTES}
SELECT table_name, CASE WHEN new_rows IS NULL THEN 'kept' WHEN old_rows IS NULL THEN 'added' ELSE 'replaced' END
    AS action, coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, old_rows)::BIGINT AS rows_after
FROM (SELECT table_name, count(*) AS old_rows FROM raw_waves GROUP BY ALL)
FULL JOIN (SELECT table_name, sum(rows_processed) AS new_rows FROM succeeded GROUP BY ALL) USING (table_name)
"""

QUOTED_RECORDS = f"WITH {_QUOTED_MODE_CTES} SELECT file_path, line_no, table_name, is_jagged, cells FROM shown"

RECORD_PREVIEW = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no)::INTEGER AS record_no, line_no, cells
FROM ({QUOTED_RECORDS}) QUALIFY record_no <= 5
"""

MALFORMED_RECORDS = rf"""
WITH {_QUOTED_MODE_CTES}
SELECT file_path, line_no, 0 AS position, 'wrong_width' AS issue, len(fields) AS field_count FROM loaded WHERE is_jagged
UNION ALL
SELECT file_path, line_no, position::INTEGER, 'line_break', field_count FROM (
    SELECT file_path, line_no, len(fields) AS field_count, generate_subscripts(fields, 1) AS position,
        unnest(fields) AS field
    FROM loaded WHERE NOT is_jagged
) WHERE regexp_matches(field, '[\r\n]')
"""

LEAKING_LINES = f"""
WITH {_QUOTED_MODE_CTES}
SELECT * FROM (
    SELECT file_path, line_no + unnest(range(1, len(string_split(field, chr(10))))) AS line_no, record_line_no,
        base AS column_name
    FROM placed_fields JOIN header_columns USING (file_path, position) WHERE is_sensitive
) SEMI JOIN lines USING (file_path, line_no)
"""

MERGED_RESPONDENTS = f"""
WITH {_QUOTED_MODE_CTES},
stored AS (SELECT survey_response_id, wave_name, src_response_id, weight FROM ({LATEST_ROWS})),
winners AS (
    SELECT survey_response_id, wave_name, src_response_id, weight FROM delivered WHERE survey_response_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey_response_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT *, if(survey_response_id IN (SELECT survey_response_id FROM stored), 'updated', 'inserted') AS action
FROM winners
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN winners USING (survey_response_id)
"""

DELIVERED_WAVE_TOTALS = f"""
WITH {_QUOTED_MODE_CTES},
answers AS (
    SELECT wave_name, count(DISTINCT (survey_response_id, src_question_id)) AS responses,
        count(DISTINCT (survey_response_id, src_question_id, column_name)) AS chosen
    FROM delivered JOIN filled USING (file_path, line_no) JOIN column_spec USING (column_name)
    JOIN codebook ON src_column_name = column_name AND choice_value = cell
    JOIN question_registry USING (src_question_id)
    WHERE survey_response_id IS NOT NULL AND column_role = 'answer' AND question_type IN ('single', 'multi')
    GROUP BY ALL
)
SELECT wave_name, count(*) AS respondents, count(DISTINCT survey_response_id) AS distinct_respondents,
    sum(weight) AS total_weight, coalesce(responses, 0) AS question_responses, coalesce(chosen, 0) AS selections
FROM delivered LEFT JOIN answers USING (wave_name) GROUP BY wave_name, responses, chosen
"""


def _wave_checksums_sql(interviews: str, selections: str) -> str:
    """Build SQL for the row count and key checksum per wave and table, from the given interviews and selections."""
    response_id_expr = "md5(survey_response_id || '-' || md5(src_question_id))"
    return f"""
    SELECT wave_name, table_name, count(*) AS row_count, sum(('0x' || key[:6])::BIGINT)::BIGINT AS checksum FROM (
        SELECT wave_name, 'survey_responses' AS table_name, survey_response_id AS key FROM {interviews}
        UNION ALL SELECT DISTINCT wave_name, 'survey_waves', md5(wave_name) FROM {interviews}
        UNION ALL SELECT wave_name, 'survey_wave_questions', md5(md5(wave_name) || '-' || md5(src_question_id))
            FROM wave_plan JOIN question_registry USING (src_question_id) JOIN wave_registry ON name = wave_name
            SEMI JOIN {interviews} USING (wave_name)
        UNION ALL SELECT DISTINCT wave_name, 'question_responses', {response_id_expr} FROM {selections}
            WHERE survey_response_id IS NOT NULL
        UNION ALL SELECT wave_name, 'question_response_selections',
            md5({response_id_expr} || '-' || md5(src_question_id) || src_column_name) FROM {selections}
    ) GROUP BY ALL
    """


CORRECTED_WAVES = f"""
WITH {_QUOTED_MODE_CTES},
resent AS (
    SELECT DISTINCT {WAVE_NAME} AS wave_name FROM readable SEMI JOIN raw_waves USING (table_name)
    WHERE file_path NOT IN (SELECT file_path FROM records WHERE is_oversized GROUP BY ALL HAVING count(*) > 1000)
),
old_interviews AS (SELECT wave_name, survey_response_id FROM ({STAGED})),
old_selections AS (SELECT wave_name, survey_response_id, src_question_id, src_column_name FROM ({SELECTIONS})),
new_interviews AS (
    FROM old_interviews ANTI JOIN resent USING (wave_name)
    UNION ALL SELECT wave_name, survey_response_id FROM delivered SEMI JOIN resent USING (wave_name)
),
new_selections AS (
    FROM old_selections ANTI JOIN resent USING (wave_name)
    UNION ALL SELECT wave_name, survey_response_id, src_question_id, src_column_name
    FROM delivered SEMI JOIN resent USING (wave_name) JOIN filled USING (file_path, line_no)
    JOIN column_spec USING (column_name) JOIN codebook ON src_column_name = column_name AND choice_value = cell
    JOIN question_registry USING (src_question_id)
    WHERE column_role = 'answer' AND question_type IN ('single', 'multi')
),
wanted AS (
    SELECT wave_name, unnest(['survey_waves', 'survey_wave_questions', 'survey_responses', 'question_responses',
        'question_response_selections']) AS table_name
    FROM (SELECT DISTINCT wave_name FROM old_interviews)
)
SELECT wave_name, table_name, if(wave_name IN (FROM resent), 'replaced', 'kept') AS action,
    coalesce(earlier.row_count, 0) AS rows_before, coalesce(later.row_count, 0) AS rows_after,
    coalesce(later.checksum, 0) AS key_checksum
FROM wanted LEFT JOIN ({_wave_checksums_sql("old_interviews", "old_selections")}) earlier USING (wave_name, table_name)
LEFT JOIN ({_wave_checksums_sql("new_interviews", "new_selections")}) later USING (wave_name, table_name)
"""
