"""DuckDB SQL equivalents of `queries.quality`, run against views named after the survey tables."""

from waveloom.queries.catalog_sql import (
    COLUMN_CATALOG,
    INFERRED_WAVE_QUESTIONS,
    WAVE_ROW_COUNTS,
)
from waveloom.queries.model_sql import (
    ANSWER_CELLS,
    ANSWER_MAP,
    DECODED_ANSWERS,
    INTERVIEWS,
    LOOKUP_SUMMARY,
    PUBLISHED,
    RAW_CELLS,
    SELECTIONS,
    STAGED,
    trim_sql,
)
from waveloom.queries.quality import ALLOWED_LABELS

_DECODED_KEY = "survey_response_id, question_id, src_question_response_column_name, selection_value"
_REQUIRED = {
    "survey_waves": "survey_wave_id, name",
    "survey_responses": "survey_response_id, survey_wave_id, src_response_id, weight, gender, government_office_region",
}


def _duplicate_keys_sql(model: str, table_sql: str, key: str = "#1") -> str:
    return f"""
    SELECT '{model}' AS model, array_to_string([coalesce(part, '') FOR part IN key], '|') AS key_value,
        count(*) AS occurrences
    FROM (SELECT [{key}] AS key FROM ({table_sql})) GROUP BY key HAVING count(*) > 1
    """


def _missing_values_sql(model: str, table_sql: str, required_columns: str) -> str:
    return f"""
    SELECT '{model}' AS model, row_key, column_name
    FROM (SELECT #1 AS row_key, COLUMNS(*) IS NULL FROM (SELECT {required_columns} FROM ({table_sql})))
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
    WHERE is_null
    """


DUPLICATE_KEYS = "UNION ALL".join(
    [
        *map(_duplicate_keys_sql, PUBLISHED, PUBLISHED.values()),
        _duplicate_keys_sql("decoded_answers", DECODED_ANSWERS, _DECODED_KEY),
    ]
)

MISSING_VALUES = "UNION ALL".join(
    _missing_values_sql(name, sql, _REQUIRED.get(name, "*"))
    for name, sql in PUBLISHED.items()
)

INTERMEDIATE_VIOLATIONS = f"""
SELECT 'unique_key' AS assertion, *, NULL::TEXT AS column_name FROM (
    {_duplicate_keys_sql("staged_respondents", STAGED, "survey_response_id")}
    UNION ALL {_duplicate_keys_sql("answer_map", ANSWER_MAP, "question_id, src_column_name, selection_value")}
    UNION ALL {_duplicate_keys_sql("decoded_answers", DECODED_ANSWERS, _DECODED_KEY)}
)
UNION ALL
SELECT 'not_null', model, row_key, 1, column_name FROM (
    {_missing_values_sql("staged_respondents", STAGED, "survey_response_id, survey_wave_id")}
    UNION ALL {_missing_values_sql("decoded_answers", DECODED_ANSWERS, _DECODED_KEY)}
)
"""

INVALID_CODES_BY_INTERVIEW = f"""
WITH domains(column_name, allowed) AS (VALUES
    ('age_code', '[1-8]'),
    ('gender_code', '[1-4]|95|98'),
    ('ethnicity_code', '[1-9]|1[0-7]|95|98'),
    ('qualification_code', '[1-9]'),
    ('government_office_region_code', '[1-9]|1[0-2]'),
    ('is_english_main_language_code', '1|2|98')
)
SELECT interview, survey_response_id, wave_name, column_name, bad_value
FROM (UNPIVOT ({STAGED}) ON COLUMNS('_code$') INTO NAME column_name VALUE bad_value) JOIN domains USING (column_name)
WHERE NOT regexp_full_match(bad_value, allowed)
"""

INVALID_CODES = f"SELECT * EXCLUDE interview FROM ({INVALID_CODES_BY_INTERVIEW})"

INVALID_MEASURES = f"""
SELECT s.survey_response_id, s.wave_name, 'weight' AS column_name, weight AS raw_value
FROM ({INTERVIEWS}) WHERE weight IS NOT NULL AND s.weight IS NULL
UNION ALL
SELECT s.survey_response_id, s.wave_name, 'quartile_country', quartile_country
FROM ({INTERVIEWS}) WHERE quartile_country IS NOT NULL AND s.imd_quartile_country IS NULL
"""

EXPECTED_ROW_COUNTS = "SELECT wave_name, sum(expected_rows)::BIGINT AS expected_rows FROM delivery_notes GROUP BY ALL"

WAVE_COUNT_MISMATCHES = f"""
SELECT wave_name, expected_rows, coalesce(row_count, 0) AS actual_row_count
FROM ({EXPECTED_ROW_COUNTS}) LEFT JOIN ({WAVE_ROW_COUNTS}) USING (wave_name)
WHERE expected_rows <> actual_row_count
"""

COLUMN_DISCREPANCIES = f"""
WITH expected AS (SELECT column_name FROM column_spec WHERE column_role IN ('attribute', 'answer')),
actual AS (SELECT column_name FROM ({COLUMN_CATALOG}))
SELECT column_name, 'MISSING_IN_TABLE' AS discrepancy_type FROM (FROM expected EXCEPT FROM actual)
UNION ALL
SELECT column_name, 'UNEXPECTED_IN_TABLE' FROM (FROM actual EXCEPT FROM expected) WHERE column_name <> 'wave_name'
"""

ANSWERED_QUESTIONS = f"""
SELECT DISTINCT wave_name, src_question_id FROM ({SELECTIONS})
WHERE survey_response_id IS NOT NULL AND wave_name IN (SELECT name FROM wave_registry)
"""

PLANNED_QUESTIONS = f"""
SELECT DISTINCT wave_name, src_question_id FROM wave_plan
WHERE wave_name IN (SELECT name FROM wave_registry) AND wave_name IN (SELECT wave_name FROM ({WAVE_ROW_COUNTS}))
    AND src_question_id IN (SELECT src_question_id FROM question_registry)
"""

UNDECLARED_QUESTIONS = (
    f"({ANSWERED_QUESTIONS}) EXCEPT SELECT wave_name, src_question_id FROM wave_plan"
)

UNANSWERED_QUESTIONS = f"({PLANNED_QUESTIONS}) EXCEPT ({ANSWERED_QUESTIONS})"

ASSERTION_SUMMARY = f"""
SELECT assertion_name, violations::BIGINT AS violations, violations = 0 AS passed FROM (
    SELECT 'check_unique_keys' AS assertion_name, count(*) AS violations FROM ({DUPLICATE_KEYS})
    UNION ALL SELECT 'check_required_values', count(*) FROM ({MISSING_VALUES})
    UNION ALL SELECT 'check_code_domains', count(*) FROM ({INVALID_CODES})
    UNION ALL SELECT 'check_measure_casts', count(*) FROM ({INVALID_MEASURES})
    UNION ALL SELECT 'check_wave_counts', count(*) FROM ({WAVE_COUNT_MISMATCHES})
    UNION ALL SELECT 'check_expected_columns', count(*) FROM ({COLUMN_DISCREPANCIES})
    UNION ALL SELECT 'check_undeclared_questions', count(*) FROM ({UNDECLARED_QUESTIONS})
    UNION ALL SELECT 'check_unanswered_questions', count(*) FROM ({UNANSWERED_QUESTIONS})
    UNION ALL SELECT 'load_lookups', sum(repeated_keys + rows_with_nulls + invalid_rows) FROM ({LOOKUP_SUMMARY})
)
"""

LATEST_INTERVIEWS = f"""
SELECT survey_response_id, wave_name, src_response_id, loaded_at, weight,
    min(loaded_at) OVER same_id AS first_loaded_at, count(*) OVER same_id AS copies
FROM ({STAGED}) WHERE survey_response_id IS NOT NULL
WINDOW same_id AS (PARTITION BY survey_response_id)
QUALIFY row_number() OVER (same_id ORDER BY loaded_at DESC, weight DESC NULLS LAST) = 1
"""

LATEST_ROWS = f"SELECT * EXCLUDE first_loaded_at FROM ({LATEST_INTERVIEWS})"

VALIDATED_INTERVIEWS = f"""
SELECT *, CASE WHEN survey_response_id IS NULL THEN 'missing_id'
    WHEN count(*) OVER (PARTITION BY survey_response_id) > 1 THEN 'repeated_id'
    WHEN weight > 0 THEN 'valid' ELSE 'bad_weight' END AS verdict
FROM ({STAGED})
"""

VERDICT_COUNTS = f"SELECT wave_name, verdict, count(*) AS row_count FROM ({VALIDATED_INTERVIEWS}) GROUP BY ALL"

VALID_IDS = (
    f"SELECT survey_response_id FROM ({VALIDATED_INTERVIEWS}) WHERE verdict = 'valid'"
)

VALID_SELECTIONS = (
    f"SELECT * FROM ({SELECTIONS}) WHERE survey_response_id IN ({VALID_IDS})"
)

UNMAPPED_VALUES = f"""
WITH unmapped AS (
    SELECT wave_name, src_column_name, selection_value, count(*) AS n
    FROM ({ANSWER_CELLS}) ANTI JOIN ({ANSWER_MAP}) USING (src_column_name, selection_value) GROUP BY ALL
),
known AS (SELECT src_column_name, list(DISTINCT choice_value) AS codes FROM codebook GROUP BY ALL)
SELECT wave_name, src_column_name,
    CASE WHEN codes IS NULL THEN 'unknown_column' WHEN codes = ['1'] AND selection_value = '0' THEN 'unticked'
        ELSE 'unknown_code' END AS reason,
    sum(n)::BIGINT AS cell_count, count(*) AS distinct_values,
    first(selection_value ORDER BY n DESC, selection_value) AS commonest_value
FROM unmapped LEFT JOIN known USING (src_column_name) GROUP BY ALL
"""

CHOICE_COUNTS = f"""
SELECT src_question_id, src_column_name, choice_value, choice_text, count(interview) AS selections,
    count(DISTINCT wave) AS waves, min(wave) AS first_wave, max(wave) AS last_wave
FROM codebook LEFT JOIN (SELECT *, selection_value AS choice_value, wave_name[6:]::BIGINT AS wave FROM ({SELECTIONS}))
    USING (src_question_id, src_column_name, choice_value)
GROUP BY ALL
"""

SINGLE_CHOICE_CONFLICTS = f"""
SELECT survey_response_id, src_question_id, count(DISTINCT selection_text) AS label_count,
    string_agg(DISTINCT selection_text, '|' ORDER BY selection_text) AS labels
FROM ({SELECTIONS}) WHERE question_type = 'single' AND survey_response_id IS NOT NULL
GROUP BY ALL HAVING label_count > 1
"""

ROUTING_AUDIT = f"""
WITH pairs AS (
    SELECT interview, s.wave_name, replace(replace(column_name, 'q1_', 'q2_'), 'q6_', 'q7_') AS follow_up_column,
        bool_or(column_name[:2] IN ('q1', 'q6') AND coalesce({trim_sql("cell")}, '') = '1') AS eligible,
        bool_or(column_name[:2] IN ('q2', 'q7') AND coalesce({trim_sql("cell")}, '') <> '') AS answered
    FROM ({RAW_CELLS}) WHERE regexp_full_match(column_name, 'q[12]_([1-9]|1[0-2])|q[67]_[1-9]') GROUP BY ALL
)
SELECT wave_name, follow_up_column, count(*) FILTER (eligible) AS eligible_rows,
    count(*) FILTER (NOT answered) AS skipped_rows, count(*) FILTER (NOT eligible) AS intruding_rows
FROM pairs WHERE eligible OR answered GROUP BY ALL
"""

STRAIGHTLINERS = f"""
SELECT survey_response_id, question_group_text, wave_name, count(DISTINCT src_question_id) AS questions_answered,
    min(chosen.selection_value) AS selection_value
FROM ({VALID_SELECTIONS}) chosen WHERE question_type = 'single' AND question_group_text <> ''
GROUP BY ALL HAVING questions_answered >= 5 AND count(DISTINCT chosen.selection_value) = 1
"""

COPIED_INTERVIEWS = f"""
SELECT survey_response_id, wave_name, min(survey_response_id) OVER alike AS group_id,
    count(*) OVER alike AS group_size, len(pattern) AS pattern_size
FROM (
    SELECT survey_response_id, wave_name, list_sort(list(DISTINCT [src_column_name, selection_value])) AS pattern
    FROM ({VALID_SELECTIONS}) GROUP BY ALL
)
WHERE len(pattern) >= 20
WINDOW alike AS (PARTITION BY wave_name, pattern)
QUALIFY group_size > 1
"""

DISALLOWED_LABELS = "FROM attribute_codes WHERE " + " OR ".join(
    f"attribute_name = '{name}' AND attribute_label NOT IN {labels}"
    for name, labels in ALLOWED_LABELS.items()
)


def _table_diff_sql(name: str, production_sql: str) -> str:
    workspace_sql = production_sql.replace("FROM column_spec", "FROM new_spec").replace(
        "FROM wave_plan", "FROM new_plan"
    )
    return f"""
    SELECT '{name}' AS table_name, coalesce(key, '') AS row_key, change, count(*) AS row_count FROM (
        SELECT *, 'added' AS change FROM (({workspace_sql}) EXCEPT ALL ({production_sql}))
        UNION ALL SELECT *, 'removed' FROM (({production_sql}) EXCEPT ALL ({workspace_sql}))
    ) changed(key) GROUP BY ALL
    """


WORKSPACE_DIFFERENCES = f"""
WITH new_plan AS (SELECT wave_name, src_question_id FROM ({INFERRED_WAVE_QUESTIONS})),
new_spec AS (
    SELECT DISTINCT column_name, 'answer' AS column_role FROM ({COLUMN_CATALOG})
    WHERE column_name NOT IN (SELECT column_name FROM column_spec WHERE column_role IN ('attribute', 'sensitive'))
)
{"UNION ALL".join(_table_diff_sql(name, sql) for name, sql in PUBLISHED.items())}
"""
