"""DuckDB SQL equivalents of `queries.model`, run against views named after the survey tables."""

import re

from waveloom.queries.model import RETIRED_QUESTION


def trim_sql(text: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


WAVE_NAME = r"'wave ' || nullif(regexp_extract(table_name, 'wave_([0-9]+)$', 1), '')"
SOURCE_ID = trim_sql("coalesce(responseid, respid)")
WEIGHT = rf"""CASE WHEN regexp_full_match({trim_sql("weight")}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast({trim_sql("weight")} AS DOUBLE)) THEN try_cast({trim_sql("weight")} AS DOUBLE) END"""

# Each raw row with a row number and its staged attributes in the struct `s`.
INTERVIEWS = rf"""
SELECT row_number() OVER () AS interview,
    struct_pack(
        survey_response_id := md5({WAVE_NAME} || '-' || {SOURCE_ID}),
        survey_wave_id := md5({WAVE_NAME}),
        wave_name := {WAVE_NAME},
        src_response_id := {SOURCE_ID},
        weight := {WEIGHT},
        imd_quartile_country := try_cast(regexp_extract({trim_sql("quartile_country")}, '^[+-]?\d+$') AS BIGINT),
        gender_code := nullif({trim_sql("gender")}, ''),
        age_code := nullif({trim_sql("age")}, ''),
        qualification_code := {trim_sql("qualification2020")},
        government_office_region_code := {trim_sql("gor_code")},
        ethnicity_code := {trim_sql("ethnicity")},
        is_english_main_language_code := nullif({trim_sql("lang")}, ''),
        employmentstatus := nullif({trim_sql("employmentstatus")}, ''),
        socioeconomicgrade := nullif({trim_sql("socioeconomicgrade")}, '')
    ) AS s,
    *
FROM raw_waves
"""

STAGED = f"SELECT interview, loaded_at, s.* FROM ({INTERVIEWS})"

RAW_CELLS = f"""
SELECT interview, s, table_name, column_name, cell
FROM ({INTERVIEWS})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (interview, s, table_name, loaded_at))))
"""

_ANSWER = f"""CASE WHEN column_name IN (SELECT column_name FROM column_spec WHERE column_role = 'answer')
    THEN nullif({trim_sql("cell")}, '') END"""

ANSWER_CELLS = f"""
SELECT * FROM (SELECT interview, s.*, column_name AS src_column_name, {_ANSWER} AS selection_value FROM ({RAW_CELLS}))
WHERE selection_value IS NOT NULL
"""

SELECTIONS = f"""
SELECT cells.*, src_question_id, md5(src_question_id) AS question_id, question_type, question_group_text,
    choice_text AS selection_text
FROM ({ANSWER_CELLS}) cells
JOIN codebook ON codebook.src_column_name = cells.src_column_name AND choice_value = selection_value
JOIN question_registry USING (src_question_id)
WHERE question_type IN ('single', 'multi')
"""

STAGED_RESPONDENTS = f"""
SELECT s.*, answers FROM (
    SELECT s, coalesce(string_agg(answer, '|' ORDER BY column_name), '') AS answers
    FROM (SELECT interview, s, column_name, column_name || '=' || {_ANSWER} AS answer FROM ({RAW_CELLS}))
    GROUP BY interview, s
)
"""

UNPIVOTED_ANSWERS = (
    f"SELECT survey_response_id, src_column_name, selection_value FROM ({ANSWER_CELLS})"
)

DECODED_ANSWERS = f"""
SELECT survey_response_id, src_column_name AS src_question_response_column_name, question_id, question_type,
    selection_value, selection_text
FROM ({SELECTIONS})
"""

QUESTIONS = """
SELECT md5(src_question_id) AS question_id, src_question_id, nullif(question_group_text, '') AS question_group_text,
    question_text, question_type
FROM question_registry
"""

ANSWER_MAP = f"""
SELECT question_id, src_column_name, choice_value AS selection_value, choice_text AS selection_text, question_type
FROM codebook LEFT JOIN ({QUESTIONS}) USING (src_question_id)
"""

SURVEY_WAVES = f"""
SELECT md5(wave_name) AS survey_wave_id, name, provider, start_date, end_date
FROM (SELECT DISTINCT {WAVE_NAME} AS wave_name FROM raw_waves) LEFT JOIN wave_registry ON name = wave_name
"""


def _label_sql(attribute: str, code_column: str) -> str:
    return f"""(SELECT attribute_label FROM attribute_codes codes WHERE attribute_name = '{attribute}'
        AND codes.provider = wave_registry.provider AND attribute_code = {code_column}) AS {attribute}"""


LABELS = "gender, age_group, qualification, ethnicity, government_office_region, is_english_main_language"

LABELLED = f"""
SELECT staged.*,
    {_label_sql("gender", "gender_code")},
    {_label_sql("age_group", "age_code")},
    {_label_sql("qualification", "qualification_code")},
    {_label_sql("ethnicity", "ethnicity_code")},
    {_label_sql("government_office_region", "government_office_region_code")},
    {_label_sql("is_english_main_language", "is_english_main_language_code")}
FROM ({STAGED}) staged LEFT JOIN wave_registry ON name = wave_name
"""

SURVEY_RESPONSES = f"""
SELECT survey_response_id, survey_wave_id, src_response_id, weight, imd_quartile_country, {LABELS} FROM ({LABELLED})
"""

QUESTION_RESPONSE_CHOICES = f"""
SELECT md5(question_id || '-' || choice_text) AS question_response_choice_id, question_id, choice_text, choice_value
FROM codebook LEFT JOIN ({QUESTIONS}) USING (src_question_id)
"""

SURVEY_WAVE_QUESTIONS = f"""
SELECT md5(survey_wave_id || '-' || question_id) AS survey_wave_question_id, survey_wave_id, question_id
FROM wave_plan LEFT JOIN ({SURVEY_WAVES}) ON name = wave_name LEFT JOIN ({QUESTIONS}) USING (src_question_id)
"""

QUESTION_RESPONSES = f"""
SELECT DISTINCT md5(survey_response_id || '-' || question_id) AS question_response_id, survey_response_id, question_id
FROM ({SELECTIONS})
"""

KEYED_SELECTIONS = f"""
SELECT md5(question_response_id || '-' || question_id || src_column_name) AS question_response_selection_id,
    question_response_id, src_column_name AS src_question_response_column_name, selection_text,
    wave_name, src_question_id
FROM (SELECT *, md5(survey_response_id || '-' || question_id) AS question_response_id FROM ({SELECTIONS}))
"""

QUESTION_RESPONSE_SELECTIONS = (
    f"SELECT * EXCLUDE (wave_name, src_question_id) FROM ({KEYED_SELECTIONS})"
)

PUBLISHED = {
    "survey_waves": SURVEY_WAVES,
    "survey_responses": SURVEY_RESPONSES,
    "questions": QUESTIONS,
    "question_response_choices": QUESTION_RESPONSE_CHOICES,
    "survey_wave_questions": SURVEY_WAVE_QUESTIONS,
    "question_responses": QUESTION_RESPONSES,
    "question_response_selections": QUESTION_RESPONSE_SELECTIONS,
}

MODEL_SUMMARY = "UNION ALL".join(f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, count(*) - count(key) AS null_keys,
        count(DISTINCT key) AS distinct_keys, coalesce(sum(('0x' || key[:6])::BIGINT), 0)::BIGINT AS key_checksum
    FROM ({query}) published(key)
    """ for table_name, query in PUBLISHED.items())

MODEL_WITHOUT_QUESTION = f"""
WITH kept_question_registry AS (FROM question_registry WHERE src_question_id IS DISTINCT FROM '{RETIRED_QUESTION}'),
kept_codebook AS (FROM codebook WHERE src_question_id IS DISTINCT FROM '{RETIRED_QUESTION}'),
kept_wave_plan AS (FROM wave_plan WHERE src_question_id IS DISTINCT FROM '{RETIRED_QUESTION}')
FROM ({re.sub("(question_registry|codebook|wave_plan)", r"kept_\1", MODEL_SUMMARY)})
"""

FLAT_SELECTIONS = f"""
SELECT question_response_selection_id, survey_response_id, name AS wave_name, provider, start_date, end_date, weight,
    imd_quartile_country, {LABELS}, src_question_id, question_group_text, question_text, question_type, selection_text,
    survey_wave_question_id IS NOT NULL AS is_planned
FROM ({QUESTION_RESPONSE_SELECTIONS}) JOIN ({QUESTION_RESPONSES}) USING (question_response_id)
JOIN (FROM ({SURVEY_RESPONSES}) QUALIFY count(*) OVER (PARTITION BY survey_response_id) = 1) USING (survey_response_id)
JOIN ({QUESTIONS}) USING (question_id) JOIN ({SURVEY_WAVES}) USING (survey_wave_id)
LEFT JOIN (SELECT DISTINCT * FROM ({SURVEY_WAVE_QUESTIONS})) USING (survey_wave_id, question_id)
"""

LOOKUP_SUMMARY = f"""
WITH lookups(lookup_name, key, cells, is_invalid) AS (
    SELECT 'wave_registry', [name, provider], [start_date::TEXT, end_date::TEXT], false FROM wave_registry
    UNION ALL SELECT 'question_registry', [src_question_id], [question_group_text, question_text, question_type],
        question_type NOT IN ('single', 'multi') FROM question_registry
    UNION ALL SELECT 'codebook', [src_question_id, src_column_name, choice_value], [choice_text], false FROM codebook
    UNION ALL SELECT 'wave_plan', [wave_name, src_question_id], [], false FROM wave_plan
    UNION ALL SELECT attribute_name, [provider, attribute_code], [attribute_label], false FROM attribute_codes
),
by_key AS (
    SELECT lookup_name, count(*) AS n, count(*) FILTER (list_count(key || cells) < len(key || cells)) AS nulls,
        count(*) FILTER (is_invalid) AS invalid
    FROM lookups GROUP BY lookup_name, key
),
names(lookup_name) AS (
    SELECT unnest(['wave_registry', 'question_registry', 'codebook', 'wave_plan'] || string_split('{LABELS}', ', '))
)
SELECT lookup_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(nulls), 0)::BIGINT AS rows_with_nulls, coalesce(sum(invalid), 0)::BIGINT AS invalid_rows
FROM names LEFT JOIN by_key USING (lookup_name) GROUP BY ALL
"""
