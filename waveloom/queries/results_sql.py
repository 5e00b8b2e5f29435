"""DuckDB SQL equivalents of the exact queries in `queries.results`, run against views named after the survey tables."""

from waveloom.queries.model_sql import INTERVIEWS, LABELLED, LABELS, trim_sql
from waveloom.queries.quality_sql import VALID_IDS, VALID_SELECTIONS

VALID_RESPONDENTS = (
    f"SELECT * FROM ({LABELLED}) WHERE survey_response_id IN ({VALID_IDS})"
)

VALID_INTERVIEWS = (
    f"SELECT * FROM ({INTERVIEWS}) WHERE s.survey_response_id IN ({VALID_IDS})"
)

CHOSEN_OPTIONS = f"""
SELECT DISTINCT survey_response_id, wave_name, weight, src_question_id, question_type, selection_text
FROM ({VALID_SELECTIONS})
"""

_ANSWER_CTES = f"""
chosen AS MATERIALIZED ({CHOSEN_OPTIONS}),
answered AS (SELECT DISTINCT * EXCLUDE selection_text FROM chosen)
"""

_TOTALS = "count(*) AS n, sum(weight) AS w"

_WAVE_TOTAL_CTES = f"""
{_ANSWER_CTES},
options AS (SELECT wave_name, src_question_id, selection_text, {_TOTALS} FROM chosen GROUP BY ALL),
bases AS (SELECT wave_name, src_question_id, {_TOTALS}, sum(weight * weight) AS ww FROM answered GROUP BY ALL)
"""

WEIGHTED_SHARES = f"""
WITH {_WAVE_TOTAL_CTES}
SELECT wave_name, src_question_id, selection_text, options.n AS respondents, options.w AS weighted_count,
    bases.w AS weighted_base, options.w / bases.w AS share
FROM options JOIN bases USING (wave_name, src_question_id)
"""

_DEMOGRAPHIC_GROUPS = f"""
UNPIVOT (SELECT survey_response_id, {LABELS} FROM ({VALID_RESPONDENTS}))
ON {LABELS} INTO NAME attribute_name VALUE attribute_label
"""

CROSSTABS = f"""
WITH {_ANSWER_CTES},
members AS ({_DEMOGRAPHIC_GROUPS}),
options AS (
    SELECT wave_name, attribute_name, attribute_label, src_question_id, selection_text, {_TOTALS}
    FROM chosen JOIN members USING (survey_response_id) GROUP BY ALL
),
bases AS (
    SELECT wave_name, attribute_name, attribute_label, src_question_id, {_TOTALS}
    FROM answered JOIN members USING (survey_response_id) GROUP BY ALL
)
SELECT wave_name, attribute_name, attribute_label, src_question_id, selection_text, options.n AS respondents,
    bases.n AS base_respondents, options.w / bases.w AS share
FROM options JOIN bases USING (wave_name, attribute_name, attribute_label, src_question_id)
"""

WAVE_ON_WAVE = f"""
WITH {_WAVE_TOTAL_CTES},
steps AS (
    SELECT src_question_id, wave_name AS later,
        lag(wave_name) OVER (PARTITION BY src_question_id ORDER BY wave_name[6:]::BIGINT) AS earlier
    FROM bases QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT DISTINCT src_question_id, selection_text, later, earlier
    FROM steps JOIN options USING (src_question_id) WHERE wave_name IN (later, earlier)
),
sides AS (
    SELECT src_question_id, selection_text, later, earlier, wave_name, coalesce(options.w, 0) / bases.w AS p,
        bases.w * bases.w / ww AS effective, coalesce(options.n, 0) IN (0, bases.n) AS unanimous
    FROM (SELECT *, unnest([later, earlier]) AS wave_name FROM compared)
    JOIN bases USING (wave_name, src_question_id) LEFT JOIN options USING (wave_name, src_question_id, selection_text)
)
SELECT later AS wave_name, src_question_id, selection_text, earlier AS previous_wave_name,
    sum(p) FILTER (sides.wave_name = later) AS share, sum(p) FILTER (sides.wave_name = earlier) AS previous_share,
    share - previous_share AS change,
    change / sqrt(sum(p * (1 - p) / effective) FILTER (NOT unanimous)) AS z_score
FROM sides GROUP BY later, src_question_id, selection_text, earlier
"""

POOLED_REGION_SHARES = f"""
WITH {_ANSWER_CTES},
placed AS (
    SELECT survey_response_id, wave_name[6:]::BIGINT AS wave, government_office_region AS region
    FROM ({VALID_RESPONDENTS}) WHERE government_office_region IS NOT NULL
),
pools AS (
    SELECT wave_number, region, survey_response_id
    FROM (SELECT DISTINCT wave AS wave_number FROM placed) JOIN placed ON wave BETWEEN wave_number - 2 AND wave_number
),
options AS (
    SELECT wave_number, region, src_question_id, selection_text, {_TOTALS}
    FROM chosen JOIN pools USING (survey_response_id) GROUP BY ALL
),
bases AS (
    SELECT wave_number, region, src_question_id, {_TOTALS}
    FROM answered JOIN pools USING (survey_response_id) GROUP BY ALL
)
SELECT wave_number, region, src_question_id, selection_text, bases.n AS base_respondents, options.w / bases.w AS share
FROM options JOIN bases USING (wave_number, region, src_question_id)
"""

RESPONSE_RATES = f"""
WITH {_WAVE_TOTAL_CTES},
waves AS (SELECT wave_name, {_TOTALS} FROM ({VALID_RESPONDENTS}) GROUP BY ALL)
SELECT wave_name, src_question_id, waves.n AS respondents, coalesce(bases.n, 0) AS answered,
    coalesce(bases.n, 0) / waves.n AS response_rate, coalesce(bases.w, 0) / waves.w AS weighted_rate
FROM (SELECT DISTINCT * FROM wave_plan) JOIN waves USING (wave_name) LEFT JOIN bases USING (wave_name, src_question_id)
"""

SCORE_SUMMARY = f"""
WITH cells AS (
    SELECT s.wave_name, s.weight, src_column_name, {trim_sql("cell")} AS code,
        try_cast(regexp_extract(code, '^([1-9]|10|11)$') AS INTEGER) - 1 AS score
    FROM ({VALID_INTERVIEWS}) UNPIVOT (cell FOR src_column_name IN (q12_1, q12_2, q12_3, q12_4))
),
ranked AS (
    SELECT *, sum(weight) FILTER (score IS NOT NULL) OVER (question ORDER BY score) AS up_to,
        sum(weight) FILTER (score IS NOT NULL) OVER question AS total
    FROM cells WINDOW question AS (PARTITION BY wave_name, src_column_name)
)
SELECT wave_name, src_column_name, count(score) AS scored, count(*) FILTER (code = '97') AS unsure,
    sum(score * weight) / max(total) AS mean_score, min(score) FILTER (up_to >= total / 2) AS median_score
FROM ranked GROUP BY ALL HAVING scored > 0
"""

CO_SELECTION = f"""
WITH {_WAVE_TOTAL_CTES},
pairs AS (
    SELECT wave_name, src_question_id, a.selection_text AS text_a, b.selection_text AS text_b, {_TOTALS}
    FROM chosen a JOIN chosen b USING (survey_response_id, wave_name, weight, src_question_id)
    WHERE a.question_type = 'multi' AND a.selection_text < b.selection_text GROUP BY ALL
)
SELECT wave_name, src_question_id, text_a, text_b, pairs.n AS respondents, pairs.w / bases.w AS pair_share,
    pairs.w * bases.w / (a.w * b.w) AS lift
FROM pairs JOIN bases USING (wave_name, src_question_id)
JOIN options a USING (wave_name, src_question_id) JOIN options b USING (wave_name, src_question_id)
WHERE a.selection_text = text_a AND b.selection_text = text_b
"""

QUESTION_ASSOCIATION = f"""
WITH labels AS MATERIALIZED (
    SELECT survey_response_id, src_question_id AS question, min(selection_text) AS label
    FROM ({CHOSEN_OPTIONS}) WHERE question_type = 'single' GROUP BY ALL HAVING count(*) = 1
),
cells AS MATERIALIZED (
    SELECT a.question AS question_a, b.question AS question_b, a.label AS label_a, b.label AS label_b, count(*) AS n
    FROM labels a JOIN labels b USING (survey_response_id) WHERE a.question < b.question GROUP BY ALL
),
expected AS (
    SELECT question_a, question_b, label_a, label_b, across.n * down.n / everyone.n AS e
    FROM (SELECT question_a, question_b, label_a, sum(n) AS n FROM cells GROUP BY ALL) across
    JOIN (SELECT question_a, question_b, label_b, sum(n) AS n FROM cells GROUP BY ALL) down
        USING (question_a, question_b)
    JOIN (SELECT question_a, question_b, sum(n) AS n FROM cells GROUP BY ALL) everyone USING (question_a, question_b)
)
SELECT * EXCLUDE k, sqrt(chi_square / (respondents * (k - 1))) AS cramers_v FROM (
    SELECT question_a, question_b, sum(n)::BIGINT AS respondents, sum((coalesce(n, 0) - e) ** 2 / e) AS chi_square,
        least(count(DISTINCT label_a), count(DISTINCT label_b)) AS k
    FROM expected LEFT JOIN cells USING (question_a, question_b, label_a, label_b) GROUP BY ALL
) WHERE k > 1
"""

WEIGHTING_EFFICIENCY = f"""
SELECT wave_name, count(*) AS respondents, sum(weight) AS total_weight, min(weight) AS min_weight,
    max(weight) AS max_weight, total_weight ** 2 / sum(weight * weight) AS effective_size,
    respondents / effective_size AS design_effect
FROM ({VALID_RESPONDENTS}) GROUP BY wave_name
"""

COMPOSITION_CUBE = f"""
SELECT coalesce(w, '(all)') AS wave_name, coalesce(g, '(all)') AS gender, coalesce(a, '(all)') AS age_group,
    coalesce(r, '(all)') AS government_office_region, count(*) AS respondents, sum(weight) AS total_weight
FROM (
    SELECT wave_name AS w, coalesce(gender, '(none)') AS g, coalesce(age_group, '(none)') AS a,
        coalesce(government_office_region, '(none)') AS r, weight
    FROM ({VALID_RESPONDENTS})
)
GROUP BY CUBE (w, g, a, r) HAVING count(*) > 0
"""

SAMPLE_AGAINST_POPULATION = f"""
WITH targets AS (
    SELECT *, population / sum(population) OVER (PARTITION BY attribute_name) AS population_share
    FROM population_targets
    WHERE population > 0 AND attribute_name IN ('gender', 'age_group', 'government_office_region')
),
counted AS (
    SELECT wave_name, attribute_name, attribute_label, {_TOTALS}
    FROM ({_DEMOGRAPHIC_GROUPS}) JOIN ({VALID_RESPONDENTS}) USING (survey_response_id)
    JOIN targets USING (attribute_name, attribute_label) GROUP BY ALL
),
bases AS (SELECT wave_name, attribute_name, sum(n) AS n, sum(w) AS w FROM counted GROUP BY ALL)
SELECT wave_name, attribute_name, attribute_label, coalesce(counted.n, 0) AS respondents,
    coalesce(counted.n, 0) / bases.n AS sample_share, coalesce(counted.w, 0) / bases.w AS weighted_share,
    population_share
FROM bases JOIN targets USING (attribute_name) LEFT JOIN counted USING (wave_name, attribute_name, attribute_label)
"""

DISCLOSURE_RISK = f"""
SELECT wave_name, count(*) AS respondents, count(DISTINCT [{LABELS}]) AS cells,
    count(*) FILTER (alike = 1) AS unique_respondents, count(*) FILTER (alike < 5) AS at_risk_respondents,
    at_risk_respondents / respondents AS at_risk_share
FROM (SELECT *, count(*) OVER (PARTITION BY wave_name, {LABELS}) AS alike FROM ({VALID_RESPONDENTS}))
GROUP BY wave_name
"""
