"""DuckDB statements of the motivation-study jobs, over the tables registered as views."""

from __future__ import annotations

from tabulo.plans.sql_parts import clean, code, pct, union_all
from tabulo.sources.tables import ANSWER_COLUMNS, GENERAL, RESEARCH

_LIKERT = {
    GENERAL: ("school_base", "feels_welcomed", "finance_hard", "env_welcoming", "keeps_up", "finance_affects",
              "lab_helps", "job_ready"),
    RESEARCH: ("lab_helps", "career_growth", "grant_covers", "well_advised", "lacks_time", "soft_skills",
               "recognition", "reduces_dropout"),
}
_TABLE = {GENERAL: "general_responses", RESEARCH: "research_responses"}
_CODED = {
    GENERAL: {"in_lab": "yes_no", "lab_helps": "likert", "finance_affects": "likert", "may_switch": "yes_no",
              "feels_welcomed": "likert"},
    RESEARCH: {"lacks_time": "likert", "thought_quitting": "yes_no", "well_advised": "likert",
               "recommended": "yes_no", "recognition": "likert", "lab_helps": "likert"},
}


def _encoded(cohort: str) -> str:
    cols = ", ".join(f"{code(c, s)} AS {c}_code" for c, s in _CODED[cohort].items())
    raw = ", ".join(dict.fromkeys([*_CODED[cohort], "role"] if cohort == RESEARCH else _CODED[cohort]))
    role = f", {clean('role')} AS role_clean" if cohort == RESEARCH else ""
    return f"SELECT response_id, form_id, {raw}, {cols}{role} FROM (SELECT DISTINCT * FROM {_TABLE[cohort]})"


GENERAL_RESPONSES_ENCODE_SQL = f"""
SELECT response_id, form_id, in_lab_code, lab_helps_code, finance_affects_code, may_switch_code, feels_welcomed_code
FROM ({_encoded(GENERAL)})
"""

RESEARCH_RESPONSES_ENCODE_SQL = f"""
SELECT response_id, form_id, role_clean, lacks_time_code, thought_quitting_code, well_advised_code,
       recommended_code, recognition_code, lab_helps_code
FROM ({_encoded(RESEARCH)})
"""

ROLE_CATEGORY_DERIVE_SQL = f"""
SELECT DISTINCT response_id, {clean('role')} AS role_clean FROM research_responses
"""

ENCODING_UNMAPPED_AUDIT_SQL = union_all(
    [
        f"SELECT '{cohort}' AS cohort, '{c}' AS question, CAST(count(*) FILTER (WHERE {c}_code IS NULL) AS BIGINT) "
        f"AS unmapped FROM ({_encoded(cohort)})"
        for cohort in (GENERAL, RESEARCH)
        for c in _CODED[cohort]
    ]
)


def _two_way(cohort: str, row: str, col: str) -> str:
    return f"""
WITH e AS ({_encoded(cohort)}),
k AS (SELECT {row} AS r, {col} AS c FROM e WHERE {row} IS NOT NULL AND {col} IS NOT NULL),
n AS (SELECT r, c, count(*) AS n FROM k GROUP BY r, c)
SELECT r AS row_value, c AS col_value, CAST(n AS BIGINT) AS count, {pct('n', 'sum(n) OVER (PARTITION BY r)')} AS percent
FROM n
"""


LAB_BENEFIT_BY_PARTICIPATION_SQL = _two_way(GENERAL, "in_lab_code", "lab_helps_code")
FINANCE_BY_SWITCH_INTENT_SQL = _two_way(GENERAL, "may_switch_code", "finance_affects_code")
WELCOME_BY_SWITCH_INTENT_SQL = _two_way(GENERAL, "may_switch_code", "feels_welcomed_code")
TIME_PRESSURE_BY_QUIT_INTENT_SQL = _two_way(RESEARCH, "thought_quitting_code", "lacks_time_code")
ADVISING_BY_RECOMMENDATION_SQL = _two_way(RESEARCH, "recommended_code", "well_advised_code")
RECOGNITION_BY_RECOMMENDATION_SQL = _two_way(RESEARCH, "recommended_code", "recognition_code")
QUIT_INTENT_BY_ROLE_SQL = _two_way(RESEARCH, "role_clean", "thought_quitting_code")

CROSSTAB_COUNTS_WIDE_SQL = f"""
WITH e AS ({_encoded(GENERAL)}),
k AS (SELECT in_lab_code, lab_helps_code AS l FROM e WHERE in_lab_code IS NOT NULL AND lab_helps_code IS NOT NULL)
SELECT in_lab_code, {", ".join(f"CAST(count(*) FILTER (WHERE l = {i}) AS BIGINT) AS level_{i}" for i in range(1, 6))}
FROM k GROUP BY in_lab_code
"""

CROSSTAB_ROW_PERCENT_WIDE_SQL = f"""
WITH e AS ({_encoded(RESEARCH)}),
k AS (SELECT recommended_code, well_advised_code AS l FROM e
      WHERE recommended_code IS NOT NULL AND well_advised_code IS NOT NULL)
SELECT recommended_code, {", ".join(f"{pct(f'count(*) FILTER (WHERE l = {i})', 'count(*)')} AS level_{i}" for i in range(1, 6))}
FROM k GROUP BY recommended_code
"""

_REPORT_FREQ = {
    GENERAL: ("in_lab", "lab_helps", "finance_affects", "may_switch", "feels_welcomed"),
    RESEARCH: ("lacks_time", "thought_quitting", "well_advised", "recommended", "recognition", "role"),
}
_REPORT_PAIRS = (
    (GENERAL, "in_lab", "lab_helps"),
    (GENERAL, "may_switch", "finance_affects"),
    (GENERAL, "may_switch", "feels_welcomed"),
    (RESEARCH, "thought_quitting", "lacks_time"),
    (RESEARCH, "recommended", "well_advised"),
    (RESEARCH, "recommended", "recognition"),
    (RESEARCH, "role", "thought_quitting"),
)


def _derived(q: str) -> str:
    return "role_clean" if q == "role" else f"CAST({q}_code AS VARCHAR)"


_REPORT_ENTRIES = union_all(
    [
        f"SELECT '{k}' AS cohort, 'frequency' AS kind, '{q}' AS row_question, CAST(NULL AS VARCHAR) AS col_question, "
        f"{clean(q)} AS row_value, CAST(NULL AS VARCHAR) AS col_value FROM ({_encoded(k)})"
        for k, qs in _REPORT_FREQ.items()
        for q in qs
    ]
    + [
        f"SELECT '{k}', 'crosstab', '{r}', '{c}', {_derived(r)}, {_derived(c)} FROM ({_encoded(k)}) "
        f"WHERE {_derived(r)} IS NOT NULL AND {_derived(c)} IS NOT NULL"
        for k, r, c in _REPORT_PAIRS
    ]
)

MOTIVATION_SURVEY_REPORT_SQL = f"""
WITH e AS ({_REPORT_ENTRIES}),
n AS (SELECT cohort, kind, row_question, col_question, row_value, col_value, count(*) AS n FROM e
      GROUP BY ALL)
SELECT cohort, kind, row_question, col_question, row_value, col_value, CAST(n AS BIGINT) AS count,
       {pct('n', "sum(n) OVER (PARTITION BY cohort, kind, row_question, col_question, CASE WHEN kind = 'crosstab' THEN row_value END)")} AS percent
FROM n
"""


def _coded_lab_helps(cohort: str) -> str:
    return f"SELECT response_id, form_id, {code('lab_helps', 'likert')} AS level FROM (SELECT DISTINCT * FROM {_TABLE[cohort]})"


LAB_HELPS_COHORT_COMPARE_SQL = f"""
WITH g AS (SELECT level, count(*) AS n FROM ({_coded_lab_helps(GENERAL)}) WHERE level IS NOT NULL GROUP BY level),
r AS (SELECT level, count(*) AS n FROM ({_coded_lab_helps(RESEARCH)}) WHERE level IS NOT NULL GROUP BY level),
gp AS (SELECT level, n, {pct('n', 'sum(n) OVER ()')} AS p FROM g),
rp AS (SELECT level, n, {pct('n', 'sum(n) OVER ()')} AS p FROM r)
SELECT coalesce(gp.level, rp.level) AS level,
       CAST(coalesce(gp.n, 0) AS BIGINT) AS general_count, coalesce(gp.p, 0.0) AS general_percent,
       CAST(coalesce(rp.n, 0) AS BIGINT) AS research_count, coalesce(rp.p, 0.0) AS research_percent
FROM gp FULL OUTER JOIN rp ON gp.level = rp.level
"""

COHORT_COMPARE_BY_WAVE_SQL = f"""
WITH g AS (SELECT f.wave, level, count(*) AS n FROM ({_coded_lab_helps(GENERAL)}) x JOIN forms f USING (form_id)
           WHERE level IS NOT NULL GROUP BY ALL),
r AS (SELECT f.wave, level, count(*) AS n FROM ({_coded_lab_helps(RESEARCH)}) x JOIN forms f USING (form_id)
      WHERE level IS NOT NULL GROUP BY ALL),
gp AS (SELECT wave, level, n, {pct('n', 'sum(n) OVER (PARTITION BY wave)')} AS p FROM g),
rp AS (SELECT wave, level, n, {pct('n', 'sum(n) OVER (PARTITION BY wave)')} AS p FROM r)
SELECT coalesce(gp.wave, rp.wave) AS wave, coalesce(gp.level, rp.level) AS level,
       CAST(coalesce(gp.n, 0) AS BIGINT) AS general_count, coalesce(gp.p, 0.0) AS general_percent,
       CAST(coalesce(rp.n, 0) AS BIGINT) AS research_count, coalesce(rp.p, 0.0) AS research_percent
FROM gp FULL OUTER JOIN rp ON gp.wave = rp.wave AND gp.level = rp.level
"""

CAMPUS_COMPARE_LAB_HELPS_SQL = f"""
WITH g AS (SELECT f.campus, level, count(*) AS n FROM ({_coded_lab_helps(GENERAL)}) x JOIN forms f USING (form_id)
           WHERE level IS NOT NULL GROUP BY ALL)
SELECT campus, level, CAST(n AS BIGINT) AS count, {pct('n', 'sum(n) OVER (PARTITION BY campus)')} AS percent FROM g
"""

_LIKERT_LONG = union_all(
    [
        f"SELECT '{k}' AS cohort, '{c}' AS question, {code(c, 'likert')} AS level FROM (SELECT DISTINCT * FROM {_TABLE[k]})"
        for k, cols in _LIKERT.items()
        for c in cols
    ]
)

LIKERT_DISTRIBUTION_SQL = f"""
SELECT cohort, question, level, CAST(count(*) AS BIGINT) AS count FROM ({_LIKERT_LONG})
WHERE level IS NOT NULL GROUP BY ALL
"""

LIKERT_VALID_PERCENT_SQL = f"""
WITH n AS (SELECT cohort, question, level, count(*) AS n FROM ({_LIKERT_LONG}) WHERE level IS NOT NULL GROUP BY ALL)
SELECT cohort, question, level, CAST(n AS BIGINT) AS count,
       {pct('n', 'sum(n) OVER (PARTITION BY cohort, question)')} AS percent
FROM n
"""


LIKERT_AGREEMENT_SUMMARY_SQL = f"""
WITH c AS (
    SELECT cohort, question, count(*) AS valid, count(*) FILTER (WHERE level >= 4) AS agree,
           count(*) FILTER (WHERE level = 3) AS neutral, count(*) FILTER (WHERE level <= 2) AS disagree
    FROM ({_LIKERT_LONG}) WHERE level IS NOT NULL GROUP BY ALL
)
SELECT cohort, question, CAST(valid AS BIGINT) AS valid, CAST(agree AS BIGINT) AS agree,
       CAST(neutral AS BIGINT) AS neutral, CAST(disagree AS BIGINT) AS disagree,
       {pct('agree', 'valid')} AS agree_percent, {pct('neutral', 'valid')} AS neutral_percent,
       {pct('disagree', 'valid')} AS disagree_percent, {pct('agree - disagree', 'valid')} AS net_percent
FROM c
"""


def _frequency(cohort: str, dropna: bool) -> str:
    cols = [c for c in ANSWER_COLUMNS[cohort] if c != "comment"]
    long = union_all(
        [f"SELECT '{c}' AS question, {clean(c)} AS value FROM (SELECT DISTINCT * FROM {_TABLE[cohort]})" for c in cols]
    )
    where = "WHERE value IS NOT NULL" if dropna else ""
    return f"""
WITH n AS (SELECT question, value, count(*) AS n FROM ({long}) {where} GROUP BY ALL)
SELECT question, value, CAST(n AS BIGINT) AS count, {pct('n', 'sum(n) OVER (PARTITION BY question)')} AS percent FROM n
"""


GENERAL_FREQUENCY_TABLES_SQL = _frequency(GENERAL, False)
GENERAL_FREQUENCY_TABLES_DROPNA_SQL = _frequency(GENERAL, True)
RESEARCH_FREQUENCY_TABLES_SQL = _frequency(RESEARCH, False)

FREQUENCY_BY_COUNT_ORDER_SQL = f"""
WITH n AS (SELECT {clean('activities')} AS value, count(*) AS n FROM (SELECT DISTINCT * FROM research_responses)
           GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS position, value,
       CAST(n AS BIGINT) AS count, {pct('n', 'sum(n) OVER ()')} AS percent
FROM n
"""

WIDE_ANSWERS_MELT_SQL = union_all(
    [
        f"SELECT '{k}' AS cohort, response_id, form_id, '{c}' AS question, {c} AS answer "
        f"FROM (SELECT DISTINCT * FROM {_TABLE[k]})"
        for k in (GENERAL, RESEARCH)
        for c in ANSWER_COLUMNS[k]
    ]
)

LIKERT_MEAN_BY_PARTICIPATION_SQL = f"""
WITH e AS ({_encoded(GENERAL)})
SELECT in_lab_code, CAST(count(*) AS BIGINT) AS responses, avg(lab_helps_code) AS mean_level,
       stddev_samp(lab_helps_code) AS sd_level
FROM e WHERE in_lab_code IS NOT NULL AND lab_helps_code IS NOT NULL GROUP BY in_lab_code
"""

ACTIVITIES_MULTISELECT_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, {clean('activities')} AS a FROM research_responses),
t AS (SELECT count(*) AS total FROM r WHERE a IS NOT NULL),
l AS (SELECT DISTINCT response_id, {clean('p')} AS activity FROM r, unnest(string_split(a, ';')) AS u(p)
      WHERE a IS NOT NULL),
n AS (SELECT activity, count(*) AS n FROM l WHERE activity <> '' GROUP BY activity)
SELECT activity, CAST(n AS BIGINT) AS respondents, {pct('n', '(SELECT total FROM t)')} AS percent FROM n
"""

SQL = {
    "general_responses_encode": GENERAL_RESPONSES_ENCODE_SQL,
    "research_responses_encode": RESEARCH_RESPONSES_ENCODE_SQL,
    "role_category_derive": ROLE_CATEGORY_DERIVE_SQL,
    "encoding_unmapped_audit": ENCODING_UNMAPPED_AUDIT_SQL,
    "lab_benefit_by_participation": LAB_BENEFIT_BY_PARTICIPATION_SQL,
    "finance_by_switch_intent": FINANCE_BY_SWITCH_INTENT_SQL,
    "welcome_by_switch_intent": WELCOME_BY_SWITCH_INTENT_SQL,
    "time_pressure_by_quit_intent": TIME_PRESSURE_BY_QUIT_INTENT_SQL,
    "advising_by_recommendation": ADVISING_BY_RECOMMENDATION_SQL,
    "recognition_by_recommendation": RECOGNITION_BY_RECOMMENDATION_SQL,
    "quit_intent_by_role": QUIT_INTENT_BY_ROLE_SQL,
    "crosstab_counts_wide": CROSSTAB_COUNTS_WIDE_SQL,
    "crosstab_row_percent_wide": CROSSTAB_ROW_PERCENT_WIDE_SQL,
    "motivation_survey_report": MOTIVATION_SURVEY_REPORT_SQL,
    "lab_helps_cohort_compare": LAB_HELPS_COHORT_COMPARE_SQL,
    "cohort_compare_by_wave": COHORT_COMPARE_BY_WAVE_SQL,
    "campus_compare_lab_helps": CAMPUS_COMPARE_LAB_HELPS_SQL,
    "likert_distribution": LIKERT_DISTRIBUTION_SQL,
    "likert_valid_percent": LIKERT_VALID_PERCENT_SQL,
    "likert_agreement_summary": LIKERT_AGREEMENT_SUMMARY_SQL,
    "general_frequency_tables": GENERAL_FREQUENCY_TABLES_SQL,
    "general_frequency_tables_dropna": GENERAL_FREQUENCY_TABLES_DROPNA_SQL,
    "research_frequency_tables": RESEARCH_FREQUENCY_TABLES_SQL,
    "frequency_by_count_order": FREQUENCY_BY_COUNT_ORDER_SQL,
    "wide_answers_melt": WIDE_ANSWERS_MELT_SQL,
}
