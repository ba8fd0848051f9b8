"""DuckDB statements of the answer-feed jobs, over the tables registered as views."""

from __future__ import annotations

from tabulo.plans.sql_parts import CURRENT_ANSWERS, clean, pct
from tabulo.sources.tables import GENERAL_ANSWER_COLUMNS


def _coded(scales: str) -> str:
    return f"""
    SELECT c.*, (SELECT CAST(max(s.code) AS INTEGER) FROM scale_labels s
                 WHERE s.scale = c.scale AND s.label = {clean('c.answer')}) AS code
    FROM ({CURRENT_ANSWERS}) c WHERE c.scale IN ({scales})
"""


_ALL_CODED = f"""
    SELECT c.*, (SELECT CAST(max(s.code) AS INTEGER) FROM scale_labels s
                 WHERE s.scale = c.scale AND s.label = {clean('c.answer')}) AS code
    FROM ({CURRENT_ANSWERS}) c
"""

ANSWERS_CURRENT_UPSERT_SQL = """
SELECT response_id, form_id, question_id, revision, answer, answered_at, received_at
FROM (SELECT DISTINCT * FROM answers)
QUALIFY row_number() OVER (PARTITION BY response_id, question_id ORDER BY revision DESC) = 1
"""

ANSWERS_VALIDATION_QUARANTINE_SQL = """
WITH a AS (SELECT DISTINCT * FROM answers),
c AS (
    SELECT a.response_id, a.question_id, a.revision, a.form_id,
           CASE WHEN f.form_id IS NULL THEN 'unknown_form'
                WHEN q.question_id IS NULL THEN 'unknown_question'
                WHEN f.form_kind <> q.form_kind THEN 'wrong_form_kind'
                WHEN a.answered_at < f.opened_at THEN 'before_open' END AS reason
    FROM a LEFT JOIN forms f ON a.form_id = f.form_id LEFT JOIN questions q ON a.question_id = q.question_id
)
SELECT * FROM c WHERE reason IS NOT NULL
"""

ANSWER_TEXT_CLEAN_SQL = f"""
SELECT response_id, question_id, revision, {clean('answer')} AS answer_clean
FROM (SELECT DISTINCT response_id, question_id, revision, answer FROM answers)
"""

_LIKERT_CODED = _coded("'likert'")
_YES_NO_CODED = _coded("'yes_no'")
LIKERT_ENCODE_FEED_SQL = f"SELECT response_id, form_id, question_id, alias, code FROM ({_LIKERT_CODED})"
YES_NO_ENCODE_FEED_SQL = f"SELECT response_id, form_id, question_id, alias, code FROM ({_YES_NO_CODED})"

FEED_QUESTION_FREQUENCY_SQL = f"""
WITH n AS (SELECT form_id, question_id, {clean('answer')} AS value, count(*) AS n FROM ({CURRENT_ANSWERS}) GROUP BY ALL)
SELECT form_id, question_id, value, CAST(n AS BIGINT) AS count,
       {pct('n', 'sum(n) OVER (PARTITION BY form_id, question_id)')} AS percent
FROM n
"""


def _feed_two_way(kind: str, row: str, row_value: str, col: str) -> str:
    return f"""
WITH c AS ({_ALL_CODED}),
p AS (SELECT response_id,
             max(CASE WHEN alias = '{row}' THEN {row_value} END) AS r,
             max(CASE WHEN alias = '{col}' THEN code END) AS k
      FROM c WHERE form_kind = '{kind}' AND question_kind = '{kind}' GROUP BY response_id),
n AS (SELECT r, k, count(*) AS n FROM p WHERE r IS NOT NULL AND k IS NOT NULL GROUP BY r, k)
SELECT r AS row_value, k AS col_value, CAST(n AS BIGINT) AS count,
       {pct('n', 'sum(n) OVER (PARTITION BY r)')} AS percent
FROM n
"""


FEED_LAB_BENEFIT_BY_PARTICIPATION_SQL = _feed_two_way("general", "in_lab", "code", "lab_helps")
FEED_QUIT_INTENT_BY_ROLE_SQL = _feed_two_way("research", "role", clean("answer"), "thought_quitting")

FEED_COHORT_COMPARE_LAB_HELPS_SQL = f"""
WITH c AS ({_coded("'likert'")}),
n AS (SELECT form_kind, code AS level, count(*) AS n FROM c WHERE alias = 'lab_helps' AND code IS NOT NULL GROUP BY ALL),
p AS (SELECT form_kind, level, n, {pct('n', 'sum(n) OVER (PARTITION BY form_kind)')} AS p FROM n),
g AS (SELECT * FROM p WHERE form_kind = 'general'), r AS (SELECT * FROM p WHERE form_kind = 'research')
SELECT coalesce(g.level, r.level) AS level,
       CAST(coalesce(g.n, 0) AS BIGINT) AS general_count, coalesce(g.p, 0.0) AS general_percent,
       CAST(coalesce(r.n, 0) AS BIGINT) AS research_count, coalesce(r.p, 0.0) AS research_percent
FROM g FULL OUTER JOIN r ON g.level = r.level
"""

FEED_RESPONSES_WIDE_GENERAL_SQL = f"""
SELECT response_id, max(form_id) AS form_id,
       {", ".join(f"max(CASE WHEN alias = '{a}' THEN answer END) AS {a}" for a in GENERAL_ANSWER_COLUMNS)}
FROM ({CURRENT_ANSWERS}) WHERE form_kind = 'general' AND question_kind = 'general'
GROUP BY response_id
"""

FEED_UNMAPPED_AUDIT_SQL = f"""
SELECT form_id, question_id, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS unmapped
FROM ({_coded("'likert', 'yes_no'")}) GROUP BY ALL
"""

WAVE_TREND_LIKERT_SQL = f"""
WITH n AS (SELECT form_kind, wave, alias, code AS level, count(*) AS n FROM ({_coded("'likert'")})
           WHERE code IS NOT NULL GROUP BY ALL)
SELECT form_kind, wave, alias, level, CAST(n AS BIGINT) AS count,
       {pct('n', 'sum(n) OVER (PARTITION BY form_kind, wave, alias)')} AS percent
FROM n
"""

UNRECOGNISED_LABELS_BY_QUESTION_SQL = f"""
SELECT question_id, alias, {clean('answer')} AS value, CAST(count(*) AS BIGINT) AS count
FROM ({_coded("'likert', 'yes_no'")})
WHERE {clean('answer')} IS NOT NULL AND code IS NULL GROUP BY ALL
"""

RESPONSE_COMPLETENESS_SQL = f"""
WITH p AS (SELECT response_id, max(form_id) AS form_id,
                  CAST(count(*) FILTER (WHERE {clean('answer')} IS NOT NULL AND {clean('answer')} <> '') AS INTEGER)
                  AS answered
           FROM ({CURRENT_ANSWERS}) GROUP BY response_id),
e AS (SELECT form_kind, CAST(count(*) AS INTEGER) AS expected FROM questions GROUP BY form_kind)
SELECT p.response_id, p.form_id, coalesce(e.expected, 0) AS expected, p.answered,
       p.answered = coalesce(e.expected, 0) AS complete
FROM p JOIN forms f USING (form_id) LEFT JOIN e ON e.form_kind = f.form_kind
"""

RESPONSES_PER_FORM_AND_DAY_SQL = f"""
WITH p AS (SELECT response_id, max(form_id) AS form_id, max(answered_at) AS t FROM ({CURRENT_ANSWERS})
           GROUP BY response_id)
SELECT form_id, CAST(timezone('UTC', t) AS DATE) AS day, CAST(count(*) AS BIGINT) AS responses
FROM p GROUP BY ALL
"""

SQL = {
    "answers_current_upsert": ANSWERS_CURRENT_UPSERT_SQL,
    "answers_validation_quarantine": ANSWERS_VALIDATION_QUARANTINE_SQL,
    "answer_text_clean": ANSWER_TEXT_CLEAN_SQL,
    "likert_encode_feed": LIKERT_ENCODE_FEED_SQL,
    "yes_no_encode_feed": YES_NO_ENCODE_FEED_SQL,
    "feed_question_frequency": FEED_QUESTION_FREQUENCY_SQL,
    "feed_lab_benefit_by_participation": FEED_LAB_BENEFIT_BY_PARTICIPATION_SQL,
    "feed_quit_intent_by_role": FEED_QUIT_INTENT_BY_ROLE_SQL,
    "feed_cohort_compare_lab_helps": FEED_COHORT_COMPARE_LAB_HELPS_SQL,
    "feed_responses_wide_general": FEED_RESPONSES_WIDE_GENERAL_SQL,
    "feed_unmapped_audit": FEED_UNMAPPED_AUDIT_SQL,
    "wave_trend_likert": WAVE_TREND_LIKERT_SQL,
    "unrecognised_labels_by_question": UNRECOGNISED_LABELS_BY_QUESTION_SQL,
    "response_completeness": RESPONSE_COMPLETENESS_SQL,
    "responses_per_form_and_day": RESPONSES_PER_FORM_AND_DAY_SQL,
    "answer_stream_current_frequency": FEED_QUESTION_FREQUENCY_SQL,
}
