"""DuckDB statements of the follow-up jobs, over the tables registered as views."""

from __future__ import annotations

from tabulo.plans.sql_parts import code
from tabulo.plans.submissions_sql import _SUBMITTED_AT

_BEFORE = {"in_lab": "yes_no", "may_switch": "yes_no", "finance_affects": "likert", "feels_welcomed": "likert", "lab_helps": "likert"}

RESEARCH_BEFORE_AFTER_SQL = f"""
WITH g AS (
    SELECT DISTINCT response_id, respondent_key, {_SUBMITTED_AT} AS at, {", ".join(_BEFORE)} FROM general_responses
), r AS (
    SELECT DISTINCT response_id, respondent_key, {_SUBMITTED_AT} AS at, lab_helps FROM research_responses
), pairs AS (
    SELECT r.response_id, r.lab_helps AS after, r.at AS r_at, g.response_id AS general_response_id, g.at AS g_at,
           {", ".join(f"g.{q}" for q in _BEFORE)}
    FROM r LEFT JOIN g ON r.respondent_key = g.respondent_key AND g.at < r.at
    QUALIFY row_number() OVER (PARTITION BY r.response_id ORDER BY g.at DESC NULLS LAST, g.response_id DESC) = 1
)
SELECT response_id, general_response_id,
       CAST((epoch_us(r_at) - epoch_us(g_at)) // 1000000 AS BIGINT) AS seconds_between,
       {", ".join(f"{code(q, s)} AS {q}_before" for q, s in _BEFORE.items())},
       {code("after", "likert")} AS lab_helps_after
FROM pairs
"""

QUESTION_DROPOFF_SQL = """
WITH known AS (
    SELECT a.response_id, a.form_id, f.form_kind, q.position, a.answered_at
    FROM answers a JOIN forms f USING (form_id) JOIN questions q ON q.question_id = a.question_id AND q.form_kind = f.form_kind
), subjects AS (
    SELECT form_kind, max(position) AS furthest, max(answered_at) AS last_at FROM known GROUP BY form_kind, form_id, response_id
), judged AS (
    SELECT form_kind, furthest,
           last_at <= (SELECT max(answered_at) FROM known) - INTERVAL 24 HOUR
           AND furthest < (SELECT max(position) FROM questions q WHERE q.form_kind = s.form_kind) AS ended
    FROM subjects s
), counted AS (
    SELECT q.question_id, q.form_kind, q.position, q.alias, count(*) AS reached,
           count(*) FILTER (furthest = q.position AND ended) AS gave_up
    FROM questions q JOIN judged j ON j.form_kind = q.form_kind AND j.furthest >= q.position GROUP BY ALL
)
SELECT question_id, form_kind, position, alias, reached, gave_up,
       product(1 - gave_up / reached) OVER (PARTITION BY form_kind ORDER BY position) AS remaining
FROM counted
"""

SQL = {"research_before_after": RESEARCH_BEFORE_AFTER_SQL, "question_dropoff": QUESTION_DROPOFF_SQL}
