"""The DuckDB statement of the reminders, over the tables registered as views."""

UNFINISHED_RESPONSE_REMINDERS_SQL = """
WITH a AS (
    SELECT DISTINCT response_id, form_id, question_id, answered_at, f.form_kind, f.closed_at
    FROM answers JOIN forms f USING (form_id) JOIN questions q USING (question_id, form_kind)
    WHERE received_at <= answered_at + INTERVAL 24 HOUR
), silent AS (
    SELECT DISTINCT response_id, form_id, form_kind, closed_at, answered_at AS t FROM a
    WHERE NOT EXISTS (
        FROM a n WHERE n.response_id = a.response_id AND n.form_id = a.form_id
        AND n.answered_at > a.answered_at AND n.answered_at <= a.answered_at + INTERVAL 24 HOUR)
)
SELECT s.response_id, s.form_id, t AS last_answered_at, t + INTERVAL 24 HOUR AS due_at,
       CAST((SELECT count(*) FROM questions q WHERE q.form_kind = s.form_kind) - count(DISTINCT a.question_id) AS INTEGER) AS missing
FROM silent s JOIN a ON a.response_id = s.response_id AND a.form_id = s.form_id AND a.answered_at <= t
WHERE t + INTERVAL 24 HOUR <= s.closed_at
GROUP BY s.response_id, s.form_id, s.form_kind, t HAVING missing > 0
"""

SQL = {"unfinished_response_reminders": UNFINISHED_RESPONSE_REMINDERS_SQL}
