"""DuckDB statements of the submission-metadata jobs, over the tables registered as views."""

from __future__ import annotations

from tabulo.plans.sql_parts import union_all

# Local clock written as 'yyyy/MM/dd h:mm:ss AM|PM GMT-3', three hours behind UTC.
_AT = "(try_strptime(submitted_text, '%Y/%m/%d %-I:%M:%S %p GMT-3') + INTERVAL 3 HOUR)"
_SUBMITTED_AT = f"timezone('UTC', {_AT})"


def _both(columns: str) -> str:
    return union_all(
        [f"SELECT DISTINCT '{k}' AS cohort, response_id, {columns} FROM {t}"
         for k, t in (("general", "general_responses"), ("research", "research_responses"))]
    )


SUBMISSION_TIME_PARSE_SQL = f"""
WITH b AS ({_both("submitted_text, ingested_at")}),
p AS (SELECT cohort, response_id, {_SUBMITTED_AT} AS submitted_at, ingested_at FROM b)
SELECT cohort, response_id, submitted_at,
       CAST(trunc((epoch_us(ingested_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT) AS ingest_lag_seconds
FROM p
"""

DAILY_SUBMISSIONS_BY_FORM_SQL = f"""
WITH b AS ({_both("form_id, submitted_text")})
SELECT form_id, CAST({_AT} - INTERVAL 3 HOUR AS DATE) AS day, CAST(count(*) AS BIGINT) AS responses
FROM b WHERE {_AT} IS NOT NULL GROUP BY ALL
"""

LATE_SUBMISSIONS_AFTER_CLOSE_SQL = f"""
WITH b AS ({_both("form_id, submitted_text")}),
p AS (SELECT cohort, response_id, form_id, {_SUBMITTED_AT} AS submitted_at FROM b)
SELECT cohort, response_id, p.form_id, submitted_at,
       (epoch_us(submitted_at) - epoch_us(f.closed_at)) / 3600000000.0 AS hours_late
FROM p JOIN forms f USING (form_id) WHERE submitted_at > f.closed_at
"""

LATEST_SUBMISSION_PER_RESPONDENT_SQL = f"""
WITH b AS ({_both("form_id, respondent_key, submitted_text")}),
p AS (SELECT *, {_SUBMITTED_AT} AS t FROM b)
SELECT cohort, respondent_key, response_id, form_id,
       CAST(count(*) OVER (PARTITION BY cohort, respondent_key) AS BIGINT) AS submissions
FROM p
QUALIFY row_number() OVER (PARTITION BY cohort, respondent_key ORDER BY t DESC NULLS LAST, response_id DESC) = 1
"""

RESPONDENT_RESUBMISSIONS_SQL = f"""
WITH b AS ({_both("form_id, respondent_key")})
SELECT cohort, respondent_key, CAST(count(*) AS BIGINT) AS submissions, CAST(count(DISTINCT form_id) AS BIGINT) AS forms
FROM b GROUP BY ALL HAVING count(*) >= 2
"""

GENERAL_RESPONSES_DEDUP_LOAD_SQL = """
SELECT DISTINCT response_id, form_id, respondent_key, submitted_text, ingested_at FROM general_responses
"""

SQL = {
    "submission_time_parse": SUBMISSION_TIME_PARSE_SQL,
    "daily_submissions_by_form": DAILY_SUBMISSIONS_BY_FORM_SQL,
    "late_submissions_after_close": LATE_SUBMISSIONS_AFTER_CLOSE_SQL,
    "latest_submission_per_respondent": LATEST_SUBMISSION_PER_RESPONDENT_SQL,
    "respondent_resubmissions": RESPONDENT_RESUBMISSIONS_SQL,
    "general_responses_dedup_load": GENERAL_RESPONSES_DEDUP_LOAD_SQL,
}
