"""DuckDB statements of the deeper looks, over the tables registered as views."""

from __future__ import annotations

from tabulo.plans.codebook import LIKERT_COLUMNS
from tabulo.plans.sql_parts import clean, code, pct, union_all


def _likert(extra: str) -> str:
    """(cohort, response_id, question, code) of every Likert answer, with ``extra`` columns."""
    return union_all(
        [
            f"SELECT '{k}' AS cohort, response_id, '{q}' AS question, {code(q, 'likert')} AS code{extra} "
            f"FROM (SELECT DISTINCT response_id, form_id, age_band, {q} FROM {k}_responses)"
            for k, columns in LIKERT_COLUMNS.items()
            for q in columns
        ]
    )


PERCEPTION_SUBTOTALS_SQL = f"""
WITH l AS (SELECT * FROM ({_likert(f", form_id, {clean('age_band')} AS age_band")}) JOIN forms USING (form_id) WHERE code IS NOT NULL)
SELECT cohort, question,
       concat_ws(',', CASE WHEN grouping(campus) = 0 THEN 'campus' END, CASE WHEN grouping(wave) = 0 THEN 'wave' END,
                 CASE WHEN grouping(age_band) = 0 THEN 'age_band' END) AS grouped_by,
       campus, wave, age_band, count(*) AS responses, avg(code) AS mean_code,
       {pct("count(*) FILTER (code >= 4)", "count(*)")} AS agree_percent
FROM l GROUP BY cohort, question, CUBE (campus, wave, age_band)
"""

LIKERT_SCALE_RELIABILITY_SQL = f"""
WITH l AS (
    SELECT cohort, response_id, question,
           CASE WHEN question IN ('finance_hard', 'finance_affects', 'lacks_time') THEN 6 - code ELSE code END AS code
    FROM ({_likert("")})
), whole AS (
    SELECT *, sum(code) OVER (PARTITION BY cohort, response_id) AS total FROM l
    QUALIFY count(code) OVER (PARTITION BY cohort, response_id) = 8
), items AS (
    SELECT cohort, question, count(*) AS responses, var_samp(code) AS v, var_samp(total) AS t, var_samp(total - code) AS r,
           CASE WHEN var_samp(code) > 0 AND var_samp(total - code) > 0 THEN corr(code, total - code) END AS rest_correlation
    FROM whole GROUP BY ALL
)
SELECT cohort, question, responses,
       CASE WHEN t > 0 THEN 8.0 / 7 * (1 - sum(v) OVER k / t) END AS alpha,
       CASE WHEN r > 0 THEN 7.0 / 6 * (1 - (sum(v) OVER k - v) / r) END AS alpha_without,
       rest_correlation
FROM items WINDOW k AS (PARTITION BY cohort)
"""

_QUESTIONS = {q: "likert" for q in ("feels_welcomed", "env_welcoming", "keeps_up", "finance_affects", "lab_helps", "job_ready")}
_QUESTIONS["may_switch"] = "yes_no"
_CODED = union_all(
    [
        f"SELECT '{q}' AS question, {code('in_lab', 'yes_no')} AS member, {code(q, s)} AS code, row({clean('age_band')}, "
        f"{code('school_base', 'likert')}, {code('finance_hard', 'likert')}, {code('works_outside', 'yes_no')}) AS background "
        f"FROM (SELECT DISTINCT * FROM general_responses)"
        for q, s in _QUESTIONS.items()
    ]
)

LAB_MEMBER_ADJUSTED_DIFFERENCES_SQL = f"""
WITH c AS (SELECT * FROM ({_CODED}) WHERE member IS NOT NULL AND code IS NOT NULL),
m AS (
    SELECT *, avg(code) FILTER (member = 0) OVER (PARTITION BY question, CAST(background AS VARCHAR)) AS like_them FROM c
)
SELECT question, count(*) FILTER (member = 1) AS members, count(*) FILTER (member = 0) AS others,
       count(like_them) FILTER (member = 1) AS matched_members,
       avg(code) FILTER (member = 1) - avg(code) FILTER (member = 0) AS difference,
       avg(code - like_them) FILTER (member = 1) AS adjusted_difference
FROM m GROUP BY question HAVING members > 0 AND others > 0
"""

SQL = {
    "perception_subtotals": PERCEPTION_SUBTOTALS_SQL,
    "likert_scale_reliability": LIKERT_SCALE_RELIABILITY_SQL,
    "lab_member_adjusted_differences": LAB_MEMBER_ADJUSTED_DIFFERENCES_SQL,
}
