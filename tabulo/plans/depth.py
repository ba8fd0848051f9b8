"""Deeper looks at both cohorts: subtotals, certainty, reliability of the scales, and fair comparisons."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numbers import pct
from tabulo.functions.text import clean
from tabulo.operators.encode import LIKERT, YES_NO
from tabulo.operators.intervals import share_intervals
from tabulo.operators.report import CROSSTAB, FREQUENCY, REPORT_COLUMNS, survey_report
from tabulo.plans.codebook import LIKERT_COLUMNS, REPORT_FREQUENCIES, REPORT_PAIRS, derived_name, encoded_responses
from tabulo.plans.motivation import cohort_entries
from tabulo.plans.perceptions import coded_answers
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import GENERAL, RESEARCH, table

GROUPINGS = ("campus", "wave", "age_band")

# Questions worded against the others: agreeing is the less favourable answer.
REVERSED = ("finance_hard", "finance_affects", "lacks_time")

BACKGROUND = {"school_base": LIKERT, "finance_hard": LIKERT, "works_outside": YES_NO}
ADJUSTED_QUESTIONS = {
    "feels_welcomed": LIKERT,
    "env_welcoming": LIKERT,
    "keeps_up": LIKERT,
    "finance_affects": LIKERT,
    "lab_helps": LIKERT,
    "job_ready": LIKERT,
    "may_switch": YES_NO,
}


def _long(df: DataFrame, questions: tuple[str, ...] | list[str], keep: list) -> DataFrame:
    """One row per response and question with a code."""
    entries = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("code")) for q in questions])
    return df.select(*keep, F.inline(entries)).where("code IS NOT NULL")


def perception_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Every Likert question of both cohorts by campus, wave and age band, with all subtotals.

    ``grouped_by`` names the columns that a row is split by; the others are null there. The
    responses are counted once, and the cube adds up these counts.
    """
    forms = table(spark, root, "forms").select("form_id", "campus", "wave")
    parts = []
    for cohort, questions in LIKERT_COLUMNS.items():
        df = coded_answers(spark, root, cohort, dict.fromkeys(questions, LIKERT), ("form_id", "age_band")).join(forms, "form_id")
        parts.append(_long(df, questions, [F.lit(cohort).alias("cohort"), "campus", "wave", clean("age_band").alias("age_band")]))
    cells = reduce(DataFrame.unionByName, parts).groupBy("cohort", "question", *GROUPINGS).agg(
        F.count("*").alias("n"), F.sum("code").alias("codes"), F.count_if(F.col("code") >= 4).alias("agree")
    )
    subsets = [[g for i, g in enumerate(GROUPINGS) if chosen >> i & 1] for chosen in range(1 << len(GROUPINGS))]
    keys = [F.col("cohort"), F.col("question")]
    sets = [[*keys, *[F.col(g) for g in subset]] for subset in subsets]
    named = [F.when(F.grouping(g) == 0, F.lit(g)) for g in GROUPINGS]
    cube = cells.groupingSets(sets, *keys, *[F.col(g) for g in GROUPINGS]).agg(
        F.concat_ws(",", *named).alias("grouped_by"), F.sum("n").alias("responses"), F.sum("codes").alias("codes"), F.sum("agree").alias("agree")
    )
    mean = F.col("codes") / F.col("responses")
    return cube.select(
        "cohort", "question", "grouped_by", *GROUPINGS, "responses", mean.alias("mean_code"), pct("agree", "responses").alias("agree_percent")
    )


def _answers_by_person(df: DataFrame, cohort: str) -> DataFrame:
    """The answers that the report shows, per person: equal ones as one row, ``times`` their number.

    A person's rows share a partition. They are moved while a response is still one row, not one
    per table of the report, and merged first, so a key that very many responses share brings
    only its different answers. Each row is unpivoted into several there, so they get twice the
    usual number of partitions.
    """
    partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = dict.fromkeys([*REPORT_FREQUENCIES[cohort], *[q for c, *pair in REPORT_PAIRS if c == cohort for q in pair]])
    answers = [*[clean(q).alias(q) for q in asked], *[derived_name(cohort, q) for q in asked]]
    return df.groupBy("respondent_key", *answers).agg(F.count("*").alias("times")).repartition(partitions, "respondent_key")


def survey_report_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The two-cohort report with a 95 % interval for every percentage; written to a folder.

    People who answered more than once count as one draw each.
    """
    cohorts = {c: encoded_responses(spark, root, c, extra=("respondent_key",)) for c in (GENERAL, RESEARCH)}
    own = [cohort_entries(_answers_by_person(df, c), c, ("respondent_key", "times")) for c, df in cohorts.items()]
    counted = reduce(DataFrame.unionByName, own).where(
        (F.col("kind") == FREQUENCY) | (F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
    )
    # A frequency is a share of its question, a cell of a two-way table one of its row.
    counted = counted.withColumn("row", F.when(F.col("kind") == CROSSTAB, F.col("row_value")))
    base = ["cohort", "kind", "row_question", "col_question", "row"]
    intervals = share_intervals(counted, base, ["row_value", "col_value"], "respondent_key", times="times").drop("row")
    keys = [c for c in REPORT_COLUMNS if c not in ("count", "percent")]
    renamed = intervals.select(*[F.col(k).alias(f"_{k}") for k in keys], "people", "low", "high")
    report = survey_report([cohort_entries(df, c) for c, df in cohorts.items()])
    same = reduce(lambda a, b: a & b, [report[k].eqNullSafe(renamed[f"_{k}"]) for k in keys])
    out = report.join(renamed, same).select(*REPORT_COLUMNS, "people", "low", "high")
    return write_and_read(out, output_folder(spark, "survey_report_intervals"))


def reliability(n: int, sums: np.ndarray, products: np.ndarray) -> list[tuple[float | None, float | None, float | None]]:
    """Cronbach's alpha, alpha without the item, and the item's correlation with the rest, per item.

    ``sums`` and ``products`` are the items' totals over ``n`` complete rows and those of their
    pairwise products. A value is null where it would divide by zero.
    """

    def alpha(cov: np.ndarray) -> float | None:
        k, total = len(cov), cov.sum()
        return k / (k - 1) * (1 - np.trace(cov) / total) if k > 1 and total > 0 else None

    if n < 2:
        return [(None, None, None)] * len(sums)
    # Whole numbers until the last division, so a question without spread has exactly none.
    cov = (n * products - np.outer(sums, sums)) / (n * (n - 1))
    out = []
    for i in range(len(sums)):
        rest = np.delete(np.delete(cov, i, 0), i, 1)
        spread = cov[i, i] * rest.sum()
        with_rest = np.delete(cov[i], i).sum()
        out.append((alpha(cov), alpha(rest), with_rest / np.sqrt(spread) if spread > 0 else None))
    return [tuple(None if v is None else float(v) for v in row) for row in out]


def likert_scale_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Whether each cohort's Likert questions measure one attitude: Cronbach's alpha and item statistics.

    Questions worded against the others are turned round, and only responses with a code for
    every question count. One aggregate per cohort gives the sums of all pairs of questions.
    """
    rows = []
    for cohort, questions in LIKERT_COLUMNS.items():
        df = coded_answers(spark, root, cohort, dict.fromkeys(questions, LIKERT)).dropna(subset=list(questions))
        codes = [(6 - F.col(q) if q in REVERSED else F.col(q)).cast("long") for q in questions]
        size = len(questions)
        n, *sums = df.agg(F.count("*"), *[F.sum(c) for c in codes], *[F.sum(a * b) for a in codes for b in codes]).first()
        sums = np.array([s or 0 for s in sums], dtype=object)
        found = reliability(n, sums[:size], sums[size:].reshape(size, size))
        rows += [(cohort, q, n, *values) for q, values in zip(questions, found)]
    return spark.createDataFrame(
        rows, "cohort string, question string, responses long, alpha double, alpha_without double, rest_correlation double"
    )


def lab_member_adjusted_differences(spark: SparkSession, root: str) -> DataFrame:
    """Lab members against other students, plain and against others of exactly the same background.

    Answers are added up per question, background and group; all results follow from these sums.
    """
    scales = {"in_lab": YES_NO} | BACKGROUND | ADJUSTED_QUESTIONS
    df = coded_answers(spark, root, GENERAL, scales, ("age_band",)).where("in_lab IS NOT NULL")
    background = ["age_band", *BACKGROUND]
    long = _long(df, list(ADJUSTED_QUESTIONS), ["in_lab", clean("age_band").alias("age_band"), *BACKGROUND])
    member = F.col("in_lab") == 1
    alike = long.groupBy("question", *background).agg(
        F.count_if(member).alias("m"),
        F.count_if(~member).alias("o"),
        F.coalesce(F.sum(F.when(member, F.col("code"))), F.lit(0)).alias("m_codes"),
        F.coalesce(F.sum(F.when(~member, F.col("code"))), F.lit(0)).alias("o_codes"),
    )
    matched = (F.col("m") > 0) & (F.col("o") > 0)
    gap = F.col("m_codes") - F.col("m") * F.try_divide("o_codes", "o")
    totals = alike.groupBy("question").agg(
        F.sum("m").alias("members"),
        F.sum("o").alias("others"),
        F.coalesce(F.sum(F.when(matched, F.col("m"))), F.lit(0)).alias("matched_members"),
        (F.try_divide(F.sum("m_codes"), F.sum("m")) - F.try_divide(F.sum("o_codes"), F.sum("o"))).alias("difference"),
        F.sum(F.when(matched, gap)).alias("gaps"),
    )
    return totals.where("members > 0 AND others > 0").select(
        "question", "members", "others", "matched_members", "difference", F.try_divide("gaps", "matched_members").alias("adjusted_difference")
    )
