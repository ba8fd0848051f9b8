"""The motivation study: encoded cohorts, the two-way analyses, the report and comparisons.

Every job takes the Spark session and the folder that holds the survey tables,
reads only the columns it needs, counts each distinct response once, and
returns a DataFrame. Jobs whose output is a table of record also write it under
the session's shared checkpoint folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.numbers import pct
from tabulo.functions.text import clean
from tabulo.operators.compare import compare_cohorts, level_shares
from tabulo.operators.crosstab import two_way, wide_counts, wide_row_percent
from tabulo.operators.encode import LIKERT, encode_value, unmapped_counts
from tabulo.operators.frequency import frequency_tables, melt, with_count_position
from tabulo.operators.report import report_entries, survey_report
from tabulo.plans.codebook import (
    ENCODING_PLANS,
    GENERAL_PLAN,
    LIKERT_COLUMNS,
    REPORT_FREQUENCIES,
    REPORT_PAIRS,
    RESEARCH_PLAN,
    derived_name,
    encoded_responses,
)
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import ANSWER_COLUMNS, GENERAL, RESEARCH, responses, table

LIKERT_LEVELS = [1, 2, 3, 4, 5]


# Encoded tables


def general_responses_encode(spark: SparkSession, root: str) -> DataFrame:
    """The general cohort with its yes/no and Likert answers coded, one row per response; written."""
    df = encoded_responses(spark, root, GENERAL).select("response_id", "form_id", *GENERAL_PLAN)
    return write_and_read(df, output_folder(spark, "general_responses_encoded"))


def research_responses_encode(spark: SparkSession, root: str) -> DataFrame:
    """The research cohort coded, with the role answer cleaned, one row per response; written."""
    df = encoded_responses(spark, root, RESEARCH).select("response_id", "form_id", "role_clean", *RESEARCH_PLAN)
    return write_and_read(df, output_folder(spark, "research_responses_encoded"))


def role_category_derive(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, unencoded role of each research response, for grouping."""
    df = responses(spark, root, RESEARCH, ["role"])
    return df.select("response_id", clean("role").alias("role_clean"))


def encoding_unmapped_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per encoded column of both cohorts: responses whose code is null (missing or unrecognised)."""
    parts = []
    for cohort, plan in ENCODING_PLANS.items():
        df = encoded_responses(spark, root, cohort)
        questions = {source: out for out, (source, _) in plan.items()}
        parts.append(unmapped_counts(df, questions).select(F.lit(cohort).alias("cohort"), "question", "unmapped"))
    return parts[0].unionByName(parts[1])


# The study's two-way tables, outcome on the rows


def _analysis(spark: SparkSession, root: str, cohort: str, row: str, col: str) -> DataFrame:
    df = encoded_responses(spark, root, cohort, (row, col))
    return two_way(df, derived_name(cohort, row), derived_name(cohort, col))


def lab_benefit_by_participation(spark: SparkSession, root: str) -> DataFrame:
    """Do lab members and non-members differ on whether labs help with coursework?"""
    return _analysis(spark, root, GENERAL, "in_lab", "lab_helps")


def finance_by_switch_intent(spark: SparkSession, root: str) -> DataFrame:
    """Are students who consider switching course more affected by money problems?"""
    return _analysis(spark, root, GENERAL, "may_switch", "finance_affects")


def welcome_by_switch_intent(spark: SparkSession, root: str) -> DataFrame:
    """Do students who consider switching course feel less welcomed by teachers?"""
    return _analysis(spark, root, GENERAL, "may_switch", "feels_welcomed")


def time_pressure_by_quit_intent(spark: SparkSession, root: str) -> DataFrame:
    """Are researchers who thought of quitting shorter of time?"""
    return _analysis(spark, root, RESEARCH, "thought_quitting", "lacks_time")


def advising_by_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Are researchers who recommended their lab better advised?"""
    return _analysis(spark, root, RESEARCH, "recommended", "well_advised")


def recognition_by_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Are researchers who recommended their lab more motivated by recognition?"""
    return _analysis(spark, root, RESEARCH, "recommended", "recognition")


def quit_intent_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Do volunteers think of quitting more often than scholarship holders?"""
    return _analysis(spark, root, RESEARCH, "role", "thought_quitting")


def crosstab_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """Lab membership by whether labs help: one row per membership code, one count column per level."""
    df = encoded_responses(spark, root, GENERAL, ("in_lab", "lab_helps"))
    return wide_counts(df, "in_lab_code", "lab_helps_code", LIKERT_LEVELS)


def crosstab_row_percent_wide(spark: SparkSession, root: str) -> DataFrame:
    """Recommending the lab by advising quality: row percentages, one column per level."""
    df = encoded_responses(spark, root, RESEARCH, ("recommended", "well_advised"))
    return wide_row_percent(df, "recommended_code", "well_advised_code", LIKERT_LEVELS)


# The whole report


def motivation_report_entries(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    """One cohort's report entries: its frequency questions and its two-way tables."""
    return cohort_entries(encoded_responses(spark, root, cohort), cohort)


def cohort_entries(df: DataFrame, cohort: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The report entries of a cohort's encoded responses, with the ``keep`` columns of the response."""
    freqs = {q: clean(q) for q in REPORT_FREQUENCIES[cohort]}
    pairs = [
        (r, F.col(derived_name(cohort, r)), c, F.col(derived_name(cohort, c)))
        for k, r, c in REPORT_PAIRS
        if k == cohort
    ]
    return report_entries(df, cohort, freqs, pairs, keep)


def motivation_survey_report(spark: SparkSession, root: str) -> DataFrame:
    """Every frequency and two-way table of the study, as one long table; written to a folder."""
    entries = [motivation_report_entries(spark, root, c) for c in (GENERAL, RESEARCH)]
    return write_and_read(survey_report(entries), output_folder(spark, "motivation_survey_report"))


# Comparisons and distributions


def _coded(spark: SparkSession, root: str, cohort: str, column: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct response: ``extra`` columns and the Likert code of ``column`` as ``level``."""
    df = responses(spark, root, cohort, ["form_id", column])
    df = df.withColumn("_scale", F.lit(LIKERT))
    df = encode_value(df, table(spark, root, "scale_labels"), F.col(column), "_scale", out="level")
    return df.select("response_id", "form_id", *extra, "level")


def lab_helps_cohort_compare(spark: SparkSession, root: str) -> DataFrame:
    """Whether labs help with coursework, general versus research cohort, side by side per level."""
    long = None
    for cohort in (GENERAL, RESEARCH):
        part = _coded(spark, root, cohort, "lab_helps").withColumn("cohort", F.lit(cohort))
        long = part if long is None else long.unionByName(part)
    shares = level_shares(long, "level", ["cohort"])
    return compare_cohorts(shares, [GENERAL, RESEARCH], ["level"])


def _with_form(df: DataFrame, spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    forms = table(spark, root, "forms").select("form_id", *columns)
    return df.join(forms, "form_id", "inner")


def cohort_compare_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Whether labs help, both cohorts side by side per wave and level."""
    long = None
    for cohort in (GENERAL, RESEARCH):
        part = _with_form(_coded(spark, root, cohort, "lab_helps"), spark, root, ["wave"])
        part = part.withColumn("cohort", F.lit(cohort))
        long = part if long is None else long.unionByName(part)
    shares = level_shares(long, "level", ["cohort", "wave"])
    return compare_cohorts(shares, [GENERAL, RESEARCH], ["wave", "level"])


def campus_compare_lab_helps(spark: SparkSession, root: str) -> DataFrame:
    """Level distribution of the general cohort's lab_helps answer per campus."""
    df = _with_form(_coded(spark, root, GENERAL, "lab_helps"), spark, root, ["campus"])
    return level_shares(df, "level", ["campus"])


def _likert_long(spark: SparkSession, root: str) -> DataFrame:
    """(cohort, question, level) for every Likert answer of both cohorts; one join encodes all."""
    parts = []
    for cohort, columns in LIKERT_COLUMNS.items():
        df = responses(spark, root, cohort, list(columns))
        parts.append(melt(df, columns, keep=[F.lit(cohort).alias("cohort")], value_name="answer"))
    long = parts[0].unionByName(parts[1]).withColumn("_scale", F.lit(LIKERT))
    long = encode_value(long, table(spark, root, "scale_labels"), F.col("answer"), "_scale", out="level")
    return long.select("cohort", "question", "level")


def likert_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Responses per observed Likert code, for every Likert question of both cohorts."""
    shares = level_shares(_likert_long(spark, root), "level", ["cohort", "question"])
    return shares.select("cohort", "question", "level", "count")


def likert_valid_percent(spark: SparkSession, root: str) -> DataFrame:
    """Each Likert code's share of the question's valid codes, per cohort and question."""
    return level_shares(_likert_long(spark, root), "level", ["cohort", "question"])


def likert_agreement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and Likert question: valid answers and the shares that agree, are neutral or disagree.

    Agree is code 4 or 5, neutral 3, disagree 1 or 2; answers that could not be
    coded are left out of every count. ``net_percent`` is agree minus disagree,
    as a share of the valid answers. One aggregation with map-side partial
    counts, so a question holding most of the rows never gathers them in a task.
    """
    long = _likert_long(spark, root).where(F.col("level").isNotNull())
    counts = long.groupBy("cohort", "question").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("level") >= 4).alias("agree"),
        F.count_if(F.col("level") == 3).alias("neutral"),
        F.count_if(F.col("level") <= 2).alias("disagree"),
    )
    return counts.select(
        "cohort",
        "question",
        "valid",
        "agree",
        "neutral",
        "disagree",
        pct("agree", "valid").alias("agree_percent"),
        pct("neutral", "valid").alias("neutral_percent"),
        pct("disagree", "valid").alias("disagree_percent"),
        pct(F.col("agree") - F.col("disagree"), F.col("valid")).alias("net_percent"),
    )


# Frequency tables


def _closed_questions(cohort: str) -> list[str]:
    return [c for c in ANSWER_COLUMNS[cohort] if c != "comment"]


def general_frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentages of every cleaned answer of every closed general question."""
    questions = _closed_questions(GENERAL)
    return frequency_tables(responses(spark, root, GENERAL, questions), questions)


def general_frequency_tables_dropna(spark: SparkSession, root: str) -> DataFrame:
    """The general frequency tables with missing answers left out of rows and denominators."""
    questions = _closed_questions(GENERAL)
    return frequency_tables(responses(spark, root, GENERAL, questions), questions, dropna=True)


def research_frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentages of every cleaned answer of every closed research question."""
    questions = _closed_questions(RESEARCH)
    return frequency_tables(responses(spark, root, RESEARCH, questions), questions)


def frequency_by_count_order(spark: SparkSession, root: str) -> DataFrame:
    """The research activities answer, most frequent first, with each row's position."""
    freq = frequency_tables(responses(spark, root, RESEARCH, ["activities"]), ["activities"]).drop("question")
    return with_count_position(freq).select("position", "value", "count", "percent")


# Reshaping


def wide_answers_melt(spark: SparkSession, root: str) -> DataFrame:
    """Both wide cohort tables as one long table: one row per response and answer column."""
    parts = []
    for cohort in (GENERAL, RESEARCH):
        columns = ANSWER_COLUMNS[cohort]
        df = responses(spark, root, cohort, ["form_id", *columns])
        parts.append(
            melt(df, columns, keep=[F.lit(cohort).alias("cohort"), "response_id", "form_id"], value_name="answer")
        )
    return parts[0].unionByName(parts[1])
