"""The encoding plans of the two cohorts and the fixed question pairs of the motivation study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulo.functions.text import clean
from tabulo.operators.encode import LIKERT, YES_NO, encode_columns
from tabulo.sources.tables import GENERAL, RESEARCH, responses, table

# Encoded columns of each cohort: output column -> (answer column, scale), in output order.
GENERAL_PLAN = {
    "in_lab_code": ("in_lab", YES_NO),
    "lab_helps_code": ("lab_helps", LIKERT),
    "finance_affects_code": ("finance_affects", LIKERT),
    "may_switch_code": ("may_switch", YES_NO),
    "feels_welcomed_code": ("feels_welcomed", LIKERT),
}
RESEARCH_PLAN = {
    "lacks_time_code": ("lacks_time", LIKERT),
    "thought_quitting_code": ("thought_quitting", YES_NO),
    "well_advised_code": ("well_advised", LIKERT),
    "recommended_code": ("recommended", YES_NO),
    "recognition_code": ("recognition", LIKERT),
    "lab_helps_code": ("lab_helps", LIKERT),
}
ENCODING_PLANS = {GENERAL: GENERAL_PLAN, RESEARCH: RESEARCH_PLAN}

# Nominal answers kept as cleaned text for grouping: output column -> answer column.
RESEARCH_NOMINAL = {"role_clean": "role"}
NOMINAL = {GENERAL: {}, RESEARCH: RESEARCH_NOMINAL}

# Likert questions of each wide table.
LIKERT_COLUMNS = {
    GENERAL: (
        "school_base",
        "feels_welcomed",
        "finance_hard",
        "env_welcoming",
        "keeps_up",
        "finance_affects",
        "lab_helps",
        "job_ready",
    ),
    RESEARCH: (
        "lab_helps",
        "career_growth",
        "grant_covers",
        "well_advised",
        "lacks_time",
        "soft_skills",
        "recognition",
        "reduces_dropout",
    ),
}

# Questions whose frequency tables the motivation report shows, per cohort.
REPORT_FREQUENCIES = {
    GENERAL: ("in_lab", "lab_helps", "finance_affects", "may_switch", "feels_welcomed"),
    RESEARCH: ("lacks_time", "thought_quitting", "well_advised", "recommended", "recognition", "role"),
}

# The study's two-way tables: (cohort, row question, column question), outcome on the rows.
REPORT_PAIRS = (
    (GENERAL, "in_lab", "lab_helps"),
    (GENERAL, "may_switch", "finance_affects"),
    (GENERAL, "may_switch", "feels_welcomed"),
    (RESEARCH, "thought_quitting", "lacks_time"),
    (RESEARCH, "recommended", "well_advised"),
    (RESEARCH, "recommended", "recognition"),
    (RESEARCH, "role", "thought_quitting"),
)


def derived_name(cohort: str, question: str) -> str:
    """The column that holds a question's code (or cleaned text, for a nominal answer)."""
    for out, source in NOMINAL[cohort].items():
        if source == question:
            return out
    return f"{question}_code"


def encode_cohort(df: DataFrame, scale_labels: DataFrame, cohort: str) -> DataFrame:
    """Apply a cohort's encoding plan to the answers that its (deduplicated) wide table ``df`` has."""
    plan = {out: entry for out, entry in ENCODING_PLANS[cohort].items() if entry[0] in df.columns}
    df = encode_columns(df, scale_labels, plan)
    for out, source in NOMINAL[cohort].items():
        if source in df.columns:
            df = df.withColumn(out, clean(source))
    return df


def encoded_responses(
    spark: SparkSession, root: str, cohort: str, questions: tuple[str, ...] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct response of a cohort, with its raw encoded answers, codes and ``extra``.

    With ``questions`` only these answers are read and encoded, and the form id is left out.
    """
    if questions is None:
        sources = [src for src, _ in ENCODING_PLANS[cohort].values()] + list(NOMINAL[cohort].values())
        questions = ("form_id", *sources)
    df = responses(spark, root, cohort, list(dict.fromkeys([*questions, *extra])))
    return encode_cohort(df, table(spark, root, "scale_labels"), cohort)
