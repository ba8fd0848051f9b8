"""Readers for the survey tables.

Every table is a Parquet dataset under one folder, named after the table. The
response tables may hold identical re-loaded copies of a row; ``distinct_rows``
drops them with one hash aggregation (map-side partial aggregation first, so
copies inside a partition never cross the network).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GENERAL = "general"
RESEARCH = "research"

# The wide table that holds each cohort's responses.
COHORT_TABLES = {GENERAL: "general_responses", RESEARCH: "research_responses"}

# Answer columns of the wide tables, in table order (the columns after ingested_at).
GENERAL_ANSWER_COLUMNS = (
    "age_band",
    "school_base",
    "feels_welcomed",
    "in_lab",
    "in_events",
    "finance_hard",
    "env_welcoming",
    "has_aid",
    "dropped_classes",
    "may_switch",
    "works_outside",
    "keeps_up",
    "finance_affects",
    "lab_helps",
    "knows_research",
    "meets_requirements",
    "job_ready",
    "curriculum_rating",
    "building_rating",
    "comment",
)
RESEARCH_ANSWER_COLUMNS = (
    "age_band",
    "activities",
    "role",
    "workload_rating",
    "lab_helps",
    "career_growth",
    "thought_quitting",
    "grant_covers",
    "well_advised",
    "lacks_time",
    "has_output",
    "recommended",
    "multi_project",
    "soft_skills",
    "recognition",
    "reduces_dropout",
    "comment",
)
ANSWER_COLUMNS = {GENERAL: GENERAL_ANSWER_COLUMNS, RESEARCH: RESEARCH_ANSWER_COLUMNS}
RESPONSE_HEAD_COLUMNS = ("response_id", "form_id", "respondent_key", "submitted_text", "ingested_at")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Keep one of each set of identical rows, over ``columns`` (all when omitted).

    Selecting first lets the scan read only those columns.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def responses(spark: SparkSession, root: str, cohort: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per distinct response_id of a cohort's wide table, with ``columns``.

    Rows sharing a response_id are identical copies, so a distinct over the
    projected columns keeps exactly one row per response.
    """
    wanted = ["response_id", *[c for c in columns if c != "response_id"]]
    return distinct_rows(table(spark, root, COHORT_TABLES[cohort]), wanted)
