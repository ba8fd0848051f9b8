"""Jobs over the submission metadata of the wide cohort tables: times, people and forms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.time import local_written_date, parse_submitted_text
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import COHORT_TABLES, GENERAL, RESEARCH, RESPONSE_HEAD_COLUMNS, responses, table

COHORTS = (GENERAL, RESEARCH)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000


def _both(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Distinct responses of both cohorts with a ``cohort`` column."""
    parts = [responses(spark, root, c, columns).withColumn("cohort", F.lit(c)) for c in COHORTS]
    return reduce(DataFrame.unionByName, parts)


def submission_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """The form tool's submission text of both cohorts as a UTC timestamp, and the ingestion lag."""
    df = _both(spark, root, ["submitted_text", "ingested_at"])
    at = parse_submitted_text("submitted_text")
    return df.select("cohort", "response_id", at.alias("submitted_at"), "ingested_at").select(
        "cohort",
        "response_id",
        "submitted_at",
        # Integral division truncates toward zero, as whole elapsed seconds should.
        F.expr(f"(unix_micros(ingested_at) - unix_micros(submitted_at)) div {MICROS_PER_SECOND}").alias(
            "ingest_lag_seconds"
        ),
    )


def daily_submissions_by_form(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per form and local calendar day written in the submission text."""
    df = _both(spark, root, ["form_id", "submitted_text"])
    days = df.select("form_id", local_written_date("submitted_text").alias("day")).where(F.col("day").isNotNull())
    return days.groupBy("form_id", "day").agg(F.count(F.lit(1)).alias("responses"))


def late_submissions_after_close(spark: SparkSession, root: str) -> DataFrame:
    """Responses of both cohorts submitted after their form closed, with the delay in hours."""
    df = _both(spark, root, ["form_id", "submitted_text"]).withColumn(
        "submitted_at", parse_submitted_text("submitted_text")
    )
    forms = table(spark, root, "forms").select("form_id", "closed_at")
    late = df.join(forms, "form_id", "inner").where(F.col("submitted_at") > F.col("closed_at"))
    hours = (F.unix_micros("submitted_at") - F.unix_micros("closed_at")) / MICROS_PER_HOUR
    return late.select("cohort", "response_id", "form_id", "submitted_at", hours.alias("hours_late"))


def latest_submission_per_respondent(spark: SparkSession, root: str) -> DataFrame:
    """One submission per person and cohort: the latest; written as the deduplicated table.

    Null submission times count as earliest and remaining ties go to the larger
    response_id. ``max_by`` is combined map-side, so a person with very many
    submissions never gathers them in one task.
    """
    df = _both(spark, root, ["form_id", "respondent_key", "submitted_text"])
    at = F.coalesce(F.unix_micros(parse_submitted_text("submitted_text")), F.lit(-(2**62)))
    order = F.struct(at.alias("t"), F.col("response_id").alias("r"))
    picked = df.groupBy("cohort", "respondent_key").agg(
        F.max_by(F.struct("response_id", "form_id"), order).alias("_kept"),
        F.count(F.lit(1)).alias("submissions"),
    )
    out = picked.select(
        "cohort", "respondent_key", F.col("_kept.response_id").alias("response_id"),
        F.col("_kept.form_id").alias("form_id"), "submissions",
    )
    return write_and_read(out, output_folder(spark, "latest_submission_per_respondent"))


def respondent_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """People who submitted the same cohort's form more than once, with how many forms."""
    df = _both(spark, root, ["form_id", "respondent_key"])
    per = df.groupBy("cohort", "respondent_key").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("form_id").alias("forms")
    )
    return per.where(F.col("submissions") >= 2)


def approx_distinct_respondents_by_form(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people per form over both cohorts (HyperLogLog++, 1% relative error)."""
    parts = [table(spark, root, COHORT_TABLES[c]).select("form_id", "respondent_key") for c in COHORTS]
    df = reduce(DataFrame.unionByName, parts)
    return df.groupBy("form_id").agg(F.approx_count_distinct("respondent_key", 0.01).alias("respondents"))


def general_responses_dedup_load(spark: SparkSession, root: str) -> DataFrame:
    """The general response table with re-loaded copies removed, all columns kept; written.

    Running it on its own output changes nothing: the output has no copies left.
    """
    full = table(spark, root, COHORT_TABLES[GENERAL])
    written = write_and_read(full.distinct(), output_folder(spark, "general_responses_dedup"))
    return written.select(*RESPONSE_HEAD_COLUMNS)


def stratified_sample_by_form(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the general responses within every form, the same for a fixed seed.

    Each response is kept when a hash of (seed, response_id) falls under the
    fraction, so the draw is independent per response, needs no shuffle and
    does not depend on how the data is partitioned.
    """
    df = responses(spark, root, GENERAL, ["form_id", "lab_helps"])
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("response_id")), F.lit(2**53)) / float(2**53)
    return df.where(u < fraction).select("response_id", "form_id", "lab_helps")
