"""Publishing responses: only answers that many people could have given leave the house."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean
from tabulo.operators.encode import YES_NO, encode_columns
from tabulo.operators.privacy import with_noise
from tabulo.plans.codebook import GENERAL_PLAN
from tabulo.plans.perceptions import coded_answers, coded_questions
from tabulo.plans.submissions import latest_submission_per_respondent
from tabulo.session import job_folder, output_folder, write_and_read
from tabulo.sources.tables import GENERAL, responses, table

# What others may know of a student, and so could be used to find their response.
KNOWN_TO_OTHERS = ("campus", "wave", "age_band", "has_aid_code", "works_outside_code")
LEAST_PEOPLE = 5

# What one noisy release may reveal about a person: no table gets likelier by more than exp(1).
EPSILON = 1.0


def shared_by_many(df: DataFrame, known: tuple[str, ...], person: str, least: int) -> DataFrame:
    """Rows whose combination of ``known`` values, nulls included, at least ``least`` different people share."""
    people = df.groupBy(*known).agg(F.count_distinct(person).alias("_people")).where(F.col("_people") >= least)
    people = people.select(*[F.col(c).alias(f"_{c}") for c in known])
    return df.join(people, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in known]), "left_semi")


def public_responses_release(spark: SparkSession, root: str) -> DataFrame:
    """General responses fit for publication: no ids, times or texts, and nobody singled out; written."""
    plan = {"has_aid_code": ("has_aid", YES_NO), "works_outside_code": ("works_outside", YES_NO)} | GENERAL_PLAN
    df = responses(spark, root, GENERAL, ["form_id", "respondent_key", "age_band", *[answer for answer, _ in plan.values()]])
    df = df.join(table(spark, root, "forms").select("form_id", "campus", "wave"), "form_id")
    df = encode_columns(df.withColumn("age_band", clean("age_band")), table(spark, root, "scale_labels"), plan)
    df = df.select("respondent_key", "campus", "wave", "age_band", *plan)
    released = shared_by_many(df, KNOWN_TO_OTHERS, "respondent_key", LEAST_PEOPLE).drop("respondent_key")
    return write_and_read(released, output_folder(spark, "public_responses"))


def public_noisy_frequencies(spark: SparkSession, root: str, epsilon: float = EPSILON) -> DataFrame:
    """How many people of the general cohort gave each coded answer, with noise; written.

    Everyone counts through their latest response only, so a person changes at most one count
    per question. All codes of a scale have a row, also those that nobody chose. Each call is
    a new release and adds a row to the record of the budget spent (``spent_privacy_budget``).
    """
    scales = coded_questions(spark, root, GENERAL)
    latest = latest_submission_per_respondent(spark, root).where(F.col("cohort") == GENERAL).select("response_id")
    df = coded_answers(spark, root, GENERAL, scales).join(latest, "response_id", "left_semi")
    answers = df.select(F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("code")) for q in scales])))
    counts = answers.where("code IS NOT NULL").groupBy("question", "code").agg(F.count("*").alias("noisy_count"))
    named = spark.createDataFrame(list(scales.items()), "question string, scale string")
    codes = table(spark, root, "scale_labels").select("scale", F.col("code").cast("int").alias("code")).distinct()
    every = named.join(codes, "scale").join(counts, ["question", "code"], "left")
    every = every.select("question", "code", F.coalesce("noisy_count", F.lit(0)).alias("noisy_count"))
    # The budget is recorded first: a release that fails half-way may have been seen.
    spent = spark.range(1).select(F.current_timestamp().alias("released_at"), F.lit(epsilon).alias("epsilon"))
    spent.write.mode("append").parquet(_budget_folder(spark, root))
    return write_and_read(with_noise(every, "noisy_count", epsilon, len(scales)), output_folder(spark, "public_noisy_frequencies"))


def _budget_folder(spark: SparkSession, root: str) -> str:
    return job_folder(spark, "privacy_budget", root)


def spent_privacy_budget(spark: SparkSession, root: str) -> DataFrame:
    """The noisy releases of a tables folder so far; their ``epsilon`` add up."""
    return spark.read.parquet(_budget_folder(spark, root))
