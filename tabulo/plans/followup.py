"""Jobs that follow people: what they said before joining research, and where they stop answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.time import parse_submitted_text
from tabulo.operators.asof import with_latest_before
from tabulo.operators.encode import LIKERT, YES_NO
from tabulo.operators.survival import stage_survival
from tabulo.plans.perceptions import coded_answers
from tabulo.sources.tables import GENERAL, RESEARCH, table

# General answers set beside a later research response, in output order.
BEFORE = {"in_lab": YES_NO, "may_switch": YES_NO, "finance_affects": LIKERT, "feels_welcomed": LIKERT, "lab_helps": LIKERT}

# A response may still go on for this long after its latest answer.
PAUSE_HOURS = 24


def research_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Every research response beside what the same person had last said as a general student.

    The earlier response is the person's latest general one submitted before; its codes are
    taken as they are, missing ones included. Research responses without one keep their own
    ``lab_helps`` code only.
    """
    who = ("respondent_key", "submitted_text")
    at = parse_submitted_text("submitted_text").alias("submitted_at")
    general = coded_answers(spark, root, GENERAL, BEFORE, who).select("response_id", "respondent_key", at, *BEFORE)
    research = coded_answers(spark, root, RESEARCH, {"lab_helps": LIKERT}, who).select(
        "response_id", "respondent_key", at, F.col("lab_helps").alias("lab_helps_after")
    )
    paired = with_latest_before(research, general, "respondent_key", "submitted_at", "response_id")
    micros = F.unix_micros("submitted_at") - F.unix_micros("earlier.submitted_at")
    return paired.select(
        "response_id",
        F.col("earlier.response_id").alias("general_response_id"),
        F.floor(micros / 1_000_000).alias("seconds_between"),
        *[F.col(f"earlier.{q}").alias(f"{q}_before") for q in BEFORE],
        "lab_helps_after",
    )


def question_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """At which question respondents of the feed give up on a form, and what share goes on past it.

    A response got as far as its last question in form order. It gave up there unless that
    is the form's last question or its latest answer is less than a day older than the feed's.
    """
    questions = table(spark, root, "questions").select("question_id", "form_kind", "position", "alias")
    forms = table(spark, root, "forms").select("form_id", "form_kind")
    answers = table(spark, root, "answers").select("response_id", "form_id", "question_id", "answered_at")
    # A question counts only on forms of its own kind.
    known = answers.join(forms, "form_id").join(questions.drop("alias"), ["question_id", "form_kind"])
    reached = known.groupBy("form_kind", "form_id", "response_id").agg(
        F.max("position").alias("position"), F.max("answered_at").alias("last_at")
    )
    ends = questions.groupBy("form_kind").agg(F.max("position").alias("end"))
    # One row, so it joins every response without a shuffle.
    newest = F.broadcast(known.agg(F.max("answered_at").alias("newest")))
    silent = F.unix_micros("newest") - F.unix_micros("last_at") >= PAUSE_HOURS * 3_600_000_000
    subjects = reached.join(F.broadcast(ends), "form_kind").crossJoin(newest)
    subjects = subjects.withColumn("gave_up", silent & (F.col("position") < F.col("end")))
    found = stage_survival(subjects.select("form_kind", "position", "gave_up"), questions, "form_kind", "position", "gave_up")
    return found.select("question_id", "form_kind", "position", "alias", "reached", "gave_up", "remaining")
