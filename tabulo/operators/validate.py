"""Validation of the answer feed against the form catalogue and the codebook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_FORM = "unknown_form"
UNKNOWN_QUESTION = "unknown_question"
WRONG_FORM_KIND = "wrong_form_kind"
BEFORE_OPEN = "before_open"


def with_reason(answers: DataFrame, forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a valid row.

    Checks, in order: the form exists, the question exists, the question belongs
    to the form's kind, the answer is not older than the form's opening. Both
    catalogues are small dimension tables joined by key.
    """
    f = forms.select("form_id", F.col("form_kind").alias("_form_kind"), F.col("opened_at").alias("_opened_at"))
    q = questions.select("question_id", F.col("form_kind").alias("_question_kind"))
    joined = answers.join(f, "form_id", "left").join(q, "question_id", "left")
    reason = (
        F.when(F.col("_form_kind").isNull(), F.lit(UNKNOWN_FORM))
        .when(F.col("_question_kind").isNull(), F.lit(UNKNOWN_QUESTION))
        .when(F.col("_form_kind") != F.col("_question_kind"), F.lit(WRONG_FORM_KIND))
        .when(F.col("answered_at") < F.col("_opened_at"), F.lit(BEFORE_OPEN))
    )
    return joined.withColumn("reason", reason).select(*answers.columns, "reason")


def split_valid(answers: DataFrame, forms: DataFrame, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with their reason)."""
    checked = with_reason(answers, forms, questions)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull())
    return valid, failing
