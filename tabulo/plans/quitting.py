"""What goes with thinking of quitting among research respondents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean
from tabulo.operators.patterns import outcome_patterns
from tabulo.plans.perceptions import coded_answers, coded_questions
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import RESEARCH

OUTCOME = "thought_quitting"
LEAST_PERCENT = 5


def quit_answer_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of answers that at least 5 % of the respondents gave, and how many of these think of quitting.

    ``lift`` compares the share of quitting within the pattern with that among all; above 1
    means more than usual.
    """
    scales = coded_questions(spark, root, RESEARCH)
    df = coded_answers(spark, root, RESEARCH, scales, ("role",)).where(F.col(OUTCOME).isNotNull())
    answers = [F.concat(F.lit(f"{q}="), F.col(q).cast("string")) for q in scales if q != OUTCOME]
    items = F.array_compact(F.array(*answers, F.concat(F.lit("role="), clean("role"))))
    held = write_and_read(df.select(items.alias("items"), (F.col(OUTCOME) == 1).alias("quitting")), output_folder(spark, "answer_items"))
    found = outcome_patterns(held, "items", "quitting", LEAST_PERCENT)
    by_question = F.array_sort(F.transform("items", lambda i: F.struct(F.substring_index(i, "=", 1).alias("question"), i.alias("item"))))
    return found.select(
        F.array_join(by_question["item"], " & ").alias("pattern"),
        F.size("items").alias("items"),
        F.col("rows").alias("responses"),
        F.col("hits").alias("quitting"),
        (F.col("hits") / F.col("rows") / F.nullif("share", F.lit(0.0))).alias("lift"),
    )
