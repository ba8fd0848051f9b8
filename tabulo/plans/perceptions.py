"""How answers relate: group differences, associations, a motivation score, changes over time and telling words."""

from __future__ import annotations

import unicodedata
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.functions.time import parse_submitted_text
from tabulo.operators.encode import LIKERT, YES_NO, encode_columns
from tabulo.operators.shares import with_share
from tabulo.plans.codebook import LIKERT_COLUMNS
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import GENERAL, RESEARCH, responses, table


def coded_answers(spark: SparkSession, root: str, cohort: str, scales: dict[str, str], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct response: ``extra`` columns and each question's code under the question's name."""
    df = responses(spark, root, cohort, [*extra, *scales])
    coded = encode_columns(df, table(spark, root, "scale_labels"), {f"{q}_code": (q, s) for q, s in scales.items()})
    return coded.select("response_id", *extra, *[F.col(f"{q}_code").alias(q) for q in scales])


def coded_questions(spark: SparkSession, root: str, cohort: str) -> dict[str, str]:
    """The scale of each Likert and yes/no question of a cohort, in codebook order (a few dozen rows)."""
    rows = table(spark, root, "questions").where((F.col("form_kind") == cohort) & F.col("scale").isin(LIKERT, YES_NO))
    return {r["alias"]: r["scale"] for r in rows.orderBy("position").collect()}


def lab_member_perceptions(spark: SparkSession, root: str) -> DataFrame:
    """Lab members against other students on every Likert question.

    ``superiority`` is the chance that a member agrees more than a non-member, ties
    counting half; ``z`` is its rank-sum statistic, corrected for ties. Everything is
    worked out from the counts per question, group and code.
    """
    questions = LIKERT_COLUMNS[GENERAL]
    df = coded_answers(spark, root, GENERAL, {"in_lab": YES_NO} | dict.fromkeys(questions, LIKERT)).where("in_lab is not null")
    long = df.select("in_lab", F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("code")) for q in questions])))
    levels = long.where("code is not null").groupBy("question", "code").agg(
        F.count_if(F.col("in_lab") == 1).alias("m"), F.count_if(F.col("in_lab") != 1).alias("o")
    )
    below = F.sum("o").over(Window.partitionBy("question").orderBy("code")) - F.col("o")
    m, n, both = F.sum("m"), F.sum("o"), F.col("m") + F.col("o")
    sums = levels.withColumn("wins", F.col("m") * (below + F.col("o") / 2)).groupBy("question").agg(
        m.alias("member_count"),
        n.alias("other_count"),
        F.try_divide(F.sum(F.col("m") * F.col("code")), m).alias("member_mean"),
        F.try_divide(F.sum(F.col("o") * F.col("code")), n).alias("other_mean"),
        F.sum("wins").alias("wins"),
        F.sum(both.cast("double") ** 3 - both).alias("ties"),
        F.count("*").alias("levels"),
    )
    a, b = F.col("member_count").cast("double"), F.col("other_count").cast("double")
    total = a + b
    spread = F.sqrt(a * b / 12 * (total + 1 - F.col("ties") / (total * (total - 1))))
    out = sums.where("member_count > 0 and other_count > 0").withColumn("superiority", F.col("wins") / (a * b))
    z = F.when(F.col("levels") > 1, (F.col("superiority") - 0.5) * a * b / spread)
    return out.select("question", "member_count", "other_count", "member_mean", "other_mean", "superiority", z.alias("z"))


def question_associations(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square and Cramer's V of every pair of coded questions, within each cohort.

    Each response gives one entry per pair of questions, and these are counted before
    the shuffle, so only the cells of the two-way tables travel.
    """
    parts = []
    for cohort in (GENERAL, RESEARCH):
        scales = coded_questions(spark, root, cohort)
        if len(scales) > 1:
            df = coded_answers(spark, root, cohort, scales).select(F.array(*scales).alias("codes"))
            # Each code, then each code of a later question: i and i + 1 + j are the questions' places.
            first = df.select("codes", F.posexplode("codes").alias("i", "a")).where("a is not null")
            later = F.slice("codes", F.col("i") + 2, F.size("codes"))
            pairs = first.select("i", "a", F.posexplode(later).alias("j", "b")).where("b is not null")
            counts = pairs.groupBy("i", "j", "a", "b").agg(F.count("*").alias("cell"))
            names, i, j = F.array(*map(F.lit, scales)), F.col("i"), F.col("j")
            questions = names[i].alias("question_a"), names[i + 1 + j].alias("question_b")
            parts.append(counts.select(F.lit(cohort).alias("cohort"), *questions, "a", "b", "cell"))
    keys = ["cohort", "question_a", "question_b"]
    cells = reduce(DataFrame.unionByName, parts)
    row, col = (F.sum("cell").over(Window.partitionBy(*keys, side)) for side in ("a", "b"))
    fit = F.col("cell").cast("double") ** 2 / (row.cast("double") * col)
    tables = cells.withColumn("fit", fit).groupBy(*keys).agg(
        F.sum("cell").alias("n"),
        F.sum("fit").alias("fit"),
        F.least(F.count_distinct("a"), F.count_distinct("b")).alias("levels"),
    )
    chi = F.when(F.col("levels") > 1, F.greatest(F.lit(0.0), F.col("n") * (F.col("fit") - 1))).otherwise(0.0)
    v = F.when(F.col("levels") > 1, F.sqrt(F.col("chi_square") / (F.col("n") * (F.col("levels") - 1))))
    return tables.withColumn("chi_square", chi).select(*keys, "n", "chi_square", v.alias("cramers_v"))


def motivation_index(spark: SparkSession, root: str) -> DataFrame:
    """One motivation score per general response: the first principal component of its Likert codes.

    Codes are standardised per question and missing ones count as average. Two
    aggregations give the questions' means and their products, a matrix of a few
    numbers; more agreement that labs help means a higher score.
    """
    questions = LIKERT_COLUMNS[GENERAL]
    df = coded_answers(spark, root, GENERAL, dict.fromkeys(questions, LIKERT))
    stats = df.agg(*[f(q).alias(f"{f.__name__}_{q}") for q in questions for f in (F.avg, F.stddev_samp)]).first()

    def standardised(q: str):
        mean, spread = stats[f"avg_{q}"], stats[f"stddev_samp_{q}"]
        return F.coalesce((F.col(q) - mean) / spread, F.lit(0.0)) if spread else F.lit(0.0)

    z = [standardised(q) for q in questions]
    size = len(questions)
    products = df.agg(*[F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(size)]).first()
    matrix = np.array([p or 0.0 for p in products]).reshape(size, size)
    weights = np.linalg.eigh(matrix)[1][:, -1]
    if weights[questions.index("lab_helps")] < 0:
        weights = -weights
    answered = reduce(lambda a, b: a + b, [F.col(q).isNotNull().cast("int") for q in questions])
    score = reduce(lambda a, b: a + b, [float(w) * c for w, c in zip(weights, z)])
    return df.select("response_id", answered.alias("answered"), F.when(answered > 0, score).alias("motivation"))


def respondent_answer_changes(spark: SparkSession, root: str) -> DataFrame:
    """How people's coded answers changed from one submission of the same cohort's form to their next."""
    parts = []
    for cohort in (GENERAL, RESEARCH):
        scales = coded_questions(spark, root, cohort)
        df = coded_answers(spark, root, cohort, scales, ("respondent_key", "submitted_text"))
        order = Window.partitionBy("respondent_key").orderBy(
            parse_submitted_text("submitted_text").asc_nulls_first(), "response_id"
        )
        steps = df.select(F.struct(*scales).alias("now"), F.lag(F.struct(*scales)).over(order).alias("before"))
        changes = [
            F.struct(F.lit(q).alias("question"), F.col(f"before.{q}").alias("from_code"), F.col(f"now.{q}").alias("to_code"))
            for q in scales
        ]
        parts.append(steps.where("before is not null").select(F.lit(cohort).alias("cohort"), F.inline(F.array(*changes))))
    long = reduce(DataFrame.unionByName, parts).where("from_code is not null and to_code is not null")
    counts = long.groupBy("cohort", "question", "from_code", "to_code").agg(F.count("*").alias("count"))
    shared = with_share(counts, ["cohort", "question", "from_code"])
    return shared.select("cohort", "question", "from_code", "to_code", "count", "percent")


def composed(text: Column) -> Column:
    """The text with every accent joined to its letter (Unicode form NFC), which Spark has no function for."""

    @F.pandas_udf("string")
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return compose(text)


def comment_terms_by_switch_intent(spark: SparkSession, root: str) -> DataFrame:
    """Words that set apart the comments of students who think of switching course.

    Each comment gives its distinct words once, plus an empty one that counts the
    comment itself, so one aggregation yields both the words' counts and the totals.
    """
    df = coded_answers(spark, root, GENERAL, {"may_switch": YES_NO}, ("comment",)).where("may_switch is not null and comment is not null")
    words = F.regexp_extract_all(composed(F.lower("comment")), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    terms = df.select("may_switch", F.array_distinct(words).alias("terms")).where(F.size("terms") > 0)
    terms = terms.select("may_switch", F.explode(F.array_append("terms", F.lit(""))).alias("term"))
    counts = terms.groupBy("term").agg(
        F.count_if(F.col("may_switch") == 1).alias("switch_comments"), F.count_if(F.col("may_switch") == 0).alias("other_comments")
    )
    counts = write_and_read(counts, output_folder(spark, "comment_terms"))
    total = counts.where("term = ''").first()

    def log_odds(group: str):
        return F.log((F.col(group) + 0.5) / ((total[group] if total else 0) - F.col(group) + 0.5))

    return counts.where("term <> ''").withColumn("log_odds", log_odds("switch_comments") - log_odds("other_comments"))
