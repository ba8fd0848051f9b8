"""Jobs over the online answer feed (one row per answer event).

Most jobs work on the current answers: the latest revision of each
(response, question), ignoring rows whose form or question is unknown. The
catalogue checks are broadcast semi-joins applied before the shuffle, and the
form and question attributes are joined after the aggregation, so only the
feed's own columns cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean
from tabulo.functions.time import utc_date
from tabulo.operators.compare import compare_cohorts, level_shares
from tabulo.operators.crosstab import two_way
from tabulo.operators.current import current_answers
from tabulo.operators.encode import LIKERT, YES_NO, encode_value
from tabulo.operators.report import CROSSTAB, FREQUENCY, REPORT_COLUMNS, survey_report
from tabulo.plans.codebook import REPORT_FREQUENCIES, REPORT_PAIRS
from tabulo.operators.shares import with_share
from tabulo.operators.validate import split_valid
from tabulo.session import output_folder, write_and_read
from tabulo.sources.tables import GENERAL, GENERAL_ANSWER_COLUMNS, RESEARCH, table

FEED_COLUMNS = ("response_id", "form_id", "question_id", "revision", "answer", "answered_at", "received_at")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "answers").select(*FEED_COLUMNS)


def known_current_answers(
    spark: SparkSession,
    root: str,
    question: Column | str = "true",
    form: Column | str = "true",
    columns: tuple[str, ...] = ("answer",),
) -> DataFrame:
    """Current answers of known forms and questions, with form and question attributes.

    ``question`` and ``form`` pick rows of the codebook and of the form catalogue before
    the feed is aggregated, so only the answers in question are shuffled, with only the
    feed ``columns`` asked for. Both are safe: a question is part of an answer's key, and
    a response stays with one form.
    """
    forms = table(spark, root, "forms").where(form)
    questions = table(spark, root, "questions").where(question)
    answers = table(spark, root, "answers").select("response_id", "form_id", "question_id", "revision", *columns)
    answers = answers.join(forms.select("form_id"), "form_id", "left_semi")
    answers = answers.join(questions.select("question_id"), "question_id", "left_semi")
    current = current_answers(answers)
    f = forms.select("form_id", "form_kind", "wave", "campus")
    q = questions.select("question_id", "alias", "scale", F.col("form_kind").alias("question_kind"))
    return current.join(f, "form_id", "inner").join(q, "question_id", "inner")


def _of_kind(kind: str, *aliases: str) -> dict[str, Column]:
    """Filters for one kind of form and its own questions, all or those named."""
    of_kind = F.col("form_kind") == kind
    return {"form": of_kind, "question": of_kind & F.col("alias").isin(*aliases) if aliases else of_kind}


# Questions with a scale of codes.
CODED = f"scale in ('{LIKERT}', '{YES_NO}')"


def _encoded(current: DataFrame, spark: SparkSession, root: str, coded_only: bool = True) -> DataFrame:
    """Current answers with their ``code`` (null for answers of unencoded questions).

    With ``coded_only`` only Likert and yes/no questions are kept.
    """
    if coded_only:
        current = current.where(F.col("scale").isin(LIKERT, YES_NO))
    return encode_value(current, table(spark, root, "scale_labels"), F.col("answer"), "scale", out="code")


def answers_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that fail the catalogue checks, with the reason; valid rows go to their own table.

    The checks are row-wise, so both copies of a repeated row fail or pass
    together and deduplication runs after the split (cheap on the few failures).
    """
    valid, failing = split_valid(feed(spark, root), table(spark, root, "forms"), table(spark, root, "questions"))
    write_and_read(valid.distinct(), output_folder(spark, "valid_answers"))
    quarantine = failing.select("response_id", "question_id", "revision", "form_id", "reason").distinct()
    return write_and_read(quarantine, output_folder(spark, "quarantined_answers"))


def answer_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed row's answer with outer whitespace stripped."""
    rows = feed(spark, root).select("response_id", "question_id", "revision", "answer").distinct()
    return rows.select("response_id", "question_id", "revision", clean("answer").alias("answer_clean"))


def _encode_feed(spark: SparkSession, root: str, scale: str) -> DataFrame:
    current = known_current_answers(spark, root, F.col("scale") == scale)
    coded = encode_value(current, table(spark, root, "scale_labels"), F.col("answer"), "scale", out="code")
    return coded.select("response_id", "form_id", "question_id", "alias", "code")


def likert_encode_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every current Likert answer as its agreement code 1 to 5, null when unrecognised."""
    return _encode_feed(spark, root, LIKERT)


def yes_no_encode_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every current yes/no answer as 0 or 1, null when unrecognised."""
    return _encode_feed(spark, root, YES_NO)


def feed_question_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency table of every question of every form over current answers."""
    current = known_current_answers(spark, root).select("form_id", "question_id", clean("answer").alias("value"))
    counts = current.groupBy("form_id", "question_id", "value").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, ["form_id", "question_id"]).select("form_id", "question_id", "value", "count", "percent")


def _per_response(current: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """One row per response with one column per ``name: expression over the response's answers``."""
    return current.groupBy("response_id").agg(*[v.alias(k) for k, v in values.items()])


def _code_of(alias: str) -> F.Column:
    return F.max(F.when(F.col("alias") == alias, F.col("code")))


def feed_lab_benefit_by_participation(spark: SparkSession, root: str) -> DataFrame:
    """Lab membership by whether labs help, over general-form responses of the feed."""
    current = known_current_answers(spark, root, **_of_kind(GENERAL, "in_lab", "lab_helps"))
    per = _per_response(_encoded(current, spark, root), {"row": _code_of("in_lab"), "col": _code_of("lab_helps")})
    return two_way(per, "row", "col")


def feed_quit_intent_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Thinking of quitting by role, over research-form responses of the feed."""
    current = known_current_answers(spark, root, **_of_kind(RESEARCH, "role", "thought_quitting"))
    coded = _encoded(current, spark, root, coded_only=False)
    per = _per_response(
        coded,
        {
            "row": F.max(F.when(F.col("alias") == "role", clean("answer"))),
            "col": _code_of("thought_quitting"),
        },
    )
    return two_way(per, "row", "col")


def feed_cohort_compare_lab_helps(spark: SparkSession, root: str) -> DataFrame:
    """The lab_helps answer of general versus research forms of the feed, side by side per level."""
    current = known_current_answers(spark, root, F.col("alias") == "lab_helps")
    coded = _encoded(current, spark, root).select(F.col("form_kind").alias("cohort"), F.col("code"))
    shares = level_shares(coded, "code", ["cohort"])
    return compare_cohorts(shares, [GENERAL, RESEARCH], ["level"])


def feed_responses_wide_general(spark: SparkSession, root: str) -> DataFrame:
    """General-form responses of the feed as one wide row each, one raw-answer column per alias; written.

    A pivot over the known alias list is a single aggregation on response_id.
    """
    current = known_current_answers(spark, root, **_of_kind(GENERAL))
    aliases = list(GENERAL_ANSWER_COLUMNS)
    wide = (
        current.groupBy("response_id")
        .agg(
            F.max("form_id").alias("form_id"),
            *[F.max(F.when(F.col("alias") == a, F.col("answer"))).alias(a) for a in aliases],
        )
    )
    return write_and_read(wide, output_folder(spark, "feed_general_wide"))


def feed_unmapped_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per form and encoded question: current answers, and those that do not encode."""
    coded = _encoded(known_current_answers(spark, root, CODED), spark, root)
    return coded.groupBy("form_id", "question_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("code").isNull()).alias("unmapped")
    )


def wave_trend_likert(spark: SparkSession, root: str) -> DataFrame:
    """Share of each agreement level per form kind, wave and Likert question."""
    current = known_current_answers(spark, root, F.col("scale") == LIKERT)
    coded = _encoded(current, spark, root)
    return level_shares(coded, "code", ["form_kind", "wave", "alias"])


def unrecognised_labels_by_question(spark: SparkSession, root: str) -> DataFrame:
    """Per encoded question, the cleaned answers that match no label of its scale, with counts."""
    coded = _encoded(known_current_answers(spark, root, CODED), spark, root)
    unknown = coded.where(clean("answer").isNotNull() & F.col("code").isNull())
    return unknown.groupBy("question_id", "alias", clean("answer").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )


def response_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How many of its form's questions each response of the feed answered usably."""
    current = known_current_answers(spark, root)
    usable = clean("answer").isNotNull() & (clean("answer") != "")
    per = current.groupBy("response_id").agg(
        F.max("form_id").alias("form_id"), F.count_if(usable).cast("int").alias("answered")
    )
    forms = table(spark, root, "forms").select("form_id", "form_kind")
    expected = (
        table(spark, root, "questions")
        .groupBy("form_kind")
        .agg(F.count(F.lit(1)).cast("int").alias("expected"))
    )
    per = per.join(forms, "form_id", "inner").join(expected, "form_kind", "left")
    per = per.withColumn("expected", F.coalesce("expected", F.lit(0)))
    return per.select(
        "response_id", "form_id", "expected", "answered", (F.col("answered") == F.col("expected")).alias("complete")
    )


def responses_per_form_and_day(spark: SparkSession, root: str) -> DataFrame:
    """Responses per form and UTC day, a response dated by its last current answer."""
    current = known_current_answers(spark, root, columns=("answered_at",))
    per = current.groupBy("response_id").agg(F.max("form_id").alias("form_id"), F.max("answered_at").alias("_last"))
    return per.groupBy("form_id", utc_date("_last").alias("day")).agg(F.count(F.lit(1)).alias("responses"))


def approx_completion_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per form: responses, and the approximate median and 90th percentile fill-in time in seconds.

    The percentiles come from a mergeable quantile sketch, so a hot form never
    gathers its durations into one task; rank error is 1/10000 of the responses.
    """
    current = known_current_answers(spark, root, columns=("answered_at",))
    per = current.groupBy("response_id").agg(
        F.max("form_id").alias("form_id"),
        ((F.unix_micros(F.max("answered_at")) - F.unix_micros(F.min("answered_at"))) / 1e6).alias("duration"),
    )
    q = F.percentile_approx("duration", [0.5, 0.9], 10000)
    out = per.groupBy("form_id").agg(F.count(F.lit(1)).alias("responses"), q.alias("_q"))
    return out.select(
        "form_id", "responses", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds")
    )


def feed_survey_report(spark: SparkSession, root: str) -> DataFrame:
    """The two-cohort report rebuilt per form over the feed's current answers; written.

    Frequency tables cover the study's questions over the current answers of
    each form (a skipped question has no row and is not counted); the seven
    two-way tables pair each response's codes (the role as cleaned text), and
    drop responses missing either side. Columns: form_id, then the report's.
    """
    questions = {q for qs in REPORT_FREQUENCIES.values() for q in qs} | {q for _, *pair in REPORT_PAIRS for q in pair}
    current = known_current_answers(spark, root, F.col("alias").isin(*questions))
    coded = _encoded(current.where("form_kind = question_kind"), spark, root, coded_only=False)
    # One row per response, with each question's text and code; null where it was skipped.
    given = F.struct(clean("answer").alias("text"), F.col("code").cast("string").alias("code"))
    per = coded.groupBy("response_id", "form_id", F.col("form_kind").alias("cohort")).agg(
        *[F.max(F.when(F.col("alias") == q, given)).alias(q) for q in sorted(questions)]
    )

    def entry(kind: str, row: str, col: str | None, row_value: Column, col_value: Column) -> Column:
        names = {"kind": F.lit(kind), "row_question": F.lit(row), "col_question": F.lit(col).cast("string")}
        return F.struct(*[v.alias(k) for k, v in (names | {"row_value": row_value, "col_value": col_value}).items()])

    def paired(question: str) -> Column:
        return F.col(f"{question}.{'text' if question == 'role' else 'code'}")

    nothing = F.lit(None).cast("string")
    entries = [
        F.when((F.col("cohort") == k) & F.col(q).isNotNull(), entry(FREQUENCY, q, None, F.col(f"{q}.text"), nothing))
        for k, qs in REPORT_FREQUENCIES.items()
        for q in qs
    ]
    entries += [F.when(F.col("cohort") == k, entry(CROSSTAB, r, c, paired(r), paired(c))) for k, r, c in REPORT_PAIRS]
    long = per.select("form_id", "cohort", F.inline(F.array_compact(F.array(*entries))))
    report = survey_report([long], by=["form_id"]).select("form_id", *REPORT_COLUMNS)
    return write_and_read(report, output_folder(spark, "feed_survey_report"))
