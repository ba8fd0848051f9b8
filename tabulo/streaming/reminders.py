"""Reminders for responses that people leave unfinished while the answer feed streams in.

A response falls silent when a day passes without another answer. Answers may arrive up to
a day after they were given, so a reminder is certain two days after the last answer, by the
arrival times of the feed. Each batch stores its answers and publishes the reminders that
have become certain; it looks only at forms that were still open or that it has answers to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.session import job_folder
from tabulo.sources.tables import table
from tabulo.streaming.common import batch_folder, read_batches, read_latest, table_stream

SILENCE = "INTERVAL 24 HOURS"

# Answers that one task puts in order, on average.
TASK_ANSWERS = 250_000

KEY = ("response_id", "form_id", "last_answered_at")
REMINDERS = "response_id bigint, form_id bigint, last_answered_at timestamp, due_at timestamp, missing int"
ANSWERS = "response_id bigint, form_id bigint, question_id bigint, answered_at timestamp, received_at timestamp"
ANSWER_COLUMNS = ("response_id", "form_id", "question_id", "answered_at", "received_at")


def timely_answers(rows: DataFrame, forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers to questions of the form's own kind that arrived within a day. Some may be repeated."""
    timely = rows.select(*ANSWER_COLUMNS).where(f"received_at <= answered_at + {SILENCE}")
    known = timely.join(forms.select("form_id", "form_kind"), "form_id")
    return known.join(questions.select("question_id", "form_kind"), ["question_id", "form_kind"], "left_semi").select(*ANSWER_COLUMNS)


def reminders(answers: DataFrame, forms: DataFrame, questions: DataFrame) -> DataFrame:
    """One row for each time a response fell silent with questions left, due before its form closed.

    ``missing`` counts the questions without an answer by then. Repeated answers change nothing.
    The answers are dealt out by response, into as many parts as keep each one small.
    """
    response = ["response_id", "form_id"]
    times = answers.select(*response, "question_id", "answered_at")
    times = times.repartition(times.count() // TASK_ANSWERS + 1, *response)
    per_question = Window.partitionBy(*response, "question_id").orderBy("answered_at")
    times = times.withColumn("new", (F.row_number().over(per_question) == 1).cast("int"))
    # Of answers given at the same time only the last one can have a day of silence after it.
    order = Window.partitionBy(*response).orderBy("answered_at")
    sizes = questions.groupBy("form_kind").agg(F.count_distinct("question_id").alias("questions"))
    ends = forms.select("form_id", "form_kind", "closed_at").join(sizes, "form_kind")
    silent = times.withColumns({"next": F.lead("answered_at").over(order), "given": F.sum("new").over(order)}).where(
        f"next IS NULL OR next > answered_at + {SILENCE}"
    )
    due = F.expr(f"answered_at + {SILENCE}")
    return (
        silent.join(ends, "form_id")
        .withColumns({"due_at": due, "missing": (F.col("questions") - F.col("given")).cast("int")})
        .where("missing > 0 AND due_at <= closed_at")
        .select("response_id", "form_id", F.col("answered_at").alias("last_answered_at"), "due_at", "missing")
    )


def start_reminders(
    stream: DataFrame, forms: DataFrame, questions: DataFrame, target: str, checkpoint: str, available_now: bool = True
):
    """Start publishing reminders of the answer stream into ``target``.

    A batch that is replayed overwrites its own output, and a reminder that an earlier batch
    published is not repeated.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = stored_answers(spark, target, batch_id).agg(F.max("received_at")).first()[0]
        timely_answers(batch, forms, questions).write.mode("overwrite").parquet(batch_folder(f"{target}/answers", batch_id))
        answers = stored_answers(spark, target, batch_id + 1)
        # Everything that arrived before the newest row is here.
        clock = answers.agg(F.max("received_at")).first()[0]
        touched = read_latest(spark, f"{target}/answers", ANSWERS, batch_id + 1).select("form_id").distinct()
        if before is not None:
            touched = touched.unionByName(forms.where(F.expr(f"closed_at + {SILENCE}") >= F.lit(before)).select("form_id")).distinct()
        certain = reminders(answers.join(touched, "form_id", "left_semi"), forms, questions)
        certain = certain.where(F.expr(f"due_at + {SILENCE}") < F.lit(clock))
        sent = sent_reminders(spark, target, batch_id).select(*KEY)
        certain.join(sent, list(KEY), "left_anti").write.mode("overwrite").parquet(batch_folder(f"{target}/reminders", batch_id))

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_answers(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The timely answers of all batches (those before ``before`` if given); some may be repeated."""
    return read_batches(spark, f"{target}/answers", ANSWERS, before).select(*ANSWER_COLUMNS)


def sent_reminders(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The reminders published so far."""
    return read_batches(spark, f"{target}/reminders", REMINDERS, before).select(*KEY, "due_at", "missing")


def unfinished_response_reminders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All reminders for the answers present now, if no further one arrives; a later call goes on from there.

    Those that are certain already are published on the way. The result rests on all stored
    answers, so it does not depend on the order in which they came.
    """
    folder = folder or job_folder(spark, "response_reminders", root)
    forms, questions = table(spark, root, "forms"), table(spark, root, "questions")
    start_reminders(table_stream(spark, root, "answers"), forms, questions, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
    return reminders(stored_answers(spark, f"{folder}/table"), forms, questions)
