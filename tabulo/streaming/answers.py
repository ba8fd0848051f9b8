"""Streaming jobs over the answer feed.

* Current frequency tables: every micro-batch is merged into the stored current answers,
  and the counts follow the difference.
* Hourly counts: every micro-batch publishes the windows that have become final by the
  arrival times of the feed; rows in another order correct them.
* Late quarantine: rows received more than a day after they were answered go
  to a quarantine table, the rest to the main table.
* Current answers: every micro-batch is merged into the table of current answers, of which
  only the parts it touches are rewritten.

Repeated deliveries are found by comparing a batch with the stored rows of the days it
touches, so no row is dropped for coming late, and no state grows with the feed. The
jobs keep their tables and progress in a lasting folder and go on from there when they
are called again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean
from tabulo.operators.current import merge_current
from tabulo.operators.shares import with_share
from tabulo.session import job_folder
from tabulo.sources.tables import table
from tabulo.streaming.common import batch_folder, read_batches, table_stream, write_by_day
from tabulo.streaming.parted import PartedTable

FEED_COLUMNS = ("response_id", "form_id", "question_id", "revision", "answer", "answered_at", "received_at")
FEED_KEY = ["response_id", "question_id", "revision"]
CURRENT_SCHEMA = "response_id bigint, question_id bigint, revision int, form_id bigint, value string"
COUNT_KEY = ("form_id", "question_id", "value")
COUNT_SCHEMA = "form_id bigint, question_id bigint, value string, count bigint"
LATE_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000


def known_answer_stream(stream: DataFrame, forms: DataFrame, questions: DataFrame) -> DataFrame:
    """Feed rows of known forms and questions (stream-static semi-joins)."""
    stream = stream.join(forms.select("form_id"), "form_id", "left_semi")
    return stream.join(questions.select("question_id"), "question_id", "left_semi")


def current_answer_table(target: str) -> PartedTable:
    return PartedTable(f"{target}/answers", CURRENT_SCHEMA, ("response_id", "question_id"))


def count_table(target: str) -> PartedTable:
    return PartedTable(f"{target}/counts", COUNT_SCHEMA, ("form_id", "question_id"))


def add_counts(*tables: DataFrame) -> DataFrame:
    """The sum of several count tables. Values that no answer has any more stay, with count 0."""
    return reduce(DataFrame.unionByName, tables).groupBy(*COUNT_KEY).agg(F.sum("count").alias("count"))


def start_current_frequency(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start maintaining the current-answer frequency table of ``stream`` under ``target``.

    Each batch is merged into the stored current answers. What the touched parts held
    before is taken off the counts, and what they hold now is added.
    """
    prepared = stream.select("response_id", "question_id", "revision", "form_id", clean("answer").alias("value"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        before, now = current_answer_table(target).merge(batch, batch_id, merge_current)
        counted = lambda answers, n: answers.select(*COUNT_KEY, F.lit(n).cast("long").alias("count"))
        changes = add_counts(counted(before, -1), counted(now, 1)).where("count != 0").persist()
        count_table(target).merge(changes, batch_id, add_counts)
        changes.unpersist()

    return _start(prepared, fold, checkpoint, available_now)


def current_frequency(spark: SparkSession, target: str) -> DataFrame:
    """The frequency table kept by the stream: count and percent per form, question and value."""
    counts = count_table(target).read(spark).where("count > 0")
    return with_share(counts, ["form_id", "question_id"]).select(*COUNT_KEY, "count", "percent")


def answer_stream_current_frequency(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the answer feed into up-to-date per-form frequency tables; return the tables so far."""
    folder = folder or job_folder(spark, "answer_stream_current_frequency", root)
    stream = known_answer_stream(
        table_stream(spark, root, "answers"), table(spark, root, "forms"), table(spark, root, "questions")
    )
    query = start_current_frequency(stream, f"{folder}/frequency", f"{folder}/frequency_checkpoint")
    query.awaitTermination()
    return current_frequency(spark, f"{folder}/frequency")


def start_current_answers(stream: DataFrame, current: PartedTable, checkpoint: str, available_now: bool = True):
    """Start merging the feed into the table of current answers."""
    return _start(stream, lambda batch, batch_id: current.merge(batch, batch_id, merge_current), checkpoint, available_now)


def answers_current_upsert(spark: SparkSession, root: str, folder: str | None = None, parts: int = 16) -> DataFrame:
    """The current-answer table, the latest revision per (response, question), with what has arrived merged in.

    ``parts`` is fixed when the table is first made; a large feed needs more.
    """
    folder = folder or job_folder(spark, "answers_current_upsert", root)
    stream = table_stream(spark, root, "answers").select(*FEED_COLUMNS)
    current = PartedTable(f"{folder}/current", stream.schema, ("response_id", "question_id"), parts)
    start_current_answers(stream, current, f"{folder}/current_checkpoint").awaitTermination()
    return current.read(spark)


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def not_stored(batch: DataFrame, stored: DataFrame, day: str) -> DataFrame:
    """The distinct feed rows of a batch that are not among the stored ones.

    Copies of a row agree in ``day``, a partition column of ``stored``, so only the
    stored days that the batch touches are read.
    """
    days = [r[day] for r in batch.select(day).distinct().collect()]  # one value per calendar day
    known = stored.where(F.col(day).isin(days)).select(*FEED_KEY)
    return batch.dropDuplicates(FEED_KEY).join(known, FEED_KEY, "left_anti")


def counted_for_hourly_window(df: DataFrame) -> DataFrame:
    """Rows that count for their hourly window: received at most a day after the window ends."""
    window_end = F.date_trunc("hour", "answered_at") + F.expr("INTERVAL 1 HOUR")
    limit = F.unix_micros(window_end) + LATE_HOURS * MICROS_PER_HOUR
    return df.where(F.unix_micros("received_at") <= limit)


def hourly_counts(df: DataFrame) -> DataFrame:
    """(form_id, window_start, window_end, answers, responses) over distinct rows."""
    start = F.date_trunc("hour", "answered_at").alias("window_start")
    per_response = df.groupBy("form_id", start, "response_id").agg(F.count("*").alias("n"))
    counts = per_response.groupBy("form_id", "window_start").agg(
        F.sum("n").alias("answers"), F.count("*").alias("responses")
    )
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return counts.select("form_id", "window_start", end.alias("window_end"), "answers", "responses")


COUNTED_COLUMNS = ("response_id", "question_id", "revision", "form_id", "answered_at")
COUNTED_SCHEMA = (
    "response_id bigint, question_id bigint, revision int, form_id bigint, answered_at timestamp, answered_day date"
)
WINDOW_SCHEMA = (
    "form_id bigint, window_start timestamp, window_end timestamp, answers bigint, responses bigint, version int"
)


def start_hourly_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the hourly window counts.

    Each batch stores its new counted rows by day. It publishes the windows that no row can
    change any more, a day after their end by the newest arrival. Rows that come out of order
    give a window a new version, which replaces earlier ones.
    """
    counted = counted_for_hourly_window(stream).select(*COUNTED_COLUMNS, "received_at")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_batches(spark, f"{target}/rows", COUNTED_SCHEMA, before=batch_id)
        clocks = read_batches(spark, f"{target}/clock", CLOCK_SCHEMA, before=batch_id).select("clock")
        before = clocks.agg(F.max("clock")).first()[0] or 0
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
        clock = max(before, newest)
        spark.range(1).select(F.lit(clock).alias("clock")).write.mode("overwrite").parquet(batch_folder(f"{target}/clock", batch_id))
        batch = batch.select(*COUNTED_COLUMNS, F.to_date("answered_at").alias("answered_day"))
        new = not_stored(batch, stored, "answered_day")
        write_by_day(new, "answered_day", batch_folder(f"{target}/rows", batch_id))
        new = spark.read.schema(COUNTED_SCHEMA).parquet(batch_folder(f"{target}/rows", batch_id))
        days = [r[0] for r in new.select("answered_day").distinct().collect()]
        changed = new.select("form_id", F.date_trunc("hour", "answered_at").alias("window_start")).distinct()
        # Stored windows that have become final since the last batch lie in a few days as well.
        late = LATE_HOURS * MICROS_PER_HOUR
        since = F.to_date(F.timestamp_micros(F.lit(before - late - MICROS_PER_HOUR)))
        until = F.to_date(F.timestamp_micros(F.lit(clock - late)))
        rows = read_batches(spark, f"{target}/rows", COUNTED_SCHEMA, before=batch_id + 1)
        rows = rows.where(F.col("answered_day").isin(days) | F.col("answered_day").between(since, until))
        end = F.unix_micros("window_end") + late
        final = hourly_counts(rows).where(end < clock)
        due = final.where(end >= before).unionByName(
            final.where(end < before).join(changed, ["form_id", "window_start"], "left_semi")
        )
        due.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(batch_folder(f"{target}/windows", batch_id))

    return _start(counted, count, checkpoint, available_now)


CLOCK_SCHEMA = "clock bigint"


def published_windows(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every final hourly window."""
    windows = read_batches(spark, f"{target}/windows", WINDOW_SCHEMA)
    latest = F.max_by(F.struct("window_end", "answers", "responses"), "version").alias("w")
    return windows.groupBy("form_id", "window_start").agg(latest).select("form_id", "window_start", "w.*")


def all_windows(spark: SparkSession, target: str) -> DataFrame:
    """The published windows and, as if the feed ended here, those that could still change."""
    published = published_windows(spark, target)
    open_ones = hourly_counts(read_batches(spark, f"{target}/rows", COUNTED_SCHEMA)).join(
        published.select("form_id", "window_start"), ["form_id", "window_start"], "left_anti"
    )
    return published.unionByName(open_ones)


def answer_stream_hourly_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly answer counts per form from the streamed feed, over all that has arrived."""
    folder = folder or job_folder(spark, "answer_stream_hourly_counts", root)
    start_hourly_counts(table_stream(spark, root, "answers"), folder, f"{folder}/checkpoint").awaitTermination()
    return all_windows(spark, folder)


def late_rows(df: DataFrame) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros("answered_at")
    return df.where(delay > LATE_HOURS * MICROS_PER_HOUR).withColumn("delay_hours", delay / MICROS_PER_HOUR)


def on_time_rows(df: DataFrame) -> DataFrame:
    delay = F.unix_micros("received_at") - F.unix_micros("answered_at")
    return df.where(delay <= LATE_HOURS * MICROS_PER_HOUR)


def start_late_quarantine(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start splitting the feed into a quarantine of late rows and the main table of the others."""

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = [
            read_batches(spark, f"{target}/{part}", STORED_SCHEMA, before=batch_id).select(*FEED_KEY, "received_day")
            for part in ("main", "quarantine")
        ]
        batch = batch.withColumn("received_day", F.to_date("received_at"))
        new = not_stored(batch, stored[0].unionByName(stored[1]), "received_day").persist()
        for part, rows in (("quarantine", late_rows(new)), ("main", on_time_rows(new))):
            write_by_day(rows, "received_day", batch_folder(f"{target}/{part}", batch_id))
        new.unpersist()

    return _start(stream, split, checkpoint, available_now)


STORED_SCHEMA = "response_id bigint, question_id bigint, revision int, received_day date"
QUARANTINE_COLUMNS = ("response_id", "question_id", "revision", "form_id", "answered_at", "received_at", "delay_hours")
QUARANTINE_SCHEMA = (
    "response_id bigint, question_id bigint, revision int, form_id bigint, answered_at timestamp, "
    "received_at timestamp, delay_hours double"
)


def answer_stream_late_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the feed, divert rows received over a day after answering; return the quarantine."""
    folder = folder or job_folder(spark, "answer_stream_late_quarantine", root)
    query = start_late_quarantine(table_stream(spark, root, "answers"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_batches(spark, f"{folder}/table/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)
