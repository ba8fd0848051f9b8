"""Streaming jobs give the batch result after stops and restarts over files arriving in parts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabulo.plans.exports import load_cells
from tabulo.plans.feed import feed_question_frequency
from tabulo.session import checkpoint_root, job_folder
from tabulo.sources.tables import table
from tabulo.operators.current import current_answers, merge_current
from tabulo.streaming.answers import (
    QUARANTINE_SCHEMA,
    all_windows,
    answers_current_upsert,
    counted_for_hourly_window,
    current_frequency,
    hourly_counts,
    known_answer_stream,
    late_rows,
    start_current_frequency,
    start_hourly_counts,
    published_windows,
    start_late_quarantine,
)
from tabulo.streaming import reminders
from tabulo.streaming.common import read_batches, write_by_day
from tabulo.streaming.exports import loaded_cells, start_export_load
from tabulo.streaming.parted import PartedTable
from tabulo.streaming.reminders import sent_reminders, start_reminders


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_part(df, folder, name):
    """Write one Parquet file (not a folder) so the file stream sees it as one new file."""
    pdf = df.toPandas()
    for field in df.schema.fields:
        if field.dataType.typeName() == "timestamp":
            pdf[field.name] = pdf[field.name].dt.tz_localize("UTC")
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), os.path.join(folder, name), coerce_timestamps="us")


def split_feed(spark, root, parts=3):
    """The answer feed cut into ``parts`` frames in its stored order, which is not that of its times."""
    ordered = table(spark, root, "answers").withColumn("_t", F.monotonically_increasing_id())
    bounds = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    return [
        ordered.where((F.col("_t") > lo) & (F.col("_t") <= hi)).drop("_t") for lo, hi in zip(edges[:-1], edges[1:])
    ], None


def test_export_load_is_exactly_once_across_restarts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    files = table(spark, root, "export_files").orderBy("file_id")
    ids = [r.file_id for r in files.select("file_id").collect()]
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    forms, questions = table(spark, root, "forms"), table(spark, root, "questions")
    write_part(files.where(F.col("file_id").isin(ids[:5])), source, "part-0.parquet")
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_export_load(spark, stream, forms, questions, f"{work}/t", f"{work}/c").awaitTermination()
    write_part(files.where(F.col("file_id").isin(ids[5:])), source, "part-1.parquet")
    write_part(files.where(F.col("file_id").isin(ids[:2])), source, "part-2.parquet")  # re-delivered exports
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_export_load(spark, stream, forms, questions, f"{work}/t", f"{work}/c").awaitTermination()
    expected, _ = load_cells(files, forms, questions)
    assert as_set(loaded_cells(spark, f"{work}/t")) == as_set(expected)


def test_current_frequency_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    parts, _ = split_feed(spark, root)
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    schema = table(spark, root, "answers").schema
    forms, questions = table(spark, root, "forms"), table(spark, root, "questions")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        known = known_answer_stream(stream, forms, questions)
        start_current_frequency(known, f"{work}/counts", f"{work}/ck").awaitTermination()

    write_part(parts[0], source, "part-0.parquet")
    run()
    write_part(parts[1], source, "part-1.parquet")
    write_part(parts[0].limit(200), source, "part-1b.parquet")  # rows delivered again
    write_part(parts[2], source, "part-2.parquet")
    run()
    assert as_set(current_frequency(spark, f"{work}/counts")) == as_set(feed_question_frequency(spark, root))


def test_a_batch_rewrites_only_the_parts_it_touches(spark):
    # Made-up answers; a batch that is run again after later ones failed gives the same table.
    schema = "response_id long, question_id long, revision int, answer string"
    current = PartedTable(tempfile.mkdtemp(prefix="out-"), schema, ("response_id", "question_id"), parts=8)
    first = spark.createDataFrame([(r, q, 0, "a") for r in range(40) for q in (1, 2)] + [(None, 1, 0, None)], schema)
    current.merge(first, 0, merge_current)
    assert set(current.versions(spark).values()) == {0}
    small = spark.createDataFrame([(7, 1, 1, "b"), (7, 1, 1, "b"), (7, 1, 0, "a")], schema)
    for _ in range(2):
        before, now = current.merge(small, 1, merge_current)
        assert sorted(current.versions(spark).values()) == [0] * 7 + [1]
        assert before.count() == now.count() < 81
        assert as_set(current.read(spark)) == as_set(merge_current(first, small))
    current.merge(small.limit(0), 2, merge_current)
    assert as_set(current.read(spark)) == as_set(merge_current(first, small))


def test_late_quarantine_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    parts, _ = split_feed(spark, root, parts=2)
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    schema = table(spark, root, "answers").schema
    for i, p in enumerate(parts):
        write_part(p, source, f"part-{i}.parquet")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start_late_quarantine(stream, f"{work}/t", f"{work}/ck").awaitTermination()
    cols = ["response_id", "question_id", "revision", "form_id", "answered_at", "received_at", "delay_hours"]
    got = read_batches(spark, f"{work}/t/quarantine", QUARANTINE_SCHEMA).select(*cols)
    expected = late_rows(table(spark, root, "answers").distinct()).select(*cols)
    assert as_set(got) == as_set(expected)
    main = read_batches(spark, f"{work}/t/main", "response_id long")
    assert main.count() + got.count() == table(spark, root, "answers").distinct().count()


def test_every_day_of_a_batch_is_one_file(spark):
    # Made-up answers over 20 days, each day spread over all tasks.
    rows = spark.range(0, 2000, 1, 8).select(F.col("id"), F.date_add(F.lit("2025-01-01"), (F.col("id") % 20).cast("int")).alias("day"))
    folder = tempfile.mkdtemp(prefix="out-")
    write_by_day(rows, "day", folder)
    files = [[f for f in names if f.endswith(".parquet")] for at, _, names in os.walk(folder) if "day=" in at]
    assert [len(f) for f in files] == [1] * 20
    assert spark.read.parquet(folder).count() == 2000


def test_hourly_windows_follow_rows_in_any_order_across_restarts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    parts, _ = split_feed(spark, root)
    source, work = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    schema = table(spark, root, "answers").schema
    for i, p in enumerate(parts):
        write_part(p, source, f"part-{i}.parquet")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start_hourly_counts(stream, f"{work}/w", f"{work}/ck").awaitTermination()
    answers = table(spark, root, "answers").dropDuplicates(["response_id", "question_id", "revision"])
    expected = hourly_counts(counted_for_hourly_window(answers))
    assert as_set(all_windows(spark, f"{work}/w")) == as_set(expected)
    # Only windows that ended a day before the newest arrival are published.
    newest = answers.agg(F.max("received_at")).first()[0]
    final = expected.where(F.expr("window_end + INTERVAL 24 HOURS") < F.lit(newest))
    assert as_set(published_windows(spark, f"{work}/w")) == as_set(final)


def test_reminders_come_once_and_only_when_certain(spark):
    # Made-up answers to a form with three questions, in the order of their arrival.
    forms = spark.createDataFrame([(1, "k", "2025-02-01 00:00:00")], "form_id long, form_kind string, closed_at string")
    forms = forms.withColumn("closed_at", F.to_timestamp("closed_at"))
    questions = spark.createDataFrame([(q, "k") for q in (11, 12, 13)], "question_id long, form_kind string")
    work, source = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="src-")
    arrivals = [
        [(7, 11, "01-01 10:00", "01-01 10:00"), (8, 11, "01-01 10:00", "01-01 10:00"), (9, 11, "01-01 10:00", "01-01 10:00")],
        # 8 goes on exactly a day later, and this arrives a day late; 9 goes on too late.
        [(8, 12, "01-02 10:00", "01-03 10:00"), (9, 12, "01-02 10:01", "01-03 10:00"), (9, 12, "01-02 10:01", "01-03 10:00")],
        [(9, 13, "01-03 09:00", "01-03 10:01"), (5, 99, "01-03 09:00", "01-03 10:01"), (7, 12, "01-01 11:00", "01-03 10:01")],
        [(6, 11, "01-31 12:00", "01-31 12:00")],
    ]
    seen = []
    for i, rows in enumerate(arrivals):
        rows = [(r, 1, q, f"2025-{a}:00", f"2025-{b}:00") for r, q, a, b in rows]
        df = spark.createDataFrame(rows, "response_id long, form_id long, question_id long, answered_at string, received_at string")
        df = df.withColumns({c: F.to_timestamp(c) for c in ("answered_at", "received_at")})
        write_part(df, source, f"part-{i}.parquet")
        start_reminders(spark.readStream.schema(df.schema).parquet(source), forms, questions, f"{work}/t", f"{work}/c").awaitTermination()
        sent = sent_reminders(spark, f"{work}/t").orderBy("response_id", "last_answered_at").collect()
        seen.append([(r.response_id, f"{r.last_answered_at:%m-%d %H:%M}", r.missing) for r in sent])
    first = [(7, "01-01 10:00", 2), (9, "01-01 10:00", 2)]
    assert seen == [[], [], first, [first[0], (8, "01-02 10:00", 1), first[1]]]


def test_tasks_that_order_answers_stay_small(spark, monkeypatch):
    # Made-up responses: each answers two of three questions, the first one twice and at the same time.
    forms = spark.sql("SELECT 1L AS form_id, 'k' AS form_kind, timestamp'2025-02-01' AS closed_at")
    questions = spark.createDataFrame([(q, "k") for q in (11, 12, 13)], "question_id long, form_kind string")
    answers = spark.range(40).selectExpr("id AS response_id", "1L AS form_id", "explode(array(11L, 11L, 12L)) AS question_id")
    answers = answers.withColumn("answered_at", F.lit("2025-01-01 10:00:00").cast("timestamp"))
    monkeypatch.setattr(reminders, "TASK_ANSWERS", 10)
    found = reminders.reminders(answers, forms, questions)
    assert "hashpartitioning(response_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert ", 13), REPARTITION_BY_NUM" in plan
    assert sorted((r.response_id, r.missing) for r in found.collect()) == [(i, 1) for i in range(40)]


def test_lasting_folders_do_not_move_when_the_folder_is_set_on_the_context_only(spark):
    given = spark.sparkContext.getCheckpointDir()
    assert job_folder(spark, "job", "source") == job_folder(spark, "job", "source")
    if given and not spark.conf.get("spark.checkpoint.dir", None):
        assert checkpoint_root(spark) == given.rpartition("/")[0]


def test_jobs_go_on_where_they_stopped(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tables-")
    os.mkdir(os.path.join(root, "answers.parquet"))
    parts, _ = split_feed(spark, os.path.join(data_dir, "sf0.001"), parts=2)
    for i, p in enumerate(parts):
        write_part(p, os.path.join(root, "answers.parquet"), f"part-{i}.parquet")
        merged = answers_current_upsert(spark, root)
    assert as_set(merged) == as_set(current_answers(table(spark, root, "answers")))
    assert as_set(answers_current_upsert(spark, root)) == as_set(merged)
