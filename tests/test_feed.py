"""Current answers of a revisioned feed, and feed validation, on rows built here."""

from __future__ import annotations

import datetime as dt

from tabulo.operators.current import current_answers, merge_current
from tabulo.operators.validate import with_reason
from tabulo.plans.feed import feed_survey_report

SCHEMA = "response_id long, form_id long, question_id long, revision int, answer string"
ROWS = [
    (1, 10, 100, 1, "Sim"),
    (1, 10, 100, 2, "Não"),
    (1, 10, 100, 2, "Não"),  # re-delivered copy
    (1, 10, 101, 1, None),
    (2, 10, 100, 1, " Sim "),
]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_revision_wins_and_copies_count_once(spark):
    cur = as_set(current_answers(spark.createDataFrame(ROWS, SCHEMA)))
    assert cur == [(1, 10, 100, 2, "Não"), (1, 10, 101, 1, None), (2, 10, 100, 1, " Sim ")]


def test_merge_is_order_free_and_idempotent(spark):
    full = as_set(current_answers(spark.createDataFrame(ROWS, SCHEMA)))
    late_first = spark.createDataFrame(ROWS[1:3], SCHEMA)
    rest = spark.createDataFrame([ROWS[0], *ROWS[3:]], SCHEMA)
    merged = merge_current(current_answers(late_first), rest)
    assert as_set(merged) == full
    assert as_set(merge_current(merged, rest)) == full
    assert as_set(merge_current(merged, late_first)) == full


def test_validation_reasons_in_order(spark):
    t = dt.datetime(2024, 3, 1)
    forms = spark.createDataFrame([(10, "general", t), (20, "research", t)],
                                  "form_id long, form_kind string, opened_at timestamp")
    questions = spark.createDataFrame([(100, "general"), (200, "research")], "question_id long, form_kind string")
    answers = spark.createDataFrame(
        [
            (1, 99, 100, 1, t),  # unknown form wins over the rest
            (2, 10, 999, 1, t),
            (3, 10, 200, 1, t),
            (4, 10, 100, 1, t - dt.timedelta(days=1)),
            (5, 10, 100, 1, t + dt.timedelta(days=400)),  # after closing is still valid
        ],
        "response_id long, form_id long, question_id long, revision int, answered_at timestamp",
    )
    got = {r.response_id: r.reason for r in with_reason(answers, forms, questions).collect()}
    assert got == {1: "unknown_form", 2: "unknown_question", 3: "wrong_form_kind", 4: "before_open", 5: None}


def test_report_of_a_small_feed(spark, tmp_path):
    tables = {
        "forms": ([(10, "general", 1, "A")], "form_id long, form_kind string, wave int, campus string"),
        "questions": (
            [(1, "general", "in_lab", "yes_no"), (2, "general", "lab_helps", "likert"), (3, "research", "lab_helps", "likert")],
            "question_id long, form_kind string, alias string, scale string",
        ),
        "scale_labels": ([("yes_no", "Sim", 1), ("likert", "Neutro", 3)], "scale string, label string, code int"),
        # Response 2 skips a question, 3 revises one and has an answer without a code, 4 answers another kind's question.
        "answers": (
            [
                (1, 10, 1, 1, "Sim "), (1, 10, 2, 1, "Neutro"), (1, 10, 2, 1, "Neutro"), (2, 10, 1, 1, "Sim"),
                (3, 10, 1, 1, "?"), (3, 10, 1, 2, "Sim"), (3, 10, 2, 1, None), (4, 10, 3, 1, "Neutro"),
            ],
            SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in feed_survey_report(spark, str(tmp_path)).collect()}
    assert got == {
        (10, "general", "frequency", "in_lab", None, "Sim", None, 3, 100.0),
        (10, "general", "frequency", "lab_helps", None, "Neutro", None, 1, 50.0),
        (10, "general", "frequency", "lab_helps", None, None, None, 1, 50.0),
        (10, "general", "crosstab", "in_lab", "lab_helps", "1", "3", 1, 100.0),
    }
