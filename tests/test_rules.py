"""The cleaning, encoding, counting and rounding rules, on small rows built here."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from tabulo.functions.numbers import pct
from tabulo.functions.text import MISSING_TOKENS, WHITESPACE, clean, null_if_missing_token
from tabulo.operators.compare import compare_cohorts, level_shares
from tabulo.operators.crosstab import two_way, wide_counts, wide_row_percent
from tabulo.operators.encode import encode_columns, unmapped_counts
from tabulo.operators.frequency import frequency_table, order_by_value, with_count_position
from tabulo.operators.report import report_entries, survey_report

SCALES = [
    ("likert", "Discordo totalmente", 1),
    ("likert", "Discordo parcialmente", 2),
    ("likert", "Nem concordo nem discordo", 3),
    ("likert", "Neutro", 3),
    ("likert", "Concordo parcialmente", 4),
    ("likert", "Concordo totalmente", 5),
    ("yes_no", "Não", 0),
    ("yes_no", "Sim", 1),
    ("yes_no", "Sim", 1),  # a repeated codebook row must not duplicate responses
]


def labels(spark):
    return spark.createDataFrame(SCALES, "scale string, label string, code int")


def strings(spark, values, name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} string")


def test_whitespace_set_matches_python_strip():
    assert len(WHITESPACE) == 29
    every = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or chr(c) in "\x1c\x1d\x1e\x1f")
    assert set(WHITESPACE) == {c for c in every if (c + "a").strip() == "a"}


def test_clean_strips_every_outer_whitespace_and_keeps_inner(spark):
    values = [ch + "a  b" + ch for ch in WHITESPACE] + ["   ", None, "　Sim ", "a\tb"]
    got = [r.c for r in strings(spark, values).orderBy("id").select(clean("x").alias("c")).collect()]
    assert got[:29] == ["a  b"] * 29
    assert got[29:] == ["", None, "Sim", "a\tb"]


def test_clean_is_idempotent_and_casts_numbers(spark):
    df = spark.createDataFrame([(7, " x ")], "n int, s string")
    row = df.select(clean("n").alias("n"), clean(clean("s")).alias("s")).first()
    assert row.n == "7" and row.s == "x"


def test_missing_tokens_become_null_but_padded_text_stays(spark):
    values = list(MISSING_TOKENS) + [" NA ", "Sim", "na"]
    got = [r.v for r in strings(spark, values).orderBy("id").select(null_if_missing_token("x").alias("v")).collect()]
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA ", "Sim", "na"]


def test_likert_encoding_is_exact_after_trimming(spark):
    values = [" Neutro ", "Concordo totalmente", "concordo totalmente", "Boa", "", None]
    df = encode_columns(strings(spark, values), labels(spark), {"x_code": ("x", "likert")})
    assert [r.x_code for r in df.orderBy("id").collect()] == [3, 5, None, None, None, None]
    audit = unmapped_counts(df, {"x": "x_code"}).first()
    assert (audit.question, audit.unmapped) == ("x", 4)


def test_yes_no_encoding_rejects_case_and_decomposed_accents(spark):
    values = ["Sim", "Não", "Nao", unicodedata.normalize("NFD", "Não"), "sim", "\tSim　"]
    df = encode_columns(strings(spark, values), labels(spark), {"x_code": ("x", "yes_no")})
    assert [r.x_code for r in df.orderBy("id").collect()] == [1, 0, None, None, None, 1]


def test_frequency_keeps_null_in_rows_and_denominator(spark):
    df = strings(spark, ["Sim", "Sim", "Não", None])
    rows = [tuple(r) for r in order_by_value(frequency_table(df, "x")).collect()]
    assert rows == [("Não", 1, 25.0), ("Sim", 2, 50.0), (None, 1, 25.0)]
    dropna = [tuple(r) for r in order_by_value(frequency_table(df, "x", dropna=True)).collect()]
    assert dropna == [("Não", 1, 33.3), ("Sim", 2, 66.7)]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (5, 16), (17, 2000), (1, 8), (3, 8)], "n long, t long")
    got = [r.p for r in df.select(pct("n", "t").alias("p")).collect()]
    assert got == [6.2, 31.2, 0.8, 12.5, 37.5]


def test_two_way_drops_null_keys_and_wide_fills_zero(spark):
    pairs = [("a", 1), ("a", None), (None, 2), ("b", 2), ("b", 10)]
    df = spark.createDataFrame(pairs, "r string, c int")
    wide = {tuple(r)[0]: tuple(r)[1:] for r in wide_counts(df, "r", "c", [1, 2, 10]).collect()}
    assert wide == {"a": (1, 0, 0), "b": (0, 1, 1)}
    pct_wide = {tuple(r)[0]: tuple(r)[1:] for r in wide_row_percent(df, "r", "c", [1, 2, 10]).collect()}
    assert pct_wide == {"a": (100.0, 0.0, 0.0), "b": (0.0, 50.0, 50.0)}
    long = sorted(tuple(r) for r in two_way(df, "r", "c").collect())
    assert long == [("a", 1, 1, 100.0), ("b", 2, 1, 50.0), ("b", 10, 1, 50.0)]


def test_order_by_value_and_by_count(spark):
    freq = frequency_table(strings(spark, ["2", "2", "10", None]), "x")
    assert [r.value for r in order_by_value(freq).collect()] == ["10", "2", None]
    ranked = with_count_position(freq).orderBy("position").collect()
    assert [(r.position, r.value) for r in ranked] == [(1, "2"), (2, "10"), (3, None)]


def test_cohort_compare_fills_missing_levels(spark):
    rows = [("general", 1), ("general", 1), ("general", 5), ("research", 2), ("research", None)]
    df = spark.createDataFrame(rows, "cohort string, level int")
    out = compare_cohorts(level_shares(df, "level", ["cohort"]), ["general", "research"]).orderBy("level").collect()
    assert [tuple(r) for r in out] == [
        (1, 2, 66.7, 0, 0.0),
        (2, 0, 0.0, 1, 100.0),
        (5, 1, 33.3, 0, 0.0),
    ]


def _expand(cells):
    return [(r, c) for r, c, n in cells for _ in range(n)]


def test_golden_two_way_tables(spark):
    lab = _expand([(0, lvl, n) for lvl, n in zip(range(1, 6), (1, 1, 2, 5, 9))]
                  + [(1, lvl, n) for lvl, n in zip(range(1, 6), (0, 0, 0, 7, 4))])
    df = spark.createDataFrame(lab, "in_lab int, lab_helps int")
    got = {(r.row_value, r.col_value): r.percent for r in two_way(df, "in_lab", "lab_helps").collect()}
    assert [got[(0, lvl)] for lvl in range(1, 6)] == [5.6, 5.6, 11.1, 27.8, 50.0]
    assert [got[(1, lvl)] for lvl in (4, 5)] == [63.6, 36.4]
    assert (1, 1) not in got
    role = _expand([("Bolsista", 0, 11), ("Bolsista", 1, 5), ("Voluntário", 0, 1), ("Voluntário", 1, 5)])
    df = spark.createDataFrame(role, "role string, quit int")
    got = {(r.row_value, r.col_value): r.percent for r in two_way(df, "role", "quit").collect()}
    assert got == {("Bolsista", 0): 68.8, ("Bolsista", 1): 31.2, ("Voluntário", 0): 16.7, ("Voluntário", 1): 83.3}


def test_report_mixes_frequency_and_two_way_denominators(spark):
    rows = [(1, "Sim", 1, 5), (2, " Sim", 1, None), (3, None, 0, 4), (4, "Não", 0, 4)]
    df = spark.createDataFrame(rows, "response_id int, in_lab string, in_lab_code int, lab_helps_code int")
    entries = report_entries(
        df, "general", {"in_lab": clean("in_lab")},
        [("in_lab", F.col("in_lab_code"), "lab_helps", F.col("lab_helps_code"))],
    )
    out = {(r.kind, r.row_value, r.col_value): (r["count"], r.percent) for r in survey_report([entries]).collect()}
    assert out[("frequency", "Sim", None)] == (2, 50.0)
    assert out[("frequency", None, None)] == (1, 25.0)
    assert out[("crosstab", "1", "5")] == (1, 100.0)
    assert out[("crosstab", "0", "4")] == (2, 100.0)
    assert len(out) == 5


def test_empty_input_gives_empty_tables_and_zero_unmapped(spark):
    df = spark.createDataFrame([], "id int, x string")
    assert frequency_table(df, "x").count() == 0
    coded = encode_columns(df, labels(spark), {"x_code": ("x", "likert")})
    assert unmapped_counts(coded, {"x": "x_code"}).first().unmapped == 0
    assert two_way(coded, "x", "x_code").count() == 0


def test_ordered_positions_across_many_partitions(spark):
    from tabulo.operators.frequency import ordered_positions

    # Made-up counts with heavy ties, spread over many sort partitions; a null value ranks last among its ties.
    rows = [(f"v{i:04d}", (i * 7919) % 13) for i in range(3000)] + [(None, 5)]
    df = spark.createDataFrame(rows, "value string, count bigint").repartition(16)
    order = [F.desc("count"), F.col("value").asc_nulls_last()]
    got = [(r.position, r.value) for r in ordered_positions(df, order).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(got) == [(i + 1, v) for i, (v, _) in enumerate(expected)]
