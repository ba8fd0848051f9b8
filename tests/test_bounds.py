"""Jobs without an exact statement, checked against exact results or their stated bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabulo.plans import feed, submissions
from tabulo.sources.tables import table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_respondents_within_error(spark, root):
    est = {r.form_id: r.respondents for r in submissions.approx_distinct_respondents_by_form(spark, root).collect()}
    both = table(spark, root, "general_responses").select("form_id", "respondent_key").unionByName(
        table(spark, root, "research_responses").select("form_id", "respondent_key")
    )
    exact = {r.form_id: r.n for r in both.groupBy("form_id").agg(F.count_distinct("respondent_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for form, n in exact.items():
        assert abs(est[form] - n) <= max(0.05 * n, 2)


def test_completion_quantiles_are_durations_near_the_exact_rank(spark, root):
    current = feed.known_current_answers(spark, root, columns=("answered_at",))
    per = current.groupBy("response_id").agg(
        F.max("form_id").alias("form_id"),
        ((F.unix_micros(F.max("answered_at")) - F.unix_micros(F.min("answered_at"))) / 1e6).alias("d"),
    ).toPandas()
    got = feed.approx_completion_time_quantiles(spark, root).toPandas().set_index("form_id")
    for form, g in per.groupby("form_id"):
        durations = sorted(g["d"])
        n = len(durations)
        assert got.loc[form, "responses"] == n
        for col, q in (("p50_seconds", 0.5), ("p90_seconds", 0.9)):
            value = got.loc[form, col]
            ranks = [i + 1 for i, d in enumerate(durations) if d == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_sample_is_stable_within_bounds_and_from_the_input(spark, root):
    a = submissions.stratified_sample_by_form(spark, root)
    b = submissions.stratified_sample_by_form(spark, root)
    assert sorted(r.response_id for r in a.collect()) == sorted(r.response_id for r in b.collect())
    population = table(spark, root, "general_responses").select("response_id", "form_id", "lab_helps").distinct()
    assert a.subtract(population).count() == 0
    assert a.count() == a.select("response_id").distinct().count()
    sizes = {r.form_id: r["count"] for r in population.groupBy("form_id").count().collect()}
    picked = {r.form_id: r["count"] for r in a.groupBy("form_id").count().collect()}
    for form, n in sizes.items():
        assert abs(picked.get(form, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
