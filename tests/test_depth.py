"""Follow-up, intervals, patterns, reliability and noise against direct calculation on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulo.operators.asof import with_latest_before
from tabulo.operators.intervals import share_intervals
from tabulo.operators.patterns import outcome_patterns
from tabulo.operators.privacy import geometric_noise, with_noise
from tabulo.operators.survival import stage_survival
from tabulo.plans import depth
from tabulo.plans.depth import reliability, survey_report_intervals
from tabulo.plans.motivation import motivation_survey_report
from tabulo.plans.quitting import quit_answer_patterns
from tabulo.plans.release import EPSILON, public_noisy_frequencies, spent_privacy_budget

START = datetime(2025, 1, 1)


def test_latest_before_equals_a_search_of_all_rows(spark):
    rng = random.Random(6)

    def rows(count):
        times = [START + timedelta(hours=rng.randint(0, 300)) for _ in range(count)]
        keys = [rng.choice(["a", "a", "a", "b", None]) for _ in range(count)]
        return [(i, k, t if rng.random() < 0.95 else None) for i, (k, t) in enumerate(zip(keys, times))]

    left, right = rows(200), rows(150)
    schema = "id long, key string, at timestamp"
    got = with_latest_before(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "key", "at", "id", span_seconds=36_000)
    found = {r.id: r.earlier and r.earlier.id for r in got.collect()}
    assert len(found) == len(left) and got.columns == ["id", "key", "at", "earlier"]
    for i, key, at in left:
        earlier = [(t, j) for j, k, t in right if key and at and t and k == key and t < at]
        assert found[i] == (max(earlier)[1] if earlier else None)


def test_survival_equals_a_hand_worked_curve(spark):
    # Ten people, three stages: two give up at the first and one is only known to have reached it.
    reached = [("g", 1, True)] * 2 + [("g", 1, False)] + [("g", 2, True)] * 3 + [("g", 3, False)] * 4
    stages = spark.createDataFrame([("g", i, f"q{i}") for i in (1, 2, 3, 4)] + [("h", 1, "none")], "k string, stage int, name string")
    got = stage_survival(spark.createDataFrame(reached, "k string, stage int, ended boolean"), stages, "k", "stage", "ended")
    rows = {r.name: (r.reached, r.gave_up, round(r.remaining, 9)) for r in got.collect()}
    assert rows == {"q1": (10, 2, 0.8), "q2": (7, 3, round(0.8 * 4 / 7, 9)), "q3": (4, 0, round(0.8 * 4 / 7, 9))}


def test_intervals_follow_the_cluster_formula(spark):
    rng = random.Random(7)
    rows = [("t", rng.choice(["x", "x", "y", None]), f"p{rng.randint(0, 25)}") for _ in range(90)]
    rows += [("same", "x", "p1"), ("same", "x", "p2"), ("one", "x", "p1"), ("one", "y", "p1")]
    got = share_intervals(spark.createDataFrame(rows, "b string, v string, person string"), ["b"], ["v"], "person").collect()
    assert len(got) == 3 + 1 + 2
    for r in got:
        n = Counter(p for b, _, p in rows if b == r.b)
        h = Counter(p for b, v, p in rows if b == r.b and v == r.v)
        assert r.people == len(n)
        if r.b != "t":
            assert r.low is None and r.high is None
            continue
        total, k = sum(n.values()), len(n)
        p = sum(h.values()) / total
        se = math.sqrt(k / (k - 1) * sum((h[x] - p * n[x]) ** 2 for x in n)) / total
        assert (r.low, r.high) == pytest.approx((max(0, 100 * (p - 1.96 * se)), min(100, 100 * (p + 1.96 * se))))


def test_intervals_count_merged_entries_alike(spark):
    rng = random.Random(10)
    rows = [(b, rng.choice(["x", "y", None]), rng.choice(["p1", "p2", "p3", None])) for b in "tu" for _ in range(40)]
    entries = spark.createDataFrame(rows, "b string, v string, person string")
    merged = entries.groupBy("b", "v", "person").agg(F.count("*").alias("times"))
    plain, fewer = (share_intervals(df, ["b"], ["v"], "person", times=t) for df, t in ((entries, None), (merged, "times")))
    assert sorted(map(str, fewer.collect())) == sorted(map(str, plain.collect()))


def test_intervals_gather_people_before_the_answers_are_unpivoted(spark, data_dir, monkeypatch):
    monkeypatch.setattr(depth, "write_and_read", lambda df, path: df)
    plan = survey_report_intervals(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "respondent_key" in line]
    assert shuffles and not [line for line in shuffles if "row_question" in line]


def test_intervals_surround_the_report(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = survey_report_intervals(spark, root)
    report = motivation_survey_report(spark, root)
    assert sorted(map(str, got.select(report.columns).collect())) == sorted(map(str, report.collect()))
    for r in got.where("low IS NOT NULL").collect():
        assert r.low - 0.05 <= r.percent <= r.high + 0.05


def test_patterns_equal_counting_every_combination(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(120):
        row = [f"{q}={rng.choice('112')}" for q in "abcd" if rng.random() < 0.9]
        rows.append((row, rng.random() < 0.3))
    got = outcome_patterns(spark.createDataFrame(rows, "items array<string>, hit boolean"), "items", "hit", 5)
    held, hits = defaultdict(int), defaultdict(int)
    for row, hit in rows:
        for size in range(1, 5):
            for pattern in combinations(sorted(row), size):
                held[pattern] += 1
                hits[pattern] += hit
    expected = {p: (n, hits[p]) for p, n in held.items() if 100 * n >= 5 * len(rows)}
    assert {tuple(r["items"]): (r["rows"], r["hits"]) for r in got.collect()} == expected
    empty = spark.createDataFrame([], "items array<string>, hit boolean")
    assert outcome_patterns(empty, "items", "hit", 5).count() == 0


def test_patterns_are_returned_as_counted(spark):
    rows = [(["a=1", "b=1"], True), (["a=1", "b=1"], False), (["a=1"], False), ([], False)]
    got = outcome_patterns(spark.createDataFrame(rows, "items array<string>, hit boolean"), "items", "hit", 50)
    assert sorted((r["items"], r["rows"], r["hits"], r["share"]) for r in got.collect()) == [
        (["a=1"], 3, 1, 0.25), (["a=1", "b=1"], 2, 1, 0.25), (["b=1"], 2, 1, 0.25)
    ]
    # Using the result must not go through the rows again.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "frequent_sets" in plan and "ExistingRDD" not in plan and "Join" not in plan


def test_quit_patterns_with_missing_answers_and_copies(spark, tmp_path):
    # Made-up responses: one stands twice, one has no codable answer to the outcome, others leave questions out.
    questions = [("research", "lacks_time", "likert", 1), ("research", "thought_quitting", "yes_no", 2)]
    spark.createDataFrame(questions, "form_kind string, alias string, scale string, position int").write.parquet(f"{tmp_path}/questions.parquet")
    labels = [("likert", "low", 1), ("likert", "high", 5), ("yes_no", "yes", 1), ("yes_no", "no", 0)]
    spark.createDataFrame(labels, "scale string, label string, code int").write.parquet(f"{tmp_path}/scale_labels.parquet")
    answers = [("high", "yes", "a "), ("high", "yes", "a "), ("high", "no", None), (None, "no", "a"), ("?", "no", ""), ("high", None, "a")]
    rows = [(max(i, 1), *row) for i, row in enumerate(answers)]
    schema = "response_id long, lacks_time string, thought_quitting string, role string"

    def patterns(folder, rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/research_responses.parquet")
        return sorted(map(tuple, quit_answer_patterns(spark, str(folder)).collect()))

    assert patterns(tmp_path, rows) == [
        ("lacks_time=5", 1, 2, 1, 2.0), ("lacks_time=5 & role=a", 2, 1, 1, 4.0), ("role=", 1, 1, 0, 0.0), ("role=a", 1, 2, 1, 2.0)
    ]
    assert patterns(tmp_path, [r for r in rows if r[2] != "yes"])[0] == ("lacks_time=5", 1, 1, 0, None)
    assert patterns(tmp_path, []) == []


def test_reliability_equals_its_definition():
    rng = np.random.default_rng(9)
    x = np.clip(rng.integers(1, 6, (60, 1)) + rng.integers(-1, 2, (60, 4)), 1, 5)
    x[:, 3] = 2
    found = reliability(len(x), x.sum(axis=0).astype(object), (x.T @ x).astype(object))
    total = x.sum(axis=1)
    alpha = 4 / 3 * (1 - x.var(axis=0, ddof=1).sum() / total.var(ddof=1))
    for i, (whole, without, rest) in enumerate(found):
        others = np.delete(x, i, 1)
        expected = 3 / 2 * (1 - others.var(axis=0, ddof=1).sum() / others.sum(axis=1).var(ddof=1))
        assert (whole, without) == pytest.approx((alpha, expected))
        assert rest is None if i == 3 else rest == pytest.approx(np.corrcoef(x[:, i], total - x[:, i])[0, 1])
    assert reliability(1, np.ones(2), np.ones((2, 2))) == [(None, None, None)] * 2


def test_noise_is_balanced_and_bounded_by_the_budget(spark):
    draws = [geometric_noise(1.0, 4, random.Random(seed)) for seed in range(40_000)]
    decay = math.exp(-1 / 4)
    assert abs(np.mean(draws)) < 0.15
    assert np.mean(np.abs(draws)) == pytest.approx(2 * decay / (1 - decay**2), rel=0.05)
    seen = Counter(draws)
    for value in range(-4, 4):
        assert abs(math.log(seen[value] / seen[value + 1])) < 1 / 4 + 0.12
    counts = spark.createDataFrame([(i, 1000) for i in range(50)], "id long, n long")
    noisy = [r.n for r in with_noise(counts, "n", 1.0, 16).collect()]
    assert len(set(noisy)) > 10 and all(abs(n - 1000) < 600 for n in noisy)


def test_every_noisy_release_is_recorded(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = public_noisy_frequencies(spark, root)
    before = spent_privacy_budget(spark, root).count()
    second = public_noisy_frequencies(spark, root)
    spent = [r.epsilon for r in spent_privacy_budget(spark, root).collect()]
    assert spent == [EPSILON] * (before + 1)
    assert first.columns == ["question", "code", "noisy_count"]
    assert first.select("question", "code").exceptAll(second.select("question", "code")).count() == 0
    assert first.collect() == first.collect()
