"""Group differences, associations, the motivation score and answer changes against pandas and numpy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tabulo.operators.encode import LIKERT
from tabulo.plans import perceptions as p
from tabulo.plans.codebook import LIKERT_COLUMNS
from tabulo.sources.tables import GENERAL


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def coded(spark, root):
    return p.coded_answers(spark, root, GENERAL, p.coded_questions(spark, root, GENERAL)).toPandas()


def test_superiority_equals_all_pairs(spark, root, coded):
    for r in p.lab_member_perceptions(spark, root).collect():
        known = coded[coded[r.question].notna()]
        a, b = (known[known.in_lab == k][r.question].to_numpy() for k in (1, 0))
        wins = (a[:, None] > b).mean() + (a[:, None] == b).mean() / 2
        ties = np.unique(np.concatenate([a, b]), return_counts=True)[1].astype(float)
        n = len(a) + len(b)
        spread = np.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
        assert (r.member_count, r.other_count) == (len(a), len(b))
        assert [r.member_mean, r.other_mean, r.superiority] == pytest.approx([a.mean(), b.mean(), wins])
        assert r.z == pytest.approx((wins - 0.5) * len(a) * len(b) / spread)


def test_associations_equal_expected_counts(spark, root, coded):
    got = {(r.question_a, r.question_b): r for r in p.question_associations(spark, root).where("cohort = 'general'").collect()}
    questions = list(p.coded_questions(spark, root, GENERAL))
    assert set(got) == set(combinations(questions, 2))
    for a, b in list(got)[::7]:
        both = coded[[a, b]].dropna()
        seen = both.groupby([a, b]).size().unstack(fill_value=0).to_numpy()
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        chi = ((seen - expected) ** 2 / expected).sum()
        assert got[a, b].n == len(both) and got[a, b].chi_square == pytest.approx(chi, abs=1e-6)
        assert got[a, b].cramers_v == pytest.approx(np.sqrt(chi / len(both) / (min(seen.shape) - 1)), abs=1e-6)


def test_associations_with_missing_answers_and_copies(spark, tmp_path):
    # Made-up responses: one stands twice, others leave a question out or give no known answer.
    questions = [("general", q, LIKERT, i) for i, q in enumerate(("late", "early", "middle"))] + [("research", "late", LIKERT, 1)]
    spark.createDataFrame(questions, "form_kind string, alias string, scale string, position int").write.parquet(f"{tmp_path}/questions.parquet")
    spark.createDataFrame([(LIKERT, "low", 1), (LIKERT, "high", 5)], "scale string, label string, code int").write.parquet(f"{tmp_path}/scale_labels.parquet")
    rows = [(1, "low", "low ", None), (1, "low", "low ", None), (2, "high", "high", "?"), (3, None, "low", "high"), (4, None, None, None)]
    for name in ("general_responses", "research_responses"):
        spark.createDataFrame(rows, "response_id long, late string, early string, middle string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = p.question_associations(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [("general", "early", "middle", 1, 0.0, None), ("general", "late", "early", 2, 2.0, 1.0)]
    # Codes are paired in two steps, not by one expression that builds every pair of a response.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate posexplode") == 2 and "inline" not in plan


def test_motivation_is_the_first_component(spark, root, coded):
    x = coded.set_index("response_id")[list(LIKERT_COLUMNS[GENERAL])].astype(float)
    z = ((x - x.mean()) / x.std()).fillna(0)
    got = p.motivation_index(spark, root).toPandas().set_index("response_id").loc[z.index]
    assert (got.answered == x.notna().sum(axis=1)).all() and (got.motivation.isna() == (got.answered == 0)).all()
    largest = np.linalg.eigvalsh(z.T @ z)[-1]
    assert (got.motivation.fillna(0) ** 2).sum() == pytest.approx(largest)
    assert got.motivation.corr(z.lab_helps) > 0


def test_changes_follow_each_person_in_time(spark, tmp_path):
    # Made-up submissions: one person three times (once without a time), another once, and a reloaded copy.
    questions = [(kind, "lab_helps", LIKERT, 2) for kind in ("general", "research")]
    spark.createDataFrame(questions, "form_kind string, alias string, scale string, position int").write.parquet(f"{tmp_path}/questions.parquet")
    labels = [(LIKERT, "low", 1), (LIKERT, "high", 5)]
    spark.createDataFrame(labels, "scale string, label string, code int").write.parquet(f"{tmp_path}/scale_labels.parquet")
    rows = [
        (1, "a", "2025/06/23 1:00:00 PM GMT-3", " high"),
        (2, "a", "2025/06/23 9:00:00 AM GMT-3", "low"),
        (3, "a", None, "low "),
        (4, "b", None, "low"),
        (1, "a", "2025/06/23 1:00:00 PM GMT-3", " high"),
    ]
    schema = "response_id long, respondent_key string, submitted_text string, lab_helps string"
    for name in ("general_responses", "research_responses"):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = p.respondent_answer_changes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(c, "lab_helps", 1, to, 1, 50.0) for c in ("general", "research") for to in (1, 5)]
