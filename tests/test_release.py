"""Telling words, the public release and answer profiles on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tabulo.plans.perceptions import comment_terms_by_switch_intent
from tabulo.plans.release import public_responses_release, shared_by_many


def test_telling_words(spark, tmp_path):
    labels = [("yes_no", "Sim", 1), ("yes_no", "Não", 0)]
    spark.createDataFrame(labels, "scale string, label string, code int").write.parquet(f"{tmp_path}/scale_labels.parquet")
    # Made-up comments; the second stores its accent apart from the letter.
    rows = [
        (1, " Sim", "Avó, avó! ruim"), (2, "Sim", "AVÓ 2x"), (3, "Não", "avo bom"), (4, "Não", "12 !"),
        (5, None, "ruim"), (6, "Sim", None), (1, " Sim", "Avó, avó! ruim"),
    ]
    spark.createDataFrame(rows, "response_id long, may_switch string, comment string").write.parquet(f"{tmp_path}/general_responses.parquet")
    got = {r.term: r for r in comment_terms_by_switch_intent(spark, str(tmp_path)).collect()}
    assert {t: (r.switch_comments, r.other_comments) for t, r in got.items()} == {
        "avó": (2, 0), "ruim": (1, 0), "x": (1, 0), "avo": (0, 1), "bom": (0, 1),
    }
    assert got["avó"].log_odds == pytest.approx(math.log(2.5 / 0.5) - math.log(0.5 / 1.5))


def test_rare_combinations_stay_private(spark):
    rows = [("a", None, f"p{i}") for i in range(3)] + [("b", 1, "p1"), ("b", 1, "p1"), ("b", 1, "p2"), ("c", 1, None)]
    df = spark.createDataFrame(rows, "campus string, wave int, person string")
    kept = shared_by_many(df, ("campus", "wave"), "person", 3).collect()
    assert sorted(r.person for r in kept) == ["p0", "p1", "p2"]


def test_release_shows_only_shared_traits(spark, data_dir):
    released = public_responses_release(spark, f"{data_dir}/sf0.01")
    assert released.columns == [
        "campus", "wave", "age_band", "has_aid_code", "works_outside_code",
        "in_lab_code", "lab_helps_code", "finance_affects_code", "may_switch_code", "feels_welcomed_code",
    ]
    known = released.columns[:5]
    assert released.groupBy(*known).count().agg(F.min("count")).first()[0] >= 5
