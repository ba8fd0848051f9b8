"""Clustering, spelling variants and the shingle join against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulo.llm import centroids, jaccard, spelling


def components(nodes, linked):
    """The least node that each of ``nodes`` reaches over linked pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_clusters_equal_exhaustive_search(spark):
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [m + rng.gauss(0, 0.05) for m in middles[i % 4]], "x") for i in range(150)]
    rows += [rows[3], rows[3], (None, rows[5][1], "x")]
    unusable = [(900, None, "x"), (901, [1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [None] + [1.0] * 5, "x"), (904, [float("inf")] * 6, "x")]
    df = spark.createDataFrame(rows + unusable, "id long, v array<double>, cluster string").repartition(5)
    whole = df.select("id", centroids.whole_components(F.col("v"), 6).alias("vector")).where("vector IS NOT NULL")
    assert whole.count() == len(rows)
    starts = centroids.first_by_hash(whole, 9, "2")
    vectors = [(i, [int(np.floor(256 * x)) for x in v]) for i, v, _ in rows]
    order = sorted(vectors, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    assert starts.tolist() == [v for _, v in order[:9]]
    points, middle = np.array([v for _, v in vectors]), starts.copy()
    for step in range(6):
        gaps = ((points[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        if step < 5:
            for c in set(nearest):
                own = points[nearest == c].tolist()
                middle[c] = [sum(column) // len(own) for column in zip(*own)]
    got = centroids.clustered(whole, starts).collect()
    expected = [(i, int(c), int(g[c])) for (i, _), c, g in zip(vectors, nearest, gaps)]
    assert sorted(map(str, expected)) == sorted(str((r.id, r.cluster, r.distance)) for r in got)
    for r in got:
        assert r.inertia == gaps.min(axis=1).sum()
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster].tolist())).encode()).hexdigest()


def test_pivots_spare_comparisons_and_extreme_vectors_are_bounded(spark):
    points = np.array([[0, 0], [1000, 0], [0, 1000], [1000, 1000]])
    near = points[[2, 1, 1, 3]] + 1
    cluster, distance = centroids.nearest(near, centroids.to_each(near, points[:2]), points, points[:2])
    assert cluster.tolist() == [2, 1, 1, 3] and distance.tolist() == [2] * 4
    df = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64)], "id long, v array<double>")
    got = centroids.cluster_vectors(df, "id", "v", 1)
    assert {r.id for r in got.collect()} == {1, 2}
    assert centroids.cluster_vectors(df.limit(0), "id", "v").count() == 0


def near(a, b):
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_exhaustive_search(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abà") for _ in range(rng.randint(1, 6))) for _ in range(260)} | {"aaaa", "aaaaa", "baaaa"}
    counts = {w: rng.randint(1, 40) for w in words}
    df = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    got = {r.word: r for r in spelling.spelling_variants(df).collect()}
    forms, neighbours = {}, {w: [o for o in counts if near(w, o)] for w in counts}
    for w, others in neighbours.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * counts[w]:
            forms[w] = best
    assert got.keys() == counts.keys() and forms
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        assert tuple(got[w]) == (w, forms.get(w), root, counts[w], len(neighbours[w]), counts.get(forms.get(w)))
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_come_from_whole_texts(spark):
    long = "Zebra1 " * 200_000
    texts = [(long,), ("ÀÉzebra zebra-ZEBRA",), (None,), ("",), ("abcd abcd abcd",)]
    df = spark.createDataFrame(texts, "text string").withColumn("word", F.lit("clash"))
    got = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert got == {"zebra": 200_002}


def similar(a, b, percent=85):
    return 100 * len(a & b) >= percent * len(a | b)


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


@pytest.fixture(scope="module")
def texts():
    """Texts of all sizes with edited copies at either end, shared passages, exact copies and empty texts."""
    rng = random.Random(4)
    rows = []
    for base in range(60):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.choice([2, 4, 9, 10, 11, 13, 16, 20, 27, 60, 150]))]
        for copy in range(rng.choice([1, 2, 6])):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 30)):
                edited[rng.choice([0, -1, rng.randrange(len(edited))])] = f"e{rng.randint(0, 10**6)}"
            rows.append(" ".join(edited[rng.randint(0, 1) :]))
    passage = " ".join(f"p{i}" for i in range(30))
    rows += [f"{passage} {t}" for t in rows[:40]]
    return rows + [None, "", " \n", "One two", "one  TWO", rows[5], rows[5]]


@pytest.mark.parametrize("blocks", [None, 3])
def test_shingle_groups_equal_exhaustive_search(spark, texts, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(jaccard, "LIST_SETS", blocks)
        monkeypatch.setattr(jaccard, "FAMILY_SHINGLES", 100)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(6)
    got = {r.doc_id: r for r in jaccard.similar_documents(df).collect()}
    sets = [shingle_set(t) for t in texts]
    expected = components(range(len(texts)), lambda a, b: bool(sets[a] and sets[b]) and similar(sets[a], sets[b]))
    assert len({r.component_id for r in got.values()}) < len(texts) - 50
    for i, found in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id) == (len(found), expected[i])


def test_small_sets_are_linked_by_their_subsets(spark):
    rng = random.Random(5)
    sets = [frozenset(rng.sample(range(1, 16), rng.randint(7, 14))) for _ in range(250)]
    sets = sorted(set(sets), key=sorted)
    df = spark.createDataFrame([(i, len(s), sorted(s)) for i, s in enumerate(sets)], "set_id long, n_shingles long, lead array<long>")
    links = {(r.a, r.b) for r in jaccard.small_links(df, 14).collect()}
    assert links and all(similar(sets[a], sets[b]) for a, b in links)
    groups = components(range(len(sets)), lambda a, b: similar(sets[a], sets[b]))
    assert components(range(len(sets)), lambda a, b: (a, b) in links or (b, a) in links) == groups


def test_odd_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (7, "z"), (8, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_documents(df).collect()), key=str)
    assert got == sorted([(None, 2, 7), (None, 2, 7), (7, 2, 7), (7, 1, 7), (8, 0, 8)], key=str)
    assert jaccard.similar_documents(df.limit(0)).count() == 0
