"""The corpus operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulo.llm import (
    cotraining,
    decontamination,
    language,
    learning,
    mixing,
    outliers,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from tabulo.llm.common import saved, small_side

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def prose(rng, letters, count):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented words in two alphabets, with near and exact copies, nulls, ties, repeated rows and a long text."""
    rng = random.Random(1)
    rows = []
    for i in range(160):
        lang, letters = ("xa", "abcdeo") if i % 3 else ("xb", "klmnpu")
        rows.append([i, prose(rng, letters, rng.randint(20, 120)), lang, f"s{i % 4}" if i % 7 else None, "x"])
    rows[11][1] = rows[10][1]
    rows[13][1:3] = rows[12][1] + " end", rows[12][2]
    rows[20][1], rows[21][1], rows[22][1], rows[23][1] = None, "", " \n\t", "12 34"
    rows[24][1] = prose(rng, "klmnpu", 40_000)
    rows += [list(rows[30]), [None, "abc", None, None, None], [None, "abc", None, None, None]]
    return spark.createDataFrame([tuple(r) for r in rows], SCHEMA).repartition(5).cache()


def test_histogram_answers_every_limit(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    counted = token_counts.with_token_count(docs, path)
    lengths = [r.n_tokens for r in counted.select("n_tokens").collect()]
    limits = token_counts.context_limits(token_counts.length_histogram(counted)).collect()
    assert {r.context_limit for r in limits} == set(lengths)
    for r in limits:
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.documents_within == sum(n <= r.context_limit for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.context_limit)
    assert token_counts.context_limits(token_counts.length_histogram(counted.limit(0))).count() == 0


def test_long_runs_of_blanks_count_like_their_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE), "rb") as file:
        encoding = token_counts._encoding(file.read())
    for run in (" " * 300_000, "\t" * 300_000, " \n" * 150_000):
        for text in (f"one{run}two", run, f"{run}two", f"one{run}", f"one{run}. two{run}\u00e9"):
            assert token_counts.token_count(encoding, text) == len(encoding.encode_ordinary(text))
    # Too long for the pattern: the run without its last blank, then the blank with its word.
    blanks = " " * 2_000_000
    expected = len(encoding.encode_ordinary("one")) + len(encoding._encode_single_piece(blanks[1:])) + len(encoding.encode_ordinary(" two"))
    assert token_counts.token_count(encoding, f"one{blanks}two") == expected
    assert token_counts.token_count(encoding, "\t\n" * 1_000_000) > 0


def test_mix_meets_its_targets(spark, docs):
    rows = docs.select("doc_id", "source", *[c.alias(n) for n, c in mixing.measures().items()])
    mixed = mixing.mix(rows, ["doc_id"]).collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 3
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    expected, left = {}, sum(sizes.values())
    for s in sorted(sizes, key=lambda s: sizes[s] / weights[s]):
        share = left * weights[s] / sum(w for x, w in weights.items() if x not in expected)
        expected[s] = min(share, 3 * sizes[s])
        left -= expected[s]
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    again = mixing.mix(rows.repartition(3), ["doc_id"]).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_key_slices_stay_small_at_low_quality(spark):
    for quality in (0.1, 1.0):
        keys = spark.range(60_000).select(mixing.drawn_key(["id"], F.lit(quality), 11).alias("drawn"))
        sizes = keys.groupBy(mixing.key_slice(F.col("drawn"), F.lit(60_000))).count()
        assert sizes.agg(F.max("count")).first()[0] < 1.1 * mixing.SLICE_ROWS


def test_mixed_corpus_repeats_whole_documents(spark, docs):
    rows = docs.withColumns({"copies": F.lit(9), "drawn": F.lit("x"), "_s": F.lit(None).cast("int")})
    sizes = rows.select("doc_id", "source", *[c.alias(n) for n, c in mixing.measures().items()])
    copies = {}
    for r in mixing.mix(sizes, ["doc_id"]).collect():
        copies[r.doc_id] = copies.get(r.doc_id, 0) + r.copies
    corpus = mixing.mixed_corpus(rows)
    assert corpus.columns == rows.columns
    assert Counter(r.doc_id for r in corpus.collect()) == Counter(copies)
    assert set(corpus.select("doc_id", "text").collect()) <= set(rows.select("doc_id", "text").collect())
    assert mixing.mixed_corpus(rows.limit(0)).count() == 0


def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a/\r\nX: y", "same"), (5, "http://b/", "same"), (3, None, None), (4, "u", "ü\r\n\r\n"), (None, "n", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    warc.write_archive(warc.page_records(df, "2024-01-01T00:00:00Z"), f"{folder}/archive")
    records = warc.read_archive(spark, f"{folder}/archive").withColumns(
        {"id": warc.page_number("WARC-Record-ID"), "kind": warc.header_field("WARC-Type"), "to": warc.page_number("WARC-Refers-To")}
    )
    got = {r.id: (bytes(r.payload).decode(), r.kind, r.to) for r in records.collect()}
    assert got == {
        1: ("same", "revisit", 5), 5: ("same", "response", None), 3: ("", "response", None),
        4: ("ü\r\n\r\n", "response", None), None: ("same", "revisit", 5),
    }
    assert spark.read.parquet(f"{folder}/archive/payloads").count() == 3
    digest = df.where("page_id = 4").select(warc.base32_sha1(F.col("html").cast("binary"))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1("ü\r\n\r\n".encode()).digest()).decode()
    warc.export_warc(records, f"{folder}/files")
    files = [os.path.join(folder, "files", f) for f in os.listdir(f"{folder}/files") if f.endswith(".gz")]
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in files) == len(pages)


def test_archived_pages_are_rebuilt_and_written_as_warc_files(spark):
    pages = [(1, "http://a/", "same"), (5, "http://b/", "same"), (4, "u", "ü\r\n\r\n"), (6, "v", None)]
    root = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    rows = {r.page_id: r for r in warc.archived_pages(spark, root, folder=f"{root}/archive").collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: (4, "revisit", 5), 5: (4, "response", None), 4: (6, "response", None), 6: (0, "response", None)
    }
    files = [os.path.join(root, "archive/files", f) for f in os.listdir(f"{root}/archive/files") if f.endswith(".gz")]
    written = b"".join(gzip.open(f).read() for f in files)
    assert written.count(b"WARC/1.1\r\n") == len(pages) and written.count(b"\r\n\r\nsame\r\n\r\n") == 1


def test_statistics_and_outliers(spark, docs):
    odd = [(900 + i, " ".join("%%% ## a" for _ in range(60 + i)).replace("a", str(i)), "xa", "s1", "x") for i in range(3)]
    odd.append((950, "a b c d\na b c d\nq a b c", "xa", "s1", "x"))
    judged = outliers.judge(outliers.text_statistics(docs.unionByName(spark.createDataFrame(odd, SCHEMA))))
    rows = {r.doc_id: r for r in judged.collect()}
    assert (rows[950].n_words, rows[950].n_dup_lines, rows[950].n_repeat_words) == (12, 1, 11)
    assert rows[20].n_words == 0 and rows[20].base_failed
    assert not any(rows[900 + i].kept for i in range(3))
    passing = [r for i, r in rows.items() if i is not None and i < 900 and not r.base_failed]
    assert sum(r.kept for r in passing) >= 0.97 * len(passing)
    assert outliers.judge(outliers.text_statistics(docs.limit(0))).count() == 0


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "b", "é", "#", "%", " ", " ", "\t", "\n", "\u00a0"]) for _ in range(n)) for n in range(300)]
    found = outliers.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in found.collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        assert r.asDict() == {
            "doc_id": r.doc_id,
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
        }


def test_distance_follows_the_covariance(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 3)) @ rng.normal(size=(3, 3)) + 2
    floors = (0.1, 0.2, 0.3)
    rows = spark.createDataFrame([("g", 0, *map(float, row)) for row in x], "group string, start int, x0 double, x1 double, x2 double")
    fitted = outliers.estimate(rows.groupBy("group", "start").agg(*outliers.sums(3)), floors, 1.5)
    covariance = 1.5 * np.cov(x.T, bias=True) + np.diag(np.square(floors))
    away = x - x.mean(axis=0)
    expected = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
    found = rows.join(fitted, ["group", "start"]).select(outliers.squared_distance(3).alias("d"), "log_det").collect()
    assert np.allclose(sorted(r.d for r in found), sorted(expected))
    assert np.isclose(found[0].log_det, np.linalg.slogdet(covariance)[1])


def test_strong_repetition_alone_rejects(spark):
    rng = random.Random(5)
    rows = [(i, "xa", "s", 200, rng.randint(880, 920), 0, 0, 0) for i in range(300)]
    rows += [(900 + share, "xa", "s", 200, 900, 0, 0, 2 * share) for share in (20, 28, 45)]
    names = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    kept = {r.doc_id: r.kept for r in outliers.judge(spark.createDataFrame(rows, names)).collect()}
    assert (kept[920], kept[928], kept[945]) == (True, True, False)


def test_core_of_a_contaminated_group_has_settled(spark):
    rng = random.Random(6)
    rows = [("g", rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(560)]
    rows += [("g", rng.gauss(4, 2), rng.gauss(3, 2)) for _ in range(440)]
    rows = spark.createDataFrame(rows, "group string, x0 double, x1 double").cache()
    core = outliers.core_estimates(rows, (0.1, 0.1))
    again = outliers.closest_half(rows, core.withColumn("start", F.lit(0)), 2)
    again = outliers.estimate(again, (0.1, 0.1), outliers.HALF_SCALE).first()
    assert again.log_det > core.select(F.log("v00") + F.log("v11")).first()[0] - 1e-6


def test_near_duplicates_equal_brute_force(spark, docs):
    prints = docs.select("doc_id", simhash.simhash("text").alias("fingerprint")).collect()
    roots = {r.fingerprint: r.root for r in simhash.fingerprint_groups(spark.createDataFrame(prints)).collect()}
    values = sorted({r.fingerprint for r in prints})
    group = {v: v for v in values}
    for _ in values:
        before = dict(group)
        for a in values:
            near = [b for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
            group[a] = min(group[b] for b in near)
        if group == before:
            break
    assert roots == group
    kept = [r.doc_id for r in simhash.one_per_group(docs).collect()]
    assert len(kept) == len(set(group.values())) and 10 in kept and 11 not in kept
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_filters_pass_clashing_columns_unchanged(spark, docs):
    names = ["_row", "score", "fingerprint", "n_words", "items", "_file", "_order", "a.b"]
    rows = docs.where("doc_id < 60").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names[:-1]})
    rows = rows.withColumn(names[-1], F.concat(F.lit(names[-1]), F.col("doc_id")))
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, "none of these words")], "item_id long, text string")
    for done in (
        toxicity.without_toxic(rows, labels),
        simhash.one_per_group(rows),
        decontamination.without_contaminated(rows, benchmark),
        mixing.mixed_corpus(rows),
        sharding.shuffle_to_shards(rows, 3).drop("slot").select(*[f"`{c}`" for c in rows.columns]),
    ):
        assert done.columns == rows.columns
        found = done.collect()
        assert len({r.doc_id for r in found}) > 30
        assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)


def test_close_pairs_at_every_distance(spark):
    rng = random.Random(2)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {signed(b) for b in base}
    for b in base:
        for flips in (1, 2, 3, 4, 5):
            changed = b
            for bit in rng.sample(range(64), flips):
                changed ^= 1 << bit
            values.add(signed(changed))
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    found = [(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_the_index_of_fingerprints_is_shuffled_not_sent_whole(spark):
    few = saved(spark.range(50).select(F.col("id").alias("fingerprint")), "fingerprints")
    plan = simhash.close_pairs(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(("most", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")])
def test_a_table_is_sent_whole_by_its_rows_not_its_file_size(spark, most, join):
    ids = saved(spark.range(100), "ids")
    plan = spark.range(200).join(small_side(ids, most), "id", "left_anti")
    assert join in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.count() == 100


@pytest.mark.parametrize("sent", [True, False])
def test_contamination_equals_brute_force(spark, docs, monkeypatch, sent):
    if not sent:
        monkeypatch.setattr(decontamination, "MOST_SENT", 0)
        monkeypatch.setattr(decontamination, "MOST_BYTES", -1)
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    piece = lambda i, a, b: " ".join(texts[i].split()[a:b])
    items = [(1, piece(40, 3, 18)), (2, piece(41, 0, 12)), (3, piece(42, 5, 10)), (10, piece(40, 6, 19).upper()), (11, None), (12, "?!"), (13, piece(43, 0, 1)), (13, piece(44, 2, 30)), (None, piece(45, 2, 30))]
    windows = defaultdict(set)
    for item, text in items:
        words = decontamination.words_of(text)
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 13])] |= {str(item)} if item else set()
    found = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        words, hit, ids = decontamination.words_of(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(words[i : i + size])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(ids)), r.doc_id
    none = decontamination.with_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0


def test_shards_are_exact_and_hold_every_row(spark, docs):
    placed = sharding.shuffle_to_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    assert Counter((r.doc_id, r.text) for r in placed) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert sharding.shuffle_to_shards(docs.limit(0), 7).count() == 0


def test_sharded_documents_arrive_whole(spark, docs):
    root = tempfile.mkdtemp(prefix="tables-")
    docs.write.parquet(f"{root}/documents.parquet")
    placed = sharding.sharded_documents(spark, root, 3).collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in placed) == Counter((r.doc_id, r.text, r.lang) for r in docs.collect())
    for r in placed:
        data = (r.text or "").encode()
        assert r["size"] == len(data) + 16 and r.text_crc32 == (None if r.text is None else zlib.crc32(data))


def test_rows_sent_follow_a_uniform_shuffle():
    for sizes, shards in (([5, 0, 17, 1, 30], 7), ([3], 4), ([0, 0], 2), ([900_000_000] * 3, 5)):
        ends = np.cumsum(sizes)
        matrix = np.array([sharding.rows_sent(ends, i, shards, 3) for i in range(len(sizes))])
        assert matrix.min() >= 0 and list(matrix.sum(axis=1)) == sizes
        assert np.ptp(matrix.sum(axis=0)) <= 1
    # Two files of two rows and one of one row; every way to fill two shards of 3 and 2 places is as likely.
    ways = Counter(
        tuple(sum(owner[i] == f for i in places) for f in range(3))
        for owner in [(0, 0, 1, 1, 2)]
        for places in itertools.combinations(range(5), 3)
    )
    drawn = Counter(tuple(sharding.rows_sent(np.array([2, 4, 5]), f, 2, seed)[0] for f in range(3)) for seed in range(4000))
    assert drawn.keys() == ways.keys()
    assert all(abs(drawn[w] / 4000 - n / 10) < 0.04 for w, n in ways.items())


def test_language_is_learned(spark, docs):
    model = language.fit_language_model(docs.where("doc_id % 4 <> 2"))
    for r in language.with_language(docs, model).where("doc_id % 4 = 2").collect():
        assert r.lang_pred == (r.lang if r.text and any(c.isalpha() for c in r.text) else "und")
    assert language.with_language(docs, None).where("lang_pred <> 'und'").count() == 0


def test_toxicity_and_quality_are_learned(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = prose(rng, "abcdefghilmnopqrstu", 40).split()
        if i % 5 == 0:
            # Invented insults.
            words[rng.randrange(40)] = words[rng.randrange(40)] = rng.choice(["zorkwit", "zorkling"])
        mark = i % 4 == 0
        rows.append((i, " ".join(f"{w}%%" if mark else w for w in words), "xa", "s", int(i % 5 == 0), int(not mark)))
    rows += [(None, None, None, None, None, None), (401, None, "xa", "s", 0, 1), (402, "", None, None, 0, None), (403, "12 34 %", "xa", "s", 0, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    seen = df.where("doc_id % 3 <> 0")
    model = toxicity.fit_toxicity_model(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(df, model).where("doc_id % 3 = 0 and doc_id < 400").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 0.98 * len(scored)
    others = toxicity.with_toxicity(df, model).where("doc_id is null or doc_id > 400").collect()
    assert len(others) == 4 and all(0 <= r.score < 0.5 for r in others)
    quality = cotraining.fit_quality_model(seen.drop("quality", "toxic"), seen.select("doc_id", "quality"))
    scored = cotraining.with_quality(df, quality).where("doc_id % 3 = 0 and doc_id < 400").collect()
    assert sum((r.score >= 0.5) == r["quality"] for r in scored) >= 0.95 * len(scored)
    unlabelled = toxicity.fit_toxicity_model(seen.select("doc_id", "text"), seen.select("doc_id", "toxic").limit(0))
    assert toxicity.with_toxicity(df, unlabelled).where("score >= 0.5").count() == 0


def test_toxicity_of_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_LABELLED", 60)
    rng, rows = random.Random(4), []
    for i in range(900):
        lang, letters, insult = ("xb", "klmnpu", "pukkolm") if i % 15 == 0 else ("xa", "abcdeo", "dabbeco")
        words = prose(rng, letters, 40).split()
        toxic = i // 15 % 6 == 0
        if toxic:
            # Invented insults.
            words[rng.randrange(20)] = words[20 + rng.randrange(20)] = insult
        rows.append((i, " ".join(words), lang, int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity_model(df.drop("toxic"), df.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(df, model).where("lang = 'xb'").collect()
    assert [r.score >= 0.5 for r in scored] == [r.toxic == 1 for r in scored]


def test_every_language_has_voters(spark):
    rng, rows, insults = random.Random(5), [], [f"{a}{b}rkwom" for a in "zvkqx" for b in "aeiou"]
    for i in range(2_500):
        words, toxic = prose(rng, "bcdfghlmnp", 30).split(), i // 25 % 4 == 0
        if toxic:
            # Invented insults, one for each of 25 languages.
            words[rng.randrange(30)] = insults[i % 25]
        rows.append((" ".join(words), f"x{i % 25}", int(toxic)))
    stems = toxicity.telling_stems(spark.createDataFrame(rows, "text string, lang string, toxic int"), most=2)
    assert all(any((insult + " ").startswith(stem) for stem in stems) for insult in insults)


def test_sparse_rows_equal_full_ones():
    rng = np.random.default_rng(6)
    full = (rng.random((40, 7)) * (rng.random((40, 7)) < 0.2)).astype(np.float32)
    sparse = learning.SparseRows.unpacked([learning.packed(row) for row in full], 7)
    assert (sparse.dense(np.arange(40)) == full).all() and (sparse.dense(np.array([9, 3])) == full[[9, 3]]).all()
    assert np.allclose(sparse @ np.arange(7), full @ np.arange(7)) and np.allclose(sparse.T @ np.arange(40), full.T @ np.arange(40))
    y = full.sum(axis=1) > 0.5
    assert np.allclose(learning.fit_logistic(sparse, y), learning.fit_logistic(full, y), atol=1e-3)
