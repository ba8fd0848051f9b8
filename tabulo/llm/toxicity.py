"""Toxicity scores by weak supervision.

Lexicon voters are word stems that labelled toxic documents contain far more often than
others, in one language or in all together; every labelled document counts. A few pattern
voters look at how many words match and how they are written. A label model, fitted by expectation maximisation, estimates how reliable each voter is and
how much it repeats what others say, and turns their votes on labelled and unlabelled
documents into probabilities. A linear classifier trained on these scores the whole
corpus, in every language that has labelled examples.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import saved, sheltered, small_side, table
from tabulo.llm.learning import SparseRows, decision, drawn, fit_logistic, packed, sigmoid

# Stems are whole words, marked by a closing blank, and word beginnings of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)

# For each language: labelled documents that the label model and the classifier are fitted
# on, unlabelled ones, and word stems that may vote.
MOST_LABELLED = 3_000
MOST_UNLABELLED = 1_000
MOST_VOTERS = 100

# A stem in fewer toxic documents may be there by chance and never votes.
LEAST_TOXIC = 3

# Counts that a task holds before it passes them on.
HELD_COUNTS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    stems: tuple[str, ...]
    weights: np.ndarray


def word_stems(text: str) -> set[str]:
    """The distinct words of a text, each followed by a blank, and their beginnings."""
    found: set[str] = set()
    for word in set(LETTERS.findall(text.lower())):
        found.add(word + " ")
        found.update(word[:n] for n in STEM_LENGTHS if len(word) > n)
    return found


def stem_counts(labelled: DataFrame) -> DataFrame:
    """How many toxic and other documents have a stem: ``lang``, ``stem``, ``toxic``, ``n``.

    Each task adds up its documents first, so a stem may come in several rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, int], Counter[str]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, toxic), found in held.items():
                yield pd.DataFrame({"lang": lang, "stem": list(found), "toxic": toxic, "n": list(found.values())})
            held.clear()

        for batch in batches:
            for lang, toxic, text in zip(batch.lang, batch.toxic, batch.text):
                held.setdefault((lang, toxic), Counter()).update(word_stems(text or ""))
                if sum(map(len, held.values())) > HELD_COUNTS:
                    yield from rows()
        yield from rows()

    return labelled.select("lang", "toxic", "text").mapInPandas(count, "lang string, stem string, toxic int, n long")


def telling_stems(labelled: DataFrame, most: int = MOST_VOTERS, least: int = LEAST_TOXIC) -> list[str]:
    """The stems of ``labelled`` (``text``, ``lang``, ``toxic``) that mark toxic documents.

    The evidence for a stem is the likelihood ratio of its counts in toxic and other
    documents against equal rates, in each language and in all together. It must be so
    large that among as many stems as were compared there, chance would bring forth about
    one. Every language has its ``most`` strongest stems, and so have all together. Stems
    in fewer than ``least`` toxic documents are left out.
    """
    where = F.explode(F.array(F.lit("all"), F.concat(F.lit("in "), F.col("lang")))).alias("group")
    split = lambda n: [F.sum(F.when(F.col("toxic") == k, n).otherwise(0)) for k in (1, 0)]
    a, b = split(F.col("n"))
    counts = stem_counts(labelled).select(where, "stem", "toxic", "n").groupBy("group", "stem")
    counts = saved(counts.agg(a.alias("a"), b.alias("b")).where(F.col("a") >= least), "stem_counts")
    toxic, other = split(F.lit(1))
    sizes = labelled.select(where, "toxic").groupBy("group").agg(toxic.alias("toxic"), other.alias("other"))
    sizes = sizes.join(counts.groupBy("group").agg(F.count("*").alias("compared")), "group")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, b, toxic, other = (F.col(c) for c in ("a", "b", "toxic", "other"))
    both, total = a + b, toxic + other
    missing = total - both
    evidence = 2 * (
        part(a, both * toxic / total)
        + part(b, both * other / total)
        + part(toxic - a, missing * toxic / total)
        + part(other - b, missing * other / total)
    )
    telling = counts.join(F.broadcast(sizes), "group").withColumn("evidence", evidence)
    telling = telling.where((a * other > 4 * b * toxic) & (F.col("evidence") >= 2 * F.log(F.greatest("compared", F.lit(2)))))
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("evidence"), "stem"))
    best = telling.withColumn("place", place).where(F.col("place") <= most).groupBy("stem")
    best = best.agg(F.min("place").alias("place"), F.max("evidence").alias("evidence"))
    return [r["stem"] for r in best.orderBy("place", F.desc("evidence"), "stem").collect()]


@lru_cache(maxsize=2)
def _searcher(stems: tuple[str, ...]):
    import ahocorasick

    search = ahocorasick.Automaton()
    for i, stem in enumerate(stems):
        search.add_word(" " + stem, i)
    search.make_automaton()
    return search


def stem_rates(text: str | None, stems: tuple[str, ...]) -> np.ndarray:
    """What the voters see in a whole text.

    For each stem the logarithm of one plus its occurrences per thousand words, then the
    same for all matching words together and for those written in capitals only, and
    whether two or more words match.
    """
    rates = np.zeros(len(stems) + 3)
    if not text or not stems:
        return rates
    search, words = _searcher(stems), LETTERS.findall(text)
    places, shouted = set(), 0
    for at in range(0, len(words), 100_000):
        part = words[at : at + 100_000]
        line = " " + " ".join(part).lower() + " "
        for end, i in search.iter(line):
            rates[i] += 1
            places.add((at, end - len(stems[i])))
    if places:
        shouted = sum(len(w) > 3 and w.isupper() for w in words)
    rates[-3:-1] = len(places), shouted
    rates[:-1] = np.log1p(1000 * rates[:-1] / max(1, len(words)))
    rates[-1] = len(places) >= 2
    return rates


def posterior_labels(votes: SparseRows, known: np.ndarray, weight: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The chance of toxicity of each row from its voters, by expectation maximisation.

    ``votes`` is one where a voter fires; ``known`` holds labels, or nan where there is
    none; ``weight`` says how many rows a row stands for. Voters that fire together beyond
    what the label explains share one vote's weight. Labelled rows anchor the two classes:
    their label counts as one more, very reliable vote.
    """
    count, voters = votes.shape
    labelled = ~np.isnan(known)
    start = np.average(known[labelled], weights=weight[labelled]) if labelled.any() else 0.1
    chance = np.where(labelled, known, start)
    fired = votes.T @ np.ones(count)
    # How often two voters fire together, counted over blocks of rows.
    both = np.zeros((voters, voters), dtype=np.float32)
    for at in range(0, count, 1_000):
        block = votes.dense(np.arange(at, min(count, at + 1_000)))
        both += block.T @ block
    for _ in range(rounds):
        share = np.clip(np.average(chance, weights=weight), 1e-3, 1 - 1e-3)
        toxic, other = weight * chance, weight * (1 - chance)
        on = (votes.T @ toxic + 0.1) / (toxic.sum() + 1)
        off = (votes.T @ other + 0.01) / (other.sum() + 1)
        # Covariances of what the label does not explain: votes less ``chance`` times ``gain``.
        gain, shared = on - off, votes.T @ chance
        mean = (fired - chance.sum() * gain) / count
        spread = np.sqrt(np.maximum(fired - 2 * gain * shared + chance @ chance * gain**2 - count * mean**2, 0)) + 1e-6
        alone = np.empty(voters)
        for i in range(voters):
            rest = both[i] - shared[i] * gain - gain[i] * shared + chance @ chance * gain[i] * gain - count * mean[i] * mean
            together = np.abs(rest / (spread[i] * spread))
            alone[i] = 1 / max(1.0, together[together > 0.1].sum())
        odds = np.log(share / (1 - share)) + (alone * np.log((1 - on) / (1 - off))).sum()
        odds = odds + votes @ (alone * (np.log(on / off) - np.log((1 - on) / (1 - off))))
        odds += np.where(labelled, np.where(known > 0.5, 5.0, -5.0), 0.0)
        chance = sigmoid(odds)
    return chance


def sample_shares(sizes: dict[tuple[str, int], int], most: int) -> dict[tuple[str, int], tuple[float, float]]:
    """The share to draw of the documents of each language and label, and the weight of a drawn one.

    ``most`` is dealt out evenly, and what small groups leave goes to the larger ones, so
    rare toxic documents are kept whole. The weights give toxic documents their true
    share of each language again.
    """
    taken, left = {}, float(most)
    for i, key in enumerate(sorted(sizes, key=lambda k: (sizes[k], k))):
        taken[key] = min(sizes[key], left / (len(sizes) - i))
        left -= taken[key]
    of_lang = lambda numbers, lang: sum(n for (other, _), n in numbers.items() if other == lang)
    thinned = {lang: of_lang(taken, lang) / of_lang(sizes, lang) for lang, _ in sizes}
    return {k: (taken[k] / n, thinned[k[0]] * n / taken[k]) for k, n in sizes.items()}


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``, and ``lang`` if known) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The voters are chosen by all labelled documents. Their reliability and the classifier
    are fitted on about MOST_LABELLED labelled and MOST_UNLABELLED other documents for
    each language that has labels.
    Null labels and ids are left out. Without labels of both kinds nothing is toxic.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    docs = docs.select("doc_id", "text", lang.alias("lang"))
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
    known = small_side(saved(known.agg(F.max("toxic").cast("int").alias("toxic")), "toxic_labels"))
    labelled = docs.join(known, "doc_id")
    stems = tuple(telling_stems(labelled))
    if not stems:
        return ToxicityModel((), np.array([0.0, 0.0, 0.0, -5.0]))
    sizes = {(r["lang"], r["toxic"]): r["n"] for r in labelled.groupBy("lang", "toxic").agg(F.count("*").alias("n")).collect()}
    languages = len({lang for lang, _ in sizes})
    shares = [(*key, *share) for key, share in sample_shares(sizes, MOST_LABELLED * languages).items()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, toxic int, share double, weight double")
    sample = labelled.join(F.broadcast(shares), ["lang", "toxic"]).where(drawn(F.col("doc_id"), F.col("share"), 3))
    others = docs.where(drawn(F.col("doc_id"), MOST_UNLABELLED * languages / max(1, docs.count()), 17))
    others = others.join(known, "doc_id", "left_anti")

    @F.pandas_udf("binary")
    def rates(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: packed(stem_rates(t, stems)))

    others = others.select("text", F.lit(None).cast("int").alias("toxic"), F.lit(1.0).alias("weight"))
    rows = sample.select("text", "toxic", "weight").unionByName(others)
    rows = rows.select(F.col("toxic").cast("double"), "weight", rates("text").alias("x")).toPandas()
    rows = rows.sort_values(["toxic", "weight", "x"])  # tasks return in any order
    x, weight = SparseRows.unpacked([bytes(cells) for cells in rows.x], len(stems) + 3), rows.weight.to_numpy()
    chance = posterior_labels(x.signs(), rows.toxic.to_numpy(), weight)
    return ToxicityModel(stems, fit_logistic(x, chance, weight, ridge=1e-5, steps=600))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the chance that the ``text`` is toxic; null texts and those without letters count as free of insults."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(sigmoid(decision(stem_rates(t, model.stems), model.weights)))).astype(float)

    return docs.withColumn(out, score(text))


def held_out() -> Column:
    """Documents kept out of the training: those whose id's CRC-32 is divisible by 5, or without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that are more likely toxic than not; all columns pass unchanged."""
    model = fit_toxicity_model(docs.where(~held_out()), labels.select("doc_id", "toxic").where(~held_out()))
    return sheltered(docs, ("text",), lambda rows: with_toxicity(rows, model).where("score < 0.5"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out ones."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    labels = table(spark, tables, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(docs.where(~held_out()), labels.where(~held_out()))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
