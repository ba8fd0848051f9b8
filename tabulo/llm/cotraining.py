"""Quality classifier by co-training on two views of a document.

One classifier sees only the text's content, as hashed subwords; the other only metadata:
language, source, length and layout. Both start from labelled documents. In each round
the surest labels that one gives to unlabelled documents are added to what the other
learns from. The calibrated log-odds of the two are then added up to score the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import table
from tabulo.llm.learning import bounded_sample, calibration, decision, drawn, fit_logistic, sigmoid, subword_shares

BUCKETS = 1 << 10
HASHED_VALUES = 64

# Documents that are read to learn from.
MOST_LABELLED = 4_000
MOST_UNLABELLED = 3_000


class QualityModel(NamedTuple):
    """Weights and calibration (slope, offset) of the content and of the metadata view."""

    content: np.ndarray
    content_scale: tuple[float, float]
    metadata: np.ndarray
    metadata_scale: tuple[float, float]
    base: float


def metadata() -> dict[str, Column]:
    """The metadata view: hashed language and source, and the document's size and layout."""
    size, lines = F.length("text"), F.size(F.split("text", "\n"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    return {
        "_lang": F.pmod(F.xxhash64("lang"), F.lit(HASHED_VALUES)).cast("int"),
        "_source": F.pmod(F.xxhash64("source"), F.lit(HASHED_VALUES)).cast("int"),
        "_size": number(F.log1p(size)),
        "_line": number(F.log1p(size / lines)),
        "_blanks": number(F.regexp_count("text", F.lit(r"\s")) / F.greatest(size, F.lit(1))),
        "_marks": number(F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s]")) / F.greatest(size, F.lit(1))),
    }


def metadata_rows(columns: list[pd.Series]) -> np.ndarray:
    """The metadata view of a batch as numbers, in the order of ``metadata``."""
    lang, source, *numbers = [c.to_numpy() for c in columns]
    hashed = np.zeros((len(lang), 2 * HASHED_VALUES), dtype=np.float32)
    hashed[np.arange(len(lang)), lang] = 1
    hashed[np.arange(len(lang)), HASHED_VALUES + source] = 1
    size, line, blanks, marks = numbers
    shape = np.stack([size / 5, (size / 5) ** 2, line / 5, (line / 5) ** 2, 5 * blanks, 5 * marks, np.minimum(1, 20 * marks)])
    return np.hstack([0.5 * hashed, shape.T.astype(np.float32)])


def content_row(text: str | None) -> np.ndarray:
    """The content view: square roots of subword shares, so that rare ones count."""
    return np.sqrt(subword_shares(text, BUCKETS, (1, 2, 3)))


def co_train(
    content: np.ndarray, meta: np.ndarray, known: np.ndarray, rounds: int = 4, share: float = 0.1
) -> QualityModel:
    """Fit both views on rows whose label ``known`` is 0, 1 or nan for unlabelled.

    In every round each view labels the ``share`` of the unlabelled rows that it is
    surest of, in the proportion of the labels, for the other view. A fifth of the
    labelled rows is kept apart to calibrate the views.
    """
    labelled = np.flatnonzero(~np.isnan(known))
    apart, seen = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    pool = np.flatnonzero(np.isnan(known))
    views = (content, meta)
    given = [known.copy(), known.copy()]
    base = float(np.clip(known[labelled].mean(), 0.01, 0.99))
    weights: list[np.ndarray | None] = [None, None]
    for done in range(rounds + 1):
        for v, x in enumerate(views):
            rows = np.concatenate([seen, pool[~np.isnan(given[v][pool])]])
            # A pseudo-label counts half as much as a label.
            weight = np.where(np.isnan(known[rows]), 0.5, 1.0)
            weights[v] = fit_logistic(x[rows], given[v][rows], weight, ridge=1e-5, steps=250, start=weights[v])
        if done == rounds:
            break
        for v, x in enumerate(views):
            other = given[1 - v]
            free = pool[np.isnan(other[pool])]
            order = free[np.argsort(decision(x[free], weights[v]), kind="stable")]
            take = int(share * len(pool))
            high = min(int(take * base), len(order))
            other[order[: min(take - int(take * base), len(order) - high)]] = 0
            other[order[len(order) - high :]] = 1
    scales = [calibration(decision(x[apart], w), known[apart]) for x, w in zip(views, weights)]
    return QualityModel(weights[0], scales[0], weights[1], scales[1], float(np.log(base / (1 - base))))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from ``docs`` (the columns of documents) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    About MOST_LABELLED labelled and MOST_UNLABELLED other documents are read. None if
    there are no labels of both kinds.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality")
    )
    sample = F.broadcast(bounded_sample(known, "doc_id", MOST_LABELLED))
    labelled = docs.join(sample, "doc_id")
    others = docs.where(drawn(F.col("doc_id"), MOST_UNLABELLED / max(1, docs.count()), 23))
    others = others.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_anti")

    @F.pandas_udf("binary")
    def content(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: content_row(t).tobytes())

    rows = labelled.unionByName(others.withColumn("quality", F.lit(None).cast("int")))
    rows = rows.select("doc_id", F.col("quality").cast("double"), content("text").alias("_content"), *_named(metadata()))
    rows = rows.toPandas().sort_values(["doc_id", "_content"], ignore_index=True)  # tasks return in any order
    if rows.quality.nunique() < 2:
        return None
    x = np.stack([np.frombuffer(c, np.float32) for c in rows["_content"]])
    return co_train(x, metadata_rows([rows[c] for c in metadata()]), rows.quality.to_numpy())


def _named(columns: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in columns.items()]


def with_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the chance that the document is of good quality, from both views.

    Null and empty texts are scored like any other; without a model every score is 0.5.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series, *columns: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        content = np.stack([content_row(t) for t in texts]) if len(texts) else np.zeros((0, BUCKETS))
        odds = np.zeros(len(texts))
        for x, w, (slope, offset) in (
            (content, model.content, model.content_scale),
            (metadata_rows(list(columns)), model.metadata, model.metadata_scale),
        ):
            odds += slope * decision(x, w) + offset
        # Both views include the base rate; it counts once.
        return pd.Series(sigmoid(odds - model.base), index=texts.index)

    return docs.withColumn("score", score("text", *metadata().values()))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document.

    Documents whose id's CRC-32 is divisible by 5 are held out of the training.
    """
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    labels = table(spark, tables, "labels").select("doc_id", "quality")
    model = fit_quality_model(docs.where(~held_out), labels.where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
