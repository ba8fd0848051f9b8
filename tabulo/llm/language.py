"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams, followed by a linear
softmax. Both are trained by stochastic gradient descent on a bounded sample per
language. A temperature fitted on documents left out of the training calibrates the
probabilities, and a threshold tells which predictions can be relied on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import table
from tabulo.llm.learning import SparseRows, drawn, packed, subword_shares

UNKNOWN = "und"
BUCKETS = 1 << 13


class LanguageModel(NamedTuple):
    """``weights`` is the embedding table times the softmax layer: a row per n-gram bucket."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    threshold: float


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(x: SparseRows, labels: list[str], size: int = 16, steps: int = 2_000, seed: int = 5) -> LanguageModel:
    """Fit embeddings of ``size`` numbers and the softmax on n-gram shares ``x``, in about ``steps`` batches.

    Every fifth row is left out to fit the temperature and the threshold, above which
    at least 99 of 100 of those rows are right.
    """
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, rows = order[::5], np.delete(order, np.s_[::5]) if len(order) > 5 else order
    # Frequent n-grams would drown the rest; each column is brought to a like scale.
    seen = np.isin(x.rows, rows)
    sums = [np.bincount(x.columns[seen], x.values[seen].astype(np.float64) ** k, x.shape[1]) for k in (1, 2)]
    mean, square = (s / max(1, len(rows)) for s in sums)
    scale = 1 / (np.sqrt(np.maximum(square - mean**2, 0)) + 1e-4)
    embed = rng.normal(0, 0.05, (x.shape[1], size)).astype(np.float32)
    top = np.zeros((size, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    scale = (scale / np.sqrt(x.shape[1])).astype(np.float32)
    epochs = max(1, round(steps * 32 / max(32, len(rows))))
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            z = x.dense(batch) * scale
            mean = z @ embed
            error = _softmax(mean @ top + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            slope = error @ top.T
            top -= rate * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embed -= rate * (z.T @ slope)
    weights = (embed @ top) * scale[:, None]
    scores = np.concatenate([x.dense(part) @ weights for part in np.array_split(held, 1 + len(held) // 1_000)]) + bias
    right = y[held]
    grid = np.geomspace(0.1, 20, 60)
    fit = [-np.log(_softmax(scores * g)[np.arange(len(held)), right] + 1e-9).mean() for g in grid]
    sharp = float(grid[int(np.argmin(fit))])
    chances = _softmax(scores * sharp)
    best = chances.max(axis=1)
    hits = chances.argmax(axis=1) == right
    falling = np.argsort(-best)
    precise = np.cumsum(hits[falling]) / np.arange(1, len(held) + 1) >= 0.99
    threshold = float(best[falling][np.flatnonzero(precise)[-1]]) if precise.any() else 1.0
    return LanguageModel(languages, (weights * sharp).astype(np.float32), bias * sharp, min(threshold, 0.9))


def fit_language_model(
    docs: DataFrame, per_language: int = 600, most: int = 20_000, seed: int = 5
) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each value of ``lang``.

    Where that would be more than ``most`` documents in all, which the driver holds, every
    language gives an equal part of them. ``docs`` has ``doc_id``, ``text`` and ``lang``;
    rows without a text or language are left out. None if no row is left.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    # One row per language.
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return None
    each = min(per_language, most / len(sizes))
    shares = [(row["lang"], min(1.0, each / row["count"])) for row in sizes]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, share double")
    sample = known.join(F.broadcast(shares), "lang").where(drawn(F.col("doc_id"), F.col("share"), seed))

    @F.pandas_udf("binary")
    def subwords(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: packed(subword_shares(t, BUCKETS)))

    rows = sample.select("lang", subwords("text").alias("x")).toPandas()
    rows = rows.sort_values(["lang", "x"])  # tasks return in any order
    if rows.empty:
        return None
    return train(SparseRows.unpacked([bytes(cells) for cells in rows.x], BUCKETS), list(rows.lang), seed=seed)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``reliable`` to documents with a ``text``.

    A null text, or one without a letter, is ``und`` with score 0. ``reliable`` is false
    below the model's threshold; the most likely language is given all the same. Columns
    of ``docs`` with these names are replaced. An empty table gives no rows.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        scores = np.empty((len(texts), len(model.languages)))
        for i, text in enumerate(texts):
            scores[i] = subword_shares(text, BUCKETS) @ model.weights + model.offsets
        chances = _softmax(scores)
        names = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
        return pd.DataFrame({"lang_pred": names, "score": chances.max(axis=1)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predict("text"))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("_found.score")).otherwise(0.0),
            "reliable": lettered & (F.col("_found.score") >= (model.threshold if model else 1.0)),
        }
    ).drop("_found")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document.

    Documents whose id's CRC-32 leaves 2 when divided by 4 are held out of the training.
    """
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True)))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "reliable")
