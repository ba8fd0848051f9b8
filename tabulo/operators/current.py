"""Current answers of the answer feed: the latest revision of each (response, question).

The feed delivers some rows twice and later revisions of some answers. Keeping
the row with the highest revision per key is an aggregation with a partial
(map-side) step, so repeated deliveries and superseded revisions are dropped
before the shuffle. ``merge_current`` folds a batch into an existing current
table the same way, which makes merging order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_KEY = ("response_id", "question_id")


def current_answers(answers: DataFrame, key: tuple[str, ...] = FEED_KEY, version: str = "revision") -> DataFrame:
    """One row per ``key``: the row with the highest ``version``, all columns unchanged."""
    rest = [c for c in answers.columns if c not in key]
    latest = answers.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(version)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*answers.columns)


def merge_current(current: DataFrame, batch: DataFrame, key: tuple[str, ...] = FEED_KEY) -> DataFrame:
    """Upsert ``batch`` into ``current``: a later revision replaces, an older or repeated one changes nothing."""
    return current_answers(current.unionByName(batch.select(*current.columns)), key)
