"""As-of join: beside each row, the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH_SECONDS = 30 * 24 * 3600


def with_latest_before(
    left: DataFrame, right: DataFrame, key: str, at: str, tie: str, out: str = "earlier", span_seconds: int = MONTH_SECONDS
) -> DataFrame:
    """Add ``out``: the row of ``right`` with the same ``key`` and the latest ``at`` before the left row's.

    ``out`` is a struct of all columns of ``right``, or null if there is none. Rows at the
    same time do not count as earlier; of several at the latest time the one with the
    largest ``tie`` is taken. Rows without a key or time match nothing.

    Time is cut into spans of ``span_seconds``. A sort covers only one span of a key, and one
    aggregate passes on the latest row of the spans before, so a key with very many rows is
    spread over its spans.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    rights = right.where(known).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.col(tie).alias("_tie"), F.struct(*right.columns).alias("_right")
    )
    lefts = left.where(known).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*left.columns).alias("_left"))
    rows = lefts.unionByName(rights, allowMissingColumns=True).withColumn(
        "_span", F.floor(F.unix_seconds("_at") / span_seconds)
    )
    # At equal times left rows come first, so they do not see the right ones.
    order = Window.partitionBy("_key", "_span").orderBy("_at", F.col("_right").isNotNull(), "_tie")
    seen = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = rows.groupBy("_key", "_span").agg(
        F.max_by("_right", F.when(F.col("_right").isNotNull(), F.struct("_at", "_tie"))).alias("_last")
    )
    before = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("_key", "_span", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    matched = rows.withColumn("_seen", seen).where("_left IS NOT NULL").join(carried, ["_key", "_span"])
    matched = matched.select("_left.*", F.coalesce("_seen", "_carried").alias(out))
    return matched.unionByName(left.where(~known), allowMissingColumns=True)

