"""Shares of a total over already aggregated rows.

The total of each group is a second, small aggregate joined back on the group
keys. Both sides are aggregates, so the shuffle carries counts, not responses,
and adaptive execution broadcasts the totals when their measured size is under
the broadcast threshold. Unlike a window, no group is gathered into one task,
which matters when a free-text question has millions of distinct answers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulo.functions.numbers import pct


def with_share(
    counts: DataFrame,
    by: list[str],
    count: str = "count",
    out: str = "percent",
    null_safe: bool = False,
) -> DataFrame:
    """Add ``out`` = pct(count, sum of count over rows equal in ``by``).

    With ``null_safe`` the group keys may hold null and null matches null.
    """
    if not by:
        # One global total over aggregated rows; callers use it for bounded level sets only.
        total = F.sum(count).over(Window.partitionBy())
        return counts.withColumn(out, pct(F.col(count), total))
    renamed = {k: f"_by_{i}" for i, k in enumerate(by)}
    totals = counts.groupBy(*by).agg(F.sum(count).alias("_total"))
    totals = totals.select(*[F.col(k).alias(v) for k, v in renamed.items()], "_total")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [counts[k].eqNullSafe(totals[v]) for k, v in renamed.items()])
    else:
        cond = reduce(lambda a, b: a & b, [counts[k] == totals[v] for k, v in renamed.items()])
    joined = counts.join(totals, cond, "inner")
    return joined.withColumn(out, pct(F.col(count), F.col("_total"))).drop("_total", *renamed.values())
