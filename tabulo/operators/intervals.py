"""Confidence intervals for the percentages of a report whose respondents may answer more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.96


def share_intervals(
    entries: DataFrame, base: list[str], values: list[str], person: str, z: float = Z_95, times: str | None = None
) -> DataFrame:
    """One row per ``base`` and ``values`` with the interval of its share of the base's entries.

    ``entries`` has one row per answer counted; with the column ``times`` a row stands for so many.
    People, not answers, are taken as drawn at random: the spread is that of each person's part in
    the share (a cluster estimate). Returns ``people`` of the base and ``low`` and ``high`` in
    percent, cut at 0 and 100; both are null if everyone has the same share. Null values match
    each other.

    Entries are counted per person first. Everything after that adds up products of these
    counts, so no base is gathered in one task. Entries partitioned by person are not shuffled
    until then.
    """
    own = entries.groupBy(*base, *values, person).agg((F.sum(times) if times else F.count("*")).alias("h"))
    # A person's few rows of a base: their total n, and one row that stands for the person. The
    # person comes first, as the key by which rows differ soonest, and one sort serves both.
    person_base = Window.partitionBy(person, *base).orderBy(*values)
    parts = own.withColumns(
        {
            "n": F.sum("h").over(person_base.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "one": (F.row_number().over(person_base) == 1).cast("int"),
        }
    )
    h, n = F.col("h").cast("double"), F.col("n").cast("double")
    rows = parts.groupBy(*base, *values).agg(
        F.sum("h").alias("hits"),
        F.sum(h * h).alias("hh"),
        F.sum(h * n).alias("hn"),
        F.count("*").alias("holders"),
        F.sum("one").alias("ones"),
        (F.min(h / n) == F.max(h / n)).alias("alike"),
    )
    # A person's h over all values adds up to n, so the sums of h * n add up to that of n * n.
    totals = rows.groupBy(*base).agg(
        F.sum("hits").alias("total"), F.sum("hn").alias("nn"), F.sum("ones").alias("people")
    )
    totals = totals.select(*[F.col(b).alias(f"_{b}") for b in base], "total", "nn", "people")
    same = reduce(lambda a, b: a & b, [rows[b].eqNullSafe(totals[f"_{b}"]) for b in base])
    p, people = F.col("hits") / F.col("total"), F.col("people")
    squares = F.greatest(F.lit(0.0), F.col("hh") - 2 * p * F.col("hn") + p * p * F.col("nn"))
    error = F.when(
        ~(F.col("alike") & (F.col("holders") == people)), F.sqrt(people / (people - 1) * squares) / F.col("total")
    )
    return rows.join(totals, same).select(
        *base,
        *values,
        "people",
        F.when(error.isNotNull(), F.greatest(F.lit(0.0), 100 * (p - z * error))).alias("low"),
        F.when(error.isNotNull(), F.least(F.lit(100.0), 100 * (p + z * error))).alias("high"),
    )
