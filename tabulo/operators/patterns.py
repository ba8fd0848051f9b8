"""Frequent combinations of answers, and how an outcome is spread over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.session import output_folder, write_and_read


def outcome_patterns(rows: DataFrame, items: str, outcome: str, least_percent: int) -> DataFrame:
    """Sets of ``items`` that at least ``least_percent`` % of the rows hold, whatever their size.

    ``items`` is an array of distinct strings and ``outcome`` a boolean, never null. Returns
    ``items`` (sorted), ``rows`` that hold the set, ``hits``, those of them with the outcome, and
    ``share``, the part of all rows that has the outcome. Without rows there are none.

    Sets are counted by size, one pass each. A row offers only those that extend a frequent set
    it holds, by a frequent item that sorts after the others, so rare items never multiply. The
    number of frequent sets depends on the percentage, not on how many rows there are.
    """
    hit = F.col(outcome).alias("hit")

    def counted(held: DataFrame, key: str) -> DataFrame:
        return held.groupBy(key).agg(F.count("*").alias("rows"), F.count_if("hit").alias("hits"))

    def written(df: DataFrame) -> DataFrame:
        return write_and_read(df, output_folder(rows.sparkSession, "frequent_sets"))

    def extended(held: DataFrame) -> DataFrame:
        each = held.select("hit", "set", "rest", F.posexplode("rest").alias("at", "item"))
        later = F.slice("rest", F.col("at") + 2, F.size("rest"))
        return each.select("hit", F.array_append("set", F.col("item")).alias("set"), later.alias("rest"))

    # Each row also gives a null item, which counts the row itself.
    single = written(counted(rows.select(hit, F.explode_outer(F.array_append(items, F.lit(None))).alias("item")), "item"))
    total, hits = single.where("item IS NULL").select("rows", "hits").first() or (0, 0)
    least = -(-least_percent * total // 100)
    single = single.where(F.col("item").isNotNull() & (F.col("rows") >= least))
    found = [single.select(F.array("item").alias("set"), "rows", "hits")]

    names = F.array(*[F.lit(r["item"]) for r in single.select("item").collect()]).cast("array<string>")
    frequent = F.array_sort(F.array_intersect(items, names))
    held = extended(rows.select(hit, F.array().cast("array<string>").alias("set"), frequent.alias("rest")))
    while not found[-1].isEmpty():
        longer = extended(held)
        found.append(written(counted(longer, "set").where(F.col("rows") >= least)))
        held = longer.join(found[-1].select("set"), "set", "left_semi")
    share = F.lit(hits / total if total else None).cast("double")
    return reduce(DataFrame.unionByName, found).select(F.col("set").alias("items"), "rows", "hits", share.alias("share"))
