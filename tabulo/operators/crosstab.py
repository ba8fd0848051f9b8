"""Two-way tables: counts of (row, column) pairs and row percentages.

The long form (observed cells only) is the core: one hash aggregation on the
pair, then each row's total joined back. Wide forms pivot the long form over a
given list of levels, so no extra job discovers the levels and the schema is
fixed by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.operators.shares import with_share


def two_way(df: DataFrame, row: str, col: str) -> DataFrame:
    """(row_value, col_value, count, percent): pairs with a null key are dropped.

    percent is the cell's share of its row's kept responses.
    """
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).select(
        F.col(row).alias("row_value"), F.col(col).alias("col_value")
    )
    counts = pairs.groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, ["row_value"]).select("row_value", "col_value", "count", "percent")


def _pivot(long: DataFrame, row_name: str, levels: list, measure: str, fill, prefix: str) -> DataFrame:
    wide = long.groupBy("row_value").pivot("col_value", levels).agg(F.first(measure))
    out = [F.col("row_value").alias(row_name)]
    for level in levels:
        out.append(F.coalesce(F.col(f"`{level}`"), F.lit(fill)).alias(f"{prefix}{level}"))
    return wide.select(*out)


def wide_counts(df: DataFrame, row: str, col: str, levels: list, prefix: str = "level_") -> DataFrame:
    """One row per observed row key, one count column per level, 0 for empty cells."""
    return _pivot(two_way(df, row, col), row, levels, "count", 0, prefix)


def wide_row_percent(df: DataFrame, row: str, col: str, levels: list, prefix: str = "level_") -> DataFrame:
    """One row per observed row key, one row-percentage column per level, 0.0 for empty cells."""
    return _pivot(two_way(df, row, col), row, levels, "percent", 0.0, prefix)
