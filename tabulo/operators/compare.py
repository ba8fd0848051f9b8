"""Side-by-side comparison of the level distribution of two or more cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulo.operators.shares import with_share


def level_shares(df: DataFrame, level: str, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(by..., level, count, percent) over non-null levels; percent within each ``by`` group."""
    kept = df.where(F.col(level).isNotNull()).select(*by, F.col(level).alias("level"))
    counts = kept.groupBy(*by, "level").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, list(by)).select(*by, "level", "count", "percent")


def compare_cohorts(
    shares: DataFrame,
    cohorts: list[str] | tuple[str, ...],
    keys: list[str] | tuple[str, ...] = ("level",),
    cohort: str = "cohort",
) -> DataFrame:
    """Put per-cohort (keys, count, percent) rows side by side, one row per key.

    ``shares`` is a long table with a ``cohort`` column. The pivot over the given
    cohort names is one aggregation on ``keys``; a key seen in one cohort only gets
    count 0 and percent 0.0 in the others, and a key seen in none is absent.
    """
    keys = list(keys)
    wide = (
        shares.groupBy(*keys)
        .pivot(cohort, list(cohorts))
        .agg(F.first("count").alias("count"), F.first("percent").alias("percent"))
    )
    out = [F.col(k) for k in keys]
    for name in cohorts:
        out.append(F.coalesce(F.col(f"{name}_count"), F.lit(0)).cast("bigint").alias(f"{name}_count"))
        out.append(F.coalesce(F.col(f"{name}_percent"), F.lit(0.0)).alias(f"{name}_percent"))
    return wide.select(*out)
