"""Helpers shared by the corpus operators: written intermediates, word rules, running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.session import output_folder

# A word is a run of characters other than space and the ASCII controls 09-0D.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of fixed, small width that may be sent to every executor (about 70 MB in memory).
BROADCAST_ROWS = 1_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    values drawn at random or by row position stay as they were written.
    """
    path = output_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``most`` rows.

    A larger table is joined by a shuffle. This takes a hint too: Spark goes by the size of the
    compressed files, and millions of ids in a row fit into a few megabytes there.
    """
    return df.hint("broadcast" if df.count() <= most else "merge")


def sheltered(
    df: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()
) -> DataFrame:
    """Apply ``step`` with all columns but ``used`` renamed, so its own columns cannot clash with them.

    The result has the columns of ``df`` under their names, then those that ``step`` ``added``.
    """
    inner = [c if c in used else f"_in_{i}" for i, c in enumerate(df.columns)]
    return step(df.toDF(*inner)).select(*inner, *added).toDF(*df.columns, *added)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, value: str, by: list[str], bucket: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of a group up to and including each row.

    ``bucket`` must grow with ``order``, so a group's rows are summed bucket by bucket:
    one aggregate gives what the lower buckets hold, and a window sorts only within a
    bucket. No task holds a whole group, however much of the data it has. The columns
    of ``by`` and ``bucket`` must not be null.
    """
    keys = [*by, bucket]
    lower = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(lower), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(before, keys).withColumn(out, F.sum(value).over(within) + F.col("_before")).drop("_before")
