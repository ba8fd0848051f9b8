"""Frequency tables: count and percentage of every answer of one or more questions.

Several questions are counted in one scan: each row is unpivoted into
(question, value) pairs, which feed a single partial + final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulo.functions.text import clean
from tabulo.operators.shares import with_share


def melt(df: DataFrame, columns: list[str] | tuple[str, ...], keep: list[str] | tuple[str, ...] = (),
         value=None, name: str = "question", value_name: str = "value") -> DataFrame:
    """One row per input row and column: ``keep`` columns, the column name and its value.

    ``value`` maps a column to the expression stored, the raw column by default.
    """
    value = value or (lambda c: F.col(c))
    pairs = [F.struct(F.lit(c).alias(name), value(c).cast("string").alias(value_name)) for c in columns]
    return df.select(*keep, F.inline(F.array(*pairs)))


def frequency_tables(
    df: DataFrame,
    questions: list[str] | tuple[str, ...],
    dropna: bool = False,
    value=clean,
) -> DataFrame:
    """(question, value, count, percent) for each question and distinct cleaned answer.

    Null is one value and counts in the denominator, unless ``dropna`` removes it
    from both. The input must hold one row per response.
    """
    long = melt(df, questions, value=value)
    if dropna:
        long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("question", "value").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, ["question"]).select("question", "value", "count", "percent")


def frequency_table(df: DataFrame, column: str, dropna: bool = False, value=clean) -> DataFrame:
    """(value, count, percent) of one question."""
    return frequency_tables(df, [column], dropna=dropna, value=value).drop("question")


def order_by_value(freq: DataFrame) -> DataFrame:
    """Ascending by value in code-point order, null last."""
    return freq.orderBy(F.asc_nulls_last("value"))


def ordered_positions(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based place of each row under ``order``, which must be a total order.

    No task holds more than one sort partition. A global sort range-partitions
    the rows; ``monotonically_increasing_id`` then encodes each row's partition
    (the upper bits) and its index inside that partition (the lower 33 bits). The
    tagged table is checkpointed to the shared checkpoint folder, so that
    partitions and indices stay fixed and survive a lost executor. The row count
    of each partition gives its offset; that table has one row per sort partition,
    a size bounded by the partition count, so it is broadcast back.
    """
    from tabulo.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    inside = F.col("_row_id") - F.shiftleft(F.col("_part"), 33)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part", "inner")
        .withColumn(out, (F.col("_offset") + inside + 1).cast("long"))
        .drop("_row_id", "_part", "_offset")
    )


def with_count_position(freq: DataFrame) -> DataFrame:
    """Add ``position``: 1 for the most frequent value, ties by value ascending, null last.

    The input holds one row per distinct value, so (count, value) orders it totally.
    """
    ranked = ordered_positions(freq, [F.desc("count"), F.col("value").asc_nulls_last()])
    return ranked.withColumn("position", F.col("position").cast("int"))


def value_counts(values: Column, df: DataFrame) -> DataFrame:
    """Plain (value, count) of an expression."""
    return df.groupBy(values.alias("value")).agg(F.count(F.lit(1)).alias("count"))
