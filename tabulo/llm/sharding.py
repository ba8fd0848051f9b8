"""Uniform shuffle of a table into shards of exact sizes.

The rows are written once, and the number of rows of every written file is known. A
matrix of how many rows each file sends to each shard is drawn from the multivariate
hypergeometric distribution, which is how a uniform permutation of all rows would
split them. Every file deals its rows out by a random permutation of its own, the rows
are exchanged, and a second permutation orders each shard. The result is a uniform
shuffle, although no task ever sees more than a file or a slice of a shard.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import running_total, saved, sheltered, table

# Rows that one task orders within a shard, on average.
SLICE_ROWS = 5_000

# The part of a written file's name that differs from one write to the next.
WRITE_ID = r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement are among the ``good`` ones.

    Inverts the distribution function over the values within twelve standard
    deviations of the mean, so totals may be far beyond 10^9 rows.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    share = good / (good + bad)
    reach = 12 * np.sqrt(n * share * (1 - share)) + 12
    k = np.arange(max(low, int(n * share - reach)), min(high, int(n * share + reach)) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(n - k[:-1]) - np.log(k[:-1] + 1) - np.log(bad - n + k[:-1] + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return int(k[min(np.searchsorted(sums, rng.random() * sums[-1], side="right"), len(k) - 1)])


@lru_cache(maxsize=256)
def _part(seed: int, low: int, high: int, places: tuple[int, ...], n: int) -> tuple[int, ...]:
    """How many of each shard's ``places`` go to ``n`` of the rows that fill them all."""
    rng, others, taken = np.random.default_rng([seed, low, high]), sum(places), []
    for count in places:
        others -= count
        taken.append(hypergeometric(rng, count, others, n))
        n -= taken[-1]
    return tuple(taken)


def rows_sent(ends: np.ndarray, file: int, shards: int, seed: int) -> tuple[int, ...]:
    """How many rows a file sends to each shard: one row of the communication matrix.

    ``ends`` says how many rows the files hold up to and including each. The shards'
    places are dealt out to the first and the second half of the files, then within the
    file's half, and so on. Every half has random numbers of its own, so each task can
    draw the rows it needs and all agree. Rows of the matrix add up to the files' sizes,
    and columns to shard sizes that differ by at most one.
    """
    total = int(ends[-1])
    places = tuple(total // shards + (j < total % shards) for j in range(shards))
    low, high = 0, len(ends)
    while high - low > 1:
        middle = (low + high) // 2
        before = int(ends[low - 1]) if low else 0
        first = _part(seed, low, high, places, int(ends[middle - 1]) - before)
        if file < middle:
            places, high = first, middle
        else:
            places, low = tuple(a - b for a, b in zip(places, first)), middle
    return places


@lru_cache(maxsize=4)
def _dealt(seed: int, file: int, counts: tuple[int, ...]) -> np.ndarray:
    """The shard of each row of a file, in random order."""
    return np.random.default_rng([seed, file]).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    All other columns pass unchanged; columns already named ``shard`` or ``slot`` are
    replaced. Shard sizes differ by at most one; repeated and null rows are rows like
    any other; an empty table gives no rows. The same partitions and seed give the same shuffle.
    """
    return sheltered(df.drop("shard", "slot"), (), lambda rows: _shuffled(rows, shards, seed), ("shard", "slot"))


def _shuffled(df: DataFrame, shards: int, seed: int) -> DataFrame:
    columns = df.columns
    written = saved(df, "sharding").select(
        *columns,
        F.regexp_replace("_metadata.file_name", WRITE_ID, "").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # One short entry per file: as many as the tasks that wrote them.
    files = sorted((r["_file"], r["n"]) for r in written.groupBy("_file").agg(F.count("*").alias("n")).collect())
    ends = np.cumsum([n for _, n in files], dtype=np.int64)
    total = int(ends[-1]) if files else 0
    sent = df.sparkSession.sparkContext.broadcast(({name: i for i, (name, _) in enumerate(files)}, ends))

    @F.pandas_udf("int")
    def shard_of(names: pd.Series, rows: pd.Series) -> pd.Series:
        numbers, ends = sent.value
        out = np.empty(len(rows), dtype=np.int32)
        for name, index in names.groupby(names).indices.items():
            file = numbers[name]
            out[index] = _dealt(seed, file, rows_sent(ends, file, shards, seed))[rows.to_numpy()[index]]
        return pd.Series(out)

    slices = max(1, -(-total // (shards * SLICE_ROWS)))
    placed = (
        written.withColumn("shard", shard_of("_file", "_row"))
        .withColumn("_order", F.xxhash64(F.lit(seed), "_file", "_row"))
        .withColumn("_slice", F.floor((F.col("_order") / 2.0**64 + 0.5) * slices).cast("int"))
        .withColumn("_one", F.lit(1).cast("long"))
    )
    numbered = running_total(placed, "_one", ["shard"], "_slice", ["_order", "_file", "_row"], "slot")
    return numbered.select(*columns, "shard", (F.col("slot") - 1).alias("slot"))


def with_size_and_checksum(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16 for the record) and ``text_crc32`` (null for null)."""
    return docs.withColumns(
        {
            "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16,
            "text_crc32": F.crc32(F.col("text").cast("binary")),
        }
    )


def sharded_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents, whole, in a uniform shuffle over ``shards`` shards of equal row counts.

    Size and checksum are those of the text that arrived in the shard.
    """
    return described(with_size_and_checksum(shuffle_to_shards(table(spark, tables, "documents"), shards)))


def described(placed: DataFrame) -> DataFrame:
    """Name the law that the shards keep: ``rows``, counts at most one apart.

    ``grown_shard`` is null, as a new shard calls for a new shuffle. Other columns follow.
    """
    placed = placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
    first = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return placed.select(*first, *[c for c in placed.columns if c.lower() not in first])
