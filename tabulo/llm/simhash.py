"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

Two fingerprints that differ in at most four bits, cut into three segments, differ by at
most one bit in one of them. Every fingerprint is indexed under each segment with each of
its bits blanked, so an equality join on these variants brings all such pairs together;
the join itself checks the whole distance and yields every pair once. Equal fingerprints
are one entry of the index, however many documents share them.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import saved, sheltered, small_side, table

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42

# First bit of each of the three segments, and the end.
SEGMENTS = (0, 22, 43, 64)

# Shingles whose bits are counted at a time.
CHUNK = 1 << 15


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, as an unsigned number.

    A-Z are lower-cased and words are split at blanks; a text with fewer words than a
    shingle is one shingle, and one without words has fingerprint zero. A bit is set if
    it is set in more than half of the shingles' XXH64 hashes.
    """
    from xxhash import xxh64_intdigest

    # On UTF-8 bytes, lower() and split() touch ASCII letters and blanks only.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at : at + CHUNK], last[at : at + CHUNK])
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def simhash(text: str) -> Column:
    """The fingerprint of a text column as Spark's signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64), index=texts.index)

    return of(text)


def _segment(bits: Column, start: int, end: int) -> Column:
    return F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << (end - start)) - 1))


def first_shared_variant(differing: Column) -> Column:
    """The first variant under which two fingerprints meet, given their differing bits.

    That is the first segment with at most one differing bit, with this bit blanked, or
    its first bit if none differs. Null if no segment is that close.
    """
    choice = F.lit(None).cast("int")
    for start, end in reversed(list(pairwise(SEGMENTS))):
        part = _segment(differing, start, end)
        bit = F.when(part == 0, F.lit(start)).otherwise(start + F.bit_count(part - 1))
        choice = F.when(F.bit_count(part) <= 1, bit).otherwise(choice)
    return choice


def close_pairs(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most ``most`` (up to 4) bits apart."""
    if most > MOST_BITS:
        raise ValueError(f"three segments find pairs of at most {MOST_BITS} differing bits")
    variants = [
        _segment(F.col("fingerprint"), start, end).bitwiseAND(F.lit(~(1 << (bit - start)))).cast("int")
        for start, end in pairwise(SEGMENTS)
        for bit in range(start, end)
    ]
    # Spark sizes the index like the fingerprints it comes from, one row for each variant, and
    # would send all of it to every executor; the hint has both sides shuffled.
    index = fingerprints.select("fingerprint", F.posexplode(F.array(*variants)).alias("variant", "bits"))
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    differing = a.bitwiseXOR(b)
    pair = (
        (F.col("a.variant") == F.col("b.variant"))
        & (F.col("a.bits") == F.col("b.bits"))
        & (a < b)
        & (F.bit_count(differing) <= most)
        & (first_shared_variant(differing) == F.col("a.variant"))
    )
    return index.alias("a").join(index.alias("b").hint("merge"), pair).select(a.alias("a"), b.alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach: rows (``node``, ``root``).

    Alternates two star steps, which hang a node's larger and then its smaller neighbours
    on the least of them, until nothing changes. Each step aggregates and joins by node,
    and its links are written to the shared folder.
    """
    links = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v"), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def fingerprint_groups(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """The group of each distinct ``fingerprint`` of ``prints``: its smallest member, as ``root``.

    Fingerprints at most ``most`` bits apart are linked, and links chain.
    """
    distinct = saved(prints.select("fingerprint").distinct(), "fingerprints")
    roots = connected(close_pairs(distinct, most))
    found = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return found.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def one_per_group(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Ids that are null come last; rows that tie, such as repeated rows, leave one. All
    columns pass unchanged. Documents without words form one group.
    """
    return sheltered(docs, ("doc_id", "text"), lambda rows: _first_of_groups(rows, most))


def _first_of_groups(docs: DataFrame, most: int) -> DataFrame:
    tagged = saved(
        docs.withColumns({"_row": F.monotonically_increasing_id(), "fingerprint": simhash("text")}), "simhash_documents"
    )
    rows = tagged.select("fingerprint", "_row", "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    winners = rows.join(fingerprint_groups(rows, most), "fingerprint").groupBy("root").agg(first.alias("first"))
    winners = winners.select(F.col("first._row").alias("_row"))
    # The dropped rows are the fewer ones, so the texts often need no shuffle.
    dropped = saved(rows.select("_row").join(winners, "_row", "left_anti"), "simhash_dropped")
    return tagged.join(small_side(dropped), "_row", "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates, itself included."""
    docs = table(spark, tables, "documents").select("doc_id", simhash("text").alias("fingerprint"))
    rows = saved(docs, "simhash")
    groups = saved(fingerprint_groups(rows), "simhash_groups")
    # One row per fingerprint first, so a text with very many copies is no hot key.
    ids = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    least = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    components = groups.join(least, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
