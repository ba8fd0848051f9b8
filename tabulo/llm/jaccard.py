"""Documents with almost the same shingles: a similarity join that treats small and large sets apart.

Small sets are joined on subsets: two sets that must share k shingles have a k-subset in
common, so each lists its k-subsets and equal ones meet. Large sets are joined through
inverted lists. In a fixed order of all shingles, two similar sets share one among their
first few, so only these are listed. The limit between small and large is the size at which
subsets begin to cost more rows than lists.

Lists are scanned for sets that may be similar by a bit signature, which never rejects a
similar pair. What is still connected then forms a family, and only families compare whole
sets. A scan looks from each set it reaches at those it has not reached yet, and passes on
the links it followed: at most one per set, even where thousands of sets are all alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import saved, small_side, table
from tabulo.llm.learning import bounded_sample
from tabulo.llm.simhash import connected

SHINGLE_WORDS = 4
SIMILARITY = 85

# Shingles that are hashed at a time, and what their hashes are made of: any odd base and
# one random value for each byte.
CHUNK = 1 << 17
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# Largest size whose subsets may be listed, and what an entry of an inverted list costs in
# rows of subsets: it is sorted, joined with its signature and compared within its list.
MOST_SMALL = 24
LIST_COST = 8

# Documents whose frequent shingles fix the order of all shingles. The order decides how
# long lists get, not which sets are found.
ORDER_SAMPLE = 10_000
MOST_FREQUENT = 100_000

# A list or family beyond this many sets or shingles is scanned in pairs of blocks.
LIST_SETS = 20_000
FAMILY_SHINGLES = 4_000_000


def needed(a: int, b: int, percent: int = SIMILARITY) -> int:
    """Shingles that sets of ``a`` and ``b`` elements must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def least_partner(size: int, percent: int = SIMILARITY) -> int:
    """Size of the smallest set that can be similar to one of ``size`` elements."""
    return -(-percent * size // 100)


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    """The first 2 ** ``size`` powers of ``base``, modulo 2 ** 64."""
    steps = np.full(1 << size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a whole text as ascending 64-bit hashes.

    A-Z are lower-cased and words are split at blanks. A text with fewer words than a
    shingle is one shingle; one without words has none. All shingles are hashed together:
    each is the difference of two running sums over the bytes, moved to the text's start.
    """
    line = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    data = np.frombuffer(line, np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    blanks = np.flatnonzero(data == 0x20)
    first = np.concatenate([[0], blanks + 1])
    last = np.concatenate([blanks, [len(data)]])[min(width, len(first)) - 1 :]
    first = first[: len(last)]
    found = [np.zeros(0, dtype=np.uint64)]
    for at in range(0, len(last), CHUNK):
        a, b = first[at : at + CHUNK], last[at : at + CHUNK]
        piece = data[a[0] : b[-1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        size = len(piece).bit_length()
        np.cumsum(BYTE_VALUES[piece] * _powers(BASE, size)[: len(piece)], out=sums[1:])
        value = (sums[b - a[0]] - sums[a - a[0]]) * _powers(INVERSE, size)[a - a[0]]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.unique(value ^ (value >> np.uint64(29))))
    return found[1] if len(found) == 2 else np.unique(np.concatenate(found))


def signature(hashes: np.ndarray) -> bytes:
    """One bit per bucket of hashes: whether the set has an odd number of elements in it.

    Every element that only one of two sets has flips one bit, so the bits that differ
    never outnumber these elements. There are at least as many bits as elements.
    """
    buckets = max(64, 1 << int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(bits: bytes, size: int) -> bytes:
    """A signature brought down to ``size`` bytes; it stays valid for the same set."""
    values = np.frombuffer(bits, np.uint8)
    while len(values) > size:
        values = values[: len(values) // 2] ^ values[len(values) // 2 :]
    return values.tobytes()


def described(text: Column, frequent: dict[int, int], percent: int = SIMILARITY) -> Column:
    """Size, 128-bit key, signature and first shingles of a text's set.

    ``lead`` holds the shingles that similar sets cannot all lack, rare ones first, or the
    whole set if it is small; ``frequent`` maps the frequent shingles to how frequent they are.
    """
    from xxhash import xxh128_digest

    common = np.array(sorted(frequent), dtype=np.uint64)
    weight = np.array([frequent[int(h)] for h in common], dtype=np.int64)

    def describe(value: str | None) -> tuple:
        found = shingles(value)
        if not len(found):
            return 0, None, None, None
        rank = np.zeros(len(found), dtype=np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            rank = np.where(common[at] == found, weight[at], 0)
        lead = found[np.lexsort((found, rank))]
        if len(found) > MOST_SMALL:
            lead = lead[: len(found) - least_partner(len(found), percent) + 1]
        return len(found), xxh128_digest(found.tobytes()), signature(found), lead.view(np.int64)

    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(t) for t in texts], columns=["n_shingles", "key", "bits", "lead"])

    return F.pandas_udf(of, "n_shingles long, key binary, bits binary, lead array<long>")(text)


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by all its ``shingles``, in the rows whose ``key`` is that of the text's set."""
    from xxhash import xxh128_digest

    def matched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = frame.pop("text").map(shingles)
            right = [xxh128_digest(f.tobytes()) == key for f, key in zip(found, frame.pop("key"))]
            yield frame.assign(shingles=found.map(lambda f: f.view(np.int64)))[right]

    return texts.mapInPandas(matched, "set_id long, family long, total long, n_shingles long, shingles array<long>")


def frequent_shingles(docs: DataFrame, sample: int = ORDER_SAMPLE, most: int = MOST_FREQUENT) -> dict[int, int]:
    """The ``most`` frequent shingles among about ``sample`` documents, with their number there."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shingles(text).view(np.int64) for text in frame["text"]]
            yield pd.DataFrame({"shingle": np.concatenate([np.zeros(0, np.int64), *found])})

    drawn = bounded_sample(docs, "doc_id", sample).select("text").mapInPandas(listed, "shingle long")
    often = drawn.groupBy("shingle").agg(F.count("*").alias("n")).where("n >= 5")
    return {r.shingle % (1 << 64): r.n for r in often.orderBy(F.desc("n"), "shingle").limit(most).collect()}


def subset_rows(size: int, most: int, percent: int = SIMILARITY) -> int:
    """Subsets that a set of ``size`` elements lists if sets up to ``most`` elements are small."""
    return sum(comb(size, needed(a, b, percent)) for a, b in size_pairs(size, most, percent))


def size_pairs(size: int, most: int, percent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Sizes (smaller, larger) of the similar pairs of small sets that a set of ``size`` can be in."""
    smaller = [(a, size) for a in range(least_partner(size, percent), size)]
    larger = [(size, b) for b in range(size, most + 1) if least_partner(b, percent) <= size]
    return [(a, b) for a, b in smaller + larger if needed(a, b, percent) <= a]


def small_limit(sizes: dict[int, int], percent: int = SIMILARITY) -> int:
    """The largest size to join on subsets, by the fewest rows; ``sizes`` counts the sets of each size.

    Small sets that can be similar to large ones enter the inverted lists as well.
    """

    def cost(limit: int) -> int:
        subsets = sum(n * subset_rows(s, limit, percent) for s, n in sizes.items() if s <= limit)
        entries = sum(
            n * (s - least_partner(s, percent) + 1) for s, n in sizes.items() if s >= least_partner(limit + 1, percent)
        )
        return subsets + LIST_COST * entries

    return min(range(MOST_SMALL + 1), key=lambda limit: (cost(limit), -limit))


def small_links(sets: DataFrame, limit: int, percent: int = SIMILARITY) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of at most ``limit`` elements.

    Sets that list one subset for the same pair of sizes share enough to be similar, so
    each is linked to the least set of the smaller size, and no pairs are formed.
    """

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for set_id, lead in zip(frame["set_id"], frame["lead"]):
                hashes = [int(h) for h in lead]
                for a, b in size_pairs(len(hashes), limit, percent):
                    for kept in combinations(sorted(hashes), needed(a, b, percent)):
                        rows.append((f"{a},{b}:{kept}", set_id, len(hashes) == a))
            named = pd.DataFrame(rows, columns=["subset", "set_id", "smaller"])
            yield named.astype({"set_id": "int64", "smaller": "bool"})

    small = sets.where(F.col("n_shingles") <= limit).select("set_id", "lead")
    subsets = small.mapInPandas(listed, "subset string, set_id long, smaller boolean")
    subsets = saved(subsets.select(F.sha2("subset", 256).alias("subset"), "set_id", "smaller"), "subsets")
    centre = F.min(F.when(F.col("smaller"), F.col("set_id"))).alias("b")
    centres = subsets.groupBy("subset").agg(centre, F.count("*").alias("n")).where("n > 1 AND b IS NOT NULL")
    return subsets.join(centres, "subset").where("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()


def followed(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """The links by which a search from each of ``count`` nodes reaches others for the first time.

    ``linked(node, others)`` tells which of the others a node is linked to.
    """
    links: list[tuple[int, int]] = []
    left = np.arange(count)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            node = reached.pop()
            hit = linked(node, left)
            new = left[hit].tolist()
            links += [(node, other) for other in new]
            reached += new
            left = left[~hit]
    return links


def alike_by_signature(group: dict[str, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of a list whose signatures do not rule out that they are similar."""
    size, bits = group["n_shingles"], group["bits"]
    width = np.array([len(b) for b in bits])
    # Two signatures are compared at the smaller width; similar sets are at most one step apart.
    level = {}
    for at in set(width.tolist()):
        fits = np.flatnonzero((width == at) | (width == 2 * at))
        rows = np.frombuffer(b"".join(folded(b, at) for b in bits[fits]), np.uint64).reshape(len(fits), -1)
        place = np.full(len(size), -1)
        place[fits] = np.arange(len(fits))
        level[at] = place, rows

    def linked(node: int, others: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(others), dtype=bool)
        common = np.minimum(width[others], width[node])
        fits = 100 * np.minimum(size[others], size[node]) >= percent * np.maximum(size[others], size[node])
        for at in set(common[fits].tolist()):
            chosen = np.flatnonzero(fits & (common == at))
            place, rows = level[at]
            differing = np.bitwise_count(rows[place[others[chosen]]] ^ rows[place[node]]).sum(axis=1, dtype=np.int64)
            hit[chosen] = (100 + percent) * differing <= (100 - percent) * (size[others[chosen]] + size[node])
        return hit

    return followed(len(size), linked)


def alike_by_shingles(group: dict[str, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of a family that are similar."""
    size = group["n_shingles"]
    _, flat = np.unique(np.concatenate(group["shingles"]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(size)])
    member = np.zeros(flat.max() + 1, dtype=bool)

    def linked(node: int, others: np.ndarray) -> np.ndarray:
        own = flat[starts[node] : starts[node + 1]]
        member[own] = True
        fits = np.flatnonzero(100 * np.minimum(size[others], size[node]) >= percent * np.maximum(size[others], size[node]))
        hit = np.zeros(len(others), dtype=bool)
        if len(fits):
            sizes = size[others[fits]]
            met = member[np.concatenate([flat[starts[o] : starts[o + 1]] for o in others[fits]])]
            shared = np.add.reduceat(met, np.cumsum(sizes) - sizes, dtype=np.int64)
            hit[fits] = 100 * shared >= percent * (sizes + size[node] - shared)
        member[own] = False
        return hit

    return followed(len(size), linked)


def in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Add ``part``: the scans that a row takes part in.

    A group with one block is one scan. With more, each pair of blocks is one, so any two
    rows of the group meet and none holds more than two blocks.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks"))
    split = rows.withColumn("_blocks", blocks.cast("int")).withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
    part = F.xxhash64(F.col(group), F.least(own, F.col("_other")), F.greatest(own, F.col("_other")))
    return split.withColumn("part", part).drop("_blocks", "_other", group)


def scanned(rows: DataFrame, alike: Callable[[dict[str, np.ndarray], int], list[tuple[int, int]]], percent: int) -> DataFrame:
    """Links (``a``, ``b``) that ``alike`` follows within each ``part`` of ``rows``."""

    def links(frame: pd.DataFrame, runs: list[tuple[int, int]]) -> pd.DataFrame:
        columns = {name: frame[name].to_numpy() for name in frame.columns}
        found = [np.zeros((0, 2), dtype=np.int64)]
        for start, end in runs:
            if end - start > 1:
                pairs = alike({name: values[start:end] for name, values in columns.items()}, percent)
                if pairs:
                    found.append(columns["set_id"][start:end][np.array(pairs)])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last part of a batch may go on in the next one.
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            *complete, (start, _) = _runs(frame["part"].to_numpy())
            yield links(frame, complete)
            rest = frame.iloc[start:]
        if rest is not None:
            yield links(rest, [(0, len(rest))])

    return rows.repartition("part").sortWithinPartitions("part").mapInPandas(scan, "a long, b long").distinct()


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]))


def grouped(links: DataFrame) -> DataFrame:
    """Every set of the links and the least one it is connected with: rows (``set_id``, ``root``)."""
    roots = saved(connected(links), "connected_sets").select(F.col("node").alias("set_id"), "root")
    return roots.unionByName(roots.select(F.col("root").alias("set_id"), "root").distinct())


def families(sets: DataFrame, least: int, percent: int = SIMILARITY) -> DataFrame:
    """Sets of at least ``least`` elements that may be similar to others: rows (``set_id``, ``family``)."""
    large = sets.where(F.col("n_shingles") >= least)
    listed = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1).cast("int")
    entries = large.select("set_id", F.explode(F.slice("lead", F.lit(1), listed)).alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    lists = saved(lists.where("n > 1"), "shingle_lists")
    # Lists with the same members are scanned once.
    met = entries.join(small_side(lists), "shingle").select("members", "n", "set_id").distinct()
    rows = in_blocks(met, "members", F.ceil(F.col("n") / LIST_SETS))
    links = scanned(rows.join(large.select("set_id", "n_shingles", "bits"), "set_id"), alike_by_signature, percent)
    return grouped(links).withColumnRenamed("root", "family")


def large_links(docs: DataFrame, sets: DataFrame, least: int, percent: int = SIMILARITY) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of at least ``least`` elements."""
    found = saved(families(sets, least, percent).join(sets.select("set_id", "key", "n_shingles", "doc_id"), "set_id"), "families")
    totals = found.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    members = saved(found.join(totals, "family").withColumnRenamed("doc_id", "of"), "family_members")
    # Only families read their texts again. The key tells apart rows that repeat an id; a
    # set that comes twice is only linked with itself.
    texts = docs.join(small_side(members), F.col("doc_id").eqNullSafe(F.col("of")))
    texts = with_shingles(texts.select("set_id", "family", "total", "n_shingles", "key", "text"))
    return scanned(in_blocks(texts, "family", F.ceil(F.col("total") / FAMILY_SHINGLES)), alike_by_shingles, percent)


def similar_documents(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """For every document (``doc_id``, ``text``) its number of shingles and its group.

    Documents are linked if the shingles they share are at least ``percent`` % of those
    that either has. ``component_id`` is the smallest id that links lead to, the own one
    included; null ids count only where a group has no other. Documents without words have
    no shingles and no links. Repeated rows stay, other columns are not read, and an empty
    table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    found = texts.select("doc_id", described(F.col("text"), frequent_shingles(texts), percent).alias("set"))
    rows = saved(found.select("doc_id", "set.*"), "shingle_sets")
    # Equal sets are one from here on, however many documents have them.
    once = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_shingles", "bits", "lead")]
    )
    sets = saved(once.withColumn("set_id", F.monotonically_increasing_id()), "distinct_sets")
    sizes = sets.where(F.col("n_shingles") <= 2 * MOST_SMALL).groupBy("n_shingles").count().collect()
    limit = small_limit({r.n_shingles: r["count"] for r in sizes}, percent)
    links = large_links(texts, sets, least_partner(limit + 1, percent), percent).unionByName(small_links(sets, limit, percent))
    # Sets with neither links nor copies keep their own id and need no join.
    met = sets.select("set_id", "key", "doc_id", "copies").join(grouped(links), "set_id", "left")
    met = met.where("root IS NOT NULL OR copies > 1").select("key", "doc_id", F.coalesce("root", "set_id").alias("root"))
    met = saved(met, "similar_sets")
    least = met.groupBy("root").agg(F.min("doc_id").alias("component"))
    components = saved(met.join(least, "root").select("key", "component"), "similar_components")
    return rows.join(small_side(components), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The number of shingles and the group of every document whose shingles are 85 % alike."""
    return similar_documents(table(spark, tables, "documents"))
