"""Benchmark decontamination by winnowing.

From every sliding window of word sequences only the one with the least hash is kept as a
fingerprint, so any passage that is long enough and shared by a document and a benchmark
item leaves at least one common fingerprint, while most sequences are never compared.
Documents and items that meet are then compared word by word, which extends each meeting
to the full shared passages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import saved, sheltered, small_side, table

# A passage counts from this many words; a shorter item counts as a whole.
WINDOW_WORDS = 13

# For items of at least so many words: words in a hashed sequence, sequences in a window.
# The two add up to one more than the shortest passage that must be found.
SCHEMES = ((13, 7, 7), (8, 6, 3), (4, 3, 2), (1, 1, 1))

# Up to this many item fingerprints are sent to the tasks that read documents (8 MB).
MOST_SENT = 1_000_000

# Lists of texts up to this size in all are sent to every executor.
MOST_BYTES = 32 << 20

# The columns that tell what a document shares with the benchmark.
FOUND = ("n_words", "n_hit", "items", "contaminated")

# Lower-cases A-Z and blanks every ASCII character that is no digit or letter.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII digits, ASCII letters and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def winnow(hashes: np.ndarray, scheme: int) -> np.ndarray:
    """The distinct fingerprints that a scheme keeps of a text, given its words' hashes."""
    shortest, size, window = SCHEMES[scheme]
    if len(hashes) < shortest:
        return np.zeros(0, dtype=np.int64)
    count = len(hashes) - size + 1
    grams = np.full(count, scheme + 1, dtype=np.uint64)
    for j in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + count]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    least = grams[: count - window + 1].copy()
    for j in range(1, window):
        np.minimum(least, grams[j : j + len(least)], out=least)
    return np.unique(least).view(np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def scheme_for(count: int) -> int | None:
    """The scheme for an item of ``count`` words, None without words."""
    return next((i for i, (shortest, _, _) in enumerate(SCHEMES) if count >= shortest), None)


def shared_passages(text: str, names: list[str | None], items: list[str]) -> tuple[int, list[str]]:
    """How many words of a document lie in passages of some item, and the sorted names of these items.

    The document is read once for each length of window, at most WINDOW_WORDS times,
    however many items it is compared with.
    """
    known: dict[int, dict[tuple[bytes, ...], set[str | None]]] = {}
    for name, item in zip(names, items):
        other = words_of(item)
        size = min(WINDOW_WORDS, len(other))
        for window in zip(*(other[i:] for i in range(size))):
            known.setdefault(size, {}).setdefault(window, set()).add(name)
    words, found = words_of(text), set()
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for size, windows in known.items():
        for at, window in enumerate(zip(*(words[i:] for i in range(size)))):
            if window in windows:
                found |= windows[window]
                edges[at] += 1
                edges[at + size] -= 1
    return int((np.cumsum(edges) > 0).sum()), sorted(found - {None})


def _sent_if_small(df: DataFrame, texts: str) -> DataFrame:
    """Mark a saved table for broadcast if its rows, each with a list of ``texts``, are small in all."""
    size = F.octet_length(F.array_join(texts, "")) + 50 * (F.size(texts) + 1)
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= MOST_BYTES else df


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to ``docs`` (with ``text``) what each shares with ``benchmark`` (``item_id``, ``text``).

    ``n_words``; ``n_hit``, words inside passages of WINDOW_WORDS words that some item
    has too; ``items``, the sorted ids of these items as text; ``contaminated``, at least
    one in twenty words hit. Null and wordless texts share nothing, and neither do items
    without words. Repeated rows are judged alike. Columns with these names are replaced.
    """
    return sheltered(docs.drop(*FOUND), ("text",), lambda rows: _compared(rows, benchmark), FOUND)


def _compared(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    @F.pandas_udf("scheme int, prints array<long>")
    def printed(texts: pd.Series) -> pd.DataFrame:
        hashes = [word_hashes(words_of(t)) for t in texts]
        schemes = [scheme_for(len(h)) for h in hashes]
        prints = [[] if s is None else winnow(h, s) for h, s in zip(hashes, schemes)]
        return pd.DataFrame({"scheme": pd.Series(schemes, dtype="Int32"), "prints": prints})

    items = benchmark.select("item_id", "text", F.monotonically_increasing_id().alias("_item"), printed("text").alias("_p"))
    items = saved(items, "benchmark_items")
    marks = saved(items.select("_item", F.explode("_p.prints").alias("_print")), "benchmark_prints")
    known = marks.select("_print").distinct()
    # At most one row per scheme.
    schemes = sorted(r["s"] for r in items.select(F.col("_p.scheme").alias("s")).where("s is not null").distinct().collect())
    # Beyond the bound, every fingerprint of a document goes to the join below.
    sent = np.sort([r["_print"] for r in known.collect()]).astype(np.int64) if known.count() <= MOST_SENT else None

    @F.pandas_udf("n_words long, prints array<long>")
    def seen(texts: pd.Series) -> pd.DataFrame:
        counts, prints = [], []
        for text in texts:
            hashes = word_hashes(words_of(text))
            found = np.concatenate([np.zeros(0, dtype=np.int64), *(winnow(hashes, s) for s in schemes)])
            counts.append(len(hashes))
            prints.append(found if sent is None else found[np.isin(found, sent)])
        return pd.DataFrame({"n_words": counts, "prints": prints})

    read = docs.withColumns({"_row": F.monotonically_increasing_id(), "_seen": seen("text")})
    read = saved(read, "winnowed_documents")
    met = read.select("_row", F.explode("_seen.prints").alias("_print")).join(small_side(marks), "_print")
    met = saved(met.select("_row", "_item").distinct(), "benchmark_meetings")

    @F.pandas_udf("n_hit long, items array<string>")
    def shared(texts: pd.Series, names: pd.Series, others: pd.Series) -> pd.DataFrame:
        found = [shared_passages(*row) for row in zip(texts, names, others)]
        return pd.DataFrame(found, columns=["n_hit", "items"])

    # The items of a document come together first, so its text is neither repeated nor read for each.
    other = items.select("_item", F.struct(F.col("item_id").cast("string").alias("name"), "text").alias("_other"))
    others = met.join(other, "_item").groupBy("_row").agg(F.collect_list("_other").alias("_others"))
    others = saved(others.select("_row", "_others.name", F.col("_others.text").alias("others")), "benchmark_passages")
    pairs = read.select("_row", "text").join(_sent_if_small(others, "others"), "_row")
    hits = pairs.select("_row", shared("text", "name", "others").alias("_hits")).select("_row", "_hits.*")
    hits = saved(hits.where("n_hit > 0"), "benchmark_hits")
    judged = read.join(_sent_if_small(hits, "items"), "_row", "left")
    judged = judged.withColumns(
        {
            "n_words": F.col("_seen.n_words"),
            "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
            "items": F.coalesce("items", F.array().cast("array<string>")),
        }
    )
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return judged.withColumn("contaminated", contaminated)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the contaminated documents; all columns pass unchanged."""
    return sheltered(docs, ("text",), lambda rows: _compared(rows, benchmark).where(~F.col("contaminated")))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    judged = with_contamination(docs, table(spark, tables, "benchmark").select("item_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
