"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word is closed with an end mark and turned so that it starts just after one of its
letters. Sorted, the turned words that agree up to this letter lie together: there the
letter is replaced, and the word without it is the same turned word cut short. One scan of
each such group gives every member's number of neighbours and its most frequent one, so no
pair of words is ever written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulo.llm.common import saved

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3

# A word has to be this many times as frequent as its variant.
DOMINANCE = 2

# Closes a word; it must not occur in one.
END = "\0"

# Distinct words that a task counts in memory before it passes them on.
HELD_WORDS = 500_000


def lowered(text: str | None) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return (text or "").encode("utf-8", "replace").lower().decode("utf-8")


def word_counts(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """Words (``word``, ``n``) of whole texts with at least ``letters`` letters and ``count`` occurrences.

    A word is a longest run of Latin letters up to U+00FF; A-Z are lower-cased. Null and
    empty texts have none; an empty table gives an empty result.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for frame in frames:
            for value in frame["text"]:
                held.update(w for w in LETTERS.findall(lowered(value)) if len(w) >= letters)
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        if held:
            yield pd.DataFrame(held.items(), columns=["word", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInPandas(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def turned_words(words: DataFrame) -> DataFrame:
    """All rotations of ``word``: ``turned`` without the letter they end in, and that letter as ``skipped``.

    Each word also gives its complete rotations, with nothing skipped. ``first`` is false
    for a letter that repeats the one before it, since leaving out either gives one word.
    """
    word, at = F.col("word"), F.col("at")
    size = F.length(word)
    before = F.substring(word, F.lit(1), at - 1)
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("at"))
    letter = F.substring(word, at, F.lit(1))
    skipping = places.where(at <= size).select(
        F.concat(F.substring(word, at + 1, size), F.lit(END), before).alias("turned"),
        letter.alias("skipped"),
        "n",
        ((at == 1) | (letter != F.substring(word, F.greatest(at - 1, F.lit(1)), F.lit(1)))).alias("first"),
    )
    complete = places.select(
        F.concat(F.substring(word, at, size), F.lit(END), before).alias("turned"), F.lit("").alias("skipped"), "n", F.lit(True).alias("first")
    )
    return skipping.unionByName(complete)


def _restored(letter: Column) -> Column:
    """The word that ``turned`` stands for with ``letter`` in the place it skips."""
    return F.concat(F.substring_index("turned", END, -1), letter, F.substring_index("turned", END, 1))


def near_words(words: DataFrame) -> DataFrame:
    """Every word with a neighbour: their number (``n_near``) and the most frequent one (``near_n``, ``form``).

    Neighbours differ by exactly one inserted, deleted or replaced character; ties go to
    the first word in code-point order. ``words`` has distinct, non-null words.
    """
    skips = F.col("skipped") != ""
    group = Window.partitionBy("turned").orderBy(~skips, F.desc("n"), "skipped")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = F.struct((-F.col("n")).alias("less"), F.col("skipped").alias("letter"))
    scanned = turned_words(words).withColumns(
        {
            "replaced": F.count_if(skips).over(whole) - 1,
            "longer": F.count_if(skips & F.col("first")).over(whole),
            "place": F.row_number().over(group),
            "top": F.first(ranked).over(whole),
            "next": F.lead(ranked).over(group),
            "top_longer": F.min(F.when(skips & F.col("first"), ranked)).over(whole),
            "shorter": F.max(F.when(~skips, F.col("n"))).over(whole),
        }
    )
    shorter = F.col("first") & F.col("shorter").isNotNull()
    near = F.when(skips, F.col("replaced") + shorter.cast("int")).otherwise(F.col("longer"))
    other = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top"))

    def candidate(less: Column, letter: Column) -> Column:
        return F.struct(less.alias("less"), _restored(letter).alias("form"))

    replacing = F.when(F.col("replaced") > 0, candidate(other["less"], other["letter"]))
    shortened = F.when(shorter, candidate(-F.col("shorter"), F.lit("")))
    lengthened = candidate(F.col("top_longer")["less"], F.col("top_longer")["letter"])
    best = F.when(skips, F.least(replacing, shortened)).otherwise(lengthened)
    met = scanned.withColumn("near", near).where("near > 0")
    found = met.select(_restored(F.col("skipped")).alias("word"), "near", best.alias("best"))
    totals = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return totals.select("word", "n_near", (-F.col("best")["less"]).alias("near_n"), F.col("best")["form"].alias("form"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the last form, as ``root``.

    Each pass doubles the steps followed. Forms get more frequent by a factor at every
    step, so there are no circles and few passes.
    """
    hops = saved(links.select("word", F.col("form").alias("root")), "spelling_links")
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        hops = saved(
            hops.join(ahead, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "spelling_roots",
        )
        if hops.where("moved").isEmpty():
            return hops.select("word", "root")
        hops = hops.select("word", "root")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Group words (``word``, ``n``) with the more frequent words that they are variants of.

    ``form`` is a word's most frequent neighbour if that is at least ``dominance`` times as
    frequent, else null; ``root`` is where the forms lead, or the word itself. ``n_near``
    counts its neighbours and ``form_n`` is the form's frequency. Words must be distinct;
    null words are left out and an empty table gives an empty result.
    """
    known = saved(words.select("word", "n").where("word IS NOT NULL"), "spelling_words")
    near = near_words(known).withColumnRenamed("word", "near_to")
    is_form = F.col("near_n") >= dominance * F.col("n")
    formed = saved(
        known.join(near, F.col("word") == F.col("near_to"), "left").select(
            "word",
            F.when(is_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = last_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of the documents' whole texts."""
    return spelling_variants(word_counts(docs))
