"""Mix the sources of a corpus to target weights by weighted sampling without replacement.

Every document gets an exponential key, drawn from a hash of its content and divided by
its quality weight (Efraimidis and Spirakis), so better documents tend to come first.
Each source is first taken whole as often as its target allows; the rest of its target
is filled with documents in key order until their running size reaches it. What a source
takes is thus known from two numbers: its whole epochs and the key at which it is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import saved, sheltered, small_side, table, word_count

# Documents of a slice of a source's keys, at most on average; very large sources have larger slices.
SLICE_ROWS = 5_000

# A source is taken at most this many times over.
MOST_EPOCHS = 3


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of the text that is not made of markup and table symbols.

    Each such symbol counts ten times; a text without any has weight 1, and so has null.
    """
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>{}\\^~=_]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_EPOCHS) -> DataFrame:
    """The target of each source, from rows (``source``, ``source_size``), one per source.

    Sources in code-point order, null last, get ``weights`` in turn and share the total
    of all sizes in their proportion. A target stops at ``most`` times the source's
    size, and what it leaves is shared among the others by weight until none is above.
    Adds ``source_no``, from 0, and ``target``.

    The sharing has a closed form: with sources ordered by size per weight, those before
    some point are at their limit and the rest share what is left. The windows here see
    one row per source.
    """
    ranked = sizes.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    choices = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_weight", F.get(choices, F.col("source_no") % len(weights)))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("source_size") / F.col("_weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = most * F.col("source_size")
    filled = ranked.withColumns(
        {
            "_left": F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)),
            "_weights": F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    )
    # The share per weight once all limits below it are taken: the first source whose
    # limit is not reached fixes it for all that follow.
    level = F.col("_left") / F.col("_weights")
    free = F.when(limit >= level * F.col("_weight"), level)
    filled = filled.withColumn("_level", F.first(free, ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    target = F.least(limit.cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), limit.cast("double")))
    return filled.select("source", "source_size", "source_no", target.alias("target"))


def drawn_key(key: list[str], quality: Column, seed: int) -> Column:
    """The exponential key of a document: its own values hashed to (0, 1), divided by its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / 2.0**53
    return -F.log(uniform) / F.greatest(quality, F.lit(1e-6))


def key_slice(drawn: Column, rows: Column) -> Column:
    """The slice of the key range that a document of a source with so many ``rows`` is in.

    Keys are nowhere denser than the largest quality weight, so with weights up to 1
    slices of equal width are bounded, however low the quality of a source is.
    """
    return F.floor(drawn * rows / F.greatest(F.lit(SLICE_ROWS), F.sqrt(rows))).cast("long")


def source_plan(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How each source of ``rows`` (``source``, ``size``, ``drawn``) meets its target.

    One row per source with ``source_size``, ``target``, ``epochs`` (how often it is taken
    whole) and ``cut``: documents with a key up to it are taken once more. Sizes are
    summed over slices of the key range first, and only the slice that holds the cut is
    sorted, so no task sees a whole source.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sizes = saved(sizes, "mixing_sources")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes.select("source", "source_size"), weights).withColumn("epochs", epochs.cast("int"))
    counts = sizes.select(F.col("source").alias("_s"), "_rows")
    targets = saved(targets.join(counts, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "mixing_targets")

    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    wanted = targets.select(F.col("source").alias("_s"), "source_no", "_rows", rest.alias("_rest")).where("_rest > 0")
    placed = rows.join(small_side(wanted), F.col("source").eqNullSafe(F.col("_s")))
    placed = placed.withColumn("_slice", key_slice(F.col("drawn"), F.col("_rows")))
    slices = placed.groupBy("source_no", "_slice", "_rest").agg(F.sum("size").alias("_sum"), F.max("drawn").alias("_last"))
    lower = Window.partitionBy("source_no").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "source_no",
        "_slice",
        F.coalesce(F.sum("_sum").over(lower), F.lit(0)).alias("_before"),
        F.max("_last").over(lower).alias("_lower_cut"),
        "_rest",
    )
    last = F.max(F.struct("_slice", "_before", "_lower_cut")).alias("at")
    at_cut = saved(slices.where("_before < _rest").groupBy("source_no").agg(last).select("source_no", "at.*"), "mixing_cuts")

    keys = placed.join(small_side(at_cut), ["source_no", "_slice"])
    keys = keys.groupBy("source_no", "_before", "_rest", "_lower_cut", "drawn").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source_no").orderBy("drawn")) + F.col("_before")
    taken = F.when(so_far - F.col("size") / 2 <= F.col("_rest"), F.col("drawn"))
    cuts = keys.withColumn("_taken", taken).groupBy("source_no").agg(
        F.greatest(F.max("_taken"), F.max("_lower_cut")).alias("cut")
    )
    plan = targets.join(cuts, "source_no", "left").select("source", "source_size", "target", "epochs", "cut")
    return saved(plan, "mixing_plan")


def _copies(drawn: str) -> Column:
    return F.col("epochs") + F.coalesce(F.col(drawn) <= F.col("cut"), F.lit(False)).cast("int")


def mix(docs: DataFrame, key: list[str], seed: int = 11, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``source``, ``size`` (a whole number), ``quality`` (a weight above 0, up to 1)
    and the columns of ``key``, which tell documents apart; rows that are equal in them
    and in quality are taken alike. Adds ``source_size``, ``target`` and ``copies``, 0 to
    3. A source's taken size misses its target by at most half of what lies at the
    boundary, one document or its repeated rows. The same rows give the same mix,
    whatever their order and partitions.
    """
    docs = saved(docs.withColumn("drawn", drawn_key(key, F.col("quality"), seed)), "mixing")
    plan = source_plan(docs.select("source", "size", "drawn"), weights).withColumnRenamed("source", "_s")
    rows = docs.join(small_side(plan), F.col("source").eqNullSafe(F.col("_s")))
    return rows.withColumn("copies", _copies("drawn")).drop("_s", "drawn", "epochs", "cut")


def measures() -> dict[str, Column]:
    """A document's size in words and its quality weight."""
    return {"size": word_count(F.col("text")), "quality": text_quality(F.col("text"))}


def mixed_corpus(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    A document's key comes from its own values, so it is worked out again when the texts
    are read for the result, and no text is shuffled.
    """
    return sheltered(docs, ("doc_id", "text", "source"), lambda rows: _repeated(rows, seed))


def _repeated(docs: DataFrame, seed: int) -> DataFrame:
    drawn = drawn_key(["doc_id"], text_quality(F.col("text")), seed).alias("drawn")
    rows = saved(docs.select("source", word_count(F.col("text")).alias("size"), drawn), "mixing")
    plan = small_side(source_plan(rows).withColumnRenamed("source", "_s"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("_source"), drawn)
    taken = whole.join(plan, F.col("_source").eqNullSafe(F.col("_s")))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), _copies("drawn")))).select("doc.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents by source: the words it takes of each, repeats counted."""
    docs = table(spark, tables, "documents").select(
        "doc_id", "source", *[c.alias(name) for name, c in measures().items()]
    )
    return mix(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
