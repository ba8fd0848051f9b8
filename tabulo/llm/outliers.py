"""Text quality rules: word statistics, fixed limits, and robust multivariate outliers.

Documents that pass the fixed limits are judged against others of their language and
source. For each such group the minimum-covariance-determinant estimate finds the half
of the documents whose statistics lie closest together; a document is rejected if its
Mahalanobis distance from that core is too large. Everything runs as DataFrame
expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulo.llm.common import WORD, saved, table

# The smallest spread taken seriously of each transformed statistic, in the order of ``features``.
# The last lets repetition alone reject a text: from 43 % of the words on, where a group has none.
FLOORS = (0.06, 0.3, 0.3, 0.085)

# Largest squared distance kept. Of normal rows with four statistics, one in 20,000 is beyond it.
LIMIT = 25.0

# Groups with fewer documents are pooled.
LEAST_ROWS = 200

# The covariance of the central half of normal rows in four dimensions times this is that of all.
HALF_SCALE = 2.11

# A logarithm of a determinant that falls by less than this has settled; sums differ by rounding.
SETTLED = 1e-9


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its statistics, each a whole number (0 for null):

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of three words that occur at least twice.

    Windows are compared by 64-bit hashes within a document.
    """
    rest = [c for c in docs.columns if c != text]
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: line.rlike(WORD))
    layers = docs.select(*rest, F.coalesce(text, F.lit("")).alias("_text"))
    layers = layers.select(
        *rest,
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
    )
    word = lambda i: F.get("_words", i)
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2)))
    layers = layers.select(
        *rest,
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        # The last two positions start no full window.
        F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Copies of a window stand side by side once sorted.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    has_copies = F.size(F.array_distinct("_windows")) < F.size("_windows")
    layers = layers.select(*rest, *counts, F.when(has_copies, placed).alias("_placed"))
    equal = lambda x, i: F.coalesce(F.get("_placed", i)["h"] == x["h"], F.lit(False))
    copies = F.filter("_placed", lambda x, i: equal(x, i + 1) | (F.when(i > 0, equal(x, i - 1)).otherwise(False)))
    layers = layers.select(*rest, *counts, F.sort_array(F.transform(copies, lambda x: x["at"])).alias("_starts"))
    # A window covers three words, or fewer where the next one begins sooner.
    covered = F.transform("_starts", lambda at, i: F.least(F.coalesce(F.get("_starts", i + 1) - at, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return layers.select(*rest, *counts, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fixed limits: fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> list[Column]:
    """The transformed statistics, near zero or normal for prose; document length is none of them."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.col("n_repeat_words") / words,
    ]


def groups(rows: DataFrame, least: int) -> DataFrame:
    """The ``group`` that each language and source is judged in, as rows (``_lang``, ``_source``, ``group``).

    That is the pair itself, or a wider group where fewer than ``least`` rows are alike:
    small sources of a language are pooled, and what is then still small is pooled
    overall. The windows see one row per language and source.
    """
    sizes = rows.groupBy("lang", "source").agg(F.sum(F.col("fits").cast("long")).alias("n"))
    large = F.col("n") >= least
    pooled = F.sum(F.when(~large, F.col("n"))).over(Window.partitionBy("lang"))
    own = F.to_json(F.struct("lang", "source"))
    language = F.concat(F.lit("pooled "), F.to_json(F.struct("lang")))
    group = F.when(large, own).when(pooled >= least, language).otherwise("pooled")
    return sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), group.alias("group"))


def _pairs(count: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(count) for j in range(i + 1)]


def sums(size: int) -> list[Column]:
    """The count of rows and the sums that their means and covariances follow from."""
    single = [F.sum(f"x{i}").alias(f"s{i}") for i in range(size)]
    return [F.count("*").alias("n"), *single, *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _pairs(size)]]


def estimate(summed: DataFrame, floors: tuple[float, ...], scale: float) -> DataFrame:
    """Means, factors of the covariance and its ``log_det`` from the ``sums`` of each group.

    The covariance is multiplied by ``scale``, and the squares of ``floors``, the smallest
    spread taken seriously, are added, so it is regular even where a statistic is constant.
    It is reduced by one statistic at a time: ``v{i}{j}`` is the covariance of statistics
    i and j, for i = j the variance, that is left once those before j are known.
    """
    size = len(floors)
    fitted = summed.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(size)})
    covariance = {}
    for i, j in _pairs(size):
        value = scale * (F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}"))
        covariance[f"v{i}{j}"] = F.greatest(value, F.lit(0.0)) + floors[i] ** 2 if i == j else value
    fitted = fitted.select("group", "start", *[f"m{i}" for i in range(size)], *[v.alias(c) for c, v in covariance.items()])
    for k in range(size - 1):
        explained = lambda i, j: F.col(f"v{i}{k}") * F.col(f"v{j}{k}") / F.col(f"v{k}{k}")
        fitted = fitted.withColumns({f"v{i}{j}": F.col(f"v{i}{j}") - explained(i, j) for i, j in _pairs(size) if j > k})
    return fitted.withColumn("log_det", sum((F.log(F.col(f"v{i}{i}")) for i in range(size)), F.lit(0.0)))


def _parameters(size: int) -> list[str]:
    return [f"m{i}" for i in range(size)] + [f"v{i}{j}" for i, j in _pairs(size)]


def squared_distance(size: int) -> Column:
    """Squared Mahalanobis distance of a row from its group's estimate, by forward substitution."""
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k, z in enumerate(solved):
            rest = rest - F.col(f"v{i}{k}") / F.col(f"v{k}{k}") * z
        solved.append(rest)
    return sum((z * z / F.col(f"v{i}{i}") for i, z in enumerate(solved)), F.lit(0.0))


def closest_half(rows: DataFrame, estimates: DataFrame, size: int) -> DataFrame:
    """The ``sums`` over the half of each group's rows nearest to its current estimate.

    Rows are summed in rings whose squared distances differ by a tenth at most, and the
    inner rings that reach half of the rows are added up. So one pass is enough, and no
    task holds a group.
    """
    ring = F.floor(8 * F.log2(squared_distance(size) + 1e-6))
    rings = rows.join(estimates, "group").groupBy("group", "start", ring.alias("ring")).agg(*sums(size))
    group = Window.partitionBy("group", "start")
    inside = F.coalesce(F.sum("n").over(group.orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inner = rings.withColumns({"_inside": inside, "_all": F.sum("n").over(group)}).where("2 * _inside < _all")
    added = [c for c in rings.columns if c not in ("group", "start", "ring")]
    return inner.groupBy("group", "start").agg(*[F.sum(c).alias(c) for c in added])


def core_estimates(rows: DataFrame, floors: tuple[float, ...]) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``group`` of ``rows`` (``x0``, ``x1``...).

    Two starts are refined by concentration steps until their determinant falls no
    further: the medians with the spread of ``floors``, and all rows. The one with the
    smaller determinant is taken.
    """
    size = len(floors)
    medians = [F.percentile_approx(f"x{i}", 0.5, 10_000).alias(f"median{i}") for i in range(size)]
    first = saved(rows.groupBy("group").agg(*sums(size), *medians), "core_start")
    unit = [F.lit(floors[i] ** 2 if i == j else 0.0).alias(f"v{i}{j}") for i, j in _pairs(size)]
    central = first.select(
        "group", F.lit(0).alias("start"), *[F.col(f"median{i}").alias(f"m{i}") for i in range(size)], *unit
    )
    whole = estimate(first.withColumn("start", F.lit(1)), floors, 1.0).drop("log_det")
    # The starts are no estimates of a half, so their determinants do not compare.
    falling = saved(central.unionByName(whole).withColumn("log_det", F.lit(float("inf"))), "core_estimates")
    estimates = falling.limit(0)
    while not falling.isEmpty():
        before = falling.select("group", "start", F.col("log_det").alias("_before"))
        moved = estimate(closest_half(rows, falling.drop("log_det"), size), floors, HALF_SCALE)
        moved = moved.join(F.broadcast(before), ["group", "start"])
        falling = saved(moved.where(F.col("log_det") < F.col("_before") - SETTLED).drop("_before"), "core_estimates")
        estimates = estimates.unionByName(falling)
    best = F.min_by(F.struct(*_parameters(size)), F.struct("log_det", "start"))
    return saved(estimates.groupBy("group").agg(best.alias("_e")).select("group", "_e.*"), "core_best")


def judge(
    stats: DataFrame,
    floors: tuple[float, ...] = FLOORS,
    limit: float = LIMIT,
    least: int = LEAST_ROWS,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows of statistics with ``lang`` and ``source``.

    ``kept`` is false if the row fails the fixed limits or its squared distance from the
    core of its group is above ``limit``. Null languages and sources form groups of their
    own. Groups smaller than ``least`` are pooled; if all that is left together is
    smaller still, it is judged all the same, by a spread that is never below ``floors``.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    xs = {f"x{i}": x for i, x in enumerate(features())}
    stats = saved(stats, "text_statistics")
    rows = stats.withColumn("base_failed", base_failed()).withColumn("fits", ~F.col("base_failed")).withColumns(xs)
    found = saved(groups(rows, least), "outlier_groups")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    rows = rows.join(found, same)
    estimates = core_estimates(rows.where("fits").select("group", *xs), floors)
    judged = rows.join(estimates, "group", "left").withColumn("distance", F.sqrt(squared_distance(len(floors))))
    near = F.coalesce(F.col("distance") <= limit**0.5, F.lit(True))
    return judged.select(*stats.columns, "base_failed", "distance", (F.col("fits") & near).alias("kept"))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = table(spark, tables, "documents").select("doc_id", "lang", "source", "text")
    return judge(text_statistics(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
