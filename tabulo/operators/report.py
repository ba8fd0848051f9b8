"""A whole-survey report: many frequency and two-way tables as one long table.

Every table of a cohort is computed from one scan of that cohort: each response
is unpivoted into one (kind, row question, column question, row value, column
value) entry per table, all entries are counted by one hash aggregation, and
each entry's denominator (the question's responses for a frequency table, the
row's complete pairs for a two-way table) is a second small aggregate joined
back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.operators.shares import with_share

REPORT_COLUMNS = ("cohort", "kind", "row_question", "col_question", "row_value", "col_value", "count", "percent")
FREQUENCY = "frequency"
CROSSTAB = "crosstab"


def _entry(kind: str, row_q: str, col_q: str | None, row_v: Column, col_v: Column | None) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(row_q).alias("row_question"),
        F.lit(col_q).cast("string").alias("col_question"),
        row_v.cast("string").alias("row_value"),
        (col_v if col_v is not None else F.lit(None)).cast("string").alias("col_value"),
    )


def report_entries(
    df: DataFrame,
    cohort: str | Column,
    frequencies: dict[str, Column],
    crosstabs: list[tuple[str, Column, str, Column]],
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Unpivot one cohort's responses into report entries.

    ``frequencies`` maps a question to its value expression; ``crosstabs`` lists
    (row question, row value, column question, column value); ``keep`` columns
    (such as form_id) are carried as extra report keys.
    """
    entries = [_entry(FREQUENCY, q, None, v, None) for q, v in frequencies.items()]
    entries += [_entry(CROSSTAB, rq, cq, rv, cv) for rq, rv, cq, cv in crosstabs]
    label = F.lit(cohort) if isinstance(cohort, str) else cohort
    return df.select(*keep, label.alias("cohort"), F.inline(F.array(*entries)))


def survey_report(entries: list[DataFrame], by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Count report entries of all cohorts and add each entry's percent.

    Two-way entries with a null value on either side are dropped; frequency
    entries keep null as a value of its own. ``by`` columns split every table.
    """
    long = reduce(DataFrame.unionByName, entries)
    long = long.where(
        (F.col("kind") == FREQUENCY) | (F.col("row_value").isNotNull() & F.col("col_value").isNotNull())
    )
    keys = [*by, "cohort", "kind", "row_question", "col_question", "row_value", "col_value"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("_row", F.when(F.col("kind") == CROSSTAB, F.col("row_value")))
    shared = with_share(counts, [*by, "cohort", "kind", "row_question", "col_question", "_row"], null_safe=True)
    return shared.select(*by, *REPORT_COLUMNS)
