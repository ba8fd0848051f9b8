"""Encode answers against the scale codebook.

A code is the codebook code of the label equal to the cleaned answer, exact in
case and accents; anything else (null, blank, unknown text) becomes null. Each
encoded column is a left equi-join with that scale's labels. The codebook is a
handful of rows, so Spark's size-checked broadcast turns every join into a
map-side hash lookup inside the same stage: no shuffle of the responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.functions.text import clean

LIKERT = "likert"
YES_NO = "yes_no"


def scale_codes(scale_labels: DataFrame, scale: str) -> DataFrame:
    """(label, code) of one scale; repeated codebook rows count once."""
    return (
        scale_labels.where(F.col("scale") == scale)
        .select("label", F.col("code").cast("int").alias("code"))
        .distinct()
    )


def encode_columns(df: DataFrame, scale_labels: DataFrame, plan: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one integer code column per entry ``out: (source column, scale)``.

    Source columns are kept; an existing ``out`` column is replaced.
    """
    for i, (out, (source, scale)) in enumerate(plan.items()):
        key = f"_label_{i}"
        codes = scale_codes(scale_labels, scale).select(F.col("label").alias(key), F.col("code").alias(f"_code_{i}"))
        if out in df.columns and out != source:
            df = df.drop(out)
        df = (
            df.join(codes, clean(F.col(source)) == F.col(key), "left")
            .drop(key)
            .withColumnRenamed(f"_code_{i}", out)
        )
    return df


def encode_value(df: DataFrame, scale_labels: DataFrame, value: Column, scale_col: str, out: str = "code") -> DataFrame:
    """Encode a long table whose rows each name their own scale in ``scale_col``.

    One join for all questions: (scale, cleaned answer) against (scale, label).
    """
    codes = (
        scale_labels.select(
            F.col("scale").alias("_codebook_scale"),
            F.col("label").alias("_codebook_label"),
            F.col("code").cast("int").alias(out),
        ).distinct()
    )
    cond = (F.col(scale_col) == F.col("_codebook_scale")) & (clean(value) == F.col("_codebook_label"))
    return df.join(codes, cond, "left").drop("_codebook_scale", "_codebook_label")


def unmapped_counts(df: DataFrame, code_columns: dict[str, str]) -> DataFrame:
    """(question, unmapped): rows whose code is null, per ``question: code column``, in one pass."""
    aggs = [F.count_if(F.col(code).isNull()).alias(f"_u{i}") for i, code in enumerate(code_columns.values())]
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(q).alias("question"), F.col(f"_u{i}").alias("unmapped")) for i, q in enumerate(code_columns)]
    return wide.select(F.inline(F.array(*pairs)))
