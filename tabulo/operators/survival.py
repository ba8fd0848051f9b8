"""Survival over ordered stages, with subjects whose end is not known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stage_survival(subjects: DataFrame, stages: DataFrame, by: str, stage: str, ended: str) -> DataFrame:
    """The Kaplan-Meier estimate of going on past each stage, per group ``by``.

    ``subjects`` has one row per subject with the furthest ``stage`` it reached and whether
    it ``ended`` there; one that did not is only known to have come this far. ``stages`` lists
    every (``by``, ``stage``) once; its other columns are kept. Adds ``reached``, ``gave_up`` and
    ``remaining``, the product of 1 - gave_up / reached up to the stage. Stages that nobody
    reached have no row. Subjects are counted before the windows, which see one row per stage.
    """
    counts = subjects.groupBy(by, stage).agg(F.count("*").alias("_here"), F.count_if(F.col(ended)).alias("gave_up"))
    onwards = Window.partitionBy(by).orderBy(F.desc(stage))
    upto = Window.partitionBy(by).orderBy(stage)
    table = stages.join(counts, [by, stage], "left").withColumns(
        {"reached": F.sum(F.coalesce("_here", F.lit(0))).over(onwards), "gave_up": F.coalesce("gave_up", F.lit(0))}
    )
    staying = 1 - F.col("gave_up") / F.col("reached")
    return table.where("reached > 0").withColumn("remaining", F.product(staying).over(upto)).drop("_here")
