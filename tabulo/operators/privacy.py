"""Counts that can be published: random noise hides whether any one person was counted."""

from __future__ import annotations

import math
from random import SystemRandom

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geometric_noise(epsilon: float, changed: int, random: SystemRandom | None = None) -> int:
    """Whole-number noise with mean 0, for a table in which one person changes ``changed`` counts by one.

    The difference of two geometric numbers: a result one further away is less likely by the
    factor exp(-epsilon / changed), so all of a person's counts together are covered by exp(epsilon).
    """
    random = random or SystemRandom()
    return math.floor(math.log(1 - random.random()) * -changed / epsilon) - math.floor(
        math.log(1 - random.random()) * -changed / epsilon
    )


def with_noise(counts: DataFrame, count: str, epsilon: float, changed: int) -> DataFrame:
    """Replace ``count`` by the count plus noise from the operating system's random source.

    Every evaluation draws anew, and averaging several would give the counts away: write the
    result once and publish only that.
    """

    def noisy(values: pd.Series) -> pd.Series:
        return values + [geometric_noise(epsilon, changed) for _ in values]

    return counts.withColumn(count, F.pandas_udf(noisy, "long").asNondeterministic()(count))
