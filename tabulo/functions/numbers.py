"""Percentages rounded the way NumPy rounds: half to even, after scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(count: Column | str, total: Column | str) -> Column:
    """count / total * 100 as a double, rounded to one decimal with ties to even.

    ``rint(p * 10) / 10`` reproduces NumPy's ``round(p, 1)`` exactly; Spark's
    ``round`` rounds half up and ``bround`` rounds the decimal value, and both
    differ on some counts (5 of 16 must give 31.2).
    """
    count = F.col(count) if isinstance(count, str) else count
    total = F.col(total) if isinstance(total, str) else total
    return F.rint(count / total * 100 * 10) / 10
