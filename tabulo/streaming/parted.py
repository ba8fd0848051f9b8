"""Tables that a stream merges its micro-batches into, split into parts by a hash of the key.

A batch reads and rewrites only the parts that its rows belong to. Each batch writes its
parts to a folder of its own and then a short list that says which batch holds each part.
The list comes last, so readers see a batch as a whole or not at all, and a batch that is
run again after a failure starts from the same earlier parts and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulo.streaming.common import batch_folder, read_latest

PART = "part"
VERSIONS_SCHEMA = "part int, batch bigint"


@dataclass(frozen=True)
class PartedTable:
    """A table under ``path`` with columns ``schema``, in ``parts`` parts by ``key``.

    ``parts`` belongs to the table and must stay the same; choose it so that a part is a
    few gigabytes. Rows with null keys have a part like all others.
    """

    path: str
    schema: StructType | str
    key: tuple[str, ...]
    parts: int = 16

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The batch that holds each part, at most one entry per part."""
        rows = read_latest(spark, f"{self.path}/versions", VERSIONS_SCHEMA, before).select(PART, "batch").collect()
        return {r[PART]: r["batch"] for r in rows}

    def read(self, spark: SparkSession, versions: dict[int, int] | None = None) -> DataFrame:
        """The current table, or the given versions of some parts."""
        versions = self.versions(spark) if versions is None else versions
        if not versions:
            return spark.createDataFrame([], self.schema)
        folders = [f"{batch_folder(f'{self.path}/parts', b)}/{PART}={p}" for p, b in sorted(versions.items())]
        return spark.read.schema(self.schema).parquet(*folders)

    def merge(
        self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a batch's ``rows``; return what the parts it touched held before, and hold now.

        ``combine(stored, rows)`` gives the new content of these parts. It must keep every
        stored key. ``rows`` are read twice, first for their keys only.
        """
        spark = rows.sparkSession
        part = F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")
        touched = [r[PART] for r in rows.select(part.alias(PART)).distinct().collect()]
        held = self.versions(spark, before=batch_id)
        stored = self.read(spark, {p: b for p, b in held.items() if p in touched})
        merged = combine(stored, rows).withColumn(PART, part).hint("rebalance", PART)
        merged.write.mode("overwrite").partitionBy(PART).parquet(batch_folder(f"{self.path}/parts", batch_id))
        written = dict.fromkeys(touched, batch_id)
        versions = spark.createDataFrame(sorted((held | written).items()), VERSIONS_SCHEMA)
        versions.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.path}/versions", batch_id))
        return stored, self.read(spark, written)
