"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shard documents.

Each stage takes what the one before kept. ``run`` writes the result of every stage to
the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulo.llm import decontamination, mixing, sharding, simhash, toxicity
from tabulo.llm.common import saved, table

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels table, does not reject."""
    return toxicity.without_toxic(docs, table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    return decontamination.without_contaminated(docs, table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn by source to the target weights; some occur more than once."""
    return mixing.mixed_corpus(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their text, shard and slot in a uniform shuffle."""
    return sharding.described(sharding.shuffle_to_shards(sharding.with_size_and_checksum(docs), SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, tables)
