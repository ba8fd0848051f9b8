"""Token counts of a corpus for every context limit, from an exact length histogram.

The corpus is encoded once and aggregated to one row per encoded length. Sums from
the longest length down then answer, for any context limit, how many documents fit,
how many tokens remain when longer documents are truncated, and which share of the
documents is no longer than the limit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import running_total, saved, table

# The split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern matcher gives up on runs of about a million blanks, so long ones skip it.
LONG_BLANKS = regex.compile(r"\p{White_Space}{100000,}")

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Lengths are summed in ranges of this many tokens.
LENGTH_RANGE = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_count(encoding, text: str | None) -> int:
    """Tokens of a whole text.

    A long run of blanks is a piece of its own, as the split pattern has it: without its
    last blank if more text follows, since that one belongs to what comes next.
    """
    total = start = 0
    for run in LONG_BLANKS.finditer(text or ""):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary((text or "")[start:]))


def with_token_count(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text (0 for null and empty texts).

    ``ranks_path`` is a byte-level BPE rank file, read here and sent with the tasks.
    Strings that look like special tokens count as ordinary text.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([token_count(encoding, t) for t in texts], dtype="int64")

    return docs.withColumn(out, count(F.col(text)))


def length_histogram(docs: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per encoded length: ``n_tokens`` and the number of ``documents`` that have it."""
    return docs.groupBy(F.col(length).alias("n_tokens")).agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Totals for a context limit equal to each length of the histogram.

    Columns: ``context_limit``; ``documents`` of exactly that length; ``documents_within``
    and ``tokens_within`` (documents no longer than the limit and their tokens);
    ``documents_longer``; ``tokens_kept`` when longer documents are cut at the limit;
    ``tokens_cut``; ``quantile``, the share of documents no longer than the limit. A
    limit between two lengths L1 < limit < L2 keeps ``tokens_within`` of L1 plus limit
    times ``documents_longer`` of L1. An empty corpus gives no rows.
    """
    lengths = histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        (-F.floor(F.col("n_tokens") / LENGTH_RANGE)).alias("_range"),
        (-F.col("n_tokens")).alias("_down"),
        (F.col("n_tokens") * F.col("documents")).alias("_tokens"),
        F.lit(0).alias("_all"),
    )
    # Suffix sums: what is at least as long as each length.
    summed = running_total(lengths, "documents", ["_all"], "_range", ["_down"], "_docs_from")
    summed = running_total(summed, "_tokens", ["_all"], "_range", ["_down"], "_tokens_from")
    totals = lengths.groupBy("_all").agg(F.sum("documents").alias("_n"), F.sum("_tokens").alias("_t"))
    longer = F.col("_docs_from") - F.col("documents")
    within = F.col("_t") - F.col("_tokens_from") + F.col("_tokens")
    kept = within + longer * F.col("context_limit")
    return summed.join(F.broadcast(totals), "_all").select(
        "context_limit",
        "documents",
        (F.col("_n") - longer).alias("documents_within"),
        within.alias("tokens_within"),
        longer.alias("documents_longer"),
        kept.alias("tokens_kept"),
        (F.col("_t") - kept).alias("tokens_cut"),
        ((F.col("_n") - longer) / F.col("_n")).alias("quantile"),
    )


def document_token_counts(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit.

    The rank file defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = with_token_count(table(spark, tables, "documents").select("text"), path)
    return context_limits(saved(length_histogram(docs), "length_histogram"))
