"""Parse CSV files stored as text, one file per row, with built-in expressions.

The form tool's exports are kept whole in a string column. Each file is split
into records and cells by two regular expressions that follow the CSV dialect:
comma-separated, double-quoted cells that may hold commas, quotes written as
"" and line breaks, LF or CRLF line ends, an optional byte-order mark. The
quantifiers are possessive so the Java regex engine neither backtracks nor
recurses on long quoted comments. A file is one input row, so files parse in
parallel without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.functions.text import clean, null_if_missing_token, strip_bom

# A cell is quoted only if it starts with a quote; a quote further inside is plain text.
QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
# A record: cells and commas up to a line end outside of quotes.
RECORD_PATTERN = rf"({QUOTED}[^,\r\n]*+(?:,{QUOTED}[^,\r\n]*+)*+)(?:\r?\n|$)"
# A cell: a comma, then a quoted cell or text without comma. Records get a leading
# comma, so every match is non-empty and an empty first cell is kept.
CELL_PATTERN = rf",({QUOTED}[^,]*+)"


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as one row: ``file_name`` (its full path) and ``content``, UTF-8."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def records(content: Column) -> Column:
    """The file's records as an array of raw record texts; blank lines are skipped."""
    parts = F.regexp_extract_all(strip_bom(content), F.lit(RECORD_PATTERN), 1)
    return F.filter(parts, lambda r: r != "")


def cells(record: Column) -> Column:
    """A record's cell texts, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, _unquote_lambda)


def _unquote_lambda(c: Column) -> Column:
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.regexp_replace(F.substring(c, 2, F.length(c) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def parse_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Per file: ``raw_headers`` (header cells), ``headers`` (trimmed), ``collides`` and ``rows``.

    ``rows`` is the array of data records, each an array of unquoted cells.
    """
    recs = records(F.col(content))
    parsed = files.withColumn("_records", recs)
    raw_headers = cells(F.col("_records")[0])
    parsed = parsed.withColumn("raw_headers", F.when(F.size("_records") > 0, raw_headers))
    parsed = parsed.withColumn("headers", F.transform("raw_headers", lambda h: clean(h)))
    parsed = parsed.withColumn("collides", F.size(F.array_distinct("headers")) < F.size("headers"))
    data = F.slice(F.col("_records"), 2, F.greatest(F.size("_records") - 1, F.lit(1)))
    parsed = parsed.withColumn("rows", F.transform(F.when(F.size("_records") > 1, data), lambda r: cells(r)))
    return parsed.drop("_records", content)


def header_table(parsed: DataFrame, keep: list[str] = ("file_id",)) -> DataFrame:
    """One row per file and column: position, raw_header, header and whether it collides in its file."""
    entries = F.transform(
        "raw_headers",
        lambda h, i: F.struct(
            (i + 1).cast("int").alias("position"),
            h.alias("raw_header"),
            clean(h).alias("header"),
            (F.size(F.filter("headers", lambda o: o == clean(h))) > 1).alias("collides"),
        ),
    )
    return parsed.select(*keep, F.inline(entries))


def cell_table(parsed: DataFrame, alias_map: str | None = None, keep: list[str] = ("file_id",)) -> DataFrame:
    """One row per file, data record and column: record_no, position, header, alias and value.

    A record that is shorter than the header has null for the columns it lacks.
    ``value`` is null when the raw cell is empty or a missing-value token.
    ``alias_map`` names a column mapping a trimmed header to its codebook alias.
    """
    carried = [alias_map] if alias_map else []
    per_record = parsed.select(*keep, "headers", *carried, F.posexplode("rows").alias("_r", "_cells"))
    width = F.greatest(F.size("headers"), F.size("_cells"))
    entries = F.transform(
        F.sequence(F.lit(1), width),
        lambda i: F.struct(
            i.alias("position"),
            F.try_element_at(F.col("headers"), i).alias("header"),
            null_if_missing_token(F.try_element_at(F.col("_cells"), i)).alias("value"),
        ),
    )
    out = per_record.select(*keep, *carried, (F.col("_r") + 1).cast("int").alias("record_no"), F.inline(entries))
    if alias_map:
        out = out.withColumn("alias", F.try_element_at(F.col(alias_map), F.col("header")))
    else:
        out = out.withColumn("alias", F.lit(None).cast("string"))
    return out.select(*keep, "record_no", "position", "header", "alias", "value")
