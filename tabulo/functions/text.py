"""Text cleaning expressions.

Answers and headers are trimmed of the same whitespace set as Python's
``str.strip()``; Spark's ``trim`` only removes the ASCII space, so the set is
spelled out and passed to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.strip() treats as whitespace, in code-point order.
WHITESPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),  # tab, line feed, vertical tab, form feed, carriage return
    *range(0x001C, 0x0021),  # file, group, record and unit separators, space
    0x0085,  # next line
    0x00A0,  # no-break space
    0x1680,  # ogham space mark
    *range(0x2000, 0x200B),  # en quad through hair space
    0x2028,  # line separator
    0x2029,  # paragraph separator
    0x202F,  # narrow no-break space
    0x205F,  # medium mathematical space
    0x3000,  # ideographic space
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Cell texts that a spreadsheet-style CSV reader (pandas' default na_values) reads as missing,
# compared with the raw, untrimmed cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Strip outer whitespace; null stays null, a blank answer becomes ''. Inner text is kept."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def null_if_missing_token(c: Column | str) -> Column:
    """Null when the raw cell is empty or exactly a missing-value token; a padded ' NA ' stays text."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark, which is not data."""
    return F.regexp_replace(_col(c), "^" + BYTE_ORDER_MARK, "")
