"""Column expressions shared by every job: cleaning, percentages, time parsing."""

from tabulo.functions.text import MISSING_TOKENS, WHITESPACE, clean, null_if_missing_token, strip_bom
from tabulo.functions.numbers import pct
from tabulo.functions.time import local_written_date, parse_submitted_text, utc_date

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "clean",
    "null_if_missing_token",
    "strip_bom",
    "pct",
    "local_written_date",
    "parse_submitted_text",
    "utc_date",
]
