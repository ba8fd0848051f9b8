"""Timestamps: the form tool's submission text and calendar days in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The form tool writes local time with a GMT offset, such as '2025/06/23 1:01:38 PM GMT-3'.
SUBMITTED_TEXT_PATTERN = "yyyy/MM/dd h:mm:ss a O"
SUBMITTED_TEXT_SHAPE = r"^\d{4}/\d{2}/\d{2} \d{1,2}:\d{2}:\d{2} [AP]M GMT[+-]\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_submitted_text(c: Column | str) -> Column:
    """The instant written by the form tool, as a timestamp; null when null or unparseable."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(SUBMITTED_TEXT_PATTERN))
    return F.when(c.rlike(SUBMITTED_TEXT_SHAPE), parsed)


def local_written_date(c: Column | str) -> Column:
    """The calendar date written in the submission text (local, not converted); null if unparseable."""
    c = _col(c)
    written = F.try_to_date(F.substring(c, 1, 10), "yyyy/MM/dd")
    return F.when(parse_submitted_text(c).isNotNull(), written)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
