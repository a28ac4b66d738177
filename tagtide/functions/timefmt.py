"""Time columns: batch and pane buckets, and the ``createdAt`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of a post's createdAt, read as UTC: English month abbreviation,
# 12-hour clock with AM or PM, as in "Mar 2, 2026 1:04:05 AM".
CREATED_AT_PATTERN = "MMM d, yyyy h:mm:ss a"
# The exact shape of that format, case-sensitive (the pattern parser itself
# ignores case): English month abbreviations, day and 12-hour clock without
# leading zeros, AM or PM.
CREATED_AT_SHAPE = (r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4} "
                    r"(1[0-2]|[1-9]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def bucket_end_ms(ts: Column, seconds: int = 1) -> Column:
    """End, in epoch ms, of the ``seconds``-wide bucket holding ``ts``."""
    sec = epoch_seconds(ts)
    return ((sec - F.pmod(sec, F.lit(seconds))) + seconds) * 1000


def bucket_end_seconds(ts: Column, seconds: int) -> Column:
    """End, in epoch seconds, of the ``seconds``-wide bucket holding ``ts``."""
    sec = epoch_seconds(ts)
    return (sec - F.pmod(sec, F.lit(seconds))) + seconds


def parse_created_at(created_at: Column, pattern: str = CREATED_AT_PATTERN,
                     shape: str | None = CREATED_AT_SHAPE) -> Column:
    """``createdAt`` as a UTC timestamp, null when it does not match ``pattern``.

    The string is read as UTC whatever the session time zone.  With the
    default pattern, ``shape`` first requires the exact, case-sensitive form.
    """
    parsed = F.try_to_timestamp(F.concat(created_at, F.lit(" +0000")), F.lit(pattern + " Z"))
    if shape is None or pattern != CREATED_AT_PATTERN:
        return parsed
    return F.when(created_at.rlike(shape), parsed)


def event_time(created_ts: Column, ingest_ts: Column) -> Column:
    """The post's own time when known, else its arrival time."""
    return F.coalesce(created_ts, ingest_ts)
