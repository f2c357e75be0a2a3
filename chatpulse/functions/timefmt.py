"""Time parsing and time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` read as UTC, or ISO-8601 with 'T' and an offset
    (fractional seconds allowed); anything else or null gives null."""
    t = _col(text)
    plain = F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    # an explicit offset makes the cast independent of the session time zone
    iso = t.try_cast("timestamp")
    return (F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), plain)
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"), iso)
            .otherwise(F.lit(None).cast("timestamp")))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_micros(_col(ts))
    unit = seconds * 1_000_000
    return F.timestamp_micros(secs - F.pmod(secs, F.lit(unit)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
