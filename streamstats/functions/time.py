"""UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to the epoch."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double (negative when reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )
