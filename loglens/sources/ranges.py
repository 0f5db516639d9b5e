"""Hour ranges: look-back windows from a clock and the hours of a range.

Bounds are ``YYYYmmddHH`` keys, inclusive at both ends. Computing them is
driver-side date arithmetic on two numbers; the hours of a range are
generated by Spark (``sequence`` + ``explode``) so long ranges stay
distributed.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import hour_key_of, hour_key_start

_KEY_FORMAT = "%Y%m%d%H"


def parse_hour_key(key: str) -> datetime:
    """A ``YYYYmmddHH`` key as a datetime; raises ``ValueError`` when the
    key is not ten digits naming a real hour."""
    if len(key) != 10 or not key.isdigit():
        raise ValueError(f"not an hour key YYYYmmddHH: {key!r}")
    return datetime.strptime(key, _KEY_FORMAT)


def format_hour_key(t: datetime) -> str:
    return t.strftime(_KEY_FORMAT)


def lookback_hours(hours: int, now: datetime) -> tuple[str, str]:
    """The ``hours`` complete hours before ``now``: with ``h`` = now floored
    to the hour, the range is ``[h - hours, h - 1 hour]``."""
    if hours < 1:
        raise ValueError("hours must be at least 1")
    anchor = now.replace(minute=0, second=0, microsecond=0)
    return (format_hour_key(anchor - timedelta(hours=hours)),
            format_hour_key(anchor - timedelta(hours=1)))


def lookback_days(days: int, now: datetime, start_date: date | None = None) -> tuple[str, str]:
    """``days`` x 24 hours back from an anchor: midnight at the start of
    ``start_date`` when given, else ``now`` floored to the hour."""
    if days < 1:
        raise ValueError("days must be at least 1")
    if start_date is not None:
        anchor = datetime(start_date.year, start_date.month, start_date.day)
    else:
        anchor = now.replace(minute=0, second=0, microsecond=0)
    return (format_hour_key(anchor - timedelta(hours=24 * days)),
            format_hour_key(anchor - timedelta(hours=1)))


def hours_in_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per real calendar hour from ``start`` to ``end`` inclusive,
    as ``hour_key``; empty when ``start > end``. Wall-clock hours, each
    counted once. Generated with ``spark.range`` so a long range is split
    across tasks."""
    first = parse_hour_key(start)
    last = parse_hour_key(end)
    count = max(0, int((last - first).total_seconds() // 3600) + 1)
    base = hour_key_start(F.lit(start))
    return spark.range(count).select(
        hour_key_of(F.timestamp_add("HOUR", F.col("id"), base)).alias("hour_key")
    )
