"""Wall-clock time handling.

Log timestamps are wall-clock text with a zone suffix that is cut off,
never applied: ``2026-03-02T09:15:30+08:00`` and ``2026-03-02T09:15:30Z``
are the same instant of the local clock. Results are ``timestamp_ntz`` so
the session time zone never shifts them, and hour keys (``YYYYmmddHH``)
are built from digits rather than through a zoned formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or space, HH:mm, optional :ss - checked on the first
# 19 characters of the logged text.
_WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?$"
_HOUR_KEY_PATTERN = r"^\d{10}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_timestamp(text: Column | str) -> Column:
    """Parse logged timestamp text into a wall-clock ``timestamp_ntz``.

    The first 19 characters are read as ``yyyy-MM-dd HH:mm:ss`` with ``T`` or
    a space between date and time; missing seconds count as zero; anything
    after them (fraction, zone suffix) is ignored. Text that does not name a
    real calendar time (``-``, ``02/Mar/2026:...``, hour 24, 30 February)
    gives NULL instead of failing the job.
    """
    head = F.substring(_col(text), 1, 19)
    seconds = F.when(F.length(head) == 19, F.substring(head, 17, 3)).otherwise(F.lit(":00"))
    canonical = F.concat(F.substring(head, 1, 10), F.lit(" "), F.substring(head, 12, 5), seconds)
    return F.when(head.rlike(_WALL_CLOCK_PATTERN), canonical.try_cast("timestamp_ntz"))


def hour_key_start(key: Column | str) -> Column:
    """Start of the hour named by a ``YYYYmmddHH`` key, NULL if the key is
    not ten digits naming a real calendar hour (so ``2026030224`` is NULL)."""
    k = _col(key)
    text = F.concat(
        F.substring(k, 1, 4), F.lit("-"), F.substring(k, 5, 2), F.lit("-"),
        F.substring(k, 7, 2), F.lit(" "), F.substring(k, 9, 2), F.lit(":00:00"),
    )
    return F.when(k.rlike(_HOUR_KEY_PATTERN), text.try_cast("timestamp_ntz"))


def hour_key_of(ts: Column | str) -> Column:
    """``YYYYmmddHH`` key of a wall-clock timestamp, built from its digits."""
    t = _col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"),
        F.lpad(F.month(t).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(t).cast("string"), 2, "0"),
        F.lpad(F.hour(t).cast("string"), 2, "0"),
    )


def date_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23, of a wall-clock timestamp."""
    return F.hour(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour, as ``timestamp_ntz``. Built from
    the date parts: ``date_trunc`` would pass through the session zone and
    move wall-clock times that fall into a daylight-saving gap."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_start(ts: Column | str) -> Column:
    """The timestamp truncated to its minute, as ``timestamp_ntz`` (zone-free,
    like :func:`hour_start`)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the wall clock, from the
    date parts, so no zone or daylight-saving rule is applied."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def add_hours(ts: Column | str, hours: int | Column) -> Column:
    """Wall-clock timestamp plus a number of hours (no zone shifts)."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, _col(ts))
