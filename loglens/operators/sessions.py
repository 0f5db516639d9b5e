"""Sessionisation that stays balanced when one client holds much of the data.

A session of a key (client address) starts at its first request and again
at every request more than ``gap`` seconds after the previous one.

A ``lag`` over ``partitionBy(key)`` would send every request of a busy
shared gateway to one task. Instead time is cut into aligned buckets
exactly ``gap`` seconds wide. Two requests in one bucket are less than
``gap`` apart, so only the first request of a bucket can start a session,
and it does when the last request of the key's previous active bucket is
more than ``gap`` before it (if the bucket just before is empty, that is
always so). The work is then:

1. one aggregation to (key, bucket, value) -> first and last time and
   requests (partial aggregation absorbs hot keys), stored once;
2. one window over each key's active buckets, ordered by bucket - at most
   one row per ``gap`` seconds of activity, bounded by the time span and
   not by the traffic - marking starts and carrying the current session's
   start forward;
3. one join of those summaries to their bucket's session start and one
   aggregation per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import epoch_seconds
from loglens.operators.lineage import cut_lineage


def bucket_sessions(summaries: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """(key, ``_b``, ``_session``): the epoch second at which the session
    holding every event of bucket ``_b`` started."""
    buckets = summaries.groupBy(key, "_b").agg(
        epoch_seconds(F.min("_first")).alias("_from"), epoch_seconds(F.max("_last")).alias("_to"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    prev = F.lag("_to").over(by_bucket)
    starts = buckets.withColumn(
        "_start", F.when(prev.isNull() | (F.col("_from") - prev > gap_seconds), F.col("_from")))
    running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select(key, "_b", F.last("_start", ignorenulls=True).over(running).alias("_session"))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
             distinct_col: str) -> DataFrame:
    """One row per session: key, session_start, session_end, requests and
    the number of distinct ``distinct_col`` values."""
    bucket = F.floor(epoch_seconds(ts) / gap_seconds).alias("_b")
    summaries = cut_lineage(events.groupBy(key, bucket, distinct_col).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")))
    tagged = summaries.join(bucket_sessions(summaries, key, gap_seconds), [key, "_b"], "inner")
    return tagged.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"),
        F.countDistinct(distinct_col).alias("distinct_count"),
    ).drop("_session")
