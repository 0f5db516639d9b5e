"""Single steps of the report pipelines as jobs of their own.

Each job applies one step to the tables so its effect can be inspected on
its own: the scan and validation of log lines, the timestamp steps, each
filter, each count and each sort. The reports chain the same functions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.time import date_of, hour_of
from loglens.operators import noise
from loglens.operators.lookup import bounded_broadcast, distinct_values
from loglens.plans.lines import readable_keys
from loglens.plans.reports import archive_end, time_order
from loglens.schema import REQUEST_COLUMNS
from loglens.sources.lines import file_hour_key, parse_log_lines, select_hour_range, well_formed_requests
from loglens.sources.ranges import lookback_days, lookback_hours
from loglens.sources.tables import LogTables


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the readable hourly files read with the fixed twelve-field
    schema (blank lines skipped; unreadable values NULL), with the file's
    hour key."""
    lines = LogTables(spark, root).log_lines.where(F.col("line") != "")
    keyed = lines.withColumn("file_hour", file_hour_key("file_name")).where(F.col("file_hour").isNotNull())
    return parse_log_lines(keyed).select("file_hour", *REQUEST_COLUMNS)


def scan_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines of the readable files, fields as logged (the
    timestamp still text): the scan with malformed lines dropped."""
    lines = LogTables(spark, root).log_lines
    keyed = lines.withColumn("file_hour", file_hour_key("file_name")).where(F.col("file_hour").isNotNull())
    return parse_log_lines(keyed).where("well_formed").select("file_hour", *REQUEST_COLUMNS)


def scan_hour_range(spark: SparkSession, root: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Raw lines of the readable files whose hour key is in ``[start, end]``
    (default: all)."""
    lines = LogTables(spark, root).log_lines
    return select_hour_range(lines, file_hour_key("file_name"), start, end, name_col="file_name")


def scan_skip_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hourly files a range read opens: one row per readable hour key
    present in the archive (hours without a file are simply absent)."""
    return readable_keys(LogTables(spark, root).log_lines)


def scan_lookback_hours(spark: SparkSession, root: str, hours: int = 24,
                        now: datetime | None = None) -> DataFrame:
    """Typed requests of the ``hours`` complete hours before ``now``
    (default: the end of the newest file's hour)."""
    t = LogTables(spark, root)
    now = now or archive_end(t.log_lines) or datetime.now()
    start, end = lookback_hours(hours, now)
    return well_formed_requests(t.log_lines, start, end)


def scan_lookback_days(spark: SparkSession, root: str, days: int = 1,
                       start_date: date | None = None, now: datetime | None = None) -> DataFrame:
    """Typed requests of ``days`` x 24 hours back from ``start_date``'s
    midnight or from ``now`` (default: the end of the newest file's hour)."""
    t = LogTables(spark, root)
    now = now or archive_end(t.log_lines) or datetime.now()
    start, end = lookback_days(days, now, start_date)
    return well_formed_requests(t.log_lines, start, end)


def strip_timezone(spark: SparkSession, root: str) -> DataFrame:
    """Requests with the timestamp text cut to its first 19 characters."""
    req = LogTables(spark, root).access_requests
    return req.withColumn("timestamp", F.substring("timestamp", 1, 19))


def derive_hour_and_date(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests with the date and the hour of day of their time."""
    typed = noise.typed(LogTables(spark, root).access_requests)
    return typed.withColumn("date", date_of("timestamp")).withColumn("hour", hour_of("timestamp"))


def count_input(spark: SparkSession, root: str) -> DataFrame:
    """What the count reports count: date, hour and host of each clean
    request (time renamed to date, other columns dropped)."""
    t = LogTables(spark, root)
    c = noise.clean_requests(t.access_requests, t.scanner_addresses, t.monitor_agents)
    return c.select(date_of("timestamp").alias("date"), hour_of("timestamp").alias("hour"), "host")


def _typed(t: LogTables) -> DataFrame:
    return noise.typed(t.access_requests)


def exclude_scanner_ip(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests without listed scanner addresses (and without a NULL
    address, which an exclusion never keeps)."""
    t = LogTables(spark, root)
    req = _typed(t).where(F.col("remote_ip").isNotNull())
    scanners = bounded_broadcast(distinct_values(t.scanner_addresses, "address", "_scanner"))
    return req.join(scanners, req["remote_ip"] == scanners["_scanner"], "left_anti")


def exclude_monitor_agent(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests without listed monitor agents (and without a NULL
    agent)."""
    t = LogTables(spark, root)
    req = _typed(t).where(F.col("user_agent").isNotNull())
    monitors = bounded_broadcast(distinct_values(t.monitor_agents, "user_agent", "_monitor"))
    return req.join(monitors, req["user_agent"] == monitors["_monitor"], "left_anti")


def require_host(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests that name a host."""
    return _typed(LogTables(spark, root)).where(F.col("host").isNotNull())


def require_dotted_host(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests whose host contains a dot."""
    return _typed(LogTables(spark, root)).where(~noise.junk_host("host"))


def require_valid_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests whose time parsed."""
    return _typed(LogTables(spark, root)).where(F.col("timestamp").isNotNull())


def filter_host(spark: SparkSession, root: str, host: str | None = None) -> DataFrame:
    """Typed requests to one exact host (default: the first audited
    endpoint's host)."""
    t = LogTables(spark, root)
    if host is None:
        host = t.audited_endpoints.orderBy("report_name").first()["host"]
    return _typed(t).where(F.col("host") == F.lit(host))


def filter_ip(spark: SparkSession, root: str, ip: str | None = None) -> DataFrame:
    """Typed requests from one exact client address (default: the busiest)."""
    t = LogTables(spark, root)
    typed = _typed(t)
    if ip is None:
        ip = (typed.where(F.col("remote_ip").isNotNull()).groupBy("remote_ip").count()
              .orderBy(F.desc("count"), F.asc("remote_ip")).first()["remote_ip"])
    return typed.where(F.col("remote_ip") == F.lit(ip))


def filter_endpoint(spark: SparkSession, root: str, report_name: str | None = None) -> DataFrame:
    """Typed requests to one audited URL, exact host and path (default: the
    first audited report by name)."""
    t = LogTables(spark, root)
    ep = t.audited_endpoints.orderBy("report_name")
    row = ep.where(F.col("report_name") == report_name).first() if report_name else ep.first()
    typed = _typed(t)
    return typed.where((F.col("host") == F.lit(row["host"])) & (F.col("path") == F.lit(row["path"])))


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests in time order, unparseable times first, ties broken by
    the other columns."""
    return _typed(LogTables(spark, root)).orderBy(*time_order(), F.asc_nulls_first("file_hour"))


def sort_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly host counts sorted by date, hour and host."""
    from loglens.plans.requests import hourly_host_counts

    return hourly_host_counts(spark, root).orderBy("date", "hour", "host")


def sort_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily host counts, newest date and busiest host first, ties by host."""
    from loglens.plans.requests import daily_host_counts

    return daily_host_counts(spark, root)
