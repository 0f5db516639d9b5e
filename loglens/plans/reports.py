"""The CSV reports: extracts, the published login audit and count reports.

Each report reads the hourly files of an hour range (the ``log_lines``
table, or with ``archive`` the raw hourly CSV files themselves), selected
by file and not by request time, drops malformed lines, normalises time, filters, and
writes one CSV file in the report dialect. The functions return the rows
of the written file read back with the report's schema; when no output
location is known they return the rows without writing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.text import user_email
from loglens.functions.time import date_of, hour_of
from loglens.operators import noise
from loglens.operators.lookup import bounded_broadcast
from loglens.plans.lines import key_bounds
from loglens.schema import REQUEST_COLUMNS, TYPED_REQUEST_SCHEMA
from loglens.sinks.csv import read_csv_report, write_csv_report
from loglens.sinks.tables import run_folder
from loglens.sources.lines import well_formed_requests
from loglens.sources.ranges import lookback_days, lookback_hours, parse_hour_key
from loglens.sources.tables import LogTables

HOURLY_COUNTS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType()),
    T.StructField("host", T.StringType()), T.StructField("count", T.LongType()),
])
DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("host", T.StringType()),
    T.StructField("request_count", T.LongType()),
])

TRAFFIC_SUMMARY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("host", T.StringType()),
    *(T.StructField(name, T.LongType()) for name in ("requests", "clients", "users", "bytes_sent")),
])

# Row order of the time-ordered extracts: time first (unparseable first),
# ties broken by the remaining columns in order.
def time_order() -> list:
    return [F.asc_nulls_first(c) for c in REQUEST_COLUMNS]


def _lines(spark: SparkSession, t: LogTables, archive: str | None, start: str | None = None,
           end: str | None = None) -> DataFrame:
    """The raw lines to report on: the hourly CSV files under ``archive``
    when given (any Hadoop URI), else the ``log_lines`` table."""
    if archive is None:
        return t.log_lines
    from loglens.sources.files import read_log_lines

    return read_log_lines(spark, archive, start, end)


def _files(spark: SparkSession, t: LogTables, archive: str | None, start: str | None = None,
           end: str | None = None) -> DataFrame:
    """The file names to find a range in, without reading a line."""
    if archive is None:
        return t.log_lines.select("file_name")
    from loglens.sources.files import list_log_files

    return list_log_files(spark, archive, start, end)


def _range(files: DataFrame, start: str | None, end: str | None) -> tuple[str | None, str | None]:
    if start is None or end is None:
        lo, hi = key_bounds(files)
        return start or lo, end or hi
    return start, end


def _publish(df: DataFrame, path: str | None, schema: T.StructType,
             order=None, single_file: bool = True) -> DataFrame:
    if path is None:
        return df.orderBy(*order) if order else df
    write_csv_report(df, path, order_by=order, single_file=single_file)
    return read_csv_report(df.sparkSession, path, schema)


def _default_report_path(spark: SparkSession, name: str) -> str | None:
    folder = run_folder(spark, "reports")
    return f"{folder}/{name}.csv" if folder else None


def _busiest(df: DataFrame, column: str) -> str | None:
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).first())
    return None if row is None else row[0]


def host_requests_report(spark: SparkSession, root: str, start: str | None = None,
                         end: str | None = None, host: str | None = None,
                         output: str | None = None, single_file: bool = True,
                         archive: str | None = None) -> DataFrame:
    """All non-noise requests to one exact host in an hour range, as one
    CSV file (row order free; ``single_file=False`` writes a folder of part
    files in parallel for very large extracts). Defaults: every file, the
    busiest host."""
    t = LogTables(spark, root)
    lines = _lines(spark, t, archive, start, end)
    rows = noise.exclude_noise(well_formed_requests(lines, start, end),
                               t.scanner_addresses, t.monitor_agents)
    if host is None:
        host = _busiest(rows, "host")
    out = rows.where(F.col("host") == F.lit(host)).select(*REQUEST_COLUMNS)
    path = output or _default_report_path(spark, f"host_requests_{start or 'first'}_{end or 'last'}")
    return _publish(out, path, TYPED_REQUEST_SCHEMA, single_file=single_file)


def ip_requests_report(spark: SparkSession, root: str, start: str | None = None,
                       end: str | None = None, ip: str | None = None,
                       output: str | None = None, preview: bool = False,
                       single_file: bool = True, archive: str | None = None) -> DataFrame:
    """All non-noise requests from one client address (exact text) in an
    hour range, in time order, as one CSV file. NULL hosts are kept; asking
    for a scanner's address returns nothing. ``preview`` prints the first
    20 rows of that order. Defaults: every file, the busiest address."""
    t = LogTables(spark, root)
    lines = _lines(spark, t, archive, start, end)
    rows = noise.exclude_noise(well_formed_requests(lines, start, end),
                               t.scanner_addresses, t.monitor_agents)
    if ip is None:
        ip = _busiest(rows, "remote_ip")
    out = rows.where(F.col("remote_ip") == F.lit(ip)).select(*REQUEST_COLUMNS)
    if preview:
        out.orderBy(*time_order()).limit(20).show(20, truncate=False)
    path = output or _default_report_path(spark, f"ip_requests_{start or 'first'}_{end or 'last'}")
    return _publish(out, path, TYPED_REQUEST_SCHEMA, time_order(), single_file)


def login_audit_path(publish_root: str, report_name: str, start: str, end: str) -> str:
    """Where a login audit of a range is published:
    ``<root>/<report>/<report>_<start>_<end>.csv``."""
    return f"{publish_root.rstrip('/')}/{report_name}/{report_name}_{start}_{end}.csv"


def login_audit_rows(t: LogTables, report_name: str, start: str | None, end: str | None,
                     lines: DataFrame | None = None) -> DataFrame:
    """Every well-formed request to the audited URL of ``report_name``
    (exact host and path), noise included."""
    ep = bounded_broadcast(t.audited_endpoints.where(F.col("report_name") == F.lit(report_name))
                           .select(F.col("host").alias("_h"), F.col("path").alias("_p")))
    rows = well_formed_requests(t.log_lines if lines is None else lines, start, end)
    hits = rows.join(ep, (rows["host"] == ep["_h"]) & (rows["path"] == ep["_p"]), "left_semi")
    return hits.select(*REQUEST_COLUMNS)


def publish_login_audit(spark: SparkSession, root: str, start: str, end: str, report_name: str,
                        publish_root: str, archive: str | None = None) -> str:
    """Publish the login audit of ``report_name`` for ``[start, end]`` as
    ``<publish_root>/<report>/<report>_<start>_<end>.csv`` (replacing an
    earlier run of the range) and return the published path."""
    t = LogTables(spark, root)
    rows = login_audit_rows(t, report_name, start, end, _lines(spark, t, archive, start, end))
    return write_csv_report(rows, login_audit_path(publish_root, report_name, start, end),
                            order_by=time_order())


def login_audit_report(spark: SparkSession, root: str, start: str | None = None,
                       end: str | None = None, report_name: str | None = None,
                       publish_root: str | None = None, archive: str | None = None) -> DataFrame:
    """Every request to one audited login URL in an hour range, noise
    included, in time order, published as
    ``<report>/<report>_<start>_<end>.csv`` under ``publish_root``; a rerun
    of the range replaces that file. Defaults: every file, the first
    audited report by name, the output root."""
    t = LogTables(spark, root)
    start, end = _range(_files(spark, t, archive, start, end), start, end)
    if report_name is None:
        first = t.audited_endpoints.select(F.min("report_name")).first()
        report_name = first[0] if first else None
    publish_root = publish_root or run_folder(spark, "published")
    if publish_root is None:
        return login_audit_rows(t, report_name, start, end,
                                _lines(spark, t, archive, start, end)).orderBy(*time_order())
    path = publish_login_audit(spark, root, start, end, report_name, publish_root, archive)
    return read_csv_report(spark, path, TYPED_REQUEST_SCHEMA)


def archive_end(lines: DataFrame) -> datetime | None:
    _, hi = key_bounds(lines)
    return parse_hour_key(hi) + timedelta(hours=1) if hi else None


def _counted(t: LogTables, start: str, end: str, lines: DataFrame) -> DataFrame:
    rows = well_formed_requests(lines, start, end).where(F.col("timestamp").isNotNull())
    return noise.exclude_noise_and_junk_hosts(rows, t.scanner_addresses, t.monitor_agents)


def hourly_host_counts_report(spark: SparkSession, root: str, hours: int | None = None,
                              now: datetime | None = None, output: str | None = None,
                              archive: str | None = None) -> DataFrame:
    """Requests per date, hour and exact host over the last ``hours``
    complete hours before ``now``, sorted by date, hour and host, as one
    CSV file. With ``hours``, ``now`` defaults to the clock (the hosts'
    local time); without, the report covers the whole archive."""
    t = LogTables(spark, root)
    lines = _lines(spark, t, archive)
    if now is None and hours is not None:
        now = datetime.now()
    if now is None or hours is None:
        lo, hi = key_bounds(_files(spark, t, archive))
        if now is None:
            now = parse_hour_key(hi) + timedelta(hours=1) if hi else datetime.now()
        if hours is None:
            first = parse_hour_key(lo) if lo else now - timedelta(hours=1)
            anchor = now.replace(minute=0, second=0, microsecond=0)
            hours = max(1, int((anchor - first).total_seconds() // 3600))
    start, end = lookback_hours(hours, now)
    c = _counted(t, start, end, lines)
    counts = c.groupBy(date_of("timestamp").alias("date"), hour_of("timestamp").alias("hour"),
                       "host").agg(F.count(F.lit(1)).alias("count"))
    path = output or _default_report_path(spark, f"hourly_host_counts_{start}_{end}")
    return _publish(counts, path, HOURLY_COUNTS_SCHEMA, [F.asc("date"), F.asc("hour"), F.asc("host")])


def daily_host_counts_report(spark: SparkSession, root: str, days: int | None = None,
                             start_date: date | None = None, now: datetime | None = None,
                             output: str | None = None, archive: str | None = None) -> DataFrame:
    """Requests per date and exact host over ``days`` x 24 hours back from
    midnight of ``start_date`` (or from ``now``), newest day and busiest
    host first, as one CSV file. Defaults as for the hourly report, with
    the day count covering the whole archive."""
    t = LogTables(spark, root)
    lines = _lines(spark, t, archive)
    if now is None and days is not None:
        now = datetime.now()
    if now is None or days is None:
        lo, hi = key_bounds(_files(spark, t, archive))
        if now is None:
            now = parse_hour_key(hi) + timedelta(hours=1) if hi else datetime.now()
        if days is None:
            anchor = (datetime(start_date.year, start_date.month, start_date.day) if start_date
                      else now.replace(minute=0, second=0, microsecond=0))
            first = parse_hour_key(lo) if lo else anchor - timedelta(hours=24)
            days = max(1, -(-int((anchor - first).total_seconds() // 3600) // 24))
    start, end = lookback_days(days, now, start_date)
    c = _counted(t, start, end, lines)
    counts = c.groupBy(date_of("timestamp").alias("date"), "host").agg(
        F.count(F.lit(1)).alias("request_count"))
    path = output or _default_report_path(spark, f"daily_host_counts_{start}_{end}")
    order = [F.desc("date"), F.desc("request_count"), F.asc("host")]
    return _publish(counts, path, DAILY_COUNTS_SCHEMA, order)


def export_csv_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export a report result as one CSV file in the report dialect,
    keeping its row order: here the daily host counts of the whole request
    table, newest day and busiest host first, read back from the file."""
    from loglens.plans.requests import daily_host_counts

    counts = daily_host_counts(spark, root)
    path = output or _default_report_path(spark, "daily_host_counts_export")
    order = [F.desc("date"), F.desc("request_count"), F.asc("host")]
    return _publish(counts, path, DAILY_COUNTS_SCHEMA, order)


def traffic_summary_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Requests, distinct clients and users, and bytes per day and host, with
    true subtotals per day (host null), per host (date null) and overall (both
    null), as one CSV file: a client seen on two days counts once in a
    subtotal over both."""
    t = LogTables(spark, root)
    clean = noise.clean_requests(t.access_requests, t.scanner_addresses, t.monitor_agents)
    # One row per visitor (a client address or a user), day and host.
    visitor = F.explode(F.array(
        F.struct(F.lit(False).alias("is_user"), F.col("remote_ip").alias("name")),
        F.struct(F.lit(True).alias("is_user"), user_email("email").alias("name")))).alias("visitor")
    visits = clean.select(date_of("timestamp").alias("date"), "host", "bytes_sent", visitor).select(
        "date", "host", "bytes_sent", "visitor.*").where("name IS NOT NULL").groupBy("is_user", "name", "date", "host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("bytes_sent"))
    # In a subtotal a visitor counts at its first row there, so each subtotal is a sum.
    seen = F.lag("date").over(Window.partitionBy("is_user", "name").orderBy("date", "host"))
    seen_on_host = F.lag("date").over(Window.partitionBy("is_user", "name", "host").orderBy("date"))
    firsts = visits.withColumn("seen", seen).withColumn("seen_on_host", seen_on_host)
    counted_in = {0: F.lit(True), 1: F.col("seen").isNull() | (F.col("seen") < F.col("date")),
                  2: F.col("seen_on_host").isNull(), 3: F.col("seen").isNull()}  # by grouping_id of date and host
    kinds = {"clients": ~F.col("is_user"), "users": F.col("is_user")}
    per_host = firsts.groupBy("date", "host").agg(
        *(F.sum(F.when(kinds["clients"], F.col(c))).alias(c) for c in ("requests", "bytes_sent")),
        *(F.count(F.when(kind & first, 1)).alias(f"{name}_{level}") for name, kind in kinds.items() for level, first in counted_in.items()))
    summed = per_host.cube("date", "host").agg(
        F.grouping_id().alias("level"), *(F.sum(c).alias(c) for c in per_host.columns[2:]))
    at_level = lambda name: F.coalesce(*(F.when(F.col("level") == level, F.col(f"{name}_{level}")) for level in counted_in)).alias(name)
    levels = summed.select("date", "host", "requests", at_level("clients"), at_level("users"), "bytes_sent")
    path = output or _default_report_path(spark, "traffic_summary")
    return _publish(levels, path, TRAFFIC_SUMMARY_SCHEMA, [F.asc_nulls_last("date"), F.asc_nulls_last("host")])
