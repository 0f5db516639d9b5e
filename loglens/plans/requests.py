"""Typed request extracts and data-quality views of the request table.

These jobs read ``access_requests`` (requests as a permissive CSV reader
returned them, with the hour key of their file) and the lookup lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import canonical_host, normalised_login_path
from loglens.functions.time import add_hours, date_of, epoch_seconds, hour_key_start, hour_of
from loglens.operators import noise
from loglens.operators.lookup import bounded_broadcast
from loglens.operators.prefilter import with_possible_partner
from loglens.schema import REQUEST_COLUMNS
from loglens.sources.lines import select_hour_range
from loglens.sources.tables import LogTables

_ORDERED_COLUMNS = REQUEST_COLUMNS  # timestamp first, then the rest in order


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with a wall-clock ``timestamp_ntz`` (zone suffix cut,
    unparseable text NULL); repeats and all other columns kept."""
    return noise.typed(LogTables(spark, root).access_requests)


def exclude_noise(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests without scanner, monitor, address-less or agent-less
    traffic."""
    t = LogTables(spark, root)
    return noise.exclude_noise(noise.typed(t.access_requests), t.scanner_addresses, t.monitor_agents)


def exclude_noise_and_junk_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests the count reports keep: no noise, host with a dot."""
    t = LogTables(spark, root)
    return noise.exclude_noise_and_junk_hosts(
        noise.typed(t.access_requests), t.scanner_addresses, t.monitor_agents
    )


def clean_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests without noise and junk hosts whose time parsed: the
    input of every count and analytic job."""
    t = LogTables(spark, root)
    return noise.clean_requests(t.access_requests, t.scanner_addresses, t.monitor_agents)


def hour_range_extract(spark: SparkSession, root: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Typed requests of the hourly files with ``start <= file_hour <= end``
    (selected by file, not by request time). Open bounds read everything."""
    req = LogTables(spark, root).access_requests
    return noise.typed(select_hour_range(req, F.col("file_hour"), start, end).where(
        F.col("file_hour").isNotNull()
    ))


def _busiest_client(clean_or_kept: DataFrame) -> str | None:
    row = (
        clean_or_kept.groupBy("remote_ip").count()
        .orderBy(F.desc("count"), F.asc("remote_ip")).select("remote_ip").first()
    )
    return None if row is None else row[0]


def ip_requests_preview(spark: SparkSession, root: str, ip: str | None = None,
                        rows: int = 20) -> DataFrame:
    """The first ``rows`` non-noise requests of one client address in time
    order (NULL times first, ties by the other columns), with their rank.

    Without ``ip`` the busiest client address is previewed.
    """
    kept = exclude_noise(spark, root)
    if ip is None:
        ip = _busiest_client(kept)
    mine = kept.where(F.col("remote_ip") == F.lit(ip))
    order = [F.asc_nulls_first(c) for c in _ORDERED_COLUMNS] + [F.asc_nulls_first("file_hour")]
    # orderBy + limit plans as a per-partition top-n merged once, so no task
    # ever holds more than ``rows`` rows of the client.
    first = mine.orderBy(*order).limit(rows)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "file_hour", *REQUEST_COLUMNS)


def hourly_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date, hour of the request's own time and exact host."""
    c = clean_requests(spark, root)
    return (
        c.groupBy(date_of("timestamp").alias("date"), hour_of("timestamp").alias("hour"), "host")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date and exact host, newest date and busiest host first."""
    c = clean_requests(spark, root)
    return (
        c.groupBy(date_of("timestamp").alias("date"), "host")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy(F.desc("date"), F.desc("request_count"), F.asc("host"))
    )


def audited_requests(requests: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Requests whose host and path equal an audited endpoint's exactly,
    tagged with the endpoint's ``report_name`` (inner join with the small,
    size-checked endpoint list)."""
    ep = bounded_broadcast(endpoints.select(
        "report_name", F.col("host").alias("_ep_host"), F.col("path").alias("_ep_path")
    ))
    joined = requests.join(
        ep, (requests["host"] == ep["_ep_host"]) & (requests["path"] == ep["_ep_path"]), "inner"
    )
    return joined.drop("_ep_host", "_ep_path")


def endpoint_audit_all(spark: SparkSession, root: str) -> DataFrame:
    """Every request to every audited login URL, noise included, tagged with
    its report and ordered by report and time (NULL times first)."""
    t = LogTables(spark, root)
    hits = audited_requests(noise.typed(t.access_requests), t.audited_endpoints)
    order = [F.asc("report_name")] + [F.asc_nulls_first(c) for c in REQUEST_COLUMNS] + [
        F.asc_nulls_first("file_hour")]
    return hits.select("report_name", "file_hour", *REQUEST_COLUMNS).orderBy(*order)


def duplicate_request_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows recorded more than once (all 13 columns equal, NULLs equal),
    with the number of copies.

    Most rows occur once, so only their hashes are counted; whole rows are
    grouped only where the hash occurs again. Grouping treats NULLs as equal.
    """
    cols = ["file_hour", *REQUEST_COLUMNS]
    req = LogTables(spark, root).access_requests.select(*cols, F.xxhash64(*cols).alias("_hash"))
    again = req.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    return (
        with_possible_partner(req, again, ["_hash"]).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def file_hour_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly file: rows, rows without a usable time, rows logged late
    (before the file's hour), rows stamped ahead (an hour or more after its
    start), and the largest lateness in seconds."""
    typed = noise.typed(LogTables(spark, root).access_requests)
    f = hour_key_start("file_hour")
    late = F.col("timestamp") < f
    ahead = F.col("timestamp") >= add_hours(f, 1)
    late_by = F.when(late, epoch_seconds(f) - epoch_seconds("timestamp"))
    return typed.groupBy("file_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("no_time"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(ahead, 1)).alias("ahead"),
        F.max(late_by).cast("bigint").alias("max_late_seconds"),
    )


def unparseable_timestamp_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct timestamp texts that give no valid time (and NULL text), with
    their count and first and last file hour."""
    req = LogTables(spark, root).access_requests
    from loglens.functions.time import wall_clock_timestamp

    bad = req.where(wall_clock_timestamp("timestamp").isNull())
    return bad.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("file_hour").alias("first_file_hour"),
        F.max("file_hour").alias("last_file_hour"),
    )


def host_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Hosts logged under several spellings (case, trailing dot, port): one
    row per canonical name with two or more raw spellings, per spelling."""
    req = LogTables(spark, root).access_requests.where(F.col("host").isNotNull())
    per_host = req.groupBy("host").agg(F.count(F.lit(1)).alias("count"))
    per_host = per_host.withColumn("canonical", canonical_host("host"))
    spellings = per_host.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n"))
    multi = spellings.where(F.col("_n") >= 2).select("canonical")
    return per_host.join(multi, "canonical").select("canonical", "host", "count")


def login_path_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Requests to an audited host whose path differs from the audited path
    but matches it after lower-casing, cutting the query and trailing
    slashes; counted per report and raw path."""
    t = LogTables(spark, root)
    ep = bounded_broadcast(t.audited_endpoints.select(
        "report_name", F.col("host").alias("_ep_host"), F.col("path").alias("_ep_path"),
        normalised_login_path("path").alias("_ep_norm"),
    ))
    req = t.access_requests.select("host", "path").where(F.col("path").isNotNull())
    joined = req.join(ep, req["host"] == ep["_ep_host"], "inner").where(
        (F.col("path") != F.col("_ep_path")) & (normalised_login_path("path") == F.col("_ep_norm"))
    )
    return joined.groupBy("report_name", "path").agg(F.count(F.lit(1)).alias("count"))


def noise_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date of the request's time (NULL date for unparseable times): all
    rows, and how many each noise rule matches; ``kept`` matches none."""
    t = LogTables(spark, root)
    flagged = noise.flag_noise(noise.typed(t.access_requests), t.scanner_addresses, t.monitor_agents)
    no_ip = F.col("remote_ip").isNull()
    no_agent = F.col("user_agent").isNull()
    any_rule = F.col("is_scanner") | F.col("is_monitor") | no_ip | no_agent
    return flagged.groupBy(date_of("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_scanner"), 1)).alias("scanner"),
        F.count(F.when(F.col("is_monitor"), 1)).alias("monitor"),
        F.count(F.when(no_ip, 1)).alias("no_ip"),
        F.count(F.when(no_agent, 1)).alias("no_agent"),
        F.count(F.when(~any_rule, 1)).alias("kept"),
    )


def junk_host_requests(spark: SparkSession, root: str) -> DataFrame:
    """Host values the count reports discard as junk (NULL or no dot), with
    their requests and distinct client addresses."""
    req = LogTables(spark, root).access_requests.where(noise.junk_host("host"))
    return req.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("remote_ip").alias("clients"),
    )


def scanner_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listed scanner address and date: requests, distinct hosts, 404
    answers and hits on audited login URLs."""
    t = LogTables(spark, root)
    scanners = bounded_broadcast(
        t.scanner_addresses.select(F.col("address").alias("_scanner")).distinct()
    )
    req = noise.typed(t.access_requests)
    hits = req.join(scanners, req["remote_ip"] == scanners["_scanner"], "left_semi")
    ep = bounded_broadcast(t.audited_endpoints.select(
        F.col("host").alias("_ep_host"), F.col("path").alias("_ep_path")
    ).distinct().withColumn("_login", F.lit(True)))
    hits = hits.join(ep, (hits["host"] == ep["_ep_host"]) & (hits["path"] == ep["_ep_path"]), "left")
    return hits.groupBy(F.col("remote_ip").alias("address"), date_of("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("host").alias("hosts"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
        F.count(F.when(F.col("_login"), 1)).alias("login_hits"),
    )


def monitor_checks(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests of the listed uptime monitors; ``failed`` if the status
    is NULL or outside 200-399."""
    t = LogTables(spark, root)
    monitors = bounded_broadcast(
        t.monitor_agents.select(F.col("user_agent").alias("_monitor")).distinct()
    )
    req = noise.typed(t.access_requests).where(F.col("timestamp").isNotNull())
    checks = req.join(monitors, req["user_agent"] == monitors["_monitor"], "left_semi")
    failed = F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 399)
    return checks.select("host", "timestamp", failed.alias("failed"))


def monitor_check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Uptime-monitor checks and failed checks (status NULL or outside
    200-399) per host, date and hour."""
    return monitor_checks(spark, root).groupBy(
        "host", date_of("timestamp").alias("date"), hour_of("timestamp").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
    )


def host_failure_streaks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per host and date: uptime-monitor checks, failed checks, and the length
    and times of the longest run of failed checks in a row (the earliest of
    equally long ones). Checks at the same time count failed ones first."""
    day = ["host", "date"]
    checks = monitor_checks(spark, root).withColumn("date", date_of("timestamp"))
    in_order = Window.partitionBy(*day).orderBy("timestamp", F.desc("failed")).rowsBetween(Window.unboundedPreceding, 0)
    # Failed checks with as many passed ones before them are one streak.
    streaks = checks.withColumn("passed", F.count(F.when(~F.col("failed"), 1)).over(in_order)).groupBy(*day, "passed").agg(
        F.count(F.lit(1)).alias("checks"), F.count(F.when(F.col("failed"), 1)).alias("length"),
        F.min(F.when(F.col("failed"), F.col("timestamp"))).alias("start"), F.max(F.when(F.col("failed"), F.col("timestamp"))).alias("end"),
    )
    longest = F.min_by(F.struct("length", "start", "end"), F.struct(-F.col("length"), "start"))
    return streaks.groupBy(*day).agg(F.sum("checks").alias("checks"), F.sum("length").alias("failures"), longest.alias("longest")).select(
        *day, "checks", "failures", F.col("longest.length").alias("longest_streak"),
        F.col("longest.start").alias("streak_start"), F.col("longest.end").alias("streak_end"),
    )
