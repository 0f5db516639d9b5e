"""Analytics over the clean requests.

The clean requests are the rows the count reports count: wall-clock time
that parsed, no scanner or monitor traffic, an address and an agent, and a
host with a dot. Text compares exactly (case kept) unless a job says
otherwise; repeated rows count each time.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import ipv4_subnet_24, user_email
from loglens.functions.time import date_of, epoch_seconds, hour_start, minute_start
from loglens.operators import noise
from loglens.operators.components import bipartite_components
from loglens.operators.grid import densify
from loglens.operators.lineage import cut_lineage
from loglens.operators.lookup import bounded_broadcast
from loglens.operators.percentiles import nearest_rank_percentiles
from loglens.operators.ranking import top_k
from loglens.operators.sessions import sessions
from loglens.plans.requests import audited_requests, clean_requests
from loglens.schema import REQUEST_COLUMNS
from loglens.sources.tables import LogTables


def _clean_with_date(spark: SparkSession, root: str) -> DataFrame:
    return clean_requests(spark, root).withColumn("date", date_of("timestamp"))


def _count() -> F.Column:
    return F.count(F.lit(1))


def not_found_paths_per_host(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` paths of each host that most often answer 404, with the
    number of distinct clients; ties by path, NULL path last."""
    c = clean_requests(spark, root).where(F.col("status") == 404)
    per_path = c.groupBy("host", "path").agg(_count().alias("count"),
                                            F.countDistinct("remote_ip").alias("clients"))
    ranked = top_k(per_path, ["host"], [F.desc("count"), F.asc_nulls_last("path")], k)
    return ranked.select("host", "rank", "path", "count", "clients")


def slowest_requests_per_host_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest requests of each host and day."""
    c = _clean_with_date(spark, root).where(F.col("request_time").isNotNull())
    order = [F.desc("request_time"), F.asc_nulls_first("timestamp"), F.asc_nulls_first("remote_ip"),
             F.asc_nulls_first("path")]
    ranked = top_k(c.select("date", "host", "timestamp", "remote_ip", "path", "request_time"),
                   ["date", "host"], order, k)
    return ranked.select("date", "host", "rank", "timestamp", "remote_ip", "path", "request_time")


def largest_responses_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses of each day across all hosts."""
    c = _clean_with_date(spark, root).where(F.col("bytes_sent").isNotNull())
    order = [F.desc("bytes_sent"), F.asc_nulls_first("timestamp"), F.asc_nulls_first("host"),
             F.asc_nulls_first("path"), F.asc_nulls_first("remote_ip")]
    ranked = top_k(c.select("date", "bytes_sent", "timestamp", "host", "path", "remote_ip"),
                   ["date"], order, k)
    return ranked.select("date", "rank", "bytes_sent", "timestamp", "host", "path", "remote_ip")


def _share_of(parts: DataFrame, keys: list[str], count_col: str, share_col: str) -> DataFrame:
    # Totals come from the already aggregated parts; the join is planned by
    # size (AQE broadcasts the totals when they prove small at run time).
    totals = parts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    joined = parts.join(totals, keys, "inner")
    return joined.withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_total")


def user_agent_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per exact user agent per day and the agent's share of the
    day's clean requests."""
    c = _clean_with_date(spark, root)
    per_agent = c.groupBy("date", "user_agent").agg(_count().alias("requests"))
    return _share_of(per_agent, ["date"], "requests", "share").select(
        "date", "user_agent", "requests", "share")


def peak_minute_per_host_daily(spark: SparkSession, root: str) -> DataFrame:
    """The busiest minute of each host and day (earliest on ties)."""
    c = _clean_with_date(spark, root)
    per_minute = c.groupBy("date", "host", minute_start("timestamp").alias("minute")).agg(
        _count().alias("peak_count"))
    best = top_k(per_minute, ["date", "host"], [F.desc("peak_count"), F.asc("minute")], 1)
    return best.select("date", "host", "minute", "peak_count")


def approx_distinct_clients_host_daily(spark: SparkSession, root: str,
                                       log2_registers: int = 14) -> DataFrame:
    """Estimated distinct client addresses per host and day (HyperLogLog
    sketches, exact for small groups) with the exact request count."""
    c = _clean_with_date(spark, root)
    return c.groupBy("date", "host").agg(
        _count().alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("remote_ip", F.lit(log2_registers))).cast("bigint").alias("clients_estimate"),
    )


def approx_request_time_quantiles(spark: SparkSession, root: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of request time per host
    and day from mergeable quantile summaries (rank error at most
    n / accuracy), with the exact number of values."""
    c = _clean_with_date(spark, root)
    q = F.percentile_approx("request_time", [0.5, 0.95, 0.99], accuracy)
    out = c.groupBy("date", "host").agg(F.count("request_time").alias("n"), q.alias("_q"))
    return out.select("date", "host", "n", *[F.col("_q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p50", "p95", "p99"])])


def heavy_hitter_clients_daily(spark: SparkSession, root: str, share: str = "0.01") -> DataFrame:
    """Client addresses with at least ``share`` of a day's requests.

    One scan: counts per (date, address) are aggregated map-side, the day
    totals are summed from those counts, and the threshold is applied to
    exact counts, so ``est_count`` is exact.
    """
    c = _clean_with_date(spark, root)
    per_ip = c.groupBy("date", "remote_ip").agg(_count().alias("est_count"))
    totals = per_ip.groupBy("date").agg(F.sum("est_count").alias("day_total"))
    joined = per_ip.join(totals, "date")
    # exact threshold in integers (share = num / den): a client with exactly
    # the share must be kept, which floating point can miss
    ratio = Fraction(Decimal(share))
    keep = F.col("est_count") * ratio.denominator >= F.col("day_total") * ratio.numerator
    return joined.where(keep).select(
        "date", "remote_ip", "est_count", "day_total")


def sample_requests_per_host_daily(spark: SparkSession, root: str, size: int = 100,
                                   seed: int = 17) -> DataFrame:
    """A uniform random sample without replacement of up to ``size``
    requests per host and day.

    Every row gets an independent uniform key; the ``size`` smallest keys of
    a group are a uniformly random subset. Of a group with n rows, only keys
    below ``enough / n`` are sorted: about ``enough`` rows. Fewer than ``size``
    of them would be left with a probability below 1e-40.
    """
    c = _clean_with_date(spark, root).withColumn("_key", F.rand(seed))
    enough = 2 * size + 200
    busy = cut_lineage(_clean_with_date(spark, root).groupBy("date", "host").agg(_count().alias("n")).where(
        F.col("n") > enough).select("date", "host", (enough / F.col("n")).alias("_below")))
    small_keys = c.join(bounded_broadcast(busy), ["date", "host"], "left").where(
        F.col("_below").isNull() | (F.col("_key") < F.col("_below"))).drop("_below")
    picked = top_k(small_keys, ["date", "host"], [F.asc("_key")], size)
    return picked.select("file_hour", *REQUEST_COLUMNS)


def client_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses linked through shared signed-in users: each address
    gets the smallest address of its component and the component's size."""
    c = clean_requests(spark, root)
    edges = c.select("remote_ip", user_email("email").alias("user_email")).where(
        F.col("user_email").isNotNull())
    comp = bipartite_components(edges, "remote_ip", "user_email")
    sizes = comp.groupBy("component").agg(_count().alias("component_size"))
    return comp.join(sizes, "component").select("remote_ip", "component", "component_size")


def client_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each client address, split by more than ``gap_seconds``
    of silence; with first and last time, requests and distinct hosts."""
    c = clean_requests(spark, root)
    s = sessions(c.select("remote_ip", "timestamp", "host"), "remote_ip", "timestamp",
                 gap_seconds, "host")
    return s.select("remote_ip", "session_start", "session_end", "requests",
                    F.col("distinct_count").alias("hosts"))


def client_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last time of each client address, its requests and the
    number of distinct days it was active."""
    c = _clean_with_date(spark, root)
    return c.groupBy("remote_ip").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        _count().alias("requests"),
        F.countDistinct("date").alias("active_days"),
    )


def new_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active client addresses, and those whose first request over
    the whole input falls on that day."""
    c = _clean_with_date(spark, root)
    active = c.groupBy("remote_ip", "date").agg(_count().alias("_n"))
    first = active.withColumn("_first", F.min("date").over(Window.partitionBy("remote_ip")))
    return first.groupBy("date").agg(
        _count().alias("clients"),
        F.count(F.when(F.col("date") == F.col("_first"), 1)).alias("new_clients"),
    )


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    c = clean_requests(spark, root)
    return c.groupBy("host", hour_start("timestamp").alias("hour_start")).agg(_count().alias("count"))


def hourly_counts_dense(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests per host with a zero row for every quiet hour between
    the first and the last hour of the input."""
    return densify(hourly_counts(spark, root), ["host"], "hour_start", ["count"], "1 HOUR")


def rolling_24h_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per host and hour of the dense grid: the hour's requests and those of
    the 24 hours ending with it."""
    dense = hourly_counts_dense(spark, root)
    w = Window.partitionBy("host").orderBy("hour_start").rowsBetween(-23, Window.currentRow)
    return dense.withColumn("last_24h", F.sum("count").over(w).cast("bigint"))


def day_over_day_host_change(spark: SparkSession, root: str) -> DataFrame:
    """Per host and every day of the input's span: requests, the previous
    day's requests and the change."""
    c = _clean_with_date(spark, root)
    daily = c.groupBy("host", "date").agg(_count().alias("count"))
    dense = densify(daily, ["host"], "date", ["count"], "1 DAY")
    w = Window.partitionBy("host").orderBy("date")
    prev = F.lag("count").over(w)
    return dense.select("host", "date", "count", prev.alias("prev_count")).withColumn(
        "change", F.col("count") - F.col("prev_count"))


def error_spike_hours(spark: SparkSession, root: str, min_errors: int = 10,
                      factor: float = 3.0) -> DataFrame:
    """Hours where a host's server errors (5xx) reach ``min_errors`` and
    exceed ``factor`` times the mean of the previous 24 grid hours (or have
    no previous hour)."""
    c = clean_requests(spark, root)
    is_5xx = (F.col("status") >= 500) & (F.col("status") <= 599)
    hourly = c.groupBy("host", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.when(is_5xx, 1)).alias("errors"))
    hourly = cut_lineage(hourly.withColumn("_at", (epoch_seconds("hour_start") / 3600).cast("long")))
    # Quiet hours have no row; they count in the mean from the first hour of the log on.
    first = hourly.agg(F.min("_at")).first()[0]
    before = F.least(F.lit(24), F.col("_at") - F.lit(first))
    w = Window.partitionBy("host").orderBy("_at").rangeBetween(-24, -1)
    baseline = F.when(before > 0, F.coalesce(F.sum("errors").over(w), F.lit(0)) / before)
    with_base = hourly.withColumn("baseline", baseline)
    spike = (F.col("errors") >= min_errors) & (
        F.col("baseline").isNull() | (F.col("errors") > F.col("baseline") * factor))
    return with_base.where(spike).select("host", "hour_start", "errors", "baseline")


def failed_login_bursts(spark: SparkSession, root: str, min_failures: int = 5,
                        window_minutes: int = 10) -> DataFrame:
    """Clients (NULL address included) with at least ``min_failures``
    refused logins (401/403) on an audited URL within one fixed
    ``window_minutes`` window aligned to the hour."""
    t = LogTables(spark, root)
    hits = audited_requests(noise.typed(t.access_requests), t.audited_endpoints)
    refused = hits.where(F.col("status").isin(401, 403) & F.col("timestamp").isNotNull())
    minute_in_window = F.minute("timestamp") - F.minute("timestamp") % window_minutes
    window_start = F.timestamp_add("MINUTE", minute_in_window, hour_start("timestamp"))
    bursts = refused.groupBy("report_name", "remote_ip", window_start.alias("window_start")).agg(
        _count().alias("failures"))
    return bursts.where(F.col("failures") >= min_failures)


def login_audit_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily use of each audited login URL, noise included: requests,
    distinct clients, distinct users and refusals (401/403)."""
    t = LogTables(spark, root)
    hits = audited_requests(noise.typed(t.access_requests), t.audited_endpoints)
    return hits.groupBy("report_name", date_of("timestamp").alias("date")).agg(
        _count().alias("requests"),
        F.countDistinct("remote_ip").alias("clients"),
        F.countDistinct(user_email("email")).alias("users"),
        F.count(F.when(F.col("status").isin(401, 403), 1)).alias("refused"),
    )


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts and distinct addresses of each signed-in user
    (trimmed, lower-cased e-mail) per day."""
    c = _clean_with_date(spark, root).withColumn("user_email", user_email("email"))
    return c.where(F.col("user_email").isNotNull()).groupBy("user_email", "date").agg(
        _count().alias("requests"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("remote_ip").alias("clients"),
    )


def ipv4_subnet_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct addresses per IPv4 /24 network per day."""
    c = _clean_with_date(spark, root).withColumn("subnet", ipv4_subnet_24("remote_ip"))
    return c.where(F.col("subnet").isNotNull()).groupBy("subnet", "date").agg(
        _count().alias("requests"),
        F.countDistinct("remote_ip").alias("clients"),
    )


def host_status_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date, host and HTTP status (NULL status is a group)."""
    c = _clean_with_date(spark, root)
    return c.groupBy("date", "host", "status").agg(_count().alias("count"))


def host_error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of server errors (5xx) among requests with a status, per host
    and day."""
    c = _clean_with_date(spark, root)
    is_5xx = (F.col("status") >= 500) & (F.col("status") <= 599)
    out = c.groupBy("date", "host").agg(
        _count().alias("requests"),
        F.count("status").alias("with_status"),
        F.count(F.when(is_5xx, 1)).alias("server_errors"),
    )
    return out.withColumn(
        "error_rate",
        F.when(F.col("with_status") > 0, F.col("server_errors") / F.col("with_status")),
    )


def top_hosts_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest hosts of each day (ties by host)."""
    c = _clean_with_date(spark, root)
    per_host = c.groupBy("date", "host").agg(_count().alias("request_count"))
    ranked = top_k(per_host, ["date"], [F.desc("request_count"), F.asc("host")], k)
    return ranked.select("date", "rank", "host", "request_count")


def top_clients_per_host_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses of each host and day."""
    c = _clean_with_date(spark, root)
    per_ip = c.groupBy("date", "host", "remote_ip").agg(_count().alias("request_count"))
    ranked = top_k(per_ip, ["date", "host"], [F.desc("request_count"), F.asc("remote_ip")], k)
    return ranked.select("date", "host", "rank", "remote_ip", "request_count")


def top_paths_per_host(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested exact paths of each host (NULL path last)."""
    c = clean_requests(spark, root)
    per_path = c.groupBy("host", "path").agg(_count().alias("request_count"))
    ranked = top_k(per_path, ["host"], [F.desc("request_count"), F.asc_nulls_last("path")], k)
    return ranked.select("host", "rank", "path", "request_count")


def client_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts and bytes sent per client address and day."""
    c = _clean_with_date(spark, root)
    return c.groupBy("remote_ip", "date").agg(
        _count().alias("request_count"),
        F.countDistinct("host").alias("host_count"),
        F.sum(F.col("bytes_sent").cast("bigint")).alias("bytes_sent"),
    )


def distinct_clients_per_host_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct client addresses and signed-in users per host and day."""
    c = _clean_with_date(spark, root)
    return c.groupBy("date", "host").agg(
        _count().alias("requests"),
        F.countDistinct("remote_ip").alias("clients"),
        F.countDistinct(user_email("email")).alias("users"),
    )


def host_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bytes sent and request time (64-bit sums) per host and day, with the
    mean request time."""
    c = _clean_with_date(spark, root)
    return c.groupBy("date", "host").agg(
        _count().alias("requests"),
        F.sum(F.col("bytes_sent").cast("bigint")).alias("bytes_sent"),
        F.sum(F.col("request_time").cast("bigint")).alias("request_time"),
        F.avg("request_time").alias("avg_request_time"),
    )


def request_time_percentiles_host_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of request time
    per host and day."""
    c = _clean_with_date(spark, root)
    out = nearest_rank_percentiles(c, ["date", "host"], "request_time", [50, 95, 99],
                                   ["p50", "p95", "p99"])
    return out.select("date", "host", "n", "p50", "p95", "p99")


def method_protocol_mix(spark: SparkSession, root: str) -> DataFrame:
    """Requests per host, method and protocol, and their share of the
    host's requests."""
    c = clean_requests(spark, root)
    per = c.groupBy("host", "method", "protocol").agg(_count().alias("count"))
    return _share_of(per, ["host"], "count", "share").select(
        "host", "method", "protocol", "count", "share")


def status_class_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date, hour and host by status class: 2xx, 3xx, 4xx, 5xx,
    and ``other`` for a missing status or one outside 200-599."""
    c = clean_requests(spark, root)
    status = F.col("status")
    classes = {f"s{k}xx": (status >= k * 100) & (status < (k + 1) * 100) for k in (2, 3, 4, 5)}
    known = classes["s2xx"] | classes["s3xx"] | classes["s4xx"] | classes["s5xx"]
    return c.groupBy(date_of("timestamp").alias("date"), F.hour("timestamp").alias("hour"), "host").agg(
        _count().alias("requests"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in classes.items()],
        F.count(F.when(status.isNull() | ~known, 1)).alias("other"),
    )


def slow_paths_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host and exact path: requests, the number of timed requests and
    the exact nearest-rank 95th percentile of request time."""
    c = clean_requests(spark, root)
    p95 = nearest_rank_percentiles(c, ["host", "path"], "request_time", [95], ["p95"])
    return p95.select("host", "path", F.col("rows").alias("requests"), "n", "p95")


def host_availability_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per host (NULL is a group) and date: uptime-monitor checks, failed
    checks (status missing or outside 200-399) and the share that passed."""
    from loglens.plans.requests import monitor_check_outcomes

    hourly = monitor_check_outcomes(spark, root)
    daily = hourly.groupBy("host", "date").agg(F.sum("checks").alias("checks"),
                                               F.sum("failures").alias("failures"))
    return daily.select("host", "date", F.col("checks").cast("bigint"), F.col("failures").cast("bigint"),
                        (1 - F.col("failures") / F.col("checks")).alias("availability"))


def gateway_user_fanout_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per client address and date: requests, signed-in requests and the
    number of distinct users (trimmed, lower-cased e-mail) - many users on
    one address marks a shared gateway or proxy."""
    c = _clean_with_date(spark, root).withColumn("user_email", user_email("email"))
    return c.groupBy("remote_ip", "date").agg(
        _count().alias("requests"),
        F.count("user_email").alias("signed_in_requests"),
        F.countDistinct("user_email").alias("users"),
    )
