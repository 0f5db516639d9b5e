"""Reviews of what the logs hold: how well the noise lists fit, which query
parameters sites receive, which sites are idle, how much traffic is
automated, and a copy of the requests that analysts outside may see."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import canonical_host, folded_text, user_email
from loglens.functions.time import date_of
from loglens.operators import noise
from loglens.operators.lookup import bounded_broadcast
from loglens.plans.models import automated_addresses
from loglens.plans.requests import clean_requests, typed_requests
from loglens.sinks.tables import run_folder
from loglens.sources.tables import LogTables


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _entry_use(requests: DataFrame, value: str, entries: DataFrame) -> DataFrame:
    """``entries`` (entry, tool) with the requests whose ``value`` equals the
    entry, and those that only differ from it in case and outer space."""
    known = entries.select("entry", folded_text("entry").alias("folded")).where("entry IS NOT NULL").distinct()
    # Equal texts fold alike, so one join with the short list finds both kinds.
    hits = requests.select(F.col(value).alias("value"), folded_text(value).alias("folded"), "file_hour").join(
        bounded_broadcast(known.select("folded").distinct()), "folded")
    values = hits.groupBy("value", "folded").agg(F.count(F.lit(1)).alias("n"), F.max("file_hour").alias("last"))
    listed = known.select(F.col("entry").alias("value"), F.lit(True).alias("listed"))
    pairs = values.join(listed, "value", "left").join(known, "folded")
    exact = F.col("value") == F.col("entry")
    use = pairs.where(exact | F.col("listed").isNull()).groupBy("entry").agg(
        F.sum(F.when(exact, F.col("n"))).alias("matched"),
        F.sum(F.when(~exact, F.col("n"))).alias("missed"),
        F.max("last").alias("last_file_hour"),
    )
    zero = F.lit(0).cast("bigint")
    return entries.join(use, "entry", "left").select(
        "entry", "tool", F.coalesce("matched", zero).alias("matched"), F.coalesce("missed", zero).alias("missed"), "last_file_hour")


def noise_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Per entry of the scanner and monitor lists: the requests it removes,
    and those it misses only because of case or outer white space."""
    t = LogTables(spark, root)
    scanners = _entry_use(t.access_requests, "remote_ip", t.scanner_addresses.select(F.col("address").alias("entry"), "tool"))
    monitors = _entry_use(t.access_requests, "user_agent", t.monitor_agents.select(F.col("user_agent").alias("entry"), "tool"))
    return scanners.select(F.lit("scanner").alias("list"), "*").unionByName(monitors.select(F.lit("monitor").alias("list"), "*"))


def query_parameter_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per host and query parameter: requests that hold it, its distinct
    values, the clients that sent it and the length of its longest value.
    Many long, distinct values point at tokens or personal data in URLs."""
    pieces = F.filter(F.split("params", "&", -1), lambda p: p != "")
    rows = clean_requests(spark, root).where(F.col("params").isNotNull()).select("host", "remote_ip", pieces.alias("pieces"))
    names = F.transform("pieces", lambda p: F.substring_index(p, "=", 1))
    held = rows.withColumn("names", names).select(
        "host", "remote_ip", "names", F.posexplode("pieces").alias("place", "piece"))
    name = F.get("names", F.col("place"))
    value = F.when(F.col("piece").contains("="), F.expr("substr(piece, char_length(substring_index(piece, '=', 1)) + 2)"))
    held = held.select(
        "host", "remote_ip", name.alias("name"), value.alias("value"),
        # A request that repeats a parameter counts once, at its first place.
        (F.array_position("names", name) == F.col("place") + 1).alias("first"))
    return held.groupBy("host", "name").agg(
        _count_if(F.col("first")).alias("requests"),
        F.countDistinct("value").alias("distinct_values"),
        F.countDistinct("remote_ip").alias("clients"),
        F.max(F.length("value")).alias("max_length"),
    )


def site_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per site (all spellings of a host): visits, noise, clients, and the
    days without a visit up to the newest log file."""
    t = LogTables(spark, root)
    rows = typed_requests(spark, root).where(F.col("timestamp").isNotNull() & ~noise.junk_host("host"))
    flagged = noise.flag_noise(rows, t.scanner_addresses, t.monitor_agents)
    is_noise = F.col("is_scanner") | F.col("is_monitor") | F.col("remote_ip").isNull() | F.col("user_agent").isNull()
    visit = lambda column: F.when(~is_noise, F.col(column))
    newest = t.access_requests.agg(F.max("file_hour")).first()[0]
    last_day = F.to_date(F.lit(newest[:8] if newest else None).cast("string"), "yyyyMMdd")
    sites = flagged.groupBy(canonical_host("host").alias("site")).agg(
        F.countDistinct("host").alias("spellings"),
        _count_if(~is_noise).alias("visits"),
        _count_if(is_noise).alias("noise"),
        F.countDistinct(visit("remote_ip")).alias("clients"),
        F.min(visit("timestamp")).alias("first_visit"),
        F.max(visit("timestamp")).alias("last_visit"),
    )
    idle = F.date_diff(last_day, date_of("last_visit"))
    return sites.withColumn("idle_days", F.when(idle < 0, 0).otherwise(idle))


def automated_traffic_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per host and day: requests, those the scanner and monitor lists name,
    and those from addresses that behave like automated clients."""
    t = LogTables(spark, root)
    rows = typed_requests(spark, root).where(F.col("timestamp").isNotNull())
    flagged = noise.flag_noise(rows, t.scanner_addresses, t.monitor_agents)
    # Counts per address first, so that a busy address is a few rows in the join.
    counts = flagged.groupBy("host", date_of("timestamp").alias("date"), "remote_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("is_scanner")).alias("scanner"),
        _count_if(F.col("is_monitor")).alias("monitor"),
        _count_if(F.col("is_scanner") | F.col("is_monitor")).alias("listed"),
    )
    automated = automated_addresses(spark, root).withColumn("automated", F.lit(True))
    sums = counts.join(automated, "remote_ip", "left").groupBy("host", "date").agg(
        *(F.sum(c).alias(c) for c in ("requests", "scanner", "monitor", "listed")),
        F.sum(F.when(F.col("automated"), F.col("requests")).otherwise(0)).alias("flagged"),
        F.sum(F.when(F.col("automated"), F.col("listed")).otherwise(0)).alias("flagged_listed"),
    )
    return sums.withColumn("flagged_share", F.col("flagged") / F.col("requests"))


def anonymised_request_export(spark: SparkSession, root: str, secret: str | None = None,
                              output: str | None = None) -> DataFrame:
    """The typed requests without addresses, e-mails and query strings, as a
    table in ``output`` (default: a new run folder).

    ``client_token`` and ``user_token`` tell clients and users apart. They are
    digests keyed with ``secret``, so only its holder can compute the token of
    a known address. Exports with one secret can be joined; without a secret a
    new random one is used and forgotten.
    """
    digest = hashlib.sha256((secret or secrets.token_hex(32)).encode()).hexdigest()
    # As data of a table with one row: a literal would stand in every plan and event log.
    key = spark.createDataFrame([(digest,)], "_key string")

    def token(kind: str, value: Column) -> Column:
        inner = F.sha2(F.concat("_key", F.lit(f":{kind}:"), value), 256)
        return F.sha2(F.concat("_key", F.lit(":"), inner), 256)

    rows = typed_requests(spark, root).join(F.broadcast(key)).select(
        "file_hour", "timestamp", token("client", F.col("remote_ip")).alias("client_token"),
        token("user", user_email("email")).alias("user_token"),
        "host", "path", "method", "protocol", "status", "request_time", "bytes_sent", "user_agent",
    )
    target = output or run_folder(spark, "anonymised_requests")
    if target is None:
        return rows
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)
