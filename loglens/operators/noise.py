"""Noise and junk-host rules.

Noise is traffic of the listed vulnerability scanners (by exact address)
and uptime monitors (by exact user agent), plus requests with no address
or no agent: an exclusion written as ``!=`` never keeps a NULL, and the
reports rely on that. Matching is exact text - a listed address with a
stray space or a monitor agent in other case matches nothing. An empty
list therefore removes only the NULL rows.

Junk hosts are those the count reports cannot attribute to a site: NULL
or without a dot (``localhost``, ``_``). An IPv4 literal, a port or a
trailing dot keeps a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import wall_clock_timestamp
from loglens.operators.lookup import bounded_broadcast, distinct_values


def typed(requests: DataFrame) -> DataFrame:
    """Requests with the logged timestamp text replaced by wall-clock time;
    all other columns and their order unchanged."""
    return requests.withColumn("timestamp", wall_clock_timestamp("timestamp"))


def junk_host(host: Column | str = "host") -> Column:
    h = F.col(host) if isinstance(host, str) else host
    return h.isNull() | ~h.contains(".")


def exclude_noise(requests: DataFrame, scanner_addresses: DataFrame,
                  monitor_agents: DataFrame) -> DataFrame:
    """Drop scanner and monitor traffic and rows with no address or agent.

    The lists are anti-joined (broadcast when within the size bound), so the
    work stays in one pipelined stage over the requests.
    """
    scanners = bounded_broadcast(distinct_values(scanner_addresses, "address", "_scanner"))
    monitors = bounded_broadcast(distinct_values(monitor_agents, "user_agent", "_monitor"))
    kept = requests.where(F.col("remote_ip").isNotNull() & F.col("user_agent").isNotNull())
    kept = kept.join(scanners, kept["remote_ip"] == scanners["_scanner"], "left_anti")
    return kept.join(monitors, kept["user_agent"] == monitors["_monitor"], "left_anti")


def exclude_junk_hosts(requests: DataFrame) -> DataFrame:
    return requests.where(~junk_host("host"))


def exclude_noise_and_junk_hosts(requests: DataFrame, scanner_addresses: DataFrame,
                                 monitor_agents: DataFrame) -> DataFrame:
    # The host test is a plain filter; applying it first lets it reach the scan.
    return exclude_noise(exclude_junk_hosts(requests), scanner_addresses, monitor_agents)


def clean_requests(requests: DataFrame, scanner_addresses: DataFrame,
                   monitor_agents: DataFrame) -> DataFrame:
    """The requests the count reports count: typed time, no noise, no junk
    host, and a time that parsed."""
    t = typed(requests).where(F.col("timestamp").isNotNull())
    return exclude_noise_and_junk_hosts(t, scanner_addresses, monitor_agents)


def flag_noise(requests: DataFrame, scanner_addresses: DataFrame,
               monitor_agents: DataFrame) -> DataFrame:
    """Add boolean ``is_scanner`` and ``is_monitor`` columns instead of
    dropping rows (left joins against the de-duplicated lists)."""
    scanners = bounded_broadcast(
        distinct_values(scanner_addresses, "address", "_scanner").withColumn("is_scanner", F.lit(True))
    )
    monitors = bounded_broadcast(
        distinct_values(monitor_agents, "user_agent", "_monitor").withColumn("is_monitor", F.lit(True))
    )
    out = requests.join(scanners, requests["remote_ip"] == scanners["_scanner"], "left")
    out = out.join(monitors, out["user_agent"] == monitors["_monitor"], "left")
    return (
        out.drop("_scanner", "_monitor")
        .withColumn("is_scanner", F.coalesce("is_scanner", F.lit(False)))
        .withColumn("is_monitor", F.coalesce("is_monitor", F.lit(False)))
    )
