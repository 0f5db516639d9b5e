"""Jobs whose result SQL cannot state exactly: checked against brute-force
versions, bounds, or held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from loglens.operators.components import bipartite_components
from loglens.operators.sessions import sessions
from loglens.plans import analytics, models, requests
from loglens.sources.tables import LogTables


@pytest.fixture(scope="module")
def clean(spark, tables_root):
    return requests.clean_requests(spark, tables_root).withColumn("date", F.to_date("timestamp")).cache()


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("ip", a))] = find(("user", b))
    groups = defaultdict(set)
    for a, _ in edges:
        groups[find(("ip", a))].add(a)
    return {ip: (min(g), len(g)) for g in groups.values() for ip in g}


def test_components_on_a_long_chain(spark):
    # a chain a0 - u0 - a1 - u1 - ... needs many propagation rounds
    n = 40
    edges = [(f"a{i:03d}", f"u{i}") for i in range(n)] + [(f"a{i + 1:03d}", f"u{i}") for i in range(n)]
    df = spark.createDataFrame(edges, "ip string, user string")
    got = {r[0]: r[1] for r in bipartite_components(df, "ip", "user").collect()}
    assert set(got.values()) == {"a000"} and len(got) == n + 1


def test_sessions_with_one_hot_client_across_buckets(spark):
    t0 = datetime(2026, 3, 2, 0, 0, 0)
    # Made-up traffic: one busy client with gaps of exactly 1800 s (same
    # session) and 1801 s (new session), repeats and bucket crossings.
    offsets = [0, 0, 5, 1805, 3605, 5406, 5406, 7206, 9007, 100000, 100000, 101800]
    rows = [("hot", t0 + timedelta(seconds=s), f"h{i % 3}.x") for i, s in enumerate(offsets)]
    rows += [("cold", t0 + timedelta(seconds=s), "a.x") for s in (10, 4000)]
    df = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, host string")
    got = sorted(tuple(r) for r in sessions(df, "ip", "ts", 1800, "host").collect())
    want = []
    for ip in ("cold", "hot"):
        times = sorted((r[1], r[2]) for r in rows if r[0] == ip)
        cur = [times[0]]
        for prev, now in zip(times, times[1:]):
            if (now[0] - prev[0]).total_seconds() > 1800:
                want.append((ip, cur[0][0], cur[-1][0], len(cur), len({h for _, h in cur})))
                cur = []
            cur.append(now)
        want.append((ip, cur[0][0], cur[-1][0], len(cur), len({h for _, h in cur})))
    assert got == sorted(want)


def test_sample_sizes_and_membership(spark, tables_root, clean):
    sample = analytics.sample_requests_per_host_daily(spark, tables_root, size=5)
    got = Counter((r["timestamp"].date(), r["host"]) for r in sample.collect())
    sizes = Counter((r[0], r[1]) for r in clean.select("date", "host").collect())
    assert got == Counter({k: min(n, 5) for k, n in sizes.items()})
    cols = ["file_hour", "timestamp", "remote_ip", "host", "path", "params", "method", "protocol",
            "status", "request_time", "bytes_sent", "user_agent", "email"]
    assert sample.select(*cols).exceptAll(clean.select(*cols)).count() == 0


def test_approx_distinct_within_five_percent(spark, tables_root):
    approx = {(r["date"], r["host"]): (r["requests"], r["clients_estimate"])
              for r in analytics.approx_distinct_clients_host_daily(spark, tables_root).collect()}
    exact = {(r["date"], r["host"]): (r["requests"], r["clients"])
             for r in analytics.distinct_clients_per_host_daily(spark, tables_root).collect()}
    assert approx.keys() == exact.keys()
    for k, (req, est) in approx.items():
        assert req == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1]


def test_approx_quantiles_rank_bound(spark, tables_root, clean):
    values = defaultdict(list)
    for r in clean.select("date", "host", "request_time").collect():
        if r[2] is not None:
            values[(r[0], r[1])].append(r[2])
    for r in analytics.approx_request_time_quantiles(spark, tables_root).collect():
        v = sorted(values.get((r["date"], r["host"]), []))
        n = len(v)
        assert r["n"] == n
        for p, q in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            if n == 0:
                assert q is None
                continue
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, tables_root, clean):
    per_day = defaultdict(Counter)
    for d, ip in clean.select("date", "remote_ip").collect():
        per_day[d][ip] += 1
    got = {(r["date"], r["remote_ip"]): r for r in analytics.heavy_hitter_clients_daily(spark, tables_root).collect()}
    for d, c in per_day.items():
        n = sum(c.values())
        for ip, k in c.items():
            if k >= 0.01 * n:
                assert (d, ip) in got
            if k < 0.005 * n:
                assert (d, ip) not in got
    for (d, ip), r in got.items():
        n = sum(per_day[d].values())
        assert r["day_total"] == n and abs(r["est_count"] - per_day[d][ip]) <= 0.001 * n


def test_forecast_is_the_seasonal_mean(spark, tables_root):
    dense = rows_of(analytics.hourly_counts_dense(spark, tables_root))
    # The newest day with all its log files; single requests may be stamped later.
    newest = max(r[0] for r in LogTables(spark, tables_root).access_requests.select("file_hour").distinct().collect() if r[0])
    last = datetime.strptime(newest[:8], "%Y%m%d").date() - timedelta(days=0 if newest[8:] == "23" else 1)
    hist = defaultdict(list)
    for host, h, c in dense:
        if last - timedelta(days=7) < h.date() <= last:
            hist[(host, h.hour)].append(c)
    got = {(r["host"], r["hour_start"]): r["forecast"]
           for r in models.hourly_volume_forecast(spark, tables_root).collect()}
    next_day = datetime(last.year, last.month, last.day) + timedelta(days=1)
    want = {(host, next_day + timedelta(hours=h)): sum(v) / len(v) for (host, h), v in hist.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_classifier_separates_held_out_clients(spark, tables_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from loglens.sources.tables import LogTables

    clients = models.labelled_clients(LogTables(spark, tables_root)).cache()
    # hold out every third client by a hash of its key (both classes)
    fold = F.abs(F.hash("remote_ip", "user_agent")) % 3
    train, test = clients.where(fold != 0), clients.where(fold == 0)
    if test.where("label = 1").count() == 0 or train.where("label = 1").count() == 0:
        pytest.skip("too few listed clients to hold some out")
    model = models.train_classifier(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    assert auc > 0.9
