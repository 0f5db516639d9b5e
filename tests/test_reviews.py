"""Reviews of the logs on small made-up tables and on the given ones."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from loglens.plans import reviews

COLUMNS = ("file_hour string, timestamp string, remote_ip string, host string, path string, params string, method string, "
           "protocol string, status int, request_time int, bytes_sent int, user_agent string, email string")


def request(file_hour="2026030207", timestamp="2026-03-02T07:15:00Z", remote_ip="10.0.0.1", host="a.x", params=None,
            user_agent="agent", email=None):
    return (file_hour, timestamp, remote_ip, host, "/", params, "GET", "HTTP/1.1", 200, 1, 1, user_agent, email)


@pytest.fixture()
def tables(spark, scratch):
    def write(rows, scanners=(("6.6.6.6", "probe"),), monitors=(("Up/1", "up"),)):
        spark.createDataFrame(list(rows), COLUMNS).write.parquet(f"{scratch}/access_requests.parquet")
        spark.createDataFrame(list(scanners), "address string, tool string").write.parquet(f"{scratch}/scanner_addresses.parquet")
        spark.createDataFrame(list(monitors), "user_agent string, tool string").write.parquet(f"{scratch}/monitor_agents.parquet")
        return scratch
    return write


def test_noise_list_check(spark, tables):
    root = tables(
        [request(user_agent="Up/1"), request(user_agent=" up/1", file_hour="2026030209"), request(remote_ip=None)],
        monitors=[("Up/1", "up"), ("Idle/2", "idle"), (None, "none")])
    got = {(r["list"], r["entry"]): tuple(r)[2:] for r in reviews.noise_list_check(spark, root).collect()}
    assert got == {("scanner", "6.6.6.6"): ("probe", 0, 0, None), ("monitor", "Up/1"): ("up", 1, 1, "2026030209"),
                   ("monitor", "Idle/2"): ("idle", 0, 0, None), ("monitor", None): ("none", 0, 0, None)}


def test_query_parameter_usage(spark, tables):
    root = tables([request(params="a=1&a=22&&b&=x=y"), request(params="a=1", remote_ip="10.0.0.2"), request(params="")])
    got = {tuple(r) for r in reviews.query_parameter_usage(spark, root).collect()}
    assert got == {("a.x", "a", 2, 2, 2, 2), ("a.x", "b", 1, 0, 1, None), ("a.x", "", 1, 1, 1, 3)}


def test_site_inventory(spark, tables):
    root = tables([request(), request(host="A.x."), request(host="b.x", remote_ip="6.6.6.6"), request(host="local"),
                   request(file_hour="2026030500", timestamp="-")])
    got = {r["site"]: (r["spellings"], r["visits"], r["noise"], r["clients"], r["idle_days"])
           for r in reviews.site_inventory(spark, root).collect()}
    assert got == {"a.x": (2, 2, 0, 1, 3), "b.x": (1, 0, 1, 0, None)}


def test_anonymised_export(spark, tables):
    root = tables([request(email=" Ann@x.y "), request(email="ann@x.y", remote_ip="10.0.0.2"), request(email=" ", remote_ip=None)])
    tokens = lambda secret: sorted(((r["client_token"] or "", r["user_token"] or "") for r in reviews.anonymised_request_export(spark, root, secret).collect()))
    first = tokens("s1")
    assert first == tokens("s1") and not {t for r in first for t in r if t} & {t for r in tokens("s2") for t in r}
    assert first[0] == ("", "") and first[1][0] != first[2][0] and first[1][1] == first[2][1]
    assert tokens(None) != tokens(None)


def test_automated_traffic_share(spark):
    rows = reviews.automated_traffic_share_daily(spark, str(data_dir() / "sf0.01"))
    total = rows.groupBy().sum("requests", "listed", "flagged", "flagged_listed").first()
    requests, listed, flagged, both = total
    assert both >= 0.8 * listed and flagged - both <= 0.2 * (requests - listed)


def test_nothing_is_automated_without_listed_traffic(spark, tables):
    root = tables([request(), request(remote_ip="10.0.0.2")])
    assert [r["flagged"] for r in reviews.automated_traffic_share_daily(spark, root).collect()] == [0]


def test_the_token_key_is_in_no_plan_or_event_log(tables, scratch):
    """A session of its own, as the event log must be on from the start."""
    import glob
    import hashlib
    import subprocess
    import sys
    from pathlib import Path

    root = tables([request(email="ann@x.y"), request(remote_ip="10.0.0.2")])
    secret = "made up for this test"
    os.makedirs(f"{scratch}/events")
    code = f"""
from pyspark.sql import SparkSession
from loglens.plans import reviews
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.dir", "file://{scratch}/events").getOrCreate())
out = reviews.anonymised_request_export(spark, {root!r}, {secret!r}, "{scratch}/export")
assert out.count() == 2
print(out._jdf.queryExecution().toString())
spark.stop()
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True, timeout=300)
    logs = [p for p in glob.glob(f"{scratch}/events/**", recursive=True) if os.path.isfile(p)]
    text = run.stdout + "".join(open(p, encoding="utf-8", errors="replace").read() for p in logs)
    assert "sha2" in text and hashlib.sha256(secret.encode()).hexdigest() not in text and secret not in text


def test_one_wrong_year_is_harmless(spark, tables):
    from datetime import datetime

    from loglens.plans import analytics, models

    days = [request(f"202603{d:02}07", f"2026-03-{d:02}T07:15:00Z") for d in range(2, 12) for _ in range(2)]
    last = request("2026031123", "2026-03-11T23:15:00Z", host="b.x")
    errors = [(*r[:8], 500, *r[9:]) for r in [request("2026030409", "2026-03-04T09:15:00Z")] * 12]
    root = tables([*days, last, *errors, request("2026030207", "9999-12-31T23:15:00Z"), request("2026030207", "0001-01-01T00:15:00Z", host="b.x")])
    forecast = {(r["host"], r["hour_start"]): r["forecast"] for r in models.hourly_volume_forecast(spark, root).collect()}
    assert len(forecast) == 48 and forecast["a.x", datetime(2026, 3, 12, 7)] == 2.0
    assert [(r["host"], r["errors"]) for r in analytics.error_spike_hours(spark, root).collect()] == [("a.x", 12)]
