"""Jobs on a few rows with results written out by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loglens.plans import analytics, models, requests
from loglens.sinks.csv import write_csv_report

REQUESTS = ("file_hour string, timestamp string, remote_ip string, host string, path string, params string, method string, protocol string,"
            " status int, request_time int, bytes_sent int, user_agent string, email string")


def _tables(spark, folder, rows):
    full = [(h, t, ip, host, "/", None, "GET", "HTTP/1.1", status, 1, 1, agent, None) for h, t, ip, host, status, agent in rows]
    spark.createDataFrame(full, REQUESTS).write.parquet(f"{folder}/access_requests.parquet")
    spark.createDataFrame([("probe", "monitor")], "user_agent string, tool string").write.parquet(f"{folder}/monitor_agents.parquet")
    spark.createDataFrame([], "address string, tool string, note string").write.parquet(f"{folder}/scanner_addresses.parquet")
    return folder


def test_longest_failure_streak(spark, scratch):
    checks = [("00:01", 500), ("00:02", 200), ("00:03", None), ("00:04", 404), ("00:04", 200), ("00:05", 500), ("00:06", 500)]
    rows = [("2026030200", f"2026-03-02T{t}:00+08:00", "10.0.0.1", "a.example", status, "probe") for t, status in checks]
    rows += [("2026030200", "2026-03-02T00:00:00Z", "10.0.0.1", None, 200, "probe"), ("2026030200", "2026-03-02T00:00:00Z", "10.0.0.1", "a.example", 500, "other")]
    got = {r["host"]: tuple(r)[2:] for r in requests.host_failure_streaks_daily(spark, _tables(spark, scratch, rows)).collect()}
    at = lambda m: datetime(2026, 3, 2, 0, m)
    assert got == {"a.example": (7, 5, 2, at(3), at(4)), None: (1, 0, 0, None, None)}


def test_distinct_client_estimates_of_small_groups(spark, scratch):
    rows = spark.range(400_000).select(
        F.lit("2026030200").alias("file_hour"), F.lit("2026-03-02T00:00:00Z").alias("timestamp"), F.concat(F.lit("c"), "id").alias("remote_ip"),
        F.concat(F.lit("h."), (F.col("id") % 20_000).cast("string")).alias("host"), F.lit("agent").alias("user_agent"))
    _tables(spark, scratch, [("2026030200", "-", "x", "x", 1, "x")])
    full = spark.read.parquet(f"{scratch}/access_requests.parquet").limit(0).unionByName(rows, allowMissingColumns=True)
    full.write.mode("overwrite").parquet(f"{scratch}/many/access_requests.parquet")
    for name in ("monitor_agents", "scanner_addresses"):
        spark.read.parquet(f"{scratch}/{name}.parquet").write.parquet(f"{scratch}/many/{name}.parquet")
    estimates = analytics.approx_distinct_clients_host_daily(spark, f"{scratch}/many")
    assert estimates.count() == 20_000
    assert estimates.where(F.abs(F.col("clients_estimate") - 20) > 1).count() == 0


def test_forecast_is_for_the_day_after_the_last_complete_one(spark, scratch):
    rows = [("2026030223", f"2026-03-02T{h:02}:00:00Z", "10.0.0.1", "a.example", 200, "x") for h in range(24)]
    rows.append(("2026030223", "2026-03-03T00:00:01Z", "10.0.0.1", "a.example", 200, "x"))  # stamped ahead of its file
    days = models.hourly_volume_forecast(spark, _tables(spark, scratch, rows)).select(F.to_date("hour_start")).distinct().collect()
    assert [r[0] for r in days] == [datetime(2026, 3, 3).date()]


def test_report_is_sorted_in_its_one_partition(spark, scratch):
    path = write_csv_report(spark.range(5000).repartition(9), f"{scratch}/r.csv", order_by=[F.desc("id")])
    with open(path, newline="") as f:
        assert f.read().split("\r\n") == ["id", *map(str, range(4999, -1, -1)), ""]
