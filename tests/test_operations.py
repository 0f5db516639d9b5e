"""Run bookkeeping, catch-up and re-runnable incremental loads."""

from __future__ import annotations

import os
from loglens.plans import lines, requests


def _small_archive(spark, folder, files):
    """A folder of tables with these lines per hour key; 10.9.9.9 is a listed scanner."""
    rows = [(i, f"{key}.nginx.access.csv", line) for key, texts in files.items() for i, line in enumerate(texts)]
    spark.createDataFrame(rows, "line_id long, file_name string, line string").write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame([("10.9.9.9",)], "address string").write.parquet(f"{folder}/scanner_addresses.parquet")
    spark.createDataFrame([("probe",)], "user_agent string").write.parquet(f"{folder}/monitor_agents.parquet")
    return folder


def _line(hour, ip="10.0.0.1"):
    return f"2026-03-02T{hour}:00:01Z,{ip},a.example,/,,GET,HTTP/1.1,200,1,10,browser,"


def test_hourly_report_equals_daily_summed(spark, tables_root):
    hourly = requests.hourly_host_counts(spark, tables_root).collect()
    daily = requests.daily_host_counts(spark, tables_root).collect()
    summed = {}
    for r in hourly:
        summed[(r["date"], r["host"])] = summed.get((r["date"], r["host"]), 0) + r["count"]
    assert summed == {(r["date"], r["host"]): r["request_count"] for r in daily}
