"""Physical-plan properties: no Python in the hot path, filters and column
pruning at the scan, partial limits before the shuffle for top-k."""

from __future__ import annotations

import pytest

from conftest import data_dir
from loglens.plans import analytics, lines, reports, requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


@pytest.mark.parametrize("job", [
    requests.typed_requests, requests.hourly_host_counts, requests.daily_host_counts,
    requests.endpoint_audit_all, requests.noise_traffic_summary, lines.load_access_log,
    lines.parse_log_lines_lenient, analytics.client_sessions, analytics.top_paths_per_host,
    analytics.request_time_percentiles_host_daily, analytics.sample_requests_per_host_daily,
    analytics.rolling_24h_host_counts, analytics.ipv4_subnet_daily_counts,
], ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, root, job):
    plan = physical(job(spark, root))
    assert not any(n in plan for n in PYTHON_NODES)


def test_hour_range_reaches_the_scan(spark, root):
    plan = physical(requests.hour_range_extract(spark, root, "2026030300", "2026030323"))
    assert "PushedFilters: [IsNotNull(file_hour), GreaterThanOrEqual(file_hour,2026030300)" in plan
    plan = physical(lines.load_access_log(spark, root, "2026030300", "2026030323", write=False))
    assert "GreaterThanOrEqual(file_name,2026030300)" in plan


def test_counts_read_only_the_columns_they_need(spark, root):
    plan = physical(requests.hourly_host_counts(spark, root))
    scan = [l for l in plan.split("\n") if "access_requests" in l][0]
    assert "ReadSchema: struct<timestamp:string,remote_ip:string,host:string,user_agent:string>" in scan


@pytest.mark.parametrize("job", [analytics.top_paths_per_host, analytics.top_clients_per_host_daily,
                                 analytics.slowest_requests_per_host_daily,
                                 analytics.sample_requests_per_host_daily],
                         ids=lambda j: j.__name__)
def test_top_k_limits_before_the_shuffle(spark, root, job):
    df = job(spark, root)
    df.collect()
    plan = physical(df)
    assert plan.count("WindowGroupLimit") >= 2


def test_lookup_lists_are_broadcast(spark, root):
    plan = physical(requests.exclude_noise(spark, root))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_report_scan_is_not_a_single_task(spark, root):
    # the single output file must not turn the scan and filter into one task
    df = reports.ip_requests_report(spark, root, output=None)
    assert "Coalesce 1" not in physical(df)


def test_single_file_write_keeps_the_scan_parallel(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from loglens.sinks.csv import write_csv_report

    df = spark.range(0, 4000, 1, 4).where(F.col("id") % 3 == 0)
    sc = spark.sparkContext
    sc.setJobGroup("single-file-report", "single-file-report")
    try:
        write_csv_report(df, os.path.join(scratch, "r.csv"))
    finally:
        sc.setJobGroup("", "")
    tracker = sc.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks
             for j in tracker.getJobIdsForGroup("single-file-report")
             for s in tracker.getJobInfo(j).stageIds if tracker.getStageInfo(s)]
    # the scan and filter ran as four tasks; only the writer is single
    assert max(tasks) == 4


def test_sample_sorts_only_small_keys(spark, root):
    plan = physical(analytics.sample_requests_per_host_daily(spark, root))
    assert plan.index("WindowGroupLimit") < plan.index("_below")


def test_summary_copies_no_visitor_for_its_subtotals(spark, root, monkeypatch):
    monkeypatch.setattr(reports, "_publish", lambda levels, *_: levels)
    plan = physical(reports.traffic_summary_report(spark, root, output="unused"))
    expanded = [line for line in plan.split("\n") if "Expand" in line]
    assert expanded and not any("remote_ip" in line or "name#" in line for line in expanded)
