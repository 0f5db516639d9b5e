"""Single steps, sorts and the host report on a small archive written by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from loglens.plans import reports, steps

# Log lines made up for these tests.
FILES = {
    "2026030207.nginx.access.csv": [
        "2026-03-02T07:10:00+08:00,10.0.0.1,a.example,/,q=1,GET,HTTP/1.1,200,5,100,browser,ann@a.example",
        "",
        "2026-03-02T07:05:00+08:00,10.0.0.2,b.example,/x,,GET,HTTP/1.1,404,0.253,100,browser,",
        "2026-03-02T07:00:00+08:00,10.9.9.9,a.example,/scan,,GET,HTTP/1.1,200,5,100,browser,",
    ],
    "2026030208.nginx.access.csv": ['-,10.0.0.1,a.example,"/a,\\"b\\"",,GET,HTTP/1.1,200,5,100,browser,', "too,few,fields"],
    "2026030307.nginx.access.csv": [
        "2026-03-03T07:00:00+08:00,10.0.0.3,b.example,/,,GET,HTTP/1.1,200,5,100,browser,",
        "2026-03-02T07:59:00+08:00,10.0.0.3,A.example,/late,,GET,HTTP/1.1,200,5,100,probe,",
        "2026-03-02T07:59:00+08:00,10.0.0.3,a.example,/late,,GET,HTTP/1.1,200,5,100,browser,",
    ],
    "2026030224.nginx.access.csv": ["2026-03-02T23:00:00+08:00,10.0.0.3,no-such-hour.example,/,,GET,HTTP/1.1,200,5,100,browser,"],
}
FIELDS = ("timestamp", "remote_ip", "host", "path", "params", "method", "protocol", "status", "request_time", "bytes_sent", "user_agent", "email")


@pytest.fixture()
def archive(spark, scratch):
    lines = [(name, line) for name, lines in FILES.items() for line in lines]
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    table([(i, *row) for i, row in enumerate(lines)], "line_id long, file_name string, line string", "log_lines")
    table([("10.9.9.9",)], "address string", "scanner_addresses")
    table([("probe",)], "user_agent string", "monitor_agents")
    table([("x_logins", "a.example", "/"), ("y_logins", "b.example", "/")], "report_name string, host string, path string", "audited_endpoints")
    requests = [(*(k,), *(x or None for x in row)) for k, row in [
        ("2026030207", ["2026-03-02T07:10:00Z", "10.0.0.1", "b.x", "/2"]), ("2026030207", ["2026-03-02T07:05:00Z", "10.0.0.1", "b.x", "/1"]),
        ("2026030208", ["-", "10.0.0.2", "a.x", "/3"]), ("2026030208", ["2026-03-02T08:05:00Z", "10.0.0.1", "a.x", "/4"]),
        ("2026030307", ["2026-03-03T07:05:00Z", "10.0.0.1", "a.x", "/5"]), ("2026030307", ["2026-03-02T07:05:00Z", "10.0.0.1", "a.x", "/1"]),
    ]]
    columns = "file_hour string, timestamp string, remote_ip string, host string, path string"
    df = spark.createDataFrame(requests, columns).selectExpr(
        "*", "'' params", "'GET' method", "'HTTP/1.1' protocol", "200 status", "1 request_time", "1 bytes_sent", "'browser' user_agent", "cast(null as string) email")
    df.write.parquet(f"{scratch}/access_requests.parquet")
    runs = "run_id long, report string, range_start string, range_end string, argument string, started_at timestamp, finished_at timestamp, status string"
    table([], runs, "report_runs")
    return scratch


def fields(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)


def test_scan_reads_every_line_and_nulls_what_it_cannot_read(spark, archive):
    rows = steps.scan_csv(spark, archive).collect()
    found = {(r["file_hour"], r["path"]): r for r in rows}
    assert len(rows) == 8 and {k[0] for k in found} == {"2026030207", "2026030208", "2026030307"}
    first = found["2026030207", "/"]
    assert tuple(first[c] for c in FIELDS) == ("2026-03-02T07:10:00+08:00", "10.0.0.1", "a.example", "/", "q=1", "GET", "HTTP/1.1", 200, 5, 100, "browser", "ann@a.example")
    assert found["2026030207", "/x"]["request_time"] is None and found["2026030207", "/x"]["status"] == 404
    assert ("2026030208", '/a,"b"') in found


def test_scan_drops_malformed_lines(spark, archive):
    assert fields(steps.scan_drop_malformed(spark, archive), "file_hour", "path") == sorted([
        ("2026030207", "/"), ("2026030207", "/scan"), ("2026030208", '/a,"b"'), ("2026030307", "/"), ("2026030307", "/late"), ("2026030307", "/late")], key=str)


def test_lookbacks_take_whole_files(spark, archive):
    hours = lambda df: sorted({r["file_hour"] for r in df.collect()})
    assert hours(steps.scan_lookback_hours(spark, archive, 1, datetime(2026, 3, 2, 8, 59))) == ["2026030207"]
    assert hours(steps.scan_lookback_hours(spark, archive, 2, datetime(2026, 3, 2, 9, 0))) == ["2026030207", "2026030208"]
    assert hours(steps.scan_lookback_hours(spark, archive, 1)) == ["2026030307"]
    assert hours(steps.scan_lookback_days(spark, archive, 1, date(2026, 3, 3))) == ["2026030207", "2026030208"]
    assert hours(steps.scan_lookback_days(spark, archive, 1, now=datetime(2026, 3, 3, 8, 30))) == ["2026030208", "2026030307"]


def test_sorts(spark, archive):
    by_time = [(str(r["timestamp"]), r["host"], r["path"]) for r in steps.sort_by_time(spark, archive).collect()]
    assert by_time == [
        ("None", "a.x", "/3"), ("2026-03-02 07:05:00", "a.x", "/1"), ("2026-03-02 07:05:00", "b.x", "/1"),
        ("2026-03-02 07:10:00", "b.x", "/2"), ("2026-03-02 08:05:00", "a.x", "/4"), ("2026-03-03 07:05:00", "a.x", "/5")]
    hourly = [(r["date"].day, r["hour"], r["host"], r["count"]) for r in steps.sort_hourly_counts(spark, archive).collect()]
    assert hourly == [(2, 7, "a.x", 1), (2, 7, "b.x", 2), (2, 8, "a.x", 1), (3, 7, "a.x", 1)]
    daily = [(r["date"].day, r["host"], r["request_count"]) for r in steps.sort_daily_counts(spark, archive).collect()]
    assert daily == [(3, "a.x", 1), (2, "a.x", 2), (2, "b.x", 2)]


def test_host_report_holds_the_exact_host_without_noise(spark, archive):
    report = reports.host_requests_report(spark, archive, host="a.example", output=f"{archive}/host.csv")
    assert fields(report, "timestamp", "path") == sorted([
        (datetime(2026, 3, 2, 7, 10), "/"), (None, '/a,"b"'), (datetime(2026, 3, 2, 7, 59), "/late")], key=str)
    first_day = reports.host_requests_report(spark, archive, "2026030200", "2026030207", "a.example", f"{archive}/day.csv")
    assert fields(first_day, "path") == [("/",)]


def test_ranges_of_raw_files_come_from_the_listing(spark, archive):
    from loglens.plans.lines import key_bounds
    from loglens.sources.files import list_log_files

    folder = os.path.join(archive, "files")
    os.makedirs(folder)
    for name in FILES:
        with open(os.path.join(folder, name), "w") as f:
            f.write("not a log line")
    files = list_log_files(spark, folder)
    assert "content" not in files._jdf.queryExecution().executedPlan().toString()
    assert fields(files, "file_name") == [(n,) for n in sorted(FILES)]
    assert key_bounds(files) == ("2026030207", "2026030307")
