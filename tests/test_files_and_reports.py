"""Hourly CSV files on disk, the CSV report sink and the reports."""

from __future__ import annotations

import csv
import io
import os
from datetime import datetime

from loglens.plans import reports
from loglens.sinks.csv import read_csv_report, write_csv_report
from loglens.sources.files import read_log_files, read_log_lines

# Made-up hourly files: (hour key or file name, lines). Hour 2024020101 has
# no file on purpose; 2024013124 names an hour that does not exist.
FILES = {
    "2024013123.nginx.access.csv": [
        '2024-01-31T23:05:00+08:00,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,1,agent/1,',
        '2024-01-31T23:12:00+08:00,10.0.0.1,erp.example.org,/login,"q=\\"x\\"",POST,HTTP/1.1,302,1,2,"agent/2 (a, b)",ann@example.org',
        '2024-01-31T23:10:00+08:00,192.0.2.97,erp.example.org,/login,,GET,HTTP/1.1,200,0,3,agent/1,',
        '2024-01-31T23:15:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0,4,uptime-probe/1.0,',
        '2024-01-31T23:01:00+08:00,10.0.0.1,,/,,GET,HTTP/1.1,400,0,7,agent/1,',
    ],
    "2024020100.nginx.access.csv": [
        '2024-01-31T23:59:59+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,2,9,agent/1,',
        'not-a-time,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,11,agent/1,',
        '',
        '2024-02-01T00:30:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0.25,14,agent/1,',
    ],
    "2024020102.nginx.access.csv": [
        '2024-02-01T02:00:00+08:00,10.0.0.3,203.0.113.5,/,,GET,HTTP/1.1,200,0,18,agent/1,',
    ],
    "2024020103.nginx.access.csv": [
        '2024-02-01T03:00:00+08:00,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,19,agent/1,',
    ],
    "2024013124.nginx.access.csv": [
        '2024-01-31T23:50:00+08:00,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,20,agent/1,',
    ],
    "2024020100.nginx.access.csv.1": [
        '2024-02-01T00:50:00+08:00,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,21,agent/1,',
    ],
}


def stage(folder: str) -> str:
    root = os.path.join(folder, "archive")
    os.makedirs(root)
    for name, lines in FILES.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    return root


def test_read_log_files_by_range(spark, scratch):
    root = stage(scratch)
    rows = read_log_files(spark, root, "2024013123", "2024020102")
    labels = sorted(r["bytes_sent"] for r in rows.collect())
    assert labels == [1, 2, 3, 4, 7, 9, 11, 18]
    ts = {r["bytes_sent"]: r["timestamp"] for r in rows.collect()}
    assert ts[9] == datetime(2024, 1, 31, 23, 59, 59) and ts[11] is None


def test_read_log_files_prunes_to_range_and_handles_empty(spark, scratch):
    root = stage(scratch)
    assert read_log_files(spark, root, "2024020103", "2024020103").count() == 1
    assert read_log_files(spark, root, "2024020101", "2024020101").count() == 0
    assert read_log_files(spark, root, "2024020104", "2024020102").count() == 0
    names = {r[0] for r in read_log_lines(spark, root).select("file_name").distinct().collect()}
    assert "2024020100.nginx.access.csv.1" not in names


def test_csv_report_dialect_and_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 31, 23, 5), 'a "quoted", value', None, " padded ", 7)],
        "timestamp timestamp_ntz, params string, email string, agent string, n int")
    path = os.path.join(scratch, "out", "report.csv")
    write_csv_report(df, path)
    data = open(path, "rb").read()
    assert data == (b'timestamp,params,email,agent,n\r\n'
                    b'2024-01-31 23:05:00,"a ""quoted"", value",, padded ,7\r\n')
    parsed = list(csv.reader(io.StringIO(data.decode())))
    assert parsed[1] == ["2024-01-31 23:05:00", 'a "quoted", value', "", " padded ", "7"]
    back = read_csv_report(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]
    assert not [p for p in os.listdir(os.path.dirname(path)) if "staging" in p]


def test_csv_report_replaces_earlier_and_writes_header_when_empty(spark, scratch):
    path = os.path.join(scratch, "r.csv")
    df = spark.createDataFrame([(1,), (2,)], "n int")
    write_csv_report(df, path)
    write_csv_report(df.where("n > 5"), path)
    assert open(path, "rb").read() == b"n\r\n"


def test_csv_report_keeps_row_order(spark, scratch):
    from pyspark.sql import functions as F

    path = os.path.join(scratch, "sorted.csv")
    df = spark.range(0, 5000, 1, 8).select((F.col("id") * 7919 % 5000).alias("n"))
    write_csv_report(df, path, order_by=[F.asc("n")])
    values = [int(l) for l in open(path).read().split()[1:]]
    assert values == list(range(5000))


def test_login_audit_publishes_under_fixed_name(spark, tables_root, scratch):
    from loglens.plans.lines import key_bounds
    from loglens.sources.tables import LogTables

    lo, hi = key_bounds(LogTables(spark, tables_root).log_lines)
    first = reports.login_audit_report(spark, tables_root, lo, hi, "finance_logins", scratch).collect()
    again = reports.login_audit_report(spark, tables_root, lo, hi, "finance_logins", scratch).collect()
    folder = os.path.join(scratch, "finance_logins")
    visible = [n for n in os.listdir(folder) if not n.startswith(".")]
    assert visible == [f"finance_logins_{lo}_{hi}.csv"]
    assert first == again
    times = [r["timestamp"] for r in first]
    assert times == sorted(times, key=lambda t: (t is not None, t))
    assert all(r["host"] == "erp.harbourcity.example" and r["path"] == "/finance/AppsLogon"
               for r in first)


def test_count_reports_agree(spark, tables_root, scratch):
    now = datetime(2026, 3, 16, 0, 10)
    hourly = reports.hourly_host_counts_report(spark, tables_root, hours=14 * 24 + 24, now=now,
                                               output=os.path.join(scratch, "h.csv")).collect()
    daily = reports.daily_host_counts_report(spark, tables_root, days=15, now=now,
                                             output=os.path.join(scratch, "d.csv")).collect()
    summed = {}
    for r in hourly:
        summed[(r["date"], r["host"])] = summed.get((r["date"], r["host"]), 0) + r["count"]
    assert summed == {(r["date"], r["host"]): r["request_count"] for r in daily}
    keys = [(r["date"], r["hour"], r["host"]) for r in hourly]
    assert keys == sorted(keys)
    order = [(-r["date"].toordinal(), -r["request_count"], r["host"]) for r in daily]
    assert order == sorted(order)


def test_ip_report_excludes_scanner_and_orders_by_time(spark, tables_root, scratch):
    from loglens.sources.tables import LogTables

    scanner = LogTables(spark, tables_root).scanner_addresses.first()["address"]
    assert reports.ip_requests_report(spark, tables_root, ip=scanner,
                                      output=os.path.join(scratch, "s.csv")).count() == 0
    rows = reports.ip_requests_report(spark, tables_root, output=os.path.join(scratch, "i.csv")).collect()
    keys = [tuple((v is not None, v) for v in r) for r in rows]
    assert keys == sorted(keys)


def test_large_extract_as_ordered_part_files(spark, scratch):
    from pyspark.sql import functions as F

    path = os.path.join(scratch, "parts")
    df = spark.range(0, 3000, 1, 6).select((F.col("id") * 7 % 3000).alias("n"))
    # small data: keep AQE from merging the sorted ranges into one part
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv_report(df, path, order_by=[F.asc("n")], single_file=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    assert len(parts) > 1
    values = []
    for p in parts:
        lines = open(os.path.join(path, p)).read().split()
        assert lines[0] == "n"
        values += [int(v) for v in lines[1:]]
    assert values == list(range(3000))


def test_publish_login_audit_returns_its_path(spark, tables_root, scratch):
    path = reports.publish_login_audit(spark, tables_root, "2026030300", "2026030323",
                                       "payroll_logins", scratch)
    assert path == os.path.join(scratch, "payroll_logins", "payroll_logins_2026030300_2026030323.csv")
    assert open(path, "rb").read().startswith(b"timestamp,remote_ip,host,path,")


def test_reports_from_raw_hourly_files_equal_reports_from_the_table(spark, tables_root, scratch):
    from loglens.sources.tables import LogTables

    archive = os.path.join(scratch, "archive-files")
    os.makedirs(archive)
    by_file: dict[str, list[str]] = {}
    for r in LogTables(spark, tables_root).log_lines.orderBy("line_id").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    for name, lines in by_file.items():
        with open(os.path.join(archive, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    now = datetime(2026, 3, 16, 0, 0)
    cases = [
        lambda **kw: reports.host_requests_report(spark, tables_root, **kw),
        lambda **kw: reports.ip_requests_report(spark, tables_root, **kw),
        lambda **kw: reports.hourly_host_counts_report(spark, tables_root, hours=400, now=now, **kw),
        lambda **kw: reports.daily_host_counts_report(spark, tables_root, days=16, now=now, **kw),
    ]
    for i, run in enumerate(cases):
        from_table = rows_of_list(run(output=os.path.join(scratch, f"t{i}.csv")))
        from_files = rows_of_list(run(output=os.path.join(scratch, f"f{i}.csv"), archive=archive))
        assert from_files == from_table and from_table
    audit_t = reports.login_audit_report(spark, tables_root, "2026030200", "2026031523", "payroll_logins",
                                         os.path.join(scratch, "pt")).collect()
    audit_f = reports.login_audit_report(spark, tables_root, "2026030200", "2026031523", "payroll_logins",
                                         os.path.join(scratch, "pf"), archive=archive).collect()
    assert audit_f == audit_t and audit_t


def rows_of_list(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())
