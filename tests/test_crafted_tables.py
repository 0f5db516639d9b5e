"""All SQL-checked jobs on a small table folder the test builds itself.

All rows are made up for the test. They put signal where the regular test
tables have none - bursts of refused logins, an hour of server errors -
and add odd values: IPv4 text with leading zeros or out of range, IPv6,
host spellings with case, port and trailing dot, e-mails with outer
spaces, NULLs in every column, repeated rows, late and early rows, and a
scanner listed with a stray space.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import duck

ENDPOINTS = [("finance_logins", "erp.city.example", "/finance/Logon"),
             ("hr_logins", "hr.city.example", "/login")]
SCANNERS = [("198.51.100.23", "Sweep", None), ("192.0.2.77 ", "Audit", "stray space"),
            ("2001:db8::5", "Audit", None)]
MONITORS = [("Probe/1.0 (uptime)", "Probe"), ("kube-probe/1.29", "k8s")]
HOSTS = ["www.city.example", "WWW.city.example", "www.city.example.", "www.city.example:443",
         "erp.city.example", "hr.city.example", "maps.city.example", "localhost", "_", None,
         "203.0.113.5"]
IPS = ["10.0.0.1", "10.0.0.2", "010.000.001.002", "10.0.1.2", "256.1.1.1", "1.2.3",
       "2001:db8::1", "-", "unknown", None, "198.51.100.23", "192.0.2.77", "10.255.0.1"]
AGENTS = ["Mozilla/5.0", "curl/8", "Probe/1.0 (uptime)", "probe/1.0 (uptime)", "kube-probe/1.29",
          None, "-"]
EMAILS = [None, None, "ann@city.example", " Ann@City.example", "bob@city.example ", "",
          "carl@city.example"]


def stamp(t: datetime, style: int) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return [base + "+08:00", base + "Z", base.replace("T", " ") + "+08:00",
            base + ".250+08:00", base + "+0800", base[:16]][style]


def build_requests(rng: random.Random) -> list[dict]:
    t0 = datetime(2026, 3, 7, 0, 0, 0)
    rows = []
    for i in range(3000):
        t = t0 + timedelta(seconds=rng.randrange(0, 3 * 86400))
        ep = rng.random() < 0.2
        host, path = (ENDPOINTS[rng.randrange(2)][1:] if ep else
                      (rng.choice(HOSTS), rng.choice(["/", "/a", "/A", "/login/", "/finance/logon",
                                                      "/finance/Logon/", "/finance/Logon?x=1", None])))
        style = rng.randrange(6)
        text = stamp(t, style)
        if rng.random() < 0.03:
            text = rng.choice(["-", "07/Mar/2026:10:00:00 +0800", "2026-03-07T24:00:00+08:00", None])
        late = rng.random() < 0.05
        file_t = t + timedelta(hours=rng.choice([1, 2, 30])) if late else t
        rows.append(dict(
            file_hour=file_t.strftime("%Y%m%d%H"), timestamp=text, remote_ip=rng.choice(IPS),
            host=host, path=path, params=rng.choice([None, "q=1", "a,b"]),
            method=rng.choice(["GET", "POST", None]), protocol=rng.choice(["HTTP/1.1", "HTTP/2.0", None]),
            status=rng.choice([200, 200, 302, 401, 403, 404, 500, 503, None]),
            request_time=rng.choice([None, rng.randrange(0, 500)]),
            bytes_sent=rng.choice([None, rng.randrange(0, 2 ** 31 - 1)]),
            user_agent=rng.choice(AGENTS), email=rng.choice(EMAILS)))
    # a password-guessing burst and a burst straddling a window edge
    burst = datetime(2026, 3, 8, 9, 21, 0)
    for k in range(7):
        rows.append(dict(rows[0], file_hour="2026030809", timestamp=stamp(burst + timedelta(seconds=40 * k), 0),
                         remote_ip="10.0.0.9", host=ENDPOINTS[0][1], path=ENDPOINTS[0][2], status=401))
    for k in range(6):
        rows.append(dict(rows[0], file_hour="2026030810", timestamp=stamp(datetime(2026, 3, 8, 10, 7, 0) + timedelta(minutes=k), 1),
                         remote_ip=None, host=ENDPOINTS[1][1], path=ENDPOINTS[1][2], status=403))
    # an hour of server errors on one host
    for k in range(25):
        rows.append(dict(rows[1], file_hour="2026030915", timestamp=stamp(datetime(2026, 3, 9, 15, k, 0), 0),
                         remote_ip="10.0.0.1", user_agent="Mozilla/5.0", host="maps.city.example", status=500))
    rows += rows[:40]  # exact repeats
    return rows


def build_lines(rng: random.Random) -> list[dict]:
    lines, n = [], 0
    good = '2026-03-07T{h:02d}:10:00+08:00,10.0.0.{i},erp.city.example,/finance/Logon,"q=\\\\"x\\\\"",GET,HTTP/1.1,200,1,2,"agent (a, b)",'
    names = [f"202603070{h}.nginx.access.csv" for h in range(4)] + [
        "2026030724.nginx.access.csv", "2026030701.nginx.access.csv.1"]
    for name in names:
        for i in range(5):
            lines.append(dict(line_id=n, file_name=name, line=good.format(h=int(name[8:10]) % 24, i=i)))
            n += 1
        for bad in ["", "a,b,c", good.format(h=1, i=1).replace(",200,", ",-,"),
                    "timestamp,remote_ip,host,path,params,method,protocol,status,request_time,bytes_sent,user_agent,email"]:
            lines.append(dict(line_id=n, file_name=name, line=bad))
            n += 1
    return lines


def write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def crafted(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crafted"))
    rng = random.Random(5)
    s, i = pa.string(), pa.int32()
    write(folder, "access_requests", build_requests(rng), pa.schema([
        ("file_hour", s), ("timestamp", s), ("remote_ip", s), ("host", s), ("path", s), ("params", s),
        ("method", s), ("protocol", s), ("status", i), ("request_time", i), ("bytes_sent", i),
        ("user_agent", s), ("email", s)]))
    write(folder, "log_lines", build_lines(rng), pa.schema([("line_id", pa.int64()), ("file_name", s), ("line", s)]))
    write(folder, "scanner_addresses", [dict(address=a, tool=t, note=n) for a, t, n in SCANNERS],
          pa.schema([("address", s), ("tool", s), ("note", s)]))
    write(folder, "monitor_agents", [dict(user_agent=a, tool=t) for a, t in MONITORS],
          pa.schema([("user_agent", s), ("tool", s)]))
    write(folder, "audited_endpoints", [dict(report_name=r, host=h, path=p) for r, h, p in ENDPOINTS],
          pa.schema([("report_name", s), ("host", s), ("path", s)]))
    ts = pa.timestamp("us", tz="UTC")
    runs = [dict(run_id=1, report="login_audit", range_start="2026030700", range_end="2026030723",
                 argument="finance_logins", started_at=datetime(2026, 3, 8, 5), finished_at=None, status="running"),
            dict(run_id=2, report="login_audit", range_start="2026030700", range_end="2026030723",
                 argument="finance_logins", started_at=datetime(2026, 3, 8, 6), finished_at=datetime(2026, 3, 8, 7),
                 status="succeeded"),
            dict(run_id=3, report="daily_counts", range_start="2026030700", range_end="2026030723",
                 argument=None, started_at=datetime(2026, 3, 8, 5), finished_at=None, status="failed"),
            dict(run_id=4, report="daily_counts", range_start="2026030700", range_end="2026030723",
                 argument=None, started_at=datetime(2026, 3, 8, 5), finished_at=None, status="running")]
    write(folder, "report_runs", runs, pa.schema([
        ("run_id", pa.int64()), ("report", s), ("range_start", s), ("range_end", s), ("argument", s),
        ("started_at", ts), ("finished_at", ts), ("status", s)]))
    return folder, duck(folder)


def test_crafted_tables_have_signal(spark, crafted):
    from loglens.plans import analytics

    folder, _ = crafted
    bursts = analytics.failed_login_bursts(spark, folder).collect()
    found = {(r["report_name"], r["remote_ip"]) for r in bursts}
    assert ("finance_logins", "10.0.0.9") in found
    # six refusals split 3 + 3 by the 10:10 window edge are no burst
    assert ("hr_logins", None) not in found
    spikes = analytics.error_spike_hours(spark, folder).collect()
    assert any(r["host"] == "maps.city.example" and r["errors"] >= 25 for r in spikes)
    subnets = {r["subnet"] for r in analytics.ipv4_subnet_daily_counts(spark, folder).collect()}
    assert "10.0.1.0/24" in subnets and not any(s.startswith("256.") for s in subnets)
