"""The line parser against a brute-force reading of the dialect, on
hand-written lines that cover every kind of malformed line."""

from __future__ import annotations

import pytest

from loglens.plans import lines as line_jobs
from loglens.sources.lines import file_hour_key, parse_log_lines, well_formed_requests

INT_FIELDS = {7, 8, 9}


def brute_force_fields(line: str) -> list[str | None]:
    """Split one line: ',' separates, '"' quotes, '\\' escapes a quote inside
    quotes, an unclosed quote runs to the end, an empty field is None."""
    fields, cur, i, quoted, was_quoted = [], [], 0, False, False
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\" and i + 1 < len(line) and line[i + 1] in '"\\':
                cur.append(line[i + 1])
                i += 2
                continue
            if ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted, was_quoted = True, True
        elif ch == ",":
            fields.append("".join(cur))
            cur, was_quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return [f if f != "" else None for f in fields], quoted


def brute_force_well_formed(line: str) -> bool:
    if line == "":
        return False
    fields, unclosed = brute_force_fields(line)
    if unclosed or len(fields) != 12:
        return False
    for i in INT_FIELDS:
        v = fields[i]
        if v is None:
            continue
        try:
            n = int(v)
        except ValueError:
            return False
        if not (-(2 ** 31) <= n < 2 ** 31) or v.strip() != v:
            return False
    return True


# Made-up log lines for the test; the last field of each is the label.
LINES = [
    '2024-01-31T23:05:00+08:00,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,1,agent/1,',
    '2024-01-31T23:12:00+08:00,10.0.0.1,erp.example.org,/login,"q=\\"x\\"",POST,HTTP/1.1,302,1,2,"agent/2 (a, b)",ann@example.org',
    '2024-01-31T23:20:00+08:00,,www.example.org,/,,GET,HTTP/1.1,200,0,5,agent/1,',
    'not-a-time,10.0.0.1,www.example.org,/,,GET,HTTP/1.1,200,0,11,agent/1,',
    '2024-02-01T00:30:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0.25,14,agent/1,',
    '2024-02-01T00:35:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,-,0,15,agent/1,',
    '2024-02-01T00:36:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0,3000000000,agent/1,',
    '2024-02-01T00:40:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0,16,agent/1',
    '2024-02-01T00:45:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0,17,agent/1,,extra',
    '2024-02-01T00:46:00+08:00,10.0.0.2,www.exa',
    '2024-02-01T00:47:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,0,18,agent/1,"cut off',
    'timestamp,remote_ip,host,path,params,method,protocol,status,request_time,bytes_sent,user_agent,email',
    '',
    ' ',
    '2024-02-01T00:48:00+08:00,10.0.0.2,WWW.example.org,/été,"a,b",GET,HTTP/2.0,404,0,19,agent/1, padded@x ',
    '2024-02-01T00:49:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,,,,agent/1,',
    '2024-02-01T00:50:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,-2147483648,2147483647,20,agent/1,',
    '2024-02-01T00:51:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,200,2147483648,21,agent/1,',
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, "2024020100.nginx.access.csv", l) for i, l in enumerate(LINES)],
                               "line_id bigint, file_name string, line string")
    return {r["line_id"]: r for r in parse_log_lines(df).collect()}


def test_well_formed_matches_brute_force(parsed):
    for i, line in enumerate(LINES):
        assert parsed[i]["well_formed"] == brute_force_well_formed(line), line


def test_fields_of_well_formed_lines_match_brute_force(parsed):
    names = ["timestamp", "remote_ip", "host", "path", "params", "method", "protocol", "status",
             "request_time", "bytes_sent", "user_agent", "email"]
    for i, line in enumerate(LINES):
        if not brute_force_well_formed(line):
            continue
        fields, _ = brute_force_fields(line)
        expected = [int(v) if k in INT_FIELDS and v is not None else v for k, v in enumerate(fields)]
        assert [parsed[i][n] for n in names] == expected, line


def test_lenient_parse_keeps_every_non_blank_line(parsed):
    row = parsed[LINES.index('2024-02-01T00:35:00+08:00,10.0.0.2,www.example.org,/,,GET,HTTP/1.1,-,0,15,agent/1,')]
    assert row["status"] is None and row["bytes_sent"] == 15
    short = parsed[LINES.index('2024-02-01T00:46:00+08:00,10.0.0.2,www.exa')]
    assert short["host"] == "www.exa" and short["email"] is None
    assert parsed[LINES.index("")]["blank"] is True


def test_file_hour_key(spark):
    names = ["2026030200.nginx.access.csv", "2026030224.nginx.access.csv",
             "2026030711.nginx.access.csv.1", "x2026030200.nginx.access.csv",
             "2026022900.nginx.access.csv", "2024022900.nginx.access.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(file_hour_key("file_name")).collect()]
    assert got == ["2026030200", None, None, None, None, "2024022900"]


def test_well_formed_requests_selects_files_by_range(spark):
    rows = [(1, "2024013123.nginx.access.csv", LINES[0]), (2, "2024020100.nginx.access.csv", LINES[0]),
            (3, "2024020102.nginx.access.csv", LINES[0]), (4, "2024020103.nginx.access.csv", LINES[0]),
            (5, "2024013124.nginx.access.csv", LINES[0])]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    got = sorted(r["line_id"] for r in well_formed_requests(df, "2024013123", "2024020102",
                                                            keep=("line_id",)).collect())
    assert got == [1, 2, 3]
    assert well_formed_requests(df, "2024020103", "2024020100").count() == 0


def test_loaded_and_quarantined_partition_the_non_blank_lines(spark, tables_root):
    from loglens.sources.tables import LogTables

    loaded = line_jobs.load_access_log(spark, tables_root, write=False).count()
    quarantined = line_jobs.quarantined_lines(LogTables(spark, tables_root).log_lines).count()
    inv = line_jobs.log_file_inventory(spark, tables_root, output=None)
    readable = inv.where("readable").groupBy().sum("well_formed_lines", "malformed_lines").first()
    assert loaded == readable[0]
    assert quarantined == readable[1]


def test_inventory_counts_add_up(spark, tables_root):
    inv = line_jobs.log_file_inventory(spark, tables_root, output=None)
    for r in inv.collect():
        assert r["blank_lines"] + r["malformed_lines"] + r["well_formed_lines"] == r["lines"]
        assert r["readable"] == (r["hour_key"] is not None)


def test_pathological_lines_do_not_fail_the_job(spark):
    # Made-up junk lines: a huge quoted value, a huge unclosed one, more
    # fields than the CSV parser's column limit, and a quoted value ending
    # in a comma (well formed).
    well = '2024-02-01T00:00:00Z,10.0.0.1,h.example,/,"{v}",GET,HTTP/1.1,200,1,2,agent,'
    lines = [
        well.format(v="x" * 300_000),
        '2024-02-01T00:00:00Z,10.0.0.1,h.example,/,,GET,HTTP/1.1,200,1,2,agent,"' + "y" * 300_000,
        "," * 1_000_001,
        "," * 30_000,
        well.format(v="a,b,"),
        well.format(v='\\"' * 50_000),
        well.format(v="z") + "," * 1_000_001,
        well.format(v="\\\u2028"),
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id int, line string")
    got = {r["id"]: r for r in parse_log_lines(df).collect()}
    assert [got[i]["well_formed"] for i in range(len(lines))] == [True, False, False, False, True, True, False, True]
    assert (got[6]["remote_ip"], got[6]["params"], got[6]["user_agent"]) == ("10.0.0.1", "z", "agent")
    assert got[0]["params"] == "x" * 300_000
    assert got[4]["params"] == "a,b,"
    assert got[5]["params"] == '"' * 50_000


def test_quarantine_job_writes_both_tables(spark, tables_root, scratch):
    import os

    from pyspark.sql import functions as F

    out = os.path.join(scratch, "q")
    bad = line_jobs.malformed_line_quarantine(spark, tables_root, output=out)
    loaded = spark.read.parquet(os.path.join(out, "requests"))
    lines = spark.read.parquet(os.path.join(tables_root, "log_lines.parquet"))
    readable_non_blank = lines.where((F.col("line") != "") & file_hour_key("file_name").isNotNull())
    assert bad.count() + loaded.count() == readable_non_blank.count()


def test_load_writes_a_table_partitioned_by_file_hour(spark, tables_root, scratch):
    import os

    out = os.path.join(scratch, "requests")
    written = line_jobs.load_access_log(spark, tables_root, output=out)
    hours = {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("file_hour=")}
    assert hours and all(len(h) == 10 and h.isdigit() for h in hours)
    direct = line_jobs.load_access_log(spark, tables_root, write=False)
    from conftest import normalise, rows_of

    assert normalise(rows_of(written)) == normalise(rows_of(direct))
