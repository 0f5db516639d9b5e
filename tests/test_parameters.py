"""Jobs with explicit parameters, against SQL with the same parameters."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from conftest import duck, normalise, rows_of
from loglens.plans import lines, reference_sql, requests


@pytest.fixture(scope="module")
def con(tables_root):
    return duck(tables_root)


@pytest.mark.parametrize("start,end", [("2026030500", "2026030623"), ("2026030700", "2026030700"),
                                       ("2026030800", "2026030723")])
def test_hour_range_extract_with_bounds(spark, tables_root, con, start, end):
    got = rows_of(requests.hour_range_extract(spark, tables_root, start, end))
    want = con.sql(reference_sql.TYPED_REQUESTS_SQL
                   + f" WHERE file_hour BETWEEN '{start}' AND '{end}'").fetchall()
    assert normalise(got) == normalise(want)


def test_missing_hours_with_bounds(spark, tables_root):
    keys = {r[0] for r in lines.readable_keys(
        spark.read.parquet(f"{tables_root}/log_lines.parquet")).collect()}
    start, end = "2026030100", "2026030323"
    got = sorted(r[0] for r in lines.missing_log_hours(spark, tables_root, start, end).collect())
    t, want = datetime(2026, 3, 1, 0), []
    while t <= datetime(2026, 3, 3, 23):
        if t.strftime("%Y%m%d%H") not in keys:
            want.append(t.strftime("%Y%m%d%H"))
        t += timedelta(hours=1)
    assert got == want
    assert lines.missing_log_hours(spark, tables_root, end, start).count() == 0
