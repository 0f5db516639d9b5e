"""Invariants of the file-range reads."""

from __future__ import annotations

from collections import Counter

from loglens.plans.lines import key_bounds, load_access_log
from loglens.sources.lines import well_formed_requests
from loglens.sources.ranges import format_hour_key, parse_hour_key
from loglens.sources.tables import LogTables
from datetime import timedelta


def test_adjacent_ranges_add_up(spark, tables_root):
    lo, hi = key_bounds(LogTables(spark, tables_root).log_lines)
    first, last = parse_hour_key(lo), parse_hour_key(hi)
    mid = first + (last - first) / 2
    mid = mid.replace(minute=0, second=0, microsecond=0)
    left_end, right_start = format_hour_key(mid), format_hour_key(mid + timedelta(hours=1))

    def rows(start, end):
        return Counter(tuple(r) for r in load_access_log(spark, tables_root, start, end, write=False).collect())

    assert rows(lo, left_end) + rows(right_start, hi) == rows(lo, hi)


def test_strict_read_is_the_same_under_any_projection(spark, tables_root):
    rows = well_formed_requests(LogTables(spark, tables_root).log_lines)
    n = rows.count()
    for cols in (["host"], ["status"], ["bytes_sent", "email"], ["timestamp"]):
        assert rows.select(*cols).count() == n
