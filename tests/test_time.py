"""Wall-clock timestamps and hour ranges."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loglens.functions.time import wall_clock_timestamp
from loglens.sources.ranges import hours_in_range, lookback_days, lookback_hours, parse_hour_key

CASES = [
    ("2026-03-02T09:15:30+08:00", datetime(2026, 3, 2, 9, 15, 30)),
    ("2026-03-02T09:15:30Z", datetime(2026, 3, 2, 9, 15, 30)),
    ("2026-03-02 09:15:30.250+08:00", datetime(2026, 3, 2, 9, 15, 30)),
    ("2026-03-02T09:15:30+0800", datetime(2026, 3, 2, 9, 15, 30)),
    ("2026-03-02T07:42", datetime(2026, 3, 2, 7, 42, 0)),
    ("2026-03-08T02:30:00-05:00", datetime(2026, 3, 8, 2, 30, 0)),
    ("2026-03-02T24:00:00+08:00", None),
    ("-", None),
    ("02/Mar/2026:09:15:30 +0800", None),
    ("2026-02-30T01:00:00", None),
    ("2026", None),
    ("2026-03-02T7:42:00", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Perth"])
def test_wall_clock_ignores_zone_suffix_and_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = [r[0] for r in df.select(wall_clock_timestamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in CASES]


def test_lookback_bounds():
    now = datetime(2024, 2, 1, 3, 20)
    assert lookback_hours(4, now) == ("2024013123", "2024020102")
    assert lookback_days(1, now) == ("2024013103", "2024020102")
    assert lookback_days(2, now, start_date=date(2024, 2, 1)) == ("2024013000", "2024013123")
    with pytest.raises(ValueError):
        lookback_hours(0, now)


def test_parse_hour_key_rejects_unreal_hours():
    assert parse_hour_key("2024022923") == datetime(2024, 2, 29, 23)
    for bad in ["2026030224", "2026022900", "202603020", "abcdefghij"]:
        with pytest.raises(ValueError):
            parse_hour_key(bad)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_in_range_counts_every_wall_clock_hour_once(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        keys = [r[0] for r in hours_in_range(spark, "2026030722", "2026030804").orderBy("hour_key").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert keys == ["2026030722", "2026030723", "2026030800", "2026030801", "2026030802",
                    "2026030803", "2026030804"]
    assert hours_in_range(spark, "2026030805", "2026030804").count() == 0
    assert hours_in_range(spark, "2023123123", "2024010100").count() == 2
