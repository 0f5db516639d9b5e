"""Results do not depend on the session time zone.

The test tables cover 2 to 15 March 2026, which contains the start of
daylight saving time in America/New_York (8 March, 02:00 -> 03:00): a
wall-clock value in that gap must neither move nor vanish.
"""

from __future__ import annotations

import pytest

from conftest import normalise, rows_of
from loglens.plans import analytics, models, requests

JOBS = [
    requests.hourly_host_counts,
    requests.file_hour_time_quality,
    analytics.hourly_counts_dense,
    analytics.client_sessions,
    analytics.peak_minute_per_host_daily,
    analytics.failed_login_bursts,
    models.hourly_volume_forecast,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, job):
    from conftest import data_dir

    root = str(data_dir() / "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalise(rows_of(job(spark, root)))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = normalise(rows_of(job(spark, root)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny
