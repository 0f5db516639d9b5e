"""Sources: the table folder, raw log lines, hourly CSV files and hour ranges."""

from loglens.sources.tables import LogTables
from loglens.sources.lines import (
    file_hour_key,
    parse_log_lines,
    select_hour_range,
    well_formed_requests,
)
from loglens.sources.files import read_log_files
from loglens.sources.ranges import hours_in_range, lookback_days, lookback_hours

__all__ = [
    "LogTables",
    "file_hour_key",
    "hours_in_range",
    "lookback_days",
    "lookback_hours",
    "parse_log_lines",
    "read_log_files",
    "select_hour_range",
    "well_formed_requests",
]
