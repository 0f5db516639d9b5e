"""Column expressions shared by every job; all are built-in Spark SQL."""

from loglens.functions.time import (
    date_of,
    hour_key_of,
    hour_key_start,
    hour_of,
    wall_clock_timestamp,
)

__all__ = [
    "date_of",
    "hour_key_of",
    "hour_key_start",
    "hour_of",
    "wall_clock_timestamp",
]
