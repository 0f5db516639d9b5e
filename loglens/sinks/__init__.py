"""Sinks: CSV reports in the report dialect and partitioned tables."""

from loglens.sinks.csv import read_csv_report, write_csv_report
from loglens.sinks.tables import output_root, write_partitioned

__all__ = ["output_root", "read_csv_report", "write_csv_report", "write_partitioned"]
