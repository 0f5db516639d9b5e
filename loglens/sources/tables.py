"""The folder of Parquet tables a deployment works from.

Each table is ``<root>/<name>.parquet``; ``root`` may be any Hadoop URI
(``file://``, ``hdfs://``, ``s3a://``, ``abfss://``...). Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class LogTables:
    """Lazy handles on the access-log tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def access_requests(self) -> DataFrame:
        """Requests as a permissive CSV reader returns them, with file_hour."""
        return self.table("access_requests")

    @property
    def log_lines(self) -> DataFrame:
        """Raw lines of the hourly files: line_id, file_name, line."""
        return self.table("log_lines")

    @property
    def scanner_addresses(self) -> DataFrame:
        return self.table("scanner_addresses")

    @property
    def monitor_agents(self) -> DataFrame:
        return self.table("monitor_agents")

    @property
    def audited_endpoints(self) -> DataFrame:
        return self.table("audited_endpoints")

    @property
    def report_runs(self) -> DataFrame:
        return self.table("report_runs")
