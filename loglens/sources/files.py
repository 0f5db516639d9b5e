"""Hourly CSV log files on any Hadoop file system.

The archive is a folder of files named ``<YYYYmmddHH>.nginx.access.csv``;
hours may be missing. The folder is listed by Spark's file index (never by
computing paths, which fails on a missing hour), narrowed by a glob on the
common prefix of the two bounds, and the file name comes from the hidden
``_metadata`` column so predicates on it prune whole files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.schema import LOG_FILE_SUFFIX
from loglens.sources.lines import well_formed_requests
from loglens.sources.ranges import parse_hour_key


def _glob_for(start: str | None, end: str | None) -> str:
    prefix = os.path.commonprefix([start, end]) if start and end else ""
    return f"{prefix}*{LOG_FILE_SUFFIX}"


def read_log_lines(spark: SparkSession, root: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Raw lines of the hourly files under ``root`` as ``(file_name, line)``.

    Credentials for object stores belong in the session's Hadoop
    configuration (for example ``fs.azure.account.key.<account>...``); the
    root is any URI Spark can list.
    """
    for bound in (start, end):
        if bound is not None:
            parse_hour_key(bound)
    raw = (
        spark.read.option("pathGlobFilter", _glob_for(start, end))
        .option("lineSep", "\n")
        .text(root)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def list_log_files(spark: SparkSession, root: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """``file_name`` of the hourly files under ``root``, from the listing
    alone: no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", _glob_for(start, end)).load(root)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))


def read_log_files(spark: SparkSession, root: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Typed requests of the hourly files in ``[start, end]``, malformed
    lines dropped: the file-based form of ``load_access_log``."""
    lines = read_log_lines(spark, root, start, end)
    return well_formed_requests(lines, start, end)
