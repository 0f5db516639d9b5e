"""Jobs over the raw lines of the hourly log files.

``log_lines`` holds one row per physical line (``line_id``, ``file_name``,
``line``); a file is the set of rows with one name. Only files named
``<YYYYmmddHH>.nginx.access.csv`` for a real hour are readable. A line is
well formed when it is not blank, has exactly twelve CSV fields and its
integer fields are empty or 32-bit integers; the decision is made on the
whole line, whatever a later step reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.time import wall_clock_timestamp
from loglens.operators.lineage import Intermediates
from loglens.schema import REQUEST_COLUMNS, TYPED_REQUEST_SCHEMA
from loglens.sinks.tables import run_folder, write_partitioned
from loglens.sources.lines import file_hour_key, parse_log_lines, select_hour_range, well_formed_requests
from loglens.sources.ranges import hours_in_range
from loglens.sources.tables import LogTables


def parse_log_lines_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line of every file as the twelve request fields;
    unreadable values are NULL and no line is dropped."""
    lines = LogTables(spark, root).log_lines.where(F.col("line") != "")
    parsed = parse_log_lines(lines)
    return parsed.select("line_id", "file_name", *REQUEST_COLUMNS)


def log_file_inventory(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validation summary per file: whether its name is a readable hour key
    and how many of its lines are blank, malformed or well formed.

    The summary is written as a Parquet table to ``output`` (default: a new
    run folder under the output root) when a location is known.
    """
    parsed = parse_log_lines(LogTables(spark, root).log_lines)
    summary = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(~F.col("blank") & ~F.col("well_formed"), 1)).alias("malformed_lines"),
        F.count(F.when(F.col("well_formed"), 1)).alias("well_formed_lines"),
    )
    key = file_hour_key("file_name")
    summary = summary.select(
        "file_name", key.alias("hour_key"), key.isNotNull().alias("readable"),
        "lines", "blank_lines", "malformed_lines", "well_formed_lines",
    )
    target = output or run_folder(spark, "log_file_inventory")
    if target is None:
        return summary
    summary.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def readable_keys(lines: DataFrame) -> DataFrame:
    """Distinct readable hour keys of a table of lines, as ``hour_key``."""
    return lines.select(file_hour_key("file_name").alias("hour_key")).where(
        F.col("hour_key").isNotNull()).distinct()


def key_bounds(lines: DataFrame) -> tuple[str | None, str | None]:
    """Smallest and largest readable hour key (two scalars)."""
    keys = lines.select(file_hour_key("file_name").alias("k"))
    row = keys.agg(F.min("k"), F.max("k")).first()
    return (row[0], row[1]) if row else (None, None)


def missing_log_hours(spark: SparkSession, root: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Real calendar hours of ``[start, end]`` with no readable file; the
    range defaults to the smallest and largest readable keys."""
    lines = LogTables(spark, root).log_lines
    if start is None or end is None:
        lo, hi = key_bounds(lines)
        start = start or lo
        end = end or hi
    if start is None or end is None:
        return spark.createDataFrame([], "hour_key string")
    present = readable_keys(lines)
    return hours_in_range(spark, start, end).join(present, "hour_key", "left_anti")


def load_access_log(spark: SparkSession, root: str, start: str | None = None,
                    end: str | None = None, output: str | None = None,
                    write: bool = True) -> DataFrame:
    """Typed requests of the well-formed lines of the readable files in
    ``[start, end]`` (default: every file); malformed lines dropped.

    The typed request table is written, partitioned by the file's hour key,
    to ``output`` (default: a new run folder under the output root) and the
    written table is returned; ``write=False`` returns the rows without
    writing.
    """
    rows = well_formed_requests(LogTables(spark, root).log_lines, start, end)
    target = (output or run_folder(spark, "access_requests")) if write else None
    if target is None:
        return rows.select(*REQUEST_COLUMNS)
    write_partitioned(rows, target, "file_hour")
    stored = T.StructType(TYPED_REQUEST_SCHEMA.fields + [T.StructField("file_hour", T.StringType())])
    return spark.read.schema(stored).parquet(target).select(*REQUEST_COLUMNS)


def quarantined_lines(lines: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Non-blank lines of readable files in range that are not well formed."""
    selected = select_hour_range(lines, file_hour_key("file_name"), start, end, name_col="file_name")
    parsed = parse_log_lines(selected)
    return parsed.where(~F.col("blank") & ~F.col("well_formed")).select("line_id", "file_name", "line")


def malformed_line_quarantine(spark: SparkSession, root: str, start: str | None = None,
                              end: str | None = None, output: str | None = None) -> DataFrame:
    """Malformed lines (header lines included) set aside with their id,
    file and exact text instead of being dropped silently. Each non-blank
    line of a read file is either loaded or quarantined, never both.

    When writing (to ``output``, default a new run folder), the quarantine
    goes to ``<output>/quarantine`` and the well-formed lines are loaded as
    :func:`load_access_log` does into ``<output>/requests``, partitioned by
    file hour; the quarantine table is returned.
    """
    lines = LogTables(spark, root).log_lines
    target = output or run_folder(spark, "malformed_line_quarantine")
    if target is None:
        return quarantined_lines(lines, start, end)
    # Lines are parsed once; the text of a well-formed line is not stored.
    key = file_hour_key("file_name")
    selected = select_hour_range(lines, key, start, end, name_col="file_name").withColumn("file_hour", key)
    tables = Intermediates(spark)
    parsed = tables.save(parse_log_lines(selected).where(~F.col("blank")).withColumn(
        "line", F.when(~F.col("well_formed"), F.col("line"))))
    bad = parsed.where(~F.col("well_formed")).select("line_id", "file_name", "line")
    bad.write.mode("errorifexists").parquet(f"{target}/quarantine")
    good = parsed.where("well_formed").withColumn("timestamp", wall_clock_timestamp("timestamp"))
    write_partitioned(good.select("file_hour", *REQUEST_COLUMNS), f"{target}/requests", "file_hour")
    tables.drop(parsed)
    return spark.read.parquet(f"{target}/quarantine")
