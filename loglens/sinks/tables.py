"""Partitioned Parquet tables and the default output folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Session setting naming the folder that jobs write their tables and
# reports under when the caller gives no explicit location.
OUTPUT_DIR_CONF = "loglens.output.dir"


def output_root(spark: SparkSession) -> str | None:
    """Where jobs write by default: ``loglens.output.dir`` if set, else a
    ``loglens`` folder inside ``spark.checkpoint.dir`` (the shared folder a
    cluster names for durable intermediate data), else one inside the
    session's table warehouse (``spark.sql.warehouse.dir``)."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ck = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ck:
        ck = spark.conf.get("spark.sql.warehouse.dir", None)
    return f"{ck.rstrip('/')}/loglens" if ck else None


def run_folder(spark: SparkSession, name: str) -> str | None:
    """A new folder for one run of a job under the output root, or None.
    Each run writes to its own folder, so no earlier output is touched."""
    base = output_root(spark)
    if base is None:
        return None
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite): reloading a
    partition replaces it and leaves the others untouched.

    Rows are rebalanced by the partition column first, so each partition is
    written by few tasks (one file per small partition rather than one per
    task), while AQE splits an oversized partition into files of the
    advisory size instead of one huge task.
    """
    (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
