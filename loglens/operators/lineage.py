"""Cutting lineage of multi-pass and iterative jobs through the cluster's
checkpoint folder.

The folder is whatever the session names in ``spark.checkpoint.dir`` (a
shared, fault-tolerant file system on a cluster). The intermediate result
is written there once as a Parquet table and read back: it survives the
loss of any executor, later passes read the table instead of recomputing
the plan, and plans of iterative jobs stop growing. (An RDD checkpoint
would compute its input twice unless cached, and ``localCheckpoint`` does
not survive executor loss.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or None


class Intermediates:
    """The tables one run of a job writes for its own later steps.

    ``save`` materialises a DataFrame and returns one that reads the stored
    table; ``drop`` removes a stored table that no later plan reads. Only
    tables saved through the same object can be dropped.
    """

    def __init__(self, spark: SparkSession):
        base = checkpoint_dir(spark)
        if not base:
            raise ValueError("multi-pass jobs need a shared folder: set spark.checkpoint.dir")
        self.spark = spark
        self.folder = f"{base.rstrip('/')}/loglens-intermediate"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *stored: DataFrame) -> None:
        for df in stored:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df))[1])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the checkpoint folder
    and return a DataFrame reading it. Raises without a configured folder."""
    return Intermediates(df.sparkSession).save(df)
