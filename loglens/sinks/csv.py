"""One CSV file per report, in the report dialect.

Dialect: a header line, ``,`` separator, ``"`` quotes with doubled quotes
inside, CRLF line ends, NULL as an empty field, timestamps as
``yyyy-MM-dd HH:mm:ss`` and no trimming of values.

Executors write the rows (nothing passes through the Python driver). The
rows go to a fresh staging folder next to the target; the single part file
is then renamed onto the target name through the Hadoop file-system API,
replacing an earlier report of the same name in one rename, and the
staging folder - made by this call - is removed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p


def write_csv_report(df: DataFrame, path: str, order_by: list[Column] | None = None,
                     single_file: bool = True) -> str:
    """Write ``df`` as one CSV file at ``path`` (replacing any earlier file)
    and return ``path``. With ``order_by`` the file has that row order:
    the one writer a single file needs sorts its rows, on disk if they do
    not fit in memory.

    For extracts too large for one writer, ``single_file=False`` writes a
    new folder ``path`` of part files instead, one per sorted range, each
    with the header line; reading the parts in name order gives the rows in
    report order.
    """
    spark = df.sparkSession
    if not single_file:
        out = df.orderBy(*order_by) if order_by else df
        out.write.mode("errorifexists").options(**REPORT_OPTIONS).csv(path)
        return path
    # One file needs one writer, but the scan, parse and filters must stay
    # parallel, so the rows are shuffled into one partition. It is sorted
    # there: coalesce(1) after a global sort may join the sorted ranges in
    # another order, as it takes those with a preferred host first.
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    out.write.mode("errorifexists").options(**REPORT_OPTIONS).csv(staging)
    publish_file(spark, staging, path, df.columns)
    remove_own_folder(spark, staging)
    return path


def publish_file(spark: SparkSession, folder: str, path: str, columns: list[str]) -> str:
    """Rename the single part file Spark wrote into ``folder`` onto ``path``
    in one step, replacing an earlier file of that name. A folder with no
    part file (an empty result, or no folder at all) publishes the header
    line alone."""
    jvm, conf, folder_path = _hadoop_path(spark, folder)
    fs = folder_path.getFileSystem(conf)
    parts = []
    if fs.exists(folder_path):
        parts = sorted((s.getPath() for s in fs.listStatus(folder_path)
                        if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    if len(parts) > 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs.mkdirs(target.getParent())
    if parts:
        source = parts[0]
    else:
        # An empty result still gets a report with its header line.
        fs.mkdirs(folder_path)
        source = jvm.org.apache.hadoop.fs.Path(folder + "/header.csv")
        stream = fs.create(source, True)
        stream.write(bytearray((",".join(columns) + "\r\n").encode("utf-8")))
        stream.close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(source, target, options)
    return path


def publish_files(spark: SparkSession, paths: dict[str, str], columns: list[str]) -> None:
    """:func:`publish_file` for many reports, ``paths`` being folder -> path.
    Renames wait for the file system, so several run at a time."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda item: publish_file(spark, *item, columns), paths.items()))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this library created in the same run."""
    _, conf, p = _hadoop_path(spark, folder)
    p.getFileSystem(conf).delete(p, True)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back with its
    schema (an exact round trip)."""
    return spark.read.options(**REPORT_OPTIONS).schema(schema).csv(path)
