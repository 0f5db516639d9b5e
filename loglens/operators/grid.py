"""Dense time grids: explicit zero rows for quiet hours or days.

The grid is generated per key from the global first and last bucket (two
scalars) with ``sequence`` + ``explode``, by days and then by hours, so that no
row holds a long span. The sparse counts are joined onto it. Each key's grid has
the same length, bounded by the time span, so a busy key costs no more than a
quiet one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import cut_lineage


def _bounds(sparse: DataFrame, bucket_col: str) -> tuple | None:
    row = sparse.agg(F.min(bucket_col), F.max(bucket_col)).first()
    if row is None or row[0] is None:
        return None
    return row[0], row[1]


def densify(sparse: DataFrame, keys: list[str], bucket_col: str, value_cols: list[str],
            step: str, within: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Complete ``sparse`` (one row per key and bucket, with values) to every
    bucket from the smallest to the largest bucket present, for every key
    present; missing values become 0. ``step`` is ``'1 HOUR'`` or ``'1 DAY'``.
    ``within``: only buckets between these two times are wanted."""
    # The sparse input is small (keys x buckets); materialising it once means
    # the bounds query and the grid join do not both recompute it.
    sparse = cut_lineage(sparse)
    bounds = _bounds(sparse, bucket_col)
    if bounds is None:
        return sparse.select(*keys, bucket_col, *value_cols)
    first, last = bounds
    if within is not None:
        first, last = max(first, within[0]), min(last, within[1])
        if first > last:
            return sparse.select(*keys, bucket_col, *value_cols).limit(0)
    if isinstance(first, datetime):
        # Wall-clock values travel as text: a Python datetime literal would
        # be read through the local and session time zones.
        lit_first = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
        lit_last = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz")
    else:
        lit_first, lit_last = F.lit(first), F.lit(last)
    days = F.sequence(lit_first.cast("date"), lit_last.cast("date"), F.expr("INTERVAL 1 DAY"))
    grid = sparse.select(*keys).distinct().select(*keys, F.explode(days).alias(bucket_col))
    if step == "1 HOUR":
        hours = F.sequence(F.lit(0), F.lit(23))
        grid = grid.select(*keys, F.col(bucket_col).cast("timestamp_ntz").alias("_day"), F.explode(hours).alias("_hour"))
        grid = grid.select(*keys, F.timestamp_add("HOUR", F.col("_hour"), F.col("_day")).alias(bucket_col))
        grid = grid.where(F.col(bucket_col).between(lit_first, lit_last))
    joined = grid.join(sparse, [*keys, bucket_col], "left")
    return joined.select(
        *keys, bucket_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols]
    )
