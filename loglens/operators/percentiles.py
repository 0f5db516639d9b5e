"""Exact nearest-rank percentiles per group.

Values are first counted per group and distinct value (a partial
aggregation, so a hot group shrinks to its distinct values before the
shuffle); a running count over the sorted distinct values then finds, for
each p, the smallest value v with at least p% of the group's values <= v.
The comparison ``100 * running >= p * n`` is integer arithmetic, so no
rounding can move a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             percents: Sequence[int], names: Sequence[str]) -> DataFrame:
    """One row per group of ``keys`` with ``rows`` (all of them), ``n``
    (non-NULL values) and one column per percentile; percentiles are NULL
    when ``n`` is 0."""
    counted = df.groupBy(*keys, value).agg(F.count(value).alias("_c"), F.count(F.lit(1)).alias("_r"))
    w_run = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counted.withColumn("_run", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    aggs = [F.sum("_r").alias("rows"), F.max("_n").alias("n")]
    for p, name in zip(percents, names):
        hit = (F.col(value).isNotNull()) & (F.col("_run") * 100 >= F.col("_n") * p)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs).withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
