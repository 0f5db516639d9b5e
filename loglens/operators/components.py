"""Connected components by label propagation.

Bipartite graphs: nodes on the left side (client addresses) start labelled
with themselves; each round gives every right node (user) the smallest label
among its left neighbours, then every left node the smallest label among its
right neighbours, then lets each label jump to its own label (pointer
jumping), which shortens long chains. Labels only decrease and stay inside
their component, so the loop ends when no label changes, with every left
node labelled by the smallest left node of its component.

All steps are joins and ``min`` aggregations with partial aggregation; a
hub node (a gateway shared by many users) is handled by AQE's skew-join
splitting. Each round's labels are stored in ``spark.checkpoint.dir`` and
the round before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` for every left node that has an edge, where
    ``component`` is the smallest left node connected to it."""
    tables = Intermediates(edges.sparkSession)
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    e = tables.save(e)
    labels = tables.save(e.select(left).distinct().withColumn("label", F.col(left)))
    while True:
        right_labels = e.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = e.join(right_labels, right).groupBy(left).agg(F.min("label").alias("label"))
        jumped = proposed.alias("p").join(
            proposed.select(F.col(left).alias("_via"), F.col("label").alias("_jump")),
            F.col("p.label") == F.col("_via"), "left",
        ).select(left, F.least(F.col("p.label"), F.coalesce("_jump", F.col("p.label"))).alias("label"))
        updated = tables.save(jumped)
        changed = (
            updated.alias("n").join(labels.alias("o"), left)
            .where(F.col("n.label") < F.col("o.label")).limit(1).count()
        )
        tables.drop(labels)
        labels = updated
        if changed == 0:
            tables.drop(e)
            return labels.select(left, F.col("label").alias("component"))
