"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mix divided
by the share it has. Each document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform
number hashed from the seed and the document, so a rerun, or a task that runs
again after a lost executor, draws the same copies. The copies are then dealt
out at random over all partitions and ordered at random within them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates

#: Without given weights a source's share grows with its size to this power: large sources are thinned, small ones repeated.
SIZE_POWER = 0.7
#: A larger mean is drawn as the sum of equal parts of at most this mean.
PART = 8.0
#: P(more copies than this) is below 1e-30 at a mean of 8.
MOST_IN_PART = 64


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(2**53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated, in random order, plus ``copy`` (from 1;
    replaces a column of that name).

    Sizes are characters of text. ``weights`` gives each source's share of the
    mix (they need not add up to 1; sources without one are left out); without
    it shares follow ``SIZE_POWER``. The expected size of the mix is that of
    the input. A NULL source is a source of its own and has a weight only by
    size; rows with NULL or empty text count as one character, so every source
    has a size. Equal rows draw equal counts. An empty table stays empty.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source")
    sizes = docs.select(source, F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).alias("n")).groupBy("source").agg(F.sum("n").cast("double").alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(SIZE_POWER))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(f"={name}"), F.lit(float(w)))]
        share = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    tables = Intermediates(docs.sparkSession)
    sizes = tables.save(sizes.withColumn("share", share))
    total = sizes.agg(F.sum("n").alias("all_n"), F.sum("share").alias("all_share")).first()
    mean = F.col("share") * ((total["all_n"] or 0.0) / (total["all_share"] or math.inf)) / F.col("n")
    parts = F.greatest(F.ceil(mean / PART), F.lit(1)).cast("int")
    rates = sizes.select("source", parts.alias("parts"), (mean / parts).alias("mean")).select("source", "parts", F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_IN_PART)),
        F.struct(F.exp(-F.col("mean")).alias("term"), F.array(F.exp(-F.col("mean"))).alias("below")),
        lambda a, k: F.struct(
            (a["term"] * F.col("mean") / k).alias("term"),
            F.concat(a["below"], F.array(F.element_at(a["below"], -1) + a["term"] * F.col("mean") / k)).alias("below"),
        ),
        lambda a: a["below"],
    ).alias("below"))
    # One row a source, from a stored table: Spark broadcasts it while it is small and shuffles beyond that.
    rates = tables.save(rates)
    tables.drop(sizes)
    rows = docs.select(F.struct("*").alias("row"), source, F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")).join(rates, "source")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("below", lambda p: p <= _uniform(F.col("draw"), part))),
    )
    dealt = rows.select("row", "draw", copies.alias("copies")).where("copies > 0").select(
        "row", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "copy"))
    mixed = dealt.repartition("place").sortWithinPartitions("place")
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "copy"), "copy")
