"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, each quantised with a codebook of its own; a
vector's cell is its pair of centroids. A query goes through the pairs in
order of their summed nearness, taken from a heap, until the visited cells
hold a given share of all entries. These are compared by compact codes of one
byte a component, and the best of them are ranked again by the exact inner
product of the original vectors, so only codes are copied to every block of
queries.

The cells that share a first centroid lie in one bucket. Buckets are split
into blocks of bounded size, so a bucket that holds a third of all vectors is
many tasks' work, and every entry of a visited cell is compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates

#: Centroids per half, vectors that they are fitted on, and steps of k-means.
CENTROIDS, SAMPLE, STEPS = 48, 20_000, 10
#: A query visits cells until they hold this share of all entries, and at least so many.
SHARE, LEAST_ENTRIES = 0.5, 1000
#: Entries and queries compared in one task.
BLOCK = 8192
#: For each neighbour wanted, so many are ranked by the original vectors.
RERANKED = 2


@dataclass
class MultiIndex:
    """Centroids of both halves, and the entries in each pair's cell."""

    first: np.ndarray
    second: np.ndarray
    entries: np.ndarray


def _centroids(sample: np.ndarray, seed: int) -> np.ndarray:
    distinct = np.unique(sample, axis=0)
    centres = np.random.default_rng(seed).permutation(distinct)[:CENTROIDS].copy()
    for _ in range(STEPS):
        nearest = _nearest(sample, centres)
        for k in np.unique(nearest):
            centres[k] = sample[nearest == k].mean(axis=0)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _codes(x: np.ndarray) -> list[bytes]:
    """Each vector's largest component, and all components in 127ths of it."""
    most = np.abs(x).max(axis=1).astype(np.float32)
    parts = np.round(x / np.abs(x).max(axis=1)[:, None] * 127).astype(np.int8)
    return [m.tobytes() + p.tobytes() for m, p in zip(most, parts, strict=True)]


def _decoded(codes: pd.Series) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * (np.ascontiguousarray(raw[:, :4]).view(np.float32) / 127)


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist())).reshape(batch.num_rows, -1) for c in ("query_vector", "vector"))
        yield pa.record_batch([batch["query_id"], batch["vec_id"], pa.array((a * b).sum(axis=1))], names=["query_id", "vec_id", "score"])


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def traverse(near_first: np.ndarray, near_second: np.ndarray, entries: np.ndarray, wanted: float) -> dict[int, float]:
    """For each first centroid that is visited, the least nearness of the
    second centroids visited with it: pairs leave a heap by summed nearness
    until their cells hold ``wanted`` entries."""
    rows, columns = np.argsort(-near_first).tolist(), np.argsort(-near_second).tolist()
    a, b = near_first[rows].tolist(), near_second[columns].tolist()
    held = entries[np.ix_(rows, columns)].tolist()
    heap, found, least = [(-a[0] - b[0], 0, 0)], 0, {}
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        found += held[i][j]
        least[rows[i]] = b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return least


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k``
    vectors found with the largest inner product with each query, its own row
    excluded, ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding. Vectors that are NULL, zero, of
    another length than most, or hold NULL or non-finite components take no
    part; rows with a NULL vec_id neither. The codebooks are fitted on a sample
    of bounded size; every vector is indexed. An empty table gives no rows.
    """
    spark, tables = vectors.sparkSession, Intermediates(vectors.sparkSession)
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    length = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], schema)
    half = (length["n"] + 1) // 2
    rows = rows.where(_usable(F.col("vector"), length["n"]))
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], schema)
    sample = _matrix(sample)
    first, second = _centroids(sample[:, :half], 0), _centroids(np.ascontiguousarray(sample[:, half:]), 1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"])
            cells = [pa.array(_nearest(part, centres).astype(np.int32)) for part, centres in ((x[:, :half], first), (x[:, half:], second))]
            yield pa.record_batch([batch["vec_id"], batch["query"], *cells, pa.array([v.tobytes() for v in x], pa.binary()), pa.array(_codes(x), pa.binary())], names=["vec_id", "query", "first", "second", "vector", "code"])

    index = tables.save(rows.mapInArrow(assign, "vec_id long, query boolean, first int, second int, vector binary, code binary"))
    entries = np.zeros((len(first), len(second)), np.int64)
    for r in index.groupBy("first", "second").count().collect():  # at most the pairs of centroids
        entries[r["first"], r["second"]] = r["count"]
    shared = spark.sparkContext.broadcast(MultiIndex(first, second, entries))
    wanted = max(SHARE * entries.sum(), LEAST_ENTRIES)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            out = []
            for query_id, raw in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                q = np.frombuffer(raw)
                out += [(query_id, raw, i, t) for i, t in traverse(own.first @ q[:half], own.second @ q[half:], own.entries, wanted).items()]
            columns = zip(*out, strict=True) if out else [()] * 4
            kinds = [pa.int64(), pa.binary(), pa.int32(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "vector", "first", "least"])

    most = k * RERANKED

    def compare(key: tuple, found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(queries):
            found = found.sort_values("vec_id")
            ids, cells = found["vec_id"].to_numpy(), found["second"].to_numpy()
            x = _decoded(found["code"])
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                own, q = part["query_id"].to_numpy(), np.frombuffer(b"".join(part["vector"])).reshape(len(part), -1)
                score = q.astype(np.float32) @ x.T
                near = np.stack([shared.value.second @ v[half:] for v in q])  # the same sums as in traverse()
                score[(near[:, cells] < part["least"].to_numpy()[:, None]) | (own[:, None] == ids)] = -np.inf
                last = np.partition(score, -min(most, len(x)), axis=1)[:, -min(most, len(x))]
                row, column = np.nonzero((score >= last[:, None]) & (score > -np.inf))
                best = pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": score[row, column]})
                out.append(best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(most))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # Every block of entries in a bucket meets every block of the queries that visit it.
    blocks = F.element_at(F.array(*(F.lit(int(-(-n // BLOCK) or 1)) for n in entries.sum(axis=1))), F.col("first") + 1)
    query_blocks = int(-(-index.where("query").count() // BLOCK) or 1)
    deal = lambda id_, n: F.pmod(F.xxhash64(id_), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    candidates = index.select("vec_id", "first", "second", "code", deal("vec_id", blocks).alias("block"), each(F.lit(query_blocks)).alias("query_block"))
    visits = index.where("query").select("vec_id", "vector").mapInArrow(route, "query_id long, vector binary, first int, least double")
    visits = visits.select("*", deal("query_id", F.lit(query_blocks)).alias("query_block"), each(blocks).alias("block"))
    by = ["first", "block", "query_block"]
    found = candidates.groupBy(*by).cogroup(visits.groupBy(*by)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "vec_id").distinct()
    queries = index.where("query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector")).dropDuplicates(["query_id"])
    found = best.join(index.select("vec_id", "vector"), "vec_id").join(queries, "query_id").mapInArrow(_exact, "query_id long, vec_id long, score double")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
