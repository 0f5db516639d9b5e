"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Each of a number of random
permutations of the shingles gives two signature values, the smallest and the
largest, so half as many permutations are computed as values are used. The
values are cut into bands; two documents whose values agree in a band become
candidates, and a link is confirmed on the full shingle sets. Linked documents
form groups.

Documents with equal sets are reduced to one before banding. In a bucket, every
document is first compared with the most central one only. Buckets
whose documents that leaves in more than one group are then compared across
the groups, except where a document has too many shingles of its own to be
linked at all. So no candidate link between groups goes untested, while large
groups of similar texts do not turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.word_hashes import hash_windows, hash_words, mix, slices
from loglens.operators.components import bipartite_components
from loglens.operators.lineage import Intermediates

SHINGLE = 5
#: Similarity in percent from which documents are linked.
LEAST_SIMILAR = 75
#: The two values of each permutation, and those of the first BANDED that form bands. 200 values in 40 bands: documents at the least similarity miss each other in all bands once in 50,000 times.
PERMUTATIONS, BANDED, BAND = 192, 100, 5
#: One bit of every value is a sketch. Candidates that differ in more of its 384 bits are not compared in full; at the least similarity 48 differ on average, and more than 74 once in 30,000 times.
SKETCH, MOST_BITS = tuple(f"bits_{k}" for k in range(2 * PERMUTATIONS // 64)), 74
#: Shingles whose signature values are computed at once.
CHUNK = 4096
_FACTORS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. A text of fewer words
    than a shingle has one, its whole sequence; one without words has none."""
    words, counts = hash_words(texts, fold_case=True)
    hashes, text, _ = hash_windows(words, counts, SHINGLE)
    ends = np.searchsorted(text, np.arange(len(counts) + 1))
    first = np.cumsum(counts) - counts
    for k, n in enumerate(counts):
        if n >= SHINGLE:
            yield np.unique(hashes[ends[k] : ends[k + 1]])
        else:
            yield hash_windows(words[first[k] : first[k] + n], np.array([n]), int(n))[0] if n else hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(values), CHUNK):
        permuted = _FACTORS[:, None] * values[None, start : start + CHUNK]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = list(_shingle_sets(part["text"]))
            signatures = np.stack([_signature(s) for s in sets]).astype(np.uint64)
            banded = np.concatenate([signatures[:, :BANDED], signatures[:, PERMUTATIONS : PERMUTATIONS + BANDED]], axis=1)
            bands = np.zeros((len(sets), 2 * BANDED // BAND), np.uint64) + np.arange(2 * BANDED // BAND, dtype=np.uint64)
            for k in range(BAND):
                bands = mix(bands + banded[:, k::BAND])
            bits = np.packbits((mix(signatures) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            size = bands.shape[1]
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                **{name: bits[:, k] for k, name in enumerate(SKETCH)},
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, size, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())),
            })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = [s.view(np.int64) for s in _shingle_sets(part["text"])]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.record_batch({"id": part["doc_id"], "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))})


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and sketches leave it possible that two documents are linked."""
    differ = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in SKETCH), F.lit(0))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= LEAST_SIMILAR * large) & (differ <= MOST_BITS)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    of = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").where(100 * both >= LEAST_SIMILAR * either).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that links lead to, for every linked id."""
    edges = links.select(F.explode(F.array(*(F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x in "ab" for y in "ab"))).alias("e")).select("e.*")
    return bipartite_components(edges, "id", "other").select("id", F.col("component").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links lead to, the document's own included) and ``kept`` (whether that is
    its own) of every document.

    A-Z count as a-z. Texts without words (or NULL) are linked with nothing.
    Rows with equal doc_id are one document. A row with a NULL doc_id joins the
    group of equal texts and is not kept if there is one; otherwise its
    component is NULL and it is kept. Only doc_id and text are read.
    """
    tables = Intermediates(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    signed = tables.save(rows.mapInArrow(_sign, f"doc_id long, n_shingles long, digest binary, {sketch}, bands array<long>"))
    first = lambda c, name: F.first(c).alias(name)
    classes = tables.save(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), first("n_shingles", "n"), first("bands", "bands"), *(first(x, x) for x in SKETCH),
    ))
    one = classes.select("id", "n", *SKETCH)
    keys = classes.select("id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = tables.save(keys.join(buckets, "key"))
    sets = tables.save(rows.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))

    # First each document and the most central one it shares a bucket with. The text that many are
    # copies of agrees with most of them in every band, so it is in the largest buckets.
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    heaviest = F.max(F.struct("weight", -F.col("id")))
    tops = members.join(central, "id").groupBy("key").agg(heaviest.alias("top"))
    centres = members.join(tops, "key").groupBy("id").agg((-F.max("top")["col2"]).alias("centre")).where("id != centre")
    near = centres.alias("p").join(one.alias("x"), F.col("p.id") == F.col("x.id")).join(one.alias("y"), F.col("p.centre") == F.col("y.id")).where(_may_link("x", "y"))
    links = tables.save(_confirm(near.select(F.col("p.id").alias("a"), F.col("p.centre").alias("b")), sets))
    groups = _groups(links)

    # Then, in buckets of more than one group, those outside the bucket's largest group and all others.
    placed = tables.save(members.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("group", "id").alias("group")))
    sizes = placed.groupBy("key", "group").count()
    mixed = sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    mixed_rows = mixed = tables.save(placed.join(mixed.select("key", "largest"), "key"))
    # What no other of these documents holds bounds how similar a document can be to any of them.
    shingles = sets.join(mixed.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    own = shingles.groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    linkable = tables.save(classes.select("id", "n", *SKETCH, "bands").join(mixed.select("id").distinct(), "id", "left_semi").join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own").where(100 * F.col("common") >= LEAST_SIMILAR * F.col("n")))
    mixed = mixed.join(linkable, "id")
    x, y = mixed.where(F.col("group") != F.col("largest")).alias("x"), mixed.alias("y")
    once = (F.col("y.group") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id"))
    most = F.least("x.common", "y.common")
    enough = 100 * most >= LEAST_SIMILAR * (F.col("x.n") + F.col("y.n") - most)
    # A pair comes from one of the buckets it shares.
    in_first = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.key")
    across = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & once & enough & _may_link("x", "y") & in_first)
    across = tables.save(across.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = tables.save(_confirm(across, sets))
    if more.limit(1).count():
        groups = _groups(links.union(more))
    tables.drop(members, sets, placed, mixed_rows, linkable, across)

    named = classes.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("group", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"),
    )
