"""Merkle manifest of a document table: one digest for the whole dataset, and a
short proof for every document in it.

Every document is a leaf. The leaves of a language, in order of doc_id, are
hashed in pairs, the results in pairs again, up to the language's subroot; the
subroots, in order of language, likewise give the root of the dataset.

The tree is stored as content-addressed records, each of which leads from the
digest of a node to its descendants eight levels below. Proofs are found from
the root downwards: the digits of a leaf's rank, to the base 256, choose the
child in each record, and what is not chosen on the way is the proof. Leaves
that share a record share the way to it, so the upper levels are walked once
per record and not once per document. Ranks come from a range sort, so a
language that holds most documents is many tasks' work.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from loglens.operators.lineage import Intermediates

#: Levels of the tree that one record spans; it has up to 2 ** LEVELS children.
LEVELS = 8
#: The columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """``leaves``: one row per document with its ``tree`` (language) and rank
    ``pos`` in it. ``subroots``: one row per language. ``records``: ``digest``,
    ``children`` and ``height`` of the stored nodes, by ``level`` above the
    leaves; ``upper`` holds those above the subroots."""

    leaves: DataFrame
    subroots: DataFrame
    records: DataFrame
    upper: DataFrame


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values with their lengths, so that none can run into the next. NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _nodes(children: list[str], height: int) -> list[list[str]]:
    """The digests of a record's children and of every level above them."""
    levels = [list(children)]
    for _ in range(height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


@F.pandas_udf(StringType())
def _top(children: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([_nodes(c, h)[-1][0] for c, h in zip(children, height, strict=True)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _segments(children: pd.Series, height: pd.Series) -> pd.Series:
    """For each child, the nodes not chosen on the way down to it, lowest first; empty where it has no neighbour."""
    out = []
    for c, h in zip(children, height, strict=True):
        levels = _nodes(c, h)
        out.append([[level[at] if (at := i >> k ^ 1) < len(level) else "" for k, level in enumerate(levels[:h])] for i in range(len(c))])
    return pd.Series(out, dtype=object)


def _ranked(rows: DataFrame, tables: Intermediates, group: str, *order: str) -> DataFrame:
    """``rows`` with a number ``tree`` for each ``group``, ascending with it,
    their rank ``pos`` in it from 0, and its number of rows ``n``."""
    by = [group, *order]
    dealt = tables.save(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    runs = dealt.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("rows"))
    own = Window.partitionBy("_group")
    before = F.sum("rows").over(own.orderBy("_part")) - F.col("rows")
    # Stored, so that Spark knows how small it is: one row per group and partition.
    runs = tables.save(runs.select("_group", "_part", F.min("first").over(own).alias("tree"), (F.col("first") - before).alias("_base"), F.sum("rows").over(own).alias("n")))
    placed = dealt.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return placed.select(*rows.columns, "tree", (F.col("_row") - F.col("_base")).alias("pos"), "n")


def _record_levels(n: Column) -> Column:
    """Records on the way from the top of a tree of n leaves to a leaf; a lone leaf has one, of height 0."""
    return F.greatest(F.lit(1), F.ceil(_height(n) / LEVELS)).cast("int")


def _height(n: Column) -> Column:
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _grow(nodes: DataFrame, tables: Intermediates) -> tuple[DataFrame, DataFrame]:
    """The records above ``nodes`` (tree, pos, n, digest), and the top digest of each tree."""
    most = nodes.agg(F.max(_record_levels(F.col("n")))).first()[0] or 1
    records, tops = [], []
    for level in range(1, most + 1):
        pages = nodes.groupBy("tree", "n", F.shiftright("pos", LEVELS).alias("pos")).agg(F.sort_array(F.collect_list(F.struct("pos", "digest")))["digest"].alias("children"))
        height = F.least(F.lit(LEVELS), _height(F.col("n"))).alias("height")
        pages = tables.save(pages.select("tree", "n", "pos", "children", height).withColumn("digest", _top("children", "height")))
        # Equal content has one record.
        records.append(pages.groupBy("digest").agg(F.first("children").alias("children"), F.first("height").alias("height")).withColumn("level", F.lit(level)))
        above = pages.select("tree", "pos", F.shiftright(F.col("n") + (1 << LEVELS) - 1, LEVELS).alias("n"), "digest")
        tops.append(above.where("n = 1").select("tree", "digest"))
        nodes = above.where("n > 1")
    return reduce(DataFrame.union, records), reduce(DataFrame.union, tops)


def build_manifest(docs: DataFrame, *keep: str) -> Manifest:
    """The manifest of ``docs`` (the columns of COVERED; ``keep`` ride along in ``leaves``).

    NULL is a value of its own in every column; a NULL language comes first.
    Rows with equal doc_id and language are ordered by digest; equal rows are
    one leaf each. An empty table has no root.
    """
    tables = Intermediates(docs.sparkSession)
    leaves = _ranked(docs.select("doc_id", "lang", *keep, leaf_digest(*map(F.col, COVERED)).alias("leaf")), tables, "lang", "doc_id", "leaf")
    records, tops = _grow(leaves.select("tree", "pos", "n", F.col("leaf").alias("digest")), tables)
    sizes = leaves.groupBy("tree").agg(F.first("n").alias("size"))
    # The subroots are the leaves of one more tree, in order of language.
    subroots = tops.join(sizes, "tree").select(F.lit(0).alias("whole"), F.col("tree").alias("lang_tree"), "size", "digest")
    subroots = tables.save(_ranked(subroots, tables, "whole", "lang_tree"))
    upper, root = _grow(subroots.select("tree", "pos", "n", "digest"), tables)
    root = tables.save(root.select(F.col("tree"), F.col("digest").alias("root")))
    return Manifest(leaves, subroots.join(root, "tree"), records, upper)


def _descend(tops: DataFrame, records: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (tree, pos and others) with the ``path`` of each leaf: the nodes
    beside its way to the top, from the leaf upwards. ``tops``: tree, n, digest."""
    others = [c for c in wanted.columns if c not in ("tree", "pos")]
    levels = tops.agg(F.max(_record_levels(F.col("n")))).first()[0] or 1
    # The children wanted of each record, by level.
    page = F.shiftright("pos", LEVELS).alias("page")
    asked = [wanted.groupBy("tree", page).agg(F.collect_list(F.struct("pos", *others)).alias("children_wanted"))]
    for _ in range(levels - 1):
        asked.append(asked[-1].select("tree", F.col("page").alias("pos")).groupBy("tree", page).agg(F.collect_list(F.struct("pos")).alias("children_wanted")))
    at = tops.select("tree", F.lit(0).cast("long").alias("page"), "digest", _record_levels(F.col("n")).alias("level"), F.array().cast("array<array<string>>").alias("way"))
    for level in range(levels, 0, -1):
        here = at.where(F.col("level") == level).join(records.where(F.col("level") == level).drop("level"), "digest").join(asked[level - 1], ["tree", "page"])
        steps = here.withColumn("segments", _segments("children", "height")).select("tree", "children", "segments", "way", F.explode("children_wanted").alias("child"))
        digit = F.col("child.pos").bitwiseAND((1 << LEVELS) - 1).cast("int")
        way = F.concat("way", F.array(F.get("segments", digit)))
        if level == 1:
            return steps.select("tree", "child.pos", *(F.col("child")[c].alias(c) for c in others), F.flatten(F.reverse(way)).alias("path"))
        down = steps.select("tree", F.col("child.pos").alias("page"), F.get("children", digit).alias("digest"), F.lit(level - 1).alias("level"), way.alias("way"))
        at = at.where(F.col("level") < level).union(down)


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Proofs for some rows of ``manifest.leaves``, by default for all.

    Adds ``path`` and ``pos`` (to fold a leaf to its ``subroot``), ``upper_path``
    and ``upper_pos`` (to fold that to the ``root``).
    """
    leaves = manifest.leaves if leaves is None else leaves
    roots = manifest.subroots
    whole = roots.select("tree", "n", F.col("root").alias("digest")).distinct()
    upper = _descend(whole, manifest.upper, roots.select("tree", "pos", "lang_tree", F.col("digest").alias("subroot"), "root"))
    upper = upper.select(F.col("lang_tree").alias("tree"), "subroot", "root", F.col("pos").alias("upper_pos"), F.col("path").alias("upper_path"))
    upper = Intermediates(leaves.sparkSession).save(upper)
    own = _descend(roots.select(F.col("lang_tree").alias("tree"), F.col("size").alias("n"), "digest"), manifest.records, leaves.drop("n"))
    return own.join(upper, "tree").drop("tree")


def fold(digest: Column, path: Column, pos: Column) -> Column:
    """The top digest that a leaf at rank ``pos`` leads to with the nodes of its ``path``."""
    start = F.struct(digest.alias("digest"), pos.cast("long").alias("pos"))
    both = lambda x, s: F.when(x["pos"] % 2 == 0, F.concat(x["digest"], s)).otherwise(F.concat(s, x["digest"]))
    return F.aggregate(path, start, lambda x, s: F.struct(F.sha2(both(x, s), 256).alias("digest"), F.shiftright(x["pos"], 1).alias("pos")), lambda x: x["digest"])


def check_claims(docs: DataFrame) -> DataFrame:
    """Whether the leaf each document claims (column ``claimed``, see
    ``leaf_digest``) belongs to the manifest of ``docs`` at that document's place.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (hash of
    the proof's nodes from the leaf upwards), ``folded_root`` (what the claimed
    leaf leads to) and ``verified``. A NULL claim is never verified.
    """
    proofs = prove(build_manifest(docs, "claimed"))
    folded = fold(fold(F.col("claimed"), F.col("path"), F.col("pos")), F.col("upper_path"), F.col("upper_pos"))
    proof = F.sha2(F.concat(F.array_join("path", ""), F.array_join("upper_path", "")), 256)
    return proofs.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
