"""The manifest against a tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from loglens.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def root(rows: list[tuple]) -> str:
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    return top([top([leaf(r) for r in sorted(rows, key=order) if r[2] == lang]) for lang in languages])


def claims(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, "changed").otherwise(F.col("text"))  # made-up tampering
    claimed = merkle_manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), changed)
    return merkle_manifest.check_claims(table.withColumn("claimed", claimed)).collect()


@pytest.mark.parametrize("n", [1, 2, 3, 256, 257, 700])
def test_root_and_claims(spark, n):
    # The languages hold most documents, one, and a few; é sorts after z by its bytes.
    rows = [(k, "web", "en" if k % 50 else "é" if k else None, k, f"text {k}", "own") for k in range(n)]
    found = claims(spark, rows)
    assert len(found) == n and {r["root"] for r in found} == {root(rows)}
    assert {r["doc_id"]: r["leaf"] for r in found} == {r[0]: leaf(r) for r in rows}
    assert all(r["verified"] == (r["doc_id"] % 3 != 0) == (r["folded_root"] == r["root"]) for r in found)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (1, "", "en", 0, "", ""), (1, "", "en", 0, "", ""), (1, "a", "en", None, "b", ""), (2, "web", "zh", 1, "漢" * 200_000, "")]
    rows += [(7, "copy", "en", 4, "copy", "")] * 600
    found = claims(spark, rows)
    assert len(found) == len(rows) and {r["root"] for r in found} == {root(rows)} and all(r["verified"] for r in found)
    assert claims(spark, rows[:0]) == []


def test_proofs_of_a_few_documents(spark):
    rows = [(k, "web", "en", k, f"text {k}", "") for k in range(600)]
    manifest = merkle_manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    proofs = merkle_manifest.prove(manifest, manifest.leaves.where("doc_id IN (5, 599)"))
    folded = proofs.select("doc_id", merkle_manifest.fold(F.col("leaf"), F.col("path"), F.col("pos")).alias("top"), "subroot").collect()
    assert {r["doc_id"] for r in folded} == {5, 599} and all(r["top"] == r["subroot"] for r in folded)
