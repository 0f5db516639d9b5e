"""Substring deduplication with fixed-block anchors.

Every text is cut into non-overlapping blocks of five words, which are the
index. Every rolling window of five words probes it. A repeat of twenty words
holds at least three whole blocks of the other text in a row, so three hits
five words apart are an anchor; a block that only hits itself does not count.
Around anchors the full windows of twenty words are compared, which extends
the hits to the exact ends of each repeat.

The index is a bitmap of fixed size that every task can hold. A corpus too
large for it gets more false anchors and so more windows to compare, never a
different result. A task forwards each distinct window once, with its earliest
place, so a passage that a third of all documents share is no hot key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.word_hashes import hash_windows, hash_words, slices
from loglens.operators.lineage import Intermediates

WINDOW, BLOCK, IN_A_ROW = 20, 5, 3
#: Binary logarithms of the bits of the block index, and of one part of it.
INDEX_BITS, PART_BITS = 28, 19
#: Windows are compared in groups by hash: at least so many groups, of about so many words of text.
LEAST_GROUPS, GROUP_WORDS = 256, 1 << 21
#: Text bytes that a task works on at once, next to the block index that it holds.
TEXT_BYTES = 1 << 21


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - INDEX_BITS)).astype(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted keys, and where each but the first begins."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.concatenate([[0], cuts])] if len(keys) else keys, cuts


def _packed(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in np.split(values, cuts)] if len(values) else []


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index bits of all blocks, packed by part of the index. A bit stands
    once for each slice of text, or twice if several of its blocks have it."""
    for batch in batches:
        for texts in slices(batch, size=TEXT_BYTES):
            hashes, _, place = hash_windows(*hash_words(texts["text"]), BLOCK)
            bits, n = np.unique(_bit(hashes[place % BLOCK == 0]), return_counts=True)
            parts, cuts = _runs(bits >> PART_BITS)
            n_blocks = [int(x.sum()) for x in np.split(n, cuts)] if len(n) else []
            twice = np.minimum(n, 2)
            low = np.repeat(bits & ((1 << PART_BITS) - 1), twice).astype(np.int32)
            packed = _packed(low, np.cumsum(twice)[cuts - 1])
            yield pa.record_batch({"part": pa.array(parts, pa.int64()), "bits": pa.array(packed, pa.binary()), "n": pa.array(n_blocks, pa.int64())})


def _index_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    n = np.bincount(np.frombuffer(b"".join(rows["bits"]), np.int32), minlength=1 << PART_BITS)
    seen, again = (np.packbits(n > least, bitorder="little").tobytes() for least in (0, 1))
    return pd.DataFrame({"part": [key[0]], "seen": [seen], "again": [again], "n": [rows["n"].sum()]})


def _block_index(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Bitmaps of the blocks that occur, and that occur again; the number of blocks."""
    tables = Intermediates(texts.sparkSession)
    blocks = texts.mapInArrow(_blocks, "part long, bits binary, n long")
    parts = tables.save(blocks.groupBy("part").applyInPandas(_index_part, "part long, seen binary, again binary, n long"))
    seen, again = np.zeros((2, (1 << INDEX_BITS) // 8), np.uint8)
    total, size = 0, (1 << PART_BITS) // 8
    for row in parts.toLocalIterator():  # at most 2 * 2 ** INDEX_BITS bits
        for bitmap, bits in ((seen, row["seen"]), (again, row["again"])):
            bitmap[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(bits, np.uint8)
        total += row["n"]
    tables.drop(parts)
    return seen, again, total


def _anchored(words: np.ndarray, counts: np.ndarray, seen: np.ndarray, again: np.ndarray) -> np.ndarray:
    """For every word: whether a window of WINDOW words that starts there holds an anchor."""
    hashes, text, place = hash_windows(words, counts, BLOCK)
    bits = _bit(hashes)
    hit = np.where(place % BLOCK == 0, again[bits >> 3], seen[bits >> 3]) >> (bits & 7).astype(np.uint8) & 1
    hits = np.zeros(len(words) + WINDOW, bool)
    hits[(np.cumsum(counts) - counts)[text] + place] = hit
    n = len(words) + BLOCK
    row = hits[:n] & hits[BLOCK : n + BLOCK] & hits[2 * BLOCK : n + 2 * BLOCK]
    return np.logical_or.reduce([row[k : k + len(words)] for k in range(BLOCK)])


def _by_document(ids: np.ndarray, starts: np.ndarray) -> tuple[list[int], list[bytes]]:
    order = np.argsort(ids, kind="stable")
    doc_ids, cuts = _runs(ids[order])
    return doc_ids.tolist(), _packed(starts[order].astype(np.int32), cuts)


def _later(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash and place, which rows in it are the first of their hash,
    and which have a later place than that one. Equal rows of a table share
    their places, so neither is a repeat of the other."""
    order = np.lexsort((starts, ids, hashes))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    first = np.diff(hashes, prepend=~hashes[:1]) != 0
    earliest = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order, first, (ids != ids[earliest]) | (starts != starts[earliest])


def _probe(batches: Iterator[pa.RecordBatch], index: Broadcast, groups: int) -> Iterator[pa.RecordBatch]:
    """The windows with anchors: rows with a ``part`` hold the earliest place of
    each distinct window, rows with a ``doc_id`` the repeats found already."""
    names = ["part", "doc_id", "hashes", "ids", "starts"]
    for batch in batches:
        for texts in slices(batch, size=TEXT_BYTES):
            words, counts = hash_words(texts["text"])
            if not len(words):
                continue
            hashes, text, place = hash_windows(words, counts, WINDOW)
            held = _anchored(words, counts, *index.value)[(np.cumsum(counts) - counts)[text] + place]
            hashes, ids, place = hashes[held], texts["doc_id"].to_numpy()[text[held]], place[held].astype(np.int32)
            order, first, later = _later(hashes, ids, place)
            doc_ids, packed = _by_document(ids[order[later]], place[order[later]])
            none = [None] * len(doc_ids)
            yield pa.record_batch([pa.array(c, t) for c, t in zip((none, doc_ids, none, none, packed), (pa.int64(), pa.int64(), *[pa.binary()] * 3), strict=True)], names=names)
            order = order[first]
            hashes, ids, place = hashes[order], ids[order], place[order]
            # The order is by hash, so each group is one range of it.
            keys, cuts = _runs((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32))
            yield pa.record_batch([pa.array(keys.astype(np.int64)), pa.nulls(len(keys), pa.int64()), *(pa.array(_packed(x, cuts), pa.binary()) for x in (hashes, ids, place))], names=names)


def _resolve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    hashes, ids, starts = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("hashes", np.uint64), ("ids", np.int64), ("starts", np.int32)))
    order, _, later = _later(hashes, ids, starts)
    order = order[later]
    doc_ids, packed = _by_document(ids[order], starts[order])
    return pd.DataFrame({"doc_id": np.array(doc_ids, np.int64), "starts": packed})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, size=TEXT_BYTES):
            out = []
            for text, repeats in zip(rows["text"].to_pylist(), rows["repeats"].to_pylist(), strict=True):
                words = (text or "").encode().split()  # splits at ASCII white space
                kept = words
                if repeats:
                    starts = np.frombuffer(b"".join(repeats), np.int32)
                    edges = np.zeros(len(words) + WINDOW + 1, np.int64)
                    np.add.at(edges, starts[starts < len(words)], 1)
                    np.add.at(edges, starts[starts < len(words)] + WINDOW, -1)
                    kept = [words[i] for i in np.flatnonzero(edges.cumsum()[: len(words)] == 0)]
                joined = b" ".join(kept)
                out.append((joined.decode(), len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest()))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([rows["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True))], names=["doc_id", "text", "n_words", "n_removed", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (the words that stay, joined by spaces), ``n_words``,
    ``n_removed`` and ``kept_sha256`` of every document.

    A word goes if a window of twenty words over it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. All windows are
    judged on the input. NULL text counts as empty; texts of fewer than twenty
    words stay whole. Rows with the same doc_id are judged as one document. Rows
    with a NULL doc_id stay whole and are not compared. Windows are equal if
    their 64-bit hashes are. Only doc_id and text are read.
    """
    spark, tables = docs.sparkSession, Intermediates(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    compared = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    seen, again, n_blocks = _block_index(compared.select("text"))
    shared = spark.sparkContext.broadcast((seen, again))
    groups = max(LEAST_GROUPS, n_blocks * BLOCK // GROUP_WORDS)
    found = tables.save(compared.mapInArrow(lambda batches: _probe(batches, shared, groups), "part long, doc_id long, hashes binary, ids binary, starts binary"))
    across = found.where("part IS NOT NULL").groupBy("part").applyInPandas(_resolve, "doc_id long, starts binary")
    within = found.where("part IS NULL").select("doc_id", "starts")
    repeats = tables.save(across.union(within).groupBy("doc_id").agg(F.collect_list("starts").alias("repeats")))
    tables.drop(found)
    shared.unpersist()
    return rows.join(repeats, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")
