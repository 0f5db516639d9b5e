"""Prefix trie of conversations: which opening turns they share, and how many
tokens a model need not read again if each shared opening is computed once.

The turns of a conversation are hashed into one path, and all paths are sorted
across the cluster. In sorted order the turns that neighbours share hold the
whole trie: a task takes these edges from the deepest up and joins conversations
with union-find, and every join of components is a branching node. Only nodes
that reach the first or last path of a task can go on in the next one. These
forests are contracted to such nodes, which are added up by key after what
neighbouring tasks both counted is taken off again.

Equal conversations lie side by side, over as many tasks as they need, so
neither they nor an opening that all conversations share are one task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates

#: Bytes of a turn's hash in a path.
TURN = 16
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: With a key: a node that may go on in other tasks. With a first path: the outer paths of a task.
_SPINE = "key binary, parent_key binary, ends_from long, ends string"
_EDGE = "first_path binary, first_conv long, first_words array<long>, last_path binary"
_EMPTY = hashlib.sha256(b"").hexdigest()


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with alike."""
    most, at = min(len(a), len(b)) // TURN, 0
    while at < most and a[at * TURN : (at + 1) * TURN] == b[at * TURN : (at + 1) * TURN]:
        at += 1
    return at


def _keys(path: bytes) -> list[bytes]:
    """A key for each node on a path, the root included."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for at in range(0, len(path), TURN):
        running.update(path[at : at + TURN])
        keys.append(running.digest())
    return keys


def merge_paths(lengths: list[int], shared: list[int], least: list[int]) -> list[list]:
    """The trie of sorted distinct paths; ``shared[k]``: turns that path k shares
    with path k - 1. Returns runs of nodes with the same members, lower ones
    first: first and last path, depths of the highest and lowest node, children
    of the lowest, smallest of ``least``, and the place of the run above."""
    n = len(lengths)
    root, first, last, least, bottom = list(range(n)), list(range(n)), list(range(n)), list(least), list(lengths)
    children, below, runs = [0] * n, [[] for _ in range(n)], []

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    def close(k: int, high: int) -> None:
        """Ends a component's run at depth ``high``; its next node is the one above."""
        runs.append([first[k], last[k], high, bottom[k], children[k], least[k], -1])
        for run in below[k]:
            runs[run][-1] = len(runs) - 1
        below[k], children[k], bottom[k] = [len(runs) - 1], 1, high - 1

    for k in sorted(range(1, n), key=lambda k: -shared[k]):
        a, b = find(k - 1), find(k)
        for x in (a, b):
            if bottom[x] > shared[k]:
                close(x, shared[k] + 1)
        if len(below[b]) > len(below[a]):
            a, b = b, a
        root[b] = a
        below[a] += below[b]
        children[a] += children[b]
        first[a], last[a], least[a] = min(first[a], first[b]), max(last[a], last[b]), min(least[a], least[b])
    close(find(0), 0)
    return runs


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's conversations, which come sorted by path and id."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "words", "conv_id")), strict=True))
    paths, words, ids = [], [], []
    for path, same in groupby(rows, key=lambda r: r[0]):
        start = next(same)
        paths.append(path)
        words.append([0, *accumulate(start[1])])
        ids.append([start[2], *(r[2] for r in same)])
    if not paths:
        return
    n = len(paths)
    lengths = [len(p) // TURN for p in paths]
    shared = [0, *(_shared(a, b) for a, b in zip(paths, paths[1:], strict=False))]
    total = lambda x: [0, *accumulate(x)]
    members = total(map(len, ids))
    read = total(w[-1] * len(i) for w, i in zip(words, ids, strict=True))  # by all members
    distinct = total(w[-1] - w[s] for w, s in zip(words, shared, strict=True))  # in the nodes a path adds
    leaves = total(k + 1 == n or shared[k + 1] < lengths[k] for k in range(n))
    keys = {0: _keys(paths[0]), n - 1: _keys(paths[-1])}
    runs = merge_paths(lengths, shared, [i[0] for i in ids])
    outer = lambda run: keys[0] if run[0] == 0 else keys[n - 1] if run[1] == n - 1 else None
    out = []
    for run in runs:
        first, last, high, low, children, least, above = run
        sums, own = [x[last + 1] - x[first] for x in (members, read, distinct, leaves)], outer(run)
        spine = own or (above >= 0 and outer(runs[above]))
        for depth in range(high, low + 1):
            before = words[first][max(depth - 1, 0)]
            saved = sums[1] - sums[0] * before - (sums[2] + words[first][shared[first]] - before)
            parent = None if depth == 0 else least if depth > high else runs[above][5]
            hangs = depth > 0 and (own or depth == high and spine)
            ends = ids[first] if depth == low == lengths[first] else ()
            text = ",".join(map(str, ends))
            out.append((
                least, depth, None if hangs else parent, sums[0], children if depth == low else 1, sums[3], saved,
                None if own else hashlib.sha256(text.encode()).hexdigest() if ends else _EMPTY,
                own[depth] if own else None, spine[depth - 1] if hangs else None, ends[0] if own and ends else None, text if own and ends else None,
                None, None, None, None,
            ))
            if len(out) == 10_000:
                yield _batch(out)
                out = []
    out.append((*[None] * 12, paths[0], ids[0][0], words[0], paths[-1]))
    yield _batch(out)


_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str = f"{_NODE}, {_SPINE}, {_EDGE}") -> pa.RecordBatch:
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")), strict=True)
    return pa.record_batch([pa.array(c, _TYPES[k]) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=list(names))


_COUNTED_TWICE = "key binary, n_children long, n_leaves long, saved_tokens long"


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task and the one before it both counted in the nodes that they share."""
    for batch in batches:
        for before, path, words in zip(*(batch[c].to_pylist() for c in ("before", "first_path", "first_words")), strict=True):
            both = _shared(before, path)
            leaf = both * TURN == len(before)  # goes on in this task
            keys = _keys(path[: both * TURN])
            yield _batch([(keys[d], -(both > d), -leaf, words[both] - words[max(d - 1, 0)]) for d in range(both + 1)], _COUNTED_TWICE)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over the lists of each node, which come in order."""
    rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["ends"], strict=True))
    for key, parts in groupby(rows, key=lambda r: r[0]):
        running = hashlib.sha256(next(parts)[1].as_py().encode())
        for _, part in parts:
            running.update(b"," + part.as_py().encode())
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of opening turns (role and text).

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    conv_ids that exist without a turn. ``conv_id`` is the smallest one that
    starts with the node's turns, ``parent_conv_id`` that of the node above
    (NULL for the root, which has depth 0). ``n_convs`` counts conversations,
    ``n_children`` the next turns, ``n_leaves`` the ends without a next turn at
    or below the node. ``saved_tokens``: words that need not be read again at or
    below it, if every node is read once. ``ends_sha256``: hash of the ids, in
    ascending order and joined by commas, of the conversations that end there.

    Turns are in order of ``turn``, NULL first, equal ones in a fixed order.
    NULL roles and texts are empty, repeated rows are turns of their own, rows
    without a conv_id are ignored. An empty table gives no rows. A conversation's
    path takes 16 bytes a turn.
    """
    tables = Intermediates(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
        F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")).cast("long").alias("words"),
    ).alias("turn")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, turn)
    if conversations is not None:
        rows = rows.union(conversations.select(conv_id, F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = tables.save(ordered.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.words").alias("words")))
    by = ["path", "conv_id"]
    found = tables.save(paths.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_forest, f"{_NODE}, {_SPINE}, {_EDGE}"))
    tables.drop(paths)

    # One row per task: its outer paths, next to those of the task before it.
    edges = found.where("first_path IS NOT NULL").withColumn("before", F.lag("last_path").over(Window.orderBy("first_path", "first_conv")))
    twice = edges.where("before IS NOT NULL").select("before", "first_path", "first_words").mapInArrow(_corrections, _COUNTED_TWICE)
    parts = found.where("key IS NOT NULL")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spine = parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *added)
    spine = tables.save(spine)
    ends = parts.where("ends IS NOT NULL").select("key", "ends_from", "ends").repartition("key").sortWithinPartitions("key", "ends_from")
    ends = ends.mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    above = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))

    names = [c.split(" ")[0] for c in _NODE.split(", ")]
    inner = found.where("key IS NULL AND first_path IS NULL")
    hanging = inner.where("parent_key IS NOT NULL").drop("parent_conv_id").join(above, "parent_key")
    outer = spine.join(above, "parent_key", "left").join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY)))
    return inner.where("parent_key IS NULL").select(names).union(hanging.select(names)).union(outer.select(names))
