"""Line deduplication by overlapping three-line windows.

Every window of three consecutive lines is hashed. A window that also occurs
earlier (in a document with a smaller id, or further up in the same
document) marks its three lines; the marks of overlapping windows merge, and
marked lines are removed. The first occurrence of every window stays.

Only hashes and positions are shuffled to find the repeats. They are counted
with partial aggregation, so a window that a third of all documents share is
one row per task; marking its later occurrences is a join on the hash, whose
hot keys Spark splits. Most documents lose no line. A bitmap of fixed size tells
which may, and only their texts are shuffled to their marks; were it full, more
texts would travel, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import Intermediates

WINDOW = 3
#: Bits of the map of documents that lose lines (8 MB, sent to every task).
MAP_BITS = 1 << 26


def _may_be_in(marked: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``may``: false where their ``doc`` is surely not in ``marked``."""
    number = (F.pmod(F.xxhash64("doc"), F.lit(MAP_BITS)) + 1).alias("number")
    bits = marked.select(number).groupBy(F.bitmap_bucket_number("number").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    found = rows.withColumn("part", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "part", "left")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.withColumn("may", F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))).drop("part", "bits")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, plus ``n_lines``
    and ``n_removed`` (these replace columns of the same names).

    Lines end at ``\\n`` and are compared exactly; blank lines count. Texts of
    fewer than three lines have no window and stay whole; NULL text stays
    NULL with 0 lines. Rows with equal doc_id and text are one document: all
    of them keep what the first keeps. A NULL doc_id sorts first.
    """
    tables = Intermediates(docs.sparkSession)
    # The whole row travels in one struct, so no column name can clash.
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("text")).alias("doc"),
    )
    line = lambda i, k: F.get("lines", i + k)
    split = F.split(F.col("row.text"), "\n", -1).alias("lines")
    windows = tables.save(rows.select("doc", split).where(F.size("lines") >= WINDOW).select("doc", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("lines") - WINDOW),
        # Two hashes of 64 bits, so that windows do not collide by chance.
        lambda i: F.struct(
            F.xxhash64(*(line(i, k) for k in range(WINDOW))).alias("a"),
            F.xxhash64(F.lit(1), *(line(i, WINDOW - 1 - k) for k in range(WINDOW))).alias("b"),
        ),
    )).alias("start", "window")).select("doc", "start", "window.a", "window.b"))
    place = F.struct("doc", "start")
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = windows.join(first.select("a", "b", "first"), ["a", "b"]).where(place > F.col("first"))
    starts = tables.save(later.groupBy("doc").agg(F.array_sort(F.collect_set("start")).alias("starts")))
    tables.drop(windows)
    # Line ranges between one marked window and the next; overlapping windows leave none.
    spans = F.transform(
        F.sequence(F.lit(0), F.size("starts")),
        lambda i: F.struct(
            F.when(i == 0, 0).otherwise(F.get("starts", i - 1) + WINDOW).alias("begin"),
            F.coalesce(F.get("starts", i), F.size("lines")).alias("end"),
        ),
    )
    kept = F.flatten(F.transform(spans, lambda x: F.slice("lines", x["begin"] + 1, F.greatest(x["end"] - x["begin"], F.lit(0)))))
    checked = _may_be_in(starts, rows)
    whole = checked.where(~F.col("may")).select("row", F.lit(None).cast(starts.schema["starts"].dataType).alias("starts"))
    joined = whole.union(checked.where("may").join(starts, "doc", "left").select("row", "starts"))
    joined = joined.select("row", "starts", F.when(F.col("starts").isNotNull(), split).alias("lines"))
    result = joined.select("row", F.when(F.col("starts").isNotNull(), kept).alias("kept"))
    text = F.col("row.text")
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n", -1))).cast("long")
    own = {
        "text": F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n")).alias("text"),
        "n_lines": n_lines.alias("n_lines"),
        "n_removed": F.when(F.col("kept").isNull(), F.lit(0).cast("long")).otherwise(n_lines - F.size("kept")).alias("n_removed"),
    }
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return result.select(*(own[c] if c == "text" else F.col("row")[c].alias(c) for c in others), own["n_lines"], own["n_removed"])
