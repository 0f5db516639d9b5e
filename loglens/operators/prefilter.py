"""Leaving out rows without a partner before they are shuffled.

The keys that matter are marked in a bitmap of at most 8 MB, whatever their
number, which every task gets. A row whose bit is not set has surely no
partner. Hashes may coincide, so rows that pass still need the exact step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_BITS = 1 << 26


def with_possible_partner(rows: DataFrame, marked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without those whose ``keys`` are surely not in ``marked``
    (NULLs count as equal)."""
    number = (F.pmod(F.xxhash64(*keys), F.lit(MAP_BITS)) + 1).alias("_number")
    bits = marked.select(number).groupBy(F.bitmap_bucket_number("_number").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits"))
    found = rows.withColumn("_part", F.bitmap_bucket_number(number)).join(F.broadcast(bits), "_part")
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select(*rows.columns)
