"""A small filter that tells which rows can't have a partner in a join, before their texts move.

The filter is a bitmap of fixed size, whatever the number of rows. A row whose bit is not set has no
partner; one whose bit is set may have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 1 MB is broadcast, in parts of 4 KB.
BITS = 1 << 23


def bit_of(row: Column) -> Column:
    return F.pmod(row, F.lit(BITS)) + 1


def with_maybe(docs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Add ``maybe`` to ``docs``: whether the value of a long column may be among those of ``rows``.

    It is false for null. ``docs`` must have no column ``part`` or ``held``.
    """
    bit = bit_of(F.col(column))
    part, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    parts = rows.where(F.col(column).isNotNull()).groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("held"))
    byte = F.conv(F.hex(F.substring("held", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(parts), part == F.col("part"), "left").withColumn("maybe", maybe).drop("part", "held")
