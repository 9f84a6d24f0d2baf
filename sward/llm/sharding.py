"""Shards of nearly equal size, by range partitioning with sampled splitters.

Rows are ordered by a key of the text's checksum and a hash of the id, so equal texts lie side by
side and even the largest group of copies can be divided. A sample in which a row's chance grows
with its size gives quantiles as splitters; a range that still holds too much is subdivided. Each
range is then sorted by one task, and running totals over the ranges cut the whole order into shards.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.sources.workdir import stored

#: Rows that a range should hold, ranges for each shard at least, and sampled rows for each range.
RANGE_ROWS = 200_000
RANGES_PER_SHARD = 4
SAMPLED_PER_RANGE = 50
#: Times the mean from which a range is subdivided.
OVERFULL = 2.0


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What sharding needs of each row: id, size (UTF-8 bytes and 1 more), checksum and place in the order."""
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size")
    crc = F.crc32(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("text_crc32")
    place = F.shiftleft("text_crc32", 31).bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit((1 << 31) - 1)))
    return docs.select(F.col(key), size, crc).withColumn("place", place)


def in_ranges(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """Add the number of the range that holds each row: how many splitters lie below its place."""
    edges = np.array(sorted(splitters), dtype=np.int64)

    @F.pandas_udf("int")
    def found(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, places.to_numpy(), side="left").astype(np.int32))

    return rows.withColumn("range", found("place"))


def splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """At least ``ranges`` - 1 places that divide the rows into ranges of similar size.

    There are a few for each 200,000 rows, so they fit in the driver.
    """
    chance = F.col("size") * F.lit(ranges * SAMPLED_PER_RANGE / total)
    draw = F.xxhash64("place", F.lit("sample")).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.where(draw < chance).agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0]
    edges = set(found or [])
    while True:
        held = in_ranges(rows, list(edges)).groupBy("range").agg(
            F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high"),
            F.percentile_approx("place", [0.25, 0.5, 0.75], 1000).alias("quarters"),
        )
        # a range of one place holds copies of one row, which stay together
        overfull = held.where((F.col("size") > OVERFULL * total / ranges) & (F.col("low") < F.col("high"))).collect()
        new = {q for r in overfull for q in (*r["quarters"], (r["low"] + r["high"]) // 2) if r["low"] <= q < r["high"]}
        if not new - edges:
            return sorted(edges)
        edges |= new


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose sizes differ by about one row at most.

    Returns ``key``, size, text_crc32, shard and slot, the row's place in its shard without gaps.
    A null text has size 1. Equal rows each get a slot. An empty table gives an empty result.
    """
    rows = stored(sized(docs, key, text), "sharding")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    ranges = max(RANGES_PER_SHARD * shards, ceil(count / RANGE_ROWS))
    edges = splitters(rows, ranges, total) if count else []
    order = Window.partitionBy("range").orderBy("place", key, "size")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = in_ranges(rows, edges).select(
        key, "size", "text_crc32", "range",
        (F.row_number().over(order) - 1).cast("long").alias("row"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
    )
    held = in_ranges(rows, edges).groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    # one row for each range, of which there are a few for each 200,000 rows
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select(
        "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
    )
    middle = F.col("bytes_before") + F.col("start") + F.col("size") / 2
    placed = ranked.join(F.broadcast(offsets), "range").select(
        key, "size", "text_crc32", F.floor(middle * shards / F.lit(total or 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("row"),
    )
    placed = stored(placed, "sharding")
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    joined = placed.join(F.broadcast(first), "shard")
    return joined.select(key, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
