"""Places of rows in a random but repeatable order within each group, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading bits of a row's hash that name its block; a group is ranked in up to 2^BLOCK_BITS tasks.
BLOCK_BITS = 8


def shuffled_places(rows: DataFrame, group: list[str], identity: list[str], seed: int, name: str = "place") -> DataFrame:
    """Adds ``name``: each row's place, from 0, in its group's order by a seeded hash of ``identity``.

    Rows are ranked within blocks of the hash; a block starts where the ones before it end. Group
    columns must not be NULL. Rows equal in ``identity`` get places in any order.
    """
    drawn = rows.withColumn("_drawn", F.xxhash64(F.lit(seed), *identity)).withColumn(
        "_block", F.shiftrightunsigned("_drawn", 64 - BLOCK_BITS)
    )
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy(*group, "_block").count().select(*group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*group, "_block").orderBy("_drawn", *identity)) - 1
    placed = drawn.withColumn("_within", within).join(starts, [*group, "_block"])
    return placed.withColumn(name, F.col("_start") + F.col("_within")).select(*rows.columns, name)
