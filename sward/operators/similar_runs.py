"""The most similar training runs of each test run, found exactly and block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward.operators.forests import standardised

# Rows of a site that are compared at once on either side.
BLOCK_ROWS = 4096


def _blocks(rows: DataFrame, identity: list[str], prefix: str, label: str) -> DataFrame:
    """Prefixed rows with standardised inputs ``z``, in ``<prefix>block`` of ``<prefix>blocks`` of about BLOCK_ROWS rows."""
    sizes = rows.groupBy("Weather").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(f"{prefix}blocks"))
    return rows.join(sizes, "Weather").select(
        F.col("Weather").alias("Weather"), *[F.col(c).alias(prefix + c) for c in (*identity, label)], standardised(F.col("x"), F.col("means"), F.col("deviations")).alias("z"),
        f"{prefix}blocks", F.pmod(F.xxhash64(*identity), f"{prefix}blocks").alias(f"{prefix}block"),
    )


def _nearest(asked: list[str], held: list[str], count: int) -> Callable:
    def compared(test: pd.DataFrame, past: pd.DataFrame) -> pd.DataFrame:
        if test.empty or past.empty:
            return pd.DataFrame(columns=[*asked, *held, "distance"])
        past = past.sort_values(held).reset_index(drop=True)
        inputs, out = np.stack(past["z"]), []
        for place, z in enumerate(test["z"]):
            distance = np.sqrt(((inputs - z) ** 2).sum(axis=1))
            best = np.argsort(distance, kind="stable")[:count]  # ties keep the order of the runs
            out.append(past.loc[best, held].assign(distance=distance[best], place=place))
        near = pd.concat(out)
        rows = test[asked].iloc[near.pop("place")].reset_index(drop=True)
        return pd.concat([rows, near.reset_index(drop=True)], axis=1)

    return compared


def nearest_rows(test: DataFrame, past: DataFrame, identity: list[str], label: str, count: int) -> DataFrame:
    """For each row of ``test``, the ``count`` nearest rows of ``past`` of its site, nearest first.

    Both have the site as ``Weather``, inputs ``x`` with ``means`` and ``deviations``, and whole-number
    columns ``identity`` that name a row within its site and order ties. Every block of a site's test rows
    meets every block of its past rows, and each pair of blocks keeps the best rows only. Columns of past
    rows are prefixed with ``past_``.
    """
    asked, held = _blocks(test, identity, "test_", label), _blocks(past, identity, "past_", label)

    def facing(rows: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
        """Each row once for every block on the other side of its site."""
        blocks = other.select("Weather", F.col(f"{prefix}blocks").alias("facing")).distinct()
        numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("facing") - 1))
        return rows.join(blocks, "Weather").withColumn(f"{prefix}block", numbers).drop("facing", "test_blocks", "past_blocks")

    asked, held = facing(asked, held, "past_"), facing(held, asked, "test_")
    names = [[p + c for c in (*identity, label)] for p in ("test_", "past_")]
    kinds = ", ".join(f"{c} {'double' if c.endswith(label) else 'int'}" for c in names[0] + names[1])
    keys = ["Weather", "test_block", "past_block"]
    near = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        _nearest(["Weather", *names[0]], names[1], count), f"Weather string, {kinds}, distance double"
    )
    order = Window.partitionBy("Weather", *names[0][:-1]).orderBy("distance", *names[1][:-1])
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("Weather", *[F.col(f"test_{c}").alias(c) for c in identity], "rank", F.col(f"test_{label}").alias(label), *names[1], "distance")
