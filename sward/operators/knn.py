"""Exact k-nearest neighbours without comparing every pair of points.

Points are placed in a grid of cubic cells over up to three coordinates. A
query point is compared only with points in its own and the adjacent cells.
Any point outside that block differs by more than one cell size ``h`` in some
grid coordinate, so it is farther than ``bound(h)``. A query is settled once
it has ``k`` candidates within ``bound(h)`` (nothing outside can beat them),
or once every other point is a candidate. Unsettled queries retry with twice
the cell size. Each round is one distributed equi-join; only the number of
unsettled queries returns to the driver.
"""

from __future__ import annotations

import itertools
import math
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sward.sources.workdir import stored


def exact_knn(
    points: DataFrame,
    id_col: str,
    grid_cols: list[str],
    k: int,
    distance: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    bound: Callable[[float], float],
) -> DataFrame:
    """Per point: rank 1..min(k, others), the neighbour's id and distance, ordered by distance then id.

    ``distance(left, right)`` builds the distance from column getters of the
    query and candidate points; it must be at least the Euclidean distance over
    ``grid_cols`` after ``bound`` (``bound(h)`` is the least distance of a point
    whose grid coordinates differ by more than ``h``). Points without coordinates
    have no neighbours.
    """
    d = len(grid_cols)
    # Every round reads the points again; a stored table computes them once.
    points = stored(points, "knn_points")
    stats = points.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(grid_cols)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(grid_cols)],
    ).first()
    n = stats["n"]
    if n <= 1:
        return points.sparkSession.createDataFrame([], _schema(points, id_col))
    extent = max([stats[f"hi{i}"] - stats[f"lo{i}"] for i in range(d)] + [1e-9])
    h = extent * min(1.0, (max(k, 1) / n) ** (1.0 / d))
    offsets = [list(o) for o in itertools.product([-1, 0, 1], repeat=d)]
    offset_col = F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets])

    cols = points.columns
    pending = points.select(*cols)
    results = None
    while True:
        radius = bound(h)
        # Cells wider than the whole extent: the adjacent ones hold every point, so all points settle.
        whole = h > extent
        cell = [F.floor(F.col(c) / F.lit(h)).cast("long") for c in grid_cols]
        base = points.select(*[F.col(c).alias(f"r_{c}") for c in cols], *[x.alias(f"_c{i}") for i, x in enumerate(cell)])
        q = pending.select(*[F.col(c).alias(f"l_{c}") for c in cols], *[x.alias(f"_q{i}") for i, x in enumerate(cell)])
        q = q.select("*", F.explode(offset_col).alias("_o")).select(
            *[F.col(f"l_{c}") for c in cols], *[(F.col(f"_q{i}") + F.col("_o")[i]).alias(f"_c{i}") for i in range(d)]
        )
        pairs = q.join(base, [f"_c{i}" for i in range(d)]).where(F.col(f"l_{id_col}") != F.col(f"r_{id_col}"))
        dist = distance(lambda c: F.col(f"l_{c}"), lambda c: F.col(f"r_{c}"))
        pairs = pairs.select(F.col(f"l_{id_col}").alias("_id"), F.col(f"r_{id_col}").alias("_other"), dist.alias("_dist"))
        per = pairs.groupBy("_id").agg(
            F.count(F.lit(1)).alias("_cands"), F.count(F.when(F.col("_dist") <= radius, 1)).alias("_near")
        )
        settled = per.where(F.lit(whole) | (F.col("_near") >= k) | (F.col("_cands") >= n - 1)).select("_id", "_cands", "_near")
        w = Window.partitionBy("_id").orderBy("_dist", "_other")
        ranked = (
            pairs.join(settled, "_id")
            .where(F.lit(whole) | (F.col("_cands") >= n - 1) | (F.col("_dist") <= radius))
            .select("_id", "_other", "_dist", F.row_number().over(w).alias("_rank"))
            .where(F.col("_rank") <= k)
        )
        results = ranked if results is None else results.unionByName(ranked)
        # A stored table keeps each round's plan short and survives lost executors.
        pending = stored(pending.join(settled.select(F.col("_id").alias(id_col)), id_col, "left_anti"), "knn_pending")
        if whole or pending.isEmpty():
            break
        h *= 2
    return results.select(
        F.col("_id").alias(id_col), F.col("_rank").cast("int").alias("rank"),
        F.col("_other").alias("neighbour"), F.col("_dist").alias("distance"),
    )


def _schema(points: DataFrame, id_col: str) -> str:
    t = points.schema[id_col].dataType.simpleString()
    return f"{id_col} {t}, rank int, neighbour {t}, distance double"


def chord_bound(radius_km: float) -> Callable[[float], float]:
    """Least great-circle distance (km) of points whose unit vectors differ by more than h in a coordinate."""
    return lambda h: 2 * radius_km * math.asin(min(h, 2.0) / 2)


def euclidean_bound(h: float) -> float:
    return h
