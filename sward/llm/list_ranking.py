"""Ranks the elements of one long linked list whose links are spread over many tasks.

Each round brings linked elements into the same task, which merges every run of them that it holds
into the run's first element. The list shrinks until one task can hold what is left; then the merged
elements get their places back, round by round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward.sources.workdir import stored

#: Elements that a task merges at once, about 40 bytes each.
ELEMENTS_PER_TASK = 200_000
#: In the first round, elements whose ids share all but these low bits meet.
NEIGHBOUR_BITS = 16


def merge_runs(ids: np.ndarray, after: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For elements held together: the place of the first element of each one's run, the weight before
    it in the run, and the places of the last elements. ``after`` is -1 at the list's end."""
    order = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids, after, sorter=order), len(ids) - 1)
    here = order[at]
    linked = ids[here] == after
    first = np.arange(len(ids))
    first[here[linked]] = np.flatnonzero(linked)
    before = np.where((first != np.arange(len(ids)))[:, None], weights[first], 0)
    while not np.array_equal(further := first[first], first):
        before += before[first]
        first = further
    return first, before, np.flatnonzero(~linked)


def list_ranks(links: DataFrame, weights: list[str], per_task: int = ELEMENTS_PER_TASK) -> DataFrame:
    """The sum of each weight over all elements before an element of a linked list.

    ``links`` has a row for each element: ``id`` (long, not negative), ``next`` (the id that follows,
    null at the end) and the whole-number columns ``weights``. Ids that are close should be close in
    the list, which spares rounds. Returns ``id`` and the weights' sums under their names. An empty
    list gives no rows.
    """
    sums = [f"{w}_before" for w in weights]
    columns = ["id", "next", *weights]

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({c: [] for c in columns}, dtype="int64"), *frames])
        if held.empty:
            return
        ids, after, w = held["id"].to_numpy(), held["next"].to_numpy(), held[weights].to_numpy()
        first, before, last = merge_runs(ids, after, w)
        out = pd.DataFrame({"id": ids, "first": ids[first]})
        out = out.assign(**{s: before[:, i] for i, s in enumerate(sums)})
        run = np.full((len(ids), 1 + len(weights)), -1)
        run[first[last], 0] = after[last]
        run[first[last], 1:] = before[last] + w[last]
        yield out.assign(**{c: run[:, i] for i, c in enumerate(columns[1:])})

    schema = ", ".join(f"`{c}` long" for c in ["id", "first", *sums, *columns[1:]])
    left = stored(links.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *weights), "list-links")
    rounds: list[DataFrame] = []
    while (n := left.count()) > per_task:
        # A coin decides for each element whether it moves to its successor or stays to be joined.
        coin = [F.pmod(F.xxhash64(c, F.lit(len(rounds))), F.lit(2)) for c in ("id", "next")]
        pair = F.when((coin[0] == 0) & (coin[1] == 1), F.col("next")).otherwise(F.col("id"))
        key = pair if rounds else F.shiftright("id", NEIGHBOUR_BITS)
        spread = left.repartition(math.ceil(n / per_task), key)
        rounds.append(stored(spread.mapInPandas(merged, schema), "list-runs"))
        left = rounds[-1].where("id = first").select(*columns)
    ranks = left.repartition(1).mapInPandas(merged, schema).select("id", *sums)
    for found in reversed(rounds):
        ranks = stored(ranks, "list-ranks")
        inner = found.where("id <> first").select(F.col("id").alias("own"), F.col("first").alias("id"), *[F.col(s).alias(f"_{s}") for s in sums])
        ranks = ranks.unionByName(
            inner.join(ranks, "id").select(F.col("own").alias("id"), *[(F.col(s) + F.col(f"_{s}")).alias(s) for s in sums])
        )
    return ranks.select("id", *[F.col(s).alias(w) for s, w in zip(sums, weights, strict=True)])
