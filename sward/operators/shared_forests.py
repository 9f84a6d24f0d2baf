"""Random forests for many overlapping training sets at once.

Inputs are cut into bins, and a split is chosen from the count and the label sum of each bin. These sums
add up over rows. So a set that holds all sites but one takes the sums of all rows, which are made once,
and subtracts those of the few rows in which it differs. Sets of a few sites are grown from their own rows.

A row's weight in a tree's random sample depends on the row and the tree alone, so all sets share it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sward.operators.forests import MIN_BAGGED_ROWS

BINS = 32
# Rows whose sums one task makes for one tree.
ROWS_PER_SUM = 50_000
# Training sets whose forests one task grows.
SETS_PER_TASK = 8
# Gain, relative to the squared sum of a node, that is only rounding error.
LEAST_GAIN = 1e-9
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# Tests in level order, and the mean label of every node, of each tree; as bytes of numpy arrays.
GROWN = "set_key string, fold int, feature binary, cut binary, mean binary"
SUMS = "fold int, bagged boolean, tree int, path string, sums binary"


def cut_points(rows: DataFrame, n_inputs: int) -> np.ndarray:
    """Per input of the array column ``x``, the values between its bins, from the least value on."""
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    found = rows.agg(*[F.percentile_approx(F.get("x", F.lit(i)), shares, 1000).alias(f"c{i}") for i in range(n_inputs)]).first()
    return np.array([c if c is not None else [0.0] * (BINS - 1) for c in found], dtype=float)


def bin_places(values: pd.Series, cuts: np.ndarray) -> np.ndarray:
    """The bin of every input of each array, one byte each."""
    if values.empty:
        return np.zeros((0, len(cuts)), np.uint8)
    at = np.stack(values.to_numpy())
    return np.stack([np.searchsorted(c, at[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)


def binned(x: Column, cuts: np.ndarray) -> Column:
    """The bin of every input in ``x``, one byte each."""

    @F.pandas_udf("binary")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in bin_places(values, cuts)], dtype=object)

    return place(x)


def bins_of(frame: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(frame["bins"]), np.uint8).reshape(len(frame), -1)


def sample_weights(draws: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in a tree's sample: Poisson(1), drawn from the row's hash and the tree."""
    z = draws.astype(np.int64).view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53).astype(float)


def bin_sums(bins: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights and weighted labels summed by input and bin."""
    n_inputs = bins.shape[1]
    at = (bins + np.arange(n_inputs) * BINS).ravel()
    return np.stack([np.bincount(at, np.repeat(v, n_inputs), n_inputs * BINS) for v in (weights, weights * y)]).reshape(2, n_inputs, BINS)


def best_split(sums: np.ndarray) -> tuple[int, int, float, float] | None:
    """The input and bin after which a split lowers the squared error most, and the mean label of both sides."""
    left = sums.cumsum(axis=2)
    whole, left = left[:, :, -1:], left[:, :, :-1]
    right = whole - left
    possible = (left[0] > 0.5) & (right[0] > 0.5)
    if not possible.any():
        return None
    n_left, n_right = np.where(possible, left[0], 1.0), np.where(possible, right[0], 1.0)
    before = whole[1, 0, 0] ** 2 / whole[0, 0, 0]
    gain = np.where(possible, left[1] ** 2 / n_left + right[1] ** 2 / n_right - before, 0.0)
    most = gain.max()
    if most <= LEAST_GAIN * before:
        return None
    # Equal gains differ by rounding; the first of them is taken.
    i, cut = divmod(int(np.argmax(gain >= most * (1 - LEAST_GAIN))), BINS - 1)
    return i, cut, left[1, i, cut] / left[0, i, cut], right[1, i, cut] / right[0, i, cut]


def grow_tree(bins: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int, shared: Callable | None = None) -> tuple:
    """(feature, cut, mean) of one tree, and the paths whose sums ``shared`` doesn't know yet.

    ``shared`` gives the sums of the rows to which these are added, for the path to a node.
    """
    feature, cut, mean = np.zeros(2**depth - 1, np.uint8), np.zeros(2**depth - 1, np.uint8), np.zeros(2 ** (depth + 1) - 1)
    open_nodes, unknown = {0: ("", np.flatnonzero(weights))}, []
    for node in range(2**depth - 1):
        mean[2 * node + 1 : 2 * node + 3] = mean[node]
        if node not in open_nodes:
            continue
        path, rows = open_nodes[node]
        sums = bin_sums(bins[rows], y[rows], weights[rows])
        if shared:
            others = shared(path)
            if others is None:
                unknown.append(path)
                continue
            sums = sums + others
        if node == 0:
            mean[:3] = sums[1, 0].sum() / max(sums[0, 0].sum(), 1.0)
        if found := best_split(sums):
            feature[node], cut[node], mean[2 * node + 1], mean[2 * node + 2] = found
            above = bins[rows, found[0]] > found[1]
            for side, chosen in enumerate((~above, above)):
                open_nodes[2 * node + 1 + side] = (f"{path}{found[0]},{found[1]},{side};", rows[chosen])
    return feature, cut, mean, unknown


def grow_forest(bins: np.ndarray, y: np.ndarray, draws: np.ndarray, signs: np.ndarray, bagged: bool, n_trees: int, depth: int,
                centre: float, shared: Callable | None = None) -> tuple:
    """Stacked (feature, cut, mean) of all trees, and the unknown (tree, path) pairs. Without samples all trees are equal."""
    trees = [
        grow_tree(bins, y - centre, signs * sample_weights(draws, b) if bagged else signs, depth, shared and (lambda path, b=b: shared(b, path)))
        for b in range(n_trees if bagged else 1)
    ]
    unknown = [(b, path) for b, tree in enumerate(trees) for path in tree[3]]
    feature, cut, mean = (np.stack([tree[i] for tree in trees] * (1 if bagged else n_trees)) for i in range(3))
    return feature, cut, mean + centre, unknown


def fit_size(n: int, fold: int, folds: int) -> int:
    """About how many rows a forest sees: all ``n``, or those outside one fold."""
    return n - math.ceil(n / folds) if fold else n


def unpacked(grown: DataFrame) -> dict[tuple[str, int], tuple]:
    """Grown forests by set and left-out fold (0: none)."""
    out = {}
    for r in grown.collect():
        cut = np.frombuffer(r["cut"], np.uint8)
        mean = np.frombuffer(r["mean"], float)
        # A tree has one more than twice as many nodes as tests.
        trees = len(mean) - 2 * len(cut)
        out[r["set_key"], r["fold"]] = (np.frombuffer(r["feature"], np.uint8).reshape(trees, -1), cut.reshape(trees, -1), mean.reshape(trees, -1))
    return out


def grow_own(rows: DataFrame, label: str, sizes: dict[str, int], folds: list[int], k: int, n_trees: int, depth: int) -> dict:
    """Forests of sets from their own rows (``set_key``, ``fold``, ``bins``, ``draw``), one for each left-out fold."""

    def fits(frame: pd.DataFrame) -> pd.DataFrame:
        key, bins, y, at = frame["set_key"].iloc[0], bins_of(frame), frame[label].to_numpy(float), frame["fold"].to_numpy()
        found = []
        for fold in folds:
            bagged = fit_size(sizes[key], fold, k) >= MIN_BAGGED_ROWS
            forest = grow_forest(bins, y, frame["draw"].to_numpy(), (at != fold).astype(float), bagged, n_trees, depth, y.min())
            found.append((key, fold, *[a.tobytes() for a in forest[:3]]))
        return pd.DataFrame(found, columns=["set_key", "fold", "feature", "cut", "mean"])

    rows = rows.select("set_key", "fold", "bins", "draw", label).repartition(math.ceil(len(sizes) / SETS_PER_TASK), "set_key")
    return unpacked(rows.groupBy("set_key").applyInPandas(fits, GROWN))


def shared_sums(rows: DataFrame, label: str, total: int, centre: float, wanted: list[tuple[int, bool, int, str]]) -> dict[tuple, np.ndarray]:
    """Sums of all rows outside a fold that follow a path, for each wanted (fold, bagged, tree, path)."""
    by_tree: dict[int, list] = {}
    for fold, bagged, tree, path in wanted:
        by_tree.setdefault(tree, []).append((fold, bagged, path))

    def parts(frame: pd.DataFrame) -> pd.DataFrame:
        tree, bins, y, at = int(frame["tree"].iloc[0]), bins_of(frame), frame[label].to_numpy(float) - centre, frame["fold"].to_numpy()
        sampled, found = sample_weights(frame["draw"].to_numpy(), tree), []
        for fold, bagged, path in by_tree[tree]:
            inside = at != fold
            for test in path.split(";")[:-1]:
                i, cut, side = map(int, test.split(","))
                inside &= (bins[:, i] > cut) == bool(side)
            weights = sampled[inside] if bagged else np.ones(inside.sum())
            found.append((fold, bagged, tree, path, bin_sums(bins[inside], y[inside], weights).tobytes()))
        return pd.DataFrame(found, columns=["fold", "bagged", "tree", "path", "sums"])

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s) for s in frame["sums"])
        return frame.head(1).assign(sums=[sums.tobytes()])

    trees = F.explode(F.array(*map(F.lit, by_tree))).alias("tree")
    blocks = math.ceil(total / ROWS_PER_SUM)
    dealt = rows.select("fold", "bins", "draw", label, F.pmod("number", F.lit(blocks)).alias("block"), trees)
    made = dealt.repartition(blocks * len(by_tree), "tree", "block").groupBy("tree", "block").applyInPandas(parts, SUMS)
    if blocks > 1:
        made = made.groupBy("fold", "bagged", "tree", "path").applyInPandas(added, SUMS)
    return {(r["fold"], r["bagged"], r["tree"], r["path"]): np.frombuffer(r["sums"]).reshape(2, -1, BINS) for r in made.collect()}


def grow_from_shared(rows: DataFrame, changes: DataFrame, label: str, sizes: dict[str, int], unchanged: str | None, folds: list[int], k: int,
                     n_trees: int, depth: int) -> dict:
    """Forests of sets that hold nearly all ``rows``.

    ``changes`` has the rows in which a set differs: their ``fold`` among all rows, and ``now``, their fold
    in the set (0: left out). ``unchanged`` names the set without a difference. Each pass over the changes
    goes one level deeper, and asks for the sums of the nodes that it found.
    """
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("least")).first()
    total, centre = first["n"], first["least"]
    bags = {(fold, fit_size(n, fold, k) >= MIN_BAGGED_ROWS) for n in sizes.values() for fold in folds}
    known: dict[tuple, np.ndarray] = {}
    wanted = [(fold, bagged, tree, "") for fold, bagged in bags for tree in range(n_trees if bagged else 1)]

    def grown(frame: pd.DataFrame, key: str, fold: int) -> tuple:
        bagged, was, now = fit_size(sizes[key], fold, k) >= MIN_BAGGED_ROWS, frame["fold"].to_numpy(), frame["now"].to_numpy()
        signs = ((now != 0) & (now != fold)).astype(float) - (was != fold)
        bins = bins_of(frame) if len(frame) else np.zeros((0, next(iter(known.values())).shape[1]), np.uint8)
        forest = grow_forest(bins, frame[label].to_numpy(float), frame["draw"].to_numpy(), signs, bagged, n_trees, depth, centre,
                             lambda tree, path: known.get((fold, bagged, tree, path)))
        return *forest[:3], [(fold, bagged, tree, path) for tree, path in forest[3]]

    def asked(frame: pd.DataFrame) -> pd.DataFrame:
        key = frame["set_key"].iloc[0]
        return pd.DataFrame([w for fold in folds for w in grown(frame, key, fold)[3]], columns=["fold", "bagged", "tree", "path"])

    def fits(frame: pd.DataFrame) -> pd.DataFrame:
        key = frame["set_key"].iloc[0]
        found = [(key, fold, *[a.tobytes() for a in grown(frame, key, fold)[:3]]) for fold in folds]
        return pd.DataFrame(found, columns=["set_key", "fold", "feature", "cut", "mean"])

    columns = ["set_key", "fold", "now", "bins", "draw", label]
    sets = changes.select(*columns).repartition(math.ceil(len(sizes) / SETS_PER_TASK), "set_key").groupBy("set_key")
    nothing = pd.DataFrame({c: [] for c in columns})
    for _ in range(depth):
        known |= shared_sums(rows, label, total, centre, wanted)
        found = sets.applyInPandas(asked, "fold int, bagged boolean, tree int, path string").distinct()
        wanted = {tuple(r) for r in found.collect()}
        if unchanged:
            wanted |= {w for fold in folds for w in grown(nothing, unchanged, fold)[3]}
        wanted = sorted(wanted)
        if not wanted:
            break
    out = unpacked(sets.applyInPandas(fits, GROWN))
    if unchanged:
        out |= {(unchanged, fold): grown(nothing, unchanged, fold)[:3] for fold in folds}
    return out


def nodes_reached(forest: tuple, bins: np.ndarray, depths: list[int]) -> dict[int, np.ndarray]:
    """Per depth, where ``tree_values`` finds the mean of the node that each row reaches in each tree cut at that depth."""
    feature, cut, mean = forest
    trees = np.arange(len(feature))
    tests, nodes, flat = trees * feature.shape[1], trees * mean.shape[1], bins.ravel()
    start = np.arange(len(bins))[:, None] * bins.shape[1]
    at, out = np.zeros((len(bins), len(trees)), np.int64), {}
    for level in range(1, max(depths) + 1):
        test = at + tests
        at = 2 * at + 1 + (flat[start + feature.ravel()[test]] > cut.ravel()[test])
        if level in depths:
            out[level] = at + nodes
    return out


def tree_values(forest: tuple, reached: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per depth, what each tree predicts for rows that reached these nodes."""
    return {depth: forest[2].ravel()[at] for depth, at in reached.items()}


def node_means(forest: tuple, bins: np.ndarray, depths: list[int]) -> dict[int, np.ndarray]:
    """Per depth, what each tree cut at that depth predicts for each row."""
    return tree_values(forest, nodes_reached(forest, bins, depths))
