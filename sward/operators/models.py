"""Random-forest models of training cohorts.

A cohort (location type, scope, target site) trains on the rows of its source
sites. Cohorts with the same sources share one training set, which is scaled,
cross-validated and fitted once.

The usable training rows of all sites are stored once. A training set is a
filter on that table, and its folds come from numbers stored with each row, so
no set is copied. Global sets are all sites, or all but the target; they are
never listed site by site.

All forests are grown together (``sward.operators.shared_forests``): global
sets differ in one site, so they share the sums that splits are chosen from.
Fitted forests are rows of a table (``sward.operators.forests``). Training rows
are scored by all their sets in one pass, which sums errors up as it goes.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.metrics import metric_aggregates, r2_from
from sward.operators.cohorts import deviation, pooled, pooled_without_each, site_moments
from sward.operators.features import usable
from sward.operators.forests import FOREST_COLUMNS, prediction
from sward.operators.ranking import shuffled_places
from sward.operators.shared_forests import bin_places, binned, bins_of, cut_points, grow_from_shared, grow_own, node_means, nodes_reached, tree_values
from sward.sources.workdir import stored

# Rows per partition of the stored training rows.
ROWS_PER_PARTITION = 200_000
# Predictions of training rows that one task makes.
PREDICTIONS_PER_TASK = 1_000_000
# Single forest fits submitted at once. Each is a chain of small jobs, so a few keep the executors busy.
FIT_THREADS = 8

ERROR_SUMS = ["n", "sae", "sse", "sy", "syy"]
COHORT_COLUMNS = "set_key string, model_type string, location_type string, location string"


@dataclass
class TrainingSet:
    """The sites that some cohorts train on: ``sources``, or all sites but ``left_out`` if there are none.

    Without a site the folds of the others may differ by two rows. Moving those of the small site ``turned``
    on by ``turn`` folds evens them out.
    """

    key: str
    cohorts: list[tuple[str, str, str]]
    sources: list[str] | None = None
    left_out: str | None = None
    turned: str | None = None
    turn: int = 0
    n: int = 0
    means: list[float] = field(default_factory=list)
    deviations: list[float] = field(default_factory=list)


def model_rows(features: DataFrame, inputs: list[str], keys: list[str] = C.RUN_KEY, label: str | None = C.LABEL) -> DataFrame:
    """Feature rows with their inputs as the array ``x``; with a label, only the rows that a model can use."""
    x = F.array(*[F.col(c).cast("double") for c in inputs]).alias("x")
    return usable(features, inputs, label).select(*keys, label, x) if label else features.select(*keys, x)


def run_parallel(work: Callable, items: list, threads: int = FIT_THREADS) -> list:
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(work, items))


def site_scaling(moments: DataFrame, inputs: list[str]) -> dict[str, tuple]:
    """Per site, arrays of the inputs' counts, means and sums of squared deviations."""
    place = {c: i for i, c in enumerate(inputs)}
    out: dict[str, tuple] = {}
    for r in moments.toLocalIterator():
        if r["n"]:
            arrays = out.setdefault(r["source"], tuple(np.zeros(len(inputs)) for _ in range(3)))
            for array, value in zip(arrays, (r["n"], r["mean"], r["m2"]), strict=True):
                array[place[r["feature"]]] = value
    return out


class CohortModels:
    """Training sets, folds, fits and scores for every cohort of a study.

    ``listed`` holds the source sites of local and regional cohorts, ``sites`` the targets.
    """

    def __init__(self, train: DataFrame, test: DataFrame, sites: DataFrame, listed: DataFrame, grid: C.ForestGrid = C.ForestGrid(),
                 inputs: list[str] | None = None):
        self.spark = train.sparkSession
        self.inputs = inputs or C.model_inputs()
        self.grid = grid
        self.test = model_rows(test, self.inputs)
        rows = model_rows(train, self.inputs)
        self.counts = {r["Weather"]: r["count"] for r in rows.groupBy("Weather").count().toLocalIterator()}
        self.sites = sorted({r["location"] for r in sites.toLocalIterator()})
        # Rows of listed sites before each site, which number the rows of all sites without a gap.
        self.starts: dict[str, int] = {}
        total = 0
        for site in self.sites:
            self.starts[site] = total
            total += self.counts.get(site, 0)
        self.cuts = cut_points(rows, len(self.inputs))
        self.table = self._stored_rows(rows).cache()
        self.fitted: dict[str, tuple] = {}
        self.sets = self._training_sets(listed, site_scaling(site_moments(train, self.inputs), self.inputs), total)

    def _stored_rows(self, rows: DataFrame) -> DataFrame:
        starts = self.spark.createDataFrame(list(self.starts.items()), "Weather string, start long")
        placed = shuffled_places(rows, ["Weather"], C.RUN_KEY, self.grid.seed).join(starts, "Weather", "left")
        placed = placed.withColumns({"bins": binned(F.col("x"), self.cuts), "draw": F.xxhash64(F.lit(self.grid.seed), "Weather", "place")})
        parts = math.ceil((sum(self.counts.values()) + 1) / ROWS_PER_PARTITION)
        return stored(placed.repartitionByRange(parts, "Weather", "place").sortWithinPartitions("Weather", "place"), "training-rows")

    def _training_sets(self, listed: DataFrame, moments: dict[str, tuple], total: int) -> dict[str, TrainingSet]:
        none = tuple(np.zeros(len(self.inputs)) for _ in range(3))
        sources: dict[tuple, set[str]] = {}
        for r in listed.toLocalIterator():
            sources.setdefault(tuple(r[c] for c in C.COHORT_KEY), set()).add(r["source"])
        sets: dict[str, TrainingSet] = {}

        def scaled(s: TrainingSet, parts: tuple) -> None:
            s.means, s.deviations = parts[1].tolist(), deviation(*parts).tolist()
            sets[s.key] = s

        for cohort, found in sources.items():
            key = " ".join(sorted(found))
            if key in sets:
                sets[key].cohorts.append(cohort)
                continue
            s = TrainingSet(key, [cohort], sources=sorted(found), n=sum(self.counts.get(x, 0) for x in found))
            parts = none
            for x in s.sources:
                parts = pooled(parts, moments.get(x, none))
            scaled(s, parts)
        if self.sites:
            turns = self._turns(total)
            every, others = pooled_without_each([moments.get(x, none) for x in self.sites])
            scaled(TrainingSet("*", [("global", "known", x) for x in self.sites], n=total), every)
            for x, parts in zip(self.sites, others, strict=True):
                turned, turn = turns[x]
                scaled(TrainingSet(f"* -{x}", [("global", "unknown", x)], left_out=x, turned=turned, turn=turn, n=total - self.counts.get(x, 0)), parts)
        return sets

    def _turns(self, total: int) -> dict[str, tuple[str | None, int]]:
        """For each site, the smallest other site, and by how many folds to move it, that evens out the folds without the first."""
        k = self.grid.folds

        def spare(first: int, n: int) -> np.ndarray:
            """Rows by fold beyond n / k, for ``n`` rows numbered from ``first``."""
            return np.bincount([(first + i) % k for i in range(n % k)], minlength=k)

        # Sites whose first row and size agree modulo k are alike; two of each are enough, as one may be left out.
        alike: dict[tuple[int, int], list[str]] = {}
        for x in sorted(self.sites, key=lambda x: self.counts.get(x, 0)):
            if self.counts.get(x, 0) % k:
                alike.setdefault((self.starts[x] % k, self.counts[x] % k), []).append(x)
        few = sorted(((x, kind) for kind, found in alike.items() for x in found[:2]), key=lambda pair: self.counts[pair[0]])
        out: dict[str, tuple[str | None, int]] = {}
        for x in self.sites:
            rest = spare(0, total) - spare(self.starts[x], self.counts.get(x, 0))
            moved = ((z, turn) for z, (first, n) in few if z != x for turn in range(1, k)
                     if np.ptp(rest - spare(first, n) + spare(first + turn, n)) <= 1)
            out[x] = next(moved, (None, 0)) if np.ptp(rest) > 1 else (None, 0)
        return out

    def fit_sets(self, min_rows: int) -> list[TrainingSet]:
        return [s for s in self.sets.values() if s.n >= min_rows]

    def release(self) -> None:
        self.table.unpersist()

    # Rows and folds --------------------------------------------------------------------------------

    def members(self, keys: list[str]) -> DataFrame:
        """Which sites each set trains on (``set_key``, ``Weather``), and what ``shift`` turns a row's place
        within its site into its place within the set."""
        chosen = [self.sets[k] for k in keys]
        few = []
        for s in chosen:
            start = 0
            for x in s.sources or []:
                few.append((s.key, x, start))
                start += self.counts.get(x, 0)
        few = self.spark.createDataFrame(few, "set_key string, Weather string, shift long")
        wide = self.spark.createDataFrame(
            [(s.key, s.left_out, s.turned, s.turn) for s in chosen if s.sources is None], "set_key string, left_out string, turned string, turn long"
        )
        starts = self.spark.createDataFrame(list(self.starts.items()), "Weather string, start long")
        pairs = wide.crossJoin(starts).where(~F.col("Weather").eqNullSafe(F.col("left_out")))
        shift = F.col("start") + F.when(F.col("Weather") == F.col("turned"), F.col("turn")).otherwise(0)
        return few.unionByName(pairs.select("set_key", "Weather", shift.alias("shift")))

    def fold(self, place: Column) -> Column:
        return F.pmod(place, F.lit(self.grid.folds)) + 1

    def rows_of(self, s: TrainingSet) -> DataFrame:
        """A set's training rows, read by a filter on the site, with their ``fold`` (1 to k)."""
        site, shift = F.col("Weather"), F.lit(0)
        if s.sources is None:
            rows = self.table.where(F.col("start").isNotNull())
            shift = F.col("start")
            if s.left_out is not None:
                rows = rows.where(site != s.left_out)
            if s.turned is not None:
                shift = shift + F.when(site == s.turned, s.turn).otherwise(0)
        else:
            rows, start = self.table.where(site.isin(s.sources)), 0
            for x in s.sources:
                shift, start = F.when(site == x, start).otherwise(shift), start + self.counts.get(x, 0)
        return rows.withColumn("fold", self.fold(F.col("place") + shift))

    # Fits ------------------------------------------------------------------------------------------

    def grown(self, keys: list[str], folds: list[int], n_trees: int, depth: int) -> dict[tuple[str, int], tuple]:
        """A forest for every set and left-out fold (0: none)."""
        few = {k: self.sets[k].n for k in keys if self.sets[k].sources is not None}
        wide = {k: self.sets[k] for k in keys if self.sets[k].sources is None}
        out = {}
        if few:
            rows = self.table.join(F.broadcast(self.members(list(few))), "Weather").withColumn("fold", self.fold(F.col("place") + F.col("shift")).cast("int"))
            out |= grow_own(rows, C.LABEL, few, folds, self.grid.folds, n_trees, depth)
        if wide:
            number = F.col("start") + F.col("place")
            rows = self.table.where("start IS NOT NULL").withColumns({"number": number, "fold": self.fold(number).cast("int")})
            # Sets that leave out no row are equal.
            whole = [k for k, s in wide.items() if not self.counts.get(s.left_out, 0)]
            changed = [(k, s.left_out, None) for k, s in wide.items() if k not in whole]
            changed += [(k, s.turned, s.turn) for k, s in wide.items() if s.turned is not None and any(folds)]
            changes = rows.join(F.broadcast(self.spark.createDataFrame(changed, "set_key string, Weather string, turn int")), "Weather")
            changes = changes.withColumn("now", F.coalesce(self.fold(F.col("number") + F.col("turn")), F.lit(0)).cast("int"))
            sizes = {k: s.n for k, s in wide.items()}
            out |= grow_from_shared(rows, changes, C.LABEL, sizes, next(iter(whole), None), folds, self.grid.folds, n_trees, depth)
            out |= {(k, fold): out[whole[0], fold] for k in whole for fold in folds}
        return out

    def fit(self, settings: dict[str, tuple[int, int]]) -> DataFrame:
        """One forest per training set, with its (trees, depth), stored as a table keyed by ``set_key``."""
        found = self.grown(list(settings), [0], max((t for t, _ in settings.values()), default=1), max((d for _, d in settings.values()), default=1))
        self.fitted = {key: (found[key, 0], *setting) for key, setting in settings.items()}
        rows = []
        for key, ((feature, cut, mean), n_trees, depth) in self.fitted.items():
            s, tests = self.sets[key], 2**depth - 1
            feature, value = feature[:n_trees, :tests], mean[:n_trees, tests : 2 * tests + 1]
            threshold = (self.cuts[feature, cut[:n_trees, :tests]] - np.array(s.means)[feature]) / np.array(s.deviations)[feature]
            rows.append((key, n_trees, depth, s.means, s.deviations, list(zip(feature.tolist(), threshold.tolist(), value.tolist(), strict=True))))
        return stored(self.spark.createDataFrame(rows, f"set_key string, n_trees int, {FOREST_COLUMNS}", verifySchema=False), "forests")

    # Scores of training rows -----------------------------------------------------------------------

    def _scored(self, forests: dict[tuple[str, int], tuple], depths: list[int], result: Callable, schema: str) -> DataFrame:
        """``result`` of all training rows and their sets' forests.

        It gets an iterator of (rows, set, fold, places of its rows, tree values by depth). A forest without
        a fold scores the rows of that fold, others all rows of their set.

        Most global sets have forests with the same tests and other means. These follow each other, so rows
        pass the tests once for all of them.
        """
        k, by_set = self.grid.folds, {}
        for (key, fold), forest in forests.items():
            by_set.setdefault(key, []).append((fold, forest))
        wide = [((forest[0].tobytes(), forest[1].tobytes()), self.sets[key], fold, forest)
                for key, found in by_set.items() if self.sets[key].sources is None for fold, forest in found]
        wide = [(tests, s.key, s.left_out, s.turned, s.turn, fold, forest) for tests, s, fold, forest in sorted(wide, key=lambda w: w[0])]
        uses = Counter(w[0] for w in wide)
        listed: dict[str, list] = {}
        for key in by_set:
            start = 0
            for x in self.sets[key].sources or []:
                listed.setdefault(x, []).append((key, start, by_set[key]))
                start += self.counts.get(x, 0)

        def global_values(frame: pd.DataFrame, bins: np.ndarray, sites: dict) -> Iterator[tuple]:
            number = (frame["start"].fillna(-1) + np.where(frame["start"].isna(), 0, frame["place"])).to_numpy(np.int64)
            known, folds, last = number >= 0, number % k + 1, None
            for tests, key, left_out, turned, turn, fold, forest in wide:
                inside = known & (folds == fold) if fold else known.copy()
                if fold and turned in sites:
                    inside[sites[turned]] = (number[sites[turned]] + turn) % k + 1 == fold
                if left_out in sites:
                    inside[sites[left_out]] = False
                rows = np.flatnonzero(inside)
                if uses[tests] <= k:  # too few to pass the rows of other folds as well
                    yield key, fold, rows, node_means(forest, bins[rows], depths)
                    continue
                if tests != last:
                    last, reached = tests, nodes_reached(forest, bins, depths)
                yield key, fold, rows, tree_values(forest, {depth: at[rows] for depth, at in reached.items()})

        def listed_values(frame: pd.DataFrame, bins: np.ndarray, sites: dict) -> Iterator[tuple]:
            place = frame["place"].to_numpy()
            for x, rows in sites.items():
                for key, start, found in listed.get(x, []):
                    at = (place[rows] + start) % k + 1
                    for fold, forest in found:
                        chosen = rows[at == fold] if fold else rows
                        yield key, fold, chosen, node_means(forest, bins[chosen], depths)

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            def values() -> Iterator[tuple]:
                for frame in frames:
                    bins, sites = bins_of(frame), frame.groupby("Weather").indices
                    for part in (global_values, listed_values):
                        for key, fold, rows, found in part(frame, bins, sites):
                            if len(rows):
                                yield frame, key, fold, rows, found

            return result(values())

        scores = sum(self.sets[key].n for key in by_set) * len(depths)
        rows = self.table.select(*C.RUN_KEY, C.LABEL, "start", "place", "bins")
        return rows.repartitionByRange(math.ceil((scores + 1) / PREDICTIONS_PER_TASK), "Weather", "place").mapInPandas(score, schema)

    def _errors(self, forests: dict[tuple[str, int], tuple], depths: list[int], sizes: list[int]) -> DataFrame:
        """n and sums of errors and labels per set, fold, depth and number of trees: a forest's prediction is the
        mean of its trees, so one fit serves every smaller number of trees, and likewise every smaller depth."""
        label, trees = C.LABEL, np.array(sizes)

        def sums(scored: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            total: dict[tuple, np.ndarray] = {}
            ends: dict[tuple, tuple] = {}
            for frame, key, fold, rows, values in scored:
                y = frame[label].to_numpy(float)[rows]
                low, high = ends.get((key, fold), (np.inf, -np.inf))
                ends[key, fold] = min(low, y.min()), max(high, y.max())
                for depth, value in values.items():
                    e = value.cumsum(axis=1)[:, trees - 1] / trees - y[:, None]
                    part = np.stack([np.full(len(trees), v) if np.isscalar(v) else v for v in (
                        float(len(y)), np.abs(e).sum(axis=0), (e * e).sum(axis=0), float(y.sum()), float((y * y).sum()))])
                    total[key, fold, depth] = total.get((key, fold, depth), 0.0) + part
            found = [(key, fold, depth, t, *ends[key, fold], *part[:, i]) for (key, fold, depth), part in total.items() for i, t in enumerate(sizes)]
            yield pd.DataFrame(found, columns=["set_key", "fold", "max_depth", "n_trees", "low", "high", *ERROR_SUMS])

        kinds = "set_key string, fold int, max_depth int, n_trees int, low double, high double, " + ", ".join(f"{c} double" for c in ERROR_SUMS)
        parts = self._scored(forests, depths, sums, kinds)
        found = parts.groupBy("set_key", "fold", "max_depth", "n_trees").agg(
            *[F.sum(c).alias(c) for c in ERROR_SUMS], F.min("low").alias("low"), F.max("high").alias("high")
        )
        spread = F.greatest(F.lit(0.0), F.col("syy") - F.col("sy") * F.col("sy") / F.col("n"))
        return found.withColumns({"n": F.col("n").cast("long"), "sst": F.when(F.col("low") == F.col("high"), 0.0).otherwise(spread)})

    def _predictions(self, forests: dict[tuple[str, int], tuple], settings: dict[str, tuple[int, int]]) -> DataFrame:
        """A row for each training row and set, with the prediction of the set's forest."""
        columns = [*C.RUN_KEY, C.LABEL]

        def rows_of(scored: Iterator[tuple]) -> Iterator[pd.DataFrame]:
            for frame, key, fold, rows, values in scored:
                n_trees, depth = settings[key]
                found = frame[columns].iloc[rows]
                yield found.assign(set_key=key, fold=fold, prediction=values[depth][:, :n_trees].cumsum(axis=1)[:, -1] / n_trees)

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.table.select(*columns).schema)
        depths = sorted({d for _, d in settings.values()}) or [1]
        return self._scored(forests, depths, rows_of, f"{kinds}, set_key string, fold int, prediction double")

    def held_out(self, sets: list[TrainingSet], n_trees: int, depth: int) -> DataFrame:
        """What forests fitted on the other folds predict for every training row of the sets."""
        forests = self.grown([s.key for s in sets], list(range(1, self.grid.folds + 1)), n_trees, depth)
        return self._predictions(forests, {s.key: (n_trees, depth) for s in sets})

    # Cross-validation and tuning -------------------------------------------------------------------

    def cross_validate(self, sets: list[TrainingSet]) -> DataFrame:
        """Per set, setting of the grid and fold: held-out rows and R2; ``score`` is the mean |fold R2|
        over the folds and ``signed_score`` the mean R2."""
        sizes, depths = list(self.grid.n_trees), list(self.grid.max_depth)
        forests = self.grown([s.key for s in sets], list(range(1, self.grid.folds + 1)), max(sizes), max(depths))
        r2 = r2_from(F.col("n"), F.col("sse"), F.col("sst")).alias("fold_R2")
        folds = self._errors(forests, depths, sizes).select("set_key", "n_trees", "max_depth", "fold", F.col("n").alias("n_valid"), r2)
        setting = Window.partitionBy("set_key", "n_trees", "max_depth")
        return stored(folds.withColumns({
            "score": F.avg(F.abs("fold_R2")).over(setting), "signed_score": F.avg("fold_R2").over(setting),
        }), "fold-scores")

    def budget_trials(self, s: TrainingSet, budget: int) -> list[tuple[int, int]]:
        """``budget`` distinct grid settings, chosen repeatably from the seed and the set."""
        def rank(setting):
            return hashlib.sha256(f"{self.grid.seed}|{s.key}|{setting[0]}|{setting[1]}".encode()).hexdigest()

        return sorted(self.grid.settings(), key=rank)[:budget]

    def tune_budgeted(self, min_rows: int = 3) -> tuple[DataFrame, DataFrame]:
        """Score ``budget`` settings per set by cross-validation and keep the best.

        Returns every trial's fold scores, and per set the chosen setting (see ``best_settings``).
        """
        tried = [(s, t, d) for s in self.fit_sets(min_rows) for t, d in self.budget_trials(s, self.grid.budget)]
        scores = self.cross_validate(self.fit_sets(min_rows))
        trials = self.spark.createDataFrame([(s.key, t, d) for s, t, d in tried], "set_key string, n_trees int, max_depth int")
        scores = scores.join(trials, ["set_key", "n_trees", "max_depth"])
        return scores, self.best_settings(scores)

    def tune_bayesian(self, budget: int, min_rows: int = 3) -> tuple[DataFrame, DataFrame]:
        """Try ``budget`` settings per set, each after the first two where earlier scores promise most.

        All settings of a depth share their fits, so the scores of the whole grid exist before the search
        starts; it still reads only those of the settings it tries.
        """
        sets = self.fit_sets(min_rows)
        scores = self.cross_validate(sets)
        first = self.spark.createDataFrame(
            [(s.key, t, d, i) for s in sets for i, (t, d) in enumerate(self.budget_trials(s, 2))], "set_key string, n_trees int, max_depth int, drawn int"
        )
        setting = ["set_key", "n_trees", "max_depth"]
        grid = scores.where("fold = 1").withColumn("y", F.col(self._score)).join(first, setting, "left").select(*setting, "y", "drawn")
        tried = grid.groupBy("set_key").applyInPandas(
            lambda frame: searched(frame, budget), "set_key string, n_trees int, max_depth int, trial int"
        )
        scores = stored(scores.join(tried, setting), "trials")
        return scores, self.best_settings(scores)

    @property
    def _score(self) -> str:
        return "score" if self.grid.absolute_score else "signed_score"

    def best_settings(self, scores: DataFrame) -> DataFrame:
        """Per set, the setting with the highest score, its scores and the number of settings tried.

        Ties go to fewer trees, then to the smaller depth; a missing score counts as the lowest.
        """
        order = [F.desc_nulls_last(self._score), "n_trees", "max_depth"]
        per = Window.partitionBy("set_key")
        ranked = scores.where("fold = 1").withColumns({
            "rank": F.row_number().over(per.orderBy(*order)), "trials": F.count(F.lit(1)).over(per).cast("int"),
        })
        return stored(ranked.where("rank = 1").select(
            "set_key", "n_trees", "max_depth", F.col("score").alias("best_score"), "signed_score", "trials"
        ), "best-settings")

    # Scores ----------------------------------------------------------------------------------------

    def cohort_frame(self, keys: list[str] | None = None) -> DataFrame:
        """The cohorts of each training set."""
        rows = [(k, *c) for k in (self.sets if keys is None else keys) for c in self.sets[k].cohorts]
        return self.spark.createDataFrame(rows, COHORT_COLUMNS)

    def training_predictions(self) -> DataFrame:
        """Each fitted forest on its set's own training rows, keyed by ``set_key``."""
        forests = {(key, 0): forest for key, (forest, _, _) in self.fitted.items()}
        return self._predictions(forests, {key: setting for key, (_, *setting) in self.fitted.items()}).drop("fold")

    def training_metrics(self) -> DataFrame:
        """n, MAE, MSE, RMSE and R2 of each fitted forest on its set's own training rows, keyed by ``set_key``."""
        settings = self.spark.createDataFrame([(k, t, d) for k, (_, t, d) in self.fitted.items()], "set_key string, n_trees int, max_depth int")
        depths, sizes = (sorted({setting[i] for setting in self.fitted.values()}) or [1] for i in (2, 1))
        found = self._errors({(key, 0): forest for key, (forest, _, _) in self.fitted.items()}, depths, sizes)
        n, sse = F.col("n"), F.col("sse")
        return found.join(settings, ["set_key", "n_trees", "max_depth"]).select(
            "set_key", "n", (F.col("sae") / n).alias("MAE"), (sse / n).alias("MSE"), F.sqrt(sse / n).alias("RMSE"), r2_from(n, sse, F.col("sst")).alias("R2")
        )

    def test_predictions(self, forests: DataFrame) -> DataFrame:
        """Each cohort's forest on the test rows of its target site, keyed by cohort."""
        cohorts = self.cohort_frame().withColumn("Weather", F.col("location"))
        rows = self.test.join(cohorts, "Weather").join(forests, "set_key")
        return rows.select("set_key", *C.COHORT_KEY, *C.RUN_KEY, C.LABEL, prediction().alias("prediction"))

    def exchange_rises(self, rows: DataFrame) -> DataFrame:
        """Per cohort and ``variable``, the mean rise of its fitted forest's squared errors on its site's
        ``rows`` when the inputs ``x_exchanged`` replace ``x``."""
        cohorts = [(*cohort, *fitted) for key, fitted in self.fitted.items() for cohort in self.sets[key].cohorts]
        of_site: dict[str, list[int]] = {}
        for i, cohort in enumerate(cohorts):
            of_site.setdefault(cohort[2], []).append(i)
        cuts, label = self.cuts, C.LABEL

        def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                both, y, found = [bin_places(frame[c], cuts) for c in ("x", "x_exchanged")], frame[label].to_numpy(float), []
                for site, at in frame.groupby("Weather").indices.items():
                    for i in of_site.get(site, []):
                        forest, n_trees, depth = cohorts[i][3:]
                        trees = (node_means(forest, bins[at], [depth])[depth][:, :n_trees] for bins in both)
                        before, after = ((t.cumsum(axis=1)[:, -1] / n_trees - y[at]) ** 2 for t in trees)
                        found.append((np.full(len(at), i), at, after - before))
                if found:
                    i, at, rise = map(np.concatenate, zip(*found, strict=True))
                    part = pd.DataFrame({"i": i, "variable": frame["variable"].to_numpy()[at], "rise": rise})
                    part = part.groupby(["i", "variable"])["rise"].agg(["sum", "count"]).reset_index()
                    names = pd.DataFrame([cohorts[i][:3] for i in part["i"]], columns=C.COHORT_KEY)
                    yield pd.concat([names, part.drop(columns="i")], axis=1)

        kinds = ", ".join(f"{c} string" for c in [*C.COHORT_KEY, "variable"]) + ", sum double, count long"
        parts = rows.select("Weather", "variable", label, "x", "x_exchanged").mapInPandas(sums, kinds)
        return parts.groupBy(*C.COHORT_KEY, "variable").agg((F.sum("sum") / F.sum("count")).alias("rise"))


def searched(frame: pd.DataFrame, budget: int) -> pd.DataFrame:
    """The settings that a search over one set's grid tries, in order.

    ``frame`` has n_trees, max_depth, the score ``y`` of each setting, and the place in ``drawn`` of those
    to start with. The next setting has the largest expected improvement under a Gaussian process
    through the scores read so far.
    """
    frame = frame.sort_values(["n_trees", "max_depth"]).reset_index(drop=True)
    at = frame[["n_trees", "max_depth"]].to_numpy(float)
    at = (at - at.min(axis=0)) / np.maximum(at.max(axis=0) - at.min(axis=0), 1)
    near = np.exp(-0.5 * ((at[:, None] - at[None]) ** 2).sum(axis=-1) / 0.5**2)
    tried = frame["drawn"].dropna().sort_values().index.tolist()
    while len(tried) < min(budget, len(frame)):
        y = frame["y"].to_numpy(float)[tried]
        y = np.where(np.isnan(y), np.nanmin(y) if not np.isnan(y).all() else 0.0, y)
        y = (y - y.mean()) / (y.std() or 1.0)
        left = [i for i in range(len(frame)) if i not in tried]
        known, cross = near[np.ix_(tried, tried)] + 1e-6 * np.eye(len(tried)), near[np.ix_(left, tried)]
        solved = np.linalg.solve(known, np.column_stack([y, cross.T]))
        mean = cross @ solved[:, 0]
        sd = np.sqrt(np.clip(1 - np.einsum("ij,ji->i", cross, solved[:, 1:]), 1e-12, None))
        z = (mean - y.max()) / sd
        below = 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))
        gain = (mean - y.max()) * below + sd * np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
        tried.append(left[int(np.argmax(gain))])
    return frame.loc[tried, ["set_key", "n_trees", "max_depth"]].assign(trial=range(1, len(tried) + 1))


def cohort_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    """n, MAE, MSE, RMSE and R2 per key."""
    return preds.groupBy(*keys).agg(*metric_aggregates(C.LABEL, "prediction"))
