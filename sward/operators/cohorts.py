"""Training cohorts: which sites train the model of each (location type, scope, target site).

Feature rows are stored once. A cohort's training set is the training rows of
its source sites, so per-cohort statistics are combined from per-site
partial aggregates (count, mean and sum of squared deviations) joined to the
small membership table; rows are never copied into each cohort.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C

# Relative size below which a standard deviation is treated as zero (rounding error of a constant column).
ZERO_SPREAD = 1e-9


def site_train_counts(split_features: DataFrame, test_first_year: int = C.StudyPeriods().test_first) -> DataFrame:
    """Per site: training rows, and training rows dated in the test years (a leakage check)."""
    train = split_features.where(F.col("split") == "train")
    return train.groupBy(F.col("Weather").alias("source")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("Year") >= test_first_year, 1)).alias("_late")
    )


def every_cohort(sites: DataFrame) -> DataFrame:
    """The key of all six cohorts of each site, also of those without a source."""
    kinds = [F.explode(F.array(*map(F.lit, names))) for names in (C.SCOPES, C.LOCATION_TYPES)]
    named = sites.select("location").distinct().withColumn("model_type", kinds[0])
    return named.withColumn("location_type", kinds[1]).select(*C.COHORT_KEY)


def cohort_sizes(cohorts: DataFrame, members: DataFrame, split_features: DataFrame) -> DataFrame:
    """Per cohort: distinct source sites and training rows (cohorts without sources or rows count 0)."""
    counts = site_train_counts(split_features)
    joined = cohorts.join(members, C.COHORT_KEY, "left").join(counts, "source", "left")
    return joined.groupBy(*C.COHORT_KEY).agg(
        F.count_distinct("source").alias("n_sources"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows")
    )


def cohort_site_audit(members: DataFrame, split_features: DataFrame) -> DataFrame:
    """Per cohort with training rows: the distinct sites present, sorted and space-separated."""
    present = site_train_counts(split_features).where(F.col("_rows") > 0).select("source")
    joined = members.join(present, "source", "inner")
    return joined.groupBy(*C.COHORT_KEY).agg(
        F.array_join(F.array_sort(F.collect_set("source")), " ").alias("sites"),
        F.count_distinct("source").cast("int").alias("n_sites"),
    )


def cohort_leakage_audit(cohorts: DataFrame, members: DataFrame, split_features: DataFrame) -> DataFrame:
    """Per cohort: training rows from test years and from the target site; ``leak`` flags either problem."""
    counts = site_train_counts(split_features)
    joined = cohorts.join(members, C.COHORT_KEY, "left").join(counts, "source", "left")
    out = joined.groupBy(*C.COHORT_KEY).agg(
        F.coalesce(F.sum("_late"), F.lit(0)).alias("test_year_rows"),
        F.coalesce(F.sum(F.when(F.col("source") == F.col("location"), F.col("_rows"))), F.lit(0)).alias("target_rows"),
    )
    leak = (F.col("test_year_rows") > 0) | ((F.col("location_type") == "unknown") & (F.col("target_rows") > 0))
    return out.withColumn("leak", leak)


def stacked_inputs(df: DataFrame, key: str, inputs: list[str]) -> DataFrame:
    """One row per input row and input column: (key, feature, value as double)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in inputs)
    return df.select(F.col(key), F.expr(f"stack({len(inputs)}, {pairs}) AS (feature, value)"))


def site_moments(train: DataFrame, inputs: list[str], key: str = "Weather") -> DataFrame:
    """Per site (or other ``key``, named ``source``) and input: non-NULL count, mean and sum of squared deviations.

    Inputs are stacked into (site, feature, value) rows and aggregated with
    three narrow aggregates; Spark combines them map-side, so the shuffle
    carries one row per site, feature and partition.
    """
    long = stacked_inputs(train, key, inputs).withColumnRenamed(key, "source")
    v = F.col("value")
    return long.groupBy("source", "feature").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2")
    )


def combine_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge per-part (n, mean, m2) into per-key totals with Chan's parallel formula."""
    weighted = parts.where(F.col("n") > 0)
    first = weighted.groupBy(*keys).agg(
        F.sum("n").alias("_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean")
    )
    joined = weighted.join(first, keys)
    return joined.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.first("_mean").alias("mean"),
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_mean"), 2)).alias("m2"),
    )


def pooled(a: tuple, b: tuple) -> tuple:
    """Counts, means and sums of squared deviations of two parts together; arrays are merged by element."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    apart = b[1] - a[1]
    return n, np.where(a[0] > 0, a[1] + apart * share, b[1]), a[2] + b[2] + np.where(a[0] > 0, apart**2 * a[0] * share, 0.0)


def pooled_without_each(parts: list[tuple]) -> tuple[tuple, list[tuple]]:
    """All parts together, and for each part all the others.

    What comes before and after a part is pooled, not subtracted from the total, so that a large part
    doesn't leave its rounding errors behind.
    """
    none = tuple(np.zeros_like(v) for v in parts[0])
    before = list(accumulate(parts, pooled, initial=none))
    after = list(accumulate(reversed(parts), pooled, initial=none))[::-1]
    return before[-1], [pooled(before[i], after[i + 1]) for i in range(len(parts))]


def deviation(n: np.ndarray, mean: np.ndarray, m2: np.ndarray) -> np.ndarray:
    """Population deviation; 1 where it is within rounding error of zero."""
    std = np.sqrt(m2 / np.maximum(n, 1))
    return np.where(std <= ZERO_SPREAD * np.maximum(1.0, np.abs(mean)), 1.0, std)


def _global_moments(frame: pd.DataFrame) -> pd.DataFrame:
    """Moments of one input for the global cohorts of every site, from one row per site."""
    frame = frame.sort_values("source")
    moments = frame[["n", "mean", "m2"]].fillna(0.0).to_numpy()
    total, others = pooled_without_each([tuple(row) for row in moments])
    rows = frame["rows"].sum()
    known = [("known", site, *map(float, total)) for site in frame["source"] if rows]
    unknown = [("unknown", site, *map(float, m)) for site, own, m in zip(frame["source"], frame["rows"], others, strict=True) if rows > own]
    out = pd.DataFrame(known + unknown, columns=["location_type", "location", "n", "mean", "m2"])
    return out.assign(feature=frame["feature"].iloc[0], mean=out["mean"].where(out["n"] > 0), m2=out["m2"].where(out["n"] > 0))


def cohort_scaling_stats(sites: DataFrame, listed: DataFrame, split_features: DataFrame, inputs: list[str]) -> DataFrame:
    """Per cohort with training rows and per input: n, mean and population deviation (0 replaced by 1).

    ``listed`` holds the sources of local and regional cohorts. Global cohorts pool one row per site and
    input, so no list of all pairs of sites is made.
    """
    train = split_features.where(F.col("split") == "train")
    per_site = site_moments(train, inputs)
    features = F.explode(F.array(*map(F.lit, inputs))).alias("feature")
    rows = site_train_counts(split_features).where(F.col("_rows") > 0).select("source", F.col("_rows").alias("rows"))

    cohorts = listed.join(rows, "source", "left_semi").select(*C.COHORT_KEY).distinct().select("*", features)
    stats = combine_moments(listed.join(per_site, "source"), C.COHORT_KEY + ["feature"])
    few = cohorts.join(stats, C.COHORT_KEY + ["feature"], "left")

    each = sites.select(F.col("location").alias("source")).distinct().join(rows, "source", "left").na.fill(0, ["rows"]).select("*", features)
    every = each.join(per_site, ["source", "feature"], "left").groupBy("feature").applyInPandas(
        _global_moments, "location_type string, location string, n double, mean double, m2 double, feature string"
    )
    out = few.unionByName(every.select(F.lit("global").alias("model_type"), "*"))
    std = F.sqrt(F.col("m2") / F.col("n"))
    # A deviation within rounding error of zero counts as zero, so constant inputs scale by 1.
    flat = std <= ZERO_SPREAD * F.greatest(F.lit(1.0), F.abs(F.col("mean")))
    return out.select(
        *C.COHORT_KEY,
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        F.when(flat, F.lit(1.0)).otherwise(std).alias("std"),
    )


def _sql_parts():
    from sward.operators.features import SPLIT_FEATURES_SQL
    from sward.operators.sites import COHORT_MEMBERS_SQL

    return SPLIT_FEATURES_SQL, COHORT_MEMBERS_SQL


_SPLIT, _MEMBERS = _sql_parts()
_TRAIN_JOIN = f"""FROM ({_MEMBERS}) m LEFT JOIN (SELECT * FROM ({_SPLIT}) WHERE split = 'train') f ON f.Weather = m.source"""
_EVERY_COHORT = """SELECT DISTINCT model_type, location_type, location FROM sites,
  (VALUES ('local'), ('regional'), ('global')) s(model_type), (VALUES ('known'), ('unknown')) t(location_type)"""
_EVERY_JOIN = f"""FROM ({_EVERY_COHORT}) LEFT JOIN ({_MEMBERS}) m USING (model_type, location_type, location)
  LEFT JOIN (SELECT * FROM ({_SPLIT}) WHERE split = 'train') f ON f.Weather = m.source"""

# Reference SQL: sources and training rows per cohort.
TRAINING_COHORT_EXPORT_SQL = f"""SELECT model_type, location_type, location, COUNT(DISTINCT source) AS n_sources, COUNT(f.Weather) AS n_rows
{_EVERY_JOIN} GROUP BY model_type, location_type, location"""

# Reference SQL: sites present in each cohort's training rows.
COHORT_SITE_AUDIT_SQL = f"""SELECT model_type, location_type, location, string_agg(DISTINCT f.Weather, ' ' ORDER BY f.Weather) AS sites,
  COUNT(DISTINCT f.Weather)::INTEGER AS n_sites
{_TRAIN_JOIN} WHERE f.Weather IS NOT NULL GROUP BY model_type, location_type, location"""

# Reference SQL: leakage checks per cohort.
COHORT_LEAKAGE_AUDIT_SQL = f"""SELECT model_type, location_type, location, test_year_rows, target_rows,
  test_year_rows > 0 OR (location_type = 'unknown' AND target_rows > 0) AS leak FROM (
  SELECT model_type, location_type, location, COUNT(CASE WHEN f.Year >= 2011 THEN 1 END) AS test_year_rows,
    COUNT(CASE WHEN f.Weather = location THEN 1 END) AS target_rows
  {_EVERY_JOIN} GROUP BY model_type, location_type, location)"""


def _scaling_sql() -> str:
    from sward.config import model_inputs

    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in model_inputs())
    return f"""WITH t AS (SELECT m.model_type, m.location_type, m.location, {cols} {_TRAIN_JOIN} WHERE f.Weather IS NOT NULL),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(model_inputs())})))
SELECT model_type, location_type, location, feature, COUNT(v) AS n, AVG(v) AS mean,
  CASE WHEN stddev_pop(v) <= 1e-9 * greatest(1, abs(AVG(v))) THEN 1.0 ELSE stddev_pop(v) END AS std
FROM u GROUP BY model_type, location_type, location, feature"""


# Reference SQL: per-cohort standardisation statistics of the model inputs.
COHORT_SCALING_STATS_SQL = _scaling_sql()
