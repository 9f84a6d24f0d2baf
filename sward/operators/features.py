"""Run features: each fertilised run becomes one row of bucketed daily averages.

Plan, in the order Spark runs it:

1. Scan the simulation columns the features need and keep the wanted rows
   inside the day window (the filter runs below the weather join).
2. Join weather reduced to one row per site and day (no fan-out).
3. Reduce to one row per run ID and bucket: for each variable the weighted sum
   of values and the weighted count of non-NULL values. Spark combines
   map-side, so the shuffle carries at most one row per run ID, bucket and
   partition, not one per day.
4. Join labels reduced to one row per run ID; the label count weights the run.
5. Decode the run parameters once per run ID and sum up to the run key.
6. Keep runs whose scenario has a control run (a semi-join at run grain), then
   lay the buckets side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.operators import panel as P

# Column names of a bucket: its width and first day, its paired rows, and per variable a sum and a count.
BUCKET = ["width", "first_day"]
ROWS = "paired_rows"


def window_variables(window: C.FeatureWindow) -> list[str]:
    return [v for family, names in ((window.weather, window.weather_variables), (window.state, window.state_variables)) if family for v in names]


def _first_day(window: C.FeatureWindow, width: int) -> Column:
    """The first day of the bucket that holds ``day``, NULL for days in no bucket."""
    starts = window.bucket_starts(width)
    if not starts:
        return F.lit(None).cast("int")
    day = F.col("day")
    start = F.lit(starts[0]) + F.floor((day - F.lit(starts[0])) / width).cast("int") * width
    return F.when(day.between(starts[0], starts[-1] + width - 1), start)


def paired_days(simulations: DataFrame, weather: DataFrame, window: C.FeatureWindow, fertilised: bool = True) -> DataFrame:
    """Daily rows of the window with weather, each with the bucket of every width that it falls into.

    Per variable v, ``sum_v`` and ``cnt_v`` hold the weighted sum and count of its non-NULL values.
    ``fertilised`` picks runs with a rate other than 0; otherwise runs with rate 0 are returned.
    """
    state = list(window.state_variables) if window.state else []
    weather_vars = list(window.weather_variables) if window.weather else []
    rate = F.col("FertRate") != 0 if fertilised else F.col("FertRate") == 0
    rows = P.simulation_rows(simulations, state).where(rate & (F.col("day") >= window.lower) & (F.col("day") < window.upper))
    paired = P.pair_with_weather(rows, P.weather_by_day(weather, weather_vars))
    weight = F.col(P.WEIGHT)
    values = [F.col(f"_{part}_{v}").cast("double").alias(f"{part}_{v}") for v in weather_vars for part in ("sum", "cnt")]
    for v in state:
        values += [(F.col(v) * weight).alias(f"sum_{v}"), F.when(F.col(v).isNotNull(), weight).cast("double").alias(f"cnt_{v}")]
    buckets = [F.struct(F.lit(w).alias("width"), _first_day(window, w).alias("first_day")) for w in window.widths]
    return paired.select("File", "day", weight.alias(ROWS), *values, F.inline(F.array(*buckets)))


def bucket_sums(days: DataFrame, variables: list[str]) -> DataFrame:
    """Per run ID and bucket, the paired rows and each variable's weighted sum and count."""
    sums = [F.sum(f"{part}_{v}").alias(f"{part}_{v}") for v in variables for part in ("sum", "cnt")]
    return days.groupBy("File", *BUCKET).agg(F.sum(ROWS).alias(ROWS), *sums)


def laid_out(per_bucket: DataFrame, window: C.FeatureWindow, keys: list[str], kept: list[Column]) -> DataFrame:
    """One row per key with every average of the window as a column, after the aggregates ``kept``.

    An average is NULL where its bucket has no value.
    """
    averages = []
    for _, v, a, b in window.buckets():
        here = (F.col("width") == b - a + 1) & (F.col("first_day") == a)
        averages.append(F.max(F.when(here, F.try_divide(F.col(f"sum_{v}"), F.col(f"cnt_{v}")))).alias(C.feature_name(v, a, b)))
    return per_bucket.groupBy(*keys).agg(*kept, *averages)


def labelled_runs(simulations: DataFrame, weather: DataFrame, per_file: DataFrame, labels: DataFrame, window: C.FeatureWindow) -> DataFrame:
    """``per_file`` rows whose run ID has a label and whose scenario has a control run, with run parameters."""
    decoded = P.with_decoded(per_file.join(P.grass_clover_labels(labels), "File", "inner"))
    return P.keep_screened(decoded, P.screened_scenarios(P.baseline_totals(simulations, weather), window.drop_zero_baseline))


def run_features(
    simulations: DataFrame,
    weather: DataFrame,
    labels: DataFrame,
    window: C.FeatureWindow = C.FeatureWindow(),
    with_days: bool = False,
) -> DataFrame:
    """One row per run key: the run key, one average per bucket and variable, and ``target_var``.

    An average is over the weather-paired, labelled rows of the run key in the
    bucket (repeated rows count each time), NULL when the bucket has no value.
    ``target_var`` is the least label of the run key. ``with_days`` adds
    ``n_days``, the number of such rows.
    """
    variables = window_variables(window)
    sums = bucket_sums(paired_days(simulations, weather, window), variables)
    runs = labelled_runs(simulations, weather, sums, labels, window)
    weighted = [F.sum(F.col(f"{part}_{v}") * F.col("_labels")).alias(f"{part}_{v}") for v in variables for part in ("sum", "cnt")]
    per_bucket = runs.groupBy(*C.RUN_KEY, *BUCKET).agg(
        F.min("_label").alias("_label"), F.sum(F.col(ROWS) * F.col("_labels")).alias(ROWS), *weighted
    )
    first_width = F.col("width") == window.widths[0]
    kept = [F.min("_label").alias(C.LABEL), F.sum(F.when(first_width, F.col(ROWS))).alias("n_days")]
    wide = laid_out(per_bucket, window, C.RUN_KEY, kept)
    return wide.select(*C.RUN_KEY, *window.feature_names(), C.LABEL, *(["n_days"] if with_days else []))


def unlabelled_features(simulations: DataFrame, weather: DataFrame, window: C.FeatureWindow = C.FeatureWindow(),
                        fertilised: bool = True) -> DataFrame:
    """Averages of every complete run key with weather in the window, whether or not it has labels or a control run."""
    variables = window_variables(window)
    decoded = P.with_decoded(bucket_sums(paired_days(simulations, weather, window, fertilised), variables))
    whole = reduce(Column.__and__, [F.col(k).isNotNull() for k in C.RUN_KEY])
    sums = [F.sum(f"{part}_{v}").alias(f"{part}_{v}") for v in variables for part in ("sum", "cnt")]
    per_bucket = decoded.where(whole).groupBy(*C.RUN_KEY, *BUCKET).agg(*sums)
    return laid_out(per_bucket, window, C.RUN_KEY, [F.count(F.lit(1)).alias("_buckets")]).drop("_buckets")


def bucket_coverage(simulations: DataFrame, weather: DataFrame, labels: DataFrame, window: C.FeatureWindow = C.FeatureWindow()) -> DataFrame:
    """Per feature row and bucket, on how many days each variable has a value, and how many averages are thin.

    Days are bits of a number for each run ID, so that run IDs with the same
    run key can be merged and a day in several of them counts once. An average
    is thin if one or two days feed it.
    """
    variables = window_variables(window)
    width = window.widths[0]
    bit = F.expr("shiftleft(1L, day - first_day)")
    days = [F.bit_or(F.when(F.col(f"cnt_{v}") > 0, bit)).alias(v) for v in variables]
    per_file = paired_days(simulations, weather, window).groupBy("File", *BUCKET).agg(*days)
    merged = labelled_runs(simulations, weather, per_file, labels, window).groupBy(*C.RUN_KEY, *BUCKET).agg(
        *[F.bit_or(v).alias(v) for v in variables]
    )
    starts = window.bucket_starts(width)
    held = merged.groupBy(*C.RUN_KEY).pivot("first_day", starts).agg(F.first(F.struct(*variables)))
    buckets = F.array(*[F.struct(F.lit(a).alias("first_day"), F.col(f"`{a}`").alias("held")) for a in starts])
    rows = held.select(*C.RUN_KEY, F.inline(buckets))
    counts = {v: F.coalesce(F.bit_count(F.col("held")[v]), F.lit(0)) for v in variables}
    thin = reduce(Column.__add__, [n.between(1, 2).cast("int") for n in counts.values()])
    return rows.select(*C.RUN_KEY, "first_day", *[n.cast("long").alias(f"days_{v}") for v, n in counts.items()], thin.alias("thin_averages"))


def split_by_year(features: DataFrame, periods: C.StudyPeriods = C.StudyPeriods()) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from the run ID's year; other years are dropped."""
    year = F.col("Year")
    split = F.when(year.between(periods.train_first, periods.train_last), F.lit("train")).when(
        year.between(periods.test_first, periods.test_last), F.lit("test")
    )
    return features.withColumn("split", split).where(F.col("split").isNotNull())


def usable(features: DataFrame, inputs: list[str], label: str = C.LABEL) -> DataFrame:
    """Rows a model can use: no NULL input and a label."""
    cond = F.col(label).isNotNull()
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def _paired_rows_sql(window: C.FeatureWindow) -> str:
    """The paired, labelled and screened daily rows behind the averages, as the DuckDB table expression ``rows``."""
    from sward.operators import duckdb_fragments as D

    state = list(window.state_variables) if window.state else []
    weather_vars = list(window.weather_variables) if window.weather else []
    state_sel = "".join(f", {v}" for v in state)
    wx_sel = "".join(f", {v}" for v in weather_vars)
    wx_cols = "".join(f", w.{v}" for v in weather_vars)
    return f"""WITH sim AS (
  SELECT File, {D.run_site()} AS Weather, {D.run_date()} AS date, {D.day()} AS day,
  {D.decoded()}, HerbageCut{state_sel}
  FROM simulations
), wx AS (
  SELECT {D.weather_site()} AS Weather, {D.weather_date()} AS date{wx_sel} FROM weather
), paired AS (
  SELECT s.*{wx_cols} FROM sim s JOIN wx w ON s.Weather = w.Weather AND s.date = w.date
), baseline AS (
  SELECT {", ".join(C.SCENARIO_KEY)},
  SUM(CASE WHEN day BETWEEN 0 AND 65 THEN HerbageCut END) AS baseline_0_65_HerbageCut
  FROM paired WHERE FertRate = 0 GROUP BY {", ".join(C.SCENARIO_KEY)}
), lab AS (
  SELECT File, NResp FROM response_rates WHERE PastureType = '{C.LABEL_PASTURE_TYPE}'
), rows AS (
  SELECT p.*, l.NResp AS target_var FROM paired p
  JOIN baseline b USING ({", ".join(C.SCENARIO_KEY)})
  JOIN lab l USING (File)
  WHERE p.FertRate <> 0 AND p.day >= {window.lower} AND p.day < {window.upper}
  {"AND b.baseline_0_65_HerbageCut <> 0" if window.drop_zero_baseline else ""}
)"""


def run_features_sql(window: C.FeatureWindow = C.FeatureWindow(), with_days: bool = False, with_split: bool = False,
                     periods: C.StudyPeriods = C.StudyPeriods()) -> str:
    """Reference SQL (DuckDB) for :func:`run_features`, written with plain row-multiplying joins."""
    avgs = ",\n  ".join(
        f"AVG(CASE WHEN day >= {a} AND day <= {b} THEN {v} END) AS {C.feature_name(v, a, b)}"
        for _, v, a, b in window.buckets()
    )
    key = ", ".join(C.RUN_KEY)
    extra = ",\n  COUNT(*) AS n_days" if with_days else ""
    body = f"""{_paired_rows_sql(window)}
SELECT {key},
  {avgs + "," if avgs else ""}
  MIN(target_var) AS target_var{extra}
FROM rows GROUP BY {key}"""
    if not with_split:
        return body
    return f"""SELECT {key}, CASE WHEN Year BETWEEN {periods.train_first} AND {periods.train_last} THEN 'train' ELSE 'test' END AS split, n_days
FROM ({body}) f
WHERE Year BETWEEN {periods.train_first} AND {periods.train_last} OR Year BETWEEN {periods.test_first} AND {periods.test_last}"""


def bucket_coverage_sql(window: C.FeatureWindow = C.FeatureWindow()) -> str:
    """Reference SQL (DuckDB) for :func:`bucket_coverage`."""
    key, variables, width = ", ".join(C.RUN_KEY), window_variables(window), window.widths[0]
    days = ", ".join(f"COUNT(DISTINCT CASE WHEN day BETWEEN first_day AND first_day + {width - 1} AND {v} IS NOT NULL THEN day END) AS days_{v}" for v in variables)
    thin = " + ".join(f"(days_{v} BETWEEN 1 AND 2)::INTEGER" for v in variables)
    starts = ", ".join(map(str, window.bucket_starts(width)))
    return f"""{_paired_rows_sql(window)}
SELECT *, ({thin})::INTEGER AS thin_averages FROM (
  SELECT {key}, first_day, {days} FROM rows, (SELECT unnest([{starts}]) AS first_day) GROUP BY {key}, first_day)"""


# Reference SQL: run features with the study's defaults (days -28 to -1, 7-day buckets, 15 variables).
RUN_FEATURES_SQL = run_features_sql()
# Reference SQL: 5-day buckets of the weather variables only, days -28 to -1.
RUN_FEATURES_CUSTOM_WINDOW_SQL = run_features_sql(C.FeatureWindow(widths=(5,), state=False))
# Reference SQL: each run key labelled train or test by its year, with its paired-row count.
TRAIN_TEST_SPLIT_SQL = run_features_sql(C.FeatureWindow(weather=False, state=False), with_days=True, with_split=True)


def split_features_sql(window: C.FeatureWindow = C.FeatureWindow(), periods: C.StudyPeriods = C.StudyPeriods()) -> str:
    """Reference SQL (DuckDB): run features with their ``split``."""
    return f"""SELECT *, CASE WHEN Year BETWEEN {periods.train_first} AND {periods.train_last} THEN 'train' ELSE 'test' END AS split
FROM ({run_features_sql(window)}) f
WHERE Year BETWEEN {periods.train_first} AND {periods.train_last} OR Year BETWEEN {periods.test_first} AND {periods.test_last}"""


# Reference SQL: split run features with the study's defaults.
SPLIT_FEATURES_SQL = split_features_sql()
# Reference SQL: days behind each weekly average.
FEATURE_BUCKET_COVERAGE_SQL = bucket_coverage_sql()
