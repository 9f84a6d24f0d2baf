"""The statistics behind the prediction-versus-actual charts, returned as tables.

For every model (location type, site, scope): hexagonal-cell counts of the
density plot, the marginal histograms, the least-squares calibration line and
a bootstrap band around it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sward import config as C
from sward.operators.predictions import scored
from sward.operators.quantiles import exact_quantiles, null_safe_join

MODEL_KEY = ["location_type", "location", "model_type"]


def calibration_line(long: DataFrame, keys: list[str] = MODEL_KEY) -> DataFrame:
    """Least-squares line of prediction on label per model; NULL when the label has one value."""
    x, y = F.col(C.LABEL), F.col("prediction")
    varying = F.min(x) < F.max(x)
    return scored(long).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varying, F.regr_slope(y, x)).alias("slope"),
        F.when(varying, F.regr_intercept(y, x)).alias("intercept"),
    )


# Most parts of a model's rows that a resample draws from; up to that many rows are drawn singly.
RESAMPLED_PARTS = 4096


def calibration_band(long: DataFrame, points: int = 100, replicates: int = 1000, level: float = 0.95,
                     seed: int = 42) -> DataFrame:
    """The calibration line at evenly spaced actual values with a bootstrap band.

    A resample draws as many rows as the model has, with replacement, by a seeded hash. Models with
    more than RESAMPLED_PARTS rows draw parts of equal size instead: rows numbered in the order of
    a hash and summed by that number. Sums are taken around the model's means for precision.
    """
    rows = scored(long).select(*MODEL_KEY, F.col(C.LABEL).alias("x"), F.col("prediction").alias("y"))
    stats = rows.groupBy(*MODEL_KEY).agg(
        F.avg("x").alias("mx"), F.avg("y").alias("my"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    line = calibration_line(long).where(F.col("slope").isNotNull())
    stats = null_safe_join(stats, line.select(*MODEL_KEY, "slope", "intercept"), MODEL_KEY)

    centred = null_safe_join(rows, stats.select(*MODEL_KEY, "mx", "my"), MODEL_KEY).select(
        *MODEL_KEY,
        (F.col("x") - F.col("mx")).alias("xc"),
        (F.col("y") - F.col("my")).alias("yc"),
    )
    order = Window.partitionBy(*MODEL_KEY).orderBy(F.xxhash64("xc", "yc", F.lit(seed)), "xc", "yc")
    part = centred.withColumn("_part", F.row_number().over(order) % RESAMPLED_PARTS)
    parts = part.groupBy(*MODEL_KEY, "_part").agg(
        F.count(F.lit(1)).cast("double").alias("sw"), F.sum("xc").alias("sx"), F.sum("yc").alias("sy"),
        F.sum(F.col("xc") * F.col("xc")).alias("sxx"), F.sum(F.col("xc") * F.col("yc")).alias("sxy"),
    )
    names = ["sw", "sx", "sy", "sxx", "sxy"]
    held = parts.groupBy(*MODEL_KEY).agg(F.array_sort(F.collect_list(F.struct("_part", *names))).alias("_parts"))
    rep = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")).repartition(*MODEL_KEY, "b")

    def draw(total, j):
        at = F.pmod(F.xxhash64(j, F.col("b"), F.lit(seed), *MODEL_KEY), F.size("_parts")).cast("int")
        one = F.get(F.col("_parts"), at)
        return F.struct(*[(total[c] + one[c]).alias(c) for c in names])

    zero = F.struct(*[F.lit(0.0).alias(c) for c in names])
    drawn = F.aggregate(F.sequence(F.lit(1), F.size("_parts")), zero, draw)
    sums = rep.select(*MODEL_KEY, "b", drawn.alias("_sums")).select(*MODEL_KEY, "b", "_sums.*")
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
    fits = sums.where((F.col("sw") > 0) & (denom > 1e-12 * F.col("sw") * F.col("sw"))).select(
        *MODEL_KEY, slope.alias("bs"), ((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("ba")
    )

    grid = stats.select(
        *MODEL_KEY, "mx", "my", "lo", "hi", "slope", "intercept",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"),
    ).withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1))
    # One bounded array of replicate lines per model (at most `replicates` entries).
    lines = fits.groupBy(*MODEL_KEY).agg(F.collect_list(F.struct("ba", "bs")).alias("_lines"))
    out = null_safe_join(grid, lines, MODEL_KEY, "left")
    values = F.array_sort(F.transform(
        F.col("_lines"), lambda r: F.col("my") + r["ba"] + r["bs"] * (F.col("x") - F.col("mx"))
    ))
    tail = (1 - level) / 2
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    return out.select(
        *MODEL_KEY, F.col("k").cast("int").alias("k"), "x", fit.alias("fit"), values.alias("_v")
    ).select(
        *MODEL_KEY, "k", "x", "fit",
        F.least(_interpolated(F.col("_v"), tail), F.col("fit")).alias("lower"),
        F.greatest(_interpolated(F.col("_v"), 1 - tail), F.col("fit")).alias("upper"),
    )


def _interpolated(sorted_values, p: float):
    """Linearly interpolated quantile at position (n - 1) p of a sorted array; NULL when empty."""
    n = F.size(sorted_values)
    pos = (n - 1) * F.lit(p)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.element_at(sorted_values, lo + 1)
    b = F.element_at(sorted_values, hi + 1)
    return F.when(n > 0, a + (b - a) * (pos - lo))


def _axis_values(long: DataFrame, keys: list[str]) -> DataFrame:
    rows = scored(long)
    return rows.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("axis"), F.col(C.LABEL).alias("value")),
                F.struct(F.lit("predicted").alias("axis"), F.col("prediction").alias("value")),
            )
        ).alias("_p"),
    ).select(*keys, F.col("_p.axis").alias("axis"), F.col("_p.value").alias("value"))


def _axis_stats(values: DataFrame, keys: list[str]) -> DataFrame:
    keys = keys + ["axis"]
    q = exact_quantiles(values, keys, "value", {"q1": 0.25, "q3": 0.75})
    ext = values.groupBy(*keys).agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    return null_safe_join(q, ext, keys).withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "r", F.col("vmax") - F.col("vmin")
    )


def marginal_histograms(long: DataFrame, keys: list[str] = MODEL_KEY) -> DataFrame:
    """Histograms of actual and predicted values per model, empty bins included.

    Bin width is the smaller of the Sturges and Freedman-Diaconis widths; the
    bins span the data's range and the last bin is closed.
    """
    values = _axis_values(long, keys)
    s = _axis_stats(values, keys)
    keys = keys + ["axis"]
    n = F.col("n").cast("double")
    sturges = F.col("r") / (F.log2(n) + 1)
    fd = 2 * F.col("iqr") * F.pow(n, F.lit(-1.0 / 3))
    width = F.when(F.col("iqr") == 0, sturges).otherwise(F.least(sturges, fd))
    bins = F.when(F.col("r") == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(F.col("r") / width).cast("int")))
    s = s.select(*keys, "vmin", "r", bins.alias("bins"))
    step = F.col("r") / F.col("bins")
    guess = F.when(F.col("r") == 0, F.lit(0)).otherwise(F.floor((F.col("value") - F.col("vmin")) / step).cast("int"))
    located = null_safe_join(values, s, keys).select(*keys, "value", "vmin", "r", "bins", guess.alias("g"))

    def lower_of(i):
        return F.col("vmin") + i * step

    idx = (
        F.when(F.col("g") >= F.col("bins"), F.col("bins") - 1)
        .when(F.col("value") < lower_of(F.col("g")), F.col("g") - 1)
        .when((F.col("g") + 1 < F.col("bins")) & (F.col("value") >= lower_of(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = located.groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = s.select(*keys, "vmin", "r", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = null_safe_join(grid, counts, keys + ["bin"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lower_of(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("vmin") + F.col("r")).otherwise(lower_of(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def prediction_hexbin(long: DataFrame, keys: list[str] = MODEL_KEY, max_bins: int = 50) -> DataFrame:
    """Counts of (actual, predicted) points per hexagonal cell of each model's density plot."""
    values = _axis_values(long, keys)
    s = _axis_stats(values, keys)
    n = F.col("n").cast("double")
    count = F.when((F.col("iqr") == 0) | (F.col("r") == 0), F.lit(1.0)).otherwise(
        F.least(F.lit(float(max_bins)), F.ceil(F.col("r") / (2 * F.col("iqr") * F.pow(n, F.lit(-1.0 / 3)))))
    )
    per_axis = s.select(*keys, "axis", "vmin", "r", count.alias("c"))
    g = per_axis.groupBy(*keys).agg(
        F.max(F.when(F.col("axis") == "actual", F.col("vmin"))).alias("x0"),
        F.max(F.when(F.col("axis") == "actual", F.col("r"))).alias("rx"),
        F.max(F.when(F.col("axis") == "predicted", F.col("vmin"))).alias("y0"),
        F.max(F.when(F.col("axis") == "predicted", F.col("r"))).alias("ry"),
        F.floor(F.avg("c")).cast("int").alias("nx"),
    ).withColumn("ny", F.greatest(F.lit(1), F.floor(F.col("nx") / math.sqrt(3)).cast("int")))
    pts = null_safe_join(scored(long).select(*keys, C.LABEL, "prediction"), g, keys)
    u = F.when(F.col("rx") == 0, F.lit(0.0)).otherwise(F.col("nx") * (F.col(C.LABEL) - F.col("x0")) / F.col("rx"))
    v = F.when(F.col("ry") == 0, F.lit(0.0)).otherwise(F.col("ny") * (F.col("prediction") - F.col("y0")) / F.col("ry"))
    pts = pts.select(*keys, "nx", "ny", u.alias("u"), v.alias("v"))
    au, av = F.bround(F.col("u"), 0), F.bround(F.col("v"), 0)
    bu, bv = F.floor(F.col("u")) + 0.5, F.floor(F.col("v")) + 0.5
    da = F.pow(F.col("u") - au, 2) + 3 * F.pow(F.col("v") - av, 2)
    db = F.pow(F.col("u") - bu, 2) + 3 * F.pow(F.col("v") - bv, 2)
    cells = pts.select(
        *keys, "nx", "ny",
        F.when(da < db, au).otherwise(bu).cast("double").alias("cu"),
        F.when(da < db, av).otherwise(bv).cast("double").alias("cv"),
    )
    out = cells.groupBy(*keys, "cu", "cv", "nx", "ny").agg(F.count(F.lit(1)).alias("count"))
    return out.select(*keys, "cu", "cv", "nx", "ny", "count")


# Reference SQL: least-squares calibration line per model.
CALIBRATION_LINE_SQL = """SELECT location_type, location, model_type, COUNT(*) AS n,
  CASE WHEN MIN(target_var) < MAX(target_var) THEN regr_slope(prediction, target_var) END AS slope,
  CASE WHEN MIN(target_var) < MAX(target_var) THEN regr_intercept(prediction, target_var) END AS intercept
FROM (SELECT location_type, location, s.model_type, s.prediction, target_var FROM stored_predictions,
  LATERAL (VALUES ('global', global_model), ('regional', regional_model), ('local', local_model)) s(model_type, prediction))
WHERE prediction IS NOT NULL AND target_var IS NOT NULL
GROUP BY location_type, location, model_type"""
