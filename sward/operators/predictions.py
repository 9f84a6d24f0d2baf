"""Diagnostics of stored test predictions: long format, error metrics, residual
tables and residual box statistics.

A prediction table is wide: one row per (location type, site, test run) with
one prediction column per scope. Most reports first stack it into one row per
scope with ``long_predictions``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.metrics import absolute_residual, metric_aggregates
from sward.operators.quantiles import approx_quantiles, box_stats

PREDICTION_COLUMNS = {scope: f"{scope}_model" for scope in C.SCOPES}
RUN_PARAMETER_COLUMNS = C.RUN_PARAMETERS
METRIC_NAMES = ["MAE", "MSE", "RMSE", "R2"]


def long_predictions(wide: DataFrame, scopes: list[str] = C.SCOPES, label: str = C.LABEL) -> DataFrame:
    """One row per input row and scope: ``model_type`` and its ``prediction``; NULL predictions kept."""
    args = ", ".join(f"'{s}', `{PREDICTION_COLUMNS[s]}`" for s in scopes)
    stacked = F.expr(f"stack({len(scopes)}, {args}) AS (model_type, prediction)")
    return wide.select(
        "location_type", "location", stacked, F.col(label).alias(C.LABEL), *RUN_PARAMETER_COLUMNS
    )


def scored(long: DataFrame) -> DataFrame:
    """Rows with both a prediction and a label."""
    return long.where(F.col("prediction").isNotNull() & F.col(C.LABEL).isNotNull())


def regression_metrics(long: DataFrame, keys: list[str] = ("location_type", "location", "model_type")) -> DataFrame:
    """n, MAE, MSE, RMSE and R2 per key over scored rows."""
    return scored(long).groupBy(*keys).agg(*metric_aggregates(C.LABEL, "prediction"))


def scope_error_summary(long: DataFrame) -> DataFrame:
    """Pooled error of each location type and scope over all sites."""
    m = scored(long).groupBy("location_type", "model_type").agg(
        *metric_aggregates(C.LABEL, "prediction"), F.count_distinct("location").alias("sites")
    )
    return m.select("location_type", "model_type", "n", "sites", "MAE", "RMSE", "R2")


def known_unknown_gap(long: DataFrame) -> DataFrame:
    """Per site and scope: MAE when the site was in training, when it was held out, and the gap."""
    err = F.abs(F.col("prediction") - F.col(C.LABEL))
    m = scored(long).groupBy("location", "model_type").agg(
        F.avg(F.when(F.col("location_type") == "known", err)).alias("mae_known"),
        F.avg(F.when(F.col("location_type") == "unknown", err)).alias("mae_unknown"),
    )
    return m.withColumn("gap", F.col("mae_unknown") - F.col("mae_known"))


def metrics_matrix(metrics: DataFrame, scopes: list[str] = C.SCOPES) -> DataFrame:
    """One row per (location type, site, metric) with one column per scope."""
    tall = metrics.unpivot(
        ["location_type", "location", "model_type"], METRIC_NAMES, "metric", "value"
    )
    wide = tall.groupBy("location_type", "location", "metric").pivot("model_type", scopes).agg(F.first("value"))
    return wide.select("location_type", "location", "metric", *[F.col(s).cast("double").alias(s) for s in scopes])


def error_by_rate(long: DataFrame) -> DataFrame:
    """Error of each location type and scope by fertiliser rate: n, MAE and bias."""
    e = F.col("prediction") - F.col(C.LABEL)
    return scored(long).groupBy("location_type", "model_type", "FertRate").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("MAE"), F.avg(e).alias("bias")
    )


def residual_report(long: DataFrame, sites: DataFrame) -> DataFrame:
    """The long residual table: absolute residual per row, with the site's place name; no row dropped."""
    names = sites.select(F.col("location").alias("_site"), F.col("name").alias("_site_name"))
    joined = long.join(names, long["location"] == names["_site"], "left")
    return joined.select(
        "Year",
        "FertMonth",
        C.LABEL,
        F.col("prediction").alias("NRR"),
        absolute_residual(F.col(C.LABEL), F.col("prediction")).alias("Residual"),
        F.col("model_type").alias("Metamodel_type"),
        F.col("location_type").alias("Test_type"),
        F.col("_site_name").alias("Location"),
        "Irrigation",
    )


def residual_slice(report: DataFrame, test_type: str, irrigation: int | None) -> DataFrame:
    """Residual rows of one location type; ``irrigation`` None keeps every setting, NULL included."""
    out = report.where(F.col("Test_type") == test_type)
    if irrigation is not None:
        out = out.where(F.col("Irrigation") == irrigation)
    return out


def with_residual(long: DataFrame) -> DataFrame:
    return long.withColumn("Residual", absolute_residual(F.col(C.LABEL), F.col("prediction")))


def residual_box_stats(long: DataFrame) -> DataFrame:
    """Box statistics of absolute residuals per location type, site, scope and month."""
    keys = ["location_type", "location", "model_type", "FertMonth"]
    return box_stats(with_residual(long), keys, "Residual")


def residual_breakdowns(long: DataFrame) -> DataFrame:
    """Box statistics for every report: by month or year, for all, unirrigated or irrigated runs.

    Each residual row is expanded into the report groups it belongs to (the
    same expansion Spark uses for grouping sets): axis 'month' and 'year', and
    irrigation NULL (all rows) plus its own setting when that is 0 or 1.
    """
    rows = with_residual(long)
    irrigation = F.col("Irrigation")
    own = F.when(irrigation.isin(0, 1), irrigation)
    axes = F.array(
        F.struct(F.lit("month").alias("axis"), F.col("FertMonth").alias("axis_value")),
        F.struct(F.lit("year").alias("axis"), F.col("Year").alias("axis_value")),
    )
    settings = F.filter(
        F.array(F.struct(F.lit(True).alias("keep"), F.lit(None).cast("int").alias("irrigation")),
                F.struct(own.isNotNull().alias("keep"), own.alias("irrigation"))),
        lambda s: s["keep"],
    )
    expanded = rows.select(
        "location_type", "location", "model_type", "Residual", F.explode(axes).alias("_a"), settings.alias("_s")
    ).select("*", F.explode("_s").alias("_i"))
    expanded = expanded.select(
        "location_type", "location", "model_type",
        F.col("_a.axis").alias("axis"), F.col("_a.axis_value").alias("axis_value"),
        F.col("_i.irrigation").alias("irrigation"), "Residual",
    )
    keys = ["location_type", "location", "model_type", "axis", "axis_value", "irrigation"]
    return box_stats(expanded, keys, "Residual")


def approx_residual_box_stats(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of absolute residuals per location type, site, scope and month."""
    keys = ["location_type", "location", "model_type", "FertMonth"]
    return approx_quantiles(with_residual(long), keys, "Residual", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)


def latest_results(runs: DataFrame, keys: list[str], order: str = "run") -> DataFrame:
    """One row per key from the result tables of several runs: the one of the run that is last by ``order``.

    Rows that share a key within one run resolve to the greatest row, so the
    result does not depend on file or partition order.
    """
    values = [c for c in runs.columns if c not in (*keys, order)]
    latest = runs.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(F.col(order), F.struct(*values))).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def merge_result_runs(runs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Merge result tables of separate runs, listed oldest first; per key the latest run's row wins."""
    numbered = [run.withColumn("run", F.lit(i)) for i, run in enumerate(runs)]
    return latest_results(reduce(DataFrame.unionByName, numbered), keys)


_LONG_SQL = """SELECT location_type, location, s.model_type, s.prediction, target_var,
  Year, SoilWater, SoilFertility, Irrigation, FertMonth, FertDay, FertRate
FROM stored_predictions,
LATERAL (VALUES ('global', global_model), ('regional', regional_model), ('local', local_model)) s(model_type, prediction)"""

# Reference SQL: the stored predictions stacked into one row per scope.
LONG_PREDICTIONS_SQL = _LONG_SQL

_SCORED = f"(SELECT * FROM ({_LONG_SQL}) WHERE prediction IS NOT NULL AND target_var IS NOT NULL)"

_R2 = """CASE WHEN COUNT(*) < 2 THEN NULL
  WHEN SUM((target_var - m) * (target_var - m)) = 0 THEN CASE WHEN SUM((prediction - target_var) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
  ELSE 1 - SUM((prediction - target_var) ^ 2) / SUM((target_var - m) * (target_var - m)) END"""

# Reference SQL: error metrics per location type, site and scope.
REGRESSION_METRICS_SQL = f"""SELECT location_type, location, model_type, COUNT(*) AS n,
  AVG(abs(prediction - target_var)) AS MAE, AVG((prediction - target_var) ^ 2) AS MSE,
  sqrt(AVG((prediction - target_var) ^ 2)) AS RMSE, {_R2} AS R2
FROM (SELECT *, AVG(target_var) OVER (PARTITION BY location_type, location, model_type) AS m FROM {_SCORED})
GROUP BY location_type, location, model_type"""

# Reference SQL: pooled error per location type and scope.
SCOPE_ERROR_SUMMARY_SQL = f"""SELECT location_type, model_type, COUNT(*) AS n, COUNT(DISTINCT location) AS sites,
  AVG(abs(prediction - target_var)) AS MAE, sqrt(AVG((prediction - target_var) ^ 2)) AS RMSE, {_R2} AS R2
FROM (SELECT *, AVG(target_var) OVER (PARTITION BY location_type, model_type) AS m FROM {_SCORED})
GROUP BY location_type, model_type"""

# Reference SQL: MAE of each site and scope when known and unknown, and the gap.
KNOWN_UNKNOWN_GAP_SQL = f"""SELECT location, model_type, mae_known, mae_unknown, mae_unknown - mae_known AS gap FROM (
  SELECT location, model_type,
    AVG(CASE WHEN location_type = 'known' THEN abs(prediction - target_var) END) AS mae_known,
    AVG(CASE WHEN location_type = 'unknown' THEN abs(prediction - target_var) END) AS mae_unknown
  FROM {_SCORED} GROUP BY location, model_type)"""

# Reference SQL: metrics with one column per scope.
METRICS_MATRIX_SQL = f"""WITH m AS ({REGRESSION_METRICS_SQL}),
t AS (
  SELECT location_type, location, model_type, 'MAE' AS metric, MAE AS v FROM m
  UNION ALL SELECT location_type, location, model_type, 'MSE', MSE FROM m
  UNION ALL SELECT location_type, location, model_type, 'RMSE', RMSE FROM m
  UNION ALL SELECT location_type, location, model_type, 'R2', R2 FROM m)
SELECT location_type, location, metric,
  MAX(CASE WHEN model_type = 'global' THEN v END) AS "global",
  MAX(CASE WHEN model_type = 'regional' THEN v END) AS regional,
  MAX(CASE WHEN model_type = 'local' THEN v END) AS "local"
FROM t GROUP BY location_type, location, metric"""

# Reference SQL: error by fertiliser rate.
ERROR_BY_RATE_SQL = f"""SELECT location_type, model_type, FertRate, COUNT(*) AS n,
  AVG(abs(prediction - target_var)) AS MAE, AVG(prediction - target_var) AS bias
FROM {_SCORED} GROUP BY location_type, model_type, FertRate"""

# Reference SQL: the long residual table with site names.
RESIDUAL_REPORT_SQL = f"""SELECT Year, FertMonth, target_var, prediction AS NRR, abs(target_var - prediction) AS Residual,
  model_type AS Metamodel_type, location_type AS Test_type, s.name AS Location, Irrigation
FROM ({_LONG_SQL}) p LEFT JOIN sites s ON p.location = s.location"""

# Reference SQL: residual rows of unknown sites without irrigation.
RESIDUAL_SLICE_SQL = f"SELECT * FROM ({RESIDUAL_REPORT_SQL}) WHERE Test_type = 'unknown' AND Irrigation = 0"


def _box_sql(source: str, keys: str) -> str:
    return f"""WITH r AS ({source}),
q AS (SELECT {keys}, COUNT(*) AS n, quantile_cont(Residual, 0.25) AS q1, quantile_cont(Residual, 0.5) AS median,
  quantile_cont(Residual, 0.75) AS q3 FROM r GROUP BY {keys}),
w AS (SELECT q.*, MIN(CASE WHEN r.Residual >= q1 - 1.5 * (q3 - q1) THEN r.Residual END) AS wl,
  MAX(CASE WHEN r.Residual <= q3 + 1.5 * (q3 - q1) THEN r.Residual END) AS wh
  FROM q JOIN r USING ({keys}) GROUP BY ALL)
SELECT {keys}, n, q1, median, q3, least(wl, q1) AS whisker_low, greatest(wh, q3) AS whisker_high FROM w"""


# Reference SQL: box statistics of absolute residuals per model and month.
RESIDUAL_BOX_STATS_SQL = _box_sql(
    f"SELECT location_type, location, model_type, FertMonth, abs(target_var - prediction) AS Residual "
    f"FROM ({_LONG_SQL}) WHERE abs(target_var - prediction) IS NOT NULL",
    "location_type, location, model_type, FertMonth",
)

_BREAKDOWN_ROWS = f"""SELECT location_type, location, model_type, a.axis, a.axis_value, i.irrigation, abs(target_var - prediction) AS Residual
FROM ({_LONG_SQL}) p,
LATERAL (VALUES ('month', p.FertMonth), ('year', p.Year)) a(axis, axis_value),
LATERAL (SELECT NULL::INTEGER AS irrigation UNION ALL SELECT p.Irrigation WHERE p.Irrigation IN (0, 1)) i
WHERE abs(target_var - prediction) IS NOT NULL"""

# Reference SQL: box statistics for every report (axis, irrigation setting).
RESIDUAL_BREAKDOWNS_SQL = (
    _box_sql(_BREAKDOWN_ROWS, "location_type, location, model_type, axis, axis_value, irrigation")
    .replace("JOIN r USING (location_type, location, model_type, axis, axis_value, irrigation)",
             "JOIN r ON q.location_type = r.location_type AND q.location = r.location AND q.model_type = r.model_type "
             "AND q.axis = r.axis AND q.axis_value = r.axis_value AND q.irrigation IS NOT DISTINCT FROM r.irrigation")
)
