"""Statistics of the response-rate labels by site and management factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.run_id import decoded_columns, run_site
from sward.operators.quantiles import approx_quantiles

FACTORS = ["site", "FertRate", "Irrigation", "SoilWater", "SoilFertility"]
SCENARIO = ["site", "Year", "SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertDay"]


def decoded_labels(labels: DataFrame, pasture_type: str = C.LABEL_PASTURE_TYPE) -> DataFrame:
    """Label rows of one pasture type with a value, with the site and run parameters of their run ID."""
    cols = decoded_columns(F.col("File"))
    kept = labels.where((F.col("PastureType") == pasture_type) & F.col("NResp").isNotNull())
    return kept.select(
        "File", run_site(F.col("File")).alias("site"), *[cols[n].alias(n) for n in C.RUN_PARAMETERS], "NResp"
    )


def response_by_factors(labels: DataFrame) -> DataFrame:
    """Mean response per factor combination with rollup subtotals down to a grand total.

    ``is_total_level`` counts the rolled-up factors, telling a subtotal's NULL
    from a real NULL.
    """
    d = decoded_labels(labels)
    out = d.rollup(*FACTORS).agg(
        F.bit_count(F.grouping_id()).cast("int").alias("is_total_level"),
        F.count(F.lit(1)).alias("n"),
        F.avg("NResp").alias("mean_nresp"),
    )
    return out.select(*FACTORS, "is_total_level", "n", "mean_nresp")


def response_curve_by_rate(labels: DataFrame, rates: tuple[int, ...] = (25, 50, 100)) -> DataFrame:
    """Mean response of each scenario at each rate side by side, and the slope of response on rate."""
    d = decoded_labels(labels)
    complete = F.lit(True)
    for c in SCENARIO:
        complete = complete & F.col(c).isNotNull()
    d = d.where(complete & F.col("FertRate").isin(*rates))
    rate, y = F.col("FertRate").cast("double"), F.col("NResp")
    aggs = [F.avg(F.when(F.col("FertRate") == r, y)).alias(f"nresp_{r}") for r in rates]
    aggs.append(F.when(F.min(rate) < F.max(rate), F.regr_slope(y, rate)).alias("slope"))
    return d.groupBy(*SCENARIO).agg(*aggs)


def seasonal_response(labels: DataFrame) -> DataFrame:
    """Mean, sample deviation and extremes of response per site and fertilisation month."""
    d = decoded_labels(labels).where(
        F.col("FertRate").isNotNull() & (F.col("FertRate") != 0) & F.col("FertMonth").isNotNull()
    )
    return d.groupBy("site", "FertMonth").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("NResp").alias("mean_nresp"),
        F.stddev_samp("NResp").alias("sd_nresp"),
        F.min("NResp").alias("min_nresp"),
        F.max("NResp").alias("max_nresp"),
    )


def approx_response_quantiles(labels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of response per site and fertiliser rate, from bounded-memory sketches."""
    d = decoded_labels(labels).where(F.col("FertRate").isNotNull() & (F.col("FertRate") != 0))
    probs = {f"p{i}": i / 10 for i in range(1, 10)}
    q = approx_quantiles(d, ["site", "FertRate"], "NResp", probs, accuracy)
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("p10"), F.col(f"p{i}").alias("value")) for i in range(1, 10)]))
    return q.select("site", "FertRate", "n", stacked.alias("_d")).select(
        "site", "FertRate", F.col("_d.p10").alias("p10"), "n", F.col("_d.value").alias("value")
    )


def _labels_sql() -> str:
    from sward.operators import duckdb_fragments as D

    return (f"(SELECT File, {D.run_site()} AS site, {D.decoded()}, NResp FROM response_rates "
            f"WHERE PastureType = '{C.LABEL_PASTURE_TYPE}' AND NResp IS NOT NULL)")


# Reference SQL: mean response by factor with rollup subtotals.
RESPONSE_BY_FACTORS_SQL = f"""SELECT site, FertRate, Irrigation, SoilWater, SoilFertility,
  bit_count(GROUPING(site, FertRate, Irrigation, SoilWater, SoilFertility))::INTEGER AS is_total_level,
  COUNT(*) AS n, AVG(NResp) AS mean_nresp
FROM {_labels_sql()} GROUP BY ROLLUP (site, FertRate, Irrigation, SoilWater, SoilFertility)"""

# Reference SQL: response of each scenario by rate, and its slope on rate.
RESPONSE_CURVE_BY_RATE_SQL = f"""SELECT site, Year, SoilWater, SoilFertility, Irrigation, FertMonth, FertDay,
  AVG(CASE WHEN FertRate = 25 THEN NResp END) AS nresp_25, AVG(CASE WHEN FertRate = 50 THEN NResp END) AS nresp_50,
  AVG(CASE WHEN FertRate = 100 THEN NResp END) AS nresp_100,
  CASE WHEN MIN(FertRate) < MAX(FertRate) THEN regr_slope(NResp, FertRate) END AS slope
FROM {_labels_sql()}
WHERE FertRate IN (25, 50, 100) AND site IS NOT NULL AND Year IS NOT NULL AND SoilWater IS NOT NULL
  AND SoilFertility IS NOT NULL AND Irrigation IS NOT NULL AND FertMonth IS NOT NULL AND FertDay IS NOT NULL
GROUP BY site, Year, SoilWater, SoilFertility, Irrigation, FertMonth, FertDay"""

# Reference SQL: response by site and fertilisation month.
SEASONAL_RESPONSE_SQL = f"""SELECT site, FertMonth, COUNT(*) AS n, AVG(NResp) AS mean_nresp, stddev_samp(NResp) AS sd_nresp,
  MIN(NResp) AS min_nresp, MAX(NResp) AS max_nresp
FROM {_labels_sql()} WHERE FertRate <> 0 AND FertMonth IS NOT NULL GROUP BY site, FertMonth"""
