"""What becomes of fertiliser nitrogen: each fertilised run against the control runs of its scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.run_id import truncated_day
from sward.operators.panel import with_decoded

# Result column of each variable's gain per kilogram of fertiliser nitrogen.
FATES = {
    "response_rate": "HerbageCut", "harvested_n": "HerbageNCut", "volatilised_n": "Volatilisation",
    "denitrified_n": "Denitrification", "n2o_n": "DenitN2O", "fixed_n": "FixedN",
}


def run_totals(simulations: DataFrame) -> DataFrame:
    """Per run ID, each variable's total over days 0 to 65, from each day's mean of its distinct values.

    Repeated rows change nothing. A total is NULL if no day has a value.
    """
    day = truncated_day(F.col("DaysRelative"))
    counted = F.when(day.between(C.BASELINE_FIRST_DAY, C.BASELINE_LAST_DAY), day)
    rows = simulations.select("File", counted.alias("day"), *[F.when(counted.isNotNull(), F.col(v)).alias(v) for v in FATES.values()])

    def mean(values):  # in rising order, so that the sum's rounding doesn't depend on the order of rows
        return F.aggregate(F.array_sort(values), F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(values), F.lit(0))

    days = rows.groupBy("File", "day").agg(*[F.collect_set(v).alias(v) for v in FATES.values()])
    return days.groupBy("File").agg(*[F.sum(mean(F.col(v))).alias(v) for v in FATES.values()])


def fertiliser_nitrogen_fate(simulations: DataFrame) -> DataFrame:
    """Per fertilised run, what each kilogram of fertiliser adds to harvest, losses and fixation.

    Each figure is the run's total less the mean total of its scenario's control runs, divided by the
    rate; NULL if either is missing. ``control_runs`` counts the controls.
    """
    runs = with_decoded(run_totals(simulations))
    controls = runs.where("FertRate = 0").groupBy(*C.SCENARIO_KEY).agg(
        F.count(F.lit(1)).alias("control_runs"), *[F.avg(v).alias(f"control_{v}") for v in FATES.values()]
    )
    rate = F.col("FertRate")
    gains = [((F.col(v) - F.col(f"control_{v}")) / rate).alias(name) for name, v in FATES.items()]
    found = runs.where(rate != 0).join(controls, C.SCENARIO_KEY, "left")
    return found.select("File", "FertRate", F.coalesce("control_runs", F.lit(0)).alias("control_runs"), *gains)


# Reference SQL: gains per kilogram of fertiliser nitrogen.
def _fate_sql() -> str:
    from sward.operators import duckdb_fragments as D

    key, values = ", ".join(C.SCENARIO_KEY), list(FATES.values())
    return f"""WITH days AS (
  SELECT File, CASE WHEN {D.day()} BETWEEN 0 AND 65 THEN {D.day()} END AS d, {", ".join(f"AVG(DISTINCT {v}) AS {v}" for v in values)}
  FROM simulations GROUP BY ALL
), runs AS (
  SELECT File, {D.run_site()} AS Weather, {D.decoded()}, {", ".join(f"SUM(CASE WHEN d IS NOT NULL THEN {v} END) AS {v}" for v in values)}
  FROM days GROUP BY File
), controls AS (
  SELECT {key}, COUNT(*) AS n, {", ".join(f"AVG({v}) AS c_{v}" for v in values)} FROM runs WHERE FertRate = 0 GROUP BY {key}
)
SELECT File, FertRate, COALESCE(n, 0) AS control_runs, {", ".join(f"({v} - c_{v}) / FertRate AS {name}" for name, v in FATES.items())}
FROM runs LEFT JOIN controls USING ({key}) WHERE FertRate <> 0"""


FERTILISER_NITROGEN_FATE_SQL = _fate_sql()
