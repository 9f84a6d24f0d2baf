"""The enriched daily panel: simulation rows paired with weather, decoded, with
control baselines and labels.

Repeated input rows are meaningful (each weather row of a site and day pairs
with each simulation row of that site and day, and every label row of a run
counts). Rather than multiplying rows in joins, the weather table is first
reduced to one row per site and day holding the row count and per-variable
sums and counts, and labels to one row per run ID holding the label count.
Joins then never fan out, and repeated rows act as weights in the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.dates import parse_run_date, parse_weather_date
from sward.functions.run_id import decoded_columns, run_site, truncated_day, weather_site

WEIGHT = "_pairs"


def simulation_rows(simulations: DataFrame, variables: list[str]) -> DataFrame:
    """Daily rows keyed by run ID, site, calendar date and truncated day, with the fertiliser rate."""
    rate = decoded_columns(F.col("File"))["FertRate"]
    return simulations.select(
        "File",
        run_site(F.col("File")).alias("site"),
        parse_run_date(F.col("Date")).alias("date"),
        truncated_day(F.col("DaysRelative")).alias("day"),
        rate.alias("FertRate"),
        *[F.col(v) for v in variables],
    )


def weather_by_day(weather: DataFrame, variables: list[str] = C.WEATHER_VARIABLES) -> DataFrame:
    """One row per (site, date): how many weather rows it has, and each variable's sum and count."""
    rows = weather.select(
        weather_site(F.col("Weather")).alias("site"), parse_weather_date(F.col("Date")).alias("date"), *variables
    ).where(F.col("date").isNotNull())
    aggs = [F.count(F.lit(1)).alias(WEIGHT)]
    for v in variables:
        aggs += [F.sum(v).alias(f"_sum_{v}"), F.count(v).alias(f"_cnt_{v}")]
    return rows.groupBy("site", "date").agg(*aggs)


def pair_with_weather(rows: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Keep simulation rows that have weather on their site and date; ``_pairs`` is the weather row count."""
    return rows.join(weather_days, ["site", "date"], "inner")


def grass_clover_labels(labels: DataFrame, pasture_type: str = C.LABEL_PASTURE_TYPE) -> DataFrame:
    """One row per run ID with labels of the given pasture type: label count and the least value."""
    return (
        labels.where(F.col("PastureType") == pasture_type)
        .groupBy("File")
        .agg(F.count(F.lit(1)).alias("_labels"), F.min("NResp").alias("_label"))
    )


def with_decoded(df: DataFrame) -> DataFrame:
    """Adds the site as ``Weather`` and the seven run parameters decoded from ``File``."""
    cols = decoded_columns(F.col("File"))
    return df.select(
        "*",
        run_site(F.col("File")).alias("Weather"),
        *[cols[name].alias(name) for name in C.RUN_PARAMETERS if name not in df.columns],
    )


def control_partials(simulations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per control run ID (rate 0) with weather: the harvest total over days 0 to 65."""
    rows = simulation_rows(simulations, ["HerbageCut"]).where(F.col("FertRate") == 0)
    paired = pair_with_weather(rows, weather_by_day(weather, []))
    in_window = F.col("day").between(C.BASELINE_FIRST_DAY, C.BASELINE_LAST_DAY) & F.col("HerbageCut").isNotNull()
    return paired.groupBy("File").agg(
        F.sum(F.when(in_window, F.col("HerbageCut") * F.col(WEIGHT))).alias("_cut"),
    )


def baseline_totals(simulations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per scenario with weather-paired control rows: total harvest of days 0 to 65 (NULL if none).

    NULL scenario parts form their own groups.
    """
    per_file = with_decoded(control_partials(simulations, weather))
    return per_file.groupBy(*C.SCENARIO_KEY).agg(F.sum("_cut").alias("baseline_0_65_HerbageCut"))


def screened_scenarios(baselines: DataFrame, drop_zero_baseline: bool = False) -> DataFrame:
    """Scenario keys that have a control run; optionally only those whose baseline is not 0."""
    kept = baselines
    if drop_zero_baseline:
        kept = kept.where(F.col("baseline_0_65_HerbageCut") != 0)
    return kept.select(*C.SCENARIO_KEY)


def keep_screened(runs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Runs whose scenario has a control run; NULL key parts never match."""
    return runs.join(scenarios, C.SCENARIO_KEY, "left_semi")
