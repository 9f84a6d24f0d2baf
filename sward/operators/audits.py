"""Data-quality audits of the raw inputs: run IDs, dates, repeats, coverage and controls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.dates import parse_run_date, parse_weather_date
from sward.functions.run_id import decoded_columns, run_site, truncated_day, weather_site
from sward.operators import panel as P

INPUT_FAULTS = ["null_day", "bad_date", "bad_id", "fractional_day"]


def decode_run_ids(simulations: DataFrame) -> DataFrame:
    """Site and the seven run parameters of every distinct run ID."""
    cols = decoded_columns(F.col("File"))
    order = ["Year", "FertMonth", "FertDay", "FertRate", "SoilWater", "SoilFertility", "Irrigation"]
    return simulations.select("File").distinct().select(
        "File", run_site(F.col("File")).alias("site"), *[cols[n].alias(n) for n in order]
    )


def parse_run_dates(simulations: DataFrame) -> DataFrame:
    """Every distinct simulation date text with its calendar date."""
    d = simulations.select("Date").where(F.col("Date").isNotNull()).distinct()
    return d.select("Date", parse_run_date(F.col("Date")).alias("parsed_date"))


def parse_weather_dates(weather: DataFrame) -> DataFrame:
    """Every distinct weather date text with its calendar date."""
    d = weather.select("Date").where(F.col("Date").isNotNull()).distinct()
    return d.select("Date", parse_weather_date(F.col("Date")).alias("parsed_date"))


def baseline_yield_trend(baselines: DataFrame) -> DataFrame:
    """Per site and year: scenarios with a control, zero-harvest controls and the mean control harvest."""
    total = F.col("baseline_0_65_HerbageCut")
    return (
        baselines.where(F.col("Weather").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Weather", "Year")
        .agg(
            F.count(F.lit(1)).alias("scenarios"),
            F.count(F.when(total == 0, 1)).alias("zero_baselines"),
            F.avg(total).alias("mean_baseline"),
        )
    )


def paired_run_ids(simulations: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct run IDs with at least one simulation row that has weather on its site and date."""
    rows = P.simulation_rows(simulations, [])
    days = P.weather_by_day(weather, []).select("site", "date")
    return rows.join(days, ["site", "date"], "left_semi").select("File").distinct()


def scenarios_without_control(simulations: DataFrame, weather: DataFrame) -> DataFrame:
    """Scenarios with weather-paired fertilised runs but no weather-paired control run."""
    runs = P.with_decoded(paired_run_ids(simulations, weather))
    complete = F.lit(True)
    for c in C.SCENARIO_KEY:
        complete = complete & F.col(c).isNotNull()
    rate = F.col("FertRate")
    treated = rate.isNotNull() & (rate != 0)
    per = runs.where(complete).groupBy(*C.SCENARIO_KEY).agg(
        F.count_distinct(F.when(treated, F.col("File"))).alias("lost_runs"),
        F.max((rate == 0).cast("int")).alias("_control"),
    )
    return per.where((F.col("lost_runs") > 0) & (F.coalesce(F.col("_control"), F.lit(0)) == 0)).select(
        *C.SCENARIO_KEY, "lost_runs"
    )


def label_coverage_audit(simulations: DataFrame, labels: DataFrame, pasture_type: str = C.LABEL_PASTURE_TYPE) -> DataFrame:
    """Per site: fertilised runs, how many have a label, how many have conflicting labels, orphan labels."""
    rate = decoded_columns(F.col("File"))["FertRate"]
    sims = simulations.select("File").distinct().select(
        "File", F.lit(True).alias("_in_sims"), (rate.isNotNull() & (rate != 0)).alias("_is_run")
    )
    labs = (
        labels.where(F.col("PastureType") == pasture_type)
        .groupBy("File")
        .agg(F.count_distinct("NResp").alias("_values"))
        .withColumn("_labelled", F.lit(True))
    )
    both = sims.join(labs, "File", "full_outer")
    is_run = F.coalesce(F.col("_is_run"), F.lit(False))
    has_label = F.coalesce(F.col("_labelled"), F.lit(False))
    out = both.groupBy(run_site(F.col("File")).alias("site")).agg(
        F.count(F.when(is_run, 1)).alias("runs"),
        F.count(F.when(is_run & has_label, 1)).alias("labelled"),
        F.count(F.when(is_run & (F.col("_values") >= 2), 1)).alias("conflicting"),
        F.count(F.when(has_label & F.col("_in_sims").isNull(), 1)).alias("orphan_labels"),
        F.max(has_label.cast("int")).alias("_any_label"),
    )
    return out.where((F.col("runs") > 0) | (F.col("_any_label") == 1)).drop("_any_label")


def run_weather_coverage(simulations: DataFrame, weather: DataFrame, first_day: int = -28, last_day: int = -2) -> DataFrame:
    """Per run ID: rows, rows with weather, and distinct feature-window days covered by weather."""
    rows = P.simulation_rows(simulations, [])
    days = P.weather_by_day(weather, []).select("site", "date", F.lit(True).alias("_wx"))
    joined = rows.join(days, ["site", "date"], "left")
    paired = F.col("_wx").isNotNull()
    return joined.groupBy("File").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(paired, 1)).alias("paired_rows"),
        F.count_distinct(F.when(paired & F.col("day").between(first_day, last_day), F.col("day"))).alias("window_days"),
    )


def event_aligned_profiles(simulations: DataFrame, variables: tuple[str, ...] = ("AboveGroundWt", "NetGrowthWt", "SoilMinN300")) -> DataFrame:
    """Mean trajectory of state variables per site, rate and day relative to fertilisation."""
    rate = decoded_columns(F.col("File"))["FertRate"]
    rows = simulations.where(F.col("DaysRelative").isNotNull()).select(
        run_site(F.col("File")).alias("site"), rate.alias("FertRate"),
        truncated_day(F.col("DaysRelative")).alias("day"), *variables,
    ).where(F.col("FertRate").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("site", "FertRate", "day").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(v).alias(f"mean_{v}") for v in variables]
    )


def duplicate_rows_audit(simulations: DataFrame) -> DataFrame:
    """Run IDs whose daily rows include an exact repeat or two rows on the same day."""
    cols = simulations.columns
    exact = simulations.groupBy(*cols).count().groupBy("File").agg(
        F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"), F.max("count").alias("_most")
    )
    days = (
        simulations.where(F.col("DaysRelative").isNotNull())
        .groupBy("File", "DaysRelative")
        .count()
        .groupBy("File")
        .agg(F.count(F.when(F.col("count") >= 2, 1)).alias("repeated_days"))
    )
    out = exact.join(days, "File", "left").select(
        "File", "rows", "distinct_rows", F.coalesce(F.col("repeated_days"), F.lit(0)).alias("repeated_days"), "_most"
    )
    return out.where((F.col("_most") > 1) | (F.col("repeated_days") > 0)).drop("_most")


def weather_gap_audit(weather: DataFrame) -> DataFrame:
    """Per weather site: record extent, missing days, unreadable dates and repeated days."""
    days = weather.select(
        weather_site(F.col("Weather")).alias("site"), parse_weather_date(F.col("Date")).alias("date")
    ).groupBy("site", "date").count()
    dated = F.col("date").isNotNull()
    out = days.groupBy("site").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("days"),
        F.coalesce(F.sum(F.when(~dated, F.col("count"))), F.lit(0)).alias("bad_dates"),
        F.count(F.when(dated & (F.col("count") >= 2), 1)).alias("repeated_days"),
    )
    missing = F.when(
        F.col("first_date").isNotNull(), F.datediff("last_date", "first_date") + 1 - F.col("days")
    ).cast("long")
    return out.select("site", "first_date", "last_date", "days", missing.alias("missing_days"), "bad_dates", "repeated_days")


def herbage_cut_events(simulations: DataFrame) -> DataFrame:
    """Per run ID: days with a harvest, harvested herbage over days 0 to 65, and the first harvest day."""
    rows = simulations.where(F.col("DaysRelative").isNotNull()).select(
        "File", truncated_day(F.col("DaysRelative")).alias("day"), "HerbageCut"
    )
    cut = F.col("HerbageCut") > 0
    return rows.groupBy("File").agg(
        F.count_distinct(F.when(cut, F.col("day"))).alias("cut_days"),
        F.sum(F.when(F.col("day").between(C.BASELINE_FIRST_DAY, C.BASELINE_LAST_DAY), F.col("HerbageCut"))).alias("cut_0_65"),
        F.min(F.when(cut, F.col("day"))).alias("first_cut_day"),
    )


def approx_distinct_scenarios(simulations: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per site: approximate distinct run IDs and complete scenarios, from bounded-memory sketches."""
    cols = decoded_columns(F.col("File"))
    parts = ["Year", "SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertDay"]
    files = simulations.select("File")
    complete = F.lit(True)
    for p in parts:
        complete = complete & cols[p].isNotNull()
    scenario = F.when(complete, F.struct(*[cols[p].alias(p) for p in parts]))
    return files.groupBy(run_site(F.col("File")).alias("site")).agg(
        F.approx_count_distinct("File", relative_error).alias("runs"),
        F.approx_count_distinct(scenario, relative_error).alias("scenarios"),
    )


def input_faults(simulations: DataFrame) -> DataFrame:
    """Simulation rows with ``_faults``: the list of reasons a row cannot be used (empty when fine)."""
    cols = decoded_columns(F.col("File"))
    day = F.col("DaysRelative")
    bad_id = F.lit(False)
    for n in ["Year", "FertMonth", "FertDay", "FertRate", "SoilWater", "Irrigation"]:
        bad_id = bad_id | cols[n].isNull()
    checks = [
        ("null_day", day.isNull()),
        ("bad_date", parse_run_date(F.col("Date")).isNull()),
        ("bad_id", bad_id),
        ("fractional_day", day.isNotNull() & (day != F.floor(day))),
    ]
    faults = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    return simulations.withColumn("_faults", faults)


def validate_simulation_input(simulations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split simulation rows into usable rows (unchanged), quarantined rows with reasons, and counts per reason."""
    checked = input_faults(simulations)
    clean = checked.where(F.size("_faults") == 0).drop("_faults")
    quarantine = checked.where(F.size("_faults") > 0).withColumnRenamed("_faults", "reasons")
    counts = quarantine.select("File", F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("File").alias("files")
    )
    spark = simulations.sparkSession
    reasons = spark.createDataFrame([(r,) for r in INPUT_FAULTS], "reason string")
    summary = reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), F.coalesce(F.col("files"), F.lit(0)).alias("files")
    )
    return clean, quarantine, summary


def _sql():
    from sward.operators import duckdb_fragments as D

    return D


_D = _sql()
_SIM = (f"(SELECT * EXCLUDE (Date), {_D.run_site()} AS site, {_D.run_date()} AS date, {_D.day()} AS day, {_D.decoded()} "
        "FROM simulations)")
_WX = f"(SELECT * EXCLUDE (Date, Weather), {_D.weather_site()} AS site, {_D.weather_date()} AS date FROM weather)"

# Reference SQL: decoded run IDs.
DECODE_RUN_IDS_SQL = f"""SELECT File, {_D.run_site()} AS site, Year, FertMonth, FertDay, FertRate, SoilWater, SoilFertility, Irrigation
FROM (SELECT File, {_D.decoded()} FROM (SELECT DISTINCT File FROM simulations))"""

# Reference SQL: parsed simulation dates.
PARSE_RUN_DATES_SQL = f"SELECT Date, {_D.run_date()} AS parsed_date FROM (SELECT DISTINCT Date FROM simulations WHERE Date IS NOT NULL)"

# Reference SQL: parsed weather dates.
PARSE_WEATHER_DATES_SQL = f"SELECT Date, {_D.weather_date()} AS parsed_date FROM (SELECT DISTINCT Date FROM weather WHERE Date IS NOT NULL)"

_PAIRED = f"(SELECT s.* FROM {_SIM} s JOIN {_WX} w ON s.site = w.site AND s.date = w.date)"

# Reference SQL: control harvest totals per scenario.
BASELINE_TOTALS_SQL = f"""SELECT site AS Weather, Year, SoilWater, SoilFertility, Irrigation, FertMonth, FertDay,
  SUM(CASE WHEN day BETWEEN 0 AND 65 THEN HerbageCut END) AS baseline_0_65_HerbageCut
FROM {_PAIRED} WHERE FertRate = 0 GROUP BY ALL"""

# Reference SQL: yearly mean control harvest per site.
BASELINE_YIELD_TREND_SQL = f"""SELECT Weather, Year, COUNT(*) AS scenarios,
  COUNT(CASE WHEN baseline_0_65_HerbageCut = 0 THEN 1 END) AS zero_baselines, AVG(baseline_0_65_HerbageCut) AS mean_baseline
FROM ({BASELINE_TOTALS_SQL}) WHERE Weather IS NOT NULL AND Year IS NOT NULL GROUP BY Weather, Year"""

# Reference SQL: scenarios with fertilised runs but no control.
SCENARIOS_WITHOUT_CONTROL_SQL = f"""SELECT site AS Weather, Year, SoilWater, SoilFertility, Irrigation, FertMonth, FertDay,
  COUNT(DISTINCT CASE WHEN FertRate <> 0 THEN File END) AS lost_runs
FROM {_PAIRED}
WHERE site IS NOT NULL AND Year IS NOT NULL AND SoilWater IS NOT NULL AND SoilFertility IS NOT NULL
  AND Irrigation IS NOT NULL AND FertMonth IS NOT NULL AND FertDay IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT CASE WHEN FertRate <> 0 THEN File END) > 0 AND COUNT(CASE WHEN FertRate = 0 THEN 1 END) = 0"""

# Reference SQL: label coverage per site.
LABEL_COVERAGE_AUDIT_SQL = f"""WITH runs AS (SELECT DISTINCT File FROM {_SIM} WHERE FertRate <> 0),
sims AS (SELECT DISTINCT File FROM simulations),
labs AS (SELECT File, COUNT(DISTINCT NResp) AS v FROM response_rates WHERE PastureType = 'GrassClover' GROUP BY File),
per AS (
  SELECT {_D.run_site()} AS site, 1 AS is_run, (l.File IS NOT NULL)::INT AS labelled, (COALESCE(l.v, 0) >= 2)::INT AS conflicting, 0 AS orphan
  FROM runs LEFT JOIN labs l USING (File)
  UNION ALL
  SELECT {_D.run_site()}, 0, 0, 0, (File NOT IN (SELECT File FROM sims))::INT FROM labs)
SELECT site, SUM(is_run)::BIGINT AS runs, SUM(labelled)::BIGINT AS labelled, SUM(conflicting)::BIGINT AS conflicting,
  SUM(orphan)::BIGINT AS orphan_labels FROM per GROUP BY site"""

# Reference SQL: weather coverage per run.
RUN_WEATHER_COVERAGE_SQL = f"""WITH d AS (SELECT DISTINCT site, date FROM {_WX} WHERE date IS NOT NULL)
SELECT File, COUNT(*) AS rows, COUNT(d.site) AS paired_rows,
  COUNT(DISTINCT CASE WHEN d.site IS NOT NULL AND day BETWEEN -28 AND -2 THEN day END) AS window_days
FROM {_SIM} s LEFT JOIN d ON s.site = d.site AND s.date = d.date GROUP BY File"""

# Reference SQL: mean trajectories aligned on the fertilisation day.
EVENT_ALIGNED_PROFILES_SQL = f"""SELECT site, FertRate, day, COUNT(*) AS rows, AVG(AboveGroundWt) AS mean_AboveGroundWt,
  AVG(NetGrowthWt) AS mean_NetGrowthWt, AVG(SoilMinN300) AS mean_SoilMinN300
FROM {_SIM} WHERE DaysRelative IS NOT NULL AND FertRate IS NOT NULL AND day IS NOT NULL GROUP BY site, FertRate, day"""

# Reference SQL: runs with repeated rows or days.
DUPLICATE_ROWS_AUDIT_SQL = """WITH g AS (SELECT File, c FROM (SELECT *, COUNT(*) AS c FROM simulations GROUP BY ALL)),
e AS (SELECT File, SUM(c) AS rows, COUNT(*) AS distinct_rows, MAX(c) AS most FROM g GROUP BY File),
d AS (SELECT File, COUNT(*) FILTER (WHERE c >= 2) AS repeated_days FROM
  (SELECT File, DaysRelative, COUNT(*) AS c FROM simulations WHERE DaysRelative IS NOT NULL GROUP BY ALL) GROUP BY File)
SELECT File, rows::BIGINT AS rows, distinct_rows, COALESCE(repeated_days, 0) AS repeated_days
FROM e LEFT JOIN d USING (File) WHERE most > 1 OR COALESCE(repeated_days, 0) > 0"""

# Reference SQL: weather record gaps per site.
WEATHER_GAP_AUDIT_SQL = f"""WITH g AS (SELECT site, date, COUNT(*) AS c FROM {_WX} GROUP BY site, date)
SELECT site, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(date) AS days,
  (MAX(date) - MIN(date) + 1 - COUNT(date))::BIGINT AS missing_days,
  COALESCE(SUM(CASE WHEN date IS NULL THEN c END), 0)::BIGINT AS bad_dates,
  COUNT(CASE WHEN date IS NOT NULL AND c >= 2 THEN 1 END) AS repeated_days
FROM g GROUP BY site"""

# Reference SQL: harvest events per run.
HERBAGE_CUT_EVENTS_SQL = f"""SELECT File, COUNT(DISTINCT CASE WHEN HerbageCut > 0 THEN day END) AS cut_days,
  SUM(CASE WHEN day BETWEEN 0 AND 65 THEN HerbageCut END) AS cut_0_65, MIN(CASE WHEN HerbageCut > 0 THEN day END) AS first_cut_day
FROM {_SIM} WHERE DaysRelative IS NOT NULL GROUP BY File"""

# Reference SQL: input fault counts.
VALIDATE_SIMULATION_INPUT_SQL = f"""WITH r AS (SELECT File,
  DaysRelative IS NULL AS null_day, date IS NULL AS bad_date,
  (Year IS NULL OR FertMonth IS NULL OR FertDay IS NULL OR FertRate IS NULL OR SoilWater IS NULL OR Irrigation IS NULL) AS bad_id,
  (DaysRelative IS NOT NULL AND DaysRelative <> floor(DaysRelative)) AS fractional_day FROM {_SIM}),
u AS (SELECT 'null_day' AS reason, File FROM r WHERE null_day UNION ALL SELECT 'bad_date', File FROM r WHERE bad_date
  UNION ALL SELECT 'bad_id', File FROM r WHERE bad_id UNION ALL SELECT 'fractional_day', File FROM r WHERE fractional_day),
k AS (SELECT * FROM (VALUES ('null_day'), ('bad_date'), ('bad_id'), ('fractional_day')) t(reason))
SELECT k.reason, COUNT(u.File) AS rows, COUNT(DISTINCT u.File) AS files FROM k LEFT JOIN u USING (reason) GROUP BY k.reason"""
