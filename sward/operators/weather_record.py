"""A daily weather record without gaps for every site."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sward.functions.dates import parse_weather_date
from sward.functions.run_id import weather_site
from sward.operators.sites import site_distances

VARIABLES = ["MaxT", "MinT", "Rain", "PET", "Radn", "VP", "RH", "Wind"]
FIRST_DAY, LAST_DAY = "1979-01-01", "2018-12-31"


def own_values(weather: DataFrame) -> DataFrame:
    """Per site and day, the mean of each variable's distinct values."""
    rows = weather.select(weather_site(F.col("Weather")).alias("location"), parse_weather_date(F.col("Date")).alias("day"), *VARIABLES)

    def mean(values: Column) -> Column:
        return F.aggregate(F.array_sort(values), F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(values), F.lit(0))

    days = rows.where("day IS NOT NULL").groupBy("location", "day").agg(*[F.collect_set(v).alias(v) for v in VARIABLES])
    return days.select("location", "day", *[mean(F.col(v)).alias(v) for v in VARIABLES])


def complete_weather_record(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per site and day from 1979 to 2018. A missing value is taken from the nearest other site that
    has one of its own that day, ties by site code; ``borrowed`` counts such values.

    Only days that lack a value look at other sites, once for all of their variables.
    """
    calendar = F.explode(F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))).alias("day")
    known = own_values(weather).join(sites.select("location"), "location", "left_semi")
    record = sites.select("location", calendar).join(known, ["location", "day"], "left")
    lacking = reduce(Column.__or__, [F.col(v).isNull() for v in VARIABLES])

    others = site_distances(sites).where("location <> source")
    lent = record.where(lacking).select("location", "day").join(others, "location").join(known.withColumnRenamed("location", "source"), ["source", "day"])
    nearest = [F.min_by(v, F.when(F.col(v).isNotNull(), F.struct("km", "source"))).alias(f"near_{v}") for v in VARIABLES]
    lent = lent.groupBy("location", "day").agg(*nearest)
    borrowed = reduce(Column.__add__, [(F.col(v).isNull() & F.col(f"near_{v}").isNotNull()).cast("int") for v in VARIABLES])
    return record.join(lent, ["location", "day"], "left").select(
        "location", "day", *[F.coalesce(v, f"near_{v}").alias(v) for v in VARIABLES], borrowed.alias("borrowed")
    )


def _record_sql() -> str:
    from sward.operators import duckdb_fragments as D
    from sward.operators.sites import SITE_DISTANCES_SQL

    def nearest(v: str) -> str:
        return f"arg_min(o.{v}, (km, source)) FILTER (WHERE o.{v} IS NOT NULL) AS near_{v}"

    return f"""WITH own AS (
  SELECT {D.weather_site()} AS location, {D.weather_date()} AS day, {", ".join(f"AVG(DISTINCT {v}) AS {v}" for v in VARIABLES)}
  FROM weather GROUP BY ALL HAVING day IS NOT NULL
), record AS (
  SELECT location, day, {", ".join(VARIABLES)}
  FROM (SELECT location, unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS day FROM sites)
  LEFT JOIN own USING (location, day)
), lent AS (
  SELECT r.location, r.day, {", ".join(map(nearest, VARIABLES))}
  FROM record r JOIN ({SITE_DISTANCES_SQL}) d ON d.location = r.location AND d.source <> r.location
  JOIN own o ON o.location = d.source AND o.day = r.day
  WHERE {" OR ".join(f"r.{v} IS NULL" for v in VARIABLES)} GROUP BY ALL
)
SELECT location, day, {", ".join(f"COALESCE({v}, near_{v}) AS {v}" for v in VARIABLES)},
  ({" + ".join(f"({v} IS NULL AND near_{v} IS NOT NULL)::INTEGER" for v in VARIABLES)})::INTEGER AS borrowed
FROM record LEFT JOIN lent USING (location, day)"""


# Reference SQL: the daily record with missing values from the nearest site.
COMPLETE_WEATHER_RECORD_SQL = _record_sql()
