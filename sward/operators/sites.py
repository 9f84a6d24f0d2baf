"""Sites: distances, nearest neighbours, curated matches, training cohorts and climate normals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sward import config as C
from sward.functions.dates import parse_weather_date
from sward.functions.geo import haversine_km, unit_vector
from sward.functions.run_id import weather_site
from sward.operators.knn import chord_bound, euclidean_bound, exact_knn

CLIMATE_VARIABLES = ["Rain", "MaxT", "MinT", "RH", "VP", "Wind", "Radn", "PET"]
# Monthly normals that describe a site's climate for climate matching.
CLIMATE_MATCH_VARIABLES = ["MaxT", "MinT", "Rain"]


def site_distances(sites: DataFrame) -> DataFrame:
    """Great-circle km between every ordered pair of sites, each site with itself included.

    The output has one row per pair by definition, so its size is the square
    of the site count; the site table is a small dimension.
    """
    a = sites.select(F.col("location"), F.col("lat").alias("_lat1"), F.col("lon").alias("_lon1"))
    b = sites.select(F.col("location").alias("source"), F.col("lat").alias("_lat2"), F.col("lon").alias("_lon2"))
    km = haversine_km(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return a.crossJoin(b).select("location", "source", km.alias("km"))


def nearest_sites(sites: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` nearest other sites of each site, nearest first, ties by lower site code."""
    pts = sites.select(
        "location", "lat", "lon", *[c.alias(name) for c, name in zip(unit_vector(F.col("lat"), F.col("lon")), ["_x", "_y", "_z"])]
    )

    def km(left, right):
        return haversine_km(left("lat"), left("lon"), right("lat"), right("lon"))

    nn = exact_knn(pts, "location", ["_x", "_y", "_z"], n, km, chord_bound(C.EARTH_RADIUS_KM))
    return nn.select("location", "rank", F.col("neighbour").alias("source"), F.col("distance").alias("km"))


def climate_match(site_matches: DataFrame, sites: DataFrame) -> DataFrame:
    """Curated training sources of every cohort; global cohorts list all sites (known) or all others (unknown)."""
    curated = site_matches.groupBy("location_type", "model_type", "location", "source").agg(F.min("rank").alias("rank"))
    ids = sites.select("location")
    pairs = ids.crossJoin(ids.select(F.col("location").alias("source")))
    known = pairs.select(F.lit("known").alias("location_type"), F.lit("global").alias("model_type"), "location", "source")
    unknown = pairs.where(F.col("location") != F.col("source")).select(
        F.lit("unknown").alias("location_type"), F.lit("global").alias("model_type"), "location", "source"
    )
    glob = known.unionByName(unknown).withColumn("rank", F.lit(None).cast("int"))
    return curated.unionByName(glob)


def listed_members(sites: DataFrame, site_matches: DataFrame, nearest: DataFrame | None = None,
                   regional_neighbours: int = 3) -> DataFrame:
    """Source sites of the local and regional cohorts, which are a few for each target.

    Known targets: local is the target, regional the curated regional sources.
    Unknown targets: local is the nearest other site, regional the
    ``regional_neighbours`` nearest.
    """
    if nearest is None:
        nearest = nearest_sites(sites, regional_neighbours)
    targets = sites.select("location")

    def cohort(rows: DataFrame, scope: str, kind: str, source: str) -> DataFrame:
        return rows.select(F.lit(scope).alias("model_type"), F.lit(kind).alias("location_type"), "location", F.col(source).alias("source"))

    curated = site_matches.where((F.col("location_type") == "known") & (F.col("model_type") == "regional"))
    return (
        cohort(targets, "local", "known", "location")
        .unionByName(cohort(curated.join(targets, "location", "left_semi"), "regional", "known", "source").distinct())
        .unionByName(cohort(nearest.where(F.col("rank") <= 1), "local", "unknown", "source"))
        .unionByName(cohort(nearest.where(F.col("rank") <= regional_neighbours), "regional", "unknown", "source"))
    )


def with_global_members(listed: DataFrame, sites: DataFrame) -> DataFrame:
    """Listed sources, and those of global cohorts: all sites (known) or all others (unknown), a row for each pair."""
    ids = sites.select("location")
    pairs = ids.crossJoin(ids.select(F.col("location").alias("source")))
    kinds = F.when(F.col("location") == F.col("source"), F.array(F.lit("known"))).otherwise(F.array(F.lit("known"), F.lit("unknown")))
    everywhere = pairs.select(F.lit("global").alias("model_type"), F.explode(kinds).alias("location_type"), "location", "source")
    return listed.unionByName(everywhere)


def cohort_members(sites: DataFrame, site_matches: DataFrame, nearest: DataFrame | None = None,
                   regional_neighbours: int = 3) -> DataFrame:
    """Source sites of every cohort."""
    return with_global_members(listed_members(sites, site_matches, nearest, regional_neighbours), sites)


def site_climate_normals(weather: DataFrame) -> DataFrame:
    """Monthly means of every weather variable per site over the whole record."""
    rows = weather.select(
        weather_site(F.col("Weather")).alias("site"), parse_weather_date(F.col("Date")).alias("date"), *CLIMATE_VARIABLES
    ).where(F.col("date").isNotNull())
    return rows.groupBy("site", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), *[F.avg(v).alias(f"mean_{v}") for v in CLIMATE_VARIABLES]
    )


def climate_vectors(normals: DataFrame, variables: list[str] = CLIMATE_MATCH_VARIABLES) -> DataFrame:
    """One row per site whose 12 monthly normals of every variable are all present."""
    aggs = [
        F.max(F.when(F.col("month") == m, F.col(f"mean_{v}"))).alias(f"{v}_{m}")
        for v in variables
        for m in range(1, 13)
    ]
    wide = normals.groupBy("site").agg(*aggs)
    complete = F.lit(True)
    for c in wide.columns[1:]:
        complete = complete & F.col(c).isNotNull()
    return wide.where(complete)


def climate_nearest_sites(normals: DataFrame, n: int = 3, variables: list[str] = CLIMATE_MATCH_VARIABLES) -> DataFrame:
    """Per site, the ``n`` other sites with the most similar monthly climate (Euclidean over the normals)."""
    vec = climate_vectors(normals, variables)
    dims = [c for c in vec.columns if c != "site"]
    # Grid over the three widest-ranging normals: a coordinate subset never overstates a Euclidean distance.
    ranges = vec.agg(*[(F.max(c) - F.min(c)).alias(c) for c in dims]).first()
    grid = sorted(dims, key=lambda c: -(ranges[c] or 0.0))[:3]

    def dist(left, right):
        total = None
        for c in dims:
            sq = F.pow(left(c) - right(c), 2)
            total = sq if total is None else total + sq
        return F.sqrt(total)

    nn = exact_knn(vec, "site", grid, n, dist, euclidean_bound)
    return nn.select("site", "rank", F.col("neighbour").alias("source"), "distance")


_HAV = """2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""

# Reference SQL: distances between all ordered site pairs.
SITE_DISTANCES_SQL = f"SELECT a.location, b.location AS source, {_HAV} AS km FROM sites a, sites b"

# Reference SQL: three nearest other sites, by brute force over all pairs.
NEAREST_SITES_SQL = f"""SELECT location, rank, source, km FROM (
  SELECT a.location, b.location AS source, {_HAV} AS km,
    row_number() OVER (PARTITION BY a.location ORDER BY {_HAV}, b.location)::INTEGER AS rank
  FROM sites a JOIN sites b ON a.location <> b.location) WHERE rank <= 3"""

# Reference SQL: curated matches plus global cohorts.
CLIMATE_MATCH_SQL = """SELECT location_type, model_type, location, source, MIN(rank) AS rank FROM site_matches GROUP BY ALL
UNION ALL SELECT 'known', 'global', a.location, b.location, NULL FROM sites a, sites b
UNION ALL SELECT 'unknown', 'global', a.location, b.location, NULL FROM sites a, sites b WHERE a.location <> b.location"""

# Reference SQL: cohort sources (curated for known targets, nearest for unknown ones).
COHORT_MEMBERS_SQL = f"""WITH nn AS ({NEAREST_SITES_SQL})
SELECT 'local' AS model_type, 'known' AS location_type, location, location AS source FROM sites
UNION ALL SELECT DISTINCT 'regional', 'known', location, source FROM site_matches
  WHERE location_type = 'known' AND model_type = 'regional' AND location IN (SELECT location FROM sites)
UNION ALL SELECT 'global', 'known', a.location, b.location FROM sites a, sites b
UNION ALL SELECT 'local', 'unknown', location, source FROM nn WHERE rank <= 1
UNION ALL SELECT 'regional', 'unknown', location, source FROM nn WHERE rank <= 3
UNION ALL SELECT 'global', 'unknown', a.location, b.location FROM sites a, sites b WHERE a.location <> b.location"""

_NORMALS_FROM = """(SELECT left(Weather, 5) AS site, {date} AS date, * EXCLUDE (Weather, Date) FROM weather)"""


def _normals_sql() -> str:
    from sward.operators import duckdb_fragments as D

    means = ", ".join(f"AVG({v}) AS mean_{v}" for v in CLIMATE_VARIABLES)
    src = _NORMALS_FROM.format(date=D.weather_date())
    return f"SELECT site, month(date)::INTEGER AS month, COUNT(*) AS days, {means} FROM {src} WHERE date IS NOT NULL GROUP BY ALL"


# Reference SQL: monthly climate normals per site.
SITE_CLIMATE_NORMALS_SQL = _normals_sql()


def _climate_nearest_sql() -> str:
    cols = [f"MAX(CASE WHEN month = {m} THEN mean_{v} END) AS {v}_{m}" for v in CLIMATE_MATCH_VARIABLES for m in range(1, 13)]
    names = [f"{v}_{m}" for v in CLIMATE_MATCH_VARIABLES for m in range(1, 13)]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in names)
    dist = "sqrt(" + " + ".join(f"pow(a.{c} - b.{c}, 2)" for c in names) + ")"
    return f"""WITH v AS (SELECT * FROM (SELECT site, {", ".join(cols)} FROM ({SITE_CLIMATE_NORMALS_SQL}) GROUP BY site) WHERE {complete})
SELECT site, rank, source, distance FROM (
  SELECT a.site, b.site AS source, {dist} AS distance,
    row_number() OVER (PARTITION BY a.site ORDER BY {dist}, b.site)::INTEGER AS rank
  FROM v a JOIN v b ON a.site <> b.site) WHERE rank <= 3"""


# Reference SQL: three most climate-similar sites, by brute force.
CLIMATE_NEAREST_SITES_SQL = _climate_nearest_sql()
