"""Input schemas and readers for the study's tables.

Each table can be read from Parquet (one file or folder per table) or from
headered CSV with a fixed schema, bound by position, that fails on a
malformed row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()

# Daily simulation output: run ID, relative day, text date, then 25 simulated variables.
SIMULATION_VARIABLES = [
    "FertiliserApplied", "AboveGroundWt", "HerbageCut", "HerbageNCut", "Volatilisation",
    "Denitrification", "DenitN2O", "FixedN", "HerbageME", "NetPotentialGrowthWt",
    "NetPotentialGrowthAfterWaterWt", "NetPotentialGrowthAfterNutrientWt", "NetGrowthWt",
    "NetGrowthN", "AboveGroundNConc", "GlfWaterSupply", "GlfTemperature", "GlfNSupply",
    "GlfNContent", "SoilTemp050", "SoilTemp300", "SoilWater300", "SoilMinN300",
    "EvapDemand", "EvapActual",
]
SIMULATIONS_SCHEMA = T.StructType(
    [T.StructField("File", _S), T.StructField("DaysRelative", _D), T.StructField("Date", _S)]
    + [T.StructField(name, _D) for name in SIMULATION_VARIABLES]
)
WEATHER_SCHEMA = T.StructType(
    [T.StructField("Weather", _S), T.StructField("Date", _S)]
    + [T.StructField(n, _D) for n in ["MaxT", "MinT", "Rain", "PET", "Radn", "VP", "RH", "Wind"]]
)
LABELS_SCHEMA = T.StructType(
    [T.StructField("File", _S), T.StructField("PastureType", _S), T.StructField("NResp", _D)]
)
SITES_SCHEMA = T.StructType(
    [T.StructField("location", _S), T.StructField("name", _S), T.StructField("lat", _D), T.StructField("lon", _D)]
)
SITE_MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("location_type", _S),
        T.StructField("model_type", _S),
        T.StructField("location", _S),
        T.StructField("rank", _I),
        T.StructField("source", _S),
    ]
)
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_type", _S),
        T.StructField("location", _S),
        T.StructField("global_model", _D),
        T.StructField("regional_model", _D),
        T.StructField("local_model", _D),
        T.StructField("target_var", _D),
    ]
    + [T.StructField(n, _I) for n in ["Year", "SoilWater", "SoilFertility", "Irrigation", "FertMonth", "FertDay", "FertRate"]]
)

SCHEMAS = {
    "simulations": SIMULATIONS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "response_rates": LABELS_SCHEMA,
    "sites": SITES_SCHEMA,
    "site_matches": SITE_MATCHES_SCHEMA,
    "stored_predictions": PREDICTIONS_SCHEMA,
}


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType, check_header: bool = False) -> DataFrame:
    """Headered CSV with a fixed schema; a malformed row stops the read.

    Columns bind by position. ``check_header`` also requires the header names
    to equal the schema's.
    """
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=not check_header)


class StudyTables:
    """The study's tables under one folder, as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def simulations(self) -> DataFrame:
        return self.table("simulations")

    def weather(self) -> DataFrame:
        return self.table("weather")

    def labels(self) -> DataFrame:
        return self.table("response_rates")

    def sites(self) -> DataFrame:
        return self.table("sites")

    def site_matches(self) -> DataFrame:
        return self.table("site_matches")

    def stored_predictions(self) -> DataFrame:
        return self.table("stored_predictions")
