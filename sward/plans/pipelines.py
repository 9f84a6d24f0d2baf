"""End-to-end pipelines: features, cohorts, models and residual reports.

``feature_pipeline`` turns the raw tables into stored training and test
feature tables plus the source sites of cohorts. Later stages read those
stored tables, so each stage starts from a short lineage that survives lost
executors.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sward import config as C
from sward.operators import features as FE
from sward.operators import sites as ST
from sward.sources.tables import StudyTables


@dataclass
class FeatureStore:
    """Stored split feature tables of one study run, its sites, and the sources of local and regional cohorts."""

    train: DataFrame
    test: DataFrame
    sites: DataFrame
    listed: DataFrame
    folder: str

    @property
    def split(self) -> DataFrame:
        return self.train.unionByName(self.test)

    @property
    def members(self) -> DataFrame:
        """The source sites of every cohort, global ones included."""
        return ST.with_global_members(self.listed, self.sites)


def split_features(tables: StudyTables, study: C.Study = C.DEFAULT_STUDY) -> DataFrame:
    """Run features labelled 'train' or 'test' by year, with their paired-row count ``n_days``."""
    features = FE.run_features(tables.simulations(), tables.weather(), tables.labels(), study.window, with_days=True)
    return FE.split_by_year(features, study.periods)


def write_sorted(df: DataFrame, path: str, sort_cols: list[str]) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``sort_cols`` and read it back.

    Sorted files carry tight min/max statistics per row group, so a filter on
    the site skips unrelated row groups without one folder per site.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feature_pipeline(tables: StudyTables, folder: str, study: C.Study = C.DEFAULT_STUDY) -> FeatureStore:
    """Build and store the training and test feature tables and the cohorts' source sites.

    The split features are computed once and written as one table partitioned
    by ``split`` (a ``split=train`` and a ``split=test`` folder), sorted by site
    and year within each, so a site filter skips unrelated row groups.
    """
    path = os.path.join(folder, "features")
    split = split_features(tables, study)
    spark = split.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    (split.repartitionByRange(parts, "split", "Weather", "Year").sortWithinPartitions("split", "Weather", "Year")
     .write.mode("errorifexists").partitionBy("split").parquet(path))
    stored_split = spark.read.parquet(path)
    train = stored_split.where(F.col("split") == "train")
    test = stored_split.where(F.col("split") == "test")
    listed = ST.listed_members(tables.sites(), tables.site_matches())
    listed = write_sorted(listed, os.path.join(folder, "listed_members"), C.COHORT_KEY)
    return FeatureStore(train, test, tables.sites(), listed, folder)


def export_cohort_sets(store: FeatureStore, path: str) -> DataFrame:
    """Write every cohort's training rows under ``<cohort key>`` partitions (one copy per cohort).

    This layout copies each training row into every cohort that lists its
    site, so it is offered for consumers that need one folder per cohort; the
    stored features plus the membership table hold the same sets without copies.
    """
    expanded = store.train.join(store.members.withColumnRenamed("source", "Weather"), "Weather")
    expanded.write.mode("errorifexists").partitionBy(*C.COHORT_KEY).parquet(path)
    return store.train.sparkSession.read.schema(expanded.schema).parquet(path)


def read_predictions(spark, path: str) -> DataFrame:
    """Stored wide test predictions; location type and site come from the ``location_type=/location=`` folders.

    Both are read as text, so a site code of digits keeps its leading zeros.
    """
    found = spark.read.parquet(path).schema
    named = StructType([StructField(f.name, StringType()) if f.name in ("location_type", "location") else f for f in found])
    return spark.read.schema(named).parquet(path)


def add_result_run(predictions: DataFrame, folder: str, run: int) -> None:
    """Register a run's wide predictions under its number; a number can be used once."""
    predictions.write.mode("errorifexists").partitionBy("location_type", "location").parquet(os.path.join(folder, f"run={run}"))


def registered_runs(spark, folder: str) -> DataFrame:
    """The predictions of all registered runs with their ``run`` number, read in one scan."""
    return read_predictions(spark, folder)


def residual_pipeline(predictions: DataFrame, sites: DataFrame, folder: str) -> DataFrame:
    """From wide predictions to the stored residual table and the box statistics of every residual report."""
    from sward.operators.predictions import long_predictions, residual_breakdowns, residual_report

    long = long_predictions(predictions)
    report = os.path.join(folder, "residuals")
    residual_report(long, sites).write.mode("errorifexists").parquet(report)
    residual_breakdowns(long).write.mode("errorifexists").parquet(os.path.join(folder, "residual_box_stats"))
    return predictions.sparkSession.read.parquet(report)
