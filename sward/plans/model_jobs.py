"""Model jobs: fit, cross-validate, tune, score and store the cohort forests.

Every job starts from the stored feature tables of ``feature_pipeline`` and
reports results per cohort (model type, location type, target site). Cohorts
that share their source sites share one fitted model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward import config as C
from sward.operators.features import usable
from sward.operators.models import CohortModels, cohort_metrics
from sward.operators.predictions import latest_results, long_predictions, scope_error_summary
from sward.plans.pipelines import (
    FeatureStore,
    add_result_run,
    export_cohort_sets,
    feature_pipeline,
    read_predictions,
    registered_runs,
    residual_pipeline,
)
from sward.sources.tables import StudyTables
from sward.sources.workdir import fresh_dir, write_and_reload

RUN_PARAMS = C.RUN_PARAMETERS
METRIC_COLUMNS = ["n", "MAE", "MSE", "RMSE", "R2"]
# Settings of a forest that isn't tuned: trees and depth.
USUAL_FOREST = (15, 3)


def prepare(spark: SparkSession, folder: str, job: str, grid: C.ForestGrid = C.ForestGrid()) -> tuple[str, FeatureStore, CohortModels]:
    out = fresh_dir(spark, job)
    store = feature_pipeline(StudyTables(spark, folder), os.path.join(out, "features"))
    return out, store, CohortModels(store.train, store.test, store.sites, store.listed, grid)


def usual_forests(cm: CohortModels, min_rows: int = 2) -> DataFrame:
    """A forest of the usual settings for every set with enough rows."""
    return cm.fit({s.key: USUAL_FOREST for s in cm.fit_sets(min_rows)})


def save_models(cm: CohortModels, forests: DataFrame, folder: str) -> DataFrame:
    """Store the fitted forests, one row per training set, and a manifest row per cohort that points at its forest."""
    path = os.path.join(folder, "models")
    forests.write.parquet(path)
    manifest = cm.cohort_frame().join(forests.select("set_key", "n_trees", "max_depth"), "set_key")
    return write_and_reload(manifest.withColumn("path", F.lit(path)), os.path.join(folder, "manifest"))


def fit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a forest of the usual settings per cohort (at least 2 usable rows), store it, report training R2."""
    out, store, cm = prepare(spark, folder, "fit_forest")
    forests = usual_forests(cm)
    manifest = save_models(cm, forests, out)
    fitted = cm.training_metrics()
    res = manifest.join(fitted, "set_key").select(*C.COHORT_KEY, "n", "n_trees", "max_depth", F.col("R2").alias("train_R2"))
    return _result(res, out, cm)


def predict_test_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Score each cohort's usable test rows (its target site's test runs) with the cohort forest."""
    out, store, cm = prepare(spark, folder, "predict_test_sets")
    preds = cm.test_predictions(usual_forests(cm))
    return _result(preds.select(*C.COHORT_KEY, *RUN_PARAMS, C.LABEL, "prediction"), out, cm)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Fold R2 and the mean absolute fold R2 of every grid setting per cohort (3 usable rows or more)."""
    out, store, cm = prepare(spark, folder, "cross_validate")
    scores = cm.cross_validate(cm.fit_sets(3))
    res = scores.join(cm.cohort_frame(), "set_key").select(*C.COHORT_KEY, "n_trees", "max_depth", "fold", "n_valid", "fold_R2", "score")
    return _result(res, out, cm)


def _tuned(cm: CohortModels, scores: DataFrame, best: DataFrame, out: str) -> DataFrame:
    """Store every trial with its fold scores; the chosen settings per cohort."""
    scores.join(cm.cohort_frame(), "set_key").drop("set_key").write.parquet(os.path.join(out, "trials"))
    return best.join(cm.cohort_frame(), "set_key").select(*C.COHORT_KEY, "n_trees", "max_depth", "best_score", "signed_score", "trials")


def tune_budgeted(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort, the best of 2 seeded grid settings by cross-validated score; every trial is stored."""
    out, store, cm = prepare(spark, folder, "tune_budgeted")
    return _result(_tuned(cm, *cm.tune_budgeted(), out), out, cm)


def tune_bayesian(spark: SparkSession, folder: str, budget: int = 6) -> DataFrame:
    """Per cohort, the best of ``budget`` settings: after 2 seeded ones, each next trial is the one that the
    scores of earlier trials promise most of. Every trial is stored with its place in the search."""
    out, store, cm = prepare(spark, folder, "tune_bayesian")
    return _result(_tuned(cm, *cm.tune_bayesian(budget), out), out, cm)


def tuned_forests(cm: CohortModels, out: str) -> DataFrame:
    """The forests of all cohorts with their tuned settings."""
    scores, best = cm.tune_budgeted()
    _tuned(cm, scores, best, out)
    return cm.fit({r["set_key"]: (r["n_trees"], r["max_depth"]) for r in best.toLocalIterator()})


def _evaluate(cm: CohortModels, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tune, fit and score every cohort: the forests, metrics per split and stored test predictions."""
    forests = tuned_forests(cm, out)
    fitted = cm.training_metrics().join(cm.cohort_frame(), "set_key")
    tests = write_and_reload(cm.test_predictions(forests), os.path.join(out, "test_predictions"))
    parts = [(fitted, "training"), (cohort_metrics(tests, C.COHORT_KEY), "testing")]
    training, testing = (m.select(*C.COHORT_KEY, F.lit(split).alias("split"), *METRIC_COLUMNS) for m, split in parts)
    record_sources(cm, forests, out)
    return forests, training.unionByName(testing), tests


def record_sources(cm: CohortModels, forests: DataFrame, out: str) -> None:
    """Write the sites whose rows each training set really holds, a row for each; the manifest names a cohort's set."""
    keys = [r["set_key"] for r in forests.select("set_key").toLocalIterator()]
    present = cm.table.select("Weather").distinct()
    cm.members(keys).join(present, "Weather").select("set_key", F.col("Weather").alias("source")).write.parquet(os.path.join(out, "training_sources"))


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Per tuned cohort: training and testing MAE, MSE, RMSE and R2; the source sites of each set are recorded."""
    out, store, cm = prepare(spark, folder, "train_and_evaluate")
    forests, metrics, _ = _evaluate(cm, out)
    save_models(cm, forests, out)
    return _result(metrics, out, cm)


def wide_predictions(test_preds: DataFrame, test: DataFrame, inputs: list[str]) -> DataFrame:
    """One row per location type, site and usable test run, with one prediction column per scope (aligned by run key)."""
    runs = usable(test, inputs).select(F.col("Weather").alias("location"), *RUN_PARAMS, C.LABEL)
    types = test.sparkSession.createDataFrame([(t,) for t in C.LOCATION_TYPES], "location_type string")
    grid = types.crossJoin(runs)
    pivot = test_preds.groupBy("location_type", "location", *RUN_PARAMS).pivot("model_type", C.SCOPES).agg(F.first("prediction"))
    out = grid.join(pivot, ["location_type", "location", *RUN_PARAMS], "left")
    return out.select(
        "location_type", "location", *[F.col(s).cast("double").alias(f"{s}_model") for s in C.SCOPES], C.LABEL, *RUN_PARAMS
    )


def compare_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """The three scopes' predictions side by side on each site's usable test runs."""
    out, store, cm = prepare(spark, folder, "compare_scopes")
    _, _, tests = _evaluate(cm, out)
    return _result(wide_predictions(tests, store.test, cm.inputs), out, cm)


def merge_result_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of all runs in one table: the stored ones, and where a new run of the forests covers
    the same location type, site and run, the new ones."""
    out, store, cm = prepare(spark, folder, "merge_result_runs")
    runs = os.path.join(out, "runs")
    add_result_run(StudyTables(spark, folder).stored_predictions(), runs, 1)
    add_result_run(wide_predictions(cm.test_predictions(usual_forests(cm)), store.test, cm.inputs), runs, 2)
    return _result(latest_results(registered_runs(spark, runs), ["location_type", "location", *RUN_PARAMS]), out, cm)


def model_study(spark: SparkSession, store: FeatureStore, cm: CohortModels, out: str) -> tuple[DataFrame, DataFrame]:
    """Tune, fit and score all cohorts; write predictions, metrics and models. Returns (metrics, wide predictions)."""
    forests, metrics, tests = _evaluate(cm, out)
    save_models(cm, forests, out)
    wide = wide_predictions(tests, store.test, cm.inputs)
    wide = write_and_reload(wide, os.path.join(out, "predictions"), ["location_type", "location"])
    metrics = write_and_reload(metrics, os.path.join(out, "metrics"), ["split"])
    cm.release()
    return metrics, wide


def site_model_study(spark: SparkSession, folder: str) -> DataFrame:
    """Tune, fit, score and store the forests of all cohorts; returns training and testing metrics."""
    out, store, cm = prepare(spark, folder, "site_model_study")
    metrics, _ = model_study(spark, store, cm, out)
    return metrics.select(*C.COHORT_KEY, "split", *METRIC_COLUMNS)


def full_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study in one session: features, cohorts, models, then residual tables and box statistics."""
    out, store, cm = prepare(spark, folder, "full_study")
    export_cohort_sets(store, os.path.join(out, "training_sets"))
    model_study(spark, store, cm, out)
    wide = read_predictions(spark, os.path.join(out, "predictions"))
    residual_pipeline(wide, StudyTables(spark, folder).sites(), out)
    return scope_error_summary(long_predictions(wide)).select("location_type", "model_type", "n", "MAE", "RMSE", "R2")


def _result(df: DataFrame, out: str, cm: CohortModels) -> DataFrame:
    """Write a job's result next to its models and read it back, then free the cached training rows."""
    result = write_and_reload(df, os.path.join(out, "result"))
    cm.release()
    return result
