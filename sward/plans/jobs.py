"""Ready-made jobs over a folder of study tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the result DataFrame. Jobs that
must store tables, models or stream state write them under a fresh folder
inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sward import config as C
from sward.operators import audits as AU
from sward.operators import cohorts as CO
from sward.operators import feature_reports as FR
from sward.operators import features as FE
from sward.operators import labels as LB
from sward.operators import nitrogen as N
from sward.operators import panel as P
from sward.operators import plots as PL
from sward.operators import predictions as PR
from sward.operators import sites as ST
from sward.operators import weather_record as WR
from sward.plans import pipelines as PL_
from sward.sources.tables import StudyTables
from sward.sources.workdir import fresh_dir, stored


def _long(spark: SparkSession, folder: str) -> DataFrame:
    return PR.long_predictions(StudyTables(spark, folder).stored_predictions())


# Features ---------------------------------------------------------------------------------------


def run_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per fertilised run: 4 weekly averages of 15 variables before fertilisation."""
    t = StudyTables(spark, folder)
    return FE.run_features(t.simulations(), t.weather(), t.labels())


def run_features_custom_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run features with 5-day buckets of the weather variables only, days -28 to -1."""
    t = StudyTables(spark, folder)
    window = C.FeatureWindow(widths=(5,), state=False)
    return FE.run_features(t.simulations(), t.weather(), t.labels(), window)


def feature_bucket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature row and weekly bucket, the days behind each average, to flag averages of one or two days."""
    t = StudyTables(spark, folder)
    return FE.bucket_coverage(t.simulations(), t.weather(), t.labels())


def fertiliser_nitrogen_fate(spark: SparkSession, folder: str) -> DataFrame:
    """What each kilogram of fertiliser nitrogen adds to harvest, losses and fixation, per fertilised run."""
    return N.fertiliser_nitrogen_fate(StudyTables(spark, folder).simulations())


def complete_weather_record(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather of every site without gaps, missing values borrowed from the nearest site."""
    t = StudyTables(spark, folder)
    return WR.complete_weather_record(t.weather(), t.sites())


# Stored-prediction diagnostics --------------------------------------------------------------------


def long_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions stacked into one prediction column tagged by scope."""
    return _long(spark, folder)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE, RMSE and R2 of each stored model's test predictions."""
    return PR.regression_metrics(_long(spark, folder))


def scope_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled test error of each scope and location type over all sites."""
    return PR.scope_error_summary(_long(spark, folder))


def known_unknown_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse each scope predicts a held-out site than an included one."""
    return PR.known_unknown_gap(_long(spark, folder))


def metrics_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics as one row per site and metric with one column per scope."""
    return PR.metrics_matrix(PR.regression_metrics(_long(spark, folder)))


def error_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of each stored scope by fertiliser rate and location type."""
    return PR.error_by_rate(_long(spark, folder))


def residual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes and returns one long table of absolute residuals of every stored scope, with site names.

    Predictions are first laid out in a folder for each location type and site; the report takes both from there.
    """
    t = StudyTables(spark, folder)
    files = os.path.join(fresh_dir(spark, "residual_report"), "predictions")
    t.stored_predictions().write.partitionBy("location_type", "location").parquet(files)
    return stored(PR.residual_report(PR.long_predictions(PL_.read_predictions(spark, files)), t.sites()), "residual_report")


def residual_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Residual rows of unknown sites without irrigation."""
    report = PR.residual_report(_long(spark, folder), StudyTables(spark, folder).sites())
    return PR.residual_slice(report, "unknown", 0)


def residual_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of absolute residuals per model and fertilisation month."""
    return PR.residual_box_stats(_long(spark, folder))


def residual_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of absolute residuals for every residual report."""
    return PR.residual_breakdowns(_long(spark, folder))


def approx_residual_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate residual quartiles per model and month, for very large prediction archives."""
    return PR.approx_residual_box_stats(_long(spark, folder))


def calibration_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of predicted on actual response per stored model."""
    return PL.calibration_line(_long(spark, folder))


def calibration_band(spark: SparkSession, folder: str) -> DataFrame:
    """95% bootstrap band around each stored model's calibration line."""
    return PL.calibration_band(_long(spark, folder))


def marginal_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of actual and predicted response per stored model."""
    return PL.marginal_histograms(_long(spark, folder))


def prediction_hexbin(spark: SparkSession, folder: str) -> DataFrame:
    """Hexagonal-cell counts of (actual, predicted) pairs per stored model."""
    return PL.prediction_hexbin(_long(spark, folder))


# Labels -------------------------------------------------------------------------------------------


def response_by_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean response by site and management factor with rollup subtotals and a grand total."""
    return LB.response_by_factors(StudyTables(spark, folder).labels())


def response_curve_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Response of each scenario at rates 25, 50 and 100 side by side, with its slope on rate."""
    return LB.response_curve_by_rate(StudyTables(spark, folder).labels())


def seasonal_response(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and spread of response by site and fertilisation month."""
    return LB.seasonal_response(StudyTables(spark, folder).labels())


def approx_response_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate response deciles per site and rate over the whole label archive."""
    return LB.approx_response_quantiles(StudyTables(spark, folder).labels())


# Input audits -------------------------------------------------------------------------------------


def decode_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Site and seven run parameters of every simulation run ID."""
    return AU.decode_run_ids(StudyTables(spark, folder).simulations())


def parse_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dates of the simulation output's date texts."""
    return AU.parse_run_dates(StudyTables(spark, folder).simulations())


def parse_weather_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dates of the weather files' date texts."""
    return AU.parse_weather_dates(StudyTables(spark, folder).weather())


def baseline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each scenario's control-run harvest over days 0 to 65, used to screen scenarios."""
    t = StudyTables(spark, folder)
    return P.baseline_totals(t.simulations(), t.weather())


def baseline_yield_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean of control-run harvest totals per site."""
    t = StudyTables(spark, folder)
    return AU.baseline_yield_trend(P.baseline_totals(t.simulations(), t.weather()))


def scenarios_without_control(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios whose fertilised runs are lost for want of a weather-paired control run."""
    t = StudyTables(spark, folder)
    return AU.scenarios_without_control(t.simulations(), t.weather())


def label_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: fertilised runs, labelled runs, conflicting labels and orphan labels."""
    t = StudyTables(spark, folder)
    return AU.label_coverage_audit(t.simulations(), t.labels())


def run_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, rows with weather, and feature-window days covered."""
    t = StudyTables(spark, folder)
    return AU.run_weather_coverage(t.simulations(), t.weather())


def event_aligned_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Average pasture trajectory per site and rate around fertilisation."""
    return AU.event_aligned_profiles(StudyTables(spark, folder).simulations())


def duplicate_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose daily output holds repeated rows or repeated days."""
    return AU.duplicate_rows_audit(StudyTables(spark, folder).simulations())


def weather_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per weather site: record extent, missing days, unreadable dates and repeated days."""
    return AU.weather_gap_audit(StudyTables(spark, folder).weather())


def herbage_cut_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: harvest days, harvested herbage over days 0 to 65 and the first harvest day."""
    return AU.herbage_cut_events(StudyTables(spark, folder).simulations())


def approx_distinct_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct runs and scenarios per site."""
    return AU.approx_distinct_scenarios(StudyTables(spark, folder).simulations())


def validate_simulation_input(spark: SparkSession, folder: str) -> DataFrame:
    """Fault counts of the daily simulation rows; faulty rows go to a quarantine table, clean rows to another."""
    simulations = StudyTables(spark, folder).simulations()
    clean, quarantine, summary = AU.validate_simulation_input(simulations)
    out = fresh_dir(spark, "validate_simulation_input")
    quarantine.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return summary


# Sites and climate --------------------------------------------------------------------------------


def site_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km between every ordered pair of sites."""
    return ST.site_distances(StudyTables(spark, folder).sites())


def nearest_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The three nearest other sites of each site."""
    return ST.nearest_sites(StudyTables(spark, folder).sites(), 3)


def climate_match(spark: SparkSession, folder: str) -> DataFrame:
    """Curated training sources of every cohort, global cohorts meaning all sites."""
    t = StudyTables(spark, folder)
    return ST.climate_match(t.site_matches(), t.sites())


def cohort_members(spark: SparkSession, folder: str) -> DataFrame:
    """Source sites of every training cohort."""
    t = StudyTables(spark, folder)
    return ST.cohort_members(t.sites(), t.site_matches())


def site_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate normals of every weather site."""
    return ST.site_climate_normals(StudyTables(spark, folder).weather())


def climate_nearest_sites(spark: SparkSession, folder: str) -> DataFrame:
    """For each site, the three other sites with the most similar monthly climate."""
    return ST.climate_nearest_sites(ST.site_climate_normals(StudyTables(spark, folder).weather()), 3)


# Split features and cohorts -----------------------------------------------------------------------


def _split(spark: SparkSession, folder: str) -> DataFrame:
    # Several branches read the split features; a stored table computes them once.
    return stored(PL_.split_features(StudyTables(spark, folder)), "split_features")


def _members(spark: SparkSession, folder: str) -> DataFrame:
    t = StudyTables(spark, folder)
    return ST.cohort_members(t.sites(), t.site_matches())


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each run key labelled train or test by its year; writes the training and test feature tables."""
    store = PL_.feature_pipeline(StudyTables(spark, folder), fresh_dir(spark, "train_test_split"))
    return store.split.select(*C.RUN_KEY, "split", "n_days")


def training_cohort_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes test rows and each cohort's training rows; returns each cohort's source and row counts."""
    tables = StudyTables(spark, folder)
    store = PL_.feature_pipeline(tables, fresh_dir(spark, "training_cohort_export"))
    PL_.export_cohort_sets(store, os.path.join(store.folder, "training_sets"))
    return CO.cohort_sizes(CO.every_cohort(tables.sites()), store.members, store.split).select(*C.COHORT_KEY, "n_sources", "n_rows")


def cohort_site_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The sites actually present in each cohort's training rows."""
    return CO.cohort_site_audit(_members(spark, folder), _split(spark, folder))


def cohort_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that no cohort trains on test years or, when held out, on its own site."""
    cohorts = CO.every_cohort(StudyTables(spark, folder).sites())
    out = CO.cohort_leakage_audit(cohorts, _members(spark, folder), _split(spark, folder))
    return out.select("model_type", "location_type", "location", "test_year_rows", "target_rows", "leak")


def cohort_scaling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort, training mean and population deviation of each of the 65 model inputs."""
    t = StudyTables(spark, folder)
    listed = ST.listed_members(t.sites(), t.site_matches())
    return CO.cohort_scaling_stats(t.sites(), listed, _split(spark, folder), C.model_inputs())


def feature_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, NULLs and range of every feature per split."""
    names = C.FeatureWindow().feature_names() + [C.LABEL]
    return FR.feature_table_profile(_split(spark, folder), names)


def feature_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows per site and split that cannot enter a model."""
    return FR.feature_null_audit(_split(spark, folder), C.model_inputs())


def train_test_site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: feature rows and years in the training and test periods."""
    return FR.train_test_site_coverage(_split(spark, folder))


def response_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, correlation of response with each weekly weather average before fertilisation."""
    window = C.FeatureWindow()
    names = [C.feature_name(v, a, b) for fam, v, a, b in window.buckets() if fam == "weather"]
    return FR.response_weather_correlation(run_features(spark, folder), names)


def prefert_weather_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """How each run's four weeks of rain and temperature before fertilisation differ from the monthly normal."""
    t = StudyTables(spark, folder)
    return FR.prefert_weather_anomaly(run_features(spark, folder), ST.site_climate_normals(t.weather()))
