"""Cohort models on the sf0.01 tables: folds, tuning, stored results, and that no cohort leaks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sward import config as C
from sward.operators.forests import MIN_BAGGED_ROWS, prediction
from sward.operators.models import CohortModels, cohort_metrics, searched
from sward.operators.shared_forests import bins_of, fit_size, grow_forest, node_means, nodes_reached
from sward.plans import jobs, model_jobs
from sward.plans.pipelines import feature_pipeline
from sward.sources.tables import StudyTables
from sward.sources.workdir import fresh_dir, stored


@pytest.fixture(scope="module")
def store(spark, sf001):
    return feature_pipeline(StudyTables(spark, sf001), fresh_dir(spark, "model-tests"))


@pytest.fixture(scope="module")
def models(store):
    cm = CohortModels(store.train, store.test, store.sites, store.listed)
    yield cm
    cm.release()


def test_folds_disjoint_complete_and_balanced(models):
    sets = models.fit_sets(3)
    chosen = [s for s in sets if s.sources is None][:3] + [s for s in sets if s.sources][:3]
    placed = models.table.join(models.members([s.key for s in chosen]), "Weather")
    placed = placed.withColumn("fold", models.fold(F.col("place") + F.col("shift")))
    for s in chosen:
        own = {tuple(r) for r in models.rows_of(s).select(*C.RUN_KEY, "fold").collect()}
        sizes = pd.Series([r[-1] for r in own]).value_counts()
        assert len(own) == s.n and sizes.max() - sizes.min() <= 1 and len(sizes) == min(3, s.n)
        assert {tuple(r) for r in placed.where(F.col("set_key") == s.key).select(*C.RUN_KEY, "fold").collect()} == own


def test_sets_hold_the_rows_of_their_sources(models, store):
    rows = {(r.model_type, r.location_type, r.location): r.n for r in store.members.withColumnRenamed("source", "Weather").join(
        models.table, "Weather").groupBy(*C.COHORT_KEY).agg(F.count("*").alias("n")).collect()}
    assert {c: s.n for s in models.sets.values() for c in s.cohorts if s.n} == rows


def test_budget_trials_distinct_and_repeatable(models):
    ts = models.fit_sets(3)[0]
    a, b = models.budget_trials(ts, 2), models.budget_trials(ts, 2)
    assert a == b and len(set(a)) == 2 and all(s in models.grid.settings() for s in a)


@pytest.mark.parametrize("budget", [2, 6, 20])
def test_search_reads_scores_one_trial_at_a_time(budget):
    grid = pd.DataFrame([("s", t, d, -abs(t - 14) - d, None) for t in range(10, 16) for d in (2, 3)],
                        columns=["set_key", "n_trees", "max_depth", "y", "drawn"])
    grid.loc[[0, 5], "drawn"] = [1, 0]
    tried = searched(grid, budget)
    settings = list(zip(tried["n_trees"], tried["max_depth"], strict=True))
    assert len(settings) == len(set(settings)) == min(budget, 12) and settings[:2] == [(12, 3), (10, 2)]
    # Scores of settings that are tried later can't change the earlier choices.
    later = [i for i in grid.index if (grid["n_trees"][i], grid["max_depth"][i]) not in settings]
    grid.loc[later, "y"] = 100.0
    assert searched(grid, budget).equals(tried)


def test_best_setting_prefers_score_then_fewer_trees_then_depth(spark, models):
    scores = [("a", 12, 2, 1, 0.5, 0.1), ("a", 11, 3, 1, 0.5, 0.2), ("a", 11, 2, 1, 0.5, 0.3), ("a", 10, 2, 1, 0.4, 0.9), ("b", 10, 3, 1, None, None)]
    frame = spark.createDataFrame(scores, "set_key string, n_trees int, max_depth int, fold int, score double, signed_score double")
    assert {tuple(r) for r in models.best_settings(frame).collect()} == {("a", 11, 2, 0.5, 0.3, 4), ("b", 10, 3, None, None, 1)}


def test_model_study_stores_what_it_reports(spark, store, models):
    out = fresh_dir(spark, "study-test")
    metrics, wide = model_jobs.model_study(spark, store, models, out)
    tuned = {c: s for s in models.fit_sets(3) for c in s.cohorts}
    sizes = {(r.model_type, r.location_type, r.location): r.n for r in metrics.where("split = 'training'").collect()}
    assert sizes == {c: s.n for c, s in tuned.items()}
    tests = spark.read.parquet(f"{out}/test_predictions")
    assert metrics.where("split = 'testing'").agg(F.sum("n")).first()[0] == tests.count()
    filled = wide.select([F.count(f"{s}_model") for s in C.SCOPES]).first()
    assert sum(filled) == tests.count() and wide.count() == 2 * models.test.count()
    assert spark.read.parquet(f"{out}/manifest").count() == len(tuned)
    # The stored forests alone give the same predictions again.
    again = models.test_predictions(spark.read.parquet(f"{out}/models"))
    assert again.exceptAll(tests.select(*again.columns)).count() == 0
    sources = {(r.set_key, r.source) for r in spark.read.parquet(f"{out}/training_sources").collect()}
    assert sources and all(models.counts.get(site, 0) for _, site in sources)


def test_predictions_within_cohort_training_label_range(spark, sf001):
    preds = model_jobs.predict_test_sets(spark, sf001)
    assert preds.count() > 0
    assert preds.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    train = jobs.PL_.split_features(StudyTables(spark, sf001)).where("split = 'train'")
    usable_train = train.where(F.col(C.LABEL).isNotNull())
    for c in C.model_inputs():
        usable_train = usable_train.where(F.col(c).isNotNull())
    members = jobs.cohort_members(spark, sf001)
    ranges = members.join(usable_train.withColumnRenamed("Weather", "source"), "source").groupBy(*C.COHORT_KEY).agg(
        F.min(C.LABEL).alias("lo"), F.max(C.LABEL).alias("hi")
    )
    checked = preds.join(ranges, C.COHORT_KEY)
    assert checked.count() == preds.count()
    outside = checked.where((F.col("prediction") < F.col("lo") - 1e-9) | (F.col("prediction") > F.col("hi") + 1e-9))
    assert outside.count() == 0


def test_no_cohort_leaks(spark, sf001):
    audit = jobs.cohort_leakage_audit(spark, sf001)
    assert audit.where("leak").count() == 0


def test_forests_from_shared_sums_equal_those_from_own_rows(models):
    chosen = [s for s in models.fit_sets(3) if s.sources is None][:4]
    grown = models.grown([s.key for s in chosen], [0, 1, 2, 3], 4, 3)
    for s in chosen:
        rows = models.rows_of(s).toPandas()
        bins, y, draws, at = bins_of(rows), rows[C.LABEL].to_numpy(float), rows["draw"].to_numpy(), rows["fold"].to_numpy()
        for fold in range(4):
            bagged = fit_size(s.n, fold, 3) >= MIN_BAGGED_ROWS
            own = grow_forest(bins, y, draws, (at != fold).astype(float), bagged, 4, 3, 0.0)[:3]
            assert node_means(grown[s.key, fold], bins, [3])[3] == pytest.approx(node_means(own, bins, [3])[3], abs=1e-9)


def test_rows_pass_equal_tests_once_for_all_global_sets(models, monkeypatch):
    sets = [s for s in models.fit_sets(3) if s.sources is None]
    feature, cut, mean = models.grown(["*"], [0], 4, 3)["*", 0]
    forests = {(s.key, fold): (feature, cut, mean + i) for i, s in enumerate(sets) for fold in (1, 2, 3)}
    work, calls = [], []
    monkeypatch.setattr(type(models.table), "mapInPandas", lambda rows, score, schema: work.append(score) or rows)
    monkeypatch.setattr("sward.operators.models.nodes_reached", lambda *given: calls.append(given) or nodes_reached(*given))
    models._predictions(forests, {s.key: (4, 3) for s in sets})
    found = pd.concat(work[0](iter([models.table.toPandas()])))
    assert len(calls) == 1
    for s in sets:
        rows = models.rows_of(s).toPandas()
        expected = node_means(forests[s.key, 1], bins_of(rows), [3])[3].mean(axis=1)
        expected = dict(zip(rows[[*C.RUN_KEY, "fold"]].itertuples(index=False, name=None), expected, strict=True))
        own = found[found["set_key"] == s.key]
        got = dict(zip(own[[*C.RUN_KEY, "fold"]].itertuples(index=False, name=None), own["prediction"], strict=True))
        assert len(own) == s.n and got == pytest.approx(expected, abs=1e-9)


def test_jobs_do_not_grow_with_training_sets(spark, models):
    """A job or more for each set would end large studies; all sets are fitted and scored together."""
    tracker, sets = spark.sparkContext.statusTracker(), models.fit_sets(2)
    before = len(tracker.getJobIdsForGroup())
    models.fit({s.key: (15, 3) for s in [*sets[:2], *sets[-2:]]})
    few = len(tracker.getJobIdsForGroup()) - before
    models.fit({s.key: (15, 3) for s in sets})
    assert len(tracker.getJobIdsForGroup()) - before - few <= few + 20
    scores = {r.set_key: r for r in models.training_metrics().collect()}
    assert {k: r.n for k, r in scores.items()} == {s.key: s.n for s in sets}
    predicted = cohort_metrics(models.training_predictions(), ["set_key"]).collect()
    assert {r.set_key: r.RMSE for r in predicted} == pytest.approx({k: r.RMSE for k, r in scores.items()}, abs=1e-9)
