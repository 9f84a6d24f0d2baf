"""Forests kept as rows of a table score like the fitted models, and places in a random order are complete."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from sward.operators.forests import FOREST_COLUMNS, SCORES_PER_TASK, dealt, fit_forests, prediction, standardised
from sward.operators.ranking import shuffled_places

MEANS, DEVIATIONS = [1.0, 0.5, -2.0], [2.0, 1.0, 0.25]


@pytest.fixture(scope="module")
def rows(spark):
    pick = random.Random(1)
    data = [[pick.gauss(0, 3), float(pick.randrange(3)), pick.random()] for _ in range(80)]
    return spark.createDataFrame([(i, x, x[0] * x[1] + x[2]) for i, x in enumerate(data)], "id int, x array<double>, y double").coalesce(1).cache()


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_table_scores_like_the_fitted_model(spark, rows, depth):
    found = fit_forests(rows, "y", 80, MEANS, DEVIATIONS, 5, [1, 2, 3], 42)
    forests = spark.createDataFrame(found, FOREST_COLUMNS).where(F.col("max_depth") == depth)
    vectors = rows.select("id", "y", array_to_vector(standardised(F.col("x"), F.lit(MEANS), F.lit(DEVIATIONS))).alias("features"))
    model = RandomForestRegressor(labelCol="y", numTrees=5, maxDepth=depth, featureSubsetStrategy="all", seed=42).fit(vectors)
    want = {r.id: r.prediction for r in model.transform(vectors).collect()}
    got = {r.id: r.p for r in rows.crossJoin(forests).select("id", prediction().alias("p")).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_missing_input_or_forest_gives_no_prediction(spark):
    tree = [([0], [0.0], [1.0, 2.0])]
    forests = spark.createDataFrame([(1, 1, [0.0, 0.0], [1.0, 1.0], tree), (2, None, None, None, None)], f"id int, {FOREST_COLUMNS}")
    rows = spark.createDataFrame([([1.0, 0.0],), ([1.0, None],)], "x array<double>")
    assert sorted((r.id, r.p) for r in rows.crossJoin(forests).select("id", prediction().alias("p")).where("p IS NOT NULL").collect()) == [(1, 2.0)]


def test_few_rows_are_dealt_over_tasks_by_their_scores(spark):
    rows = spark.range(100).coalesce(1)
    few, many = dealt(rows, SCORES_PER_TASK), dealt(rows, 4 * SCORES_PER_TASK)
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 4)
    assert sorted(r.id for r in many.collect()) == list(range(100))


def test_shuffled_places_number_each_group(spark):
    rows = spark.createDataFrame([(i % 2, i) for i in range(500)], "g int, i int")
    places = {(r.g, r.i): r.place for r in shuffled_places(rows, ["g"], ["i"], 1).collect()}
    for g in (0, 1):
        own = [places[g, i] for i in range(g, 500, 2)]
        assert sorted(own) == list(range(250)) and own != sorted(own)
    assert {(r.g, r.i): r.place for r in shuffled_places(rows.repartition(3), ["g"], ["i"], 1).collect()} == places
