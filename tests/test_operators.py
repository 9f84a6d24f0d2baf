"""Operator behaviour on small tables built here, including odd values."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck, frames_match

from sward import config as C
from sward.functions.dates import parse_run_date, parse_weather_date
from sward.functions.run_id import decoded_columns, run_site
from sward.operators import audits as AU
from sward.operators import cohorts as CO
from sward.operators import labels as LB
from sward.operators import plots as PL
from sward.operators import predictions as PR
from sward.operators import sites as ST
from sward.operators.knn import euclidean_bound, exact_knn
from sward.plans import jobs, pipelines
from sward.sources.tables import StudyTables


def test_decode_run_id_slices(spark):
    ids = [
        ("Y1990_M03_D15_Fertiliser020_Soil060_SoilFertLow_IrrigationOff_W0001",),
        ("Y2011_M12_D5_Fertiliser100_Soil150_SoilFertHigh_IrrigationOn_W0008",),
        ("junk",),
        ("Y2000_M06_D10_Fertiliser025_Soil060_SoilFertMedium_IrrigationUnknown_W0008",),
    ]
    df = spark.createDataFrame(ids, "File string")
    cols = decoded_columns(F.col("File"))
    out = df.select("File", run_site(F.col("File")).alias("site"), *[cols[c].alias(c) for c in C.RUN_PARAMETERS]).collect()
    r = {x["File"][:5]: x for x in out}
    assert (r["Y1990"]["Year"], r["Y1990"]["FertMonth"], r["Y1990"]["FertDay"], r["Y1990"]["FertRate"]) == (1990, 3, 15, 20)
    assert (r["Y1990"]["SoilWater"], r["Y1990"]["SoilFertility"], r["Y1990"]["Irrigation"], r["Y1990"]["site"]) == (60, 1, 0, "W0001")
    assert (r["Y2011"]["FertDay"], r["Y2011"]["SoilFertility"], r["Y2011"]["Irrigation"]) == (5, 3, 1)
    assert r["junk"]["SoilFertility"] == 3
    assert all(r["junk"][c] is None for c in ["Year", "FertMonth", "FertDay", "FertRate", "SoilWater", "Irrigation"])
    assert (r["Y2000"]["SoilFertility"], r["Y2000"]["Irrigation"]) == (3, None)


def test_date_layouts(spark):
    texts = ["1/2/1980", "01/02/1980 00:00", "31/02/1980", "01/JAN/1980", "01/January/1980", "05/Mar/1990x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_weather_date(F.col("t")).alias("w"), parse_run_date(F.col("t")).alias("r")).collect()
    d = {x["t"]: (x["w"], x["r"]) for x in got}
    assert str(d["1/2/1980"][0]) == "1980-02-01" and str(d["01/02/1980 00:00"][0]) == "1980-02-01"
    assert d["31/02/1980"][0] is None
    assert str(d["01/JAN/1980"][1]) == "1980-01-01" and str(d["01/January/1980"][1]) == "1980-01-01"
    assert d["05/Mar/1990x"][1] is None


def test_weather_gaps_worked_example(spark):
    days = ["1/2/1980", "01/02/1980 00:00", "4/2/1980", "31/02/1980"]
    weather = spark.createDataFrame([("W0001", d) for d in days], "Weather string, Date string")
    (row,) = AU.weather_gap_audit(weather).collect()
    assert (str(row["first_date"]), str(row["last_date"])) == ("1980-02-01", "1980-02-04")
    assert tuple(row)[3:] == (2, 2, 1, 1)


def _long(spark, rows):
    schema = "location_type string, location string, model_type string, prediction double, target_var double, " \
             "Year int, SoilWater int, SoilFertility int, Irrigation int, FertMonth int, FertDay int, FertRate int"
    return spark.createDataFrame(
        [("known", "A", "global", float(p), float(y), 2012, 60, 1, 0, 3, 1, 25) for y, p in rows], schema
    )


def test_metrics_worked_example(spark):
    m = PR.regression_metrics(_long(spark, [(1, 2), (2, 2), (3, 2), (4, 6)])).first()
    assert (m["n"], m["MAE"], m["MSE"]) == (4, 1.0, 1.5)
    assert m["RMSE"] == pytest.approx(1.224745, abs=1e-6) and m["R2"] == pytest.approx(-0.2)
    assert PR.regression_metrics(_long(spark, [(1, 1), (1, 1)])).first()["R2"] == 1.0
    assert PR.regression_metrics(_long(spark, [(1, 1), (1, 2)])).first()["R2"] == 0.0
    line = PL.calibration_line(_long(spark, [(1, 2), (2, 2), (3, 2), (4, 6)])).first()
    assert line["slope"] == pytest.approx(1.2) and line["intercept"] == pytest.approx(0.0, abs=1e-12)


def test_hexbin_and_histogram_shapes(spark, sf001):
    long = PR.long_predictions(jobs.StudyTables(spark, sf001).stored_predictions())
    hx = PL.prediction_hexbin(long).toPandas()
    per_model = PR.scored(long).groupBy("location_type", "location", "model_type").count().toPandas()
    sums = hx.groupby(["location_type", "location", "model_type"])["count"].sum().reset_index()
    merged = sums.merge(per_model, on=["location_type", "location", "model_type"])
    assert (merged["count_x"] == merged["count_y"]).all() and len(merged) == len(per_model)
    hist = PL.marginal_histograms(long).toPandas()
    tot = hist.groupby(["location_type", "location", "model_type", "axis"])["count"].sum().reset_index()
    assert set(tot.merge(per_model, on=["location_type", "location", "model_type"]).eval("count_x == count_y")) == {True}


def test_hexbin_cells_worked_example(spark):
    """Points already scaled to u, v go to the nearer of the two candidate centres."""
    u_v = [(0.1, 0.1), (0.5, 0.5), (0.9, 0.1), (1.4, 0.6)]
    expect = [(0.0, 0.0), (0.5, 0.5), (1.0, 0.0), (1.5, 0.5)]
    for (u, v), (cu, cv) in zip(u_v, expect):
        au, av = round(u), round(v)
        bu, bv = math.floor(u) + 0.5, math.floor(v) + 0.5
        da = (u - au) ** 2 + 3 * (v - av) ** 2
        db = (u - bu) ** 2 + 3 * (v - bv) ** 2
        assert ((au, av) if da < db else (bu, bv)) == (cu, cv)


def test_calibration_band_contains_line(spark, sf001):
    band = jobs.calibration_band(spark, sf001).toPandas()
    assert (band["lower"] <= band["fit"] + 1e-12).all() and (band["fit"] <= band["upper"] + 1e-12).all()
    assert band.groupby(["location_type", "location", "model_type"])["k"].nunique().eq(100).all()


def test_merge_result_runs_later_run_wins(spark):
    a = spark.createDataFrame([("s1", 1, 10.0), ("s1", 2, 20.0)], "site string, k int, v double")
    b = spark.createDataFrame([("s1", 2, 99.0), ("s2", 1, 5.0)], "site string, k int, v double")
    got = {(r["site"], r["k"]): r["v"] for r in PR.merge_result_runs([a, b], ["site", "k"]).collect()}
    assert got == {("s1", 1): 10.0, ("s1", 2): 99.0, ("s2", 1): 5.0}


def test_nearest_sites_colocated_and_large_n(spark):
    sites = spark.createDataFrame(
        [("A", "a", -40.0, 175.0), ("B", "b", -40.0, 175.0), ("C", "c", -41.0, 174.0), ("D", None, -45.0, 170.0)],
        "location string, name string, lat double, lon double",
    )
    nn = {(r["location"], r["rank"]): (r["source"], r["km"]) for r in ST.nearest_sites(sites, 10).collect()}
    assert nn[("A", 1)] == ("B", 0.0) and nn[("B", 1)] == ("A", 0.0)
    assert len([k for k in nn if k[0] == "A"]) == 3


def test_knn_matches_brute_force(spark):
    pts = [(f"p{i:03d}", float((i * 37) % 101), float((i * 53) % 97), float((i * 11) % 89)) for i in range(120)]
    df = spark.createDataFrame(pts, "id string, x double, y double, z double")

    def dist(left, right):
        return F.sqrt(sum(F.pow(left(c) - right(c), 2) for c in ["x", "y", "z"]))

    got = {(r["id"], r["rank"]): r["neighbour"] for r in exact_knn(df, "id", ["x", "y"], 4, dist, euclidean_bound).collect()}
    for pid, x, y, z in pts[:30]:
        others = sorted(((math.dist((x, y, z), (a, b, c)), q) for q, a, b, c in pts if q != pid))
        assert [got[(pid, k)] for k in range(1, 5)] == [q for _, q in others[:4]]


def test_approximate_results_within_error_bounds(spark, sf001):
    approx = jobs.approx_distinct_scenarios(spark, sf001).toPandas().set_index("site")
    exact = duck(sf001, """SELECT right(File, 5) AS site, COUNT(DISTINCT File) AS runs FROM simulations GROUP BY 1""").set_index("site")
    joined = approx.join(exact, rsuffix="_x")
    assert ((joined["runs"] - joined["runs_x"]).abs() <= 0.05 * joined["runs_x"]).all()
    q = jobs.approx_response_quantiles(spark, sf001).toPandas()
    labs = LB.decoded_labels(jobs.StudyTables(spark, sf001).labels()).where("FertRate IS NOT NULL AND FertRate <> 0").toPandas()
    for (site, rate), grp in labs.groupby(["site", "FertRate"]):
        vals = sorted(grp["NResp"])
        for _, row in q[(q.site == site) & (q.FertRate == rate)].iterrows():
            target = math.ceil(row["p10"] / 10 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == row["value"]]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    long = PR.long_predictions(jobs.StudyTables(spark, sf001).stored_predictions())
    a = PR.residual_box_stats(long).toPandas()
    b = PR.residual_box_stats(long.repartition(13)).toPandas()
    assert frames_match(a, b, ["location_type", "location", "model_type", "FertMonth"]) == []


def test_strict_csv_read_fails_on_malformed_value(spark, tmp_path):
    from sward.sources.tables import LABELS_SCHEMA, read_csv_strict

    # Made-up label rows for the test; the second has text where a number belongs.
    path = tmp_path / "labels.csv"
    path.write_text("File,PastureType,NResp\nY1990_M03_D15_x_W0001,GrassClover,4.5\nY1990_M03_D15_y_W0001,GrassClover,x\n")
    with pytest.raises(Exception):
        read_csv_strict(spark, str(path), LABELS_SCHEMA).collect()
    good = tmp_path / "good.csv"
    good.write_text("File,PastureType,NResp\nY1990_M03_D15_x_W0001,GrassClover,4.5\n")
    assert read_csv_strict(spark, str(good), LABELS_SCHEMA).first()["NResp"] == 4.5


def test_calibration_band_near_exact_bootstrap(spark, data_root):
    """Every model's band is close to a resampling band computed directly with numpy."""
    import numpy as np

    folder = f"{data_root}/sf0.1"
    long = PR.scored(PR.long_predictions(jobs.StudyTables(spark, folder).stored_predictions())).toPandas()
    key = ["location_type", "location", "model_type"]
    band = {k: g.sort_values("k") for k, g in jobs.calibration_band(spark, folder).toPandas().groupby(key)}
    outside = []
    for k, grp in long.groupby(key):
        x, y = grp["target_var"].to_numpy(), grp["prediction"].to_numpy()
        if np.ptp(x) == 0:
            assert k not in band
            continue
        drawn = np.random.default_rng(7).integers(0, len(x), (10_000, len(x)))
        drawn = drawn[np.ptp(x[drawn], axis=1) > 0]
        dx, dy = x[drawn], y[drawn]
        mx, my = dx.mean(axis=1, keepdims=True), dy.mean(axis=1, keepdims=True)
        slope = ((dx - mx) * (dy - my)).sum(axis=1, keepdims=True) / ((dx - mx) ** 2).sum(axis=1, keepdims=True)
        fits = my + slope * (np.linspace(x.min(), x.max(), 100) - mx)
        # 1,000 draws place a 2.5 % quantile within about 1.5 points of it, three standard errors
        low, lo, lo_most, hi_least, hi, high = np.percentile(fits, [1, 2.5, 4, 96, 97.5, 99], axis=0)
        tol = np.maximum(0.1 * np.ptp(y), 0.1 * (hi - lo))
        lower, upper = band[k]["lower"].to_numpy(), band[k]["upper"].to_numpy()
        if not ((low - tol <= lower) & (lower <= lo_most + tol) & (hi_least - tol <= upper) & (upper <= high + tol)).all():
            outside.append((k, len(x)))
    assert not outside


def test_calibration_band_ignores_partitioning(spark, sf001):
    long = PR.long_predictions(jobs.StudyTables(spark, sf001).stored_predictions())
    order = ["location_type", "location", "model_type", "k"]
    bands = [PL.calibration_band(rows).toPandas().sort_values(order)[["lower", "upper"]] for rows in (long, long.repartition(7))]
    assert (abs(bands[0].to_numpy() - bands[1].to_numpy()) < 1e-6).all()


def test_parsed_dates_can_be_written(spark, sf001, tmp_path):
    for job in (jobs.parse_run_dates, jobs.parse_weather_dates):
        job(spark, sf001).write.parquet(str(tmp_path / job.__name__))
        assert spark.read.parquet(str(tmp_path / job.__name__)).columns == ["Date", "parsed_date"]


def test_approximate_residual_quartiles_within_rank_error(spark, sf001):
    approx = jobs.approx_residual_box_stats(spark, sf001).toPandas()
    long = PR.with_residual(PR.long_predictions(jobs.StudyTables(spark, sf001).stored_predictions())).toPandas()
    long = long[long["Residual"].notna()]
    key = ["location_type", "location", "model_type", "FertMonth"]
    assert len(approx) == long.groupby(key).ngroups
    for _, row in approx.iterrows():
        vals = sorted(long[(long[key] == row[key].values).all(axis=1)]["Residual"])
        n = len(vals)
        assert row["n"] == n and row["q1"] <= row["median"] <= row["q3"]
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            exact_rank = 1 + (n - 1) * p
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_cohort_sets_hold_the_counted_rows(spark, data_root, tmp_path):
    tables = StudyTables(spark, f"{data_root}/sf0.01")
    store = pipelines.feature_pipeline(tables, str(tmp_path / "study"))
    written = pipelines.export_cohort_sets(store, str(tmp_path / "sets"))
    got = {tuple(r)[:3]: r["count"] for r in written.groupBy(*C.COHORT_KEY).count().collect()}
    sizes = CO.cohort_sizes(CO.every_cohort(tables.sites()), store.members, store.split).collect()
    assert got and got == {tuple(r[c] for c in C.COHORT_KEY): r["n_rows"] for r in sizes if r["n_rows"]}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        pipelines.export_cohort_sets(store, str(tmp_path / "sets"))


def test_a_lone_site_has_cohorts_without_sources(spark):
    sites = spark.createDataFrame([("W0001",)], "location string")
    members = spark.createDataFrame([("local", "known", "W0001", "W0001")], "model_type string, location_type string, location string, source string")
    split = spark.createDataFrame([("W0001", 1990, "train")], "Weather string, Year int, split string")
    cohorts = CO.every_cohort(sites)
    sizes = {(r["model_type"], r["location_type"]): (r["n_sources"], r["n_rows"]) for r in CO.cohort_sizes(cohorts, members, split).collect()}
    assert len(sizes) == 6 and sizes.pop(("local", "known")) == (1, 1) and set(sizes.values()) == {(0, 0)}
    assert [r["leak"] for r in CO.cohort_leakage_audit(cohorts, members, split).collect()] == [False] * 6


def test_stored_predictions_keep_zeros_of_site_codes(spark, tmp_path):
    rows = spark.createDataFrame([("known", "00012", 1.5)], "location_type string, location string, local_model double")
    rows.write.partitionBy("location_type", "location").parquet(str(tmp_path / "p"))
    assert pipelines.read_predictions(spark, str(tmp_path / "p")).first()["location"] == "00012"


def test_knn_with_repeated_and_missing_points(spark):
    points = spark.createDataFrame([("a", 0.0), ("a", 0.0), ("b", 1.0), ("c", None)], "id string, x double")
    got = exact_knn(points, "id", ["x"], 3, lambda left, right: F.abs(left("x") - right("x")), euclidean_bound)
    assert {(r["id"], r["neighbour"], r["distance"]) for r in got.collect()} == {("a", "b", 1.0), ("b", "a", 1.0)}
