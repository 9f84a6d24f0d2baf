"""Forecasts, backtests and comparisons of models, on made-up rows and on the sf0.01 tables."""

from __future__ import annotations

import math
import random

import pytest
from sward.operators import similar_runs
from sward.operators.nitrogen import fertiliser_nitrogen_fate
from sward.sources.exports import import_exports
from sward.sources.tables import SCHEMAS, SIMULATIONS_SCHEMA


@pytest.mark.parametrize("block", [4096, 7])
def test_nearest_rows_equal_a_full_comparison(spark, block, monkeypatch):
    monkeypatch.setattr(similar_runs, "BLOCK_ROWS", block)
    pick = random.Random(8)
    rows = [(pick.choice(["W1", "W2"]), i, [float(pick.randrange(4)), float(pick.randrange(4))], float(i), [1.0, 0.0], [1.0, 2.0]) for i in range(70)]
    frame = spark.createDataFrame(rows, "Weather string, id int, x array<double>, y double, means array<double>, deviations array<double>")
    got = similar_runs.nearest_rows(frame.where("id >= 50"), frame.where("id < 50"), ["id"], "y", 5).collect()
    want = set()
    for site, i, x, *_ in rows[50:]:
        near = sorted((math.sqrt((x[0] - o[2][0]) ** 2 + ((x[1] - o[2][1]) / 2) ** 2), o[1]) for o in rows[:50] if o[0] == site)
        want |= {(site, i, rank, past, round(d, 9)) for rank, (d, past) in enumerate(near[:5], 1)}
    assert {(r.Weather, r.id, r["rank"], r.past_id, round(r.distance, 9)) for r in got} == want and len(got) == len(want)


def test_nitrogen_gain_per_kilogram(spark):
    run = "Y1990_M03_D05_Fertiliser{}_Soil060_SoilFertLow_IrrigationOff_W0001"
    empty = [None] * (len(SIMULATIONS_SCHEMA) - 3)

    def day(rate, at, cut):
        return (run.format(rate), at, None, *[cut if f.name == "HerbageCut" else v for f, v in zip(SIMULATIONS_SCHEMA.fields[3:], empty, strict=True)])

    rows = [day("050", 3.0, 1000.0), day("050", 9.0, 2000.0), day("050", 9.5, 2000.0), day("050", 66.0, 5.0), day("000", 3.0, 2400.0)]
    got = fertiliser_nitrogen_fate(spark.createDataFrame(rows + rows[:2], SIMULATIONS_SCHEMA)).collect()
    assert [(r.FertRate, r.control_runs, r.response_rate, r.harvested_n) for r in got] == [(50, 1, 12.0, None)]


# Made-up exports: what each line holds after the header, and whether the import accepts it.
@pytest.mark.parametrize("line,good", [
    ('"a ""b"",\n c ",Grass,1.5', True), (',"",', True), ("a,Grass,much", False), ("a,Grass", False), ("a,Grass,1.5,2", False),
])
def test_import_stops_at_a_malformed_row(spark, tmp_path, line, good):
    for name in ("simulations", "weather", "response_rates"):
        fields = SCHEMAS[name].fieldNames()
        text = line if name == "response_rates" else "x" + "," * (len(fields) - 1)
        (tmp_path / f"{name}.csv").write_text(",".join(fields) + "\n" + text + "\n")
    if not good:
        with pytest.raises(Exception, match="(?i)malformed"):
            import_exports(spark, f"file://{tmp_path}", f"file://{tmp_path}/out").collect()
        return
    assert import_exports(spark, f"file://{tmp_path}", f"file://{tmp_path}/out").count() == 41
    row = spark.read.parquet(f"file://{tmp_path}/out/response_rates.parquet").first()
    assert tuple(row) == (('a "b",\n c ', "Grass", 1.5) if line[0] == '"' else (None, "", None))
