"""Streaming upserts: final tables equal the batch results, and a rerun on the same state adds nothing."""

from __future__ import annotations

import os
import tempfile

from conftest import duck, frames_match
from sward.plans import jobs
from sward.sources.tables import LABELS_SCHEMA
from sward.streaming import upsert


def test_monitor_equals_batch_metrics(spark, sf001):
    got = upsert.streaming_residual_monitor(spark, sf001).toPandas()
    want = jobs.regression_metrics(spark, sf001).toPandas()
    assert frames_match(got, want, ["location_type", "location", "model_type"]) == []


def test_label_upsert_resumes_without_double_counting(spark, odd):
    state = tempfile.mkdtemp(prefix="labels-", dir=os.path.dirname(spark.conf.get("spark.checkpoint.dir").replace("file:", "")))
    first = upsert.label_upsert(spark, odd, state_dir=state).toPandas()
    again = upsert.label_upsert(spark, odd, state_dir=state).toPandas()
    assert frames_match(first, again, ["File"]) == []
    want = duck(odd, """SELECT File, MAX(NResp) AS NResp, COUNT(*) AS labels, COUNT(DISTINCT NResp) AS distinct_values
                        FROM response_rates WHERE PastureType = 'GrassClover' GROUP BY File""")
    assert frames_match(first, want, ["File"]) == []


def test_small_files_share_a_batch_and_later_ones_are_added(spark, tmp_path):
    state, folder = str(tmp_path / "state"), tmp_path / "tables"

    def land(*values):
        for v in values:
            rows = [("run", "GrassClover", v), (f"run {v}", "GrassClover", v)]
            spark.createDataFrame(rows, LABELS_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "response_rates.parquet"))

    def current():
        return {r.File: (r.NResp, r.labels, r.distinct_values) for r in upsert.label_upsert(spark, str(folder), state_dir=state).collect()}

    land(1.0, 2.0, 3.0)
    assert current() == {"run": (3.0, 3, 3)} | {f"run {v}": (v, 1, 1) for v in (1.0, 2.0, 3.0)}
    assert len(list((tmp_path / "state" / "table").glob("batch=*"))) == 1
    land(4.0)
    assert current() == {"run": (4.0, 4, 4)} | {f"run {v}": (v, 1, 1) for v in (1.0, 2.0, 3.0, 4.0)}


def test_weather_ingest_one_row_per_site_day(spark, odd):
    got = upsert.weather_ingest_dedup(spark, odd).toPandas()
    assert not got.duplicated(["site", "date"]).any()
    assert got["copies"].min() >= 1 and got["date"].notna().all()
