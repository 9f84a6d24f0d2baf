"""Shared fixtures: a local Spark session and the folders of the study tables."""

from __future__ import annotations

import os
import re
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["simulations", "weather", "response_rates", "sites", "site_matches", "stored_predictions"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("sward-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="sward-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def frames_match(sp: pd.DataFrame, dk: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6) -> list:
    """Order-insensitive comparison of two result tables; returns a list of mismatches (empty when equal)."""
    dk = dk.copy()
    renamed = []
    for c in dk.columns:
        base = re.sub(r"_1$", "", c)
        renamed.append(base if base != c and base.lower() in [x.lower() for x in dk.columns if x != c] else c)
    if [c.lower() for c in sp.columns] != [c.lower() for c in renamed]:
        return [("columns", list(sp.columns), list(dk.columns))]
    dk.columns = list(sp.columns)
    if len(sp) != len(dk):
        return [("rows", len(sp), len(dk))]
    keys = key or list(sp.columns)

    def norm(df):
        df = df.copy()
        for c in df.columns:
            if df[c].dtype == object or "datetime" in str(df[c].dtype):
                df[c] = df[c].astype(str).replace({"None": "", "NaT": "", "nan": "", "<NA>": ""})
        return df.sort_values(keys, na_position="first").reset_index(drop=True)

    a, b = norm(sp), norm(dk)
    bad = []
    for c in sp.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(pd.to_numeric(x, errors="coerce").astype(float), pd.to_numeric(y, errors="coerce").astype(float),
                            rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = (x.astype(str).str.replace(r"\.0$", "", regex=True) == y.astype(str).str.replace(r"\.0$", "", regex=True)).values
        if not ok.all():
            bad.append((c, int((~ok).sum())))
    return bad
