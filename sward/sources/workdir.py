"""Where jobs write their tables, models and stream checkpoints.

Output goes under the shared folder the session names in
``spark.checkpoint.dir`` so every executor can read it back; each run takes a
fresh sub-folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach; "
            "jobs write their tables and checkpoints under it"
        )
    return folder


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "sward", job, uuid.uuid4().hex)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage at a stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under a fresh folder of the shared work folder and read it back.

    Unlike an eager reliable checkpoint, which evaluates the plan once to count
    and again to write, this evaluates it once; the result survives lost
    executors and starts a short lineage.
    """
    return write_and_reload(df, fresh_dir(df.sparkSession, job))
