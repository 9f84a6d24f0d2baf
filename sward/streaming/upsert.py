"""Structured Streaming jobs that keep keyed tables current as files land.

Each job is a streaming aggregation (Spark keeps the per-key state in its
state store) whose updated rows are upserted into a keyed table by
``foreachBatch``. Every micro-batch writes its rows under its own batch
folder with overwrite, so a batch replayed after a failure replaces its
earlier attempt instead of adding to it, and the table's current row of a key
is the one from its latest batch. Source offsets, state and the batch id live
in the checkpoint folder, so a stopped job resumes where it left off without
counting any row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sward import config as C
from sward.functions.dates import parse_weather_date
from sward.functions.metrics import r2_from
from sward.functions.run_id import weather_site
from sward.operators.predictions import long_predictions, scored
from sward.sources.tables import LABELS_SCHEMA, PREDICTIONS_SCHEMA, WEATHER_SCHEMA

WEATHER_VALUES = ["MaxT", "MinT", "Rain", "PET", "Radn", "VP", "RH", "Wind"]
# Input of one micro-batch. Each batch commits the state of every partition, so many small files share one.
BATCH_BYTES = 256 * 2**20


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table (``<folder>/<table>.parquet`` or files below it), oldest first.

    A micro-batch takes files up to ``batch_bytes``, and at least one.
    """
    path = os.path.join(folder, f"{table}.parquet")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if not any(name.endswith(f"/{table}.parquet") for name in files):  # the table is a folder of files
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def upsert_stream(updates: DataFrame, table: str, checkpoint: str, trigger_once: bool = True):
    """Run ``updates`` (a streaming aggregation) and upsert each micro-batch's rows into ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def current_table(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest upserted row of every key."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in keys + ["batch"]]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def weather_updates(stream: DataFrame) -> DataFrame:
    """Per site and calendar day: a value of each variable (the common value when rows agree) and the row count."""
    rows = stream.select(
        weather_site(F.col("Weather")).alias("site"), parse_weather_date(F.col("Date")).alias("date"), *WEATHER_VALUES
    ).where(F.col("date").isNotNull())
    return rows.groupBy("site", "date").agg(*[F.max(v).alias(v) for v in WEATHER_VALUES], F.count(F.lit(1)).alias("copies"))


def label_updates(stream: DataFrame, pasture_type: str = C.LABEL_PASTURE_TYPE) -> DataFrame:
    """Per run ID: label rows of the pasture type, distinct values, and a value (the common one when all agree)."""
    rows = stream.where(F.col("PastureType") == pasture_type)
    return rows.groupBy("File").agg(
        F.max("NResp").alias("NResp"), F.count(F.lit(1)).alias("labels"), F.collect_set("NResp").alias("_values")
    )


def metric_updates(stream: DataFrame) -> DataFrame:
    """Per stored model: running sums from which its error metrics follow."""
    rows = scored(long_predictions(stream))
    e = F.col("prediction") - F.col(C.LABEL)
    y = F.col(C.LABEL)
    return rows.groupBy("location_type", "location", "model_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum(e * e).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.min(y).alias("ymin"),
        F.max(y).alias("ymax"),
    )


def metrics_from_sums(sums: DataFrame) -> DataFrame:
    n = F.col("n")
    sst = F.when(F.col("ymin") == F.col("ymax"), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("syy") - F.col("sy") * F.col("sy") / n)
    )
    return sums.select(
        "location_type", "location", "model_type", "n",
        (F.col("sae") / n).alias("MAE"), (F.col("sse") / n).alias("MSE"), F.sqrt(F.col("sse") / n).alias("RMSE"),
        r2_from(n, F.col("sse"), sst).alias("R2"),
    )


def _dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    from sward.sources.workdir import fresh_dir

    base = state_dir or fresh_dir(spark, job)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def weather_ingest_dedup(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Ingest weather files as a stream into one row per site and calendar day.

    Pass the same ``state_dir`` to resume a stopped ingest.
    """
    table, ckpt = _dirs(spark, "weather_ingest_dedup", state_dir)
    upsert_stream(weather_updates(table_stream(spark, folder, "weather", WEATHER_SCHEMA)), table, ckpt)
    return current_table(spark, table, ["site", "date"]).select("site", "date", *WEATHER_VALUES, "copies")


def label_upsert(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep the current grass-clover label per run ID from a stream of label rows."""
    table, ckpt = _dirs(spark, "label_upsert", state_dir)
    upsert_stream(label_updates(table_stream(spark, folder, "response_rates", LABELS_SCHEMA)), table, ckpt)
    cur = current_table(spark, table, ["File"])
    return cur.select("File", "NResp", "labels", F.size("_values").cast("long").alias("distinct_values"))


def streaming_residual_monitor(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep per-model test error metrics current while prediction files land."""
    table, ckpt = _dirs(spark, "streaming_residual_monitor", state_dir)
    upsert_stream(metric_updates(table_stream(spark, folder, "stored_predictions", PREDICTIONS_SCHEMA)), table, ckpt)
    return metrics_from_sums(current_table(spark, table, ["location_type", "location", "model_type"]))
