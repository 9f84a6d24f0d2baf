"""CSV exports of the study's input tables, loaded into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.sources.tables import SCHEMAS
from sward.sources.workdir import write_and_reload

EXPORTED = ["simulations", "weather", "response_rates"]
# Quotes in text are doubled, and text may hold commas and line breaks. An empty field is read as the NULL
# marker and a pair of quotes as empty text, so the marker must be something that no text consists of.
CSV_LAYOUT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": "", "multiLine": True, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One exported table. Columns bind by position; reading a malformed row in full stops the job."""
    return spark.read.csv(path, schema=SCHEMAS[name], mode="FAILFAST", enforceSchema=True, **CSV_LAYOUT)


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column: its position, rows, NULLs, distinct values and the total of its numbers or text lengths.

    Values are counted before they are told apart, so that a column's frequent values are sums by the time
    they are shuffled.
    """
    kinds = dict(table.dtypes)
    parts = []
    for kind in ("string", "double"):
        columns = [(i, c) for i, c in enumerate(table.columns, 1) if kinds[c] == kind]
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in columns])
        values = table.select(F.inline(each)).groupBy("column_name", "position", "value").agg(F.count(F.lit(1)).alias("n"))
        size = F.length("value").cast("double") if kind == "string" else F.col("value")
        missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
        parts.append(values.groupBy("column_name", "position").agg(
            F.sum("n").alias("rows"), missing.alias("nulls"), F.count("value").alias("distinct_values"), F.sum(size * F.col("n")).alias("total")
        ))
    found = reduce(DataFrame.unionByName, parts)
    return found.select(F.lit(name).alias("table_name"), "column_name", "position", "rows", "nulls", "distinct_values", "total")


def import_exports(spark: SparkSession, exports: str, folder: str) -> DataFrame:
    """Read ``<exports>/<table>.csv``, write typed tables as ``<folder>/<table>.parquet`` and profile their columns.

    Every column of every row is parsed; the first malformed value, short row or long row fails the job.
    """
    loaded = {name: write_and_reload(read_export(spark, f"{exports}/{name}.csv", name), f"{folder}/{name}.parquet") for name in EXPORTED}
    return reduce(DataFrame.unionByName, [column_profile(table, name) for name, table in loaded.items()])
