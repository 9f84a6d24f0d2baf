"""Aggregate expressions for regression error metrics.

R squared follows the study's definition: 1 - SSE/SST with SST the sum of
squared deviations of the label from its mean; when SST is 0 it is 1 for a
perfect fit and 0 otherwise; it is NULL for fewer than two rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2_from(n: Column, sse: Column, sst: Column) -> Column:
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def metric_aggregates(label: str, prediction: str) -> list[Column]:
    """n, MAE, MSE, RMSE and R2 of ``prediction`` against ``label`` over a group."""
    e = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    # var_pop is computed with a stable streaming update, so SST is exactly 0 for a constant label.
    sst = F.var_pop(F.col(label)) * n
    return [
        n.alias("n"),
        F.avg(F.abs(e)).alias("MAE"),
        F.avg(e * e).alias("MSE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        r2_from(n, sse, sst).alias("R2"),
    ]


def absolute_residual(label: Column, prediction: Column) -> Column:
    return F.abs(label - prediction)
