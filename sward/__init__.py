"""sward: a Spark-native engine for studying event-aligned daily simulation runs.

A pasture process model writes one row per run and simulated day. sward pairs
those rows with site weather, decodes the run parameters from the run ID,
screens runs against their unfertilised control, turns each run into a row of
time-bucketed averages, builds training cohorts per target site, fits random
forests with Spark ML, and reports error metrics and residual diagnostics as
tables.

Every operator takes and returns Spark DataFrames; see ``sward.plans.jobs`` for
ready-made jobs over a folder of input tables.
"""

__all__ = ["config"]
