"""Filter scope: which enabled filters, with which threshold, apply to each series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filters this engine can load by name.  Assignments naming others are skipped as unloadable.
KNOWN_FILTERS = ("jumpThresholdFilter",)


def filter_scope(assignments: DataFrame, known: tuple[str, ...] = KNOWN_FILTERS) -> DataFrame:
    """One row per (platform, rate_name, filter_name) with its threshold.

    An assignment applies when it is enabled (true or null), names a platform and
    lists at least one instrument.  When two assignments disagree on a threshold,
    the larger one is kept.
    """
    applying = assignments.filter(
        F.coalesce(F.col("enabled"), F.lit(True))
        & F.col("platform").isNotNull()
        & (F.coalesce(F.size("rates"), F.lit(0)) > 0)
        & F.col("filter_name").isin(list(known))
    )
    return (
        applying.select("platform", F.explode("rates").alias("rate_name"), "filter_name", "max_jump")
        .filter(F.col("rate_name").isNotNull())
        .groupBy("platform", "rate_name", "filter_name")
        .agg(F.max("max_jump").alias("max_jump"))
    )
