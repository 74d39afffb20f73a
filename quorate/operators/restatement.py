"""Changes that turn rates already published into those of a full recalculation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorate.schemas import RATE_COLUMNS
from quorate.session import written
from quorate.sinks.bucketed_table import BucketedTable

RATE_KEYS = ["book", "cycle_ms", "rate_name"]
INSERT, UPDATE, WITHDRAW = "INSERT", "UPDATE", "WITHDRAW"


def _differs(old: Column, new: Column, tolerance: float) -> Column:
    apart = F.abs(old - new)
    close = (apart <= tolerance * F.greatest(F.abs(old), F.abs(new))) & (apart < math.inf)
    return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))


def rate_changes(published: DataFrame, recalculated: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per rate that is to be inserted, updated or withdrawn, with its old and new prices.

    Prices are equal when they differ by at most ``tolerance`` of the larger one; NaN equals NaN.
    """
    old = published.select(*RATE_KEYS, F.col("bid").alias("old_bid"), F.col("ask").alias("old_ask"), F.lit(True).alias("_old"))
    both = old.join(recalculated.select(*RATE_COLUMNS, F.lit(True).alias("_new")), RATE_KEYS, "full")
    differs = _differs(F.col("old_bid"), F.col("bid"), tolerance) | _differs(F.col("old_ask"), F.col("ask"), tolerance)
    change = F.when(F.col("_old").isNull(), INSERT).when(F.col("_new").isNull(), WITHDRAW).when(differs, UPDATE)
    return both.withColumn("change", change).filter("change is not null").select(*RATE_KEYS, "change", "old_bid", "old_ask", "bid", "ask")


def apply_changes(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """``rates`` after ``changes``."""
    new = changes.filter(F.col("change") != WITHDRAW).select(*RATE_COLUMNS)
    return rates.join(changes.select(*RATE_KEYS), RATE_KEYS, "left_anti").select(*RATE_COLUMNS).unionByName(new)


def restate(table: BucketedTable, recalculated: DataFrame) -> DataFrame:
    """Bring the published rates in ``table`` in line with ``recalculated`` and return what changed."""
    changes = written(rate_changes(table.read(), recalculated), "rate-changes")
    table.upsert(table.last_batch_id() + 1, changes, apply_changes)
    return changes
