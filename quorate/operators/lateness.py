"""Delivery lateness: how far a row's arrival lags the newest arrival delivered before it.

Rows are taken in delivery order (``seq``) per ``key`` (a book).  A row is late
when its arrival time is more than ``lateness_ms`` below the largest arrival
time of any earlier row of its key.

The running maximum is a two-level scan so one hot key never lands in a single
task: rows are grouped into fixed blocks of the delivery counter, each block's
maximum is aggregated (partially, before the shuffle), the small table of block
maxima is scanned per key, and each block is then scanned on its own, starting
from the maximum of all earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of one key in one block; a block is scanned by one task.
BLOCK = 1 << 16


def with_prior_max(rows: DataFrame, key: str = "book", order: str = "seq", time_col: str = "arrival_ms",
                   block: int = BLOCK) -> DataFrame:
    """Add ``prior_max``: the largest ``time_col`` of earlier rows of the key (null for the first)."""
    b = rows.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    blocks = b.groupBy(key, "_blk").agg(F.max(time_col).alias("_bmax"))
    prefix = blocks.withColumn(
        "_before",
        F.max("_bmax").over(Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "_blk", "_before")
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = b.join(prefix, [key, "_blk"]).withColumn("_inner", F.max(time_col).over(within))
    prior = F.greatest(F.col("_before"), F.col("_inner"))
    return scanned.withColumn("prior_max", prior).drop("_blk", "_before", "_inner")


def late_flags(rows: DataFrame, lateness_ms: int, key: str = "book") -> DataFrame:
    """Add ``prior_max``, ``delay_ms`` (shortfall below it) and ``is_late``."""
    scanned = with_prior_max(rows, key)
    delay = F.col("prior_max") - F.col("arrival_ms")
    return scanned.withColumn("delay_ms", delay).withColumn("is_late", F.coalesce(delay > lateness_ms, F.lit(False)))
