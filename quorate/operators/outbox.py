"""The calculated-rate outbox: what was acknowledged, what is pending, what to send next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.sources.quote_store import CALCULATED


def calculated_rows(imported: DataFrame) -> DataFrame:
    return imported.filter(F.col("kind") == CALCULATED)


def _ack_keys(acks: DataFrame) -> DataFrame:
    # Repeated acks act once: reduce to distinct keys (partially, before the shuffle).
    return acks.select("book", "rate_name", F.col("cycle_ms").alias("ts_ms")).distinct()


def mark_published(imported: DataFrame, acks: DataFrame) -> DataFrame:
    """Deactivate stored calculated rates that were acknowledged, and only those."""
    calc = calculated_rows(imported)
    acked = _ack_keys(acks).withColumn("_acked", F.lit(True))
    joined = calc.join(acked, ["book", "rate_name", "ts_ms"], "left")
    return joined.select(
        "export_id", "book", "rate_name", "position", "ts_ms",
        (F.col("is_active") & F.col("_acked").isNull()).alias("is_active"),
    )


def pending_rates(imported: DataFrame, acks: DataFrame) -> DataFrame:
    """Retained calculated rates still active and never acknowledged."""
    calc = calculated_rows(imported).filter(F.col("is_active"))
    return calc.join(_ack_keys(acks), ["book", "rate_name", "ts_ms"], "left_anti").select(
        "export_id", "book", "rate_name", "position", "bid", "ask", "ts_ms"
    )


def latest_pending_rates(pending: DataFrame) -> DataFrame:
    """Newest pending rate per (export, name): the next batch to send.  Ties go to the smaller position."""
    best = pending.groupBy("export_id", "rate_name").agg(
        F.max(F.struct("ts_ms", (-F.col("position")).alias("_neg"), "book", "bid", "ask")).alias("_b")
    )
    return best.select(
        "export_id", F.col("_b.book").alias("book"), "rate_name",
        F.col("_b.bid").alias("bid"), F.col("_b.ask").alias("ask"), F.col("_b.ts_ms").alias("ts_ms"),
    )
