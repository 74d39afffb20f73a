"""Store-state views: the newest active quote per series and consumption marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.sources.quote_store import RAW

QUOTE_KEYS = ["export_id", "platform", "rate_name"]


def raw_rows(imported: DataFrame) -> DataFrame:
    return imported.filter(F.col("kind") == RAW)


def latest_active_quotes(imported: DataFrame) -> DataFrame:
    """Per (export, platform, instrument): the active quote with the largest ts_ms.

    Ties go to the smaller position, the later arrival.  Planned as a partial and
    final aggregate over a struct ordering, so no series is sorted whole.
    """
    active = raw_rows(imported).filter(F.col("is_active"))
    best = active.groupBy(*QUOTE_KEYS).agg(
        F.max(F.struct(F.col("ts_ms"), (-F.col("position")).alias("_neg"), "position", "book", "bid", "ask")).alias("_b")
    )
    return best.select(
        "export_id", F.col("_b.book").alias("book"), "platform", "rate_name",
        F.col("_b.position").alias("position"), F.col("_b.bid").alias("bid"), F.col("_b.ask").alias("ask"),
        F.col("_b.ts_ms").alias("ts_ms"),
    )


def mark_consumed(imported: DataFrame) -> DataFrame:
    """Deactivate every stored quote sharing a used quote's series and quote time.

    The used quote of a series is its newest active one; the window over the
    series (a bounded store list) replaces a self-join.
    """
    raw = raw_rows(imported)
    w = Window.partitionBy(*QUOTE_KEYS)
    used_ts = F.max(
        F.when(F.col("is_active"), F.struct(F.col("ts_ms"), (-F.col("position")).alias("_neg")))
    ).over(w)["ts_ms"]
    hit = F.coalesce(F.col("ts_ms") == used_ts, F.lit(False))
    return raw.select(
        "export_id", "platform", "rate_name", "position", "ts_ms",
        (F.col("is_active") & ~hit).alias("is_active"),
    )
