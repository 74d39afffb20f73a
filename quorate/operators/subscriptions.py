"""Subscriptions: which (platform, instrument) pairs are consumed, and in what order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.joins import broadcast_if_small


def subscribed_pairs(subscriptions: DataFrame) -> DataFrame:
    """Distinct (platform, rate_name) pairs; empty or null arrays subscribe nothing."""
    return (
        subscriptions.select("platform", F.explode("rates").alias("rate_name"))
        .filter(F.col("rate_name").isNotNull())
        .distinct()
    )


def subscription_filter(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep ticks whose (platform, rate_name) is subscribed; exact, case-sensitive match."""
    pairs = broadcast_if_small(subscribed_pairs(subscriptions))
    return ticks.join(pairs, ["platform", "rate_name"], "left_semi").select(*ticks.columns)


def unsubscribed(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The complement of :func:`subscription_filter`."""
    pairs = broadcast_if_small(subscribed_pairs(subscriptions))
    return ticks.join(pairs, ["platform", "rate_name"], "left_anti").select(*ticks.columns)


DEFAULT_REMOVED = (("WEB_QUOTES", "GBPUSD"), ("FIX_LINK", "USDJPY"))


def subscription_removal(
    ticks: DataFrame, removed: Iterable[tuple[str, str]] = DEFAULT_REMOVED, spark: SparkSession | None = None
) -> DataFrame:
    """Drop ticks of unsubscribed pairs: ``ticks`` minus the listed (platform, rate_name) pairs."""
    spark = spark or ticks.sparkSession
    pairs = spark.createDataFrame(list(removed), "platform string, rate_name string")
    return ticks.join(F.broadcast(pairs), ["platform", "rate_name"], "left_anti").select(*ticks.columns)


def subscribed_universe(subscriptions: DataFrame) -> DataFrame:
    """Every subscribed instrument once, with the 0-based rank of its first appearance.

    The walk is by feed_position (ties by platform), then array order.  The rank is
    dense over first appearances, so a repeated name does not leave a hole.
    """
    items = subscriptions.select(
        "feed_position", "platform", F.posexplode("rates").alias("idx", "rate_name")
    ).filter(F.col("rate_name").isNotNull())
    first = items.groupBy("rate_name").agg(F.min(F.struct("feed_position", "platform", "idx")).alias("_first"))
    # The universe is a configuration list (tens of names), so one ordered window is cheap.
    w = F.row_number().over(Window.orderBy("_first"))
    return first.select("rate_name", (w - 1).cast("int").alias("position"))
