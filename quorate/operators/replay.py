"""Rebuild the quote store's lists at any instant from what the exact cycles did, and compare exports with them.

A raw list holds the retained ticks of a series; their life spans come from the cycle fold.
A calculated list holds the newest rates of a name, back to the first gap longer than the expiry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.settings import DEFAULTS, Settings

#: Ticks and exports meet in spans of this length, so no book fills a task.
_SPAN_MS = 60_000
_LIST = ["ts_ms", "bid", "ask", "is_active"]


def _spans(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first / _SPAN_MS), F.floor(last / _SPAN_MS)))


def store_lists(exports: DataFrame, lives: DataFrame, rates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Entries (store_key, ts_ms, bid, ask, is_active) of each export's book at its instant.

    ``exports`` has the columns ``export`` (any key), ``book`` and ``exported_ms``.  ``is_active`` is null for rates.
    """
    at = F.col("exported_ms")
    asked = exports.select("export", "book", "exported_ms")
    by_span = asked.withColumn("_span", F.floor(at / _SPAN_MS))
    raw = (
        lives.withColumn("_span", _spans(F.col("arrival_ms"), F.col("gone_ms") - 1))
        .join(by_span, ["book", "_span"])
        .filter((F.col("arrival_ms") <= at) & (at < F.col("gone_ms")))
        .select(
            "export", F.concat_ws(":", F.lit("raw_rates"), "platform", "rate_name").alias("store_key"), "ts_ms", "bid", "ask",
            (F.col("consumed_ms").isNull() | (F.col("consumed_ms") > at)).alias("is_active"),
        )
    )
    # The newest rates up to the first gap lie within this time before the export.
    reach = settings.history * settings.ttl_ms
    newest = Window.partitionBy("export", "rate_name").orderBy(F.desc("cycle_ms"))
    ranked = (
        rates.withColumn("_span", F.floor(F.col("cycle_ms") / _SPAN_MS))
        .join(asked.withColumn("_span", _spans(at - reach, at)), ["book", "_span"])
        .filter((F.col("cycle_ms") <= at) & (F.col("cycle_ms") >= at - reach))
        .withColumn("_rank", F.row_number().over(newest))
        .filter(F.col("_rank") <= settings.history)
    )
    gap = F.coalesce(F.lag("cycle_ms").over(newest), at) - F.col("cycle_ms")
    calculated = (
        ranked.withColumn("_gap", gap)
        .withColumn("_gaps", F.sum((F.col("_gap") > settings.ttl_ms).cast("int")).over(newest))
        .filter(F.col("_gaps") == 0)
        .select(
            "export", F.concat_ws(":", F.lit("calculated_rates"), "rate_name").alias("store_key"), F.col("cycle_ms").alias("ts_ms"),
            "bid", "ask", F.lit(None).cast("boolean").alias("is_active"),
        )
    )
    return raw.unionByName(calculated)


def _close(a: Column, b: Column) -> Column:
    """Equal within 1e-9 of the larger one; NaN equals NaN."""
    near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return (a == b) | (near & ~F.isnan(a) & ~F.isnan(b))


def compare_lists(exported: DataFrame, replayed: DataFrame) -> DataFrame:
    """Per (export, store_key): how many entries each side has, and how many of them agree and match.

    Entries agree when their times are equal, and match when their prices and, in raw lists, their
    activity are equal too.  ``n_missing`` counts replayed entries that agree with no exported one.
    """
    key = ["export", "store_key"]
    # A replayed list is bounded by the history length.
    lists = replayed.groupBy(*key).agg(F.collect_list(F.struct(*_LIST)).alias("_list"))
    agrees = lambda e: e["ts_ms"] == F.col("ts_ms")
    matches = lambda e: (
        agrees(e) & _close(e["bid"], F.col("bid")) & _close(e["ask"], F.col("ask"))
        & F.coalesce(e["is_active"] == F.col("is_active"), F.lit(True))
    )
    exists = lambda test: F.coalesce(F.exists("_list", test), F.lit(False))
    of_exported = exported.join(lists, key, "left").groupBy(*key).agg(
        F.count("*").alias("n_exported"), F.count_if(exists(agrees)).alias("n_agree"), F.count_if(exists(matches)).alias("n_match")
    )
    times = exported.select(*key, "ts_ms", F.lit(True).alias("_known")).distinct()
    of_replayed = replayed.join(times, [*key, "ts_ms"], "left").groupBy(*key).agg(
        F.count("*").alias("n_replayed"), F.count_if(F.col("_known").isNull()).alias("n_missing")
    )
    counts = ["n_exported", "n_replayed", "n_agree", "n_match", "n_missing"]
    return of_exported.join(of_replayed, key, "full").select(*key, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
