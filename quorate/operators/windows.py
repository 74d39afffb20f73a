"""Windowed rates: the calculation cycle re-aimed at event time.

Accepted ticks fall into tumbling windows on ``arrival_ms`` aligned to epoch 0.
Per (book, window, platform, instrument) the newest tick by (ts_ms, arrival_ms,
seq) is chosen; each window is then gated and priced on its own, with nothing
carried between windows.  Everything is aggregation, so the job scales with the
number of (book, window) pairs rather than with the longest series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.functions.math import ieee_divide
from quorate.operators import pricing
from quorate.settings import DEFAULTS

WINDOW_UNIT = ["book", "window_start_ms"]


def window_start(arrival: F.Column, window_ms: int) -> F.Column:
    return arrival - F.pmod(arrival, F.lit(window_ms))


def window_snapshots(accepted: DataFrame, window_ms: int = DEFAULTS.window_ms) -> DataFrame:
    """The chosen tick per (book, window, platform, instrument)."""
    best = accepted.groupBy(
        "book", window_start(F.col("arrival_ms"), window_ms).alias("window_start_ms"), "platform", "rate_name"
    ).agg(F.max(F.struct("ts_ms", "arrival_ms", "seq", "bid", "ask")).alias("_b"))
    return best.select(
        *WINDOW_UNIT, "platform", "rate_name",
        F.col("_b.bid").alias("bid"), F.col("_b.ask").alias("ask"), F.col("_b.ts_ms").alias("ts_ms"),
        F.col("_b.arrival_ms").alias("arrival_ms"), F.col("_b.seq").alias("seq"),
    )


def window_outcomes(snapshots: DataFrame, universe: DataFrame, anchor: str = DEFAULTS.anchor) -> DataFrame:
    """FIRED, NO_ANCHOR or NO_QUORUM for every non-empty window."""
    units = snapshots.select(*WINDOW_UNIT).distinct()
    return pricing.cycle_gate(snapshots, units, universe, WINDOW_UNIT, anchor)


def windowed_rates(
    accepted: DataFrame, universe: DataFrame, window_ms: int = DEFAULTS.window_ms, anchor: str = DEFAULTS.anchor
) -> DataFrame:
    """Cross rates of every fired window, one row per universe instrument."""
    snaps = window_snapshots(accepted, window_ms)
    fired = window_outcomes(snaps, universe, anchor).filter(F.col("outcome") == pricing.FIRED)
    cons = pricing.consensus(snaps, WINDOW_UNIT)
    return pricing.cross_rates(cons, WINDOW_UNIT, universe, anchor, fired)


def cycle_outcome_summary(snapshots: DataFrame, universe: DataFrame, anchor: str = DEFAULTS.anchor) -> DataFrame:
    """Per book: non-empty windows that fired, lacked the anchor, or lacked a quorum."""
    out = window_outcomes(snapshots, universe, anchor)
    return out.groupBy("book").agg(
        F.count_if(F.col("outcome") == pricing.FIRED).cast("bigint").alias("n_fired"),
        F.count_if(F.col("outcome") == pricing.NO_ANCHOR).cast("bigint").alias("n_no_anchor"),
        F.count_if(F.col("outcome") == pricing.NO_QUORUM).cast("bigint").alias("n_no_quorum"),
    )


def platform_spread_dispersion(
    snapshots: DataFrame, universe: DataFrame, anchor: str = DEFAULTS.anchor
) -> DataFrame:
    """How far platforms disagree within each fired window, per universe instrument."""
    fired = window_outcomes(snapshots, universe, anchor).filter(F.col("outcome") == pricing.FIRED)
    rows = snapshots.join(fired.select(*WINDOW_UNIT), WINDOW_UNIT, "left_semi").join(
        universe.select("rate_name"), "rate_name", "left_semi"
    )
    agg = rows.groupBy(*WINDOW_UNIT, "rate_name").agg(
        F.count("*").alias("n_sources"), F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid"),
        F.avg("bid").alias("_mean"),
    )
    return agg.select(
        *WINDOW_UNIT, "rate_name", "n_sources", "min_bid", "max_bid",
        ieee_divide(F.col("max_bid") - F.col("min_bid"), F.col("_mean")).alias("rel_range"),
    )
