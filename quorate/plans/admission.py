"""Admission jobs and the monitoring reports built on the admission labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators import admission as adm
from quorate.operators import history as hist
from quorate.operators import reports, side_by_side
from quorate.plans.feeds import feed_tick_landing, filter_scope, merge_feeds
from quorate.session import cut_lineage
from quorate.settings import DEFAULTS

SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.36, 0.5, 1.0)


def tick_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Admission labels of every subscribed tick under the configured filters."""
    return cut_lineage(adm.admit_ticks(feed_tick_landing(spark, folder), filter_scope(spark, folder), DEFAULTS.ttl_ms))


def jump_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The jump filter alone over all merged ticks, USDTRY and EURUSD in scope."""
    return adm.jump_filter(merge_feeds(spark, folder)).select("seq", "book", "platform", "rate_name", "status")


def admission_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.admission_summary(tick_admission(spark, folder))


def blocked_series_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.blocked_series_episodes(tick_admission(spark, folder))


def jump_threshold_sweep(spark: SparkSession, folder: str, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Admission rerun with every in-scope jump threshold replaced by each candidate value."""
    return reports.jump_threshold_sweep(feed_tick_landing(spark, folder), filter_scope(spark, folder), thresholds)


def idle_expiry(spark: SparkSession, folder: str) -> DataFrame:
    sessions = hist.idle_expiry(adm.accepted(tick_admission(spark, folder)), DEFAULTS.ttl_ms)
    return sessions.drop("bid", "ask", "ts_ms")


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.recent_history(adm.accepted(tick_admission(spark, folder)), DEFAULTS.history, DEFAULTS.ttl_ms)


def series_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return hist.series_gap_sessions(idle_expiry(spark, folder))


def stale_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_quotes(adm.accepted(tick_admission(spark, folder)), 5_000)


def instrument_tick_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tick_counts_by_hour(tick_admission(spark, folder))


def custom_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Admission with an extra user predicate: refuse crossed or non-positive quotes.

    The jump filter keeps its configured scope; the spread guard applies to every
    series and rejects a candidate whose ask is below its bid or whose prices are
    not positive.
    """
    guard = adm.RateFilter("crossedQuoteGuard", _sane_quote)
    return adm.admit_ticks(feed_tick_landing(spark, folder), filter_scope(spark, folder), DEFAULTS.ttl_ms, [guard])


def _sane_quote(platform: str, rate_name: str, last: dict, cand: dict) -> bool:
    return cand["bid"] > 0 and cand["ask"] > 0 and cand["ask"] >= cand["bid"]


def best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Which platforms offer the best bid and ask of each instrument, and when the two cross."""
    return side_by_side.best_quotes(adm.accepted(tick_admission(spark, folder)))


def misjudged_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Good prices that the filters rejected and spikes that they let through, judged by the other platforms."""
    return side_by_side.misjudged_ticks(tick_admission(spark, folder))
