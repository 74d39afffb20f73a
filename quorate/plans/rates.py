"""Rate jobs: windowed and exact cycles, their reports, and topic delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators import admission as adm
from quorate.operators import cycles, outages, pricing, replay, windows
from quorate.operators.bars import minute_bars
from quorate.operators.delivery import deliveries, quarter_of_each_minute
from quorate.plans.admission import tick_admission
from quorate.plans.feeds import feed_tick_landing, filter_scope, subscribed_universe
from quorate.plans.logs import service_log_shipping
from quorate.session import cut_lineage, read_table, scratch_path
from quorate.settings import DEFAULTS, Settings
from quorate.sinks.rate_topic import deliver, topic_records
from quorate.sources.quote_store import import_quote_store

CYCLE_UNIT = ["book", "cycle_ms"]


def windowed_rates_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus and cross rates per five-second arrival window of each book."""
    accepted = adm.accepted(tick_admission(spark, folder))
    return windows.windowed_rates(accepted, subscribed_universe(spark, folder)).select(
        "book", "window_start_ms", "rate_name", "bid", "ask"
    )


def platform_spread_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    snaps = windows.window_snapshots(adm.accepted(tick_admission(spark, folder)))
    return windows.platform_spread_dispersion(snaps, subscribed_universe(spark, folder))


def cycle_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    snaps = windows.window_snapshots(adm.accepted(tick_admission(spark, folder)))
    return windows.cycle_outcome_summary(snaps, subscribed_universe(spark, folder))


def rate_cycle_fold(spark: SparkSession, folder: str, settings: Settings = DEFAULTS, labels: bool = False, **options) -> DataFrame:
    """The exact fold over the landed ticks: fired snapshots, and admission labels if asked for.

    ``options`` are those of :func:`quorate.operators.cycles.cycle_fold`.
    """
    return cycles.cycle_fold(
        feed_tick_landing(spark, folder), filter_scope(spark, folder), subscribed_universe(spark, folder),
        read_table(spark, folder, "subscriptions").count(), settings, labels=labels, **options,
    )


def rates_from_fold(folded: DataFrame, universe: DataFrame, anchor: str = DEFAULTS.anchor) -> DataFrame:
    """Cross rates of the fired snapshots a cycle fold emitted."""
    snaps = cycles.fold_snapshots(folded)
    return pricing.cross_rates(pricing.consensus(snaps, CYCLE_UNIT), CYCLE_UNIT, universe, anchor).select(
        "book", "cycle_ms", "rate_name", "bid", "ask"
    )


def rate_cycles_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The exact consolidation job: one row per (book, cycle_ms, rate_name) of fired cycles."""
    return rates_from_fold(rate_cycle_fold(spark, folder), subscribed_universe(spark, folder))


def rate_topic_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Deliver the exact cycles' rates, sent at cycle time, and return the topic's records.

    The topic and its acknowledgements live under ``root``; a run with the same root sends only what is new.
    """
    root = root or scratch_path(spark, "rate-topic")
    deliver(topic_records(rate_cycles_batch(spark, folder), ["book", "cycle_ms"], "cycle_ms"), f"{root}/topic", f"{root}/acks")
    return spark.read.parquet(f"{root}/topic").select("book", "cycle_ms", "key", "value")


def rate_delivery(
    spark: SparkSession, folder: str, outage: Callable[[int], bool] = quarter_of_each_minute, root: str | None = None
) -> DataFrame:
    """When each rate of the exact cycles reaches the topic while the broker has outages, or that it is lost.

    ``outage`` tells by its time whether a cycle's sends fail.  Delivered rates are written to the topic under ``root``.
    """
    root = root or scratch_path(spark, "rate-delivery")
    folded = rate_cycle_fold(spark, folder, waits=True)
    rates = cut_lineage(rates_from_fold(folded, subscribed_universe(spark, folder)))
    sent = cut_lineage(deliveries(rates, cycles.fold_waits(folded), outage))
    delivered = rates.join(sent.filter(F.col("delivered_ms").isNotNull()), ["book", "cycle_ms", "rate_name"])
    deliver(topic_records(delivered, ["book", "cycle_ms"], "delivered_ms"), f"{root}/topic", f"{root}/acks")
    return sent


def quote_store_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported store list compared with the list that the exact cycles would have held at that instant."""
    export = ["source", "export_id", "book", "exported_ms"]
    tables = [read_table(spark, folder, t).withColumn("source", F.lit(t)) for t in ("quote_store", "live_exports")]
    entries = import_quote_store(tables[0].unionByName(tables[1]), also=["source", "exported_ms"])
    exported = cut_lineage(entries.withColumn("export", F.struct(*export)))
    folded = rate_cycle_fold(spark, folder, lives=True)
    rates = rates_from_fold(folded, subscribed_universe(spark, folder))
    lists = replay.store_lists(exported.select("export", "book", "exported_ms").distinct(), cycles.fold_lives(folded), rates)
    return replay.compare_lists(exported, cut_lineage(lists)).select("export.*", "*").drop("export")


def rate_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    return minute_bars(rate_cycles_batch(spark, folder))


def partial_rate_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cycles that skip instruments short of platforms instead of waiting for them."""
    return rates_from_fold(rate_cycle_fold(spark, folder, partial=True), subscribed_universe(spark, folder))


def consumption_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Active quotes left in each book after each fired cycle: a backlog drains newest first."""
    return cycles.fold_backlog(rate_cycle_fold(spark, folder, backlog=True))


def rate_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The platform quotes behind every rate of the exact cycles."""
    snapshots = cycles.fold_snapshots(rate_cycle_fold(spark, folder))
    return pricing.price_sources(snapshots, CYCLE_UNIT, subscribed_universe(spark, folder))


def steady_bid(_platform: str, _rate_name: str, _last: dict, candidate: dict, history: list[dict]) -> bool:
    """Accept a bid within 5 % of the mean bid of the series' history."""
    mean = sum(h["bid"] for h in history) / len(history)
    return abs(candidate["bid"] - mean) <= 0.05 * mean


def filter_backtest(
    spark: SparkSession, folder: str, candidate: adm.RateFilter = adm.RateFilter("steadyBid", steady_bid, sees_history=True)
) -> DataFrame:
    """Rates of the exact cycles as configured, beside those with one more filter on every series."""
    universe = subscribed_universe(spark, folder)
    keys = ["book", "cycle_ms", "rate_name"]
    as_is = rates_from_fold(rate_cycle_fold(spark, folder), universe)
    filtered = rates_from_fold(rate_cycle_fold(spark, folder, custom=[candidate]), universe)
    new = filtered.withColumnsRenamed({"bid": "new_bid", "ask": "new_ask"})
    return as_is.join(new, keys, "full").select(*keys, "bid", "ask", "new_bid", "new_ask")


def rate_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Why a book stopped publishing: stretches of over ten seconds without new rates, with what held them up."""
    folded = rate_cycle_fold(spark, folder, lives=True)
    events = service_log_shipping(spark, folder).filter(F.col("level").isin("ERROR", "FATAL"))
    errors = events.select(F.get_json_object(F.col("extra")["contextMap"], "$.book").alias("book"), "time_ms")
    return outages.rate_outages(
        feed_tick_landing(spark, folder), cycles.fold_snapshots(folded), cycles.fold_lives(folded), subscribed_universe(spark, folder), errors
    )


def rate_cycles_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Admission labels written by the exact cycle job as its side table.

    They differ from :func:`tick_admission` where a cycle's consumption kept a
    series alive that idle expiry alone would have reset.
    """
    return cycles.fold_labels(rate_cycle_fold(spark, folder, labels=True))


def write_rate_cycles(spark: SparkSession, folder: str, out_root: str, **options) -> None:
    """Write the exact job's rates and, as a side table, its admission labels; ``options`` as for the fold."""
    folded = rate_cycle_fold(spark, folder, labels=True, **options)
    rates_from_fold(folded, subscribed_universe(spark, folder)).write.mode("overwrite").parquet(f"{out_root}/rates")
    cycles.fold_labels(folded).write.mode("overwrite").parquet(f"{out_root}/admitted")
