"""Store lists at any instant, converted amounts and topic delivery, against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quorate.operators import cycles, replay
from quorate.operators.conversion import convert_amounts
from quorate.operators.logs import index_routing
from quorate.operators.pricing import quote_context
from quorate.plans import rates as rate_jobs
from quorate.plans import store
from quorate.plans.rates import rates_from_fold
from quorate.settings import DEFAULTS
from quorate.sinks import rate_topic
from tests.models import cycles_model

TICKS = "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint"


@pytest.mark.parametrize("seed, chunk_rows", [(1, 1_000_000), (2, 7)])
def test_store_lists_match_the_model_at_any_instant(spark, seed, chunk_rows):
    rnd = random.Random(seed)
    rows, now = [], 0
    for i in range(500):
        now += rnd.choice([5, 90, 800]) if i % 90 else 12_000
        rows.append((rnd.choice("BC"), rnd.choice("XYZ"), rnd.choice(["USDTRY", "EURUSD"]), float(i), 2.0, max(now - rnd.randrange(400), 0), now, i))
    universe = spark.createDataFrame([("USDTRY",), ("EURUSD",)], "rate_name string")
    scope = spark.createDataFrame([], "platform string, rate_name string, filter_name string, max_jump double")
    folded = cycles.cycle_fold(spark.createDataFrame(rows, TICKS), scope, universe, 3, replace(DEFAULTS, chunk_rows=chunk_rows), lives=True).cache()
    rates = rates_from_fold(folded, universe)
    instants = [0, rows[40][6], rows[200][6], *(rnd.randrange(now + 20_000) for _ in range(9)), now + 20_000]
    exports = spark.createDataFrame([(i, b, t) for i, t in enumerate(instants) for b in "BC"], "export int, book string, exported_ms bigint")
    found = replay.store_lists(exports.withColumn("export", F.struct("export", "book")), cycles.fold_lives(folded), rates)
    got = sorted((r.export.export, r.export.book, r.store_key, r.ts_ms, r.bid, r.is_active) for r in found.filter("store_key LIKE 'raw%'").collect())
    ticks = [dict(zip([c.split()[0] for c in TICKS.split(", ")], r)) for r in rows]
    want, priced = [], []
    every = rates.collect()
    for i, t in enumerate(instants):
        kept: dict = {}
        cycles_model(ticks, ["USDTRY", "EURUSD"], lambda *_: None, until=t, kept=kept)
        want += [(i, b, f"raw_rates:{p}:{n}", e["ts_ms"], e["bid"], e["active"]) for (b, p, n), entries in kept.items() for e in entries]
        for b in "BC":
            for name in ("USDTRY", "EURTRY"):
                newer = t
                for c in sorted((r.cycle_ms for r in every if (r.book, r.rate_name) == (b, name) and r.cycle_ms <= t), reverse=True)[:10]:
                    if newer - c > 10_000:
                        break
                    priced.append((i, b, f"calculated_rates:{name}", c))
                    newer = c
    assert got == sorted(want) and want
    rated = found.filter("store_key LIKE 'calc%'").collect()
    assert sorted((r.export.export, r.export.book, r.store_key, r.ts_ms) for r in rated) == sorted(priced) and priced


def test_lists_are_compared_entry_by_entry(spark):
    schema = "export int, store_key string, ts_ms bigint, bid double, ask double, is_active boolean"
    nan = math.nan
    exported = [(1, "r", 5, 1.0, 2.0, True), (1, "r", 6, 1.0, 2.0, True), (1, "r", 7, nan, 2.0, False), (1, "r", None, 1.0, 2.0, True), (2, "x", 1, 1.0, 1.0, True)]
    replayed = [(1, "r", 5, 1.0 + 1e-12, 2.0, True), (1, "r", 6, 1.0, 2.0, False), (1, "r", 7, nan, 2.0, False), (1, "r", 8, 1.0, nan, True), (3, "c", 1, 1.0, 1.0, None)]
    found = replay.compare_lists(spark.createDataFrame(exported, schema), spark.createDataFrame(replayed, schema))
    assert {tuple(r) for r in found.collect()} == {(1, "r", 4, 4, 3, 2, 1), (2, "x", 1, 0, 0, 0, 0), (3, "c", 0, 1, 0, 0, 1)}


def test_amounts_take_the_latest_rate_within_the_limit(spark):
    rnd = random.Random(4)
    rates = [(rnd.choice(["USDTRY", "EURTRY"]), rnd.choice([0, 7, 60_000, 119_999, 120_000, 500_000]) + rnd.randrange(3), float(i), rnd.randrange(4), i)
             for i in range(60)]
    payments = [(i % 50, rnd.choice(["USDTRY", "EURTRY", "GBPTRY"]), rnd.choice([0, 8, 60_001, 119_998, 300_000, 560_001, 590_002, 900_000]), 2.0) for i in range(90)]
    found = convert_amounts(
        spark.createDataFrame(payments, "event_id int, rate_name string, paid_ms bigint, amount double").repartition(5),
        spark.createDataFrame(rates, "rate_name string, rate_ms bigint, bid double, record_offset bigint, topic_partition int"), 90_000,
    )
    want = []
    for event, name, paid, amount in payments:
        fits = [(ms, offset, part, bid) for n, ms, bid, offset, part in rates if n == name and 0 <= paid - ms <= 90_000]
        ms, *_, bid = max(fits, default=(None, None))
        want.append((event, name, paid, amount, ms, amount * bid if fits else None))
    order = lambda r: (r[0], r[1], r[2])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)


def test_a_stop_between_writing_and_acknowledging_sends_nothing_twice(spark, tmp_path, monkeypatch):
    where = f"{tmp_path}/topic", f"{tmp_path}/acks"
    records = spark.createDataFrame([("B", c, "USDTRY", f"made up {c}") for c in range(5)], "book string, cycle_ms bigint, key string, value string")
    rate_topic.deliver(records.filter("cycle_ms < 2"), *where)
    with monkeypatch.context() as stopped:
        stopped.setattr(rate_topic, "write_records", lambda r, t: (r.write.mode("append").parquet(t), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            rate_topic.deliver(records.filter("cycle_ms < 4"), *where)
    assert spark.read.parquet(where[1]).count() == 2
    for _ in range(2):
        rate_topic.deliver(records, *where)
        for path in where:
            assert sorted(r.cycle_ms for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_publishing_again_adds_nothing(spark, small, tmp_path):
    first = rate_jobs.rate_topic_publish(spark, small, str(tmp_path)).count()
    assert first == rate_jobs.rate_cycles_batch(spark, small).count() > 0
    assert rate_jobs.rate_topic_publish(spark, small, str(tmp_path)).count() == first
    resent = store.publish_recovery(spark, small, f"{tmp_path}/recovery")
    outbox = spark.read.parquet(f"{tmp_path}/recovery/outbox")
    pending = store.latest_pending_rates(spark, small)
    assert resent.count() == pending.count() > 0
    assert outbox.filter("is_active").join(pending, ["book", "rate_name", "ts_ms"], "left_semi").count() == 0


def test_one_more_filter_is_tried_on_past_ticks(spark, small):
    from quorate.operators.admission import RateFilter

    same = rate_jobs.filter_backtest(spark, small, RateFilter("any", lambda *_: True, sees_history=True))
    assert same.filter("NOT (bid <=> new_bid AND ask <=> new_ask)").count() == 0 < same.count()
    assert rate_jobs.filter_backtest(spark, small).filter("NOT (bid <=> new_bid)").count() > 0


def test_events_without_an_index_are_counted(spark):
    events = spark.createDataFrame([("a", None), ("a", "x"), (None, "x"), (None, "x")], "index string, error string")
    assert {tuple(r) for r in index_routing(events).collect()} == {("a", 2, 1), (None, 2, 2)}


def test_names_that_differ_in_case_share_a_context(spark):
    rows = [(1, "P", "USDTRY", 1.0, 2.0), (1, "P", "usdtry", 3.0, 4.0), (1, "Q", "USDTRY", 5.0, 6.0)]
    found = quote_context(spark.createDataFrame(rows, "u int, platform string, rate_name string, bid double, ask double"), ["u"])
    assert {r.rate_name: r.context for r in found.collect()} == {
        "USDTRY": {"PUsdtryBid": 1.0, "PUsdtryAsk": 2.0, "QUsdtryBid": 5.0, "QUsdtryAsk": 6.0},
        "usdtry": {"PUsdtryBid": 3.0, "PUsdtryAsk": 4.0, "QUsdtryBid": 5.0, "QUsdtryAsk": 6.0},
    }
