"""Outboxes against a model that looks at every cycle, on made-up ticks with outages."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from quorate.operators import cycles, delivery
from quorate.plans.rates import rates_from_fold
from quorate.settings import DEFAULTS
from tests.models import cycles_model, outbox_model

TICKS = "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint"


def outage(cycle_ms: int) -> bool:
    return cycle_ms % 20_000 < 9_000


@pytest.mark.parametrize("seed, chunk_rows", [(1, 1_000_000), (2, 25), (3, 4)])
def test_deliveries_match_every_cycle_model(spark, seed, chunk_rows):
    rnd = random.Random(seed)
    rows, now = [], 0
    for i in range(900):
        now += rnd.choice([5, 20, 60, 300]) if i % 150 else 14_000
        name = rnd.choice(["USDTRY", "EURUSD"])
        rows.append((rnd.choice("BC"), rnd.choice("XYZ"), name, 1.0, 2.0, max(now - rnd.randrange(400), 0), now, i))
    universe = spark.createDataFrame([("USDTRY",), ("EURUSD",)], "rate_name string")
    scope = spark.createDataFrame([], "platform string, rate_name string, filter_name string, max_jump double")
    settings = replace(DEFAULTS, chunk_rows=chunk_rows)
    folded = cycles.cycle_fold(spark.createDataFrame(rows, TICKS), scope, universe, 3, settings, waits=True).cache()
    spans = cycles.fold_waits(folded).collect()
    waiting: set = set()
    ticks = [dict(zip([c.split()[0] for c in TICKS.split(", ")], r)) for r in rows]
    cycles_model(ticks, ["USDTRY", "EURUSD"], lambda *_: None, waiting=waiting)
    assert sorted((s.book, c) for s in spans for c in range(s.from_ms, s.to_ms + 1, 100)) == sorted(waiting)

    rates = rates_from_fold(folded, universe)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in delivery.deliveries(rates, cycles.fold_waits(folded), outage, settings).collect()}
    expected = outbox_model({tuple(r)[:3] for r in rates.collect()}, waiting, outage)
    assert found == expected
    assert any(d is None for _, d in expected.values()) and any(n > 1 for n, _ in expected.values())
