"""Outages against a model that evaluates every cycle."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quorate.operators import cycles
from quorate.operators.outages import rate_outages
from quorate.streaming.ordered import TICK_SCHEMA
from tests.models import cycles_model

UNIVERSE = ["EURUSD", "GBPUSD", "USDTRY"]
NO_SCOPE = "platform string, rate_name string, filter_name string, max_jump double"


def _outages_by_cycle(rows: list[tuple], errors: list[tuple]) -> set[tuple]:
    names = [column.split()[0] for column in TICK_SCHEMA.split(", ")]
    lacking: dict = {}
    fired, _ = cycles_model([dict(zip(names, r)) for r in rows], UNIVERSE, lambda *_: None, lacking=lacking)
    found = set()
    for book in {r[0] for r in rows}:
        arrivals = [r[6] for r in rows if r[0] == book]
        run: list[int] = []
        last = -(-max(arrivals) // 100) * 100
        for c in range(-(-min(arrivals) // 100) * 100, last + 200, 100):
            if c <= last and (book, c) not in fired:
                run.append(c)
                continue
            if len(run) > 100:
                counts = Counter(n for i in run for n in lacking.get((book, i), UNIVERSE))
                blocker = min(counts, key=lambda n: (-counts[n], n))
                logged = sum(b == book and run[0] <= t <= run[-1] for b, t in errors)
                found.add((book, run[0], run[-1], blocker, counts[blocker], logged))
            run = []
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_outages_equal_a_model_of_every_cycle(spark, seed):
    # Made-up ticks: each instrument goes quiet now and then, on one platform or on all.
    rng = random.Random(seed)
    rows, quiet = [], {}
    for book in ("B", "C"):
        for at in range(7_950, 200_000, 700):
            for name in UNIVERSE:
                for platform in "PQR":
                    key = (book, name, platform)
                    if rng.random() < 0.01:
                        quiet[key] = at + rng.choice([15_000, 40_000, 90_000])
                    if quiet.get(key, 0) <= at and rng.random() < 0.6:
                        now = at + rng.randrange(700)
                        rows.append((book, platform, name, 1.0, 1.1, now - rng.randrange(3), now, len(rows)))
    errors = [(rng.choice(["B", "C", None]), rng.randrange(200_000)) for _ in range(300)]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    universe = spark.createDataFrame([(n,) for n in UNIVERSE], "rate_name string")
    folded = cycles.cycle_fold(ticks, spark.createDataFrame([], NO_SCOPE), universe, 3, lives=True).cache()
    got = rate_outages(ticks, cycles.fold_snapshots(folded), cycles.fold_lives(folded), universe,
                       spark.createDataFrame(errors, "book string, time_ms bigint"))
    want = _outages_by_cycle(rows, errors)
    have = [tuple(r) for r in got.collect()]
    assert want and len(have) == len(want) and set(have) == want


def test_a_book_that_never_publishes_is_one_outage(spark):
    ticks = spark.createDataFrame([("B", "P", "USDTRY", 1.0, 1.1, t, t, t) for t in (50, 90_000)], TICK_SCHEMA)
    universe = spark.createDataFrame([(n,) for n in UNIVERSE], "rate_name string")
    folded = cycles.cycle_fold(ticks, spark.createDataFrame([], NO_SCOPE), universe, 1, lives=True)
    got = rate_outages(ticks, cycles.fold_snapshots(folded), cycles.fold_lives(folded), universe,
                       spark.createDataFrame([("B", 90_000), ("B", 90_001)], "book string, time_ms bigint"))
    assert [tuple(r) for r in got.collect()] == [("B", 100, 90_000, "EURUSD", 900, 1)]
