"""Best quotes and misjudged ticks against plain versions that look at every instant and every earlier tick."""

from __future__ import annotations

import math
import random

import pytest

from quorate.operators.admission import jump_ok
from quorate.operators.side_by_side import best_quotes, misjudged_ticks

SCHEMA = "seq bigint, book string, platform string, rate_name string, bid double, ask double, arrival_ms bigint, status string"
PRICES = [1.0, 1.0, 1.2, 2.0, 0.0, -1.0, math.nan, math.inf]


def _made_up_ticks(seed: int, n: int = 250) -> list[tuple]:
    """Made-up ticks around the borders of minutes, with equal instants, quiet stretches and odd prices."""
    rng = random.Random(seed)
    at = rng.choice([0, 59_900])
    rows = []
    for seq in range(n):
        at += rng.choice([0, 0, 10, 300, 1_000, 9_999, 10_000, 10_001] if seq % 40 == 0 else [0, 1, 50, 900])
        rows.append((seq, "B", rng.choice("PQRS"), rng.choice(["USDTRY", "EURUSD"]), rng.choice(PRICES), rng.choice(PRICES), at,
                     rng.choice(["FIRST", "UPDATE", "REJECTED"])))
    return rows


def _best_at(rows: list[tuple], now: int) -> tuple | None:
    latest = {r[2]: r for r in rows if r[6] <= now}
    live = [r for r in latest.values() if now < r[6] + 10_000 and all(0 < p < math.inf for p in r[4:6])]
    if not live:
        return None
    bid, ask = min(live, key=lambda r: (-r[4], r[2])), min(live, key=lambda r: (r[5], r[2]))
    return bid[4], bid[2], ask[5], ask[2]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_best_quotes_of_every_instant(spark, seed):
    rows = _made_up_ticks(seed)
    want = set()
    for name in ("USDTRY", "EURUSD"):
        own = [r for r in rows if r[3] == name]
        instants = sorted({t for r in own for t in (r[6], r[6] + 10_000)})
        best, since = None, None
        for now in instants:
            top = _best_at(own, now)
            if top != best:
                if best:
                    want.add(("B", name, since, now, *best, best[0] > best[2]))
                best, since = top, now
    got = [tuple(r) for r in best_quotes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_an_unchanged_quote_is_one_row_over_many_minutes(spark):
    rows = [(i, "B", "P", "USDTRY", 1.0, 1.5, i * 5_000, "UPDATE") for i in range(60)]
    assert [tuple(r) for r in best_quotes(spark.createDataFrame(rows, SCHEMA)).collect()] == [
        ("B", "USDTRY", 0, 305_000, 1.0, "P", 1.5, "P", False)
    ]
    assert best_quotes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_misjudged_ticks_equal_a_plain_search(spark, seed):
    rows = _made_up_ticks(seed)
    want = {}
    for i, (seq, _, platform, name, bid, ask, at, status) in enumerate(rows):
        latest = {r[2]: r for r in rows[:i] if r[3] == name and r[2] != platform}
        peers = [r for r in latest.values() if at - r[6] <= 10_000]
        support = sum(jump_ok(bid, r[4], 0.36) and jump_ok(ask, r[5], 0.36) for r in peers)
        share = support / len(peers) if peers else 0.5
        if len(peers) >= 2 and (share > 0.5 if status == "REJECTED" else share < 0.5):
            want[seq] = (len(peers), support)
    got = {r.seq: (r.n_peers, r.n_support) for r in misjudged_ticks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert want and got == want
