"""The threshold sweep counts what a run of admission per threshold would, and sorts each series once for all of them."""

from __future__ import annotations

import random
from collections import Counter

from quorate.operators import admission as adm
from quorate.operators.reports import jump_threshold_sweep

THRESHOLDS = (0.05, 0.36, 1.0)


def test_sweep_equals_one_admission_per_threshold(spark, monkeypatch):
    dice = random.Random(5)
    prices = (1.0, 1.04, 1.3, 1.9, 4.0, 0.0, -1.0, float("nan"))
    rows, at = [], 0
    for seq in range(600):
        at += dice.choice((0, 500, 3_000, 11_000 if seq % 9 == 0 else 100))
        rows.append((f"B{seq % 2}", "P", dice.choice(("USDTRY", "GBPUSD")), dice.choice(prices), dice.choice(prices[:4]), at, at, seq))
    ticks = spark.createDataFrame(
        rows, "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint"
    )
    schema = "platform string, rate_name string, filter_name string, max_jump double"
    expected = Counter()
    for t in THRESHOLDS:
        scope = spark.createDataFrame([("P", "USDTRY", "jumpThresholdFilter", t)], schema)
        for r in adm.admit_ticks(ticks, scope).collect():
            expected[t, r.rate_name, r.status] += 1
    folded = []
    fixpoint = adm.fold_to_fixpoint
    monkeypatch.setattr(adm, "fold_to_fixpoint", lambda rows, *rest: (folded.append(rows.count()), fixpoint(rows, *rest))[1])
    for chunk_rows in (1_000_000, 20):
        found = Counter()
        for r in jump_threshold_sweep(ticks, scope, THRESHOLDS, chunk_rows=chunk_rows).collect():
            found.update({(r.max_jump, r.rate_name, s): n for s, n in zip((adm.FIRST, adm.UPDATE, adm.REJECTED), r[3:])})
        assert +found == expected
    assert folded == [600, 600]
