"""Exact cycles and pricing: hand-worked cases and the every-instant sequential model."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quorate.operators import cycles, pricing
from quorate.operators.admission import RateFilter
from quorate.operators.segments import fold_chunks
from quorate.plans.rates import rates_from_fold
from quorate.settings import DEFAULTS
from tests.models import cross_rates_model, cycles_model

TICK_SCHEMA = (
    "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint"
)
SCOPE_SCHEMA = "platform string, rate_name string, filter_name string, max_jump double"


def _scope(spark, pairs, max_jump=0.36):
    return spark.createDataFrame([(p, n, "jumpThresholdFilter", max_jump) for p, n in pairs], SCOPE_SCHEMA)


def _universe(spark, names):
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "rate_name string, position int")


def _run(spark, rows, universe=("USDTRY",), scope_pairs=(("A", "USDTRY"), ("B", "USDTRY"))):
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    folded = cycles.cycle_fold(ticks, _scope(spark, scope_pairs), _universe(spark, universe), 2)
    rates = rates_from_fold(folded, _universe(spark, universe))
    return folded, rates


def _tick(seq, platform, bid, arrival, ts=None, name="USDTRY", book="B"):
    return (book, platform, name, float(bid), float(bid) + 1, arrival if ts is None else ts, arrival, seq)


CASES = [
    ([("A", 34, 10), ("B", 35, 20), ("A", 36, 30), ("B", 37, 40)], [(100, 36.5), (200, 34.5)]),
    ([("A", 34, 10), ("A", 36, 1010), ("B", 37, 1020), ("B", 40, 2020)], [(1100, 36.5), (2100, 37.0)]),
    ([("A", 34, 0), ("B", 35, 10050)], []),
    ([("A", 100, 0), ("B", 100, 5000), ("A", 190, 12000)], [(5000, 100.0)]),
    ([("A", 34, 10, 5), ("A", 36, 20, 5), ("B", 35, 30), ("B", 37, 40)], [(100, 36.5)]),
    ([("A", 34, 10, 9), ("A", 36, 20, 5), ("B", 35, 30)], [(100, 34.5)]),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_exact_cycle_cases(spark, case):
    ticks, expected = CASES[case]
    rows = [_tick(i, *t) for i, t in enumerate(ticks)]
    folded, rates = _run(spark, rows)
    got = sorted((r.cycle_ms, round(r.bid, 9)) for r in rates.collect())
    assert got == expected
    if case == 3:
        labels = {r.seq: r.status for r in cycles.fold_labels(folded).collect()}
        assert labels[2] == "REJECTED"


def test_pricing_base_case(spark):
    bids = {("TCP_PLATFORM", "USDTRY"): 34.0, ("TCP_PLATFORM", "EURUSD"): 1.05, ("TCP_PLATFORM", "GBPUSD"): 1.25,
            ("REST_PLATFORM", "USDTRY"): 34.5, ("REST_PLATFORM", "EURUSD"): 1.08, ("REST_PLATFORM", "GBPUSD"): 1.25}
    universe = _universe(spark, ["USDTRY", "EURUSD", "GBPUSD"])
    rows = [(1, p, n, b, b + 0.01) for (p, n), b in bids.items()]
    snap = spark.createDataFrame(rows, "unit int, platform string, rate_name string, bid double, ask double")
    units = snap.select("unit").distinct()
    out = {r.rate_name: (round(r.bid, 6), round(r.ask, 6))
           for r in pricing.price_snapshots(snap, units, universe, ["unit"]).collect()}
    assert out == {"USDTRY": (34.25, 34.26), "EURTRY": (36.47625, 36.8295), "GBPTRY": (42.8125, 43.1676)}
    short = snap.filter(~((snap.platform == "REST_PLATFORM") & (snap.rate_name == "GBPUSD")))
    gate = pricing.cycle_gate(short, units, universe, ["unit"]).collect()[0]
    assert (gate.outcome, gate.short_rate) == ("NO_QUORUM", "GBPUSD")
    assert pricing.price_snapshots(short, units, universe, ["unit"]).count() == 0
    no_anchor = snap.filter(snap.rate_name != "USDTRY")
    assert pricing.cycle_gate(no_anchor, units, universe, ["unit"]).collect()[0].outcome == "NO_ANCHOR"


def test_default_formula_equals_cross_rates(spark):
    rows = [(1, "A", "USDTRY", 34.0, 34.1), (1, "B", "USDTRY", 35.0, 35.1), (1, "A", "EURUSD", 1.1, 1.2),
            (1, "B", "EURUSD", 1.2, 1.3), (1, "A", "USDJPY", 150.0, 151.0), (1, "B", "USDJPY", 152.0, 153.0)]
    snap = spark.createDataFrame(rows, "unit int, platform string, rate_name string, bid double, ask double")
    universe = _universe(spark, ["USDTRY", "EURUSD", "USDJPY"])
    built_in = pricing.price_snapshots(snap, snap.select("unit"), universe, ["unit"])
    contexts = pricing.quote_context(snap, ["unit"])
    ctx = {r.rate_name: r.context for r in contexts.collect()}
    assert ctx["EURUSD"] == {"AEurusdBid": 1.1, "AEurusdAsk": 1.2, "BEurusdBid": 1.2, "BEurusdAsk": 1.3,
                             "AUsdtryBid": 34.0, "AUsdtryAsk": 34.1, "BUsdtryBid": 35.0, "BUsdtryAsk": 35.1}
    custom = pricing.custom_formula(contexts, ["unit"], pricing.default_formula())
    a = {r.rate_name: (r.bid, r.ask) for r in built_in.collect()}
    b = {r.rate_name: (r.bid, r.ask) for r in custom.collect()}
    assert a.keys() == b.keys() == {"USDTRY", "EURTRY", "USDJPY"}
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12)
    sql = pricing.custom_formula(contexts, ["unit"], "named_struct('bid', 1.0D, 'ask', 2.0D)")
    assert {r.bid for r in sql.collect()} == {1.0}
    with pytest.raises(TypeError):
        pricing.custom_formula(contexts, ["unit"], lambda ctx, name: (name, name))


ticks_strategy = st.lists(
    st.tuples(
        st.sampled_from(["B1", "B2"]), st.sampled_from(["A", "C", "D"]), st.sampled_from(["USDTRY", "EURUSD"]),
        st.sampled_from([1.0, 1.1, 1.3, 2.0, 0.0]), st.integers(0, 400), st.integers(0, 30_000),
    ),
    min_size=1, max_size=45,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticks_strategy)
def test_cycles_match_every_instant_model(spark, rows):
    ticks = [
        dict(book=b, platform=p, rate_name=n, bid=bid, ask=bid + 0.5, ts_ms=max(arr - lag, 0), arrival_ms=arr, seq=i)
        for i, (b, p, n, bid, lag, arr) in enumerate(rows)
    ]
    universe = ["USDTRY", "EURUSD"]
    jump_of = {("A", "USDTRY"): 0.36, ("C", "USDTRY"): 0.36, ("A", "EURUSD"): 0.36}
    df = spark.createDataFrame(
        [tuple(t[c] for c in ["book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq"])
         for t in ticks], TICK_SCHEMA,
    )
    folded = cycles.cycle_fold(df, _scope(spark, list(jump_of)), _universe(spark, universe), 3, DEFAULTS)
    got_labels = {r.seq: r.status for r in cycles.fold_labels(folded).collect()}
    rates = rates_from_fold(folded, _universe(spark, universe)).collect()
    fired, labels = cycles_model(ticks, universe, lambda p, n: jump_of.get((p, n)))
    assert got_labels == labels
    want = {}
    for (book, c), snap in fired.items():
        for name, (b, a) in cross_rates_model(snap, universe).items():
            want[(book, c, name)] = (b, a)
    got = {(r.book, r.cycle_ms, r.rate_name): (r.bid, r.ask) for r in rates}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def few_equal(_platform, _rate_name, _last, candidate, history):
    """Accept unless the history holds the candidate's bid twice."""
    return sum(h["bid"] == candidate["bid"] for h in history) < 2


dense_ticks = st.lists(
    st.tuples(
        st.sampled_from(["A", "C", "D"]), st.sampled_from(["USDTRY", "EURUSD"]),
        st.sampled_from([1.0, 1.1, 1.3, 2.0, 0.0]), st.integers(0, 400), st.integers(0, 60_000),
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dense_ticks, st.sampled_from([1, 4, 100]), st.booleans(), st.booleans())
def test_chunked_cycles_match_every_instant_model(spark, rows, chunk_rows, partial, filtered):
    options = {"partial": partial, "backlog": True, "custom": [RateFilter("fewEqual", few_equal, sees_history=True)] if filtered else []}
    ticks = [
        dict(book="HOT", platform=p, rate_name=n, bid=bid, ask=bid + 0.5, ts_ms=max(arr - lag, 0), arrival_ms=arr,
             seq=i)
        for i, (p, n, bid, lag, arr) in enumerate(rows)
    ]
    universe = ["USDTRY", "EURUSD"]
    jump_of = {("A", "USDTRY"): 0.36, ("C", "USDTRY"): 0.36, ("A", "EURUSD"): 0.36}
    df = spark.createDataFrame(
        [tuple(t[c] for c in ["book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq"])
         for t in ticks], TICK_SCHEMA,
    )
    chunked = replace(DEFAULTS, chunk_rows=chunk_rows)
    folded = cycles.cycle_fold(df, _scope(spark, list(jump_of)), _universe(spark, universe), 3, chunked, **options)
    got_labels = {r.seq: r.status for r in cycles.fold_labels(folded).collect()}
    got_snaps = sorted((r.cycle_ms, r.platform, r.rate_name, r.seq) for r in cycles.fold_snapshots(folded).collect())
    left = {}
    fired, labels = cycles_model(ticks, universe, lambda p, n: jump_of.get((p, n)), partial=partial,
                                 accept=few_equal if filtered else None, left=left)
    assert got_labels == labels
    assert sorted((c, *s) for (_, c), snap in fired.items() for s in snap) == [x[:3] for x in got_snaps]
    assert {(r.book, r.cycle_ms): tuple(r)[2:] for r in cycles.fold_backlog(folded).collect()} == left

    rates = {(r.cycle_ms, r.rate_name): r for r in rates_from_fold(folded, _universe(spark, universe)).collect()}
    sources = pricing.price_sources(cycles.fold_snapshots(folded), ["book", "cycle_ms"], _universe(spark, universe)).collect()
    assert {(r.cycle_ms, r.rate_name) for r in sources} == rates.keys()
    assert len({(r.seq, r.cycle_ms) for r in sources}) == len({r.seq for r in sources})
    for (cycle, name), rate in rates.items():
        parts = defaultdict(list)
        for r in sources:
            if (r.cycle_ms, r.rate_name) == (cycle, name):
                parts[r.source_name].append(r.bid)
        assert rate.bid == pytest.approx(math.prod(sum(p) / len(p) for p in parts.values()))


def test_chunked_cycles_equal_whole_book_cycles(spark, medium):
    from quorate.plans.feeds import feed_tick_landing, filter_scope, subscribed_universe

    ticks = feed_tick_landing(spark, medium)
    scope = filter_scope(spark, medium)
    names = subscribed_universe(spark, medium)
    whole = cycles.cycle_fold(ticks, scope, names, 4, DEFAULTS).drop("segment", "chunk")
    chunked = cycles.cycle_fold(ticks, scope, names, 4, replace(DEFAULTS, chunk_rows=300)).drop("segment", "chunk")
    assert whole.count() == chunked.count()
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_stream_steps_equal_batch_fold(spark, seed):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(70):
        book = "HOT" if i % 7 else "QUIET"
        arr = rnd.randrange(0, 50_000) if book == "HOT" else rnd.randrange(0, 8_000)
        bid = rnd.choice([1.0, 1.1, 1.3, 2.0])
        rows.append((book, rnd.choice(["A", "C", "D"]), rnd.choice(["USDTRY", "EURUSD"]), bid, bid + 0.5,
                     max(arr - rnd.randrange(0, 400), 0), arr, i))
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    universe = _universe(spark, ["USDTRY", "EURUSD"])
    scope = _scope(spark, [("A", "USDTRY"), ("C", "USDTRY"), ("A", "EURUSD")])
    small = replace(DEFAULTS, chunk_rows=2)
    watermark = 25_000
    books = ticks.select("book").distinct()
    first = cycles.resume_cycle_fold(
        ticks.filter(f"arrival_ms <= {watermark}"), spark.createDataFrame([], "book string, state string"),
        books.selectExpr("book", f"CAST({watermark} AS BIGINT) AS _limit"), scope, universe, 3, small,
    )
    second = cycles.resume_cycle_fold(
        ticks.filter(f"arrival_ms > {watermark}"), cycles.fold_states(first),
        books.selectExpr("book", "CAST(NULL AS BIGINT) AS _limit"), scope, universe, 3, small,
    )
    whole = cycles.cycle_fold(ticks, scope, universe, 3, DEFAULTS)
    for part in (cycles.fold_labels, cycles.fold_snapshots):
        got = part(first).unionByName(part(second))
        want = part(whole)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_folds_cut_only_large_keys(spark):
    """A key that fits one chunk stays whole, however long its idle gaps are; a larger one is cut at them."""
    ticks = [("small", i * 100_000) for i in range(4)] + [("large", i * 100_000) for i in range(5)] + [(None, 0)]
    df = spark.createDataFrame(ticks, "book string, arrival_ms bigint")
    rows, chunks, multi = fold_chunks(df, ["book"], "arrival_ms", 10_000, 4)
    units = rows.groupBy("book", "segment", "chunk").count().collect()
    assert sorted((r.book, r["count"]) for r in units) == [("large", 1)] * 5 + [("small", 4)]
    assert {(r.book, r.segment, r.chunk) for r in units} == {(r.book, r.segment, r.chunk) for r in chunks.collect()}
    assert not multi


@pytest.mark.parametrize("chunk_rows", [1_000_000, 2])
def test_rates_need_no_labels(spark, chunk_rows):
    """Without labels the fold returns the same snapshots, and no row for ticks that weren't used."""
    rows = [_tick(i, "AB"[i % 2], 34 + i % 3, 70 * i + 20_000 * (i // 7)) for i in range(21)]
    ticks, names = spark.createDataFrame(rows, TICK_SCHEMA), _universe(spark, ["USDTRY"])
    chunked = replace(DEFAULTS, chunk_rows=chunk_rows)
    both = [cycles.cycle_fold(ticks, _scope(spark, []), names, 2, chunked, labels=labels) for labels in (True, False)]
    with_labels, without = (sorted(map(tuple, cycles.fold_snapshots(f).collect())) for f in both)
    assert without == with_labels != []
    assert cycles.fold_labels(both[0]).count() == 21
    assert {r.kind for r in both[1].select("kind").distinct().collect()} == {cycles.SNAPSHOT}


def test_cycles_that_lack_platforms_are_ruled_out_without_a_recount(monkeypatch):
    def recount(_book):
        raise AssertionError("platforms were counted anew")

    monkeypatch.setattr(cycles._Book, "priced", recount)
    book = cycles._Book(DEFAULTS, 2, partial=False)
    for name in ("USDTRY", "EURUSD"):
        book.know(name, True)
        for platform in "AB":
            assert book.run_cycle(100) is None
            series = book.states[platform, name] = cycles._Series(True)
            series.retain([10, 10, 1, 34.0, 35.0, None], DEFAULTS.history)
            book.count(name, 1)
            series.refreshed = 10
    assert len(book.run_cycle(100)) == 4
    assert book.run_cycle(200) is None


def test_the_newest_active_quote_is_known_after_each_tick():
    series, entries = cycles._Series(True), []
    for seq, ts in enumerate([5, 9, 9, 3, 1, 2, 9, 4, 4, 1]):
        entry = [ts, 100 + seq, seq, 34.0, 35.0, None]
        entries = [entry, *entries]
        dropped = series.retain(entry, 3)
        assert dropped is (entries.pop() if len(entries) > 3 else None)
        assert series.newest_active() is max(entries, key=lambda e: e[:3])
