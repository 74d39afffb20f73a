"""Admission: hand-worked cases, a sequential model, and order independence."""

from __future__ import annotations

import math

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quorate.operators import admission as adm
from quorate.operators.filters import filter_scope
from tests.models import admission_model

TICK_SCHEMA = (
    "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint"
)


def _ticks(spark, rows):
    return spark.createDataFrame(rows, TICK_SCHEMA)


def _series(spark, bids_at, name="USDTRY"):
    return _ticks(spark, [("B", "A", name, float(b), float(b) + 1, t, t, i) for i, (b, t) in enumerate(bids_at)])


def _labels(df):
    return [r.status for r in df.orderBy("seq").collect()]


CASES = [
    ([(100, 0), (190, 1000), (190, 2000), (101, 3000)], "USDTRY", ["FIRST", "REJECTED", "REJECTED", "UPDATE"]),
    ([(100, 0), (136, 1000), (186, 2000)], "USDTRY", ["FIRST", "UPDATE", "REJECTED"]),
    ([(190, 0), (100, 1000), (100, 10000), (100, 10001)], "USDTRY", ["FIRST", "REJECTED", "REJECTED", "FIRST"]),
    ([(0, 0), (0, 1000)], "USDTRY", ["FIRST", "REJECTED"]),
    ([(-5, 0), (500, 1000)], "USDTRY", ["FIRST", "UPDATE"]),
    ([(100, 0), (190, 1000)], "GBPUSD", ["FIRST", "UPDATE"]),
]


def test_jump_filter_cases(spark):
    for bids_at, name, expected in CASES:
        assert _labels(adm.jump_filter(_series(spark, bids_at, name))) == expected, (bids_at, name)


def test_zero_baseline_with_ask(spark):
    # ask = bid + 1, so a zero bid baseline still rejects through the bid test alone.
    assert _labels(adm.jump_filter(_series(spark, [(0, 0), (0, 500)]))) == ["FIRST", "REJECTED"]


def test_filter_scope_and_rejected_by(spark):
    assignments = spark.createDataFrame(
        [
            ("jumpThresholdFilter", True, "A", ["USDTRY"], 0.36),
            ("jumpThresholdFilter", None, "A", ["USDTRY"], 0.5),
            ("jumpThresholdFilter", True, None, ["EURUSD"], 0.1),
            ("jumpThresholdFilter", True, "A", [], 0.1),
            ("spreadGuard", True, "A", ["EURUSD"], 0.01),
            ("jumpThresholdFilter", False, "A", ["EURUSD"], 0.01),
        ],
        "filter_name string, enabled boolean, platform string, rates array<string>, max_jump double",
    )
    scope = {(r.platform, r.rate_name): r.max_jump for r in filter_scope(assignments).collect()}
    assert scope == {("A", "USDTRY"): 0.5}
    ticks = _series(spark, [(100, 0), (149, 100), (300, 200)])
    out = adm.admit_ticks(ticks, filter_scope(assignments)).orderBy("seq").collect()
    assert [r.status for r in out] == ["FIRST", "UPDATE", "REJECTED"]
    assert [r.rejected_by for r in out] == [None, None, "jumpThresholdFilter"]


def test_custom_filter_runs_in_order_and_errors_reject(spark):
    ticks = _series(spark, [(100, 0), (101, 100), (102, 200), (103, 300)])
    scope = spark.createDataFrame([], "platform string, rate_name string, filter_name string, max_jump double")
    odd = adm.RateFilter("noOddBids", lambda p, n, last, cand: int(cand["bid"]) % 2 == 0)
    boom = adm.RateFilter("explodes", lambda p, n, last, cand: 1 / 0 if cand["bid"] == 102 else True)
    out = adm.admit_ticks(ticks, scope, custom=[odd, boom]).orderBy("seq").collect()
    assert [r.status for r in out] == ["FIRST", "REJECTED", "REJECTED", "REJECTED"]
    assert [r.rejected_by for r in out] == [None, "noOddBids", "explodes", "noOddBids"]


prices = st.sampled_from([0.0, -1.0, 1.0, 1.2, 1.36, 1.5, 2.0, 2.8, 100.0, 136.0, float("nan")])
tick_rows = st.lists(
    st.tuples(
        st.sampled_from(["B1", "B2"]), st.sampled_from(["A", "C"]), st.sampled_from(["USDTRY", "GBPUSD"]),
        prices, prices, st.integers(0, 60_000),
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tick_rows)
def test_admission_matches_sequential_model(spark, rows):
    ticks = [
        dict(book=b, platform=p, rate_name=n, bid=bid, ask=ask, ts_ms=arr, arrival_ms=arr, seq=i)
        for i, (b, p, n, bid, ask, arr) in enumerate(rows)
    ]
    df = spark.createDataFrame([tuple(t[c] for c in TICK_SCHEMA_COLS) for t in ticks], TICK_SCHEMA)
    got = {r.seq: r.status for r in adm.jump_filter(df, 0.36, ("USDTRY",)).collect()}
    want = admission_model(ticks, lambda p, n: 0.36 if n == "USDTRY" else None)
    assert got == want


TICK_SCHEMA_COLS = ["book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq"]


def test_labels_do_not_depend_on_partitioning(spark, medium):
    from quorate.plans.feeds import merge_feeds

    ticks = merge_feeds(spark, medium)
    a = adm.jump_filter(ticks)
    b = adm.jump_filter(ticks.repartition(3).sortWithinPartitions("arrival_ms"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ieee_ratio_helper():
    assert not adm.jump_ok(1.0, 0.0, 0.36)
    assert adm.jump_ok(500.0, -5.0, 0.36)
    assert not adm.jump_ok(math.nan, 1.0, 0.36)
    assert adm.jump_ok(1.36, 1.0, 0.36) is (abs(1.36 - 1.0) / 1.0 <= 0.36)


def test_chunk_state_chain_needs_several_passes(spark):
    # One chunk per 10 s bucket.  The spike chunk looks clean on its own, so its
    # guessed end state is wrong, and so is the start of the chunk after it.
    ticks = _series(spark, [(100, 0), (101, 5000), (190, 12000), (190, 13000), (190, 20000)])
    out = adm.jump_filter(ticks, 0.36, ("USDTRY",), chunk_rows=1)
    assert _labels(out) == ["FIRST", "UPDATE", "REJECTED", "REJECTED", "FIRST"]


dense_rows = st.lists(
    st.tuples(st.sampled_from(["A", "C"]), prices, prices, st.integers(0, 40_000)),
    min_size=1, max_size=80,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dense_rows, st.sampled_from([1, 2, 5]))
def test_chunked_admission_matches_sequential_model(spark, rows, chunk_rows):
    ticks = [
        dict(book="HOT", platform=p, rate_name="USDTRY", bid=bid, ask=ask, ts_ms=arr, arrival_ms=arr, seq=i)
        for i, (p, bid, ask, arr) in enumerate(rows)
    ]
    df = spark.createDataFrame([tuple(t[c] for c in TICK_SCHEMA_COLS) for t in ticks], TICK_SCHEMA)
    got = {r.seq: r.status for r in adm.jump_filter(df, 0.36, ("USDTRY",), chunk_rows=chunk_rows).collect()}
    assert got == admission_model(ticks, lambda p, n: 0.36)


def test_chunked_labels_equal_whole_series_labels(spark, medium):
    from quorate.plans.feeds import merge_feeds

    ticks = merge_feeds(spark, medium)
    whole = adm.jump_filter(ticks)
    chunked = adm.jump_filter(ticks, chunk_rows=50)
    assert whole.count() == chunked.count()
    assert whole.exceptAll(chunked).count() == 0 and chunked.exceptAll(whole).count() == 0


edge_floats = st.one_of(
    st.sampled_from([0.0, -0.0, 1.0, -1.0, 1.36, 100.0, float("nan"), float("inf"), -float("inf")]),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(edge_floats, edge_floats, edge_floats), min_size=1, max_size=30))
def test_vector_jump_test_equals_scalar(triples):
    import numpy as np

    new, last, mj = (np.array(col, dtype="float64") for col in zip(*triples))
    got = adm.jump_ok_array(new, last, mj)
    want = [math.isnan(m) or adm.jump_ok(n, b, m) for n, b, m in triples]
    assert got.tolist() == want


def test_fold_labels_arrow_batches_wherever_they_are_cut():
    bids = [100.0, 190.0, 101.0, 102.0, 300.0, 301.0, 103.0, 50.0, 51.0]
    rows = pa.RecordBatch.from_pydict({
        "seq": list(range(9)), "book": ["B"] * 7 + ["C"] * 2, "platform": ["A"] * 9, "rate_name": ["USDTRY"] * 9, "bid": bids,
        "ask": bids, "ts_ms": list(range(9)), "arrival_ms": [0, 1, 2, 3, 4, 5, 20_000, 20_001, 20_002], "max_jump": [0.36] * 9,
        "segment": [0] * 9, "chunk": [0] * 9, "_ord": [1] * 9, "_in": pa.nulls(9, pa.string()),
    })
    fold = adm._make_fold(10_000, [], "jump", ["book", "platform", "rate_name", "segment", "chunk"], [], 10)
    expected = ["FIRST", "REJECTED", "UPDATE", "UPDATE", "REJECTED", "REJECTED", "FIRST", "FIRST", "UPDATE"]
    for size in range(1, 10):
        folded = pa.Table.from_batches(fold(rows.slice(i, size) for i in range(0, 9, size))).to_pylist()
        assert [r["status"] for r in folded if r["kind"] == "label"] == expected
        assert [r["state"] for r in folded if r["kind"] == "state"] == ["[103.0, 103.0, 6, 20000, []]", "[51.0, 51.0, 8, 20002, []]"]
