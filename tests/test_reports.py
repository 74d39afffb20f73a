"""Admission reports against brute-force versions over generated labels."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quorate.operators.reports import blocked_series_episodes

ADMITTED_SCHEMA = (
    "seq bigint, book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, "
    "arrival_ms bigint, status string, rejected_by string"
)


def episodes_brute_force(rows, min_run=3, ttl=10_000):
    by_series = defaultdict(list)
    for r in rows:
        by_series[r[1:4]].append(r)
    out = set()
    for key, ticks in by_series.items():
        ticks.sort(key=lambda r: (r[7], r[0]))
        segments = [[ticks[0]]]
        for prev, cur in zip(ticks, ticks[1:]):
            if cur[7] - prev[7] > ttl:
                segments.append([])
            segments[-1].append(cur)
        for si, seg in enumerate(segments):
            i = 0
            while i < len(seg):
                if seg[i][8] != "REJECTED":
                    i += 1
                    continue
                j = i
                while j < len(seg) and seg[j][8] == "REJECTED":
                    j += 1
                if j - i >= min_run:
                    if j < len(seg):
                        ended = seg[j][8]
                    else:
                        ended = "FIRST" if si < len(segments) - 1 else None
                    out.add((*key, seg[i][0], seg[j - 1][0], j - i, seg[i][7], seg[j - 1][7], ended))
                i = j
    return out


label_rows = st.lists(
    st.tuples(st.sampled_from(["A", "C"]), st.sampled_from(["FIRST", "UPDATE", "REJECTED", "REJECTED"]),
              st.integers(0, 80_000)),
    min_size=1, max_size=80,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(label_rows, st.sampled_from([1, 3, 1_000_000]))
def test_blocked_episodes_match_brute_force(spark, rows, chunk_rows):
    data = [
        (i, "HOT", p, "USDTRY", 1.0, 1.0, arr, arr, status, "jump" if status == "REJECTED" else None)
        for i, (p, status, arr) in enumerate(rows)
    ]
    got = blocked_series_episodes(spark.createDataFrame(data, ADMITTED_SCHEMA), chunk_rows=chunk_rows)
    have = {tuple(r) for r in got.collect()}
    assert have == episodes_brute_force(data)


def test_blocked_episode_across_gap_and_at_end(spark):
    data = [
        (0, "B", "A", "USDTRY", 1.0, 1.0, 0, 0, "FIRST", None),
        (1, "B", "A", "USDTRY", 1.0, 1.0, 100, 100, "REJECTED", "jump"),
        (2, "B", "A", "USDTRY", 1.0, 1.0, 200, 200, "REJECTED", "jump"),
        (3, "B", "A", "USDTRY", 1.0, 1.0, 300, 300, "REJECTED", "jump"),
        (4, "B", "A", "USDTRY", 1.0, 1.0, 20_000, 20_000, "FIRST", None),
        (5, "B", "A", "USDTRY", 1.0, 1.0, 20_100, 20_100, "REJECTED", "jump"),
        (6, "B", "A", "USDTRY", 1.0, 1.0, 20_200, 20_200, "REJECTED", "jump"),
        (7, "B", "A", "USDTRY", 1.0, 1.0, 20_300, 20_300, "REJECTED", "jump"),
    ]
    got = {tuple(r) for r in blocked_series_episodes(spark.createDataFrame(data, ADMITTED_SCHEMA)).collect()}
    assert got == {("B", "A", "USDTRY", 1, 3, 3, 100, 300, "FIRST"), ("B", "A", "USDTRY", 5, 7, 3, 20_100, 20_300, None)}
