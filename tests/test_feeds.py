"""Line and JSON feed parsing, merging and subscriptions."""

from __future__ import annotations

from quorate.operators.subscriptions import subscribed_universe, subscription_filter, subscription_removal
from quorate.sources.json_feed import parse_json_feed
from quorate.sources.line_feed import parse_line_feed

T = "2025-06-08T10:00:00Z"
T_MS = 1749376800000
ARRIVAL = 1_800_000_000_000


def _lines(spark, values):
    rows = [(i, "B1", "TCP_PLATFORM", v, ARRIVAL + i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, book string, platform string, value string, arrival_ms bigint")


def test_line_feed_cases(spark):
    values = [
        f"USDTRY|22:number:34.000000|25:number:34.010000|5:timestamp:{T}",
        "USDTRY|a:b:34|c:d:35|e:f:2025-06-08T13:00:00+03:00|extra",
        "USDTRY|a:b:34|c:d:35|e:f:2025-06-08T10:00:00.123999999Z",
        "USDTRY|a:b:34|c:d:35|e:f:2025-06-08T10:00:00",
        "USDTRY|a:b:34|c:d:35|",
        f"USDTRY|a:b:abc|c:d:35|e:f:{T}",
        f"USDTRY|bid:1.23|ask:1.24|ts:{T}",
        f"|a:b:34|c:d:35|e:f:{T}",
        "Subscribed to USDTRY",
        f"USDTRY|a:b:-1.5e3|c:d:NaN|e:f:{T}",
        f"USDTRY|a:b:1,5|c:d:2|e:f:{T}",
    ]
    out = {r["seq"]: r for r in parse_line_feed(_lines(spark, values)).collect()}
    assert (out[0]["bid"], out[0]["ask"], out[0]["ts_ms"], out[0]["accepted"]) == (34.0, 34.01, T_MS, True)
    assert out[1]["ts_ms"] == T_MS and out[1]["accepted"]
    assert out[2]["ts_ms"] == T_MS + 123
    assert out[3]["ts_ms"] == ARRIVAL + 3 and out[3]["accepted"]
    assert not out[4]["accepted"] and out[4]["reason"] == "too_few_fields"
    assert not out[5]["accepted"] and out[5]["rate_name"] is None
    assert not out[6]["accepted"]
    assert not out[7]["accepted"]
    assert 8 not in out
    assert out[9]["accepted"] and out[9]["bid"] == -1500.0 and out[9]["ask"] != out[9]["ask"]
    assert not out[10]["accepted"]
    assert all(r["reason"] is None for r in out.values() if r["accepted"])


def test_line_feed_keeps_one_copy_per_seq(spark):
    v = f"USDTRY|a:b:1|c:d:2|e:f:{T}"
    df = spark.createDataFrame(
        [(7, "B", "P", v, 1), (7, "B", "P", v, 1), (8, "B", "P", v, 2)],
        "seq bigint, book string, platform string, value string, arrival_ms bigint",
    )
    assert parse_line_feed(df).count() == 2


def test_json_feed_cases(spark):
    bodies = [
        f'{{"rateName":"USDTRY","bid":34.5,"ask":34.51,"timestamp":"{T}"}}',
        f'{{"rateName":"USDTRY","bid":"34.5","timestamp":"{T}"}}',
        f'{{"rateName":"EURUSD","bid":1.08,"ask":1.09,"timestamp":"{T}"}}',
        '{"status":401,"error":"Unauthorized"}',
        '{"rateName":"USDTRY","bid":34.5,"ask":34.51,"timestamp":"x"}',
        '{"rateName":"USDTRY","bid":34.5,"ask":34.51,"timestamp":1749376800000}',
        '{"rateName":"USDTRY","bid":34.5,"ask":"n/a","timestamp":"' + T + '"',
        f'{{"extra":{{"a":[1,2]}},"timestamp":"{T}","ask":null,"bid":"n/a","rateName":"USDTRY","note":"ç"}}',
        "<html>502</html>",
        f'{{"rateName":"usdtry","bid":1,"ask":2,"timestamp":"{T}"}}',
    ]
    rows = [(i, "B1", "REST_PLATFORM", "USDTRY", b, ARRIVAL) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(
        rows, "seq bigint, book string, platform string, requested string, body string, arrival_ms bigint"
    )
    out = {r["seq"]: r for r in parse_json_feed(df).collect()}
    assert (out[0]["bid"], out[0]["ask"], out[0]["ts_ms"]) == (34.5, 34.51, T_MS)
    assert (out[1]["bid"], out[1]["ask"]) == (34.5, 0.0)
    assert [out[i]["accepted"] for i in range(10)] == [True, True, False, False, False, False, False, True, False, False]
    assert out[2]["reason"] == "name_mismatch" and out[3]["reason"] == "name_mismatch"
    assert out[4]["reason"] == "bad_timestamp" and out[5]["reason"] == "bad_timestamp"
    assert out[6]["reason"] == "bad_json" and out[8]["reason"] == "bad_json"
    assert (out[7]["bid"], out[7]["ask"], out[7]["rate_name"]) == (0.0, 0.0, "USDTRY")


def _subs(spark):
    return spark.createDataFrame(
        [
            ("TCP_PLATFORM", 0, "line", ["USDTRY", "EURUSD"]),
            ("FIX_LINK", 2, "line", ["USDTRY", "USDJPY", "USDJPY"]),
            ("WEB_QUOTES", 1, "json", ["GBPUSD", "EURUSD"]),
            ("MOBILE", 3, "json", []),
        ],
        "platform string, feed_position int, feed_kind string, rates array<string>",
    )


def test_subscriptions(spark):
    ticks = spark.createDataFrame(
        [
            ("B", "TCP_PLATFORM", "USDTRY", 1.0, 1.0, 0, 0, 1),
            ("B", "TCP_PLATFORM", "usdtry", 1.0, 1.0, 0, 0, 2),
            ("B", "FIX_LINK", "USDJPY", 1.0, 1.0, 0, 0, 3),
            ("B", "MOBILE", "USDTRY", 1.0, 1.0, 0, 0, 4),
            ("B", "WEB_QUOTES", "GBPUSD", 1.0, 1.0, 0, 0, 5),
            ("B", "OTHER", "USDTRY", 1.0, 1.0, 0, 0, 6),
        ],
        "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, arrival_ms bigint, seq bigint",
    )
    kept = subscription_filter(ticks, _subs(spark))
    assert sorted(r.seq for r in kept.collect()) == [1, 3, 5]
    removed = subscription_removal(kept, [("WEB_QUOTES", "GBPUSD"), ("FIX_LINK", "USDJPY")])
    assert sorted(r.seq for r in removed.collect()) == [1]
    uni = {r.rate_name: r.position for r in subscribed_universe(_subs(spark)).collect()}
    assert uni == {"USDTRY": 0, "EURUSD": 1, "GBPUSD": 2, "USDJPY": 3}
