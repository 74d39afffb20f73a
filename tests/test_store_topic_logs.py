"""Quote-store round trips, topic loads into both stores, and log shipping."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quorate.operators import outbox, quotes
from quorate.sinks.quote_store import export_quote_store
from quorate.sinks.rate_topic import record_value
from quorate.sources.quote_store import import_quote_store, store_integrity

T = "2025-06-08T10:00:00Z"
T_MS = 1749376800000
STORE_SCHEMA = "export_id bigint, book string, store_key string, position int, entry string, exported_ms bigint"


def _store(spark, rows):
    return spark.createDataFrame([(e, "B", k, p, json.dumps(v) if not isinstance(v, str) else v, 0)
                                  for e, k, p, v in rows], STORE_SCHEMA)


def test_store_import_forms_and_round_trip(spark):
    rows = [
        (1, "raw_rates:A:USDTRY", 0, {"rateName": "USDTRY", "fields": {"bid": 1.5, "ask": 2.5, "timestamp": 10},
                                       "status": {"active": True, "updated": False}}),
        (1, "raw_rates:A:USDTRY", 1, {"rateName": "USDTRY", "fields": {"bid": 1.0, "ask": 2.0, "timestamp": 9},
                                       "status": {"isActive": False, "isUpdated": True}}),
        (1, "raw_rates:B:USDTRY", 0, {"rateName": "USDTRY", "fields": {"bid": 1.0, "timestamp": 9}, "status": None}),
        (1, "calculated_rates:EURTRY", 0, {"rateName": "EURTRY", "bid": 3.0, "ask": 4.0, "timestamp": 11, "x": [1]}),
        (1, "raw_rates:USDTRY", 0, {"rateName": "USDTRY", "bid": 1, "ask": 2, "timestamp": 1}),
        (1, "raw_rates:A:EURUSD", 0, "{not json"),
    ]
    store = _store(spark, rows)
    imported = import_quote_store(store)
    got = {(r.store_key, r.position): r for r in imported.collect()}
    assert len(got) == 4
    a0 = got[("raw_rates:A:USDTRY", 0)]
    assert (a0.kind, a0.platform, a0.bid, a0.ask, a0.ts_ms, a0.is_active, a0.is_updated) == (
        "raw", "A", 1.5, 2.5, 10, True, False)
    assert (got[("raw_rates:A:USDTRY", 1)].is_active, got[("raw_rates:A:USDTRY", 1)].is_updated) == (False, True)
    b0 = got[("raw_rates:B:USDTRY", 0)]
    assert (b0.ask, b0.is_active, b0.is_updated) == (0.0, False, False)
    c0 = got[("calculated_rates:EURTRY", 0)]
    assert (c0.kind, c0.platform, c0.bid, c0.is_active, c0.is_updated) == ("calculated", None, 3.0, True, True)
    back = import_quote_store(export_quote_store(imported).withColumn("exported_ms", F.lit(0)))
    assert back.exceptAll(imported).count() == 0 and imported.exceptAll(back).count() == 0
    integrity = store_integrity(store).collect()[0]
    assert (integrity.n_entries, integrity.n_bad_key, integrity.n_bad_json, integrity.n_no_status,
            integrity.n_null_status, integrity.n_zero_price) == (6, 1, 1, 2, 1, 1)


def test_snapshot_consumption_and_outbox(spark):
    rows = [
        (1, "raw_rates:A:USDTRY", 0, {"rateName": "USDTRY", "fields": {"bid": 1, "ask": 2, "timestamp": 5},
                                       "status": {"active": True, "updated": False}}),
        (1, "raw_rates:A:USDTRY", 1, {"rateName": "USDTRY", "fields": {"bid": 3, "ask": 4, "timestamp": 5},
                                       "status": {"active": True, "updated": False}}),
        (1, "raw_rates:A:USDTRY", 2, {"rateName": "USDTRY", "fields": {"bid": 3, "ask": 4, "timestamp": 4},
                                       "status": {"active": True, "updated": False}}),
        (1, "calculated_rates:USDTRY", 0, {"rateName": "USDTRY", "bid": 1, "ask": 2, "timestamp": 20}),
        (1, "calculated_rates:USDTRY", 1, {"rateName": "USDTRY", "bid": 1, "ask": 2, "timestamp": 19}),
    ]
    imported = import_quote_store(_store(spark, rows))
    latest = quotes.latest_active_quotes(imported).collect()
    assert [(r.position, r.ts_ms) for r in latest] == [(0, 5)]
    consumed = {r.position: r.is_active for r in quotes.mark_consumed(imported).collect()}
    assert consumed == {0: False, 1: False, 2: True}
    acks = spark.createDataFrame([("B", "USDTRY", 20, 0), ("B", "USDTRY", 20, 1), ("B", "USDTRY", 99, 2)],
                                 "book string, rate_name string, cycle_ms bigint, acked_ms bigint")
    published = {r.position: r.is_active for r in outbox.mark_published(imported, acks).collect()}
    assert published == {0: False, 1: True}
    pending = outbox.pending_rates(imported, acks)
    assert [r.ts_ms for r in outbox.latest_pending_rates(pending).collect()] == [19]


def test_topic_record_format(spark):
    df = spark.createDataFrame([("USDTRY", 34.25, 34.2600005, 1772445600100), ("EURTRY", 1.0, 2.0, 1772445600000),
                                ("GBPTRY", 1.0000005, 2.0, 1772445600123)],
                               "rate_name string, bid double, ask double, ms bigint")
    got = [r.v for r in df.select(record_value(F.col("rate_name"), F.col("bid"), F.col("ask"), F.col("ms")).alias("v"))
           .collect()]
    assert got == ["USDTRY|34.250000|34.260001|2026-03-02T10:00:00.1Z",
                   "EURTRY|1.000000|2.000000|2026-03-02T10:00:00Z",
                   "GBPTRY|1.000001|2.000000|2026-03-02T10:00:00.123Z"]


def _records(spark, values):
    return spark.createDataFrame([("rates", 0, i, "USDTRY", v) for i, v in enumerate(values)],
                                 "topic string, topic_partition int, record_offset bigint, key string, value string")


LOG_SCHEMA = "path string, line_no bigint, line string"
