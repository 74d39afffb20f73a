"""Keyed tables that a batch rewrites in part, and the stream state kept in them."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quorate.sinks.bucketed_table import BucketedTable
from quorate.streaming import jobs as streams
from quorate.streaming.ordered import TICK_SCHEMA, OrderedTickRelease


def _newest(rows, batch):
    both = rows.unionByName(batch)
    return both.groupBy("id").agg(F.max("value").alias("value"))


def test_a_batch_rewrites_only_its_buckets(spark):
    root = tempfile.mkdtemp(prefix="bucketed-")
    table = BucketedTable(spark, root, "id string, value bigint", ["id"], buckets=8)
    assert table.read().count() == 0
    first = spark.range(200).select(F.concat(F.lit("k"), "id").alias("id"), F.col("id").alias("value"))
    table.upsert(0, first, _newest)
    changes = spark.createDataFrame([("k7", 1_000), (None, 5), (None, 6)], table.schema)
    for _ in range(2):  # a replayed batch changes nothing
        table.upsert(1, changes, _newest)
    table.upsert(2, changes.limit(0), _newest)

    want = {f"k{i}": i for i in range(200)} | {"k7": 1_000, None: 6}
    assert {r.id: r.value for r in table.read().collect()} == want
    assert table.read().count() == len(want)
    assert {r.id: r.value for r in table.read(0).collect()} == {f"k{i}": i for i in range(200)}
    rewritten = [d for d in os.listdir(f"{root}/rows/written=1") if d.startswith("key_bucket")]
    assert len(rewritten) == len(table.touched(changes)) <= 2
    assert sorted(set(table.places(2).values())) == [0, 1]


def test_emptied_buckets_stay_empty(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="bucketed-"), "id string, value bigint", ["id"], buckets=2)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], table.schema)
    table.upsert(0, rows, _newest)
    table.replace(1, range(2), rows.limit(0))
    assert table.read().count() == 0


def test_expired_series_leave_the_stream_state(spark):
    # Made-up ticks: every minute a new platform quotes once and is never heard of again.
    rows = [("B", f"P{i}", "USDTRY", 10.0, 11.0, i * 60_000, i * 60_000, i) for i in range(1, 13)]
    scope = spark.createDataFrame([], "platform string, rate_name string, filter_name string, max_jump double")
    release = OrderedTickRelease(spark, tempfile.mkdtemp(prefix="release-"), 60_000, streams.admission_step(scope), TICK_SCHEMA)
    for batch in range(3):
        release.process(spark.createDataFrame(rows[batch * 4:batch * 4 + 4], TICK_SCHEMA), batch)
        assert release.consumer.read().count() == 1
    release.finish()
    assert release.output("admitted", streams.ADMITTED_SCHEMA).count() == 12
