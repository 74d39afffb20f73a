"""Streams equal their batch jobs over the non-late input, across micro-batch splits and replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from quorate.operators import admission as adm
from quorate.operators.lateness import late_flags
from quorate.plans import admission, feeds, rates
from quorate.schemas import ADMITTED_COLUMNS
from quorate.session import read_table
from quorate.streaming import jobs as streams
from quorate.streaming.ordered import TICK_SCHEMA, OrderedTickRelease


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _non_late(spark, folder):
    ticks = feeds.feed_tick_landing(spark, folder)
    late = late_flags(ticks, 60_000).filter("is_late").select("seq")
    return ticks.join(late, "seq", "left_anti")


def test_admission_stream_equals_batch(spark, small):
    got = streams.tick_admission_stream(spark, small)
    want = adm.admit_ticks(_non_late(spark, small), feeds.filter_scope(spark, small)).select(*ADMITTED_COLUMNS)
    assert got.count() > 0 and _same(got, want)


def test_cycle_stream_equals_batch(spark, small):
    from quorate.operators import cycles

    got = streams.rate_cycles_stream(spark, small)
    universe = feeds.subscribed_universe(spark, small)
    folded = cycles.cycle_fold(_non_late(spark, small), feeds.filter_scope(spark, small), universe, 5)
    want = rates.rates_from_fold(folded, universe)
    assert _same(got.select(*want.columns), want)


def test_replayed_batch_and_late_rows(spark):
    # Made-up ticks for the test: one book, delivered in three batches, with one late delivery.
    rows = [("B", "A", "USDTRY", 10.0, 11.0, t, t, s) for s, t in
            [(1, 1_000), (2, 70_000), (3, 5_000), (4, 71_000), (5, 72_000), (6, 200_000), (7, 150_000)]]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    scope = spark.createDataFrame([], "platform string, rate_name string, filter_name string, max_jump double")
    root = tempfile.mkdtemp(prefix="release-")
    release = OrderedTickRelease(spark, root, 60_000, streams.admission_step(scope), TICK_SCHEMA)
    batches = [ticks.filter(F.col("seq") <= 2), ticks.filter(F.col("seq").between(3, 5)), ticks.filter("seq > 5")]
    for i, b in enumerate(batches):
        release.process(b, i)
    release.process(batches[1], 1)  # replay after a restart rewrites the same folders
    release.process(batches[2], 2)
    release.finish()
    got = release.output("admitted", streams.ADMITTED_SCHEMA)
    assert sorted(r.seq for r in got.collect()) == [1, 2, 4, 5, 6, 7]
    assert {r.book: r.n_late for r in release.late_counts().collect()} == {"B": 1}
    want = adm.admit_ticks(ticks.filter("seq <> 3"), scope).select(*ADMITTED_COLUMNS)
    assert _same(got.select(*ADMITTED_COLUMNS), want)


def test_history_upsert_equals_recent_history(spark, small):
    assert _same(streams.history_table_upsert(spark, small), admission.recent_history(spark, small))


def test_topic_consume_reads_each_record_once(spark, small):
    got = streams.rate_topic_consume(spark, small)
    want = read_table(spark, small, "rate_topic").select(*got.columns)
    assert _same(got, want)


def test_feed_ingest_streams_equal_batch(spark, small):
    for stream_job, batch_job in ((streams.line_feed_ingest_stream, feeds.line_feed_ingest),
                                  (streams.json_feed_ingest_stream, feeds.json_feed_ingest)):
        assert _same(stream_job(spark, small), batch_job(spark, small))
