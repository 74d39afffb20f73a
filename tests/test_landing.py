"""The tick table reads new files only, once, also after a stop or at the same time as another run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quorate.plans import feeds
from quorate.sources import landing

LINES = "seq bigint, book string, platform string, value string, arrival_ms bigint"


def _line(seq: int, bid: str = "1.0", name: str = "USDTRY") -> tuple:
    # Made-up feed messages.
    return seq, f"B{seq % 3}", "A", f"{name}|22:number:{bid}|25:number:2.0|5:timestamp:2026-03-02T10:00:00Z", seq * 10


@pytest.fixture
def folder(spark, tmp_path):
    """A folder with an empty JSON feed, and a function that lands more lines in it."""
    polls = "seq bigint, book string, platform string, requested string, body string, arrival_ms bigint"
    spark.createDataFrame([], polls).write.parquet(f"{tmp_path}/feed_responses.parquet")

    def add(*rows: tuple) -> None:
        spark.createDataFrame(list(rows), LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_lines.parquet")

    return str(tmp_path), add


def _seqs(table) -> list[int]:
    return sorted(r.seq for r in table.ticks().select("seq").collect())


def test_only_new_files_are_read(spark, folder, monkeypatch):
    where, add = folder
    add(_line(1), _line(2), _line(2), _line(3, "x"))
    root = f"{where}/table"
    assert _seqs(feeds.land_feeds(spark, where, root)) == [1, 2]
    read = []
    parse = feeds.parse_line_feed
    monkeypatch.setattr(feeds, "parse_line_feed", lambda lines, keep_raw: (read.append(lines.count()), parse(lines, keep_raw))[1])
    assert _seqs(feeds.land_feeds(spark, where, root)) == [1, 2] and read == []
    add(_line(5), _line(2), _line(3, "x"))  # two of them delivered before
    table = feeds.land_feeds(spark, where, root)
    assert _seqs(table) == [1, 2, 5] and read == [3]
    assert [(r.seq, r.reason) for r in table.rejects().collect()] == [(3, "bad_bid")]
    assert all("22:number:x" in r.raw for r in table.rejects().collect())


def test_a_stop_before_the_commit_repeats_nothing(spark, folder, monkeypatch):
    where, add = folder
    root = f"{where}/table"
    add(_line(1))
    feeds.land_feeds(spark, where, root)
    add(_line(2))
    with monkeypatch.context() as stopped:
        stopped.setattr(landing.TickTable, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feeds.land_feeds(spark, where, root)
    assert _seqs(landing.TickTable(spark, root)) == [1]
    assert _seqs(feeds.land_feeds(spark, where, root)) == [1, 2]


def test_of_two_runs_at_once_one_counts(spark, folder, monkeypatch):
    where, add = folder
    root = f"{where}/table"
    add(_line(1))
    commit = landing.TickTable._commit

    def late(table, row):
        monkeypatch.setattr(landing.TickTable, "_commit", commit)
        feeds.land_feeds(spark, where, root)  # another run that ends first
        commit(table, row)

    monkeypatch.setattr(landing.TickTable, "_commit", late)
    assert _seqs(feeds.land_feeds(spark, where, root)) == [1]
    add(_line(2))
    assert _seqs(feeds.land_feeds(spark, where, root)) == [1, 2]


def test_a_changed_file_begins_the_table_anew(spark, folder):
    where, add = folder
    root = f"{where}/table"
    add(_line(1), _line(2))
    feeds.land_feeds(spark, where, root)
    spark.createDataFrame([_line(7), _line(8)], LINES).write.mode("overwrite").parquet(f"{where}/feed_lines.parquet")
    assert _seqs(feeds.land_feeds(spark, where, root)) == [7, 8]


def test_subscriptions_apply_when_the_table_is_read(spark, folder):
    where, add = folder
    add(_line(1), _line(2, name="EURUSD"), _line(3, "x"))
    for rates, kept in ((["USDTRY"], [1]), (["EURUSD", "USDTRY"], [1, 2])):
        row = spark.createDataFrame([("A", 0, "line", rates)], "platform string, feed_position int, feed_kind string, rates array<string>")
        row.write.mode("overwrite").parquet(f"{where}/subscriptions.parquet")
        assert sorted(r.seq for r in feeds.feed_tick_landing(spark, where).collect()) == kept
        refused = feeds.feed_quarantine(spark, where).groupBy("reason").agg(F.count("*")).collect()
        assert dict(map(tuple, refused)) == {"bad_bid": 1} | ({"unsubscribed": 1} if len(kept) == 1 else {})


def test_each_message_is_parsed_once(spark, folder, monkeypatch):
    where, add = folder
    add(_line(1), _line(2), _line(3, "x"))
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        parsed.add(1)
        return text

    parse = feeds.parse_line_feed
    seen = counted.asNondeterministic()  # so that it runs once whenever a row is read
    monkeypatch.setattr(feeds, "parse_line_feed", lambda lines, keep_raw: parse(lines.withColumn("value", seen("value")), keep_raw))
    table = feeds.land_feeds(spark, where, f"{where}/table")
    assert _seqs(table) == [1, 2] and table.rejects().count() == 1
    assert parsed.value == 3
