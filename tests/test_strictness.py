"""Inputs that landed tables rarely hold: broken JSON, nested messages, rows that land between two calls."""

from quorate.functions.text import is_json_object, json_map
from quorate.operators.pricing import cross_rates
from quorate.plans.feeds import feed_tick_landing


def test_only_one_json_object_counts(spark):
    texts = ['{"a":1}', ' {"a":"x"} ', "{}", '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} text }', "{'a':1}", '{"a":NaN}', "[1]", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(1)
    found = rows.select("i", is_json_object(rows.text, json_map(rows.text)).alias("ok")).collect()
    assert [r.i for r in found if r.ok] == [0, 1, 2]


def test_an_anchor_outside_the_universe_still_prices(spark):
    quotes = spark.createDataFrame([(1, "USDTRY", 40.0, 41.0), (1, "EURUSD", 2.0, 3.0)], "u int, rate_name string, bid double, ask double")
    universe = spark.createDataFrame([("EURUSD", 0)], "rate_name string, position int")
    assert [(r.bid, r.ask) for r in cross_rates(quotes, ["u"], universe, "USDTRY").collect()] == [(80.0, 123.0)]


def test_later_rows_are_seen(spark, small, tmp_path):
    for name in ("feed_lines", "feed_responses", "subscriptions"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = feed_tick_landing(spark, str(tmp_path)).count()
    more = spark.read.parquet(f"{small}/feed_lines.parquet").selectExpr("seq + 1000000000 as seq", "* except (seq)")
    more.select(*spark.read.parquet(f"{small}/feed_lines.parquet").columns).write.mode("append").parquet(f"{tmp_path}/feed_lines.parquet")
    assert feed_tick_landing(spark, str(tmp_path)).count() > before
