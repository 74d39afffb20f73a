"""JSON feed ingestion: polled ``{"rateName","bid","ask","timestamp"}`` answers to ticks.

The HTTP status of an answer is never known, so error bodies fail on the name
test.  Prices never reject: a missing, null or non-numeric price reads as 0.0.
A bad or non-text timestamp rejects, unlike the line feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.functions.text import decimal_or_null, is_json_object, json_map, one_per_key
from quorate.functions.time import iso_instant_ms
from quorate.schemas import INGEST_COLUMNS

BAD_JSON = "bad_json"
NAME_MISMATCH = "name_mismatch"
BAD_TIMESTAMP = "bad_timestamp"


def _price(text):
    return F.coalesce(decimal_or_null(text), F.lit(0.0))


def parse_json_feed(responses: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse landed answers (``seq, book, platform, requested, body, arrival_ms``) into ingest rows.

    With ``keep_raw`` the body of rejected answers is kept as ``raw`` for the quarantine.
    """
    # Each value that is read twice is a column of its own, so that it is computed once.
    parsed = responses.select(
        "seq", "book", "platform", "requested", "arrival_ms", F.col("body").alias("raw"), json_map(F.col("body")).alias("_m"),
    ).withColumns({
        "_obj": is_json_object(F.col("raw"), F.col("_m")), "_name": F.col("_m")["rateName"], "_time": F.col("_m")["timestamp"],
        "_bid": F.trim(F.col("_m")["bid"]), "_ask": F.trim(F.col("_m")["ask"]),
    }).withColumn("_ts", iso_instant_ms(F.col("_time")))
    name, ts = F.col("_name"), F.col("_ts")
    reason = (
        F.when(~F.col("_obj"), F.lit(BAD_JSON))
        .when(name.isNull() | (name != F.col("requested")), F.lit(NAME_MISMATCH))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
    )
    out = parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    # Repeats are copies, so they are equal after parsing too, and only narrow rows are compared.
    narrow = out.select(
        "seq", "book", "platform",
        F.when(ok, F.col("requested")).alias("rate_name"),
        F.when(ok, _price(F.col("_bid"))).alias("bid"),
        F.when(ok, _price(F.col("_ask"))).alias("ask"),
        F.when(ok, ts).alias("ts_ms"),
        "arrival_ms", "accepted", "reason", *([F.when(~ok, F.col("raw")).alias("raw")] if keep_raw else []),
    )
    return one_per_key(narrow, ["seq"]).select(*INGEST_COLUMNS, *(["raw"] if keep_raw else []))
