"""Line feed ingestion: ``NAME|tag:type:BID|tag:type:ASK|tag:type:ISO-TIME`` messages to ticks.

Malformed messages are not dropped silently: every kept delivery yields one row,
accepted with parsed values or rejected with a reason, so losses can be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.functions.text import decimal_or_null, one_per_key, pipe_fields, third_colon_part
from quorate.functions.time import iso_instant_ms
from quorate.schemas import INGEST_COLUMNS

# Reasons a line is rejected, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_BID = "bad_bid"
BAD_ASK = "bad_ask"
EMPTY_NAME = "empty_name"


def parse_line_feed(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse landed lines (``seq, book, platform, value, arrival_ms``) into ingest rows.

    A value without '|' is a heartbeat or command echo and yields no row.  Fields
    are positional; tags are never checked.  A missing or unreadable time keeps
    the tick with ``ts_ms = arrival_ms``.  Repeated deliveries of one seq count once.
    With ``keep_raw`` the text of rejected messages is kept as ``raw`` for the quarantine.
    """
    # Each split and each parsed value is a column of its own, so that what reads it twice computes it once.
    msgs = lines.filter(F.col("value").contains("|")).withColumn("_fields", pipe_fields(F.col("value")))
    texts = msgs.select(
        "seq", "book", "platform", "arrival_ms", F.col("value").alias("raw"),
        F.size("_fields").alias("_n"),
        F.get("_fields", 0).alias("_name"),
        *[third_colon_part(F.get("_fields", i)).alias(c) for i, c in enumerate(("_bid", "_ask", "_ts"), 1)],
    )
    parsed = texts.withColumns({
        "_bid": decimal_or_null(F.col("_bid")), "_ask": decimal_or_null(F.col("_ask")), "_ts": iso_instant_ms(F.col("_ts")),
    })
    reason = (
        F.when(F.col("_n") < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_bid").isNull(), F.lit(BAD_BID))
        .when(F.col("_ask").isNull(), F.lit(BAD_ASK))
        .when(F.col("_name") == "", F.lit(EMPTY_NAME))
    )
    out = parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    # Repeats are copies, so they are equal after parsing too, and only narrow rows are compared.
    narrow = out.select(
        "seq", "book", "platform",
        F.when(ok, F.col("_name")).alias("rate_name"),
        F.when(ok, F.col("_bid")).alias("bid"),
        F.when(ok, F.col("_ask")).alias("ask"),
        F.when(ok, F.coalesce(F.col("_ts"), F.col("arrival_ms"))).alias("ts_ms"),
        "arrival_ms", "accepted", "reason", *([F.when(~ok, F.col("raw")).alias("raw")] if keep_raw else []),
    )
    return one_per_key(narrow, ["seq"]).select(*INGEST_COLUMNS, *(["raw"] if keep_raw else []))
