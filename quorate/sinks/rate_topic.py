"""Rate topic records: key = rate name, value = ``NAME|BID|ASK|UTC-TIME``, and their delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorate.functions.names import six_decimals
from quorate.functions.time import utc_iso_text
from quorate.session import read_if_written

#: What tells one record from another; ``cycle_ms`` is the time of the rate.
RECORD_KEYS = ["book", "cycle_ms", "key"]


def record_value(rate_name: Column, bid: Column, ask: Column, sent_ms: Column) -> Column:
    """``NAME|BID|ASK|TIME`` with six-decimal prices and a trimmed-fraction UTC time."""
    return F.concat_ws("|", rate_name, six_decimals(bid), six_decimals(ask), utc_iso_text(sent_ms))


def topic_records(rates: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """One keyed record per rate row; ``time_col`` is the send time."""
    return rates.select(
        *keys, F.col("rate_name").alias("key"),
        record_value(F.col("rate_name"), F.col("bid"), F.col("ask"), F.col(time_col)).alias("value"),
    )


def _between(frame: DataFrame, first: int | None, last: int | None) -> DataFrame:
    return frame.filter(F.col("cycle_ms").between(first, last)).select(*RECORD_KEYS).distinct()


def write_records(records: DataFrame, topic: str) -> None:
    """Append records to the topic, a folder of Parquet files."""
    records.write.mode("append").parquet(topic)


def acknowledge(sent: DataFrame, acks: str) -> None:
    """Append the keys of ``sent`` to the acknowledgements."""
    sent.select(*RECORD_KEYS).write.mode("append").parquet(acks)


def deliver(records: DataFrame, topic: str, acks: str) -> None:
    """Write every record that was not acknowledged yet to the topic, then acknowledge it.

    After a stop between the two, the next call finds the records in the topic and only
    acknowledges them.  So nothing is sent twice or lost, however often it runs.  Only the part of the
    topic that ``records`` span in time is read.
    """
    first, last = records.agg(F.min("cycle_ms"), F.max("cycle_ms")).first()
    if first is None:
        return
    spark, keys = records.sparkSession, records.select(*RECORD_KEYS).schema
    sent = _between(read_if_written(spark, topic, records.schema), first, last)
    write_records(records.join(sent, RECORD_KEYS, "left_anti"), topic)
    # What the topic holds by now, and has no acknowledgement, was sent just now or before a stop.
    sent = _between(read_if_written(spark, topic, records.schema), first, last)
    acked = _between(read_if_written(spark, acks, keys), first, last)
    acknowledge(sent.join(acked, RECORD_KEYS, "left_anti"), acks)
