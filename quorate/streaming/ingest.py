"""Feed ingestion as a stream: landed messages to a ticks table and a quarantine.

Both outputs are written per micro-batch under ``b=<batch id>``, so a batch
replayed after a restart rewrites its own folders and nothing is lost or
repeated; deliveries repeated across batches are dropped by the stream's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.schemas import INGEST_COLUMNS, TICK_COLUMNS
from quorate.sources.json_feed import parse_json_feed
from quorate.sources.line_feed import parse_line_feed

LINE_SCHEMA = "seq bigint, book string, platform string, value string, arrival_ms bigint"
JSON_SCHEMA = "seq bigint, book string, platform string, requested string, body string, arrival_ms bigint"
QUARANTINE_COLUMNS = ["seq", "book", "platform", "arrival_ms", "raw", "reason"]


def write_ingest_batch(parsed: DataFrame, out_root: str, batch_id: int) -> None:
    """Accepted ticks to ``ticks/``, rejects with raw text and reason to ``quarantine/``."""
    parsed = parsed.cache()
    parsed.filter(F.col("accepted")).select(*TICK_COLUMNS).write.mode("overwrite").parquet(
        f"{out_root}/ticks/b={batch_id}"
    )
    parsed.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        f"{out_root}/quarantine/b={batch_id}"
    )
    parsed.unpersist()


def ingest_stream(spark: SparkSession, landed: str, out_root: str, kind: str = "line") -> None:
    """Ingest what has landed under ``landed`` (Parquet) since the checkpoint, then stop."""
    if kind == "line":
        parsed = parse_line_feed(spark.readStream.schema(LINE_SCHEMA).parquet(landed), keep_raw=True)
    elif kind == "json":
        parsed = parse_json_feed(spark.readStream.schema(JSON_SCHEMA).parquet(landed), keep_raw=True)
    else:
        raise ValueError(f"unknown feed kind {kind!r}")
    q = (
        parsed.writeStream.foreachBatch(lambda df, bid: write_ingest_batch(df, out_root, bid))
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Accepted and rejected rows written so far, in the ingest columns (raw text kept)."""
    ticks = spark.read.schema(", ".join([
        "book string", "platform string", "rate_name string", "bid double", "ask double", "ts_ms bigint",
        "arrival_ms bigint", "seq bigint"])).parquet(f"{out_root}/ticks")
    rejects = spark.read.schema(
        "seq bigint, book string, platform string, arrival_ms bigint, raw string, reason string"
    ).parquet(f"{out_root}/quarantine")
    acc = ticks.select(*TICK_COLUMNS).withColumn("accepted", F.lit(True)).withColumn(
        "reason", F.lit(None).cast("string"))
    rej = rejects.select(
        "seq", "book", "platform", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("rate_name", "string"), ("bid", "double"), ("ask", "double"), ("ts_ms", "bigint"))],
        "arrival_ms", F.lit(False).alias("accepted"), "reason",
    )
    return acc.unionByName(rej).select(*INGEST_COLUMNS)
