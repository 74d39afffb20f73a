"""Reports over shipped service log events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.functions.time import utc_date


def index_routing(events: DataFrame) -> DataFrame:
    """Events and decode errors each daily per-service index receives; events without an index have a row of their own."""
    return events.groupBy("index").agg(
        F.count("*").alias("n_events"), F.count("error").alias("n_errors")
    )


def error_counts(events: DataFrame) -> DataFrame:
    """Shipped events per service, UTC day and final level (a null level is its own group)."""
    return events.filter(F.col("time_ms").isNotNull()).groupBy(
        "service", utc_date(F.col("time_ms")).alias("day"), "level"
    ).agg(F.count("*").alias("n_events"))


def top_error_loggers(events: DataFrame, k: int = 5, levels: tuple[str, ...] = ("ERROR", "FATAL")) -> DataFrame:
    """The ``k`` loggers with most ERROR or FATAL events per service; ties by logger name."""
    counts = events.filter(F.col("level").isin(*levels) & F.col("logger").isNotNull()).groupBy(
        "service", "logger"
    ).agg(F.count("*").alias("n_events"))
    w = Window.partitionBy("service").orderBy(F.col("n_events").desc(), F.col("logger").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "service", F.col("rank").cast("int").alias("rank"), "logger", "n_events"
    )


def decode_failures(events: DataFrame) -> DataFrame:
    """Undecodable lines per file, with the first failing line number."""
    return events.filter(F.col("error").isNotNull()).groupBy("path").agg(
        F.count("*").alias("n_failed"), F.min("line_no").alias("first_line_no")
    )
