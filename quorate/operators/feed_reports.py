"""Reports over landed feed traffic: rejects, lateness, redelivery, latency and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.functions.time import utc_date
from quorate.operators.lateness import late_flags


def reject_summary(ingested: DataFrame, source: str) -> DataFrame:
    """Rejected messages per (source, platform, reason, UTC day of arrival)."""
    return ingested.filter(~F.col("accepted")).groupBy(
        F.lit(source).alias("source"), "platform", "reason", utc_date(F.col("arrival_ms")).alias("day")
    ).agg(F.count("*").alias("n_rejected"))


def late_arrivals(deliveries: DataFrame, lateness_ms: int) -> DataFrame:
    """Per (book, source): deliveries behind the arrival watermark and the largest shortfall.

    ``deliveries`` holds ``book, source, seq, arrival_ms`` of every feed, once per seq.
    """
    flagged = late_flags(deliveries, lateness_ms).filter(F.col("is_late"))
    return flagged.groupBy("book", "source").agg(
        F.count("*").alias("n_late"), F.max("delay_ms").alias("max_delay_ms")
    )


def duplicate_deliveries(landed: DataFrame, source: str) -> DataFrame:
    """Every seq delivered more than once, with its number of copies."""
    return landed.groupBy(F.lit(source).alias("source"), "seq").agg(F.count("*").alias("copies")).filter(
        F.col("copies") > 1
    )


def latency_stats(ticks: DataFrame) -> DataFrame:
    """Exact latency summary (arrival minus quote time) per platform and instrument.

    The median is the lower middle value.  It is found from a histogram of
    distinct latencies per group, built with partial aggregation, so a hot group
    never sorts its raw rows in one task.
    """
    lat = (F.col("arrival_ms") - F.col("ts_ms")).alias("latency")
    hist = ticks.select("platform", "rate_name", lat).groupBy("platform", "rate_name", "latency").agg(
        F.count("*").alias("_c")
    )
    w = Window.partitionBy("platform", "rate_name")
    cum = hist.withColumn("_cum", F.sum("_c").over(w.orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_n", F.sum("_c").over(w))
    median = cum.filter(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy("platform", "rate_name").agg(
        F.min("latency").alias("median_ms")
    )
    stats = hist.groupBy("platform", "rate_name").agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.min("latency").alias("min_ms"),
        F.max("latency").alias("max_ms"),
        (F.sum(F.col("latency") * F.col("_c")) / F.sum("_c")).cast("double").alias("mean_ms"),
    )
    return stats.join(median, ["platform", "rate_name"]).select(
        "platform", "rate_name", "n", "min_ms", "max_ms", "mean_ms", "median_ms"
    )


def latency_quantiles_approx(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 latency per platform from a mergeable quantile sketch.

    The sketch's rank error is at most 1/``accuracy`` of the rows, and every
    returned value is a latency present in the data.
    """
    lat = F.col("arrival_ms") - F.col("ts_ms")
    q = ticks.groupBy("platform").agg(F.percentile_approx(lat, [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(
        "platform", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")
    )


def distinct_books_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct books per UTC day of arrival (HyperLogLog++, relative error ``rsd``)."""
    return lines.groupBy(utc_date(F.col("arrival_ms")).alias("day")).agg(
        F.approx_count_distinct("book", rsd).alias("n_books")
    )


def heavy_books(traffic: DataFrame, share: float = 0.05) -> DataFrame:
    """Books carrying at least ``share`` of all rows, with their row counts.

    Counting is a partial-then-final aggregation per book, so its cost is one
    scan and a shuffle of one row per book and task; the counts are exact, which
    is within any stated error.
    """
    per_book = traffic.groupBy("book").agg(F.count("*").alias("n_rows"))
    total = per_book.agg(F.sum("n_rows")).first()[0] or 0
    return per_book.filter(F.col("n_rows") >= F.lit(share * total))
