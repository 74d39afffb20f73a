"""Feed monitoring jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators import feed_reports
from quorate.operators.reports import crossed_quotes
from quorate.plans.feeds import feed_tick_landing, json_feed_ingest, line_feed_ingest
from quorate.session import read_table
from quorate.settings import DEFAULTS
from quorate.plans.feeds import JSON_INGEST_CTE, LINE_INGEST_CTE, TICKS_CTE


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.reject_summary(line_feed_ingest(spark, folder), "line").unionByName(
        feed_reports.reject_summary(json_feed_ingest(spark, folder), "json")
    )


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of both feeds once per seq: book, source, seq, arrival_ms."""
    lines = read_table(spark, folder, "feed_lines").select("book", F.lit("line").alias("source"), "seq", "arrival_ms")
    polls = read_table(spark, folder, "feed_responses").select(
        "book", F.lit("json").alias("source"), "seq", "arrival_ms"
    )
    return lines.unionByName(polls).distinct()


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.late_arrivals(deliveries(spark, folder), DEFAULTS.lateness_ms)


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.duplicate_deliveries(read_table(spark, folder, "feed_lines"), "line").unionByName(
        feed_reports.duplicate_deliveries(read_table(spark, folder, "feed_responses"), "json")
    )


def quote_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.latency_stats(feed_tick_landing(spark, folder))


def quote_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.latency_quantiles_approx(feed_tick_landing(spark, folder))


def distinct_books_approx(spark: SparkSession, folder: str) -> DataFrame:
    return feed_reports.distinct_books_approx(read_table(spark, folder, "feed_lines"))


def crossed_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    return crossed_quotes(feed_tick_landing(spark, folder))


def heavy_books_approx(spark: SparkSession, folder: str) -> DataFrame:
    traffic = read_table(spark, folder, "feed_lines").select("book").unionByName(
        read_table(spark, folder, "feed_responses").select("book")
    )
    return feed_reports.heavy_books(traffic)


def tick_stream_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Late ticks per book that the tick streams drop: the side output of the stream jobs, in batch."""
    from quorate.operators.lateness import late_flags

    flagged = late_flags(feed_tick_landing(spark, folder), DEFAULTS.lateness_ms)
    return flagged.filter(F.col("is_late")).groupBy("book").agg(
        F.count("*").alias("n_late"), F.max("delay_ms").alias("max_delay_ms")
    )


# DuckDB statements of what these jobs return, over the landed tables as views named after them.

FEED_REJECT_SUMMARY_SQL = f"""WITH {LINE_INGEST_CTE}, {JSON_INGEST_CTE}
SELECT 'line' AS source, platform, reason, CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS day,
       count(*) AS n_rejected
FROM line_ingest WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'json', platform, reason, CAST(make_timestamp(arrival_ms * 1000) AS DATE), count(*)
FROM json_ingest WHERE reason IS NOT NULL GROUP BY ALL"""

QUOTE_LATENCY_STATS_SQL = f"""WITH {TICKS_CTE}
SELECT platform, rate_name, count(*) AS n, min(arrival_ms - ts_ms) AS min_ms, max(arrival_ms - ts_ms) AS max_ms,
       avg(arrival_ms - ts_ms) AS mean_ms, quantile_disc(arrival_ms - ts_ms, 0.5) AS median_ms
FROM landed GROUP BY platform, rate_name"""

CROSSED_QUOTE_REPORT_SQL = f"""WITH {TICKS_CTE}
SELECT platform, rate_name, count(*) AS n_ticks,
       count(*) FILTER (WHERE NOT isnan(bid) AND NOT isnan(ask) AND ask < bid) AS n_crossed,
       count(*) FILTER (WHERE (NOT isnan(bid) AND bid <= 0) OR (NOT isnan(ask) AND ask <= 0)) AS n_nonpositive
FROM landed GROUP BY platform, rate_name"""

DUPLICATE_DELIVERY_REPORT_SQL = """SELECT 'line' AS source, seq, count(*) AS copies FROM feed_lines GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'json', seq, count(*) FROM feed_responses GROUP BY seq HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT seq, any_value(book) AS book, any_value(source) AS source, any_value(arrival_ms) AS arrival_ms FROM (
    SELECT seq, book, 'line' AS source, arrival_ms FROM feed_lines
    UNION ALL SELECT seq, book, 'json', arrival_ms FROM feed_responses) GROUP BY seq
), p AS (
  SELECT *, max(arrival_ms) OVER (PARTITION BY book ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM d
)
SELECT book, source, count(*) AS n_late, max(prior - arrival_ms) AS max_delay_ms
FROM p WHERE prior - arrival_ms > 60000 GROUP BY book, source"""

HEAVY_BOOKS_APPROX_SQL = """WITH t AS (SELECT book FROM feed_lines UNION ALL SELECT book FROM feed_responses),
c AS (SELECT book, count(*) AS n_rows FROM t GROUP BY book)
SELECT book, n_rows FROM c WHERE n_rows >= 0.05 * (SELECT sum(n_rows) FROM c)"""
