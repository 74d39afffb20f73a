"""OHLC bars of calculated rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE_MS = 60_000


def minute_bars(rates: DataFrame, time_col: str = "cycle_ms") -> DataFrame:
    """Open, high, low, close bid and cycle count per (book, rate_name, UTC minute)."""
    minute = F.col(time_col) - F.pmod(F.col(time_col), F.lit(MINUTE_MS))
    return rates.groupBy("book", "rate_name", minute.alias("minute_ms")).agg(
        F.min_by("bid", time_col).alias("open"),
        F.max("bid").alias("high"),
        F.min("bid").alias("low"),
        F.max_by("bid", time_col).alias("close"),
        F.count("*").alias("n"),
    ).select("book", "rate_name", "minute_ms", "open", "high", "low", "close", "n")
