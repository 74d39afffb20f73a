"""Retention views of accepted ticks: idle sessions and the bounded recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.segments import gap_segments
from quorate.schemas import SERIES_KEYS
from quorate.settings import DEFAULTS


def _as_of(rows: DataFrame, as_of: int | None) -> int | None:
    if as_of is not None:
        return as_of
    return rows.agg(F.max("arrival_ms")).first()[0]


def idle_expiry(accepted: DataFrame, ttl_ms: int = DEFAULTS.ttl_ms, as_of: int | None = None) -> DataFrame:
    """Split each series' accepted ticks into sessions at idle gaps longer than ``ttl_ms``.

    ``session`` starts at 1 and grows at each gap; ``is_live`` marks the rows of a
    series' last session when that session ended at most ``ttl_ms`` before
    ``as_of`` (default: the newest arrival in the input).  The whole history of a
    series expires together, as the store expires a key.
    """
    as_of = _as_of(accepted, as_of)
    seg = gap_segments(accepted, SERIES_KEYS, "arrival_ms", ttl_ms, with_sessions=True)
    live = (F.col("session") == F.col("n_sessions")) & (F.lit(as_of) - F.col("key_last") <= ttl_ms)
    return seg.select(
        "seq", *SERIES_KEYS, "arrival_ms", F.col("session").cast("int").alias("session"),
        F.coalesce(live, F.lit(False)).alias("is_live"),
        *[c for c in accepted.columns if c in ("bid", "ask", "ts_ms")],
    )


def recent_history(
    accepted: DataFrame, n: int = DEFAULTS.history, ttl_ms: int = DEFAULTS.ttl_ms, as_of: int | None = None
) -> DataFrame:
    """The last ``n`` accepted ticks of each live series, position 0 the newest arrival.

    The per-series top-n is planned as a window group limit, so each partition
    keeps only its own top rows before the shuffle.
    """
    live = idle_expiry(accepted, ttl_ms, as_of).filter(F.col("is_live"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("arrival_ms").desc(), F.col("seq").desc())
    ranked = live.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return ranked.select(
        *SERIES_KEYS, (F.col("_rn") - 1).cast("int").alias("position"),
        "seq", "bid", "ask", "ts_ms", "arrival_ms",
    )


def series_gap_sessions(sessions: DataFrame) -> DataFrame:
    """Per series: how many idle-separated sessions, and the longest one in ms."""
    per_session = sessions.groupBy(*SERIES_KEYS, "session").agg(
        (F.max("arrival_ms") - F.min("arrival_ms")).alias("_span")
    )
    return per_session.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_sessions"), F.max("_span").alias("max_session_ms")
    )
