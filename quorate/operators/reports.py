"""Monitoring reports over admission labels and landed ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators import admission as adm
from quorate.operators.joins import broadcast_if_small
from quorate.operators.segments import gap_chunks
from quorate.schemas import ADMITTED_COLUMNS, SERIES_KEYS
from quorate.settings import DEFAULTS

HOUR_MS = 3_600_000


def _count_status(status: str) -> F.Column:
    return F.count_if(F.col("status") == status).cast("bigint")


def admission_summary(admitted: DataFrame) -> DataFrame:
    """FIRST, UPDATE and REJECTED counts per series."""
    return admitted.groupBy(*SERIES_KEYS).agg(
        _count_status(adm.FIRST).alias("n_first"),
        _count_status(adm.UPDATE).alias("n_update"),
        _count_status(adm.REJECTED).alias("n_rejected"),
        F.count("*").alias("total"),
    )


def blocked_series_episodes(
    admitted: DataFrame, min_run: int = 3, ttl_ms: int = DEFAULTS.ttl_ms, chunk_rows: int = DEFAULTS.chunk_rows
) -> DataFrame:
    """Maximal runs of at least ``min_run`` consecutive REJECTED ticks per series.

    A run never crosses an idle gap longer than the expiry (the tick after one is
    FIRST).  Each rejected tick belongs to the run named by the last accepted tick
    at or before it, and the run ends at the first accepted tick after it.  Both
    are found per chunk of bounded size, carried across chunks through the small
    chunk table, and completed with windows inside one chunk, so a hot series is
    never sorted in one task.  ``ended_by`` is the status of the tick after the
    run, FIRST when an idle gap follows it, or null when the run ends the series.
    """
    ticks = admitted.select("seq", *SERIES_KEYS, "arrival_ms", "status")
    rows, chunks, multi = gap_chunks(ticks, SERIES_KEYS, "arrival_ms", ttl_ms, chunk_rows, with_last_segment=True)
    unit = [*SERIES_KEYS, "segment", "chunk"]
    ok = F.col("status") != adm.REJECTED
    at = F.struct("arrival_ms", "seq")
    after = F.struct("arrival_ms", "seq", "status")
    if multi:
        per_chunk = rows.groupBy(*unit).agg(
            F.max(F.when(ok, at)).alias("_last_ok"), F.min(F.when(ok, after)).alias("_first_ok")
        )
        in_segment = Window.partitionBy(*SERIES_KEYS, "segment").orderBy("chunk")
        carries = (
            chunks.select(*unit)
            .join(per_chunk, unit, "left")
            .select(
                *unit,
                F.max("_last_ok").over(in_segment.rowsBetween(Window.unboundedPreceding, -1)).alias("_anchor_in"),
                F.min("_first_ok").over(in_segment.rowsBetween(1, Window.unboundedFollowing)).alias("_next_in"),
            )
        )
        rows = rows.join(broadcast_if_small(carries), unit)
    else:
        # Every segment is one chunk: nothing is carried in from a neighbour.
        rows = rows.withColumn("_anchor_in", F.lit(None).cast("struct<arrival_ms:bigint,seq:bigint>")).withColumn(
            "_next_in", F.lit(None).cast("struct<arrival_ms:bigint,seq:bigint,status:string>")
        )
    in_chunk = Window.partitionBy(*unit).orderBy("arrival_ms", "seq")
    marked = (
        rows.withColumn(
            "_anchor",
            F.coalesce(
                F.max(F.when(ok, at)).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)), F.col("_anchor_in")
            ),
        )
        .withColumn(
            "_next",
            F.coalesce(
                F.min(F.when(ok, after)).over(in_chunk.rowsBetween(1, Window.unboundedFollowing)), F.col("_next_in")
            ),
        )
        .filter(~ok)
    )
    runs = marked.groupBy(*SERIES_KEYS, "segment", "_anchor").agg(
        F.min(at).alias("_lo"),
        F.max(F.struct("arrival_ms", "seq", "_next", "last_segment")).alias("_hi"),
        F.count("*").alias("n_rejected"),
    ).filter(F.col("n_rejected") >= min_run)
    ended_by = F.coalesce(
        F.col("_hi._next.status"),
        F.when(F.col("segment") < F.col("_hi.last_segment"), F.lit(adm.FIRST)),
    )
    return runs.select(
        *SERIES_KEYS,
        F.col("_lo.seq").alias("first_seq"), F.col("_hi.seq").alias("last_seq"),
        "n_rejected",
        F.col("_lo.arrival_ms").alias("start_ms"), F.col("_hi.arrival_ms").alias("end_ms"),
        ended_by.alias("ended_by"),
    )


def jump_threshold_sweep(
    ticks: DataFrame, scope: DataFrame, thresholds: Sequence[float], ttl_ms: int = DEFAULTS.ttl_ms,
    chunk_rows: int = DEFAULTS.chunk_rows,
) -> DataFrame:
    """Admission rerun for every threshold, in one fold that reads each series once.

    Every in-scope jump threshold is replaced by the candidate value; series out of
    scope stay out of scope.  Counts are summed over books.
    """
    counts = adm.sweep_counts(adm.with_jump_scope(ticks, scope), thresholds, ttl_ms, chunk_rows)
    return counts.groupBy(F.col("threshold").alias("max_jump"), "platform", "rate_name").agg(
        *[F.sum(c).alias(c) for c in ("n_first", "n_update", "n_rejected")]
    )


def stale_quotes(accepted: DataFrame, limit_ms: int = 5_000) -> DataFrame:
    """Series with accepted ticks whose quote time lags arrival by more than ``limit_ms``."""
    lag = F.col("arrival_ms") - F.col("ts_ms")
    return accepted.filter(lag > limit_ms).groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_stale"), F.max(lag).alias("max_lag_ms")
    )


def tick_counts_by_hour(admitted: DataFrame) -> DataFrame:
    """Hourly (UTC) accepted and rejected tick counts per platform and instrument."""
    hour = F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(HOUR_MS))
    return admitted.groupBy(hour.alias("hour_ms"), "platform", "rate_name").agg(
        F.count_if(F.col("status").isin(adm.FIRST, adm.UPDATE)).cast("bigint").alias("n_accepted"),
        _count_status(adm.REJECTED).alias("n_rejected"),
    )


def crossed_quotes(ticks: DataFrame) -> DataFrame:
    """Per platform and instrument: ticks, crossed quotes (ask < bid) and non-positive prices.

    Comparisons follow IEEE rules, so a NaN price is never crossed nor non-positive
    (Spark orders NaN above every number, hence the explicit guard on ``<``).
    """
    nan = F.isnan("bid") | F.isnan("ask")
    crossed = ~nan & (F.col("ask") < F.col("bid"))
    nonpos = (F.col("bid") <= 0) | (F.col("ask") <= 0)
    return ticks.groupBy("platform", "rate_name").agg(
        F.count("*").alias("n_ticks"),
        F.count_if(crossed).cast("bigint").alias("n_crossed"),
        F.count_if(nonpos).cast("bigint").alias("n_nonpositive"),
    )


__all__ = [
    "admission_summary", "blocked_series_episodes", "jump_threshold_sweep", "stale_quotes",
    "tick_counts_by_hour", "crossed_quotes", "ADMITTED_COLUMNS",
]
