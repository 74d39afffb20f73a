"""Independent segments of ordered keyed data, split at idle gaps.

Both sequential folds (admission and exact cycles) forget everything after a long
enough idle gap.  Splitting each key at such gaps lets one hot key spread over
many tasks, while the state a fold carries never crosses a segment boundary.

The gaps are found without sorting a whole key in one task: rows are bucketed by
time in buckets one gap wide, each (key, bucket) is reduced to its first and last
time with partial aggregation, and only that small bucket table is scanned in
order.  Two rows in one bucket are never a gap apart, so a segment always starts
at the first row of a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from quorate.session import cut_lineage


def gap_segments(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, with_sessions: bool = False
) -> DataFrame:
    """Add ``segment``: the bucket number where the row's run of gap-free activity began.

    A new segment starts at a row whose time exceeds the previous row's time (of
    the same key) by more than ``gap_ms``.  With ``with_sessions`` the rows also
    get ``session`` (1-based ordinal of the segment within its key),
    ``n_sessions`` (segments of the key) and ``key_last`` (the key's last time).
    """
    width = max(int(gap_ms), 1)
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(width)))
    stats = bucketed.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    w = Window.partitionBy(*keys).orderBy("_bucket")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    prev_bucket = F.lag("_bucket").over(w)
    prev_last = F.lag("_last").over(w)
    starts = stats.withColumn(
        "_start",
        prev_bucket.isNull() | (prev_bucket < F.col("_bucket") - 1) | (F.col("_first") - prev_last > gap_ms),
    )
    seg = starts.withColumn("segment", F.max(F.when(F.col("_start"), F.col("_bucket"))).over(running))
    kept = [*keys, "_bucket", "segment"]
    if with_sessions:
        seg = (
            seg.withColumn("session", F.sum(F.col("_start").cast("int")).over(running))
            .withColumn("n_sessions", F.sum(F.col("_start").cast("int")).over(whole))
            .withColumn("key_last", F.max("_last").over(whole))
        )
        kept += ["session", "n_sessions", "key_last"]
    return bucketed.join(seg.select(*kept), [*keys, "_bucket"]).drop("_bucket")


def ordered_partitions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Hash-partition by (keys, segment) and sort each partition for a streaming fold."""
    keys = list(keys)
    return df.repartition(*keys, "segment").sortWithinPartitions(*keys, "segment", *order)


def gap_chunks(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, chunk_rows: int, with_last_segment: bool = False
) -> tuple[DataFrame, DataFrame, bool]:
    """Cut each key into ``segment`` (at idle gaps) and ``chunk`` (about ``chunk_rows`` rows).

    Returns ``(rows, chunks, multi)``.  ``rows`` is ``df`` with ``segment`` and
    ``chunk``; ``chunks`` has one row per (keys, segment, chunk) with ``_first``
    (its first time) and ``_limit`` (the first time of the next chunk of the same
    segment, null for a segment's last chunk); ``multi`` tells whether any
    segment has more than one chunk.  With ``with_last_segment`` the rows also get
    ``last_segment``, the key's final segment.  Chunks are whole time buckets, so a chunk is
    a contiguous run of its key in time order; a key holding a third of all rows
    still becomes many chunks, each one task's worth.  The cut is found from the
    small per-(key, bucket) count table, never by sorting a key in one task.
    """
    keys = list(keys)
    bucketed = _bucketed(df, time_col, gap_ms)
    mapping, chunks, multi = _bucket_chunks(bucketed, keys, time_col, gap_ms, chunk_rows)
    if not with_last_segment:
        mapping = mapping.drop("last_segment")
    return bucketed.join(mapping, [*keys, "_bucket"]).drop("_bucket"), chunks, multi


def _bucketed(df: DataFrame, time_col: str, gap_ms: int) -> DataFrame:
    """``df`` with ``_bucket``, the number of the row's time bucket, one gap wide."""
    return df.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(max(int(gap_ms), 1))))


def _bucket_chunks(
    bucketed: DataFrame, keys: list[str], time_col: str, gap_ms: int, chunk_rows: int
) -> tuple[DataFrame, DataFrame, bool]:
    """The segment, chunk and last segment of every (key, bucket), the chunks, and whether a segment has several."""
    stats = bucketed.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*keys).orderBy("_bucket")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_bucket = F.lag("_bucket").over(w)
    starts = stats.withColumn(
        "_start",
        prev_bucket.isNull()
        | (prev_bucket < F.col("_bucket") - 1)
        | (F.col("_first") - F.lag("_last").over(w) > gap_ms),
    )
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = cut_lineage(
        starts.withColumn("segment", F.max(F.when(F.col("_start"), F.col("_bucket"))).over(running))
        .withColumn("chunk", F.floor(before / F.lit(max(int(chunk_rows), 1))))
        .withColumn("_later", F.col("chunk") != F.max(F.when(F.col("_start"), F.col("chunk"))).over(running))
        .withColumn("last_segment", F.max("segment").over(Window.partitionBy(*keys)))
        .select(*keys, "_bucket", "segment", "chunk", "_first", "_later", "last_segment")
    )
    n_buckets, multi = buckets.agg(F.count(F.lit(1)), F.max(F.col("_later").cast("int"))).first()
    per_chunk = buckets.groupBy(*keys, "segment", "chunk").agg(F.min("_first").alias("_first"))
    in_segment = Window.partitionBy(*keys, "segment").orderBy("chunk")
    chunks = per_chunk.withColumn("_limit", F.lead("_first").over(in_segment))
    mapping = buckets.select(*keys, "_bucket", "segment", "chunk", "last_segment")
    return F.broadcast(mapping) if n_buckets <= BROADCAST_ROW_LIMIT else mapping, chunks, bool(multi)


def fold_chunks(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, chunk_rows: int
) -> tuple[DataFrame, DataFrame, bool]:
    """:func:`gap_chunks` for folds that forget their state at idle gaps by themselves.

    Such a fold may read a whole key at once, so only keys with more than ``chunk_rows`` rows are
    cut.  All others are one chunk (segment 0, chunk 0), and their rows are neither counted by time nor
    joined by it.  Rows without a key or time are left out.
    """
    keys = list(keys)
    df = df.dropna(subset=[*keys, time_col])
    sizes = cut_lineage(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    is_large = F.col("_n") > max(int(chunk_rows), 1)
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast(df.schema[time_col].dataType)
    whole = sizes.filter(~is_large).select(
        *keys, zero.alias("segment"), zero.alias("chunk"), none.alias("_first"), none.alias("_limit")
    )
    large = sizes.filter(is_large).select(*keys)
    if large.isEmpty():
        return df.withColumns({"segment": zero, "chunk": zero}), whole, False
    mapping, chunks, multi = _bucket_chunks(
        _bucketed(df, time_col, gap_ms).join(broadcast_if_small(large), keys, "left_semi"), keys, time_col, gap_ms, chunk_rows
    )
    rows = _bucketed(df, time_col, gap_ms).join(
        mapping.select(*keys, "_bucket", "segment", "chunk"), [*keys, "_bucket"], "left"
    ).drop("_bucket")
    rows = rows.withColumns({c: F.coalesce(c, zero) for c in ("segment", "chunk")})
    return rows, whole.unionByName(chunks), multi
