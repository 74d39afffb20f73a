"""Stretches in which a book publishes no rates, the instrument that held it up, and the errors logged meanwhile.

Outages, quotes and errors meet by book and span of cycles, so neither a long outage nor a busy
book is worked off in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.settings import DEFAULTS, Settings

CYCLES_IN_SPAN = 600
OUTAGE = ["book", "start_ms"]


def _cycle_from(at: Column, interval: int) -> Column:
    """The first cycle at or after ``at``."""
    return at + F.pmod(-at, F.lit(interval))


def _spans(from_ms: Column, to_ms: Column, interval: int) -> Column:
    """One row for each span of cycles that the time touches."""
    width = interval * CYCLES_IN_SPAN
    return F.explode(F.sequence(F.floor(from_ms / width), F.floor(to_ms / width)))


def silent_stretches(ticks: DataFrame, fired: DataFrame, min_silence_ms: int, interval: int = DEFAULTS.interval_ms) -> DataFrame:
    """(book, start_ms, end_ms): first and last cycle of each run of over ``min_silence_ms`` without a fired one.

    A book's cycles run from its first tick to its last.  ``fired`` has ``book`` and ``cycle_ms``.
    """
    ends = ticks.groupBy("book").agg(
        (_cycle_from(F.min("arrival_ms"), interval) - interval).alias("_before"),
        (_cycle_from(F.max("arrival_ms"), interval) + interval).alias("_after"),
    )
    borders = ends.select("book", F.explode(F.array("_before", "_after")).alias("cycle_ms"))
    inside = fired.select("book", "cycle_ms").distinct().join(ends, "book").filter("cycle_ms < _after")
    points = inside.select("book", "cycle_ms").unionByName(borders)
    points = points.withColumn("_span", F.floor(F.col("cycle_ms") / (interval * CYCLES_IN_SPAN)))
    in_span = Window.partitionBy("book", "_span").orderBy("cycle_ms")
    within = points.select("book", F.lag("cycle_ms").over(in_span).alias("_last"), F.col("cycle_ms").alias("_next"))
    per_span = points.groupBy("book", "_span").agg(F.min("cycle_ms").alias("_next"), F.max("cycle_ms").alias("_newest"))
    between = per_span.select("book", F.lag("_newest").over(Window.partitionBy("book").orderBy("_span")).alias("_last"), "_next")
    silent = within.unionByName(between).filter(F.col("_next") - F.col("_last") - interval > min_silence_ms)
    return silent.select("book", (F.col("_last") + interval).alias("start_ms"), (F.col("_next") - interval).alias("end_ms"))


def _ready_cycles(spans: DataFrame, lives: DataFrame, settings: Settings) -> DataFrame:
    """(book, start_ms, rate_name, n_ready): cycles of each outage with quotes from enough platforms, if there are any."""
    interval = settings.interval_ms
    width = interval * CYCLES_IN_SPAN
    end = F.least("gone_ms", "consumed_ms") - 1
    active = lives.select(
        "book", "platform", "rate_name", _cycle_from(F.col("arrival_ms"), interval).alias("_from"), (end - F.pmod(end, F.lit(interval))).alias("_to")
    ).filter("_from <= _to")
    parts = active.withColumn("_span", _spans(F.col("_from"), F.col("_to"), interval)).join(spans, ["book", "_span"])
    parts = parts.withColumn("_from", F.greatest("_from", "start_ms", F.col("_span") * width)).withColumn(
        "_to", F.least("_to", "end_ms", (F.col("_span") + 1) * width - interval)
    )
    # Quotes of one platform overlap: each keeps the cycles that none before it covers.
    unit = [*OUTAGE, "rate_name", "_span"]
    earlier = Window.partitionBy(*unit, "platform").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    apart = parts.filter("_from <= _to").withColumn("_from", F.greatest("_from", F.max("_to").over(earlier) + interval)).filter("_from <= _to")
    steps = apart.select(*unit, F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("more")), F.struct((F.col("_to") + interval).alias("at"), F.lit(-1).alias("more"))
    )).alias("_step")).groupBy(*unit, F.col("_step.at").alias("_at")).agg(F.sum("_step.more").alias("_more"))
    in_order = Window.partitionBy(*unit).orderBy("_at")
    counted = steps.withColumn("_platforms", F.sum("_more").over(in_order)).withColumn("_length", F.lead("_at").over(in_order) - F.col("_at"))
    enough = counted.filter(F.col("_platforms") >= settings.min_sources)
    return enough.groupBy(*OUTAGE, "rate_name").agg((F.sum("_length") / interval).cast("bigint").alias("n_ready"))


def rate_outages(
    ticks: DataFrame, fired: DataFrame, lives: DataFrame, universe: DataFrame, errors: DataFrame,
    min_silence_ms: int = 10_000, settings: Settings = DEFAULTS,
) -> DataFrame:
    """Each outage with ``blocker``, the instrument that most of its cycles lacked, in how many, and ``n_errors``.

    ``fired`` and ``lives`` come from the cycle fold, ``errors`` has ``book`` and ``time_ms``.  An instrument is
    lacking when fewer platforms than needed have an active quote; ties go to the first by name.
    """
    interval = settings.interval_ms
    outages = silent_stretches(ticks, fired, min_silence_ms, interval)
    spans = outages.withColumn("_span", _spans(F.col("start_ms"), F.col("end_ms"), interval))

    anchor = ticks.sparkSession.createDataFrame([(settings.anchor,)], "rate_name string")
    needed = universe.select("rate_name").unionByName(anchor).distinct()
    needed = needed.withColumn("_place", F.row_number().over(Window.orderBy("rate_name")))
    # The first place that no ready instrument takes belongs to one that was lacking all the time.
    in_order = Window.partitionBy(*OUTAGE).orderBy("_place")
    ready = _ready_cycles(spans, lives, settings).join(needed, "rate_name").withColumn("_row", F.row_number().over(in_order))
    found = ready.groupBy(*OUTAGE).agg(
        F.coalesce(F.min(F.when(F.col("_row") != F.col("_place"), F.col("_row"))), F.count("*") + 1).alias("_place"),
        F.min(F.struct("n_ready", "rate_name")).alias("_least"),
    )
    logged = errors.withColumn("_span", F.floor(F.col("time_ms") / (interval * CYCLES_IN_SPAN))).join(spans, ["book", "_span"])
    logged = logged.filter("time_ms between start_ms and end_ms").groupBy(*OUTAGE).agg(F.count("*").alias("n_errors"))

    n_cycles = (F.col("end_ms") - F.col("start_ms")) / interval + 1
    never = F.col("rate_name").isNotNull()
    return (
        outages.join(found, OUTAGE, "left").withColumn("_place", F.coalesce("_place", F.lit(1)))
        .join(needed, "_place", "left").join(logged, OUTAGE, "left")
        .select(
            "book", "start_ms", "end_ms", F.coalesce("rate_name", "_least.rate_name").alias("blocker"),
            (n_cycles - F.when(never, 0).otherwise(F.col("_least.n_ready"))).cast("bigint").alias("n_blocked"),
            F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
        )
    )
