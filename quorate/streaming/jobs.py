"""Streaming jobs over landed tables.

Each job lands its input as a folder of files in delivery order, reads it as a
file stream with a checkpoint, and processes it in two runs (the second resumes
from the checkpoint after more files have landed), then returns the final
output.  All state and output folders live under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators import admission as adm
from quorate.operators import cycles, pricing, windows
from quorate.operators.restatement import RATE_KEYS, restate
from quorate.plans.admission import tick_admission
from quorate.plans.feeds import feed_tick_landing, filter_scope, subscribed_universe
from quorate.plans.rates import CYCLE_UNIT, rate_cycles_batch
from quorate.schemas import ADMITTED_COLUMNS, SERIES_KEYS, TICK_COLUMNS
from quorate.session import read_table, scratch_path
from quorate.settings import DEFAULTS
from quorate.sinks.bucketed_table import BucketedTable
from quorate.sources import service_logs
from quorate.sources.rate_topic import TOPIC_COLUMNS, from_offsets
from quorate.streaming.landing import land_in_chunks
from quorate.streaming.ordered import TICK_SCHEMA, OrderedTickRelease

ADMITTED_SCHEMA = TICK_SCHEMA + ", status string, rejected_by string"
RATES_SCHEMA = "book string, cycle_ms bigint, rate_name string, bid double, ask double"
WINDOW_RATES_SCHEMA = "book string, window_start_ms bigint, rate_name string, bid double, ask double"
CHUNKS = 4


# ---------------------------------------------------------------- admission steps

def admission_step(scope: DataFrame, ttl_ms: int = DEFAULTS.ttl_ms):
    """Consumer step: resume admission from each series' last accepted tick.

    Later ticks arrive at or after the book's watermark, so a series that has expired there leaves the state.
    """

    def step(released: DataFrame, limits: DataFrame, carried: DataFrame):
        seeds = carried.withColumn("_seed", F.lit(True))
        rows = released.withColumn("_seed", F.lit(False)).unionByName(seeds)
        # Read by the labels and by the new state: kept for this batch (lost blocks are recomputed).
        labelled = adm.admission_fold(adm.with_jump_scope(rows, scope), ttl_ms, carry=["_seed"]).cache()
        out = labelled.filter(~F.col("_seed")).select(*ADMITTED_COLUMNS)
        last = adm.accepted(labelled).groupBy(*SERIES_KEYS).agg(
            F.max(F.struct("arrival_ms", "seq", "bid", "ask", "ts_ms")).alias("_l")
        )
        state = last.select(
            *SERIES_KEYS, F.col("_l.bid").alias("bid"), F.col("_l.ask").alias("ask"),
            F.col("_l.ts_ms").alias("ts_ms"), F.col("_l.arrival_ms").alias("arrival_ms"), F.col("_l.seq").alias("seq"),
        ).join(limits, "book", "left").filter(F.col("_limit").isNull() | (F.col("_limit") - F.col("arrival_ms") <= ttl_ms))
        return {"admitted": out}, state.select(*TICK_COLUMNS), [labelled]

    return step


def _land_ticks(spark: SparkSession, folder: str, label: str):
    root = scratch_path(spark, label)
    source = f"{root}/landed"
    ticks = feed_tick_landing(spark, folder).select(*TICK_COLUMNS)
    return root, source, ticks


def land_and_run(frame: DataFrame, source: str, run, order_col: str = "seq", chunks: int = CHUNKS) -> None:
    """Land ``frame`` range by range in delivery order, resuming the stream after each range.

    Every run restarts the query from its checkpoint and picks up exactly the
    newly landed range as one micro-batch, in delivery order.
    """
    lo, hi = frame.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        frame.limit(0).write.mode("append").parquet(source)
        run()
        return
    step = (hi - lo) // max(chunks, 1) + 1
    for a in range(lo, hi + 1, step):
        land_in_chunks(frame.filter((F.col(order_col) >= a) & (F.col(order_col) < a + step)), source, order_col, 1)
        run()


def _run_in_ranges(release: OrderedTickRelease, spark: SparkSession, ticks: DataFrame, source: str) -> None:
    land_and_run(ticks, source, lambda: release.run(_stream(spark, source)))
    release.finish()


def _stream(spark: SparkSession, source: str, schema: str = TICK_SCHEMA) -> DataFrame:
    return spark.readStream.schema(schema).parquet(source)


def tick_admission_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Admission labels of the landed ticks read as a stream; late deliveries are dropped and counted."""
    root, source, ticks = _land_ticks(spark, folder, "tick-admission-stream")
    release = OrderedTickRelease(spark, root, DEFAULTS.lateness_ms, admission_step(filter_scope(spark, folder)),
                                 TICK_SCHEMA)
    _run_in_ranges(release, spark, ticks, source)
    return release.output("admitted", ADMITTED_SCHEMA).select(*ADMITTED_COLUMNS)


# ---------------------------------------------------------------- windowed rates

def windowed_step(scope: DataFrame, universe: DataFrame, window_ms: int = DEFAULTS.window_ms):
    """Admission, then windows closed by each book's watermark are priced; open ones are carried."""
    admit = admission_step(scope)

    def step(released: DataFrame, limits: DataFrame, carried: DataFrame):
        series_state = carried.filter(F.col("_part") == "series").select(*TICK_COLUMNS)
        open_ticks = carried.filter(F.col("_part") == "open").select(*ADMITTED_COLUMNS)
        outs, new_series, held = admit(released, limits, series_state)
        admitted = outs["admitted"]
        pool = adm.accepted(admitted).unionByName(open_ticks).join(limits, "book", "left").cache()
        start = windows.window_start(F.col("arrival_ms"), window_ms)
        closed_cond = F.col("_limit").isNull() | (start + window_ms <= F.col("_limit"))
        closed = pool.filter(closed_cond).select(*ADMITTED_COLUMNS)
        still_open = pool.filter(~closed_cond).select(*ADMITTED_COLUMNS)
        rates = windows.windowed_rates(closed, universe, window_ms).select(
            "book", "window_start_ms", "rate_name", "bid", "ask"
        )
        state = new_series.withColumn("status", F.lit(None).cast("string")).withColumn(
            "rejected_by", F.lit(None).cast("string")
        ).withColumn("_part", F.lit("series")).unionByName(still_open.withColumn("_part", F.lit("open")))
        return {"admitted": admitted, "rates": rates}, state, [*held, pool]

    return step


def windowed_rates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed consensus rates of the tick stream; each window is emitted once, when closed."""
    root, source, ticks = _land_ticks(spark, folder, "windowed-rates-stream")
    step = windowed_step(filter_scope(spark, folder), subscribed_universe(spark, folder))
    release = OrderedTickRelease(spark, root, DEFAULTS.lateness_ms, step, ADMITTED_SCHEMA + ", _part string")
    _run_in_ranges(release, spark, ticks, source)
    return release.output("rates", WINDOW_RATES_SCHEMA)


# ---------------------------------------------------------------- exact cycles

def cycles_step(scope: DataFrame, universe: DataFrame, n_platforms: int, custom: Sequence[adm.RateFilter] = ()):
    """The exact cycle fold resumed per book; only cycles below the watermark are final."""

    def step(released: DataFrame, limits: DataFrame, carried: DataFrame):
        # Three outputs read the fold; keep it for the batch (lost blocks are recomputed).
        folded = cycles.resume_cycle_fold(released, carried, limits, scope, universe, n_platforms, custom=custom).cache()
        snaps = cycles.fold_snapshots(folded)
        rates = pricing.cross_rates(pricing.consensus(snaps, CYCLE_UNIT), CYCLE_UNIT, universe).select(
            "book", "cycle_ms", "rate_name", "bid", "ask"
        )
        return {"rates": rates, "admitted": cycles.fold_labels(folded)}, cycles.fold_states(folded), [folded]

    return step


def rate_cycles_stream(spark: SparkSession, folder: str, custom: Sequence[adm.RateFilter] = ()) -> DataFrame:
    """Exact consolidated rates of the tick stream, each cycle emitted once it is final; ``custom`` filters also apply."""
    root, source, ticks = _land_ticks(spark, folder, "rate-cycles-stream")
    universe = subscribed_universe(spark, folder)
    n_platforms = read_table(spark, folder, "subscriptions").count()
    step = cycles_step(filter_scope(spark, folder), universe, n_platforms, custom)
    release = OrderedTickRelease(spark, root, DEFAULTS.lateness_ms, step, "book string, state string")
    _run_in_ranges(release, spark, ticks, source)
    return release.output("rates", RATES_SCHEMA)


def rate_restatement(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Correct the rates that the stream published without late deliveries, and return the changes.

    The table of published rates lives under ``root``; a run that finds one there corrects it again.
    """
    table = BucketedTable(spark, root or scratch_path(spark, "published-rates"), RATES_SCHEMA, RATE_KEYS)
    if table.last_batch_id() < 0:
        table.replace(0, range(table.buckets), rate_cycles_stream(spark, folder))
    return restate(table, rate_cycles_batch(spark, folder))


# ---------------------------------------------------------------- history table

HISTORY_COLUMNS = ["book", "platform", "rate_name", "position", "seq", "bid", "ask", "ts_ms", "arrival_ms"]


def merge_history(table_state: DataFrame, admitted_batch: DataFrame, n: int = DEFAULTS.history) -> DataFrame:
    """Push a batch's accepted ticks onto each series' retained list and cut it to ``n``.

    Expired series stay retained here, since a late delivery may still extend
    them; :func:`history_view` hides them.
    """
    pushed = table_state.select(*TICK_COLUMNS).unionByName(adm.accepted(admitted_batch).select(*TICK_COLUMNS))
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("arrival_ms").desc(), F.col("seq").desc())
    return pushed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def history_view(retained: DataFrame, as_of: int | None, ttl_ms: int = DEFAULTS.ttl_ms) -> DataFrame:
    """The published table: the last session of each live series, position 0 newest."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("arrival_ms").desc(), F.col("seq").desc())
    ranked = retained.withColumn("_pos", F.row_number().over(w) - 1)
    ranked = ranked.withColumn("_newer", F.lag("arrival_ms").over(w))
    ranked = ranked.withColumn("_break", F.coalesce(F.col("_newer") - F.col("arrival_ms") > ttl_ms, F.lit(False)))
    ranked = ranked.withColumn(
        "_cut", F.max(F.col("_break").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_last", F.max("arrival_ms").over(Window.partitionBy(*SERIES_KEYS)))
    live = ranked.filter((F.col("_cut") == 0) & (F.lit(as_of) - F.col("_last") <= ttl_ms))
    return live.select(*SERIES_KEYS, F.col("_pos").cast("int").alias("position"), "seq", "bid", "ask", "ts_ms",
                       "arrival_ms")


def history_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The bounded history table maintained batch by batch from a stream of admission labels.

    A batch rewrites only the buckets of the series that it holds.
    """
    root = scratch_path(spark, "history-table")
    source = f"{root}/admitted"
    labels = tick_admission(spark, folder).select(*ADMITTED_COLUMNS)

    table = BucketedTable(spark, f"{root}/table", TICK_SCHEMA, SERIES_KEYS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch, merge_history)

    def run() -> None:
        q = (
            _stream(spark, source, ADMITTED_SCHEMA).writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
        )
        q.awaitTermination()

    land_and_run(labels, source, run)
    retained = table.read()
    # A series' newest accepted tick is always retained, so the newest of all is too.
    return history_view(retained, retained.agg(F.max("arrival_ms")).first()[0]).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------- topic and logs

TOPIC_SCHEMA = "topic string, topic_partition int, record_offset bigint, key string, value string"
LOG_SCHEMA = "path string, line_no bigint, line string"


def consume_topic(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  start_offsets: dict[int, int] | None = None) -> None:
    """Copy records at or above each partition's start offset to ``sink``, exactly once (file sink)."""
    stream = from_offsets(_stream(spark, source, TOPIC_SCHEMA), start_offsets)
    q = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def rate_topic_consume(spark: SparkSession, folder: str, sink_name: str = "rate-table") -> DataFrame:
    """The rate topic read as a stream by one sink (its own checkpoint), resumed once mid-way."""
    root = scratch_path(spark, f"topic-consume-{sink_name}")
    source, sink, ckpt = f"{root}/topic", f"{root}/sink", f"{root}/checkpoint"
    records = read_table(spark, folder, "rate_topic").select(*TOPIC_COLUMNS)
    half = records.agg(F.percentile_approx("record_offset", 0.5)).first()[0]
    land_in_chunks(records.filter(F.col("record_offset") <= F.lit(half)), source, "record_offset", CHUNKS // 2)
    consume_topic(spark, source, sink, ckpt)
    land_in_chunks(records.filter(F.col("record_offset") > F.lit(half)), source, "record_offset", CHUNKS - CHUNKS // 2)
    consume_topic(spark, source, sink, ckpt)
    return spark.read.schema(TOPIC_SCHEMA).parquet(sink).select(*TOPIC_COLUMNS)


def ship_log_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Shipping over newly landed log lines; repeats of a (path, line_no) are dropped in state."""
    events = service_logs.ship_service_logs(_stream(spark, source, LOG_SCHEMA))
    events = events.withColumn("day", service_logs.event_day(F.col("time_ms")))
    q = (events.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .partitionBy("service", "day").trigger(availableNow=True).start())
    q.awaitTermination()


def service_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The log shipping job as a stream over log lines landing in any order, resumed once."""
    root = scratch_path(spark, "service-log-stream")
    source, sink, ckpt = f"{root}/lines", f"{root}/events", f"{root}/checkpoint"
    lines = read_table(spark, folder, "log_lines").select("path", "line_no", "line")
    middle = lines.agg(F.percentile_approx("line_no", 0.5)).first()[0] or 0
    # Later lines of every file land first, so the stream sees files and lines out of order.
    lines.filter(F.col("line_no") > middle).write.mode("append").parquet(source)
    ship_log_stream(spark, source, sink, ckpt)
    lines.filter(F.col("line_no") <= middle).write.mode("append").parquet(source)
    ship_log_stream(spark, source, sink, ckpt)
    return spark.read.parquet(sink).select(*service_logs.EVENT_COLUMNS)


# ---------------------------------------------------------------- feed ingestion

def _feed_ingest_stream(spark: SparkSession, folder: str, table: str, kind: str) -> DataFrame:
    from quorate.streaming.ingest import ingest_stream, ingested

    root = scratch_path(spark, f"{kind}-feed-ingest")
    landed = f"{root}/landed"
    raw = read_table(spark, folder, table)
    land_and_run(raw, landed, lambda: ingest_stream(spark, landed, root, kind))
    return ingested(spark, root)


def line_feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The line feed ingested as a stream over landing files; equals the batch ingest."""
    return _feed_ingest_stream(spark, folder, "feed_lines", "line")


def json_feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON feed ingested as a stream over landing files; equals the batch ingest."""
    return _feed_ingest_stream(spark, folder, "feed_responses", "json")


# DuckDB statements of what these jobs return, over the landed tables as views named after them.

RATE_TOPIC_CONSUME_SQL = "SELECT topic, topic_partition, record_offset, key, value FROM rate_topic"
