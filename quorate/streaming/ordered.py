"""Ordered release of a tick stream, shared by the stateful tick jobs.

Ticks reach the stream in delivery (seq) order.  Per book, a tick is late when
its arrival time is more than ``lateness_ms`` below the largest arrival of any
earlier tick; late ticks are dropped and counted.  The others are buffered and
released once the book's watermark (largest arrival minus the lateness) reaches
them: every later non-late tick arrives at or after the watermark, so released
ticks already come in their final (arrival_ms, seq) order, and a fold over the
released ticks, resumed batch after batch, equals the batch fold over all of them.

Each micro-batch runs through ``foreachBatch``.  The state (book maxima, the
buffer and the consumer's own state) is kept in tables bucketed by book: a book's
watermark only moves when it gets ticks, so a batch reads and rewrites the buckets
of its own books and leaves the rest alone.  Outputs go to ``out/<name>/b=<id>``.  A
replayed batch rewrites exactly its own folders, so restarts never lose or repeat rows.  ``finish`` releases what is still
buffered once the input is known to be complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators.lateness import with_prior_max
from quorate.schemas import TICK_COLUMNS
from quorate.sinks.bucketed_table import BucketedTable

TICK_SCHEMA = (
    "book string, platform string, rate_name string, bid double, ask double, ts_ms bigint, "
    "arrival_ms bigint, seq bigint"
)
BOOKS_SCHEMA = "book string, max_arrival bigint"
LATE_SCHEMA = "book string, n_late bigint"

# step(released ticks, limits (book, _limit), previous consumer state)
#   -> (outputs by name, new state, frames the step cached for this batch)
Step = Callable[[DataFrame, DataFrame, DataFrame], tuple[dict[str, DataFrame], DataFrame, list[DataFrame]]]


class OrderedTickRelease:
    """State and outputs of one stateful tick stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lateness_ms: int, step: Step, state_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness_ms = lateness_ms
        self.step = step
        self.books, self.buffer, self.consumer = (
            BucketedTable(spark, f"{self.root}/state/{part}", schema, ["book"])
            for part, schema in (("books", BOOKS_SCHEMA), ("buffer", TICK_SCHEMA), ("consumer", state_schema))
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        ticks = batch.select(*TICK_COLUMNS)
        touched = set(range(self.books.buckets)) if final else self.books.touched(ticks)
        books, buffer, carried = (t.read(batch_id - 1, touched) for t in (self.books, self.buffer, self.consumer))

        scanned = with_prior_max(ticks, "book").join(books, "book", "left")
        prior = F.greatest(F.col("prior_max"), F.col("max_arrival"))
        # Frames read by several outputs of this batch are kept for the batch only.
        flagged = scanned.withColumn(
            "_late", F.coalesce(prior - F.col("arrival_ms") > self.lateness_ms, F.lit(False))
        ).cache()
        late = flagged.filter("_late").groupBy("book").agg(F.count("*").alias("n_late"))
        fresh = flagged.filter(~F.col("_late")).select(*TICK_COLUMNS)

        new_books = (
            books.unionByName(flagged.groupBy("book").agg(F.max("arrival_ms").alias("max_arrival")))
            .groupBy("book").agg(F.max("max_arrival").alias("max_arrival"))
        ).cache()
        pool = buffer.unionByName(fresh).join(new_books, "book", "left").cache()
        wm = F.col("max_arrival") - F.lit(self.lateness_ms)
        if final:
            released = pool.select(*TICK_COLUMNS)
            kept = pool.limit(0).select(*TICK_COLUMNS)
            limits = new_books.select("book", F.lit(None).cast("bigint").alias("_limit"))
        else:
            released = pool.filter(F.col("arrival_ms") <= wm).select(*TICK_COLUMNS)
            kept = pool.filter(F.col("arrival_ms") > wm).select(*TICK_COLUMNS)
            limits = new_books.select("book", wm.alias("_limit"))

        outputs, consumer_state, held = self.step(released, limits, carried)
        self._write(late, f"{self.root}/out/late/b={batch_id}")
        for name, df in outputs.items():
            self._write(df, f"{self.root}/out/{name}/b={batch_id}")
        self.books.replace(batch_id, touched, new_books)
        self.buffer.replace(batch_id, touched, kept)
        self.consumer.replace(batch_id, touched, consumer_state)
        for kept_frame in (flagged, new_books, pool, *held):
            kept_frame.unpersist()

    def run(self, source: DataFrame, max_files: int | None = None) -> None:
        """Process everything now available in ``source`` (a streaming frame), then stop."""
        query = (
            source.writeStream.foreachBatch(lambda df, bid: self.process(df, bid))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def finish(self) -> None:
        """Release all buffered ticks: the input is complete."""
        empty = self.spark.createDataFrame([], TICK_SCHEMA)
        self.process(empty, self.consumer.last_batch_id() + 1, final=True)

    def output(self, name: str, schema: str) -> DataFrame:
        """Every row a job emitted under ``name``, over all micro-batches."""
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/out/{name}")
        return rows.select(*[f.name for f in self.spark.createDataFrame([], schema).schema.fields])

    def late_counts(self) -> DataFrame:
        """Late ticks per book over the whole stream."""
        return self.output("late", LATE_SCHEMA).groupBy("book").agg(F.sum("n_late").alias("n_late"))
