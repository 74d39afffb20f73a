"""A keyed table of which a batch rewrites only the buckets that it touches.

Rows are split into a fixed number of buckets by a hash of their key.  Each batch writes its
buckets to a folder of its own, then a list that names, for each bucket, the batch whose folder
holds it.  A batch replayed after a restart rewrites its own folder and list, so nothing is lost or
merged twice, and a batch that stops half-way leaves the table as it was.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.session import read_if_written
from quorate.settings import DEFAULTS

PLACES_SCHEMA = "key_bucket int, written bigint"


class BucketedTable:
    """The table under ``root``; ``keys`` and ``buckets`` must stay the same over its life."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], buckets: int = DEFAULTS.buckets):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that hold the keys of ``rows``; there are at most ``buckets``."""
        return {r.key_bucket for r in rows.select(self._bucket().alias("key_bucket")).distinct().collect()}

    def places(self, batch_id: int) -> dict[int, int]:
        """Per bucket, the batch whose folder holds its rows once ``batch_id`` is done."""
        if batch_id < 0:
            return {}
        rows = self.spark.read.schema(PLACES_SCHEMA).parquet(f"{self.root}/places/batch={batch_id}")
        return {r.key_bucket: r.written for r in rows.collect()}

    def last_batch_id(self) -> int:
        """The last batch written, or -1."""
        done = read_if_written(self.spark, f"{self.root}/done", "batch_id bigint")
        last = done.agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def read(self, batch_id: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows as they are after ``batch_id`` (default: the last batch), of all or some buckets."""
        places = self.places(self.last_batch_id() if batch_id is None else batch_id)
        wanted = places.keys() if buckets is None else places.keys() & set(buckets)
        by_batch = defaultdict(list)
        for bucket in sorted(wanted):
            by_batch[places[bucket]].append(bucket)
        if not by_batch:
            return self.spark.createDataFrame([], self.schema)
        rows = (
            self.spark.read.schema(f"{self.schema}, written bigint, key_bucket int").option("basePath", f"{self.root}/rows")
            .parquet(*[f"{self.root}/rows/written={b}" for b in by_batch])
        )
        held = [(F.col("written") == b) & F.col("key_bucket").isin(ks) for b, ks in by_batch.items()]
        return rows.filter(reduce(Column.__or__, held)).drop("written", "key_bucket")

    def replace(self, batch_id: int, buckets: Iterable[int], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``buckets``; the other buckets stay where they are."""
        # Rebalancing gives each bucket few files and splits a bucket with a very frequent key.
        bucketed = rows.withColumn("key_bucket", self._bucket()).hint("rebalance", "key_bucket")
        bucketed.write.mode("overwrite").partitionBy("key_bucket").parquet(f"{self.root}/rows/written={batch_id}")
        places = self.places(batch_id - 1) | dict.fromkeys(buckets, batch_id)
        listed = self.spark.createDataFrame(list(places.items()), PLACES_SCHEMA).coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.root}/places/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/done")

    def upsert(self, batch_id: int, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge ``batch`` into the rows of the buckets that it touches: ``merge(rows, batch)`` gives their new rows."""
        batch = batch.cache()
        touched = self.touched(batch)
        self.replace(batch_id, touched, merge(self.read(batch_id - 1, touched), batch))
        batch.unpersist()
