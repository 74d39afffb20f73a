"""A tick table that grows with the feeds: each run parses only files that landed since the last one.

Under its root the table has

* ``messages/run=<id>``: what one run parsed, written in one pass: its accepted ticks in the folder
  ``part=ticks`` and, with their text and a reason, the messages that it could not parse in ``part=rejects``;
* ``landings``: one row per finished run, with the source files that it read.

A run counts once its row is written, in one file.  After a stop before that, the
next run reads the same files again and nobody reads the folders left behind, so ticks
are neither lost nor repeated.  Of two runs at the same time only one commits;
the files of the other are read again.  A source file that was changed or
removed makes the next run begin the table anew.

A message delivered again in a later file is dropped: its counter (``seq``) has landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators.joins import broadcast_if_small
from quorate.schemas import TICK_COLUMNS

TICKS = (
    "feed string, seq bigint, book string, platform string, rate_name string, bid double, ask double, "
    "ts_ms bigint, arrival_ms bigint"
)
REJECTS = "feed string, seq bigint, book string, platform string, arrival_ms bigint, raw string, reason string"
_COMMITS = (
    "number bigint, run string, anew boolean, last_seq bigint, "
    "files array<struct<feed: string, path: string, modified: bigint, length: bigint>>"
)
_MESSAGES = f"{TICKS}, raw string, reason string"

File = tuple[str, str, int, int]


@dataclass(frozen=True)
class Feed:
    """A landed feed: its name, the file or folder its messages land in, and its parser.

    ``parse`` turns raw messages into ingest rows that keep the text of rejects as ``raw``.
    """

    name: str
    path: str
    parse: Callable[[DataFrame], DataFrame]


def landed_files(spark: SparkSession, feed: Feed) -> set[File]:
    """Feed, path, time of change and length of every file of ``feed``; no content is read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(feed.path)
    rows = listing.select("path", F.unix_millis("modificationTime").alias("modified"), "length").collect()
    return {(feed.name, r.path, r.modified, r.length) for r in rows}


class TickTable:
    """The landed ticks under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> list:
        """Finished runs since the table last began anew, in order."""
        commits = f"{self.root}/landings"
        self.spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(commits)
        first: dict[int, object] = {}
        for row in sorted(self.spark.read.schema(_COMMITS).parquet(commits).collect(), key=lambda r: (r.number, r.run)):
            first.setdefault(row.number, row)
        runs = list(first.values())
        begin = max((i for i, r in enumerate(runs) if r.anew), default=0)
        return runs[begin:]

    def _read(self, schema: str, runs: list) -> DataFrame:
        """The columns of ``schema`` of all that ``runs`` parsed, with the ``part`` it belongs to."""
        if not runs:
            return self.spark.createDataFrame([], f"{schema}, part string")
        base = f"{self.root}/messages"
        paths = [f"{base}/run={r.run}" for r in runs]
        rows = self.spark.read.schema(f"{schema}, part string").option("basePath", base).parquet(*paths)
        return rows.select(*[f.split()[0] for f in schema.split(", ")], "part")

    def ticks(self) -> DataFrame:
        """Every landed tick, whatever its instrument, with the feed it came from."""
        return self._read(TICKS, self.commits()).filter(F.col("part") == "ticks").drop("part")

    def rejects(self) -> DataFrame:
        """Every message that could not be parsed."""
        return self._read(REJECTS, self.commits()).filter(F.col("part") == "rejects").drop("part")

    def land(self, feeds: list[Feed]) -> int:
        """Parse and add what has landed since the last run; returns the number of files read."""
        runs = self.commits()
        known = {tuple(f) for r in runs for f in r.files}
        found = set().union(*(landed_files(self.spark, feed) for feed in feeds))
        anew = not runs or not known <= found
        if anew:
            known = set()
        files = found - known
        if not files and not anew:
            return 0
        run = uuid.uuid4().hex
        parsed = None
        for feed in feeds:
            paths = sorted(path for name, path, *_ in files if name == feed.name)
            if paths:
                rows = feed.parse(self.spark.read.parquet(*paths)).withColumn("feed", F.lit(feed.name))
                parsed = rows if parsed is None else parsed.unionByName(rows)
        last_seq = max((r.last_seq for r in runs if r.last_seq is not None), default=None) if not anew else None
        if parsed is None:
            messages = self.spark.createDataFrame([], f"{_MESSAGES}, part string")
        else:
            part = F.when(F.col("accepted"), F.lit("ticks")).otherwise(F.lit("rejects")).alias("part")
            messages = parsed.select("feed", "seq", *[c for c in TICK_COLUMNS if c != "seq"], "raw", "reason", part)
        if last_seq is not None:
            messages = self._unseen(messages, self._read(TICKS, runs), last_seq)
        messages.write.partitionBy("part").parquet(f"{self.root}/messages/run={run}")
        newest = self.spark.read.schema("seq bigint").parquet(f"{self.root}/messages/run={run}").agg(F.max("seq")).first()[0]
        self._commit((runs[-1].number + 1 if runs else 0, run, anew, newest, sorted(files)))
        return len(files)

    def _unseen(self, rows: DataFrame, landed: DataFrame, last_seq: int) -> DataFrame:
        """``rows`` without repeats of landed messages; only counters up to ``last_seq`` can be repeats."""
        key = ["feed", "seq"]
        old = broadcast_if_small(rows.filter(F.col("seq") <= last_seq).select(*key).distinct())
        repeats = broadcast_if_small(landed.select(*key).join(old, key, "left_semi"))
        return rows.join(repeats, key, "left_anti")

    def _commit(self, row: tuple) -> None:
        self.spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/landings")
