"""Delivery of calculated rates through an outbox, while the broker has outages.

Each (book, rate name) has an outbox.  A rate enters it, pending, at the cycle that
made it.  The outbox keeps its newest ``history`` rates; once nothing was gained or
delivered for longer than ``ttl_ms`` it is emptied.  Each cycle sends the newest pending rate.  During an
outage the send fails and the rate stays pending.  A cycle whose snapshot has an anchor quote but
doesn't fire sends nothing; spans of those come from the cycle fold.

Outboxes of one book are independent, and a long one is cut into chunks that fold in parallel
(:mod:`quorate.operators.fixpoint`).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.operators.fixpoint import STATE_KIND, fold_to_fixpoint
from quorate.operators.segments import fold_chunks
from quorate.settings import DEFAULTS, Settings

_COLUMNS = ["kind", "book", "rate_name", "cycle_ms", "n_sends", "delivered_ms", "state", "segment", "chunk"]
_SCHEMA = (
    "kind string, book string, rate_name string, cycle_ms bigint, n_sends bigint, delivered_ms bigint, state string, "
    "segment bigint, chunk bigint"
)
_UNIT = ["book", "rate_name", "segment", "chunk"]


def quarter_of_each_minute(cycle_ms: int) -> bool:
    """An outage during the first 15 seconds of every minute."""
    return cycle_ms % 60_000 < 15_000


class Outbox:
    """The rates of one name that were not dropped yet, newest first."""

    def __init__(self, settings: Settings, outage: Callable[[int], bool], state: str | None = None) -> None:
        self.settings, self.outage = settings, outage
        # Each rate is [cycle_ms, sends, pending]; cycles from wait[0] to wait[1] send nothing.
        self.next, self.touched, self.wait, self.rates = json.loads(state) if state else (0, 0, (0, -1), [])
        self.done: list[tuple[int, int, int | None]] = []

    def dump(self) -> str:
        return json.dumps([self.next if self._pending() else 0, self.touched if self.rates else 0, self.wait, self.rates])

    def _pending(self) -> list | None:
        return next((r for r in self.rates if r[2]), None)

    def _drop(self, rates: list[list]) -> None:
        self.done += [(cycle, sends, None) for cycle, sends, pending in rates if pending]

    def _expire(self, cycle: int) -> None:
        if cycle - self.touched > self.settings.ttl_ms:
            self._drop(self.rates)
            self.rates = []

    def _send(self, cycle: int) -> None:
        rate = self._pending()
        rate[1] += 1
        if not self.outage(cycle):
            rate[2] = False
            self.touched = cycle
            self.done.append((rate[0], rate[1], cycle))

    def run_until(self, end: float) -> None:
        """All cycles before ``end``; with nothing pending they change nothing."""
        while self.next < end and self._pending():
            self._expire(self.next)
            if not self.rates:
                return
            if self.wait[0] <= self.next <= self.wait[1]:
                self.next = self.wait[1] + self.settings.interval_ms
                continue
            self._send(self.next)
            self.next += self.settings.interval_ms

    def gain(self, cycle: int) -> None:
        """The cycle that makes a new rate: it enters, then the newest pending rate is sent."""
        self._expire(cycle)
        self.rates.insert(0, [cycle, 0, True])
        self.touched = cycle
        self._drop(self.rates[self.settings.history:])
        del self.rates[self.settings.history:]
        self._send(cycle)
        self.next = cycle + self.settings.interval_ms


def _make_fold(settings: Settings, outage: Callable[[int], bool]):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, box, limit = None, Outbox(settings, outage), math.inf
        out: list[tuple] = []

        def flush() -> None:
            out.extend(("delivery", key[0], key[1], *done, None, key[2], key[3]) for done in box.done)
            box.done.clear()

        def close() -> None:
            if key is not None:
                box.run_until(limit)
                if limit < math.inf:
                    box._expire(-(-limit // settings.interval_ms) * settings.interval_ms)
                flush()
                out.append((STATE_KIND, key[0], key[1], None, None, None, box.dump(), key[2], key[3]))

        for pdf in batches:
            columns = [pdf[c].tolist() for c in (*_UNIT, "_ord", "_in", "_limit", "at", "until")]
            for *unit, ordinal, carried, end, at, until in zip(*columns, strict=True):
                if unit != key:
                    close()
                    key, box, limit = unit, Outbox(settings, outage), math.inf
                if ordinal == 0:
                    box = Outbox(settings, outage, carried)
                    limit = math.inf if end is None or end != end else int(end)
                    continue
                box.run_until(at)
                if until is None or until != until:
                    box.gain(int(at))
                else:
                    box.wait = (int(at), int(until))
            if key is not None:
                flush()
            yield pd.DataFrame.from_records(out, columns=_COLUMNS)
            out.clear()
        close()
        yield pd.DataFrame.from_records(out, columns=_COLUMNS)

    return fold


def deliveries(
    rates: DataFrame, waits: DataFrame, outage: Callable[[int], bool] = quarter_of_each_minute, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each rate (book, cycle_ms, rate_name): how often it was sent, and the cycle that delivered it, null if none did.

    ``waits`` has the cycles of each book that send nothing, as spans from ``from_ms`` to ``to_ms``, both included.
    """
    # A book has as many names as the universe, so spans are copied to few outboxes.
    spans = waits.join(rates.select("book", "rate_name").distinct(), "book").select(
        "book", "rate_name", F.col("from_ms").alias("at"), F.col("to_ms").alias("until")
    )
    events = rates.select("book", "rate_name", F.col("cycle_ms").alias("at"), F.lit(None).cast("bigint").alias("until")).unionByName(spans)
    silent = (settings.history + 1) * (settings.ttl_ms + settings.interval_ms)
    rows, chunks, multi = fold_chunks(events, ["book", "rate_name"], "at", silent, settings.chunk_rows)
    done = fold_to_fixpoint(rows, chunks, _UNIT, ["at"], _make_fold(settings, outage), _SCHEMA, multi)
    return done.select("book", "cycle_ms", "rate_name", "n_sends", "delivered_ms")
