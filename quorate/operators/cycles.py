"""Exact rate cycles: the consolidation job as a per-book fold.

Per book, ticks in (arrival_ms, seq) order interleave with calculation cycles at
every multiple of ``interval_ms``; a tick at a cycle instant goes first.

* Admission is the jump-filter chain of :mod:`quorate.operators.admission`, but a
  series is also refreshed when a cycle consumes it, so cycles feed back into
  admission.
* Each series keeps its last ``history`` accepted ticks.  All of them vanish once
  the cycle or tick time minus the last refresh exceeds ``ttl_ms``.
* A cycle's snapshot holds, per live series, the active retained tick with the
  largest (ts_ms, arrival_ms, seq).  It fires when the anchor and every universe instrument
  have snapshot ticks from ``min_sources`` platforms.  A fired cycle deactivates
  every retained tick of each snapshot series with the snapshot tick's ts_ms and
  refreshes those series, so a backlog drains newest first.
* With ``partial`` gating the anchor alone must have enough platforms.  Other instruments that
  lack some are left out: their quotes stay active for later cycles.

Only the order-dependent bookkeeping runs in the fold; it emits the admission
labels and the snapshots of fired cycles, and pricing (consensus and cross rates)
stays in Spark aggregations.  A failing cycle cannot be followed by a firing one
until a tick is accepted, so cycles are only evaluated after acceptances.

Books are independent.  A large book is further split wherever it is silent long
enough that all of its state has provably expired: the expiry plus the longest
possible drain of retained quotes after its last tick.  What remains is cut into
chunks of bounded size that fold in parallel and are refolded from the previous
chunk's end state until nothing changes (:mod:`quorate.operators.fixpoint`), so
a book holding a large share of all ticks is still spread over many tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.admission import (
    FIRST, REJECTED, UPDATE, RateFilter, first_rejection, fold_filters, jump_ok, with_jump_scope, with_scope_flags,
)
from quorate.operators.fixpoint import STATE_KIND as STATE
from quorate.operators.fixpoint import fold_to_fixpoint
from quorate.operators.joins import broadcast_if_small
from quorate.operators.segments import fold_chunks
from quorate.settings import DEFAULTS, Settings

LABEL, SNAPSHOT, BACKLOG, WAIT, LIFE = "label", "snapshot", "backlog", "wait", "life"

FOLD_SCHEMA = (
    "kind string, book string, seq bigint, platform string, rate_name string, bid double, ask double, "
    "ts_ms bigint, arrival_ms bigint, status string, rejected_by string, cycle_ms bigint, until_ms bigint, state string, "
    "segment bigint, chunk bigint"
)
FOLD_UNIT = ["book", "segment", "chunk"]


def book_gap_ms(settings: Settings, n_platforms: int) -> int:
    """Silence after which a book's state is certainly empty.

    After a book's last tick, fired cycles follow one another only while every
    cycle consumes at least one retained anchor quote; there are at most
    ``history * n_platforms`` of those, so refreshes stop within that many
    intervals, and everything expires ``ttl_ms`` later.
    """
    drain = settings.interval_ms * (settings.history * max(n_platforms, 1) + 2)
    return settings.ttl_ms + drain


class _Series:
    __slots__ = ("has_last", "last", "refreshed", "entries", "best", "inside")

    def __init__(self, inside: bool) -> None:
        self.has_last = False
        self.last: tuple = (0.0, 0.0, 0, 0)  # bid, ask, ts_ms, arrival_ms
        self.refreshed = 0
        # Newest first: [ts_ms, arrival_ms, seq, bid, ask, cycle that consumed it or None]
        self.entries: list[list] = []
        self.best = None  # the newest active quote, False if there is none, None if not known
        self.inside = inside  # the universe holds the series' instrument

    def newest_active(self):
        if self.best is None:
            top = None
            for e in self.entries:
                if e[5] is None and (top is None or (e[0], e[1], e[2]) > (top[0], top[1], top[2])):
                    top = e
            self.best = top if top is not None else False
        return self.best or None

    def retain(self, entry: list, keep: int) -> list | None:
        """Put an active quote before the others; returns the one that is no longer retained, if any."""
        best = self.newest_active()
        self.entries.insert(0, entry)
        if best is None or not best[:3] > entry[:3]:
            self.best = entry
        if len(self.entries) <= keep:
            return None
        oldest = self.entries.pop()
        if oldest is self.best:
            self.best = None
        return oldest


def _dump_state(states: dict, pending, unseen) -> str:
    """Canonical text of a book's state: equal states give equal text."""
    return json.dumps({
        "pending": pending,
        "unseen": unseen,
        "series": [
            [p, n, st.has_last, st.last, st.refreshed, st.entries, st.inside]
            for (p, n), st in sorted(states.items(), key=lambda kv: repr(kv[0]))
        ],
    })


def _load_state(text: str):
    doc = json.loads(text)
    states = {}
    for p, n, has_last, last, refreshed, entries, inside in doc["series"]:
        st = _Series(inside)
        st.has_last, st.last, st.refreshed = has_last, tuple(last), refreshed
        st.entries = [list(e) for e in entries]
        states[(p, n)] = st
    return states, doc["pending"], doc["unseen"]


class _Book:
    """The series of one book and its calculation cycles."""

    def __init__(self, settings: Settings, n_universe: int, partial: bool, state: str | None = None) -> None:
        self.settings, self.n_universe, self.partial = settings, n_universe, partial
        # The next cycle that may fire, and the first one not known to have fired or not.
        self.states, self.pending, self.unseen = _load_state(state) if state else ({}, None, None)
        # Platforms with an active quote by instrument, expired ones included, and whether it is in the universe.
        self.platforms: dict[str, int] = {}
        self.inside: dict[str, bool] = {}
        self.n_ready = 0  # instruments of the universe with enough platforms
        for (_, name), st in self.states.items():
            self.know(name, st.inside)
            if st.newest_active() is not None:
                self.count(name, 1)
        # Quotes that are no longer retained, each with its series and the first instant without it.
        self.gone: list[tuple[tuple[str, str], list, int]] = []

    def know(self, name: str, inside: bool) -> None:
        """Begin to count the platforms of an instrument."""
        if name not in self.platforms:
            self.platforms[name], self.inside[name] = 0, inside
            self.n_ready += inside and self.settings.min_sources <= 0

    def count(self, name: str, more: int) -> None:
        """One platform more (1) or less (-1) has an active quote of an instrument."""
        least, before = self.settings.min_sources, self.platforms[name]
        self.platforms[name] = before + more
        if self.inside[name]:
            self.n_ready += (before + more >= least) - (before >= least)

    def drop(self, s: tuple[str, str]) -> None:
        """Forget an expired series."""
        st = self.states.pop(s)
        if st.newest_active() is not None:
            self.count(s[1], -1)
        self.gone += [(s, e, st.refreshed + self.settings.ttl_ms + 1) for e in st.entries]

    def drop_expired(self, now: float) -> None:
        """Forget every series that has expired at ``now``."""
        for s in [s for s, st in self.states.items() if now - st.refreshed > self.settings.ttl_ms]:
            self.drop(s)

    def may_fire(self) -> bool:
        """Whether enough platforms have active quotes for a cycle to fire."""
        if self.platforms.get(self.settings.anchor, -1) < self.settings.min_sources:
            return False
        return self.partial or self.n_ready >= self.n_universe

    def priced(self) -> set[str]:
        """Instruments that a cycle that fires would price."""
        least, anchor = self.settings.min_sources, self.settings.anchor
        return {n for n, count in self.platforms.items() if count >= least and (self.inside[n] or n == anchor)}

    def run_cycle(self, c: int) -> list[tuple[str, str, list]] | None:
        """The snapshot that the cycle at ``c`` uses up, or None if it doesn't fire.

        Counts of platforms rule most cycles out; series are looked at, and expired ones dropped, only if
        the counts allow the cycle to fire.
        """
        if not self.may_fire():
            return None
        self.drop_expired(c)
        if not self.may_fire():
            return None
        priced = self.priced() if self.partial else ()
        used = []
        for (platform, name), st in self.states.items():
            top = st.newest_active()
            if top is None or (self.partial and name not in priced):
                continue
            used.append((platform, name, top))
            for e in st.entries:
                if e[0] == top[0] and e[5] is None:
                    e[5] = c
            st.best = None
            st.refreshed = c
            if st.newest_active() is None:
                self.count(name, -1)
        return used

    def waits(self, end: float) -> tuple[int, int] | None:
        """First and last cycle before ``end`` that had an anchor quote but didn't fire, since the last call."""
        first, interval = self.unseen, self.settings.interval_ms
        if first is None or first >= end:
            return None
        until = max(
            (st.refreshed + self.settings.ttl_ms for (_, name), st in self.states.items()
             if name == self.settings.anchor and st.newest_active() is not None),
            default=-1,
        )
        last = min(until // interval * interval, math.inf if end == math.inf else -(-end // interval) * interval - interval)
        self.unseen = None if end == math.inf else -(-end // interval) * interval
        return (first, int(last)) if last >= first else None

    def left(self) -> tuple[int, int | None, int | None]:
        """How many retained quotes are still active, and the largest and smallest quote time among them."""
        times = [e[0] for st in self.states.values() for e in st.entries if e[5] is None]
        return len(times), max(times, default=None), min(times, default=None)


def _make_cycle_fold(
    settings: Settings, n_universe: int, filters: Sequence[tuple[str, Callable, bool]] = (), partial: bool = False, backlog: bool = False,
    waits: bool = False, lives: bool = False, labels: bool = True,
):
    """The fold over sorted chunks of a book.

    Each chunk (``book``, ``segment``, ``chunk``) may begin with a seed row
    (``_ord`` 0) holding the incoming state (``_in``, null for none) and
    ``_limit``, the instant before which the chunk's cycles are final (null:
    drain fully).  Cycles at or after the limit are left pending in the state row
    the chunk ends with.
    """
    ttl, interval, keep, jump_name = settings.ttl_ms, settings.interval_ms, settings.history, settings.jump_filter_name

    def rejecting(st: _Series, s: tuple[str, str], quote: tuple, max_jump, flags: tuple) -> str | None:
        """Name of the first filter that rejects ``quote`` (bid, ask, ts_ms, arrival_ms)."""
        if max_jump is not None and max_jump == max_jump:
            if not (jump_ok(quote[0], st.last[0], max_jump) and jump_ok(quote[1], st.last[1], max_jump)):
                return jump_name
        if filters:
            history = [(e[3], e[4], e[0], e[1]) for e in st.entries]
            return first_rejection(filters, flags, s, st.last, quote, history)
        return None

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        state = _Book(settings, n_universe, partial)
        limit = None
        now = 0
        out: list[tuple] = []

        def drain_until(end):
            while state.pending is not None and (end is None or state.pending < end):
                c = state.pending
                used = state.run_cycle(c)
                if used is None:
                    state.pending = None
                    return
                for platform, name, top in used:
                    out.append((SNAPSHOT, key[0], top[2], platform, name, top[3], top[4], top[0], top[1], None, None, c, None, None,
                                key[1], key[2]))
                if backlog:
                    count, newest, oldest = state.left()
                    out.append((BACKLOG, key[0], count, None, None, None, None, newest, oldest, None, None, c, None, None, key[1], key[2]))
                state.pending = c + interval
                if waits:
                    state.unseen = c + interval

        def wait_until(end):
            span = state.waits(end) if waits else None
            if span is not None:
                out.append((WAIT, key[0], *[None] * 9, *span, None, key[1], key[2]))

        def bury():
            if lives:
                out.extend((LIFE, key[0], e[2], *s, e[3], e[4], e[0], e[1], None, None, e[5], until, None, key[1], key[2])
                           for s, e, until in state.gone)
            state.gone.clear()

        def close_chunk():
            if key is None:
                return
            drain_until(limit)
            wait_until(math.inf if limit is None else limit)
            state.drop_expired(math.inf if limit is None else max(now, limit))
            bury()
            out.append((STATE, key[0], *[None] * 11, _dump_state(state.states, state.pending, state.unseen), key[1], key[2]))

        names_ = ["book", "segment", "chunk", "_ord", "_in", "_limit", "platform", "rate_name", "bid", "ask",
                  "ts_ms", "arrival_ms", "seq", "max_jump", "inside", *(f"_scope_{i}" for i in range(len(filters)))]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            cols = [pdf[c].tolist() for c in names_]
            for bk, seg, chk, ordinal, carried, lim, plat, name, bid, ask, ts, arr, seq, mj, inside, *flags in zip(*cols):
                k = (bk, seg, chk)
                if k != key:
                    close_chunk()
                    key = k
                    state = _Book(settings, n_universe, partial)
                    limit, now = None, 0
                if ordinal == 0:
                    if carried is not None:
                        state = _Book(settings, n_universe, partial, carried)
                    if lim is not None and not (isinstance(lim, float) and math.isnan(lim)):
                        limit = int(lim)
                    continue
                seq, arr = int(seq), int(arr)
                if ts == ts:
                    ts = int(ts)
                if state.pending is not None and state.pending < arr:
                    drain_until(arr)
                if waits:
                    wait_until(arr)
                now = arr
                s = (plat, name)
                st = state.states.get(s)
                if st is not None and arr - st.refreshed > ttl:
                    state.drop(s)
                    st = None
                status, rejected_by = UPDATE, None
                if st is None or not st.has_last:
                    if st is None:
                        st = state.states[s] = _Series(bool(inside))
                        state.know(name, st.inside)
                    status = FIRST
                else:
                    rejected_by = rejecting(st, s, (bid, ask, ts, arr), mj, flags)
                    if rejected_by is not None:
                        status = REJECTED
                if status != REJECTED:
                    if st.newest_active() is None:
                        state.count(name, 1)
                    st.has_last = True
                    st.last, st.refreshed = (bid, ask, ts, arr), arr
                    oldest = st.retain([ts, arr, seq, bid, ask, None], keep)
                    if oldest is not None:
                        state.gone.append((s, oldest, arr))
                    if state.pending is None:
                        state.pending = -(-arr // interval) * interval
                    if waits and state.unseen is None:
                        state.unseen = -(-arr // interval) * interval
                if labels:
                    out.append((LABEL, bk, seq, plat, name, bid, ask, ts, arr, status, rejected_by, None, None, None, seg, chk))
            if key is not None:
                bury()
            if out:
                yield pd.DataFrame.from_records(out, columns=_FOLD_COLUMNS)
                out.clear()
        close_chunk()
        if out:
            yield pd.DataFrame.from_records(out, columns=_FOLD_COLUMNS)

    return fold


_FOLD_COLUMNS = [
    "kind", "book", "seq", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "status", "rejected_by",
    "cycle_ms", "until_ms", "state", "segment", "chunk",
]


def _prepared(ticks: DataFrame, scope: DataFrame, universe: DataFrame, settings: Settings, custom: Sequence[RateFilter]) -> DataFrame:
    """Ticks with what the fold needs to know of each: its filters, and whether the universe holds its instrument."""
    inside = broadcast_if_small(universe.select("rate_name", F.lit(True).alias("inside")))
    scoped = with_scope_flags(with_jump_scope(ticks, scope, settings.jump_filter_name), custom).join(inside, "rate_name", "left")
    return scoped.select(
        "book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq", "max_jump",
        F.coalesce("inside", F.lit(False)).alias("inside"), *(f"_scope_{i}" for i in range(len(custom))),
    )


def cycle_fold(
    ticks: DataFrame,
    scope: DataFrame,
    universe: DataFrame,
    n_platforms: int,
    settings: Settings = DEFAULTS,
    custom: Sequence[RateFilter] = (),
    partial: bool = False,
    backlog: bool = False,
    waits: bool = False,
    lives: bool = False,
    labels: bool = True,
) -> DataFrame:
    """Run the exact fold; returns admission labels and fired snapshots in one frame (``kind``).

    ``universe`` has a row for each instrument (``rate_name``).  ``custom`` filters run after the configured
    ones.  With ``backlog`` each fired cycle adds a row with the quotes that it left active, and with
    ``waits`` there are spans of cycles that had an anchor quote but didn't fire.  With ``lives`` each
    accepted tick adds a row that tells how long it was retained and when it was consumed.  Without ``labels``
    ticks are admitted all the same, but their labels aren't returned.

    Large books are cut where all state has expired and then into chunks of about
    ``settings.chunk_rows`` ticks, which run in parallel to an exact fixpoint.
    """
    scoped = _prepared(ticks, scope, universe, settings, custom)
    gap = book_gap_ms(settings, n_platforms)
    rows, chunks, multi = fold_chunks(scoped, ["book"], "arrival_ms", gap, settings.chunk_rows)
    fold = _make_cycle_fold(settings, universe.count(), fold_filters(custom), partial, backlog, waits, lives, labels)
    return fold_to_fixpoint(rows, chunks, FOLD_UNIT, ["arrival_ms", "seq"], fold, FOLD_SCHEMA, multi, read_again=True)


def resume_cycle_fold(
    ticks: DataFrame,
    carried: DataFrame,
    limits: DataFrame,
    scope: DataFrame,
    universe: DataFrame,
    n_platforms: int,
    settings: Settings = DEFAULTS,
    custom: Sequence[RateFilter] = (),
) -> DataFrame:
    """One incremental step of the fold for a stream.

    ``ticks`` are released ticks that follow every tick seen before, ``carried``
    holds (book, state) rows from the previous step and ``limits`` (book, _limit)
    the instant below which each book's cycles are final (null: drain fully).
    The released ticks are chunked like the batch fold; a book's first chunk
    starts from its carried state, and a book with state but no new ticks gets a
    chunk of its own so its pending cycles still run.  The result holds labels,
    snapshots of final fired cycles and the state rows of every chunk
    (:func:`fold_states` keeps each book's last).
    """
    scoped = _prepared(ticks, scope, universe, settings, custom)
    gap = book_gap_ms(settings, n_platforms)
    rows, chunks, multi = fold_chunks(scoped, ["book"], "arrival_ms", gap, settings.chunk_rows)
    state = carried.select("book", F.col("state").alias("_carried"))
    per_book = Window.partitionBy("book")
    first = F.struct("segment", "chunk") == F.min(F.struct("segment", "chunk")).over(per_book)
    last = F.struct("segment", "chunk") == F.max(F.struct("segment", "chunk")).over(per_book)
    ticked = (
        chunks.join(limits.select("book", F.col("_limit").alias("_batch_limit")), "book", "left")
        .join(state, "book", "left")
        .select(
            *FOLD_UNIT,
            F.when(last, F.col("_batch_limit")).otherwise(F.col("_limit")).alias("_limit"),
            F.when(first, F.col("_carried")).alias("_init"),
        )
    )
    idle = (
        state.join(chunks.select("book").distinct(), "book", "left_anti")
        .join(limits, "book", "left")
        .select(
            "book", F.lit(0).cast("bigint").alias("segment"), F.lit(0).cast("bigint").alias("chunk"),
            "_limit", F.col("_carried").alias("_init"),
        )
    )
    fold = _make_cycle_fold(settings, universe.count(), fold_filters(custom))
    return fold_to_fixpoint(
        rows, ticked.unionByName(idle), FOLD_UNIT, ["arrival_ms", "seq"], fold, FOLD_SCHEMA, multi, keep_states=True
    )


def fold_states(folded: DataFrame) -> DataFrame:
    """Each book's state after its last chunk; books whose series have all expired have none."""
    return (
        folded.filter(F.col("kind") == STATE)
        .groupBy("book")
        .agg(F.max_by("state", F.struct("segment", "chunk")).alias("state"))
        .filter(F.col("state") != _dump_state({}, None, None))
    )


def fold_labels(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == LABEL).select(
        "seq", "book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "status", "rejected_by"
    )


def fold_snapshots(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == SNAPSHOT).select(
        "book", "cycle_ms", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq"
    )


def fold_backlog(folded: DataFrame) -> DataFrame:
    """Quotes left active after each fired cycle, with their newest and oldest quote time."""
    return folded.filter(F.col("kind") == BACKLOG).select(
        "book", "cycle_ms", F.col("seq").alias("n_active"), F.col("ts_ms").alias("newest_ts_ms"), F.col("arrival_ms").alias("oldest_ts_ms")
    )


def fold_waits(folded: DataFrame) -> DataFrame:
    """Spans of cycles, first and last included, that had an anchor quote but didn't fire."""
    return folded.filter(F.col("kind") == WAIT).select("book", F.col("cycle_ms").alias("from_ms"), F.col("until_ms").alias("to_ms"))


def fold_lives(folded: DataFrame) -> DataFrame:
    """Accepted ticks with the cycle that consumed them (null for none) and the first instant at which they were gone."""
    return folded.filter(F.col("kind") == LIFE).select(
        "book", "platform", "rate_name", "seq", "bid", "ask", "ts_ms", "arrival_ms", F.col("cycle_ms").alias("consumed_ms"), F.col("until_ms").alias("gone_ms")
    )
