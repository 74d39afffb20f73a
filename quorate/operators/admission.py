"""Tick admission: the spike filter chain over each series' last accepted tick.

A series is (book, platform, rate_name), taken in (arrival_ms, seq) order.  Its
first tick, or the first after ``ttl_ms`` without an accepted tick, is FIRST and
skips every filter.  Later ticks are tested by each filter in scope, in declared
order; the first rejection wins and an error inside a filter counts as one.  An
accepted tick (FIRST or UPDATE) becomes the new baseline and refreshes the
series; a REJECTED tick changes nothing.

The baseline is the last *accepted* tick, so the result is recursive and cannot
be written with ``lag``.  It runs as a streaming fold over sorted partitions: rows
are hash-partitioned by series segment, sorted, and folded batch by batch with
O(1) state, so no series is ever collected into memory.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorate.operators.joins import broadcast_if_small
from quorate.operators.fixpoint import STATE_KIND, fold_to_fixpoint
from quorate.operators.segments import fold_chunks
from quorate.schemas import ADMITTED_COLUMNS, SERIES_KEYS
from quorate.settings import DEFAULTS

FIRST, UPDATE, REJECTED = "FIRST", "UPDATE", "REJECTED"
_STATUSES = pa.array([FIRST, UPDATE, REJECTED])

ADMITTED_SCHEMA = (
    "seq bigint, book string, platform string, rate_name string, bid double, ask double, "
    "ts_ms bigint, arrival_ms bigint, status string, rejected_by string"
)


def jump_ok(new: float, last: float, max_jump: float) -> bool:
    """``abs(new - last) / last <= max_jump`` in IEEE arithmetic.

    A zero or NaN baseline rejects (the quotient is inf or NaN) and a negative one
    accepts any finite price (the quotient is negative).
    """
    d = abs(new - last)
    if last == 0.0:
        return d > 0.0 and max_jump == math.inf
    return d / last <= max_jump


def jump_ok_array(new: np.ndarray, last: np.ndarray, max_jump: np.ndarray) -> np.ndarray:
    """:func:`jump_ok` over arrays; a NaN ``max_jump`` (out of scope) always passes."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        d = np.abs(new - last)
        q = np.where(last == 0.0, np.where(d > 0.0, np.inf, np.nan), d / last)
        return np.isnan(max_jump) | (q <= max_jump)


def starts_of_runs(batch: pa.RecordBatch, unit: Sequence[str]) -> np.ndarray:
    """First rows of the runs of rows that are equal in all columns of ``unit``."""
    new = np.zeros(batch.num_rows, dtype=bool)
    new[:1] = True
    for c in unit:
        after, before = batch.column(c)[1:], batch.column(c)[:-1]
        differs = pc.coalesce(pc.not_equal(after, before), pc.xor(pc.is_null(after), pc.is_null(before)))
        new[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


Quote = dict  # bid, ask, ts_ms, arrival_ms


@dataclass(frozen=True)
class RateFilter:
    """A user-supplied accept predicate over (platform, rate_name, last accepted, candidate).

    ``accept`` gets the platform, the instrument and two dicts with ``bid``,
    ``ask``, ``ts_ms`` and ``arrival_ms``, and returns True to accept.  ``scope``
    limits the series it applies to: a boolean Column over the tick, a frame of
    (platform, rate_name) pairs, or None for every series.  With ``sees_history`` it also
    gets the series' retained accepted ticks, newest arrival first.
    """

    name: str
    accept: Callable[..., bool]
    scope: Column | DataFrame | None = field(default=None, compare=False)
    sees_history: bool = False


def fold_filters(custom: Sequence[RateFilter]) -> list[tuple[str, Callable, bool]]:
    """What a fold needs of each filter: name, predicate, and whether it sees history."""
    return [(f.name, f.accept, f.sees_history) for f in custom]


def _quote(values: Sequence) -> Quote:
    return dict(zip(("bid", "ask", "ts_ms", "arrival_ms"), values, strict=True))


def first_rejection(
    filters: Sequence[tuple[str, Callable, bool]], flags: Sequence[bool], series: tuple[str, str],
    last: Sequence, quote: Sequence, history: Sequence[Sequence],
) -> str | None:
    """Name of the first filter in scope that rejects ``quote``; an error inside a filter counts as a rejection.

    Quotes are (bid, ask, ts_ms, arrival_ms).
    """
    for (name, accept, sees_history), in_scope in zip(filters, flags, strict=True):
        if not in_scope:
            continue
        try:
            more = ([_quote(h) for h in history],) if sees_history else ()
            if not accept(*series, _quote(last), _quote(quote), *more):
                return name
        except Exception:
            return name
    return None


def with_scope_flags(ticks: DataFrame, custom: Sequence[RateFilter]) -> DataFrame:
    """``ticks`` with ``_scope_<i>``: whether the filter at place i applies."""
    out = ticks
    for i, flt in enumerate(custom):
        flag = f"_scope_{i}"
        if flt.scope is None:
            out = out.withColumn(flag, F.lit(True))
        elif isinstance(flt.scope, Column):
            out = out.withColumn(flag, F.coalesce(flt.scope, F.lit(False)))
        else:
            pairs = broadcast_if_small(
                flt.scope.select("platform", "rate_name").distinct().withColumn(flag, F.lit(True))
            )
            out = out.join(pairs, ["platform", "rate_name"], "left").withColumn(
                flag, F.coalesce(F.col(flag), F.lit(False))
            )
    return out


def with_jump_scope(ticks: DataFrame, scope: DataFrame, filter_name: str = DEFAULTS.jump_filter_name) -> DataFrame:
    """Attach ``max_jump`` from a filter_scope frame (null when the jump filter does not apply)."""
    jumps = broadcast_if_small(
        scope.filter(F.col("filter_name") == filter_name).select("platform", "rate_name", "max_jump")
    )
    return ticks.join(jumps, ["platform", "rate_name"], "left")


def admission_fold(
    ticks: DataFrame,
    ttl_ms: int = DEFAULTS.ttl_ms,
    custom: Sequence[RateFilter] = (),
    jump_filter_name: str = DEFAULTS.jump_filter_name,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
    chunk_rows: int = DEFAULTS.chunk_rows,
    keep: int = DEFAULTS.history,
) -> DataFrame:
    """Label ticks that carry a ``max_jump`` column (null = jump filter out of scope).

    ``extra_keys`` name further columns that split series apart (for example a
    scenario or threshold being compared); they are passed through to the output,
    as are the ``carry`` columns, which do not split series.  A series is cut at
    idle gaps and into chunks of about ``chunk_rows`` ticks, folded in parallel
    to an exact fixpoint (:mod:`quorate.operators.fixpoint`).  Filters that see history get the
    last ``keep`` accepted ticks.
    """
    custom = list(custom)
    keys = SERIES_KEYS + list(extra_keys)
    extra = list(extra_keys) + list(carry)
    prepared = with_scope_flags(ticks, custom)
    cols = ["book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms", "seq", "max_jump", *extra]
    cols += [f"_scope_{i}" for i in range(len(custom))]
    rows, chunks, multi = fold_chunks(prepared.select(*cols), keys, "arrival_ms", ttl_ms, chunk_rows)
    unit = [*keys, "segment", "chunk"]
    fold = _make_fold(ttl_ms, fold_filters(custom), jump_filter_name, unit, extra, keep)
    types = dict(ticks.dtypes)
    schema = ADMITTED_SCHEMA + "".join(f", {c} {types[c]}" for c in extra)
    schema += ", segment bigint, chunk bigint, kind string, state string"
    labels = fold_to_fixpoint(rows, chunks, unit, ["arrival_ms", "seq"], fold, schema, multi, arrow=True)
    return labels.select(*ADMITTED_COLUMNS, *extra)


def _dump(bid: float, ask: float, ts, refreshed, history: Sequence[tuple]) -> str:
    return json.dumps([bid, ask, ts, refreshed, list(history)])


def _nan_as_null(column: pa.Array) -> pa.Array:
    """``column`` with null for each NaN, as labels hold prices that aren't numbers."""
    return pc.if_else(pc.is_nan(column), None, column) if pa.types.is_floating(column.type) else column


def _make_fold(
    ttl_ms: int, custom: list[tuple[str, Callable, bool]], jump_name: str, unit: list[str], extra: list[str], keep: int
):
    """The fold over sorted Arrow batches; columns that it only passes on are never unpacked."""
    remembers = any(sees_history for *_, sees_history in custom)
    label_cols = ["seq", "book", "platform", "rate_name", "bid", "ask", "ts_ms", "arrival_ms"]
    passed_on = [*extra, *(c for c in unit if c not in label_cols and c not in extra)]
    columns = [*label_cols, "status", "rejected_by", *passed_on, "kind", "state"]
    reasons = [jump_name, *(name for name, *_ in custom)]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        last = None  # bid, ask, ts_ms and arrival_ms of the last accepted tick
        history: deque[tuple] = deque(maxlen=keep)  # newest first; filled only for filters that see it
        states: list[tuple] = []

        def close() -> None:
            if key is not None:
                states.append((*key, _dump(*last, history) if last is not None else None))

        def state_rows(like: pa.Schema) -> pa.RecordBatch:
            values = dict(zip([*unit, "state"], zip(*states)), kind=[STATE_KIND] * len(states))
            types = {c: like.field(c).type if c in like.names else pa.string() for c in columns}
            rows = [pa.array(values[c], types[c]) if c in values else pa.nulls(len(states), types[c]) for c in columns]
            states.clear()
            return pa.RecordBatch.from_arrays(rows, columns)

        schema = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            schema = batch.schema
            begins = starts_of_runs(batch, unit)
            keys = list(zip(*(batch.column(c).take(pa.array(begins)).to_pylist() for c in unit)))
            data = batch.column("_ord").to_numpy() == 1
            bid, ask, arrival, jump = (
                batch.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in ("bid", "ask", "arrival_ms", "max_jump")
            )
            bids, asks, arrivals = bid.tolist(), ask.tolist(), batch.column("arrival_ms").to_pylist() if custom else arrival.tolist()
            times = batch.column("ts_ms")
            # After a silence of ttl_ms a tick is FIRST whatever came before it.
            silent = np.zeros(n, dtype=bool)
            silent[1:] = arrival[1:] - arrival[:-1] > ttl_ms
            status = np.where(silent, 0, 1).astype(np.int8)  # places in _STATUSES
            rejected_by = np.full(n, -1, dtype=np.int64)  # places in ``reasons``
            if custom:
                flags = [batch.column(f"_scope_{i}").to_pylist() for i in range(len(custom))]
                platforms, names = batch.column("platform").to_pylist(), batch.column("rate_name").to_pylist()
                stops = np.arange(n)
            else:
                # Other rows are accepted if the row before them is.
                passes = jump_ok_array(bid[1:], bid[:-1], jump[1:]) & jump_ok_array(ask[1:], ask[:-1], jump[1:])
                stops = np.flatnonzero(~(silent[1:] | passes)) + 1
            stops, place = [*stops.tolist(), n], 0

            def quote(i: int) -> tuple:
                return bids[i], asks[i], times[i].as_py(), int(arrivals[i])

            for k, begin, end in zip(keys, begins.tolist(), [*begins[1:].tolist(), n]):
                if k != key:
                    close()
                    key, last = k, None
                    history.clear()
                if not data[begin]:
                    seed = batch.column("_in")[begin].as_py()
                    if seed is not None:
                        *last, kept = json.loads(seed)
                        history.extend(map(tuple, kept))
                    begin += 1
                i = begin
                while i < end:
                    if last is None or arrivals[i] - last[3] > ttl_ms:
                        status[i] = 0
                        history.clear()
                    else:
                        failed, most = None, jump[i]
                        if most == most and not (jump_ok(bids[i], last[0], most) and jump_ok(asks[i], last[1], most)):
                            failed = jump_name
                        elif custom:
                            failed = first_rejection(
                                custom, [f[i] for f in flags], (platforms[i], names[i]), last, quote(i), history
                            )
                        if failed is not None:
                            status[i], rejected_by[i] = 2, reasons.index(failed)
                            i += 1
                            continue
                        status[i] = 1
                    while stops[place] <= i:
                        place += 1
                    i = min(stops[place], end)
                    last = quote(i - 1)
                    if remembers:
                        history.appendleft(last)
            ticks = batch if data.all() else batch.filter(pa.array(data))
            by = rejected_by[data]
            made = {
                "status": _STATUSES.take(pa.array(status[data])),
                "rejected_by": pa.array(reasons, pa.string()).take(pa.array(by, mask=by < 0)),
                "kind": pa.repeat("label", len(by)),
                "state": pa.nulls(len(by), pa.string()),
            }
            yield pa.RecordBatch.from_arrays([made[c] if c in made else _nan_as_null(ticks.column(c)) for c in columns], columns)
            if states:
                yield state_rows(schema)
        close()
        if states:
            yield state_rows(schema)

    return fold


def sweep_counts(
    ticks: DataFrame, thresholds: Sequence[float], ttl_ms: int = DEFAULTS.ttl_ms, chunk_rows: int = DEFAULTS.chunk_rows
) -> DataFrame:
    """How many ticks of each chunk of a series would be FIRST, UPDATE and REJECTED per jump threshold.

    ``ticks`` carry ``max_jump``, which each threshold replaces unless it is null.  A series is sorted and
    read once for all thresholds, and only the counts leave the fold.
    """
    rows, chunks, multi = fold_chunks(
        ticks.select(*SERIES_KEYS, "bid", "ask", "arrival_ms", "seq", "max_jump"), SERIES_KEYS, "arrival_ms", ttl_ms, chunk_rows
    )
    unit = [*SERIES_KEYS, "segment", "chunk"]
    fold = _make_sweep_fold([float(t) for t in thresholds], ttl_ms, unit)
    schema = (
        "book string, platform string, rate_name string, segment bigint, chunk bigint, kind string, state string, "
        "threshold double, n_first bigint, n_update bigint, n_rejected bigint"
    )
    return fold_to_fixpoint(rows, chunks, unit, ["arrival_ms", "seq"], fold, schema, multi)


def _make_sweep_fold(thresholds: list[float], ttl_ms: int, unit: list[str]):
    columns = [*unit, "kind", "state", "threshold", "n_first", "n_update", "n_rejected"]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        lasts: list = []  # per threshold: bid, ask and arrival of the last accepted tick, or None
        counts: list[list[int]] = []  # per threshold: FIRST, UPDATE, REJECTED
        out: list[tuple] = []

        def close() -> None:
            if key is not None:
                out.extend((*key, "count", None, t, *c) for t, c in zip(thresholds, counts))
                out.append((*key, STATE_KIND, json.dumps(lasts), None, None, None, None))

        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            changed = np.zeros(n, dtype=bool)
            changed[0] = True
            for c in unit:
                values = pdf[c].to_numpy()
                changed[1:] |= values[1:] != values[:-1]
            begins = np.flatnonzero(changed).tolist()
            keys = list(zip(*(pdf[c].iloc[begins].tolist() for c in unit)))
            seeded = pdf["_ord"].to_numpy() == 0
            seeds = pdf["_in"].tolist()
            bid, ask, jump = (pdf[c].to_numpy(dtype="float64") for c in ("bid", "ask", "max_jump"))
            arrival = pdf["arrival_ms"].to_numpy(dtype="float64")
            bids, asks, arrivals = bid.tolist(), ask.tolist(), arrival.tolist()
            follows = ~changed[1:] & ~seeded[1:] & ~seeded[:-1] & (arrival[1:] - arrival[:-1] <= ttl_ms)
            # Per threshold, the rows that would not be an UPDATE if the row before them was the last accepted one.
            stops = []
            for t in thresholds:
                limit = np.where(np.isnan(jump[1:]), np.nan, t)
                passes = follows & jump_ok_array(bid[1:], bid[:-1], limit) & jump_ok_array(ask[1:], ask[:-1], limit)
                stops.append([*(np.flatnonzero(~passes) + 1).tolist(), n])
            places = [0] * len(thresholds)
            for k, begin, end in zip(keys, begins, [*begins[1:], n]):
                if k != key:
                    close()
                    key, lasts, counts = k, [None] * len(thresholds), [[0, 0, 0] for _ in thresholds]
                if seeded[begin]:
                    if seeds[begin] is not None:
                        lasts = json.loads(seeds[begin])
                    begin += 1
                if begin == end:
                    continue
                free = math.isnan(jump[begin])
                for which, t in enumerate(thresholds):
                    stop, place, last, count, i = stops[which], places[which], lasts[which], counts[which], begin
                    while i < end:
                        if last is None or arrivals[i] - last[2] > ttl_ms:
                            count[0] += 1
                        elif free or (jump_ok(bids[i], last[0], t) and jump_ok(asks[i], last[1], t)):
                            count[1] += 1
                        else:
                            count[2] += 1
                            i += 1
                            continue
                        while stop[place] <= i:
                            place += 1
                        following = min(stop[place], end)
                        count[1] += following - i - 1
                        i = following
                        last = [bids[i - 1], asks[i - 1], arrivals[i - 1]]
                    places[which], lasts[which] = place, last
            if out:
                yield pd.DataFrame.from_records(out, columns=columns)
                out.clear()
        close()
        if out:
            yield pd.DataFrame.from_records(out, columns=columns)

    return fold


def admit_ticks(
    ticks: DataFrame,
    scope: DataFrame,
    ttl_ms: int = DEFAULTS.ttl_ms,
    custom: Sequence[RateFilter] = (),
) -> DataFrame:
    """Label every tick FIRST, UPDATE or REJECTED, naming the rejecting filter.

    ``scope`` is a filter_scope frame (platform, rate_name, filter_name, max_jump).
    """
    return admission_fold(with_jump_scope(ticks, scope), ttl_ms, custom).select(*ADMITTED_COLUMNS)


def jump_filter(
    ticks: DataFrame,
    max_jump: float = DEFAULTS.max_jump,
    rates: Sequence[str] = DEFAULTS.default_jump_scope,
    ttl_ms: int = DEFAULTS.ttl_ms,
    chunk_rows: int = DEFAULTS.chunk_rows,
) -> DataFrame:
    """The jump filter alone, in scope for the listed instruments on every platform."""
    scoped = ticks.withColumn(
        "max_jump", F.when(F.col("rate_name").isin(list(rates)), F.lit(float(max_jump))).cast("double")
    )
    return admission_fold(scoped, ttl_ms, chunk_rows=chunk_rows).select(*ADMITTED_COLUMNS)


def accepted(admitted: DataFrame) -> DataFrame:
    """FIRST and UPDATE rows."""
    return admitted.filter(F.col("status").isin(FIRST, UPDATE))
