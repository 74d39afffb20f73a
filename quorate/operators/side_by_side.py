"""Quotes of several platforms side by side: the best of them at each moment, and ticks the others contradict.

A quote counts for ``max_age_ms`` at most, so an instrument's ticks are cut into spans of time that
are judged apart, each beginning with the last tick of every platform in the span before.  A busy
instrument thus spreads over many tasks, and a task remembers one tick per platform.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.admission import REJECTED, jump_ok
from quorate.settings import DEFAULTS

SPAN_MS = 60_000
INSTRUMENT = ["book", "rate_name"]
BEST_QUOTES_SCHEMA = (
    "book string, rate_name string, from_ms bigint, to_ms bigint, bid double, bid_platform string, ask double, ask_platform string"
)
MISJUDGED_SCHEMA = (
    "seq bigint, book string, platform string, rate_name string, bid double, ask double, arrival_ms bigint, status string, "
    "n_peers bigint, n_support bigint"
)
_FOLDED = ["book", "rate_name", "span_ms", "platform", "arrival_ms", "seq", "bid", "ask", "status", "carried"]
_ROWS_AT_ONCE = 10_000


def _in_spans(ticks: DataFrame, max_age_ms: int) -> DataFrame:
    """``ticks`` sorted within spans of each instrument, with the ticks ``carried`` over from the span before."""
    if max_age_ms > SPAN_MS:
        raise ValueError(f"quotes may count for {SPAN_MS} ms at most")
    start = F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(SPAN_MS))
    spanned = ticks.withColumn("span_ms", start).withColumn("carried", F.lit(False)).select(*_FOLDED)
    last = spanned.groupBy(*INSTRUMENT, "span_ms", "platform").agg(
        F.max(F.struct("arrival_ms", "seq", "bid", "ask", "status")).alias("_last")
    )
    carried = last.select(*INSTRUMENT, (F.col("span_ms") + SPAN_MS).alias("span_ms"), "platform", "_last.*", F.lit(True).alias("carried"))
    rows = spanned.unionByName(carried.filter(F.col("span_ms") - F.col("arrival_ms") <= max_age_ms))
    span = [*INSTRUMENT, "span_ms"]
    return rows.repartition(*span).sortWithinPartitions(*span, "arrival_ms", "seq")


def _fold(judge, schema: str):
    """A function for ``mapInPandas`` that hands ``judge`` the sorted rows of each span in turn."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(b[_FOLDED].itertuples(index=False, name=None) for b in batches)
        spans = groupby(rows, key=lambda row: row[:3])
        found = chain.from_iterable(judge(*key, (row[3:] for row in span)) for key, span in spans)
        while part := list(islice(found, _ROWS_AT_ONCE)):
            yield pd.DataFrame.from_records(part, columns=columns)

    return fold


def best_quotes(accepted: DataFrame, max_age_ms: int = DEFAULTS.ttl_ms) -> DataFrame:
    """Per instrument, the platforms with the best bid and the best ask, for as long as neither changes.

    A tick is on offer until the next one of its series, for ``max_age_ms`` at most; one whose prices aren't
    both finite and above 0 offers nothing.  Equal prices go to the first platform by name.  ``crossed``
    tells that the best bid is above the best ask.
    """

    def spans(book: str, name: str, start: int, ticks: Iterable[tuple]) -> Iterator[tuple]:
        offers: dict[str, tuple[float, float, int]] = {}  # bid, ask, end
        best, since, now = None, start, start
        for platform, arrival, _, bid, ask, *_ in chain(ticks, [(None, start + SPAN_MS, 0, 0.0, 0.0)]):
            # Ticks of the same instant are all taken in before the clock moves on.
            while now < arrival:
                offers = {p: offer for p, offer in offers.items() if offer[2] > now}
                top = None
                if offers:
                    high, highest = min((-offer[0], p) for p, offer in offers.items())
                    low, lowest = min((offer[1], p) for p, offer in offers.items())
                    top = (-high, highest, low, lowest)
                if top != best:
                    if best:
                        yield (book, name, since, now, *best)
                    best, since = top, now
                now = min([arrival, *(offer[2] for offer in offers.values())])
            offers.pop(platform, None)
            if 0 < bid < math.inf and 0 < ask < math.inf:
                offers[platform] = (bid, ask, arrival + max_age_ms)
        if best:
            yield (book, name, since, now, *best)

    ticks = accepted.withColumn("status", F.lit(None).cast("string")) if "status" not in accepted.columns else accepted
    found = _in_spans(ticks, max_age_ms).mapInPandas(_fold(spans, BEST_QUOTES_SCHEMA), BEST_QUOTES_SCHEMA)
    return _joined_at_borders(found).withColumn("crossed", F.col("bid") > F.col("ask"))


def _joined_at_borders(found: DataFrame) -> DataFrame:
    """Rows that go on unchanged in the next span become one; at most two rows of a span touch its borders."""
    same = ["bid", "bid_platform", "ask", "ask_platform"]
    touches = (F.pmod("from_ms", F.lit(SPAN_MS)) == 0) | (F.pmod("to_ms", F.lit(SPAN_MS)) == 0)
    # Every other row is a group of its own, so an instrument's rows are never sorted all together.
    inside = F.when(~touches, F.col("from_ms"))
    in_order = Window.partitionBy(*INSTRUMENT, "_inside").orderBy("from_ms")
    before = F.lag(F.struct(F.col("to_ms").alias("from_ms"), *same)).over(in_order)
    starts = F.coalesce(before != F.struct("from_ms", *same), F.lit(True))
    runs = found.withColumn("_inside", inside).withColumn("_starts", starts).withColumn("_run", F.count_if("_starts").over(in_order))
    joined = runs.groupBy(*INSTRUMENT, "_inside", "_run").agg(
        F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"), *(F.first(c).alias(c) for c in same)
    )
    return joined.select(*found.columns)


def misjudged_ticks(
    admitted: DataFrame, max_jump: float = DEFAULTS.max_jump, max_age_ms: int = DEFAULTS.ttl_ms, min_peers: int = 2
) -> DataFrame:
    """Ticks whose admission label most other platforms contradict.

    A tick's peers are the latest earlier ticks of the same instrument on the other platforms, whatever their label, if
    at most ``max_age_ms`` old.  A peer supports a tick that is within ``max_jump`` of it.  Returned are rejected
    ticks that more than half of their peers support, and accepted ones that fewer than half do.
    """

    def judge(book: str, name: str, start: int, ticks: Iterable[tuple]) -> Iterator[tuple]:
        latest: dict[str, tuple[float, float, int]] = {}
        for platform, arrival, seq, bid, ask, status, carried in ticks:
            if not carried:
                peers = [q for p, q in latest.items() if p != platform and arrival - q[2] <= max_age_ms]
                support = sum(jump_ok(bid, q[0], max_jump) and jump_ok(ask, q[1], max_jump) for q in peers)
                wrong = 2 * support > len(peers) if status == REJECTED else 2 * support < len(peers)
                if wrong and len(peers) >= min_peers:
                    yield (seq, book, platform, name, bid, ask, arrival, status, len(peers), support)
            latest[platform] = (bid, ask, arrival)

    return _in_spans(admitted, max_age_ms).mapInPandas(_fold(judge, MISJUDGED_SCHEMA), MISJUDGED_SCHEMA)
