"""Pricing a snapshot: consensus per instrument, the quorum gate and cross rates.

A snapshot is one set of quotes priced together, identified by ``unit`` columns:
an export of the store, a calculation cycle of a book, or an arrival window of a
book.  A snapshot row carries ``platform, rate_name, bid, ask`` and holds at most
one quote per (snapshot, platform, instrument), so platforms are counted by rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.functions.names import context_title, try_suffix_rename
from quorate.operators.joins import broadcast_if_small
from quorate.settings import DEFAULTS

FIRED, NO_ANCHOR, NO_QUORUM = "FIRED", "NO_ANCHOR", "NO_QUORUM"


def _mean_in_order(quotes: Column, field: str) -> Column:
    """Mean of the non-null ``field`` values, summed in the array's order."""
    values = F.transform(F.filter(quotes, lambda q: q[field].isNotNull()), lambda q: q[field])
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def consensus(snapshot: DataFrame, unit: Sequence[str], min_sources: int = DEFAULTS.min_sources) -> DataFrame:
    """Unweighted mean bid and ask per instrument, kept with quotes from ``min_sources`` platforms.

    A snapshot holds one quote per platform, so each group is configuration-sized;
    its quotes are summed in platform order, which makes the mean independent of
    partitioning, retries and micro-batch splits down to the last bit.
    """
    unit = list(unit)
    quotes = F.array_sort(F.collect_list(F.struct("platform", "bid", "ask")))
    return (
        snapshot.groupBy(*unit, "rate_name")
        .agg(quotes.alias("_quotes"), F.count("*").alias("n_sources"))
        .filter(F.col("n_sources") >= min_sources)
        .select(
            *unit, "rate_name",
            _mean_in_order(F.col("_quotes"), "bid").alias("bid"),
            _mean_in_order(F.col("_quotes"), "ask").alias("ask"),
            "n_sources",
        )
    )


def cycle_gate(
    snapshot: DataFrame,
    units: DataFrame,
    universe: DataFrame,
    unit: Sequence[str],
    anchor: str = DEFAULTS.anchor,
    min_sources: int = DEFAULTS.min_sources,
) -> DataFrame:
    """Label each snapshot FIRED, NO_ANCHOR or NO_QUORUM.

    ``units`` lists the snapshots to label (possibly empty ones).  ``short_rate``
    names the universe instrument of smallest position that lacks a quorum.  The
    universe is configuration-sized: each snapshot carries at most one array of
    its quorate positions, so no snapshot is paired with every instrument.
    """
    unit = list(unit)
    uni = broadcast_if_small(universe.select("rate_name", "position"))
    n_universe = universe.count()
    counts = snapshot.groupBy(*unit, "rate_name").agg(F.count("*").alias("_n"))
    per_unit = (
        counts.join(uni, "rate_name", "left")
        .groupBy(*unit)
        .agg(
            F.max(F.col("rate_name") == anchor).alias("_has_anchor"),
            F.collect_set(F.when(F.col("_n") >= min_sources, F.col("position"))).alias("_quorate"),
        )
    )
    all_positions = F.sequence(F.lit(0), F.lit(n_universe - 1)) if n_universe > 0 else F.array().cast("array<int>")
    missing = F.array_min(F.array_except(all_positions, F.col("_quorate")))
    labelled = (
        units.select(*unit).distinct()
        .join(per_unit, unit, "left")
        .withColumn("_missing", F.when(F.coalesce(F.col("_has_anchor"), F.lit(False)), missing))
        .withColumn(
            "outcome",
            F.when(~F.coalesce(F.col("_has_anchor"), F.lit(False)), F.lit(NO_ANCHOR))
            .when(F.col("_missing").isNotNull(), F.lit(NO_QUORUM))
            .otherwise(F.lit(FIRED)),
        )
    )
    names = uni.select(F.col("position").alias("_missing"), F.col("rate_name").alias("short_rate"))
    return labelled.join(names, "_missing", "left").select(*unit, "outcome", "short_rate")


def cross_rates(
    consensus_rows: DataFrame,
    unit: Sequence[str],
    universe: DataFrame,
    anchor: str = DEFAULTS.anchor,
    fired: DataFrame | None = None,
) -> DataFrame:
    """Price every universe instrument against the anchor; rename xxxUSD to xxxTRY.

    The anchor passes through as its consensus.  Any other instrument is (anchor
    bid x its bid, anchor ask x its ask), a product of means.  ``fired`` (unit
    columns) restricts the result to snapshots that fired.  The anchor is read
    with a window over the snapshot, not a self-join.
    """
    unit = list(unit)
    subscribed = universe.select("rate_name", F.lit(True).alias("_subscribed"))
    rows = consensus_rows.join(broadcast_if_small(subscribed), "rate_name", "left")
    if fired is not None:
        rows = rows.join(fired.select(*unit), unit, "left_semi")
    w = Window.partitionBy(*unit)
    is_anchor = F.col("rate_name") == anchor
    a_bid = F.max(F.when(is_anchor, F.col("bid"))).over(w)
    a_ask = F.max(F.when(is_anchor, F.col("ask"))).over(w)
    priced = rows.select(
        *unit, "rate_name", "_subscribed",
        F.when(is_anchor, F.col("bid")).otherwise(a_bid * F.col("bid")).alias("bid"),
        F.when(is_anchor, F.col("ask")).otherwise(a_ask * F.col("ask")).alias("ask"),
    ).filter(F.col("_subscribed") & (F.col("bid").isNotNull() | F.col("ask").isNotNull()))
    return priced.select(*unit, try_suffix_rename(F.col("rate_name")).alias("rate_name"), "bid", "ask")


def price_sources(snapshot: DataFrame, unit: Sequence[str], universe: DataFrame, anchor: str = DEFAULTS.anchor) -> DataFrame:
    """The snapshot ticks behind each rate that :func:`cross_rates` makes of a fired snapshot.

    A rate comes from the ticks of its own instrument and, unless that is the anchor, from the
    anchor's ticks too.  ``snapshot`` rows also carry ``seq`` and ``ts_ms``.
    """
    unit = list(unit)
    names = broadcast_if_small(universe.select("rate_name"))
    priced = snapshot.join(names, "rate_name", "left_semi")
    # A snapshot prices few instruments, so their names fit beside each of the anchor's ticks.
    others = priced.filter(F.col("rate_name") != anchor).groupBy(*unit).agg(F.collect_set("rate_name").alias("_priced"))
    of_anchor = snapshot.filter(F.col("rate_name") == anchor).join(others, unit).withColumn("_priced", F.explode("_priced"))
    rows = priced.withColumn("_priced", F.col("rate_name")).unionByName(of_anchor)
    return rows.select(
        *unit, try_suffix_rename(F.col("_priced")).alias("rate_name"), "seq", F.col("rate_name").alias("source_name"),
        "platform", "bid", "ask", "ts_ms",
    )


def price_snapshots(
    snapshot: DataFrame,
    units: DataFrame,
    universe: DataFrame,
    unit: Sequence[str],
    anchor: str = DEFAULTS.anchor,
    min_sources: int = DEFAULTS.min_sources,
) -> DataFrame:
    """Gate, consensus and cross rates in one: the rates of every fired snapshot."""
    gate = cycle_gate(snapshot, units, universe, unit, anchor, min_sources)
    fired = gate.filter(F.col("outcome") == FIRED)
    return cross_rates(consensus(snapshot, unit, min_sources), unit, universe, anchor, fired)


def quote_context(snapshot: DataFrame, unit: Sequence[str], anchor: str = DEFAULTS.anchor) -> DataFrame:
    """Per (snapshot, instrument): a map from ``PLATFORM + Name + Bid|Ask`` to the price.

    The map holds the instrument's own quotes and, for other instruments, the
    anchor's quotes as well; Name is the instrument in title case (Eurusd).  Where an instrument's
    name differs from the anchor's in case only, its own quote wins.
    """
    unit = list(unit)
    title = context_title(F.col("rate_name"))
    entries = snapshot.select(
        *unit, "rate_name",
        F.array(
            F.struct(F.concat(F.col("platform"), title, F.lit("Bid")).alias("k"), F.col("bid").alias("v")),
            F.struct(F.concat(F.col("platform"), title, F.lit("Ask")).alias("k"), F.col("ask").alias("v")),
        ).alias("_kv"),
    )
    own = entries.groupBy(*unit, "rate_name").agg(F.flatten(F.collect_list("_kv")).alias("_own"))
    anchor_kv = own.filter(F.col("rate_name") == anchor).select(*unit, F.col("_own").alias("_anchor"))
    joined = own.join(anchor_kv, unit, "left")
    own_keys = F.transform("_own", lambda e: e["k"])
    merged = F.when(
        (F.col("rate_name") == anchor) | F.col("_anchor").isNull(), F.col("_own")
    ).otherwise(F.concat(F.col("_own"), F.filter("_anchor", lambda e: ~F.array_contains(own_keys, e["k"]))))
    return joined.select(*unit, "rate_name", F.map_from_entries(merged).alias("context"))


Formula = Callable[[Column, Column], tuple[Column, Column]]


def mean_of_suffix(context: Column, suffix: Column) -> Column:
    """Mean of the context values whose key ends with ``suffix`` (null when none)."""
    vals = F.map_values(F.map_filter(context, lambda k, v: k.endswith(suffix)))
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def count_of_suffix(context: Column, suffix: Column) -> Column:
    return F.size(F.map_filter(context, lambda k, v: k.endswith(suffix)))


def default_formula(anchor: str = DEFAULTS.anchor, min_sources: int = DEFAULTS.min_sources) -> Formula:
    """The built-in pricing written as a context formula: the anchor's mean, or anchor mean x own mean.

    Under quorum a side is null, as the built-in formula refuses to price it.
    """
    a_title = anchor[0].upper() + anchor[1:].lower()

    def formula(context: Column, rate_name: Column) -> tuple[Column, Column]:
        title = context_title(rate_name)
        sides = []
        for side in ("Bid", "Ask"):
            own_sfx = F.concat(title, F.lit(side))
            anc_sfx = F.lit(a_title + side)
            own = F.when(count_of_suffix(context, own_sfx) >= min_sources, mean_of_suffix(context, own_sfx))
            anc = F.when(count_of_suffix(context, anc_sfx) >= min_sources, mean_of_suffix(context, anc_sfx))
            sides.append(F.when(rate_name == anchor, anc).otherwise(anc * own))
        return sides[0], sides[1]

    return formula


def custom_formula(contexts: DataFrame, unit: Sequence[str], formula: Formula | str) -> DataFrame:
    """Price each context with a user formula instead of the built-in one.

    ``formula`` is a callable ``(context, rate_name) -> (bid, ask)`` building
    Column expressions (kept inside whole-stage code generation), or SQL text
    over ``context`` and ``rate_name`` that yields a struct with ``bid`` and
    ``ask``.  A result that is not a pair of numbers is an error.
    """
    unit = list(unit)
    if isinstance(formula, str):
        pair = F.expr(formula)
        bid, ask = pair["bid"], pair["ask"]
    else:
        bid, ask = formula(F.col("context"), F.col("rate_name"))
    out = contexts.select(*unit, "rate_name", bid.alias("bid"), ask.alias("ask"))
    for c in ("bid", "ask"):
        dtype = dict(out.dtypes)[c]
        if dtype not in ("double", "float", "int", "bigint") and not dtype.startswith("decimal"):
            raise TypeError(f"formula must return numbers, got {c} of type {dtype}")
    out = out.select(*unit, "rate_name", F.col("bid").cast("double"), F.col("ask").cast("double"))
    return out.select(*unit, try_suffix_rename(F.col("rate_name")).alias("rate_name"), "bid", "ask")
