"""Exact sequential folds over chunked keys, run in parallel to a fixpoint.

A fold whose state is carried from row to row (admission, exact cycles) cannot
be split by key alone when one key holds a large share of the rows.  Here each
key is cut into chunks (see :func:`quorate.operators.segments.fold_chunks`) and
every chunk is folded in its own task:

1. Pass 0 folds every chunk from an empty state.  The first chunk of a segment
   truly starts empty; the others are a guess.
2. Each chunk's incoming state should be the outgoing state of the chunk before
   it.  Chunks whose incoming state differs from that are folded again, in
   parallel, from the right state.
3. Step 2 repeats until no chunk changes.  Then every chunk started from the
   state the chunk before it ended with, so the result is the sequential fold.

A fold forgets its start once both runs accept the same row, so step 2 usually
changes no outgoing state and the job ends after two passes.  Nothing is capped:
a chain of chunks that keep changing is followed to its end, a pass at a time.

The fold function sees each chunk as one contiguous sorted run that begins with
a seed row (``_ord`` 0) holding ``_in`` (incoming state text, null for empty)
and ``_limit`` (the first time of the next chunk, null for the last one).  It
emits its result rows plus one ``kind == "state"`` row per chunk with the
outgoing state text in ``state``.  A segment's first chunk starts from the
chunk table's ``_init`` (a state carried in from earlier input, null for none).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.joins import broadcast_if_small
from quorate.session import cut_lineage, written_once

STATE_KIND = "state"


def _match(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` with null-safe equality, keeping one copy of the join columns."""
    a, b = left.alias("_a"), right.alias("_b")
    on = [F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in cols]
    joined = a.join(b, on, how)
    if how in ("left_semi", "left_anti"):
        return joined
    rest = [F.col(f"_b.{c}") for c in right.columns if c not in cols]
    return joined.select(*[F.col(f"_a.{c}") for c in left.columns], *rest)


def _folded(data: DataFrame, seeds: DataFrame, unit: list[str], order: list[str], fold: Callable, schema: str, arrow: bool):
    rows = data.withColumn("_ord", F.lit(1)).unionByName(seeds.withColumn("_ord", F.lit(0)), allowMissingColumns=True)
    # Numbers are compared faster than the texts of a key, most of which begin alike.
    named = rows.repartition(*unit).withColumn("_unit", F.xxhash64(*unit))
    ordered = named.sortWithinPartitions("_unit", *unit, "_ord", *order)
    return ordered.mapInArrow(fold, schema) if arrow else ordered.mapInPandas(fold, schema)


def fold_to_fixpoint(
    rows: DataFrame,
    chunks: DataFrame,
    unit: Sequence[str],
    order: Sequence[str],
    fold: Callable,
    schema: str,
    multi: bool = True,
    keep_states: bool = False,
    read_again: bool = False,
    arrow: bool = False,
) -> DataFrame:
    """Run ``fold`` over ``rows`` chunk by chunk until every chunk's start state is exact.

    ``unit`` names the chunk (its last column is ``chunk``, the rest the segment),
    ``order`` the row order inside a chunk, and ``chunks`` holds one row per chunk
    with ``_limit`` and optionally ``_init``.  ``multi`` False says every segment
    is a single chunk.  Returns the fold's non-state rows (with ``keep_states``
    the state rows too), each chunk's from the pass that folded it from its exact
    incoming state.  ``read_again`` says that the result is read more than once, so
    that it is written even if one pass is exact.  ``arrow`` says that the fold takes and gives
    Arrow record batches instead of pandas frames.
    """
    unit, order = list(unit), list(order)
    group = unit[:-1]
    init = F.col("_init") if "_init" in chunks.columns else F.lit(None).cast("string")
    chunks = chunks.select(*unit, "_limit", init.alias("_init"))
    kinds = F.lit(True) if keep_states else F.col("kind") != STATE_KIND
    first = _folded(rows, chunks.select(*unit, "_limit", F.col("_init").alias("_in")), unit, order, fold, schema, arrow)
    if not multi:
        # Every segment is a single chunk, which starts from its known state: one pass is exact.
        return (written_once(first, "fold") if read_again else first).filter(kinds)

    kept = written_once(first, "fold")
    # A segment's only chunk was exact from the start: passes look only at segments with several.
    several = cut_lineage(chunks.groupBy(*group).count().filter(F.col("count") > 1).drop("count"))
    linked = cut_lineage(_match(chunks, broadcast_if_small(several), group, "left_semi"))
    starts = linked.select(*unit, "_init")
    used = linked.select(*unit, F.col("_init").alias("_in"), F.lit(0).alias("_pass"))
    finals = cut_lineage(_match(
        kept.filter(F.col("kind") == STATE_KIND).select(*unit, F.col("state").alias("_out")),
        broadcast_if_small(linked.select(*unit)), unit, "left_semi",
    ))
    passes = []
    previous = Window.partitionBy(*group).orderBy("chunk")
    while True:
        before = F.lag("_out").over(previous)
        wanted = _match(finals, starts, unit).select(
            *unit, F.when(F.lag("chunk").over(previous).isNull(), F.col("_init")).otherwise(before).alias("_want")
        )
        changed = cut_lineage(
            _match(wanted, used, unit)
            .filter(~F.col("_want").eqNullSafe(F.col("_in")))
            .select(*unit, F.col("_want").alias("_in"))
        )
        if changed.isEmpty():
            break
        which = broadcast_if_small(changed.select(*unit))
        seeds = _match(changed, linked.select(*unit, "_limit"), unit)
        out = written_once(_folded(_match(rows, which, unit, "left_semi"), seeds, unit, order, fold, schema, arrow), "fold")
        passes.append(out)
        used = cut_lineage(
            _match(used, which, unit, "left_anti").unionByName(changed.withColumn("_pass", F.lit(len(passes))))
        )
        finals = cut_lineage(
            _match(finals, which, unit, "left_anti").unionByName(
                out.filter(F.col("kind") == STATE_KIND).select(*unit, F.col("state").alias("_out"))
            )
        )
    # Each chunk's rows come from its last pass; few chunks had more than one.
    again = used.filter(F.col("_pass") > 0)
    result = _match(kept.filter(kinds), broadcast_if_small(again.select(*unit)), unit, "left_anti")
    for n, out in enumerate(passes, 1):
        latest = again.filter(F.col("_pass") == n).select(*unit)
        result = result.unionByName(_match(out.filter(kinds), broadcast_if_small(latest), unit, "left_semi"))
    return result
