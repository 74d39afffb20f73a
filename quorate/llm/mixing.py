"""Mix sources to target weights by capped water-filling, with DataFrame functions only.

Every source may give at most ``max_epochs`` times its own size.  Sources that
would exceed that are held there, and what they leave is shared among the
others by weight until none is above its limit.

Edge cases: a null or empty text has size 0 and is never taken; documents
without a source form one source of their own; repeated rows with one id are
taken together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorate.operators.joins import broadcast_if_small
from quorate.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Draws are 40-bit numbers; their upper 10 bits name the bucket that sizes are summed by.
_DRAWS, _BUCKETS = 1 << 40, 1 << 10


def word_count(text: Column) -> Column:
    """Words of ``text`` (runs without white space); null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Target of each source, from one row per source (source, source_size).

    Sources take ``weights`` in turn, in code point order with null last.  In the
    order of limit over weight, a source is held at its limit while the limit is
    below its part of what the sources before it leave; the first one that is
    not sets the level for all that follow.
    """
    every = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("held", F.col("limit") <= F.col("weight") * F.col("level"))
        .withColumn("common", F.max(F.when(~F.col("held"), F.col("level"))).over(every))
        .select(
            "source",
            "source_size",
            F.when(F.col("held"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("common"))).alias("target"),
        )
    )


def _draw(id_column: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(_DRAWS))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """Per source: source_size, target, whole repetitions of every document, and the last draw taken once more.

    ``docs`` has (id, source, size).  The extra, fractional repetition goes to
    the documents with the smallest seeded draws whose sizes add up to the rest
    of the target.  Sizes are summed per bucket of draws, so only the bucket
    that holds the boundary is looked at draw by draw.
    """
    drawn = docs.withColumn("draw", _draw(F.col("id"), seed)).withColumn(
        "bucket", F.shiftright("draw", 30).cast("int")
    )
    buckets = cut_lineage(drawn.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    plan = (
        water_fill(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("epochs"))
        .withColumn("rest", (F.col("epochs") - F.col("whole")) * F.col("source_size"))
    )
    plan = cut_lineage(plan)
    running = buckets.withColumn(
        "before",
        F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size"),
    )
    edge = (
        _with_source(running, plan)
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("bucket_size") >= F.col("rest")))
        .select("source", "bucket", "before", "rest")
    )
    edge = cut_lineage(edge)
    per_draw = drawn.groupBy("source", "bucket", "draw").agg(F.sum("size").alias("size"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("draw"))
    last = (
        per_draw.alias("d")
        .join(
            broadcast_if_small(edge).alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bucket") == F.col("e.bucket")),
        )
        .select("d.source", "d.bucket", "draw", "size", "before", "rest")
        .withColumn("middle", reached - F.col("size") / 2)
        .groupBy("source", "bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("draw"))).alias("last_draw"))
        .select("source", F.coalesce("last_draw", F.col("bucket").cast("long") * (_DRAWS // _BUCKETS) - 1).alias("last_draw"))
    )
    return cut_lineage(
        _with_source(last, plan, "right")
        .withColumn("last_draw", F.coalesce("last_draw", F.lit(-1)))
        .select("source", "source_size", "target", "whole", "last_draw")
    )


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``per_source``; null is a source like any other."""
    a, b = rows.alias("a"), broadcast_if_small(per_source).alias("b")
    own = [f"a.{c}" for c in rows.columns if c != "source"]
    return a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")), how).select(
        "b.source", *own, *[f"b.{c}" for c in per_source.columns if c != "source"]
    )


def mix_sizes(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Per document: id, size in words, source_size, target of its source, and the words taken, repeats counted."""
    sized = cut_lineage(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
        )
    )
    plan = mixing_plan(sized, weights, share, max_epochs, seed)
    return _with_source(sized, plan).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * _repetitions(F.col("id"), seed)).alias("taken"),
    )


def _repetitions(id_column: Column, seed: int) -> Column:
    return F.col("whole") + (_draw(id_column, seed) <= F.col("last_draw")).cast("long")


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, all columns unchanged."""
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
    )
    plan = mixing_plan(cut_lineage(sized), weights, share, max_epochs, seed)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
    )
    return (
        _with_source(rows, plan)
        .withColumn("times", _repetitions(F.col("id"), seed).cast("int"))
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
        .select("doc.*")
    )
