"""Link texts whose word n-gram sets are similar: prefix filtering under several global orders.

Two sets that are similar enough share a shingle among the first few of each,
whatever order shingles are put in.  Both orders used here put shingles that
many texts hold last and differ among the rare ones.  Candidates must share a
first shingle under one order at places that leave enough others, and under the
second order as many first shingles as the rest can't make up for.  In between, counts of
shingles by class of hash part long texts that only share a passage.  What all
filters leave is compared in full.

Equal sets are one class from the start.  A shingle's classes are first compared
with the most central of them only; then pairs are formed between classes that
are still apart.  So a large group of near copies costs about as many pairs as
it has members, while no link between separate components is missed.

Rows are told apart by id and text, so ids may repeat or be null.  Null and
empty texts have no shingles and link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorate.llm.components import components
from quorate.llm.shingles import mix, shingle_sets
from quorate.operators.joins import broadcast_if_small
from quorate.session import arrow_batches, cut_lineage, written

#: At most so many frequent shingles are sent to the executors; a corpus of n shingles has
#: no more than this many that occur n / FREQUENT times.
FREQUENT = 1 << 22
#: A shingle in fewer texts than this is rare in any corpus.
_RARE = 20
#: Classes of hashes that a set's shingles are counted by.
_SKETCH = 64
#: Shingles that a task counts at once.
_COUNTED = 2_000_000
#: Texts that are handed to a task's Python process at once.
_TEXTS = 1000


def frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the column ``text`` that many texts hold, ascending, with their counts.

    Tasks leave out what they see once or twice, so counts may fall short; they
    only order shingles, and any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            often = n > 2
            gram = pa.array(np.append(shingles[often].view(np.int64), 0), mask=np.append(np.zeros(often.sum(), bool), True))
            return pa.RecordBatch.from_arrays([gram, pa.array(np.append(n[often], size))], ["gram", "n"])

        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), words):
                held.append(shingles)
                size += len(shingles)
                if size >= _COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    # The row without a shingle sums up all shingles.
    counts = cut_lineage(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    total = counts.where("gram is null").agg(F.max("n")).first()[0] or 0
    often = counts.where(F.col("gram").isNotNull() & (F.col("n") >= max(_RARE, -(-total // FREQUENT)))).toPandas()
    shingles = often["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], often["n"].to_numpy(np.int64)[order]


def first_shingles(shingles: np.ndarray, counts: np.ndarray, seed: int, length: int) -> np.ndarray:
    """The first ``length`` shingles in the order of count, then of a scrambling that ``seed`` selects."""
    names = mix(shingles ^ np.uint64(seed))
    rare = names[counts == 0]
    if len(rare) > length:
        return np.sort(np.partition(rare, length)[:length])
    often = counts > 0
    return np.concatenate([np.sort(rare), names[often][np.lexsort((names[often], counts[often]))]])[:length]


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: node (a number of its own), id, text_key, the key and size of its shingle set, and its first shingles under both orders."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, words))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, number = frequent.value
        likely = np.zeros(1 << 22, bool)
        likely[often >> np.uint64(42)] = True

        def counts_of(shingles: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(shingles), np.int64)
            maybe = np.flatnonzero(likely[shingles >> np.uint64(42)])
            if len(maybe):
                at = np.minimum(np.searchsorted(often, shingles[maybe]), len(often) - 1)
                counts[maybe] = np.where(often[at] == shingles[maybe], number[at], 0)
            return counts

        for batch in batches:
            keys, sizes, sketches = [], [], []
            orders: tuple[list, list] = ([], [])
            for shingles in shingle_sets(batch.column("text"), words):
                n = len(shingles)
                keys.append(hashlib.md5(shingles.tobytes(), usedforsecurity=False).digest() if n else None)
                sizes.append(n)
                sketches.append(np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=_SKETCH).astype(np.int32))
                counts = counts_of(shingles)
                for seed, order in enumerate(orders):
                    order.append(first_shingles(shingles, counts, seed, n - -(-percent * n // 100) + 1 if n else 0).view(np.int64))
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, order)]), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *order]))
                )
                for order in orders
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int32())), *lists],
                ["id", "text_key", "set_key", "n", "sketch", "first", "second"],
            )

    profiles = docs.mapInArrow(
        profile,
        "id long, text_key string, set_key binary, n long, sketch array<int>, first array<long>, second array<long>",
    )
    return written(profiles.withColumn("node", F.monotonically_increasing_id()), "shingle-profiles")


def _enough_left(percent: int, a: str, b: str) -> Column:
    """Whether two sets that first meet at these places can still share enough shingles."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    return left * (100 + percent) >= (n + m) * percent


def _verified(pairs: DataFrame, rows: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (u, v) of classes that pass the second order and then the full comparison."""

    def nodes(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct())

    def both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        side = lambda node, name: sets.select(F.col("node").alias(node), F.col(column).alias(name))
        return side("u", "a").join(broadcast_if_small(pairs), "u").join(side("v", "b"), "v")

    pairs = cut_lineage(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    # Two sets differ by at least as many shingles as their counts by class do.
    apart = F.aggregate(F.zip_with("a.sketch", "b.sketch", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    near = apart * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent)
    sketches = rows.join(broadcast_if_small(nodes(pairs)), "node", "left_semi").select("node", F.struct("n", "sketch").alias("set"))
    pairs = cut_lineage(both(pairs, sketches, "set").where(near).select("u", "v"))
    second = rows.join(broadcast_if_small(nodes(pairs)), "node", "left_semi").select("node", F.struct("n", "second").alias("set"))
    # Whatever lies behind the first shingles can be shared as well, but no more.
    behind = F.greatest(*[F.col(f"{s}.n") - F.size(f"{s}.second") for s in ("a", "b")])
    most = F.size(F.array_intersect("a.second", "b.second")) + behind
    may_link = most * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    pairs = cut_lineage(both(pairs, second, "set").where(may_link).select("u", "v"))
    wanted = cut_lineage(
        rows.join(broadcast_if_small(nodes(pairs)), "node", "left_semi").select("node", F.struct("id", "text_key").alias("own"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(*(shingle_sets(batch.column(c), words) for c in ("a", "b")), strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(shared * 100 >= (len(a) + len(b) - shared) * percent)
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    one_row = (F.col("text_key") == F.col("own.text_key")) & F.col("id").eqNullSafe(F.col("own.id"))
    texts = written(docs.join(broadcast_if_small(wanted), one_row).select("node", "text"), "compared-texts")
    return cut_lineage(both(pairs, texts, "text").select("u", "v", "a", "b").mapInArrow(compare, "u long, v long").distinct())


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, text_key, n_shingles, component_id and whether it stands for its component.

    Texts link when they share at least ``percent`` of the shingles that either
    has.  component_id is the smallest id that links reach.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.md5(text).alias("text_key"))
    with arrow_batches(docs.sparkSession, _TEXTS):
        rows = _profiles(docs, words, percent)
    # The smallest id stands for its class; one with an id goes before one without.
    stands = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "text_key")).alias("stands")
    classes = cut_lineage(
        rows.where("n > 0").groupBy("set_key").agg(stands, F.min("node").alias("node"), F.count("*").alias("members"))
    )
    copies = rows.join(classes.where("members > 1").select("set_key", F.col("node").alias("first_node")), "set_key").where(
        "node != first_node"
    )
    postings = (
        rows.where("n > 0")
        .join(broadcast_if_small(cut_lineage(copies.select("node"))), "node", "left_anti")
        .select("node", F.col("n").cast("int").alias("n"), F.posexplode("first").alias("place", "shingle"))
    )
    again = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = cut_lineage(postings.join(again, "shingle", "left_semi"))
    central = shared.groupBy("shingle").agg(F.min(F.struct("place", "node", "n")).alias("centre"))

    stars = (
        shared.join(central, "shingle")
        .select(F.struct("node", "n", "place").alias("own"), "centre")
        .where(F.col("own.node") != F.col("centre.node"))
        .where(_enough_left(percent, "own", "centre"))
        .select(F.col("own.node").alias("u"), F.col("centre.node").alias("v"))
    )
    links = _verified(stars, rows, docs, words, percent)
    found = cut_lineage(components(links))

    apart = cut_lineage(
        shared.join(broadcast_if_small(found), "node", "left").select(
            "shingle", "n", "place", "node", F.coalesce("root", "node").alias("root")
        )
    )
    several = apart.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_ = apart.join(several.select("shingle"), "shingle", "left_semi")
    a, b = open_.alias("a"), open_.alias("b")
    across = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") < F.col("b.root")) & _enough_left(percent, "a", "b"),
    ).select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))
    more = _verified(across, rows, docs, words, percent)
    if not more.isEmpty():
        found = cut_lineage(components(links.unionByName(more)))

    member = classes.select("set_key", "stands", "node").join(broadcast_if_small(found), "node", "left")
    member = member.select("set_key", "stands", F.coalesce("root", "node").alias("root"))
    chosen = member.groupBy("root").agg(F.min("stands").alias("chosen"))
    grouped = cut_lineage(member.join(chosen, "root").select("set_key", "chosen"))
    return rows.select("id", "text_key", "n", "set_key").join(grouped, "set_key", "left").select(
        F.col("id").alias(id_column),
        "text_key",
        F.col("n").alias("n_shingles"),
        F.when(F.col("chosen").isNull(), F.col("id")).otherwise(F.col("chosen.id")).alias("component_id"),
        (
            F.col("chosen").isNull() | (F.col("id").eqNullSafe(F.col("chosen.id")) & (F.col("text_key") == F.col("chosen.text_key")))
        ).alias("chosen"),
    )


def keep_one_of_similar(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component of similar texts; all columns stay."""
    groups = similar_groups(docs, words, percent, id_column, text_column)
    leaving = cut_lineage(groups.where("not chosen").select(F.col(id_column).alias("id"), "text_key").distinct())
    text_key = F.md5(F.coalesce(F.col(f"doc.{text_column}"), F.lit("")))
    same = F.col(f"doc.{id_column}").eqNullSafe(F.col("leaving.id")) & (text_key == F.col("leaving.text_key"))
    return docs.alias("doc").join(broadcast_if_small(leaving).alias("leaving"), same, "left_anti")
