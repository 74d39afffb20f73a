"""Exact search for the largest inner products with ball trees, one per shard.

Vectors are dealt to shards of a bounded number of rows and queries to blocks.
Each (shard, block) pair is one task: it builds the shard's ball tree and
searches it for its queries by branch and bound.  A first pass asks one shard
per block; the kth score found there goes with the queries to all other shards,
where it prunes from the start.

Vectors that are null, empty or hold a null or non-finite component take no
part.  Only vectors of one length are compared.  Rows that repeat both id and
vector count once; a row never finds others with its own id.  Ties go to the
smaller id, a null id last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quorate.session import cut_lineage

_NO_ID = np.iinfo(np.int64).max
_LEAF_ROWS = 256
_FOUND = "query_key long, query_id long, vec_id long, score long"


class BallTree:
    """A balanced ball tree: each level halves the balls along their widest coordinate."""

    def __init__(self, points: np.ndarray) -> None:
        depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / _LEAF_ROWS))))
        groups = [np.arange(len(points))]
        self.levels = [self._balls(points, groups)]
        for _ in range(depth):
            halves = []
            for rows in groups:
                part = points[rows]
                axis = int(np.argmax(np.ptp(part, axis=0))) if len(rows) else 0
                order = rows[np.argsort(part[:, axis], kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            groups = halves
            self.levels.append(self._balls(points, groups))
        self.leaves = groups

    @staticmethod
    def _balls(points: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        centres = np.stack([points[g].mean(axis=0) if len(g) else np.zeros(points.shape[1]) for g in groups])
        radii = [np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) if len(g) else 0.0 for g, c in zip(groups, centres, strict=True)]
        return centres, np.array(radii)

    def bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Upper bound of each query's inner products in each leaf; -inf where a ball above is already below ``floor``."""
        norms = np.sqrt((queries**2).sum(axis=1))[:, None]
        alive = np.ones((len(queries), 1), bool)
        for depth, (centres, radii) in enumerate(self.levels):
            if depth:
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ centres.T + norms * radii + 1.0  # more than rounding can take away
            alive &= bound >= floor[:, None]
        return np.where(alive, bound, -np.inf)


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """The best ``k`` rows of each query as (query, row, score); ``floor`` holds the kth scores known so far."""
    tree = BallTree(points)
    bounds = tree.bounds(queries, floor)
    visit = np.argsort(-bounds, axis=1)
    floor = floor.copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for turn in range(visit.shape[1]):
        leaf_of = visit[:, turn]
        open_ = np.take_along_axis(bounds, leaf_of[:, None], axis=1)[:, 0] >= floor
        open_ &= np.isfinite(np.take_along_axis(bounds, leaf_of[:, None], axis=1)[:, 0])
        if not open_.any():
            break
        found = [best]
        for leaf in np.unique(leaf_of[open_]):
            asking = np.flatnonzero(open_ & (leaf_of == leaf))
            rows = tree.leaves[leaf]
            scores = queries[asking] @ points[rows].T
            fits = (scores >= floor[asking, None]) & (ids[rows][None, :] != own[asking, None])
            q, r = np.nonzero(fits)
            found.append((asking[q], rows[r], scores[q, r]))
        q, r, s = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids[r], -s, q))
        q, r, s = q[order], r[order], s[order]
        first = np.searchsorted(q, q, side="left")
        rank = np.arange(len(q)) - first
        stays = rank < k
        kth = rank == k - 1
        floor[q[kth]] = np.maximum(floor[q[kth]], s[kth])
        best = (q[stays], r[stays], s[stays])
    return best


def _search_pair(k: int):
    def run(_key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame(columns=["query_key", "query_id", "vec_id", "score"])
        points = np.stack(shard["vector"].to_numpy()).astype(np.float64)
        queries = np.stack(block["query"].to_numpy()).astype(np.float64)
        ids = shard["vec_id"].fillna(_NO_ID).to_numpy(np.int64)
        own = block["query_id"].to_numpy(np.int64)
        q, r, s = search(points, ids, queries, own, block["floor"].fillna(-np.inf).to_numpy(np.float64), k)
        found = pd.DataFrame(
            {"query_key": block["key"].to_numpy()[q], "query_id": own[q], "vec_id": ids[r], "score": s.astype(np.int64)}
        )
        found["vec_id"] = found["vec_id"].astype("Int64").mask(found["vec_id"] == _NO_ID)
        return found

    return run


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: float = 256.0) -> DataFrame:
    """Usable vectors as (vec_id, vector, key, length), each component x turned into floor(scale * x)."""
    usable = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (
        vectors.where(F.size(vector_column) > 0)
        .where(usable)
        .select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale)).alias("vector"),
        )
        .distinct()
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000, block_rows: int = 20_000
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each query.

    Both frames come from :func:`quantised`.  Returns query_id, rank (from 1),
    vec_id and score.  ``shard_rows`` and ``block_rows`` bound what one task holds.
    """
    vectors, queries = cut_lineage(vectors), cut_lineage(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    key = F.xxhash64("vec_id", "vector")
    length = F.size("vector").alias("length")
    dealt = vectors.select("vec_id", "vector", length, F.pmod(key, F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), length, key.alias("key"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"))
    every_block, every_shard = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shards - 1))

    def ask(home: bool, known: DataFrame) -> DataFrame:
        at_home = lambda shard, block: (block % shards == shard) == F.lit(home)
        pairs = ["length", "shard", "block"]
        left = dealt.withColumn("block", F.explode(F.filter(every_block, lambda b: at_home(F.col("shard"), b))))
        right = known.withColumn("shard", F.explode(F.filter(every_shard, lambda s: at_home(s, F.col("block")))))
        return left.groupBy(*pairs).cogroup(right.groupBy(*pairs)).applyInPandas(_search_pair(k), _FOUND)

    near = cut_lineage(ask(True, asked.withColumn("floor", F.lit(None).cast("double"))))
    found = near
    if shards > 1:
        best = Window.partitionBy("query_key", "query_id").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
        kth = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
        floors = kth.select(F.col("query_key").alias("key"), F.col("score").cast("double").alias("floor"))
        found = near.unionByName(ask(False, asked.join(floors, "key", "left")))
    order = Window.partitionBy("query_key", "query_id").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
