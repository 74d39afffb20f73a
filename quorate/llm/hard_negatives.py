"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

The score is the inner product.  A vector is cut into segments, and each segment is
summarised by its mean and by its deviation, the length of what is left of it
without the mean.  The inner product of two vectors is the product of their means, plus or
minus at most the product of their deviations.  These bounds are first
taken over one segment and then over ever shorter ones; only pairs that might still
count after that are scored in full.  The scores found so far raise the bar for the rest.

Vectors are dealt to shards and anchors to blocks of bounded size, and each pair of them
is one task, so neither a common label nor a common vector fills a task.

Rows with a null label, a null or empty vector, or a null or non-finite
component take no part.  Only vectors of one length are compared.  Rows that
repeat id, vector and label count once; a row is never its own anchor's partner.  Ties go to the
smaller id, a null id last.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorate.session import cut_lineage

_NO_ID = np.iinfo(np.int64).max
#: How many times more segments each level has than the one above.
_BRANCHES = 4
#: Pairs of an anchor and a row that are judged at once.
_PAIRS = 1 << 20
_FOUND = "anchor_key long, anchor_id long, band int, vec_id long, score long"
_PAIR = ["length", "shard", "block"]


def summaries(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of all segments, for ever more segments of a vector."""
    size, parts = vectors.shape[1], 1
    norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    while 2 * parts <= size:
        begins = np.arange(parts) * size // parts
        lengths = np.diff(np.append(begins, size))
        means = np.add.reduceat(vectors, begins, axis=1) / lengths
        left = vectors - np.repeat(means, lengths, axis=1)
        deviations = np.sqrt(np.add.reduceat(left**2, begins, axis=1))
        # The last column makes up for rounding.
        yield means * np.sqrt(lengths), np.hstack([deviations, 1e-5 * norms])
        parts *= _BRANCHES


def _products(a: np.ndarray, b: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``a[q]`` and ``b[r]``."""
    if 8 * len(q) > len(a) * len(b):
        return (a @ b.T)[q, r]
    return np.einsum("ij,ij->i", a[q], b[r])


def best_in_bands(
    points: np.ndarray, ids: np.ndarray, labels: np.ndarray,
    anchors: np.ndarray, own: np.ndarray, own_labels: np.ndarray,
    low: np.ndarray, high: np.ndarray, same_label: bool, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each anchor within each of its bands, as (anchor, band, row, score).

    ``low`` and ``high`` have a row for each anchor and a column for each band, both ends included.
    """
    floor = low.copy()
    best = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, points.dtype))
    if not len(points) or not len(anchors):
        return best
    above, below = list(summaries(anchors.astype(float))), list(summaries(points.astype(float)))
    tile = max(1, _PAIRS // len(anchors))
    for start in range(0, len(points), tile):
        rows = slice(start, start + tile)
        fits = ((own_labels[:, None] == labels[rows]) == same_label) & (own[:, None] != ids[rows])
        q, r = np.nonzero(fits)
        least, most = floor.min(axis=1), high.max(axis=1)
        for (mean_a, dev_a), (mean_b, dev_b) in zip(above, below, strict=True):
            middle, spread = _products(mean_a, mean_b[rows], q, r), _products(dev_a, dev_b[rows], q, r)
            open_ = (middle + spread >= least[q]) & (middle - spread <= most[q])
            q, r = q[open_], r[open_]
        scores = _products(anchors, points[rows], q, r)
        found = [best]
        for band in range(low.shape[1]):
            hit = np.flatnonzero((scores >= floor[q, band]) & (scores <= high[q, band]))
            found.append((q[hit], np.full(len(hit), band), start + r[hit], scores[hit]))
        q, band, r, s = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids[r], -s, band, q))
        q, band, r, s = q[order], band[order], r[order], s[order]
        group = q * low.shape[1] + band
        rank = np.arange(len(q)) - np.searchsorted(group, group, side="left")
        last = rank == k - 1
        floor[q[last], band[last]] = s[last]
        stays = rank < k
        best = (q[stays], band[stays], r[stays], s[stays])
    return best


def _search(same_label: bool, k: int, low_percent: int, high_percent: int):
    """Searches a shard for the anchors of a block; ``wanted`` holds the scores of their positives."""

    def run(_key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame(columns=["anchor_key", "anchor_id", "band", "vec_id", "score"])
        points, anchors = np.stack(shard["vector"].to_numpy()), np.stack(block["anchor"].to_numpy())
        largest = float(np.abs(points).max()) * float(np.abs(anchors).max()) * points.shape[1]
        if largest < 2.0**53:  # exact, and much faster than integers
            points, anchors = points.astype(float), anchors.astype(float)
        if same_label:
            low, high = np.full((len(block), 1), -np.inf), np.full((len(block), 1), np.inf)
        else:
            wanted = [np.asarray(w, np.int64) for w in block["wanted"]]
            low, high = np.full((2, len(block), max(map(len, wanted))), np.inf)
            high[:] = -np.inf
            for i, scores in enumerate(wanted):
                low[i, : len(scores)] = -(-low_percent * scores // 100)
                high[i, : len(scores)] = high_percent * scores // 100
        ids = shard["vec_id"].fillna(_NO_ID).to_numpy(np.int64)
        own = block["anchor_id"].fillna(_NO_ID).to_numpy(np.int64)
        q, band, r, s = best_in_bands(
            points, ids, shard["label"].to_numpy(), anchors, own, block["anchor_label"].to_numpy(), low, high, same_label, k
        )
        found = pd.DataFrame({"anchor_key": block["key"].to_numpy()[q], "anchor_id": own[q], "band": band, "vec_id": ids[r], "score": s.astype(np.int64)})
        for column in ("anchor_id", "vec_id"):
            found[column] = found[column].astype("Int64").mask(found[column] == _NO_ID)
        return found

    return run


def labelled_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: float = 256.0
) -> DataFrame:
    """Usable rows as (vec_id, vector, label), each component x turned into floor(scale * x)."""
    usable = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (
        vectors.where(F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & usable)
        .select(
            F.col(id_column).cast("long").alias("vec_id"),
            F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale)).alias("vector"),
            F.col(label_column).cast("long").alias("label"),
        )
        .distinct()
    )


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_key", "anchor_id", "band").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    shard_rows: int = 20_000,
    block_rows: int = 2_000,
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band below the positive's score.

    ``vectors`` comes from :func:`labelled_vectors`.  An anchor's positives are the ``positives``
    best rows of its label.  Negatives score from ``low_percent`` to ``high_percent`` of the positive's score,
    both included.  ``shard_rows`` and ``block_rows`` bound what one task holds.
    """
    vectors = cut_lineage(vectors)
    rows, asking = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    shards, blocks = max(1, -(-rows // shard_rows)), max(1, -(-asking // block_rows))
    key, length = F.xxhash64("vec_id", "vector", "label"), F.size("vector").alias("length")
    every_block, every_shard = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (blocks, shards))
    dealt = vectors.select(
        "vec_id", "vector", "label", length, F.pmod(key, F.lit(shards)).cast("int").alias("shard"), F.explode(every_block).alias("block")
    ).groupBy(*_PAIR)
    anchors = vectors.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("vector").alias("anchor"), F.col("label").alias("anchor_label"), length,
        key.alias("key"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"),
    )

    def ask(block: DataFrame, same_label: bool, k: int) -> DataFrame:
        everywhere = block.withColumn("shard", F.explode(every_shard)).groupBy(*_PAIR)
        return _first(dealt.cogroup(everywhere).applyInPandas(_search(same_label, k, low_percent, high_percent), _FOUND), k)

    chosen = cut_lineage(ask(anchors, True, positives))
    wanted = chosen.groupBy(F.col("anchor_key").alias("key")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("wanted")
    )
    partner = chosen.select("anchor_key", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        ask(anchors.join(wanted, "key"), False, negatives)
        .join(partner, ["anchor_key", "band"])
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
