"""Whiten embeddings: project them on their principal components, each scaled to deviation one.

Components come from the Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X.  Each step multiplies X by one direction and its transpose by the
result, in one pass over all rows, and makes both orthogonal to all directions before.
Directions on the side of the rows are as long as the table; they stay
distributed, each as the product of X and a short vector.  The singular values and vectors
of the small bidiagonal matrix give the deviations and components.

Vectors are first turned into integers, floor(scale * x) + shift, so sums, means and
each row's squared distance from the mean are exact.

Rows whose vector is null or empty, or holds a null or non-finite entry, take no part, nor do
those of another length than most have.  Repeated rows count as often as they occur.
Components without any deviation are left out.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.session import scratch_path

#: Rows that a task centres and multiplies at once.
_ROWS = 8192
#: Sums of tasks that one task, or the driver, adds up.
_SUMS = 256
#: Deviations below this share of the largest count as none.
_NOTHING = 1e-7
#: Relative error of double precision, with some room.
_ROUNDING = 1e-14


def integer_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64, shift: int = 1_000_000
) -> DataFrame:
    """Usable rows as (vec_id, x), each entry c turned into the long floor(scale * c) + shift."""
    usable = F.forall(vector_column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size(vector_column) > 0) & usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector_column, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"),
    )


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The vectors of each batch as rows of integers."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            lists = batch.column("x").slice(start, _ROWS)
            yield lists.flatten().to_numpy().reshape(-1, size)


@dataclass(frozen=True)
class _Rows:
    """A written table of integer vectors, all ``size`` long, that ``tasks`` tasks read."""

    frame: DataFrame
    size: int
    tasks: int

    def summed(self, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        """The sum of ``work`` over all parts of the table; ``kind`` is the type of its entries.

        Sums of tasks meet in ever fewer tasks until few are left for the driver.
        """
        size = self.size

        def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _one_row(work(m) for m in _matrices(batches, size))

        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _one_row(row for batch in batches for row in map(np.array, batch.column(0).to_pylist()))

        schema, tasks = f"total array<{kind}>", self.tasks
        sums = self.frame.select("x").mapInArrow(first, schema)
        while tasks > _SUMS:
            tasks = -(-tasks // _SUMS)
            sums = sums.repartition(tasks).mapInArrow(again, schema)
        return np.array([row.total for row in sums.collect()]).sum(axis=0)


def _one_row(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(parts)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])


@dataclass(frozen=True)
class Whitening:
    """Means and components of a table of integer vectors.

    ``n`` rows with the sums ``totals`` in each dimension; ``components`` has a unit row for each
    component, by falling ``variances``; ``trace`` is the sum of all variances.
    """

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less the mean, subtracted as integers."""
        return _centred(matrix, self.n, self.totals)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Whitened rows."""
        return self.centred(matrix) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _centred(matrix: np.ndarray, n: int, totals: np.ndarray) -> np.ndarray:
    return (n * matrix - totals) / n


def bidiagonalise(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, apart: np.ndarray, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors, orthogonal to ``apart``.

    ``multiply`` gets short vectors as columns and returns, for the last one w, the products of X w with the
    images of all columns, followed by the product of the transpose of X with X w.
    """
    rng = np.random.default_rng(seed)
    right = np.zeros((0, size))  # orthonormal directions v
    left = np.zeros((0, size))  # short vectors w; the X w are orthonormal
    images = np.zeros((0, size))  # the transpose of X times each X w
    alphas: list[float] = []
    betas: list[float] = []
    v, beta = rng.standard_normal(size), 0.0
    while True:
        for _ in range(2):
            v -= np.vstack([apart, right]).T @ (np.vstack([apart, right]) @ v)
        v /= np.linalg.norm(v)
        right = np.vstack([right, v])
        w = v - beta * left[-1] if len(left) else v
        image, norm = np.zeros(size), 0.0
        for _ in range(4):
            sums = multiply(np.vstack([left, w]).T)
            shares, image, norm = sums[: len(left)], sums[len(left) + 1 :], float(sums[len(left)])
            overlap = float(shares @ shares)
            w, image, norm = w - shares @ left, image - shares @ images, norm - overlap
            if overlap <= 1e-3 * norm or norm <= 0:
                break
        alpha = float(np.sqrt(max(norm, 0.0)))
        if alpha <= _NOTHING * max([alpha, *alphas]):  # X v adds no direction
            alpha, w, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, image = w / alpha, image / alpha
        left, images = np.vstack([left, w]), np.vstack([images, image])
        alphas.append(alpha)
        known = np.vstack([apart, right])
        rest = image - alpha * v
        for _ in range(2):
            rest = rest - known.T @ (known @ rest)
        beta = float(np.linalg.norm(rest))
        matrix = np.diag(alphas) + np.diag(betas, 1)
        outer, values, inner = np.linalg.svd(matrix)
        count = min(wanted, len(values))
        if len(known) == size or (len(values) >= wanted and (beta * np.abs(outer[-1, :count]) <= _ROUNDING * values[0]).all()):
            return values[:count], inner[:count] @ right
        if beta <= _ROUNDING * max(alphas):
            v, beta = rng.standard_normal(size), 0.0  # all that v leads to is found; begin elsewhere
        else:
            v = rest / beta
        betas.append(beta)


def leading(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values, less those that are rounding, and their right vectors.

    A repeated value may hide behind its first vector, so the rest of the space is searched for
    larger values than the last one until it holds none.
    """
    values, vectors = bidiagonalise(multiply, size, wanted, np.zeros((0, size)))
    while len(vectors) < size:
        more, found = bidiagonalise(multiply, size, 1, vectors)
        last = np.sort(values)[-wanted]
        values, vectors = np.append(values, more), np.vstack([vectors, found])
        if more[0] <= last * (1 + _ROUNDING):
            break
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > _NOTHING * values.max()]
    return values[order], vectors[order]


def _fitted(rows: _Rows, components: int) -> Whitening:
    """Up to ``components`` components of all ``rows``."""
    size = rows.size
    sums = rows.summed(lambda m: np.append(m.sum(axis=0), len(m)), "long")
    n, totals = int(sums[-1]), sums[:-1]
    trace = float(rows.summed(lambda m: np.array([(_centred(m, n, totals) ** 2).sum()]), "double")[0]) / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        def work(matrix: np.ndarray) -> np.ndarray:
            x = _centred(matrix, n, totals)
            images = x @ columns
            return np.concatenate([images.T @ images[:, -1], x.T @ images[:, -1]])

        return rows.summed(work, "double")

    values, vectors = leading(multiply, size, min(components, size)) if trace > 0 else (np.zeros(0), np.zeros((0, size)))
    return Whitening(n, totals, vectors, values**2 / n, trace)


def _rows_out(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    count = len(model.components)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            matrix = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
            row = np.repeat(np.arange(part.num_rows), count)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id").take(pa.array(row)), part.column("deviation").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)), pa.array(model.project(matrix).ravel()),
                ],
                ["vec_id", "deviation", "component", "whitened"],
            )


def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row of :func:`integer_vectors` on each component, with how well the whole fits.

    Columns: vec_id; component, from 1 by falling variance; n, the rows fitted on; deviation, the row's
    exact squared distance from the mean times n squared; whitened; explained, the component's share of all
    variance; identity_error, the largest difference of the whitened rows' covariance from the identity.
    """
    spark = vectors.sparkSession
    written = scratch_path(spark, "integer-vectors")
    vectors.write.parquet(written)
    frame = spark.read.schema("vec_id long, x array<long>").parquet(written)
    common = frame.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], _WHITENED)
    frame = frame.where(F.size("x") == common["size"])
    rows = _Rows(frame, common["size"], frame.rdd.getNumPartitions())
    model = _fitted(rows, components)
    count = len(model.components)
    if not count:
        return spark.createDataFrame([], _WHITENED)

    def gram(matrix: np.ndarray) -> np.ndarray:
        white = model.project(matrix)
        return (white.T @ white).ravel()

    covariance = rows.summed(gram, "double").reshape(count, count) / model.n
    error = float(np.abs(covariance - np.eye(count)).max())
    totals = F.array(*[F.lit(int(t)) for t in model.totals])
    apart = F.zip_with("x", totals, lambda x, t: x * F.lit(model.n) - t)
    measured = frame.withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: sum_ + d * d))
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances])
    projected = measured.mapInArrow(partial(_rows_out, model=model), "vec_id long, deviation long, component int, whitened double")
    return projected.select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"),
    )


_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
