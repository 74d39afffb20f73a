"""Landing a table as a folder of files, appended in delivery order.

A file stream source picks files up in the order they were committed; writing
one append job per range of the delivery counter makes that order the delivery
order, as a feed landing files over time would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_chunks(df: DataFrame, path: str, order_col: str, n_chunks: int) -> list[tuple[int, int]]:
    """Append ``df`` under ``path`` as ``n_chunks`` consecutive ranges of ``order_col``.

    Returns the (low, high) bounds written, in order.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        df.limit(0).write.mode("append").parquet(path)
        return []
    n = max(int(n_chunks), 1)
    step = (hi - lo) // n + 1
    bounds = []
    for i in range(n):
        a, b = lo + i * step, min(lo + (i + 1) * step - 1, hi)
        if a > hi:
            break
        df.filter((F.col(order_col) >= a) & (F.col(order_col) <= b)).write.mode("append").parquet(path)
        bounds.append((a, b))
    return bounds
