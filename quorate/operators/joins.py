"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration-sized sides (subscriptions, filter scope, universe) stay far below this.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(side: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``side`` for broadcast only after counting it under ``limit_rows``.

    Beyond the limit the plain frame is returned and Spark plans a shuffle join
    (or AQE converts it from runtime statistics).
    """
    n = side.limit(limit_rows + 1).count()
    return F.broadcast(side) if n <= limit_rows else side
