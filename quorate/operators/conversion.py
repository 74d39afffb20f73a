"""Convert amounts at the stored rate in force when each was booked: an as-of join with a time limit.

There are far fewer currencies than tasks, so each is cut into short spans of time.  The
newest rate is looked for inside the payment's span first, then carried over from
earlier spans, of which only one row each is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quorate.operators.joins import broadcast_if_small

_SPAN_MS = 60_000
DAY_MS = 86_400_000


def convert_amounts(payments: DataFrame, rates: DataFrame, max_age_ms: int = DAY_MS) -> DataFrame:
    """``payments`` with ``rate_ms`` and ``amount_try``, both null where no rate is in force.

    ``payments`` has ``rate_name``, ``paid_ms`` and ``amount``; every row stays, repeated ones too.  ``rates`` has
    ``rate_name``, ``rate_ms``, ``bid``, ``record_offset`` and ``topic_partition``.  A payment takes the latest rate that is
    not after it and at most ``max_age_ms`` old; ties go to the larger offset, then partition.
    """
    rate = F.struct("rate_ms", "record_offset", "topic_partition", "bid")
    span = ["rate_name", "_span"]
    stored = rates.groupBy("rate_name", "rate_ms").agg(F.max(rate).alias("_rate")).withColumn("_span", F.floor(F.col("rate_ms") / _SPAN_MS))
    booked = payments.withColumn("_span", F.floor(F.col("paid_ms") / _SPAN_MS))

    # The last rate before each span, for spans with payments or rates.
    last = stored.groupBy(*span).agg(F.max("_rate").alias("_last"))
    earlier = Window.partitionBy("rate_name").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        booked.select(*span).distinct().join(last, span, "full")
        .withColumn("_before", F.max("_last").over(earlier)).select(*span, "_before")
    )
    # Within a span, rates come before payments of the same instant.
    columns = payments.columns
    events = booked.select(*span, F.col("paid_ms").alias("_at"), F.lit(1).alias("_order"), F.struct(*columns).alias("_payment")).unionByName(
        stored.select(*span, F.col("rate_ms").alias("_at"), F.lit(0).alias("_order"), "_rate"), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*span).orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_rate", F.last("_rate", ignorenulls=True).over(so_far)).filter("_order = 1")
    taken = found.join(broadcast_if_small(carried), span, "left").withColumn("_rate", F.coalesce("_rate", "_before"))
    valid = F.col("_payment.paid_ms") - F.col("_rate.rate_ms") <= max_age_ms
    return taken.select(
        *[F.col(f"_payment.{c}").alias(c) for c in columns],
        F.when(valid, F.col("_rate.rate_ms")).alias("rate_ms"),
        F.when(valid, F.col("_payment.amount") * F.col("_rate.bid")).alias("amount_try"),
    )
