"""Arithmetic that follows IEEE rules even when Spark's ANSI mode is on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ieee_divide(a: Column, b: Column) -> Column:
    """``a / b`` with IEEE results for a zero divisor: +-inf, or NaN for 0/0 and NaN/0."""
    zero_case = (
        F.when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )
    return F.when(b.isNull() | a.isNull(), F.lit(None).cast("double")).when(b != 0, a / b).otherwise(zero_case)
