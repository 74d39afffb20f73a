"""Appending to the relational rate table without repeating ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_new(rows: DataFrame, path: str, spark: SparkSession | None = None) -> None:
    """Append rows whose id is not yet in the table at ``path`` (Parquet).  Write errors fail the batch."""
    spark = spark or rows.sparkSession
    try:
        existing = spark.read.parquet(path).select("id")
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    fresh = rows if existing is None else rows.join(existing, "id", "left_anti")
    fresh.write.mode("append").parquet(path)


def append_jdbc(rows: DataFrame, url: str, table: str, **options: str) -> None:
    """Append to a JDBC table; a failed write raises instead of being swallowed."""
    rows.write.mode("append").jdbc(url, table, properties=dict(options))
