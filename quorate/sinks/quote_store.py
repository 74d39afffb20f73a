"""Quote-store export: flat quote rows back to keyed, nested store documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.sources.quote_store import RAW


def export_quote_store(quotes: DataFrame) -> DataFrame:
    """One document per quote row, in the nested form with ``status{active, updated}``."""
    key = F.when(
        F.col("kind") == RAW, F.concat_ws(":", F.lit("raw_rates"), F.col("platform"), F.col("rate_name"))
    ).otherwise(F.concat_ws(":", F.lit("calculated_rates"), F.col("rate_name")))
    entry = F.to_json(
        F.struct(
            F.col("rate_name").alias("rateName"),
            F.struct(
                F.col("bid").alias("bid"), F.col("ask").alias("ask"), F.col("ts_ms").alias("timestamp")
            ).alias("fields"),
            F.struct(F.col("is_active").alias("active"), F.col("is_updated").alias("updated")).alias("status"),
        )
    )
    return quotes.select("export_id", "book", key.alias("store_key"), "position", entry.alias("entry"))


def write_store_documents(documents: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write documents as JSON lines, one folder per export."""
    documents.write.mode(mode).partitionBy("export_id").json(path)
