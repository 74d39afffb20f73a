"""Quote-store import: exported history lists to flat quote rows.

Each exported row is one list entry: a JSON rate under a key
``raw_rates:PLATFORM:NAME`` or ``calculated_rates:NAME``.  Three stored forms are
accepted: nested ``fields`` with ``status{active,updated}``, nested with
``status{isActive,isUpdated}``, and flat ``bid, ask, timestamp`` without status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.functions.text import decimal_or_null, is_json_object, json_map

RAW, CALCULATED = "raw", "calculated"

IMPORT_COLUMNS = [
    "export_id", "book", "store_key", "position", "kind", "platform", "rate_name",
    "bid", "ask", "ts_ms", "is_active", "is_updated",
]


def decoded_entries(store: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Every exported row with its key parts and the decoded entry, before any row is skipped."""
    m = json_map(F.col("entry"))
    parts = F.split(F.col("store_key"), ":", -1)
    return store.select(
        "export_id", "book", "store_key", "position", "entry", *also,
        F.get(parts, 0).alias("_prefix"), F.size(parts).alias("_nparts"),
        F.get(parts, 1).alias("_part1"),
        m.alias("_m"),
    ).withColumn("_obj", is_json_object(F.col("entry"), F.col("_m")))


def _status_flags(m: F.Column, nested: F.Column, sm: F.Column | None = None) -> tuple[F.Column, F.Column]:
    has_status = F.map_contains_key(m, "status")
    sm = json_map(m["status"]) if sm is None else sm
    active = F.coalesce(sm["active"], sm["isActive"]).try_cast("boolean")
    updated = F.coalesce(sm["updated"], sm["isUpdated"]).try_cast("boolean")
    is_active = (
        F.when(has_status & m["status"].isNull(), F.lit(False))
        .when(has_status, F.coalesce(active, F.lit(False)))
        .when(nested, F.lit(False))
        .otherwise(F.lit(True))
    )
    is_updated = (
        F.when(has_status & m["status"].isNull(), F.lit(False))
        .when(has_status, F.coalesce(updated, F.lit(False)))
        .when(nested, F.lit(False))
        .otherwise(F.lit(True))
    )
    return is_active, is_updated


def price_fields(m: F.Column, fm: F.Column | None = None) -> tuple[F.Column, F.Column, F.Column, F.Column]:
    """(nested?, bid text, ask text, timestamp text) of a decoded entry.

    ``fm`` is the decoded ``fields`` object when the caller has built it already.
    """
    nested = F.map_contains_key(m, "fields") & m["fields"].isNotNull()
    fm = json_map(m["fields"]) if fm is None else fm
    bid = F.when(nested, fm["bid"]).otherwise(m["bid"])
    ask = F.when(nested, fm["ask"]).otherwise(m["ask"])
    ts = F.when(nested, fm["timestamp"]).otherwise(m["timestamp"])
    return nested, bid, ask, ts


def import_quote_store(store: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Flat quote rows of the well-keyed, decodable entries, with the columns ``also``; others are skipped.

    A null or missing price reads as 0.0; a null status is (false, false) and a
    flat entry without status (true, true).  Unknown keys are ignored.
    """
    dec = decoded_entries(store, also)
    raw_key = (F.col("_prefix") == "raw_rates") & (F.col("_nparts") >= 3)
    calc_key = (F.col("_prefix") == "calculated_rates") & (F.col("_nparts") >= 2)
    m = F.col("_m")
    # The nested objects are each decoded once and read by several columns.
    kept = (
        dec.filter(F.col("_obj") & (raw_key | calc_key))
        .withColumn("_fm", json_map(m["fields"]))
        .withColumn("_sm", json_map(m["status"]))
    )
    nested, bid, ask, ts = price_fields(m, F.col("_fm"))
    is_active, is_updated = _status_flags(m, nested, F.col("_sm"))
    return kept.select(
        "export_id", "book", "store_key", F.col("position").cast("int").alias("position"),
        F.when(raw_key, F.lit(RAW)).otherwise(F.lit(CALCULATED)).alias("kind"),
        F.when(raw_key, F.col("_part1")).alias("platform"),
        m["rateName"].alias("rate_name"),
        F.coalesce(decimal_or_null(F.trim(bid)), F.lit(0.0)).alias("bid"),
        F.coalesce(decimal_or_null(F.trim(ask)), F.lit(0.0)).alias("ask"),
        ts.try_cast("bigint").alias("ts_ms"),
        is_active.alias("is_active"), is_updated.alias("is_updated"), *also,
    )


def store_integrity(store: DataFrame) -> DataFrame:
    """Per export: entries the import skips (bad key, bad JSON) or must default (status, prices)."""
    dec = decoded_entries(store)
    m = F.col("_m")
    nested, bid, ask, _ = price_fields(m)
    obj = F.col("_obj")
    bad_key = (F.col("_prefix") == "raw_rates") & (F.col("_nparts") < 3)
    has_status = F.map_contains_key(m, "status")
    no_status = obj & ~nested & ~has_status
    null_status = obj & has_status & m["status"].isNull()
    zero_price = obj & (bid.isNull() | ask.isNull())
    return dec.groupBy("export_id").agg(
        F.count("*").alias("n_entries"),
        F.count_if(bad_key).cast("bigint").alias("n_bad_key"),
        F.count_if(~obj).cast("bigint").alias("n_bad_json"),
        F.count_if(F.coalesce(no_status, F.lit(False))).cast("bigint").alias("n_no_status"),
        F.count_if(F.coalesce(null_status, F.lit(False))).cast("bigint").alias("n_null_status"),
        F.count_if(F.coalesce(zero_price, F.lit(False))).cast("bigint").alias("n_zero_price"),
    )
