"""Jobs over exported quote-store state and publish acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators import outbox, pricing, quotes
from quorate.plans.feeds import subscribed_universe
from quorate.session import cut_lineage, read_table, scratch_path
from quorate.sinks.quote_store import export_quote_store
from quorate.sinks.rate_topic import deliver, topic_records
from quorate.sources.quote_store import import_quote_store, store_integrity
from quorate.plans.feeds import SUBSCRIBED_UNIVERSE_SQL

EXPORT = ["export_id"]


def quote_store_import(spark: SparkSession, folder: str) -> DataFrame:
    """Flat quote rows of every decodable, well-keyed store entry."""
    return import_quote_store(read_table(spark, folder, "quote_store"))


def quote_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Imported rows written back as nested store documents."""
    return export_quote_store(quote_store_import(spark, folder))


def quote_store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: entries skipped for a bad key or bad JSON, and entries read with defaults."""
    return store_integrity(read_table(spark, folder, "quote_store"))


def latest_active_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot each export would price: newest active quote per series."""
    return quotes.latest_active_quotes(quote_store_import(spark, folder))


def mark_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows after the snapshot quotes (and their same-time siblings) are consumed."""
    return quotes.mark_consumed(quote_store_import(spark, folder))


def quote_context(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.quote_context(latest_active_quotes(spark, folder), EXPORT)


def consensus(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.consensus(latest_active_quotes(spark, folder), EXPORT).select(
        "export_id", "rate_name", "bid", "ask", "n_sources"
    )


def _snapshot_units(spark: SparkSession, folder: str) -> DataFrame:
    imported = quote_store_import(spark, folder)
    return quotes.raw_rows(imported).select("export_id", "book").distinct()


def cycle_gate(spark: SparkSession, folder: str) -> DataFrame:
    """FIRED, NO_ANCHOR or NO_QUORUM per export snapshot."""
    units = _snapshot_units(spark, folder)
    gate = pricing.cycle_gate(latest_active_quotes(spark, folder), units, subscribed_universe(spark, folder), EXPORT)
    return gate.join(units, EXPORT).select("export_id", "book", "outcome", "short_rate")


def cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cross rates of every fired export snapshot."""
    snap = latest_active_quotes(spark, folder)
    return pricing.price_snapshots(
        snap, _snapshot_units(spark, folder), subscribed_universe(spark, folder), EXPORT
    ).select("export_id", "rate_name", "bid", "ask")


def custom_formula(spark: SparkSession, folder: str) -> DataFrame:
    """Fired export snapshots priced by a user formula over their contexts.

    The formula shipped here is the built-in one written as a context formula, so
    its result equals :func:`cross_rates`; any other formula plugs in the same way.
    """
    snap = latest_active_quotes(spark, folder)
    universe = subscribed_universe(spark, folder)
    gate = pricing.cycle_gate(snap, _snapshot_units(spark, folder), universe, EXPORT)
    fired = gate.filter(F.col("outcome") == pricing.FIRED).select(*EXPORT)
    contexts = pricing.quote_context(snap, EXPORT).join(fired, EXPORT, "left_semi")
    contexts = contexts.join(universe.select("rate_name"), "rate_name", "left_semi")
    return pricing.custom_formula(contexts, EXPORT, pricing.default_formula())


def mark_published(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.mark_published(quote_store_import(spark, folder), read_table(spark, folder, "publish_acks"))


def pending_rates(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.pending_rates(quote_store_import(spark, folder), read_table(spark, folder, "publish_acks"))


def latest_pending_rates(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.latest_pending_rates(pending_rates(spark, folder))


def publish_recovery(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Resend what a stop left unsent: the rebuilt outbox, stamped with each rate's own time.

    A rate pending in several exports of its book is one record in the topic.  The topic, its acknowledgements and the
    outbox afterwards, with the resent rates marked as published, are written under ``root``.
    """
    root = root or scratch_path(spark, "publish-recovery")
    pending = cut_lineage(latest_pending_rates(spark, folder))
    records = topic_records(pending, ["export_id", "book", "ts_ms"], "ts_ms")
    once = records.select("book", F.col("ts_ms").alias("cycle_ms"), "key", "value").dropDuplicates(["book", "cycle_ms", "key"])
    deliver(once, f"{root}/topic", f"{root}/acks")
    new = spark.read.parquet(f"{root}/acks").select("book", F.col("key").alias("rate_name"), "cycle_ms")
    acks = read_table(spark, folder, "publish_acks").select("book", "rate_name", "cycle_ms").unionByName(new)
    outbox.mark_published(quote_store_import(spark, folder), acks).write.mode("overwrite").parquet(f"{root}/outbox")
    return records.select("export_id", "book", "key", "value")


# DuckDB statements of what these jobs return, over the landed tables as views named after them.

_STORE_CTE = r"""dec AS (
  SELECT export_id, book, store_key, position, entry,
         string_split(store_key, ':') AS parts,
         coalesce(CASE WHEN regexp_matches(entry, '^\s*\{[\s\S]*\}\s*$') AND json_valid(entry)
                  THEN json_type(CASE WHEN json_valid(entry) THEN entry ELSE '0' END) = 'OBJECT' ELSE false END,
                  false) AS obj
  FROM quote_store
), safe AS (
  SELECT * REPLACE (CASE WHEN obj THEN entry ELSE '{}' END AS entry), entry AS raw_entry FROM dec
), keyed AS (
  SELECT *, parts[1] = 'raw_rates' AND len(parts) >= 3 AS raw_key,
         parts[1] = 'calculated_rates' AND len(parts) >= 2 AS calc_key,
         obj AND json_exists(entry, '$.fields') AND json_type(entry, '$.fields') <> 'NULL' AS nested,
         obj AND json_exists(entry, '$.status') AS has_status,
         obj AND json_exists(entry, '$.status') AND json_type(entry, '$.status') = 'NULL' AS null_status
  FROM safe
), imported AS (
  SELECT export_id, book, store_key, CAST(position AS INTEGER) AS position,
         CASE WHEN raw_key THEN 'raw' ELSE 'calculated' END AS kind,
         CASE WHEN raw_key THEN parts[2] END AS platform,
         json_extract_string(entry, '$.rateName') AS rate_name,
         coalesce(TRY_CAST(trim(json_extract_string(entry, CASE WHEN nested THEN '$.fields.bid' ELSE '$.bid' END)) AS DOUBLE), 0.0) AS bid,
         coalesce(TRY_CAST(trim(json_extract_string(entry, CASE WHEN nested THEN '$.fields.ask' ELSE '$.ask' END)) AS DOUBLE), 0.0) AS ask,
         TRY_CAST(json_extract_string(entry, CASE WHEN nested THEN '$.fields.timestamp' ELSE '$.timestamp' END) AS BIGINT) AS ts_ms,
         CASE WHEN null_status THEN false
              WHEN has_status THEN coalesce(TRY_CAST(coalesce(json_extract_string(entry, '$.status.active'),
                                                            json_extract_string(entry, '$.status.isActive')) AS BOOLEAN), false)
              WHEN nested THEN false ELSE true END AS is_active,
         CASE WHEN null_status THEN false
              WHEN has_status THEN coalesce(TRY_CAST(coalesce(json_extract_string(entry, '$.status.updated'),
                                                            json_extract_string(entry, '$.status.isUpdated')) AS BOOLEAN), false)
              WHEN nested THEN false ELSE true END AS is_updated
  FROM keyed WHERE obj AND (raw_key OR calc_key)
), latest AS (
  SELECT export_id, arg_max(book, (ts_ms, -position)) AS book, platform, rate_name,
         arg_max(position, (ts_ms, -position)) AS position, arg_max(bid, (ts_ms, -position)) AS bid,
         arg_max(ask, (ts_ms, -position)) AS ask, max(ts_ms) AS ts_ms
  FROM imported WHERE kind = 'raw' AND is_active GROUP BY export_id, platform, rate_name
)"""

QUOTE_STORE_IMPORT_SQL = f"WITH {_STORE_CTE} SELECT * FROM imported"

LATEST_ACTIVE_QUOTES_SQL = f"WITH {_STORE_CTE} SELECT * FROM latest"

MARK_CONSUMED_SQL = f"""WITH {_STORE_CTE}
SELECT i.export_id, i.platform, i.rate_name, i.position, i.ts_ms,
       i.is_active AND NOT coalesce(i.ts_ms = l.ts_ms, false) AS is_active
FROM imported i LEFT JOIN latest l USING (export_id, platform, rate_name)
WHERE i.kind = 'raw'"""

CONSENSUS_SQL = f"""WITH {_STORE_CTE}
SELECT export_id, rate_name, avg(bid) AS bid, avg(ask) AS ask, count(*) AS n_sources
FROM latest GROUP BY export_id, rate_name HAVING count(*) >= 2"""

_UNIVERSE_CTE = f"universe AS ({SUBSCRIBED_UNIVERSE_SQL})"

CYCLE_GATE_SQL = f"""WITH {_STORE_CTE}, {_UNIVERSE_CTE}, units AS (
  SELECT DISTINCT export_id, book FROM imported WHERE kind = 'raw'
), counts AS (
  SELECT export_id, rate_name, count(*) AS n FROM latest GROUP BY ALL
), short AS (
  SELECT u.export_id, min((v.position, v.rate_name))[2] AS short_rate
  FROM units u CROSS JOIN universe v LEFT JOIN counts c ON c.export_id = u.export_id AND c.rate_name = v.rate_name
  WHERE coalesce(c.n, 0) < 2 GROUP BY u.export_id
)
SELECT u.export_id, u.book,
       CASE WHEN NOT EXISTS (SELECT 1 FROM latest l WHERE l.export_id = u.export_id AND l.rate_name = 'USDTRY')
            THEN 'NO_ANCHOR' WHEN s.short_rate IS NOT NULL THEN 'NO_QUORUM' ELSE 'FIRED' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM latest l WHERE l.export_id = u.export_id AND l.rate_name = 'USDTRY')
            THEN s.short_rate END AS short_rate
FROM units u LEFT JOIN short s USING (export_id)"""

CROSS_RATES_SQL = f"""WITH gate AS ({CYCLE_GATE_SQL}), {_STORE_CTE}, {_UNIVERSE_CTE}, cons AS (
  SELECT export_id, rate_name, avg(bid) AS bid, avg(ask) AS ask FROM latest GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.export_id,
       CASE WHEN c.rate_name LIKE '%USD' THEN regexp_replace(c.rate_name, 'USD$', 'TRY') ELSE c.rate_name END AS rate_name,
       CASE WHEN c.rate_name = 'USDTRY' THEN c.bid ELSE a.bid * c.bid END AS bid,
       CASE WHEN c.rate_name = 'USDTRY' THEN c.ask ELSE a.ask * c.ask END AS ask
FROM cons c JOIN cons a ON a.export_id = c.export_id AND a.rate_name = 'USDTRY'
WHERE c.export_id IN (SELECT export_id FROM gate WHERE outcome = 'FIRED')
  AND c.rate_name IN (SELECT rate_name FROM universe)"""

CUSTOM_FORMULA_SQL = CROSS_RATES_SQL

QUOTE_STORE_INTEGRITY_SQL = f"""WITH {_STORE_CTE}
SELECT export_id, count(*) AS n_entries,
       count(*) FILTER (WHERE parts[1] = 'raw_rates' AND len(parts) < 3) AS n_bad_key,
       count(*) FILTER (WHERE NOT obj) AS n_bad_json,
       count(*) FILTER (WHERE obj AND NOT nested AND NOT has_status) AS n_no_status,
       count(*) FILTER (WHERE null_status) AS n_null_status,
       count(*) FILTER (WHERE obj AND (
         json_extract_string(entry, CASE WHEN nested THEN '$.fields.bid' ELSE '$.bid' END) IS NULL OR
         json_extract_string(entry, CASE WHEN nested THEN '$.fields.ask' ELSE '$.ask' END) IS NULL)) AS n_zero_price
FROM keyed GROUP BY export_id"""

_ACKS_CTE = "acks AS (SELECT DISTINCT book, rate_name, cycle_ms AS ts_ms FROM publish_acks)"

MARK_PUBLISHED_SQL = f"""WITH {_STORE_CTE}, {_ACKS_CTE}
SELECT i.export_id, i.book, i.rate_name, i.position, i.ts_ms,
       i.is_active AND NOT EXISTS (SELECT 1 FROM acks k WHERE k.book = i.book AND k.rate_name = i.rate_name
                                   AND k.ts_ms = i.ts_ms) AS is_active
FROM imported i WHERE i.kind = 'calculated'"""

PENDING_RATES_SQL = f"""WITH {_STORE_CTE}, {_ACKS_CTE}
SELECT export_id, book, rate_name, position, bid, ask, ts_ms FROM imported i
WHERE kind = 'calculated' AND is_active AND NOT EXISTS (
  SELECT 1 FROM acks k WHERE k.book = i.book AND k.rate_name = i.rate_name AND k.ts_ms = i.ts_ms)"""

LATEST_PENDING_RATES_SQL = f"""WITH p AS ({PENDING_RATES_SQL})
SELECT export_id, arg_max(book, (ts_ms, -position)) AS book, rate_name, arg_max(bid, (ts_ms, -position)) AS bid,
       arg_max(ask, (ts_ms, -position)) AS ask, max(ts_ms) AS ts_ms
FROM p GROUP BY export_id, rate_name"""


def _six(x: str) -> str:
    return f"CAST(CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 6) AS DECIMAL(38,6)) AS VARCHAR)"


def _utc_iso(ms: str) -> str:
    frac = f"regexp_replace(lpad(CAST(({ms}) % 1000 AS VARCHAR), 3, '0'), '0+$', '')"
    return (f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN {frac} = '' THEN '' ELSE '.' || {frac} END || 'Z'")


PUBLISH_RECOVERY_SQL = f"""WITH r AS ({LATEST_PENDING_RATES_SQL})
SELECT export_id, book, rate_name AS key,
       rate_name || '|' || {_six('bid')} || '|' || {_six('ask')} || '|' || {_utc_iso('ts_ms')} AS value
FROM r"""
