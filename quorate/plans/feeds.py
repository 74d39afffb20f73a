"""Feed jobs: parse both feeds, merge them and land the subscribed tick table."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators.feeds import merge_feeds as union_feeds
from quorate.operators.filters import filter_scope as resolve_scope
from quorate.operators.subscriptions import (
    subscribed_universe as universe_of,
    subscription_filter as keep_subscribed,
    subscription_removal as drop_removed,
)
from quorate.operators.subscriptions import unsubscribed
from quorate.schemas import TICK_COLUMNS
from quorate.session import checkpoint_root, read_table
from quorate.sources.json_feed import parse_json_feed
from quorate.sources.landing import Feed, TickTable
from quorate.sources.line_feed import parse_line_feed


def line_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept line-feed delivery, accepted with parsed values or rejected with a reason."""
    return parse_line_feed(read_table(spark, folder, "feed_lines"))


def json_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept JSON poll answer, accepted with parsed values or rejected with a reason."""
    return parse_json_feed(read_table(spark, folder, "feed_responses"))


def land_feeds(spark: SparkSession, folder: str, root: str | None = None) -> TickTable:
    """Bring the tick table of both feeds in ``folder`` up to date and return it.

    By default the table lives under the session's checkpoint folder, one for each source folder.
    """
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    table = TickTable(spark, root or f"{checkpoint_root(spark)}/landed-ticks-{name}")
    table.land([
        Feed("line", f"{folder.rstrip('/')}/feed_lines.parquet", partial(parse_line_feed, keep_raw=True)),
        Feed("json", f"{folder.rstrip('/')}/feed_responses.parquet", partial(parse_json_feed, keep_raw=True)),
    ])
    return table


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ticks of both feeds, unioned, with repeats across feeds kept."""
    ticks = land_feeds(spark, folder).ticks()
    return union_feeds([ticks.filter(F.col("feed") == feed) for feed in ("line", "json")])


def subscription_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Merged ticks of subscribed (platform, instrument) pairs only."""
    return keep_subscribed(merge_feeds(spark, folder), read_table(spark, folder, "subscriptions"))


def feed_tick_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The subscribed tick table the rate jobs read: parsed, merged, subscribed, one row per seq.

    Each call parses the files that have landed since the last one; everything else is read from the table.
    Subscriptions apply when the table is read, so a change in them needs no new landing.
    """
    ticks = land_feeds(spark, folder).ticks().select(*TICK_COLUMNS)
    return keep_subscribed(ticks, read_table(spark, folder, "subscriptions"))


def feed_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every message that did not become a subscribed tick: parse rejects with their text, and ticks of other pairs."""
    table = land_feeds(spark, folder, root)
    columns = ["feed", "seq", "book", "platform", "raw", "reason"]
    stray = unsubscribed(table.ticks(), read_table(spark, folder, "subscriptions"))
    stray = stray.withColumn("raw", F.lit(None).cast("string")).withColumn("reason", F.lit("unsubscribed"))
    return table.rejects().select(*columns).unionByName(stray.select(*columns))


def subscription_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribed ticks minus the default list of removed pairs."""
    return drop_removed(subscription_filter(spark, folder))


def subscribed_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every subscribed instrument once, in first-seen (calculation) order."""
    return universe_of(read_table(spark, folder, "subscriptions"))


def filter_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled, loadable filters with their threshold per (platform, instrument)."""
    return resolve_scope(read_table(spark, folder, "filter_assignments"))


# DuckDB statements of what these jobs return, over the landed tables as views named after them.

# A plain decimal number, NaN or Infinity, with an optional sign.
DECIMAL_SQL_PATTERN = r"'^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$'"

# An ISO instant with seconds, an optional 1-9 digit fraction and a Z or +-hh:mm offset.
ISO_SQL_PATTERN = r"'^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$'"


def sql_number(x: str) -> str:
    """DuckDB expression: ``x`` as a double when it is a plain decimal number, else null."""
    return f"CASE WHEN regexp_matches({x}, {DECIMAL_SQL_PATTERN}) THEN TRY_CAST({x} AS DOUBLE) END"


def sql_iso_ms(x: str) -> str:
    """DuckDB expression: epoch milliseconds of the ISO instant ``x``, null when malformed."""
    whole = f"regexp_extract({x}, {ISO_SQL_PATTERN}, 1)"
    frac = f"regexp_extract({x}, {ISO_SQL_PATTERN}, 3)"
    off = f"replace(regexp_extract({x}, {ISO_SQL_PATTERN}, 4), 'Z', '+00:00')"
    return (
        f"CASE WHEN regexp_matches({x}, {ISO_SQL_PATTERN}) THEN "
        f"epoch_ms(try_strptime({whole} || {off}, '%Y-%m-%dT%H:%M:%S%z')) "
        f"+ CAST(substr(rpad({frac}, 3, '0'), 1, 3) AS BIGINT) END"
    )


def sql_tagged_value(x: str) -> str:
    """DuckDB expression: the value of a ``tag:type:value`` field, null without two colons."""
    return f"CASE WHEN regexp_matches({x}, '^[^:]*:[^:]*:') THEN regexp_extract({x}, '^[^:]*:[^:]*:(.*)$', 1) END"


LINE_INGEST_CTE = f"""
line_once AS (
  SELECT seq, any_value(book) AS book, any_value(platform) AS platform, any_value(value) AS value,
         any_value(arrival_ms) AS arrival_ms
  FROM feed_lines GROUP BY seq
), line_fields AS (
  SELECT *, string_split(regexp_replace(value, '\\|+$', ''), '|') AS f FROM line_once WHERE contains(value, '|')
), line_parsed AS (
  SELECT seq, book, platform, arrival_ms, len(f) AS n, f[1] AS name,
         {sql_number(sql_tagged_value('f[2]'))} AS b, {sql_number(sql_tagged_value('f[3]'))} AS a, {sql_iso_ms(sql_tagged_value('f[4]'))} AS t
  FROM line_fields
), line_ingest AS (
  SELECT seq, book, platform, arrival_ms, name, b, a, t,
         CASE WHEN n < 4 THEN 'too_few_fields' WHEN b IS NULL THEN 'bad_bid' WHEN a IS NULL THEN 'bad_ask'
              WHEN name = '' THEN 'empty_name' END AS reason
  FROM line_parsed
)"""

_OBJECT = r"CASE WHEN regexp_matches(body, '^\s*\{[\s\S]*\}\s*$') AND json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT' ELSE false END"

JSON_INGEST_CTE = f"""
json_once AS (
  SELECT seq, any_value(book) AS book, any_value(platform) AS platform, any_value(requested) AS requested,
         any_value(body) AS body, any_value(arrival_ms) AS arrival_ms
  FROM feed_responses GROUP BY seq
), json_checked AS (
  SELECT *, coalesce({_OBJECT}, false) AS obj FROM json_once
), json_fields AS (
  SELECT seq, book, platform, requested, arrival_ms, obj,
         json_extract_string(safe_body, '$.rateName') AS name,
         json_extract_string(safe_body, '$.bid') AS bid_text,
         json_extract_string(safe_body, '$.ask') AS ask_text,
         json_extract_string(safe_body, '$.timestamp') AS ts_text
  FROM (SELECT *, CASE WHEN obj THEN body ELSE '{{}}' END AS safe_body FROM json_checked)
), json_parsed AS (
  SELECT seq, book, platform, requested, arrival_ms, obj, name,
         coalesce({sql_number("trim(bid_text)")}, 0.0) AS b,
         coalesce({sql_number("trim(ask_text)")}, 0.0) AS a,
         {sql_iso_ms("ts_text")} AS t
  FROM json_fields
), json_ingest AS (
  SELECT seq, book, platform, requested, arrival_ms, b, a, t,
         CASE WHEN NOT obj THEN 'bad_json' WHEN name IS NULL OR name <> requested THEN 'name_mismatch'
              WHEN t IS NULL THEN 'bad_timestamp' END AS reason
  FROM json_parsed
)"""

TICKS_CTE = f"""{LINE_INGEST_CTE}, {JSON_INGEST_CTE}, merged AS (
  SELECT book, platform, name AS rate_name, b AS bid, a AS ask, coalesce(t, arrival_ms) AS ts_ms, arrival_ms, seq
  FROM line_ingest WHERE reason IS NULL
  UNION ALL
  SELECT book, platform, requested, b, a, t, arrival_ms, seq FROM json_ingest WHERE reason IS NULL
), pairs AS (
  SELECT DISTINCT platform, unnest(rates) AS rate_name FROM subscriptions
), landed AS (
  SELECT m.* FROM merged m WHERE EXISTS (
    SELECT 1 FROM pairs p WHERE p.platform = m.platform AND p.rate_name = m.rate_name)
)"""

LINE_FEED_INGEST_SQL = f"""WITH {LINE_INGEST_CTE}
SELECT seq, book, platform,
       CASE WHEN reason IS NULL THEN name END AS rate_name,
       CASE WHEN reason IS NULL THEN b END AS bid,
       CASE WHEN reason IS NULL THEN a END AS ask,
       CASE WHEN reason IS NULL THEN coalesce(t, arrival_ms) END AS ts_ms,
       arrival_ms, reason IS NULL AS accepted, reason
FROM line_ingest"""

JSON_FEED_INGEST_SQL = f"""WITH {JSON_INGEST_CTE}
SELECT seq, book, platform,
       CASE WHEN reason IS NULL THEN requested END AS rate_name,
       CASE WHEN reason IS NULL THEN b END AS bid,
       CASE WHEN reason IS NULL THEN a END AS ask,
       CASE WHEN reason IS NULL THEN t END AS ts_ms,
       arrival_ms, reason IS NULL AS accepted, reason
FROM json_ingest"""

MERGE_FEEDS_SQL = f"WITH {TICKS_CTE} SELECT * FROM merged"

SUBSCRIPTION_FILTER_SQL = f"WITH {TICKS_CTE} SELECT * FROM landed"

FEED_TICK_LANDING_SQL = SUBSCRIPTION_FILTER_SQL

SUBSCRIPTION_REMOVAL_SQL = f"""WITH {TICKS_CTE}
SELECT * FROM landed
WHERE NOT ((platform = 'WEB_QUOTES' AND rate_name = 'GBPUSD') OR (platform = 'FIX_LINK' AND rate_name = 'USDJPY'))"""

SUBSCRIBED_UNIVERSE_SQL = """WITH items AS (
  SELECT feed_position, platform, unnest(rates) AS rate_name, generate_subscripts(rates, 1) AS idx
  FROM subscriptions
), firsts AS (
  SELECT rate_name, min((feed_position, platform, idx)) AS k FROM items WHERE rate_name IS NOT NULL GROUP BY rate_name
)
SELECT rate_name, CAST(row_number() OVER (ORDER BY k) - 1 AS INTEGER) AS position FROM firsts"""

FILTER_SCOPE_SQL = """SELECT platform, rate_name, filter_name, max(max_jump) AS max_jump
FROM (SELECT platform, unnest(rates) AS rate_name, filter_name, max_jump FROM filter_assignments
      WHERE coalesce(enabled, true) AND platform IS NOT NULL AND coalesce(len(rates), 0) > 0
        AND filter_name = 'jumpThresholdFilter')
WHERE rate_name IS NOT NULL
GROUP BY platform, rate_name, filter_name"""
