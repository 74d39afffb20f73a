"""URL filter: pattern rules indexed by their rarest literal token.

A rule is tried only on urls that hold its rarest token, so a list of millions
of rules costs a join on tokens and a few regular expressions per url.

A null url, or one without ``://``, has an empty host and path and is judged by
no rule.  Repeated pages are judged alike.  Of the rules that fit, a listed
rule goes before a pattern rule, and the longest listed rule wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quorate.operators.joins import broadcast_if_small
from quorate.session import cut_lineage

_TOKEN = "[a-z0-9]+"
_RULE_SCHEMA = "rule string, action string, regex string, tokens array<string>, listed boolean, length int"

#: Words that mark gambling, adult and malware sites when they stand alone in a host or path.
UNWANTED_WORDS = ("casino", "porn", "xxx", "viagra", "warez", "phishing", "malware")


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(action: str, rule: str) -> tuple:
    """A rule ``host/path``: it fits the host and its subdomains where the path starts with the rule's.

    Only tokens that end inside the rule are literal for every url it fits; one
    at its very end may go on in the url.
    """
    host, slash, path = rule.partition("/")
    if not host or not slash:
        raise ValueError(f"a listed rule needs a host and a path: {rule!r}")
    tokens = re.findall(_TOKEN + "(?=[^a-z0-9])", rule.lower())
    if not tokens:
        raise ValueError(f"a listed rule needs a literal token: {rule!r}")
    regex = rf"^(?:[^/]*\.)?{_quoted(host.lower())}{_quoted(slash + path)}"
    return rule, action, regex, tokens, True, len(rule)


def word_rule(action: str, word: str) -> tuple:
    """A rule that fits wherever ``word`` (a-z, 0-9) stands alone in the host or path."""
    return None, action, rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", [word], False, len(word)


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or ord(c) > 127 else "\\" + c for c in text)


def rule_table(spark: SparkSession, listed: Iterable[tuple[str, str]], words: Iterable[str] = UNWANTED_WORDS) -> DataFrame:
    """Rules from (action, ``host/path``) pairs and from words to block."""
    return spark.createDataFrame(
        [listed_rule(*r) for r in listed] + [word_rule("block", w) for w in words], _RULE_SCHEMA
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: id, host, path, the listed rule that decides (else null) and the verdict."""
    parts = pages.select(
        F.col(id_column), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    address = F.concat("host", "path")
    tokens = (
        parts.where("host != ''")
        .select("host", "path")
        .distinct()
        .withColumn("token", F.explode(F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(_TOKEN), F.lit(0)))))
    )
    literals = rules.select(F.explode("tokens").alias("token")).distinct()
    frequency = cut_lineage(tokens.join(broadcast_if_small(literals), "token").groupBy("token").count())
    indexed = (
        rules.withColumn("token", F.explode("tokens"))
        .join(frequency, "token", "left")
        .groupBy("rule", "action", "regex", "listed", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).getField("token").alias("token"))
    )
    decided = (
        tokens.join(broadcast_if_small(cut_lineage(indexed)), "token")
        .where(F.rlike(address, F.col("regex")))
        .groupBy("host", "path")
        .agg(F.max(F.struct("listed", "length", "rule", "action")).alias("best"))
    )
    return parts.join(decided, ["host", "path"], "left").select(
        id_column,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit("allow")).alias("verdict"),
    )
