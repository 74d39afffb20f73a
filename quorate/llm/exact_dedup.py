"""Exact duplicates: group by a 128-bit content hash, then compare the bytes inside each group.

Null texts count as empty.  Rows that repeat both id and text are one document
delivered several times: marks keep all of them, ``drop_duplicates`` returns it
once.  A group without any id keeps a row whose id is null.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quorate.operators.joins import broadcast_if_small
from quorate.session import cut_lineage

_KEYS = ("_text_key", "_text_sha")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Groups of two or more equal texts: hash, SHA-256, id that stays (the largest) and size.

    Hashes are counted first, with partial sums, so only texts whose hash occurs
    again are moved.  Those are grouped by hash and text: the text in the key
    compares bytes, which keeps texts apart whose hashes collide.
    """
    keyed = docs.select(
        F.col(id_column).alias("keep_id"), _text(text_column).alias("text"), content_hash(_text(text_column)).alias(_KEYS[0])
    )
    repeated = cut_lineage(keyed.groupBy(_KEYS[0]).count().where("count > 1").select(_KEYS[0]))
    return cut_lineage(
        keyed.join(broadcast_if_small(repeated), _KEYS[0], "left_semi")
        .groupBy(_KEYS[0], "text")
        .agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(_KEYS[0], F.sha2("text", 256).alias(_KEYS[1]), "keep_id", "group_size")
    )


def mark_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256."""
    groups = duplicate_groups(docs, id_column, text_column, content_hash)
    text = _text(text_column)
    rows = docs.select(
        F.col(id_column).alias("own_id"), content_hash(text).alias(_KEYS[0]), F.sha2(text, 256).alias(_KEYS[1])
    )
    keep = F.when(F.col("group_size").isNull(), F.col("own_id")).otherwise(F.col("keep_id"))
    return rows.join(broadcast_if_small(groups), list(_KEYS), "left").select(
        F.col("own_id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("own_id").eqNullSafe(keep).alias("kept"),
        F.col(_KEYS[1]).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id; all columns stay."""
    groups = broadcast_if_small(duplicate_groups(docs, id_column, text_column, content_hash))
    text = _text(text_column)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
        F.col(id_column).alias("_own_id"),
        content_hash(text).alias(_KEYS[0]),
        F.sha2(text, 256).alias(_KEYS[1]),
    )
    single = keyed.join(groups, list(_KEYS), "left_anti").select("_doc")
    staying = (
        keyed.join(groups, list(_KEYS))
        .where(F.col("_own_id").eqNullSafe(F.col("keep_id")))
        .dropDuplicates(list(_KEYS))
        .select("_doc")
    )
    return single.unionByName(staying).select("_doc.*")
