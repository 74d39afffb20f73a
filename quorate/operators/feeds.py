"""Merging configured feeds into one tick frame."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.schemas import TICK_COLUMNS

Feed = DataFrame | Callable[[], DataFrame]


def accepted_ticks(ingested: DataFrame) -> DataFrame:
    """The accepted rows of an ingest frame, as canonical ticks."""
    return ingested.filter(F.col("accepted")).select(*TICK_COLUMNS)


def merge_feeds(feeds: Iterable[Feed], platforms: Iterable[str | None] | None = None) -> DataFrame:
    """Union the ticks of any number of feeds, keeping repeats across feeds.

    A feed is a tick frame or a callable returning one (a user-supplied feed).
    When ``platforms`` is given, each feed's ticks are tagged with its platform;
    ``None`` keeps the platform already in the frame.
    """
    frames = [f() if callable(f) else f for f in feeds]
    tags = list(platforms) if platforms is not None else [None] * len(frames)
    if len(tags) != len(frames):
        raise ValueError("one platform tag per feed is required")
    tagged = [
        (df if tag is None else df.withColumn("platform", F.lit(tag))).select(*TICK_COLUMNS)
        for df, tag in zip(frames, tags)
    ]
    if not tagged:
        raise ValueError("at least one feed is required")
    return reduce(lambda a, b: a.unionByName(b), tagged)
