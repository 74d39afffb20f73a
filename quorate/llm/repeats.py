"""Remove long passages that repeat anywhere in the corpus, found with suffix order.

A text position repeats when its longest previous factor, or the longest one
that follows, has at least ``length`` bytes.  Suffixes are sorted alphabetically by their
first ``length`` bytes, and by position where those are equal.  So the nearest suffix with a smaller
position that shares them all stands just before, and one with a larger position just after.
Either all copies of a passage go, or all but the first, by id and position.

To sort only what can repeat, every string of ``length`` bytes is assigned to one
anchor inside it, the 64-byte string with the smallest hash.  Equal strings have
equal anchors at equal places.  Strings whose anchor occurs once are unique.
Neighbouring strings with one anchor form a region; regions that occur again
as a whole repeat, and only what is left is sorted, anchor by anchor.

Texts are UTF-8 bytes; null counts as empty.  Passages never cross documents.
Overlapping and repeated rows count like any other copy; where the first copy stays, rows that are
equal in id and text keep the same bytes.  A null id comes last.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.llm.tokens import text_slices
from quorate.session import cut_lineage

_ANCHOR = 64
#: Low bits of a sort key that hold the position.
_PLACE_BITS = 31
#: Suffixes that one task sorts at once, if no anchor has more; so few stay in a processor's cache.
_SORTED = 60_000
#: Anchors with more different regions than this are judged by a shuffle on the strings themselves.
GROUP_LIMIT = 100_000
#: Spans that may be broadcast.
_SMALL = 1_000_000
_SPANS = "id long, text_key string, start int, stop int"


def _scramble(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x9FB21C651E98DF25)
    x ^= x >> np.uint64(29)
    return x


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the ``length`` bytes from each position on, by doubling; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    named = _scramble(np.ndarray((len(data) + length,), "<u8", padded.data, 0, (1,)).copy())
    have = 8
    while have < length:
        step = min(have, length - have)
        joined = named[:-step] * np.uint64(0x9E3779B97F4A7C15)
        joined += named[step:]
        named, have = _scramble(joined), have + step
    return named[: len(data)]


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Alphabetical rank of the ``length`` bytes from each position on; zeros follow the data.

    Ranks of shorter strings, as many as fit in 64 bits side by side, give those of longer ones.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    keys = np.ndarray((len(data) + length,), ">u8", padded.data, 0, (1,)).astype(np.uint64)
    have = 8
    while True:
        values, rank = np.unique(keys, return_inverse=True)
        if have == length:
            return rank[: len(data)]
        bits = max(1, (len(values) - 1).bit_length())
        steps = [min(i * have, length - have) for i in range(1, min(64 // bits, -(-length // have)))]
        rank = rank.astype(np.uint64)
        keys = rank[: len(rank) - steps[-1]].copy()
        for step in steps:
            keys <<= np.uint64(bits)
            keys |= rank[step : step + len(keys)]
        have += steps[-1]


def regions(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: first and last start, the anchor's place and its name."""
    size, width = len(data), length - _ANCHOR + 1
    none = np.empty(0, np.int64)
    if size < length:
        return none, none, none, none.astype(np.uint64)
    named = names(data, _ANCHOR)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    keys = np.full(-(-size // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    keys[:size] = (named & ~place) | np.arange(size, dtype=np.uint64)
    # The least of any window is that of the end of one block or of the start of the next.
    blocks = keys.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = size - length + 1
    anchor = (np.minimum(to_end[:starts], from_start[width - 1 : width - 1 + starts]) & place).astype(np.int64)
    lengths = np.diff(bounds)
    begins = bounds[:-1][lengths >= length]
    inside = np.zeros(size + 1, np.int64)
    inside[begins] += 1
    np.subtract.at(inside, begins + lengths[lengths >= length] - length + 1, 1)
    at = np.flatnonzero(np.cumsum(inside)[:starts])
    if not len(at):
        return none, none, none, none.astype(np.uint64)
    new = np.append(True, (np.diff(anchor[at]) != 0) | (np.diff(at) != 1))
    # Documents may touch, but no anchor lies in two of them.
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], at[last], anchor[at[first]], named[anchor[at[first]]]


def _find_regions(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), 1 << 22):
                data = b"".join(t.as_buffer() for t in texts)
                bounds = np.concatenate([[0], np.cumsum([t.as_buffer().size for t in texts])]).astype(np.int64)
                first, last, anchor, name = regions(np.frombuffer(data, np.uint8), bounds, length)
                own = np.searchsorted(bounds, first, side="right") - 1
                view = memoryview(data)
                whole = [
                    xxhash.xxh3_64_intdigest(view[a : b + length], c - a)
                    for a, b, c in zip(first.tolist(), last.tolist(), anchor.tolist(), strict=True)
                ]
                rows = pa.array(row + own)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array(name.view(np.int64)),
                        pa.array(np.array(whole, np.uint64).view(np.int64)),
                        pa.array((first - bounds[own]).astype(np.int32)),
                        pa.array((last - bounds[own]).astype(np.int32)),
                    ],
                    ["id", "text_key", "anchor", "region", "first", "last"],
                )

    return find


def _cut_regions(length: int):
    """The bytes of the wanted regions of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, anchors, firsts, data = [], [], [], [], []
            for id_, key, text, wanted in zip(*(batch.column(c) for c in ("id", "text_key", "text", "wanted")), strict=True):
                whole = text.as_buffer().to_pybytes()
                for region in wanted.as_py():
                    ids.append(id_.as_py())
                    keys.append(key.as_py())
                    anchors.append(region["anchor"])
                    firsts.append(region["first"])
                    data.append(whole[region["first"] : region["last"] + length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.string()), pa.array(anchors, pa.int64()), pa.array(firsts, pa.int32()), pa.array(data, pa.binary())],
                ["id", "text_key", "anchor", "first", "bytes"],
            )

    return cut


def _suffixes(batch: pa.RecordBatch, length: int, name: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start in the row's region, and ``name`` of every string of ``length`` bytes in the regions of ``batch``."""
    sizes = np.array([len(b) for b in batch.column("bytes").to_pylist()], np.int64)
    named = name(np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8), length)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = start <= sizes[row] - length
    return row[whole], start[whole], named[whole]


def _sort_suffixes(length: int, keep_first: bool):
    """Spans of strings that go, from regions sorted by anchor, then by id and position."""

    def repeated(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        row, start, rank = _suffixes(batch, length, prefix_ranks)
        order = np.argsort(rank, kind="stable")
        same = rank[order][1:] == rank[order][:-1]
        again = np.zeros(len(order), bool)
        again[order[1:]] = same  # a previous factor of full length
        if not keep_first:
            again[order[:-1]] |= same  # a following one
        row, start = row[again], start[again]
        new = np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1))[: len(row)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        begin = batch.column("first").to_numpy()[row[first]]
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(row[first])),
                batch.column("text_key").take(pa.array(row[first])),
                pa.array((begin + start[first]).astype(np.int32)),
                pa.array((begin + start[last] + length).astype(np.int32)),
            ],
            ["id", "text_key", "start", "stop"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            sizes = np.cumsum([len(b) for b in batch.column("bytes").to_pylist()])
            at = 0
            for end in np.append(np.flatnonzero(np.diff(anchors)) + 1, len(anchors)).tolist() if len(anchors) else []:
                # Regions of one anchor stay together, also across batches.
                if held and size >= _SORTED and anchors[at] != held[-1].column("anchor")[-1].as_py():
                    yield repeated(held)
                    held, size = [], 0
                held.append(batch.slice(at, end - at))
                size += int(sizes[end - 1] - (sizes[at - 1] if at else 0))
                at = end
        if held:
            yield repeated(held)

    return sort


def _name_strings(length: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, start, named = _suffixes(part, length, names)
                begin = part.column("first").to_numpy()[row] + start
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in ("id", "text_key")), pa.array(begin.astype(np.int32)), pa.array(named.view(np.int64))],
                    ["id", "text_key", "start", "name"],
                )

    return name


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each text made one."""
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            own: list[dict] = []
            for span in sorted(spans, key=lambda s: s["start"]):
                if own and span["start"] <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], span["stop"])
                else:
                    own.append(dict(span))
            merged.append(own)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(merged, kind)], ["id", "text_key", "spans"])


def repeated_spans(docs: DataFrame, length: int = 400, group_limit: int = GROUP_LIMIT, keep_first: bool = False) -> DataFrame:
    """Per text_key, the byte spans covered by strings of ``length`` bytes that occur elsewhere too.

    ``docs`` has (id, text, text_key).  ``length`` is at least 128.  With ``keep_first`` there is a row for each (id, text_key),
    and only strings that occurred before count; else id is null.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"passages are at least {2 * _ANCHOR} bytes long")
    found = cut_lineage(
        docs.where(F.octet_length("text") >= length).mapInArrow(
            _find_regions(length), "id long, text_key string, anchor long, region long, first int, last int"
        )
    )
    # The first of equal regions stands for them.
    place = F.struct(F.col("id").isNull().alias("none"), "id", "text_key", "first", "last")
    one = F.min(place).alias("one")
    kinds = found.groupBy("anchor", "region").agg(F.count("*").alias("n"), one)
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    copies = found.join(kinds.where("n > 1").select("anchor", "region", "one"), ["anchor", "region"])
    if keep_first:
        copies = copies.where(place != F.col("one"))
    owner = (F.col("id") if keep_first else F.lit(None).cast("long")).alias("id")
    whole = copies.select(owner, "text_key", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    mixed = cut_lineage(
        kinds.join(anchors.where("kinds > 1" if keep_first else "kinds > 1 and least = 1"), "anchor").select(
            "anchor", "kinds", "one.text_key", "one.id", "one.first", "one.last"
        )
    )

    def texts_of(regions_: DataFrame) -> DataFrame:
        wanted = regions_.groupBy("text_key", "id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted"))
        a, b = docs.alias("a"), wanted.hint("shuffle_hash").alias("b")
        own = (F.col("a.text_key") == F.col("b.text_key")) & F.col("a.id").eqNullSafe(F.col("b.id"))
        return a.join(b, own).select("a.id", "a.text_key", "a.text", "b.wanted").mapInArrow(
            _cut_regions(length), "id long, text_key string, anchor long, first int, bytes binary"
        )

    spans = whole.unionByName(
        texts_of(mixed.where(F.col("kinds") <= group_limit))
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.col("id").asc_nulls_last(), "text_key", "first")
        .mapInArrow(_sort_suffixes(length, keep_first), _SPANS)
        .select(owner, "text_key", "start", "stop")
    )
    large = mixed.where(F.col("kinds") > group_limit)
    if not large.isEmpty():
        strings = cut_lineage(texts_of(large).mapInArrow(_name_strings(length), "id long, text_key string, start int, name long"))
        at = F.struct(F.col("id").isNull().alias("none"), "id", "text_key", "start")
        again = strings.groupBy("name").agg(F.count("*").alias("n"), F.min(at).alias("one")).where("n > 1").select("name", "one")
        later = strings.join(again, "name").where(at != F.col("one") if keep_first else F.lit(True))
        spans = spans.unionByName(later.select(owner, "text_key", "start", (F.col("start") + length).alias("stop")))
    return cut_lineage(
        spans.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).mapInArrow(
            _merge, "id long, text_key string, spans array<struct<start: int, stop: int>>"
        )
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data, parts, at = memoryview(text.as_buffer()), [], 0
            for span in spans or ():
                parts.append(data[at : span["start"]])
                at = span["stop"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            runs.append(len(spans or ()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(
    docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", group_limit: int = GROUP_LIMIT,
    keep_first: bool = False,
) -> DataFrame:
    """One row per document: id, the bytes that stay, and how many bytes and runs were removed.

    All copies of a passage go, or with ``keep_first`` all but the first one, by id and position.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.md5(text).alias("text_key"))
    spans = repeated_spans(docs, length, group_limit, keep_first)
    total = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    spans = F.broadcast(spans) if total <= _SMALL else spans.hint("shuffle_hash")
    own = F.col("doc.text_key") == F.col("repeat.text_key")
    if keep_first:
        own &= F.col("doc.id").eqNullSafe(F.col("repeat.id"))
    return (
        docs.alias("doc").join(spans.alias("repeat"), own, "left")
        .select("doc.id", "doc.text", "repeat.spans")
        .mapInArrow(_remove, "id long, kept binary, n_removed long, n_spans long")
        .withColumnRenamed("id", id_column)
    )


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""
    return remove_repeats(docs, length).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
