"""Pack tokenized documents into training sequences by hierarchical best fit.

Every partition packs its pieces by best fit, largest first.  Sequences that
are nearly full are final.  The others go on as items of their own: a tree of
ever fewer partitions packs them again, until a round no longer saves any.

Only documents longer than a sequence are cut.  A null or empty text is one
end-of-text id.  Repeated rows are packed as often as they occur; an empty
table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorate.llm.tokens import encoded_slices
from quorate.session import arrow_batches, cut_lineage

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = f"{_PIECES}, sequence_id long, offset long, fill long"
#: Pieces that one task packs at once.
TASK_PIECES = 500_000
#: Texts that are handed to a task's Python process at once.
_TEXTS = 1000
#: Partitions whose underfull sequences meet in one partition of the next round.
FAN_IN = 8


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the fullest bin that still takes it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has r places left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, made
            made += 1
        bins[item], offsets[item] = at, capacity - room
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start in the document, length and crc32 of the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in encoded_slices(batches, tokenizer_path, end_id):
            count = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(bounds)[row] - start)
            data = memoryview(ids.astype("<u4")).cast("B")
            first = 4 * (bounds[row] + start)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(first.tolist(), (first + 4 * length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, _PIECES)


def _pack_partition(capacity: int, turn: int):
    """Best fit over the sequences of a partition, at most ``TASK_PIECES`` pieces at once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (turn << 56) + (TaskContext.get().partitionId() << 32)
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal made
            rows = pa.Table.from_batches(waiting).combine_chunks()
            rows = rows.sort_by([(c, "ascending") for c in ("sequence_id", "offset", "doc_id", "piece")])
            _, first, item = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
            bins, begin = best_fit(rows["fill"].to_numpy()[first], capacity)
            fill = np.bincount(bins, rows["fill"].to_numpy()[first]).astype(np.int64)
            own = {
                "sequence_id": made + bins[item],
                "offset": rows["offset"].to_numpy() + begin[item],
                "fill": fill[bins[item]],
            }
            made += len(fill)
            for name, values in own.items():
                rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))
            return rows.combine_chunks().to_batches()[0]

        held = 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                held += batch.num_rows
            if held >= TASK_PIECES and turn == 0:
                yield packed()
                waiting, held = [], 0
        if waiting:
            yield packed()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, nearly_full: float = 0.995, least_gain: float = 0.002) -> DataFrame:
    """``pieces`` with sequence_id, the offset in the sequence, and how many ids the sequence holds.

    Sequences filled to ``nearly_full`` are final.  Rounds end when one saves
    less than ``least_gain`` of the sequences that it was given.
    """
    alone = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.col("length").alias("fill"))
    packed = cut_lineage(alone.mapInArrow(_pack_partition(capacity, 0), _PACKED))
    partitions, turn, done = packed.rdd.getNumPartitions(), 0, []
    full = F.col("fill") >= int(nearly_full * capacity)
    while partitions > 1:
        turn += 1
        done.append(packed.where(full))
        left = packed.where(~full)
        rows, given = left.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not given:
            return _union(done)
        partitions = max(-(-partitions // FAN_IN), -(-rows // TASK_PIECES))
        packed = cut_lineage(
            left.repartition(partitions, "sequence_id").mapInArrow(_pack_partition(capacity, turn), _PACKED)
        )
        saved = given - packed.where("offset = 0").count()
        if saved < least_gain * given and -(-rows // TASK_PIECES) >= partitions:
            break
    return _union([*done, packed])


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Sequences of at most ``capacity`` ids over all ``docs``: one row per piece with its place."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column)
    with arrow_batches(docs.sparkSession, _TEXTS):
        packed = pack_pieces(pieces, capacity)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
