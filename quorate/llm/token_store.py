"""Token files: one array of ids per file, with Elias-Fano coded document bounds.

Layout of a file, little-endian: the header, then for document ids and for
bounds one monotone sequence each (lower bits, upper bits, select samples), then
the ids in 2 or 4 bytes each.  The nth bound is found with one select, so no
table of 64-bit offsets is kept.

Documents are written in ascending id order, null ids first; a null or empty
text holds the end id alone.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quorate.llm.tokens import encoded_slices
from quorate.session import cut_lineage

_MAGIC = b"TOKENS01"
#: magic, documents, of these without id, ids, bytes per id, smallest document id
_HEADER = "<8sQQQQq"
_SEQUENCE = "<QQQQ"  # values, lower bits per value, bytes of lower bits, bytes of upper bits
#: One select sample for so many values.
_SAMPLE = 256
#: Ids in one file.
FILE_IDS = 16 << 20
_MANIFEST = "partition int, number int, path string, documents long, ids long"


class EliasFano:
    """An ascending sequence in about 2 + log2(universe / count) bits per value, with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count = len(values)
        spread = int(values[-1]) // count if count else 0
        bits = max(0, spread.bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(
            count, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(high, bitorder="little"), ones[::_SAMPLE].astype("<u8"),
        )

    def to_bytes(self) -> bytes:
        head = struct.pack(_SEQUENCE, self.count, self.low_bits, len(self.low), len(self.high))
        return b"".join([head, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()])

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The sequence that begins at byte ``at``, and where it ends."""
        count, bits, n_low, n_high = struct.unpack_from(_SEQUENCE, data, at)
        at += struct.calcsize(_SEQUENCE)
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        samples = np.frombuffer(data, "<u8", -(-count // _SAMPLE), at + n_low + n_high)
        return cls(count, bits, low, high, samples), at + n_low + n_high + samples.nbytes

    def _lower(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : -(-last // 8)], bitorder="little")[first % 8 :][: last - first]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(stop - start, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def __getitem__(self, i: int) -> int:
        """Value ``i``: select the ith one among the upper bits from the sample before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // _SAMPLE])
        missing, byte = i % _SAMPLE, at // 8
        skip = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little")[skip:])
            if missing < len(ones):
                at = byte * 8 + skip + int(ones[missing])
                break
            missing, byte, skip = missing - len(ones), byte + 64, 0
        return ((at - i) << self.low_bits) + int(self._lower(i, i + 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        upper = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        return (upper + self._lower(0, self.count)).astype(np.int64)


class TokenFile:
    """A token file in memory: ``len``, document ids, and the ids of any document."""

    def __init__(self, data: bytes) -> None:
        magic, self.documents, self.without_id, self.n_ids, width, self.smallest = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self._doc_ids, at = EliasFano.read(memoryview(data), struct.calcsize(_HEADER))
        self.bounds, at = EliasFano.read(memoryview(data), at)
        self.ids = np.frombuffer(data, f"<u{width}", self.n_ids, at)

    def __len__(self) -> int:
        return self.documents

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.bounds[i] : self.bounds[i + 1]]

    def doc_ids(self) -> list[int | None]:
        known = [v + self.smallest for v in self._doc_ids.values().tolist()]
        return [None] * self.without_id + known

    @staticmethod
    def encode(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
        known = [i for i in doc_ids if i is not None]
        smallest = known[0] if known else 0
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        head = struct.pack(_HEADER, _MAGIC, len(doc_ids), len(doc_ids) - len(known), len(ids), width, smallest)
        own = EliasFano.encode(np.array([i - smallest for i in known], np.uint64))
        bounds = EliasFano.encode(np.concatenate([[0], np.cumsum(lengths)]))
        return b"".join([head, own.to_bytes(), bounds.to_bytes(), ids.astype(f"<u{width}").tobytes()])


def _with_scheme(spark: SparkSession, folder: str) -> str:
    """``folder`` in the file system that Spark itself would take it from."""
    if "://" in folder or folder.startswith("file:"):
        return folder
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return folder if default.startswith("file:") else default.rstrip("/") + folder


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write ``docs`` as token files under ``folder``, which all executors share; returns the manifest.

    Each task writes files of its own names and reports them, so the manifest
    lists every document once even if tasks are repeated after a loss.
    """
    folder = _with_scheme(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        partition, number, made = TaskContext.get().partitionId(), 0, []
        doc_ids: list = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def close() -> None:
            nonlocal number
            path = f"{root}/part-{partition:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(path) as out:
                out.write(TokenFile.encode(doc_ids, np.concatenate(lengths), np.concatenate(ids)))
            made.append((partition, number, path, len(doc_ids), sum(map(len, ids))))
            number += 1
            for held in (doc_ids, lengths, ids):
                held.clear()

        for rows, own, bounds in encoded_slices(batches, tokenizer_path, end_id):
            doc_ids += rows.column("doc_id").to_pylist()
            lengths.append(np.diff(bounds))
            ids.append(own.astype(np.uint32))
            if sum(map(len, ids)) >= FILE_IDS:
                close()
        if doc_ids:
            close()
        if made:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*made, strict=True), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["partition", "number", "path", "documents", "ids"],
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # The hash only parts rows that share an id, so that no id fills a task.
    in_order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return cut_lineage(rows.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(write, _MANIFEST))


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files: doc_id, start among all ids, n_tokens and crc32 of its ids."""
    folder = _with_scheme(spark, folder)
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    stored = TokenFile(file.read())
                bounds = stored.bounds.values()
                data = memoryview(stored.ids.astype("<u4")).cast("B")
                at = (4 * bounds).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(stored.doc_ids(), pa.int64()),
                        pa.array(bounds[:-1] + row["base"]),
                        pa.array(np.diff(bounds)),
                        pa.array([zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    each_apart = files.select("path", "base").repartition(max(1, manifest.count()), "path")
    return each_apart.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
