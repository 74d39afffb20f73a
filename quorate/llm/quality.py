"""Quality filter: an interpolated modified Kneser-Ney model of trusted text.

The highest order is the pair of a word and the one before, the next is the
word.  Their counts are the numbers of trusted documents that hold them, and
what the discounts of words take goes to a spelling model, a byte n-gram model
that also covers words never seen.  So common words are cheap, most of all in
their usual order, and unknown ones cost what their spelling does.  Words and
pairs of a single trusted document are discounted whole: they say nothing about
other documents.

A common word stays cheap however often it is repeated, so a document also pays
for repetition: for the chance that so many of its words equal the one before,
at the rate of trusted text.

The tables of words and pairs grow with the corpus and stay distributed.  Each task spells
its texts and looks up the words and pairs that are frequent in trusted text; it has a copy of
those, at most ``2**24`` of each, since each holds more than that share of all
occurrences.  The others are joined with the tables; Spark splits keys of that join that only other
text repeats.  Bit tables of fixed size keep most words and pairs that trusted text lacks
out of the join, and the join drops the rest.  Another bit table, made in a pass of its own, keeps
most pairs of a single document out of the count.  The spelling model works on 32 classes of
bytes, so it has at most 32**order entries however much text there is.

A document is rejected when its perplexity exceeds the threshold of its
language, a high quantile over the trusted documents in that language.  A
language without trusted documents takes the threshold of all of them.  Null and empty
texts have no perplexity and are rejected.  Without any trusted document
nothing can be judged and every text stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quorate.llm.tokens import text_slices
from quorate.operators.joins import broadcast_if_small
from quorate.session import arrow_batches, cut_lineage, scratch_path

SYMBOLS = 32
ORDER = 4
#: Class of white space.
_SPACE = 28
#: A word or pair is frequent when it has more than this share of all its kind in trusted documents.
FREQUENT = 1 / 2**24
#: Binary logarithm of the bits that tell which pairs may be known.
_PAIR_BITS = 26
#: Binary logarithm of the blocks that the table of those bits is made in.
_BLOCK_BITS = 6
#: Bytes of text worked on at once; each takes about a hundred bytes of memory.
_SLICE = 1 << 18
#: Texts that are handed to a task's Python process at once.
_TEXTS = 1000


def _text_key(of: str = "") -> Column:
    return F.xxhash64(f"{of}text", f"{of}lang")


def _symbol_classes() -> np.ndarray:
    """Class of each byte: a-z apart, then capitals, digits, white space, sentence marks, other marks, the rest."""
    classes = np.full(256, 31, np.uint32)
    classes[:128] = 30
    for first, characters in ((26, range(65, 91)), (27, range(48, 58)), (_SPACE, (32, 9, 10, 11, 12, 13)), (29, b".,;:'\"()?!-")):
        classes[list(characters)] = first
    classes[97:123] = np.arange(26)
    return classes


def ngrams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of ``texts`` (no nulls) joined, the n-gram that ends at each, and where each text begins.

    ``order - 1`` spaces follow each text, and the same number is thought before the first.
    """
    gap = b" " * (order - 1)
    data = np.frombuffer(gap + b"".join(t.as_buffer().to_pybytes() + gap for t in texts), np.uint8)
    symbols = _symbol_classes()[data]
    grams = np.zeros(len(data) - order + 1, np.uint32)
    for i in range(order):
        grams = (grams << 5) | symbols[i : len(grams) + i]
    sizes = np.fromiter((t.as_buffer().size for t in texts), np.int64, len(texts)) + order - 1
    return data[order - 1 :], grams, np.cumsum(sizes) - sizes


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash of every word in ``data``, its first byte, and the white space that ends it."""
    letters = np.append(_symbol_classes()[data] != _SPACE, False)
    edges = np.flatnonzero(np.diff(letters, prepend=False))
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.empty(0, np.int64), first, end
    place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
    factors = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
    mixed = (data + np.uint64(1)) * factors[place & 255] * (place // 256 * 2 + 1).astype(np.uint64)
    mixed[~letters[:-1]] = 0
    hashed = np.add.reduceat(mixed, first)
    hashed ^= hashed >> np.uint64(32)
    return (hashed * np.uint64(0x9E3779B97F4A7C15)).view(np.int64), first, end


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit name of each pair of word hashes; ``_pair_key`` is the same for columns."""
    before = before.view(np.uint64)
    return word ^ ((before << np.uint64(21)) | (before >> np.uint64(43))).view(np.int64)


def _pair_key() -> Column:
    turned = F.shiftleft("before", 21).bitwiseOR(F.shiftrightunsigned("before", 43))
    return F.col("word").bitwiseXOR(turned)


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n) over the column ``text``; each task sends its sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**order, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column("text"), _SLICE):
                _, grams, begins = ngrams(part, order)
                own = np.ones(len(grams), bool)
                for i in range(1, order - 1):  # one white space ends a text
                    own[np.append(begins[1:], len(grams)) - i] = False
                counts += np.bincount(grams[own], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Probability of the last symbol of every n-gram, from the counts of all n-grams.

    The highest order uses counts, the lower ones the number of different
    symbols before the n-gram.  Each order has three discounts, for counts of 1,
    2 and more, and gives what they take to the order below; the lowest one is
    interpolated with equal chances.
    """
    tables = [counts.reshape((SYMBOLS,) * order).astype(np.float64)]
    while tables[-1].ndim > 1:
        tables.append((tables[-1] > 0).sum(axis=0).astype(np.float64))
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for table in reversed(tables):
        n = [max(1.0, float((table == i).sum())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discount = np.clip([0.0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 1, 2, 3])
        taken = discount[np.minimum(table, 3).astype(np.int64)]
        total = table.sum(axis=-1, keepdims=True)
        free = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        lower = (table - taken) / np.maximum(total, 1) + free * np.broadcast_to(lower, table.shape)
    return np.maximum(lower, 1e-12).ravel()


def train_spelling(trusted: DataFrame, order: int = ORDER) -> np.ndarray:
    """Surprise (-ln p) of every n-gram after training on all rows of ``trusted``; at most 32**order values."""
    table = count_ngrams(trusted, order).toArrow()
    counts = np.zeros(SYMBOLS**order, np.int64)
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    return -np.log(kneser_ney(counts, order)).astype(np.float32)


def _once_per_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place for each key of each text, ordered by key, and where a new key begins among them."""
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], text[order]
    once = np.append(True, (np.diff(keys) != 0) | (np.diff(text) != 0))[: len(keys)]
    order, keys = order[once], keys[once]
    return order, np.flatnonzero(np.append(True, np.diff(keys) != 0)[: len(keys)])


def _trusted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For parts of the column ``text``: hash of every word, the text it is in, and places of words with one before them."""
    for batch in batches:
        for _, part in text_slices(batch.column("text"), _SLICE):
            data, _, begins = ngrams(part, 2)
            word, first, _ = find_words(data)
            text = np.searchsorted(begins, first, side="right") - 1
            yield word, text, np.flatnonzero(text[1:] == text[:-1]) + 1


def count_words(texts: DataFrame) -> DataFrame:
    """(word, trusted, follows): in how many rows of ``texts`` each word is, and how many pairs they have that begin with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, text, second in _trusted_words(batches):
            order, new = _once_per_text(word, text)
            keys = word[order[new]]
            pairs, _ = _once_per_text(pair_keys(word[second - 1], word[second]), text[second])
            follows = np.bincount(np.searchsorted(keys, word[second[pairs] - 1]), minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.diff(np.append(new, len(order)))), pa.array(follows)], ["word", "trusted", "follows"]
            )

    counted = texts.select("text").mapInArrow(count, "word long, trusted long, follows long")
    return counted.groupBy("word").agg(F.sum("trusted").alias("trusted"), F.sum("follows").alias("follows"))


def shared_pairs(texts: DataFrame) -> np.ndarray:
    """A table of bits, one for each class of pairs; the bit is set if two rows of ``texts`` may share a pair of the class.

    Tasks send the classes that they have seen as small differences, in blocks.
    """
    size = 1 << (_PAIR_BITS - _BLOCK_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _PAIR_BITS, np.uint8)
        for word, text, second in _trusted_words(batches):
            keys = pair_keys(word[second - 1], word[second]).view(np.uint64) >> np.uint64(64 - _PAIR_BITS)
            order, new = _once_per_text(keys.astype(np.int64), text[second])
            places = keys[order[new]].astype(np.int64)
            seen[places] = np.minimum(seen[places] + np.diff(np.append(new, len(order))), 2)
        for block in range(1 << _BLOCK_BITS):
            part = seen[block * size : (block + 1) * size]
            if part.any():
                places = np.flatnonzero(part)
                steps = np.diff(places, prepend=0)
                wide = np.flatnonzero(steps > 255)
                row = [steps.astype(np.uint8), np.packbits(part[places] > 1), wide.astype(np.uint32), steps[wide].astype(np.uint32)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([x.tobytes()]) for x in row)], ["block", "steps", "twice", "wide", "far"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        seen = np.zeros(size, np.uint8)
        for row in table.to_pylist():
            steps = np.frombuffer(row["steps"], np.uint8).astype(np.int64)
            steps[np.frombuffer(row["wide"], np.uint32)] = np.frombuffer(row["far"], np.uint32)
            places = np.cumsum(steps)
            twice = np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(places))
            seen[places] = np.minimum(seen[places] + 1 + twice, 2)
        return pa.table({"block": [key[0].as_py()], "bits": [np.packbits(seen > 1, bitorder="little").tobytes()]})

    sent = texts.select("text").mapInArrow(mark, "block long, steps binary, twice binary, wide binary, far binary")
    blocks = sent.groupBy("block").applyInArrow(merge, "block long, bits binary").toArrow()
    bits = np.zeros((1 << _BLOCK_BITS, size // 8), np.uint8)
    for block, part in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        bits[block] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each 64-bit key is set in ``table``."""
    bit = keys.view(np.uint64) >> np.uint64(64 - _PAIR_BITS)
    return ((table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """The bits of all values of the column ``key``."""
    place = F.shiftrightunsigned("key", 64 - _PAIR_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    # 64 bits a row, so that the largest table comes as 2**20 rows.
    found = keys.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (_PAIR_BITS - 6), "<i8")
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def count_pairs(texts: DataFrame) -> DataFrame:
    """(before, word, n) of every pair of neighbours that is in more than one row of ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(shared_pairs(texts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, text, second in _trusted_words(batches):
            key = pair_keys(word[second - 1], word[second])
            likely = _has_bit(shared.value, key)
            second, key = second[likely], key[likely]
            order, new = _once_per_text(key, text[second])
            at = second[order[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(word[at - 1]), pa.array(word[at]), pa.array(np.diff(np.append(new, len(order))))], ["before", "word", "n"]
            )

    counted = texts.select("text").mapInArrow(count, "before long, word long, n long")
    return counted.groupBy("before", "word").agg(F.sum("n").alias("n")).where("n > 1")


def _discounts(n: list[int]) -> list[float]:
    """Discounts of counts of 2 and of more, from how many counts are 1, 2, 3 and 4."""
    n = [max(1, x or 0) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [1.9, 2.9]).tolist()


@dataclass
class QualityModel:
    """What ``train`` learnt.

    ``spelling`` is the surprise per byte n-gram and ``unknown`` that of leaving the word table.  ``words`` has
    the ``weight`` of each word of two trusted documents or more, the log of its discounted share over the share left to
    spelling, and ``free``, the log of the share that pairs after it leave to the word order; ``frequent``, ``weights``
    and ``frees`` are its frequent words, sorted.  ``maybe_words`` has the bit of every other one.

    ``pairs`` has the ``ratio`` of each pair of two trusted documents or more, the log of its discounted count over what
    pairs after the same word leave, and the ``weight`` of its second word; ``frequent_pairs``, ``ratios`` and
    ``pair_weights`` are the frequent ones, sorted.  ``maybe`` has the bit of every other one.
    """

    spelling: np.ndarray
    unknown: float
    words: DataFrame
    frequent: np.ndarray
    weights: np.ndarray
    frees: np.ndarray
    maybe_words: np.ndarray
    pairs: DataFrame
    frequent_pairs: np.ndarray
    ratios: np.ndarray
    pair_weights: np.ndarray
    maybe: np.ndarray


def train(docs: DataFrame, frequent_share: float = FREQUENT) -> QualityModel:
    """All orders of the model from ``docs`` (text, trusted)."""
    spark = docs.sparkSession
    trusted = docs.where("trusted")
    spelling = train_spelling(trusted)
    path = scratch_path(spark, "word-counts")
    count_words(trusted).write.parquet(path)
    words = spark.read.parquet(path)
    of = [F.count_if(F.col("trusted") == i) for i in (1, 2, 3, 4)]
    total, every_pair, more, *n = words.agg(F.sum("trusted"), F.sum("follows"), F.count_if(F.col("trusted") > 2), *of).first()
    two, three = _discounts(n)
    taken = max(1.0, max(1, n[0]) + two * max(1, n[1]) + three * (more or 0))
    weight = F.log(F.col("trusted") - F.when(F.col("trusted") == 2, two).otherwise(three)) - float(np.log(taken))
    is_frequent = F.col("trusted") > (total or 0) * frequent_share
    words = words.where("trusted > 1").select("word", "follows", weight.alias("weight"), is_frequent.alias("is_frequent"))

    path = scratch_path(spark, "pair-counts")
    count_pairs(trusted).write.parquet(path)
    counted = spark.read.parquet(path)
    in_shared, *n = counted.agg(F.sum("n"), *[F.count_if(F.col("n") == i) for i in (2, 3, 4)]).first()
    two, three = _discounts([(every_pair or 0) - (in_shared or 0), *n])
    discount = F.when(F.col("n") == 2, two).otherwise(three)
    # Pairs of a single document are discounted whole.
    after = counted.groupBy("before").agg(F.sum("n").alias("n"), F.sum(discount).alias("taken"))
    left = F.col("follows") - F.col("n") + F.col("taken")
    known = words.join(after.withColumnRenamed("before", "word"), "word", "left").select(
        "word", "weight", "is_frequent", F.coalesce(F.log(left / F.col("follows")), F.lit(0.0)).alias("free"), F.log(left).alias("left")
    )
    known = cut_lineage(known)
    frequent = known.where("is_frequent").select("word", "weight", "free").toArrow()
    order = np.argsort(frequent["word"].to_numpy())

    contexts = known.where("left is not null").select(F.col("word").alias("before"), "left")
    pairs = counted.join(contexts, "before").join(known.select("word", "weight"), "word")
    is_common = F.col("n") > (every_pair or 0) * frequent_share
    ratio = F.log(F.col("n") - discount) - F.col("left")
    pairs = cut_lineage(pairs.select(_pair_key().alias("pair"), ratio.alias("ratio"), "weight", is_common.alias("common")))
    common = pairs.where("common").toArrow()
    pair_order = np.argsort(common["pair"].to_numpy())
    pairs, rare = pairs.where("not common").drop("common"), known.where("not is_frequent").select("word", "weight", "free")
    return QualityModel(
        spelling,
        -float(np.log(min(1.0, taken / max(1, total or 0)))),
        rare,
        frequent["word"].to_numpy()[order],
        *(frequent[c].to_numpy()[order].astype(np.float32) for c in ("weight", "free")),
        _bit_table(rare.select(F.col("word").alias("key"))),
        pairs,
        common["pair"].to_numpy()[pair_order],
        *(common[c].to_numpy()[pair_order].astype(np.float32) for c in ("ratio", "weight")),
        _bit_table(pairs.select(F.col("pair").alias("key"))),
    )


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted ``table``, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


def perplexity(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (with ``trusted``) with ``perplexity``, per byte, in place of ``text``; null for a null or empty text."""
    spark = docs.sparkSession
    words = (model.frequent, model.weights, model.frees, model.maybe_words)
    pairs = (model.frequent_pairs, model.ratios, model.pair_weights, model.maybe)
    unknown = model.unknown
    shared = spark.sparkContext.broadcast((model.spelling, *words, *pairs))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling, frequent, weights, frees, maybe_words, frequent_pairs, ratios, pair_weights, maybe = shared.value
        for batch in batches:
            for row, part in text_slices(batch.column("text"), _SLICE):
                data, grams, begins = ngrams(part)
                sums = np.concatenate([[0.0], np.cumsum(spelling[grams], dtype=np.float64)])
                size = np.diff(np.append(begins, len(data))) - ORDER + 1
                word, first, end = find_words(data)
                text = np.searchsorted(begins, first, side="right") - 1
                spelt = sums[end + 1] - sums[first]
                at, known = _find(frequent, word)
                # The end of a text counts as a word that no pair holds.
                gain = np.logaddexp(0, weights[at[known]] + spelt[known]) + frees[at[known]]
                cost = sums[begins + size + 1] - sums[begins] + unknown * np.bincount(text, minlength=len(part))
                cost -= np.bincount(text[known], gain, minlength=len(part))
                second = np.flatnonzero(text[1:] == text[:-1]) + 1
                again = np.bincount(text[second[word[second] == word[second - 1]]], minlength=len(part))
                pair = pair_keys(word[second - 1], word[second])
                at, common = _find(frequent_pairs, pair)
                at, by = at[common], second[common]
                alone = unknown + spelt[by] - np.logaddexp(0, pair_weights[at] + spelt[by])
                cost -= np.bincount(text[by], np.logaddexp(0, ratios[at] + alone), minlength=len(part))
                likely = ~common & _has_bit(maybe, pair)
                listed = ~known & _has_bit(maybe_words, word)
                ends = lambda of: pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(part)))).astype(np.int32))
                rare, rare_pairs = ends(text[listed]), ends(text[second[likely]])
                kept = batch.slice(row, len(part)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        *kept.columns,
                        pa.array(cost),
                        pa.array(size),
                        pa.array(np.bincount(text[second], minlength=len(part))),
                        pa.array(again),
                        pa.ListArray.from_arrays(rare, pa.array(word[listed])),
                        pa.ListArray.from_arrays(rare, pa.array(spelt[listed].astype(np.float32))),
                        pa.ListArray.from_arrays(rare_pairs, pa.array(pair[likely])),
                        pa.ListArray.from_arrays(rare_pairs, pa.array(spelt[second[likely]].astype(np.float32))),
                    ],
                    [*kept.schema.names, *found.names],
                )

    own = [c for c in docs.columns if c != "text"]
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), *own, "text")
    found = StructType.fromDDL(
        "_cost double, _size long, _seconds long, _again long, _words array<long>, _spelt array<float>, "
        "_pairs array<long>, _pair_spelt array<float>"
    )
    path = scratch_path(spark, "spelt-texts")
    texts.mapInArrow(spell, StructType([*texts.drop("text").schema, *found])).write.parquet(path)
    spelt = spark.read.parquet(path)
    grown = lambda x: F.when(x > 30, x).otherwise(F.log1p(F.exp(x)))
    by_spelling = F.col("weight") + F.col("_item._spelt")
    of_words = (
        spelt.select("_row", F.explode(F.arrays_zip("_words", "_spelt")).alias("_item"))
        .join(model.words, F.col("_item._words") == F.col("word"))
        .select("_row", (grown(by_spelling) + F.col("free")).alias("_gain"))
    )
    by_spelling = F.col("weight") + F.col("_item._pair_spelt")
    alone = F.lit(unknown) + F.col("_item._pair_spelt") - grown(by_spelling)
    of_pairs = (
        spelt.select("_row", F.explode(F.arrays_zip("_pairs", "_pair_spelt")).alias("_item"))
        .join(model.pairs, F.col("_item._pairs") == F.col("pair"))
        .select("_row", grown(F.col("ratio") + alone).alias("_gain"))
    )
    gains = of_words.unionByName(of_pairs).groupBy("_row").agg(F.sum("_gain").alias("_gain"))
    again, seconds = spelt.where("trusted").agg(F.sum("_again"), F.sum("_seconds")).first()
    usual = ((again or 0) + 0.5) / ((seconds or 0) + 1)
    share = F.col("_again") / F.col("_seconds")
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    # Chernoff's bound of the chance of so many repetitions.
    surprise = F.col("_seconds") * (share * F.log(share / usual) + other)
    repetition = F.when((F.col("_seconds") > 0) & (F.col("_again") > usual * F.col("_seconds")), surprise)
    mean = (F.col("_cost") - F.coalesce("_gain", F.lit(0.0)) + F.coalesce(repetition, F.lit(0.0))) / F.col("_size")
    return spelt.join(gains, "_row", "left").select(*own, F.when(F.col("_size") > 0, F.exp(mean)).alias("perplexity"))


def score(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.995, margin: float = 1.3, frequent_share: float = FREQUENT
) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, the threshold of its language, whether it stays, and text_key.

    The model is trained on the documents that ``labels`` calls good (quality 1), and a threshold is ``margin`` times the
    ``quantile`` of their perplexities.  Documents with equal text and language share text_key and verdict.
    ``frequent_share`` decides which words every task gets a copy of, at most its inverse; it doesn't change results.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    marked = docs.select("doc_id", "lang", "text").join(broadcast_if_small(good), F.col("doc_id") == F.col("_good"), "left")
    marked = marked.select("doc_id", "lang", _text_key().alias("text_key"), "text", F.col("_good").isNotNull().alias("trusted"))
    with arrow_batches(docs.sparkSession, _TEXTS):
        scored = cut_lineage(perplexity(marked, train(marked, frequent_share)))
    limit = (F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * margin).alias("own")
    # The row with every true is over all languages.
    limits = cut_lineage(
        scored.where("trusted and perplexity is not null")
        .withColumnRenamed("lang", "_lang")
        .rollup("_lang")
        .agg(limit, F.grouping("_lang").cast("boolean").alias("every"))
    )
    overall = limits.where("every").agg(F.max("own")).first()[0]
    threshold = F.coalesce("own", F.lit(float("inf") if overall is None else overall))
    return scored.join(broadcast_if_small(limits.where("not every")), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
        "text_key",
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by ``score``, all columns unchanged."""
    rejected = broadcast_if_small(cut_lineage(score(docs, labels).where("not kept").select("text_key").distinct()))
    return docs.alias("doc").join(rejected.alias("rejected"), _text_key("doc.") == F.col("rejected.text_key"), "left_anti")
