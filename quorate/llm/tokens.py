"""Token ids of whole texts with a tokenizer of the ``tokenizers`` library.

The vocabularies used here split at white space before anything else, so the
ids of a text are the ids of its words one after another.  Each task encodes a
word once and looks it up from then on.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a task remembers before it starts afresh.
_REMEMBERED = 250_000
#: Marks that the tokenizer separates from a letter or digit before them.
_MARKS = '.,!?#$%&*|;:)"'
#: Stems without combining marks that end in a letter or digit; only these may be lower-cased beforehand.
_LETTERS = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN_STEM = f"^[!-~{_LETTERS}]*[a-z0-9{_LETTERS}]$"
#: Words that the tokenizer never splits before merging.
_WHOLE = re.compile("[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: Stands between other words that are encoded together; words that hold it are encoded alone.
_BETWEEN = "\x01"
_TOGETHER = 1000
#: Bytes of text that are worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20


def release_memory() -> None:
    """Give freed memory back to the system: worker processes go on to other tasks, next to the executor's own memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``limit`` bytes, each with the row it begins at; null becomes empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    release_memory()


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[s : s + n]`` for each start and length, joined."""
    total = int(lengths.sum())
    if not total:
        return flat[:0]
    before = np.cumsum(lengths) - lengths
    return flat[np.arange(total) + np.repeat(starts - before, lengths)]


class WordTokenizer:
    """Encodes texts word by word and remembers the words."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.between,) = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_joined(self, words: list[str], between: str) -> np.ndarray:
        texts = [between.join(words[i : i + _TOGETHER]) + between for i in range(0, len(words), _TOGETHER)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.empty(0, np.uint32), *[np.array(e.ids, np.uint32) for e in encoded]])

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each of these distinct words, after encoding those not seen before."""
        new = [w for w in words if w not in self.known]
        whole, parted, alone = [], [], []
        for word in new:
            (whole if _WHOLE.fullmatch(word) else alone if _BETWEEN in word else parted).append(word)
        if new:
            ids = [self._encode_joined(whole, " "), self._encode_joined(parted, f" {_BETWEEN} ")]
            lengths = [np.diff(np.flatnonzero(self.ends_word[ids[0]]), prepend=-1)]
            lengths.append(np.diff(np.flatnonzero(ids[1] == self.between), prepend=-1) - 1)
            ids[1] = ids[1][ids[1] != self.between]
            for word in alone:
                ids.append(np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32))
                lengths.append(np.array([len(ids[-1])]))
            sizes = np.concatenate(lengths)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.lengths = np.concatenate([self.lengths, sizes])
            self.ids = np.concatenate([self.ids, *ids])
            self.known.update(zip([*whole, *parted, *alone], range(len(self.known), len(self.starts)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (no nulls), joined, and the number of ids of each text."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        distinct = split.flatten().dictionary_encode()
        words, places = distinct.dictionary, distinct.indices.to_numpy()
        stems = pc.ascii_lower(pc.utf8_rtrim(words, characters=_MARKS))
        # A word with special-token brackets depends on its case and stays whole.
        parts = pc.and_not(pc.match_substring_regex(stems, _PLAIN_STEM), pc.match_substring(words, "<|"))
        tails = pc.struct_field(pc.extract_regex(words, f"(?P<marks>[{_MARKS}]*)$"), "marks")
        pieces = pa.concat_arrays([pc.if_else(parts, stems, words), pc.if_else(parts, tails, "")]).dictionary_encode()
        numbers = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        both = numbers[pieces.indices.to_numpy()].reshape(2, -1).T.ravel()
        word_ids = ragged_take(self.ids, self.starts[both], self.lengths[both])
        word_lengths = self.lengths[both].reshape(-1, 2).sum(axis=1)
        lengths = word_lengths[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        ids = ragged_take(word_ids, (np.cumsum(word_lengths) - word_lengths)[places], lengths)
        return ids, np.diff(ends[bounds])


def encoded_slices(
    batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of ``batches`` (whose column ``text`` is encoded) with their ids, ``end_id`` after each text, and the n + 1 bounds."""
    tokenizer = WordTokenizer(tokenizer_path)
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            ids, lengths = tokenizer.encode(texts)
            bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
            ended = np.empty(bounds[-1], np.uint32)
            own = np.ones(len(ended), bool)
            own[bounds[1:] - 1] = False
            ended[own], ended[~own] = ids, end_id
            yield batch.slice(start, len(texts)), ended, bounds
    del tokenizer
    release_memory()
