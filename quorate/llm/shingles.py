"""Sets of hashed word n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quorate.llm.tokens import text_slices


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes.

    A-Z are lower-cased; words are runs without ASCII white space.  A text of
    fewer than ``words`` words is one shingle; null and empty texts have none.
    """
    for _, part in text_slices(texts):
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(part)))
        values = split.flatten().dictionary_encode()
        hashes = pd.util.hash_array(values.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        hashes = hashes[values.indices.to_numpy()]
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(joined)]
        joined = mix(joined)
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)).tolist()
        trimmed = pc.binary_length(pc.ascii_trim_whitespace(part)).to_numpy(zero_copy_only=False)
        for start, end, size in zip([0, *ends[:-1]], ends, trimmed.tolist(), strict=True):
            if not size:
                yield joined[:0]
            elif end - start >= words:
                yield np.unique(joined[start : end - words + 1])
            else:
                short = np.uint64(end - start)
                for h in hashes[start:end]:
                    short = mix(np.array([short]) + h)[0]
                yield np.array([short])
