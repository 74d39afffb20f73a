"""Plain, slow versions of the corpus operators, for comparison."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    text = text or ""
    found = []
    keyword = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    for m in re.finditer(rf"""({keyword})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        for m in re.finditer(pattern, text):
            if len(m[0]) >= least:
                found.append((m.start(), kind, ("access", "hex")[kind - 1], m.end()))
    return [(s, k, e) for s, _, k, e in sorted(found)]


def equal_texts(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return {i: (max(g), len(g)) for g in groups.values() for i in g}


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = SPACE.findall((text or "").translate(UPPER))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def similar_components(rows: list[tuple[int, str | None]], n: int, percent: int) -> dict[int, int]:
    sets = {i: shingle_set(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    pairs = {p for h in holders.values() for p in itertools.combinations(sorted(h), 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


def repeated_bytes(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    """Removed bytes, removed runs and the digest of what stays, for each text."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        result.append((sum(gone), runs, sha(kept)))
    return result


def later_copies(texts: list[str | None], length: int) -> list[bytes]:
    """What stays of each text without strings that occurred before, in an earlier text or earlier in the same one."""
    seen, result = set(), []
    for data in ((t or "").encode() for t in texts):
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        result.append(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return result


def ids_crc(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def water_fill(sizes: dict, weights: tuple, epochs: float) -> dict:
    """Targets by raising a common level step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > epochs * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        for s in above:
            target[s] = epochs * sizes[s]
        left -= sum(target[s] for s in above)
        open_ -= above
    return target
