"""Find secrets: fixed patterns, then strings that a primed compressor can't shorten.

The patterns find assignments, access keys and long hexadecimal strings.  Other
candidates are the long strings shortly after a sensitive word.  Each is compressed with zstandard,
primed with the text around it, less other copies of the candidate, and with
common identifiers; a candidate that still needs almost as many bytes as a
random string of its length and alphabet is novel there and is reported.

A null or empty text holds no secrets.  Repeated rows are searched each.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in their order; the last is found by novelty.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORD = (
    r"(?i:(?:auth|authorization|bearer|credential|private|signature|pwd|passphrase|session|cookie|password|passwd|secret|token"
    r"|(?:api|access|account|shared|master)?key)+s?)"
)
#: A word that announces a credential, alone or as a part of a name such as ``privateKey`` or ``access_key``.
_SENSITIVE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])){_WORD}(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))", re.ASCII
)
#: A long string; one that is wrapped, as keys in PEM files are, counts as a whole, also with line ends written as ``\n``.
_STRING = re.compile(
    r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))"
    r"(?:(?:[A-Za-z0-9+/]{60,76}(?:\r?\n|(?:\\r)?\\n)[ \t]*)+[A-Za-z0-9+/]+|[A-Za-z0-9+/_-]{16,})={0,2}(?![A-Za-z0-9+/_-])",
    re.ASCII,
)
#: Texts without any of these hold no span of any kind.
_ANY = (
    r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}"
    r"|auth|bearer|credential|private|signature|pwd|passphrase|session|cookie|key"
)
#: Identifiers that code around credentials is full of.
IDENTIFIERS = (
    b"authorization authenticate authentication application configuration environment credentials certificate "
    b"access_key secret_key private_key public_key session_id cookie_name signature_version bearer_token client_id "
    b"client_secret user_name database connection_string endpoint region bucket default_value example placeholder "
    b"changeme undefined function return import export const string integer boolean class static void self this null "
    b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ XXXXXXXXXXXXXXXX 0000000000000000 "
)


def added_bytes(candidate: str, around: str, identifiers: bytes = IDENTIFIERS) -> int:
    """Compressed bytes that ``candidate`` adds to what surrounds it."""
    known = zstandard.ZstdCompressionDict(identifiers + around.encode("utf-8", "surrogatepass"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(candidate.encode("utf-8", "surrogatepass"))) - len(compressor.compress(b""))


def alphabet_of(candidate: str) -> str:
    """The smallest usual alphabet that holds ``candidate``: hexadecimal digits of one case, or whole classes of characters."""
    used = set(candidate)
    for letters in ("abcdef", "ABCDEF"):
        if used <= {*string.digits, *letters}:
            return string.digits + letters
    classes = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return "".join(c for c in classes if used & {*c}) + "".join(sorted(used - {*"".join(classes)}))


def random_bytes(length: int, alphabet: str) -> int:
    """Compressed bytes of a random string; the same for the same arguments."""
    return added_bytes("".join(random.Random(length).choices(alphabet, k=length)), "")


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds to what surrounds it, over those of a random string of its length and alphabet."""
    return added_bytes(candidate, around) / random_bytes(len(candidate), alphabet_of(candidate))


def text_around(text: str, start: int, end: int, surroundings: int) -> str:
    """``surroundings`` characters on both sides of a candidate, without its other copies.

    A secret written twice is no less secret; copies that the cut would halve are blanked too.
    """
    candidate, blank = text[start:end], " " * (end - start)
    before = text[max(0, start - surroundings - len(blank)) : start].replace(candidate, blank)
    after = text[end : end + surroundings + len(blank)].replace(candidate, blank)
    return before[max(0, len(before) - surroundings) :] + after[:surroundings]


def find_secrets(text: str, least_novelty: float = 0.85, surroundings: int = 1000, reach: int = 40) -> list[tuple[int, int, str]]:
    """Spans as (start, end, kind), by start and then kind.

    A candidate for novelty begins at most ``reach`` characters after a sensitive word; line ends count as any other.
    """
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    found = list(spans)
    words = [m.end() for m in _SENSITIVE.finditer(text)]
    for match in _STRING.finditer(text) if words else ():
        start, end = match.span()
        word = bisect_right(words, start)
        if not word or start - words[word - 1] > reach:
            continue
        mixed = any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0])
        if not mixed or any(s <= start and end <= e for s, e, _ in spans):
            continue
        if novelty(match[0], text_around(text, start, end, surroundings)) >= least_novelty:
            found.append((start, end, "novel"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", reach: int = 40) -> DataFrame:
    """One row per document: id and its spans as an array of (start, end, kind); ``reach`` as in :func:`find_secrets`."""
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            likely = pc.fill_null(pc.match_substring_regex(batch.column("text"), _ANY), False)
            rows = pc.indices_nonzero(likely)
            for row, text in zip(rows.to_pylist(), batch.column("text").take(rows).to_pylist(), strict=True):
                spans[row] = [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text, reach=reach)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], ["id", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(scan, "id long, spans array<struct<start: long, end: long, kind: string>>")
    return found.select(F.col("id").alias(id_column), "spans")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind, the digest of these spans, and all spans as text."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs).select(
        "doc_id",
        *[count(k) for k in KINDS[:3]],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
