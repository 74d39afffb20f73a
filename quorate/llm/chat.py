"""Format chats of many layouts as training text, with a mask of what assistants say.

A record is a JSON text.  Its fingerprint, a hash of the nested paths that it
holds, selects a declarative layout, which says where the turns, their roles
and their texts are.  Each turn becomes ``<turn ROLE>TEXT</turn>`` and a line end.  A
backslash breaks up whatever looks like such a mark inside a role or a text, and
:func:`unescaped` takes it out again, so every output can be read back exactly.

A document of the output holds the turns of one chat, up to ``max_chars``
characters; a longer chat goes on in further parts, cut between turns.  Chats
stream through sorted partitions, so one of any length needs little memory.

Null texts and roles are empty.  Records that no layout fits, among them null and
broken ones, add no turn; :func:`unknown_layouts` counts them by fingerprint.
Repeated rows are turns of their own.  An empty table gives no documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``each`` is the path of a list of turns, or empty if the record itself holds
    them.  ``turns`` pairs a role with the paths of its text, whose values are joined by an
    empty line.  A role that begins with ``@`` is the path of the role.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""

    @property
    def paths(self) -> set[str]:
        """Every path that the layout reads."""
        inside = {p for role, texts in self.turns for p in (*texts, *([role[1:]] if role[0] == "@" else []))}
        return {f"{self.each}[].{p}" if self.each else p for p in inside}


#: Common layouts of chat, instruction and prompt data.
LAYOUTS = (
    Layout("messages", (("@role", ("content",)),), each="messages"),
    Layout("message parts", (("@role", ("content[].text",)),), each="messages"),
    Layout("conversations", (("@from", ("value",)),), each="conversations"),
    Layout("instruction with input", (("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction", (("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("system and prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", (("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", (("user", ("question",)), ("assistant", ("answer",)))),
    Layout("turn", (("@role", ("text",)),)),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
ASSISTANT = "assistant"

_MARK = re.compile(r"\\|<(?=/?turn)")
_ROLE_MARK = re.compile(r"\\|>|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>(.*?)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without anything that reads as a mark."""
    return _MARK.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _ESCAPED.sub(r"\1", text)


def formatted_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn between its marks, and where its text begins and ends in there."""
    head = f"<turn {_ROLE_MARK.sub(_escaped_role, role)}>"
    body = escaped(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def _escaped_role(mark: re.Match) -> str:
    return "\\>" if mark[0] == ">" else mark[0] + "\\"


def parsed_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(text)]


def nested_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all values in parsed JSON; ``[]`` stands for any place in a list."""
    if isinstance(value, dict) and value:
        return set().union(*(nested_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{at}[]"} if not value else set(), *(nested_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of paths; equal for all records that hold the same ones."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def fitting_layout(paths: set[str], layouts: Sequence[Layout] = LAYOUTS) -> Layout | None:
    """The layout that reads most of ``paths`` and no other path; the first of several."""
    return max((x for x in layouts if x.paths <= paths), key=lambda x: len(x.paths), default=None)


def _texts(value: Any, path: str) -> list[str]:
    """All texts at ``path``; null ones are left out and other values are written as JSON."""
    if not path:
        return [] if value is None else [value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)]
    key, _, rest = path.partition(".")
    inner = value.get(key.removesuffix("[]")) if isinstance(value, dict) else None
    if not key.endswith("[]"):
        return _texts(inner, rest)
    return [t for x in (inner if isinstance(inner, list) else []) for t in _texts(x, rest)]


class _Reader:
    """Finds turns in records and remembers the layout of each fingerprint."""

    def __init__(self, layouts: Sequence[Layout]) -> None:
        self.layouts = layouts
        self.known: dict[str, Layout | None] = {}

    def read(self, record: str | None) -> tuple[str, list[tuple[str, str]] | None]:
        """The record's fingerprint, and its turns unless no layout fits."""
        try:
            value = json.loads(record) if record is not None else None
        except (ValueError, RecursionError):
            value = None
        paths = nested_paths(value)
        name = fingerprint(paths)
        if name not in self.known:
            self.known[name] = fitting_layout(paths, self.layouts)
        layout = self.known[name]
        if layout is None:
            return name, None
        turns = []
        for at in value.get(layout.each) or [] if layout.each else [value]:
            for role, texts in layout.turns:
                if role[0] == "@":
                    role = "".join(_texts(at, role[1:]))
                turns.append((ROLES.get(role, role), "\n\n".join(t for p in texts for t in _texts(at, p) if t)))
        return name, turns


_PIECES = "chat long, place long, tie long, part int, text string, loss_start long, loss_end long"


def _pieces(batches: Iterator[pa.RecordBatch], layouts: Sequence[Layout]) -> Iterator[pa.RecordBatch]:
    reader = _Reader(layouts)
    for batch in batches:
        out: list[tuple] = []
        for chat, place, tie, record in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for part, (role, text) in enumerate(reader.read(record)[1] or []):
                piece, start, end = formatted_turn(role, text)
                out.append((chat, place, tie, part, piece, *((start, end) if role == ASSISTANT else (0, 0))))
        yield _batch(out, _PIECES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [name for name, _ in fields]
    )


_DOCUMENTS = "chat long, part int, text string, loss_starts array<long>, loss_ends array<long>"


def _documents(batches: Iterator[pa.RecordBatch], max_chars: int) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each chat, which come one after another."""
    chat, part, size = None, -1, 0
    texts: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    for batch in batches:
        done: list[tuple] = []
        columns = (batch.column(c).to_pylist() for c in ("chat", "text", "loss_start", "loss_end"))
        for owner, text, start, end in zip(*columns, strict=True):
            new = part < 0 or owner != chat
            if new or size + len(text) > max_chars:
                if texts:
                    done.append((chat, part, "".join(texts), starts, ends))
                chat, part, size = owner, 0 if new else part + 1, 0
                texts, starts, ends = [], [], []
            if end > start:
                starts.append(size + start)
                ends.append(size + end)
            texts.append(text)
            size += len(text)
        yield _batch(done, _DOCUMENTS)
    if texts:
        yield _batch([(chat, part, "".join(texts), starts, ends)], _DOCUMENTS)


def chat_documents(
    records: DataFrame,
    chat_column: str,
    record_column: str,
    order_column: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    max_chars: int = 1_000_000,
) -> DataFrame:
    """Formatted chats: chat, part, text, and the spans of the text that assistants say.

    ``chat_column`` holds the integer id of the chat.  A chat may span several records,
    in the order of ``order_column``, nulls last; records at one place go by a hash of their text.
    Spans count characters of ``text``, ends exclusive.
    """
    place = F.col(order_column) if order_column else F.lit(0)
    named = records.select(
        F.col(chat_column).cast("long").alias("chat"), place.cast("long").alias("place"),
        F.xxhash64(record_column).alias("tie"), F.col(record_column).alias("record"),
    )
    pieces = named.mapInArrow(partial(_pieces, layouts=layouts), _PIECES)
    order = ["chat", F.col("place").asc_nulls_last(), "tie", "part"]
    return pieces.repartition("chat").sortWithinPartitions(*order).mapInArrow(partial(_documents, max_chars=max_chars), _DOCUMENTS)


def unknown_layouts(records: DataFrame, record_column: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Fingerprints that no layout fits, with their number of records and the record that comes first as an example."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(layouts)
        for batch in batches:
            read = ((reader.read(r), r) for r in batch.column(0).to_pylist())
            yield _batch([(name, record) for (name, turns), record in read if turns is None], "fingerprint string, record string")

    unknown = records.select(record_column).mapInArrow(judge, "fingerprint string, record string")
    return unknown.groupBy("fingerprint").agg(F.count("*").alias("n_records"), F.min("record").alias("example"))


_REPORT = "chat long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat, open_ = None, False
    turns = said = hashlib.sha256()
    n_turns = loss = chars = 0

    def row() -> tuple:
        return chat, n_turns, turns.hexdigest(), loss, said.hexdigest(), chars

    for batch in batches:
        done: list[tuple] = []
        for owner, _, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not open_ or owner != chat:
                if open_:
                    done.append(row())
                chat, open_ = owner, True
                turns, said = hashlib.sha256(), hashlib.sha256()
                n_turns = loss = chars = 0
            for role, words in parsed_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{words}\n".encode())
            for start, end in zip(starts, ends, strict=True):
                words = unescaped(text[start:end])
                loss += len(words)
                said.update(words.encode())
            chars += len(text)
        yield _batch(done, _REPORT)
    if open_:
        yield _batch([row()], _REPORT)


def chat_report(documents: DataFrame) -> DataFrame:
    """What each chat says by its formatted documents: turns, masked text, their digests, and all characters."""
    ordered = documents.repartition("chat").sortWithinPartitions("chat", "part")
    return ordered.mapInArrow(_read_back, _REPORT)
