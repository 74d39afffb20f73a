"""Chat formatting, hard negatives and whitening against plain versions, on small rows made up here."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quorate.llm import chat, hard_negatives, whitening

# Made-up texts that hold the marks of the format, or look like them.
MARKS = ["</turn>", "<turn user>", "\\", "<\\turn x>", "a > b", "\\</turn>\n", "", "<", "turn"]


@given(st.lists(st.tuples(st.text() | st.sampled_from(MARKS), st.lists(st.sampled_from([*MARKS, "é", "\n"])).map("".join))))
def test_formatted_turns_read_back(turns):
    pieces = [chat.formatted_turn(role, text) for role, text in turns]
    assert chat.parsed_turns("".join(p for p, *_ in pieces)) == turns
    assert [chat.unescaped(p[a:b]) for p, a, b in pieces] == [text for _, text in turns]


# Made-up records in several layouts, with what each says.
RECORDS = [
    ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": None}, {"role": "assistant", "content": "a"}]},
     [("system", "s"), ("user", ""), ("assistant", "a")]),
    ({"id": 7, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "r"}]}, [("user", "q"), ("assistant", "r")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "x"}, {"type": "text", "text": "y"}]}]}, [("user", "x\n\ny")]),
    ({"instruction": "do", "input": "", "output": "done"}, [("user", "do"), ("assistant", "done")]),
    ({"instruction": "do", "input": "this", "output": "done"}, [("user", "do\n\nthis"), ("assistant", "done")]),
    ({"prompt": "p", "completion": 5, "meta": {"source": ["b"]}}, [("user", "p"), ("assistant", "5")]),
    ({"role": None, "text": "t"}, [("", "t")]),
]


def test_layouts_are_found_by_their_paths(spark):
    rows = [(i, json.dumps(r), "k", 1) for i, (r, _) in enumerate(RECORDS)]
    rows += [(90, None, "k", 1), (91, "{broken", "k", 1), (92, '{"other": 1}', "k", 1), (93, '{"other": 2}', "k", 1)]
    records = spark.createDataFrame(rows, "id long, record string, chat string, part int")
    found = {r.chat: r for r in chat.chat_documents(records, "id", "record").collect()}
    assert {i: chat.parsed_turns(r.text) for i, r in found.items()} == {i: turns for i, (_, turns) in enumerate(RECORDS)}
    for i, (_, turns) in enumerate(RECORDS):
        said = [chat.unescaped(found[i].text[a:b]) for a, b in zip(found[i].loss_starts, found[i].loss_ends)]
        assert said == [t for role, t in turns if role == "assistant"]
    unknown = {r.example: r.n_records for r in chat.unknown_layouts(records, "record").collect()}
    assert unknown == {None: 1, "{broken": 1, '{"other": 1}': 2} or unknown == {"{broken": 2, '{"other": 1}': 2}


def test_long_chats_are_cut_between_turns(spark):
    turns = [(1, i if i < 99 else None, ("user", "assistant")[i % 2], f"<turn {i}>" * (i % 7)) for i in range(100)]
    frame = spark.createDataFrame(turns + [(2, 0, "user", None)], "id long, at long, role string, text string").repartition(7)
    records = frame.withColumn("record", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}))
    documents = chat.chat_documents(records, "id", "record", "at", max_chars=300)
    parts = sorted((r.part, r.text) for r in documents.where("chat = 1").collect())
    assert [p for p, _ in parts] == list(range(len(parts))) and len(parts) > 5
    assert [t for _, text in parts for t in chat.parsed_turns(text)] == [(role, text) for *_, role, text in turns]
    report = {r.chat: r for r in chat.chat_report(documents).collect()}
    whole = {r.chat: r for r in chat.chat_report(chat.chat_documents(records, "id", "record", "at")).collect()}
    assert report == whole and report[1].n_turns == 100 and report[2].loss_chars == 0
    assert chat.chat_report(chat.chat_documents(records.limit(0), "id", "record", "at")).count() == 0


VECTORS = "vec_id long, embedding array<double>, label int, vector string, key int"


def invented_vectors(count: int, size: int, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, with repeated ones and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, size))
    rows = [(i, (centres[i % 4] + 0.7 * rng.standard_normal(size)).tolist(), int(rng.integers(3)), "v", 1) for i in range(count)]
    rows += [(count + i, rows[0][1], i % 3, "v", 1) for i in range(9)]  # one vector many times
    odd = [None, [], [None] + [0.5] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return rows + [(5000 + i, v, 1, "v", 1) for i, v in enumerate(odd)] + [(6000, rows[1][1], None, "v", 1)]


def plain_negatives(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    usable = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows
              if v and label is not None and all(c is not None and math.isfinite(c) for c in v)}
    result = set()
    for anchor in (i for i in usable if i % every == 0):
        ranked = sorted((-int(usable[anchor][0] @ v), i, label == usable[anchor][1]) for i, (v, label) in usable.items() if i != anchor)
        for positive, partner, _ in [r for r in ranked if r[2]][:positives]:
            band = [(s, i) for s, i, same in ranked if not same and 50 * -positive <= 100 * -s <= 95 * -positive]
            result |= {(anchor, partner, k + 1, i, -positive, -s) for k, (s, i) in enumerate(band[:negatives])}
    return result


@pytest.mark.parametrize("size", [1, 2, 7, 24])
def test_hard_negatives(spark, size):
    rows = invented_vectors(240, size)
    frame = hard_negatives.labelled_vectors(spark.createDataFrame(rows, VECTORS).repartition(3))
    expected = plain_negatives(rows, 20, 5, 3)
    for shard, block in ((20_000, 2_000), (50, 5)):
        found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0, shard_rows=shard, block_rows=block).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_segment_bounds_hold():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-500, 500, (30, 23)).astype(float), np.vstack([np.ones((1, 23)), rng.integers(-9, 900, (40, 23))])
    for (mean_a, dev_a), (mean_b, dev_b) in zip(hard_negatives.summaries(a), hard_negatives.summaries(b), strict=True):
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= dev_a @ dev_b.T).all()


def plain_whitening(rows: list[list[float]], components: int):
    """Deviations, variances and the projection on all components with a variance."""
    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    return (apart**2).sum(axis=1), variances, centred @ vectors / np.sqrt(variances)


def test_whitening(spark):
    rows = invented_vectors(300, 12)
    frame = spark.createDataFrame([*rows, (7000, [1.0, 2.0], 1, "v", 1)], VECTORS).repartition(5)
    found = whitening.whitened_vectors(whitening.integer_vectors(frame), components=8).toPandas().sort_values(["vec_id", "component"])
    good = [r for r in rows if r[0] < 5000 or r[0] == 6000]
    deviations, variances, white = plain_whitening([v for _, v, *_ in good], 8)
    assert found["vec_id"].tolist() == [i for i, *_ in good for _ in range(8)]
    assert found["deviation"].tolist() == deviations.repeat(8).tolist()
    got = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert (found["n"] == len(good)).all() and (found["identity_error"] < 1e-9).all()
    assert np.allclose(np.diff(found["explained"][:8]), np.diff(variances) / plain_whitening([v for _, v, *_ in good], 12)[1].sum())


def test_whitening_finds_repeated_and_missing_deviations(spark):
    # Four equal deviations, then one direction without any.
    corners = [[float(s * (i == j)) for j in range(5)] for i in range(4) for s in (1, -1)]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(corners)], "vec_id long, embedding array<double>")
    found = whitening.whitened_vectors(whitening.integer_vectors(frame)).toPandas()
    assert sorted(set(found["component"])) == [1, 2, 3, 4]
    assert np.allclose(found["explained"], 0.25) and found["identity_error"].max() < 1e-9
    for few in (frame.limit(0), frame.limit(1)):
        assert whitening.whitened_vectors(whitening.integer_vectors(few)).count() == 0


def test_bidiagonalisation_stops_early_and_misses_no_repeated_deviation():
    rng = np.random.default_rng(2)
    values = np.append([9.0, 9.0, 9.0, 5.0, 4.0], np.full(55, 0.01))
    rotation = np.linalg.qr(rng.standard_normal((60, 60)))[0]
    x = values[:, None] * rotation
    passes = []

    def multiply(columns: np.ndarray) -> np.ndarray:
        passes.append(1)
        images = x @ columns
        return np.concatenate([images.T @ images[:, -1], x.T @ images[:, -1]])

    found, vectors = whitening.leading(multiply, 60, 4)
    assert np.allclose(found, values[:4]) and len(passes) < 60
    assert np.allclose(np.abs(vectors[:3] @ rotation[:3].T @ rotation[:3]), np.abs(vectors[:3]), atol=1e-9)
