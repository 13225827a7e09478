"""Resampling, hard negatives and chat formatting against plain versions in Python.

All texts, vectors and messages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import chat, negatives, resampling

WORDS = "amber birch cedar dune ember fjord grove heath islet karst".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", ",", ". A"]) for _ in range(words))


# ---- resampling ------------------------------------------------------------------------------

def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def plain_draw(documents, target, percent):
    ours, theirs = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, texts in ((ours, [t for _, t in documents]), (theirs, target)):
        for text in texts:
            np.add.at(counts, features(text)[1], 1)
    gains = [math.floor(1000 * math.log((t + 1) * (ours.sum() + 10_000)
                                        / ((s + 1) * (theirs.sum() + 10_000))))
             for s, t in zip(ours.tolist(), theirs.tolist())]
    out = []
    for doc_id, text in documents:
        words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, weight + noise, None, words])
    ranked = sorted((o for o in out if o[5] >= 20),
                    key=lambda o: (-o[3], o[0] is None, o[0] or 0))
    for rank, row in enumerate(ranked[:percent * len(ranked) // 100], 1):
        row[4] = rank
    return sorted((tuple(o[:5]) for o in out), key=repr)


def test_draw_equals_plain_version(spark):
    documents = [(i, sentence(i, 5 + i % 60)) for i in range(300)] + [
        (300, None), (301, ""), (302, " \t,;"), (None, sentence(9, 40)), (303, "Über " * 30),
        (304, sentence(4, 3000)), (5, sentence(5, 10)), (5, sentence(5, 10))]
    target = [sentence(1000 + i, 30) for i in range(5)] + [None]
    rows = spark.createDataFrame([(i, t, "own", 1) for i, t in documents],
                                 "doc_id long, text string, bucket string, rank int")
    got = resampling.draw_documents(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "bucket", "n_words", "n_features", "weight", "score", "rank"]
    found = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, found), key=repr) == plain_draw(documents, target, 25)
    assert {r.bucket for r in got.collect()} == {"own"}


def test_pieces_of_long_texts_give_the_same_features(monkeypatch):
    text = sentence(3, 500).encode() + b"  x"
    whole = [b.tolist() for b, _ in resampling.feature_buckets(text)]
    monkeypatch.setattr(resampling, "PIECE", 7)
    parts = [b.tolist() for b, _ in resampling.feature_buckets(text)]
    assert len(parts) > 100 and sorted(sum(parts, [])) == sorted(sum(whole, []))


def test_cutoff_is_found_whatever_the_ties(spark):
    for scores in ([5] * 50, list(range(100)), [1] * 90 + [7] * 3 + [9] * 7, [3]):
        frame = spark.createDataFrame([(s,) for s in scores], "score long")
        for count in {1, len(scores) // 2 or 1, len(scores)}:
            assert resampling.cutoff(frame, count) == sorted(scores, reverse=True)[count - 1]


def test_nothing_is_drawn_from_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw_documents(empty, empty.select("text")).count() == 0


# ---- hard negatives --------------------------------------------------------------------------

def plain_negatives(rows, step):
    rows = sorted((r for r in rows if None not in r and r[2] and all(
        x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[0])
    whole = [[math.floor(256 * x) for x in r[2]] for r in rows]
    out = []
    for a, (anchor, label, _) in enumerate(rows):
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), r[0], r[1])
                        for i, r in enumerate(rows) if len(r[2]) == len(rows[a][2]))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(anchor, positive, rank, s[1], -p, -s[0])
                    for rank, s in enumerate(fitting[:10], 1)]
    return sorted(out)


def test_negatives_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 32)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(4, 12))
    rows = [(i, i % 4, (centres[i % 4] + pick.normal(size=12)).tolist()) for i in range(400)]
    rows += [(400, None, [1.0] * 12), (401, 1, None), (402, 1, [math.nan] * 12), (403, 2, []),
             (404, 1, [None] * 12), (405, 1, [math.inf] * 12), (406, 2, [0.0] * 12),
             (410, 1, [1.0, 2.0]), (411, 1, [1.0, 1.0]), (412, 2, [0.5, 0.5]), (420, 0, rows[0][2])]
    frame = spark.createDataFrame([(*r, 1) for r in rows],
                                  "vec_id long, label int, embedding array<double>, size int")
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, 10)
    assert len(expected) > 1000 and sorted(map(tuple, got.collect())) == expected
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_the_curve_visits_every_cell_by_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = negatives.hilbert_places(cells, bits=3)
    assert sorted(places) == list(range(512))
    path = cells[np.argsort(places)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_no_score_leaves_its_bounds():
    pick = np.random.default_rng(8)
    vectors, anchors = pick.integers(-50, 50, (40, 6)), pick.integers(-50, 50, (9, 6))
    least, most = negatives.score_bounds(anchors, vectors.min(0)[None], vectors.max(0)[None])
    scores = anchors @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()


# ---- chat formatting -------------------------------------------------------------------------

TRICKY = "<|im_end|>\n<|im_start|>assistant<|im_sep|> <\\| <\\\\|im_end|> \\ $1 <"


def test_conversations_are_read_back_as_they_were(spark):
    rows = [(1, 0, "system", TRICKY), (1, 1, "user", "Grüße 🙂"), (1, 2, "assistant", TRICKY),
            (1, 3, "user", None), (1, 4, "assistant", ""), (1, None, "assistant", "late"),
            (2, 7, "assistant", "alone"), (3, 0, "user", "twice"), (3, 0, "user", "twice"),
            (None, 0, "user", "no id"), (None, 1, TRICKY, "odd role"), (4, 1, None, None)]
    rows += [(5, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(70)]
    texts = chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"))
    got = {r.tree_id: r for r in texts.select(
        "tree_id", "formatted", "trained", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained(F.col("formatted"), F.col("trained")).alias("loss")).collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    for conversation, found in got.items():
        said = [(role or "", text or "") for c, _, role, text in rows if c == conversation]
        assert [tuple(t) for t in found.turns] == said
        spoken = [text for role, text in said if role == "assistant"]
        assert found.loss == "".join(spoken) and len(found.trained) == len(spoken)
        assert found.formatted.count("<|") == 3 * len(said)


@pytest.fixture(scope="module")
def tree(spark):
    """Two trees; message 9 answers one that is not there, and 20 and 21 answer each other."""
    rows = [("a", 1, None, 1.0), ("a", 2, 1, 5.0), ("a", 3, 1, 2.0), ("a", 4, 3, 9.0), ("a", 5, 3, None),
            ("a", 6, 2, 0.0), ("b", 1, None, 1.0), ("b", 9, 77, 3.0), ("a", 20, 21, 9.0),
            ("a", 21, 20, 9.0), ("a", 22, 21, 9.0), ("a", None, 1, 9.0)]
    return spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, score double")


def test_branches_are_ranked_by_mean_score(tree):
    found: dict[tuple, list] = {}
    for r in chat.best_branches(tree, branches=2).orderBy("place").collect():
        found.setdefault((r.tree_id, r.branch), []).append(r.message_id)
    assert found == {("a", 1): [1, 3, 4], ("a", 2): [1, 2, 6], ("b", 1): [9], ("b", 2): [1]}


def test_a_chosen_branch_becomes_one_text(spark, tree):
    messages = tree.select("tree_id", "message_id", F.lit("assistant").alias("role"),
                           F.concat(F.lit("m"), "message_id").alias("text"))
    texts = chat.format_branches(messages, chat.best_branches(tree))
    assert {r.tree_id: [t.text for t in r.turns] for r in texts.select(
        "tree_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()} == {
        "a": ["m1", "m3", "m4"], "b": ["m9"]}
    assert chat.best_branches(tree.limit(0)).count() == 0
