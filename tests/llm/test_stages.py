"""Whole stages: user columns stay as they are, edited leaks are met, odd pages are read.

All texts and pages are made up for these tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import decontamination, pages, repeats, stages

WORDS = "amber birch cedar dune ember fjord grove heath islet karst lagoon moor".split()
CLASHING = ["fingerprint", "text_key", "spans", "kept", "removed", "kept_sha256", "quality_score",
            "others", "component", "row_in_table", "_", "a.b"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(100)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(900, 20))], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("stage", [
    stages.keep_good_quality, stages.keep_one_of_each_group, stages.remove_repeated_passages,
    stages.drop_contaminated])
def test_clashing_columns_keep_their_values(spark, folder, stage):
    shared = prose(1, 60)
    texts = [prose(i + 10, 80) for i in range(9)] + [shared + prose(30, 50), prose(31, 50) + shared, None]
    rows = [(i, t, *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(
        ["doc_id long", "text string", *[f"`{c}` string" for c in CLASHING]]))
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    kept = got.collect()
    assert len(kept) >= 9
    for row in kept:
        assert list(row[2:]) == [f"{c} {row.doc_id}" for c in CLASHING]


def test_passages_of_fifty_words_are_cut(spark, folder):
    shared = " ".join(WORDS * 5)[:300]
    rows = [(i, f"{prose(i, 40)} {shared} {prose(i + 50, 40)}") for i in range(4)] + [(9, prose(9, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in stages.remove_repeated_passages(spark, docs, folder).collect()}
    assert left[9] == rows[-1][1]
    assert all(shared[20:-20] not in left[i] and prose(i, 40) in left[i] for i in range(4))


@pytest.mark.parametrize("length", [64, 240])
def test_shorter_strings_are_cut_like_brute_force(spark, length, monkeypatch):
    shared = prose(5, 40).encode()
    texts = [prose(i, 20).encode() + shared[i * 3:i * 3 + length + i] + prose(i + 90, 20).encode()
             for i in range(12)] + [b"z" * 500, prose(5, 40).encode()]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    want = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        want.append(bytes(b for b, cut in zip(text, gone) if not cut))
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    for limit in (20_000, 3):
        monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()}
        assert [got[i] for i in range(len(texts))] == want


def edit_distance_anywhere(item: list[str], text: list[str]) -> int:
    """Smallest edit distance of ``item`` to any run of words in ``text``."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        previous, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (word != other))
    return min(row)


def test_leaks_with_all_allowed_edits_are_found(spark):
    pick = random.Random(12)
    items = [prose(500 + i, pick.randrange(15, 60)).split() for i in range(60)]
    texts = []
    for item in items:
        words = list(item)
        for _ in range(len(item) // 5):
            place = pick.randrange(1, len(words) - 1)
            change = pick.randrange(3)
            words[place:place + (change < 2)] = [] if change == 1 else [f"new{pick.randrange(10**6)}"]
        texts.append([*prose(pick.random(), 30).split(), *words, *prose(pick.random(), 30).split()])
    want = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items)
            if edit_distance_anywhere(item, text) <= len(item) // 5}
    assert len(want) >= 60
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    leaks = decontamination.leaked_passages(documents, benchmark)
    found = {(r.doc_id, r.item_id) for r in documents.withColumn("text_key", F.xxhash64("text"))
             .join(leaks, "text_key").collect()}
    assert found <= want and len(found) >= 0.9 * len(want)


PARAGRAPH = " ".join(f"Sentence number {i} of the story." for i in range(12))
ARTICLE = (f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{PARAGRAPH}</p>{{}}</article>"
           "<footer><p>Imprint</p></footer>")


def test_pages_with_odd_markup_and_forms(spark):
    contact = "<form><p>Send us a message</p><label>Your name</label><input></form>"
    odd = ["<![foo]>", "<![if IE]><p>x</p><![endif]>", "<![CDATA[ y ]]>", "<!", "<![ x", "<!doctype", "</", "<a b='"]
    html = [ARTICLE.format(""), ARTICLE.format(contact), f"<form>{ARTICLE.format('')}</form>",
            *[ARTICLE.format("") + x for x in odd], None, ""]
    rows = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(html)],
                                 "page_id long, url string, html string")
    model = pages.train_pages(rows)
    got = [r.main_text for r in pages.extract_text(rows, model).orderBy("page_id").collect()]
    assert got[:3] == [f"Title\n{PARAGRAPH}"] * 3
    assert all(text.startswith(f"Title\n{PARAGRAPH}") for text in got[3:-2])
    assert got[-2:] == ["", ""]
