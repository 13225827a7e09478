"""Counts of what pipeline stages remove, on made-up documents."""

from __future__ import annotations

from lakeledger.llm.removals import removed_by_stage


def test_removed_documents_and_words_per_source(spark):
    def docs(*rows):
        return spark.createDataFrame(rows, "source string, text string")

    start = docs(("a", "one two  three"), ("a", "four"), ("b", "five\tsix"), (None, None), (None, "x"))
    cut = docs(("a", "one two"), ("a", "four"), (None, None))
    end = docs(("a", "one two"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in removed_by_stage(
        [("documents", start), ("cut", cut), ("drop", end)]).collect()}
    assert got == {
        (1, "cut", "a"): (0, 1, 2, 3), (1, "cut", "b"): (1, 2, 0, 0), (1, "cut", None): (1, 1, 1, 0),
        (2, "drop", "a"): (1, 1, 1, 2), (2, "drop", None): (1, 0, 0, 0)}


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "source string, text string")
    assert removed_by_stage([("documents", empty), ("cut", empty)]).collect() == []
