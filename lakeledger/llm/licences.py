"""License notices in texts by diagonal voting.

Every run of three words of every document is hashed and joined to the places where license
templates have the same run. Matches vote for a diagonal, the document position minus the
template position. Neighbouring diagonals are merged, so a few inserted or missing words do not
split a notice. The merged spans are verified by how many different places of the template they
hold: words that only repeat a part of it count once. Diagonals this close also keep the order of
the template, as swapping two runs of words moves them further apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.textblocks import (
    find_words,
    lower_ascii,
    rolling_hashes,
    span_hashes,
    text_blocks,
)

RUN = 3
#: Words that a notice may gain or lose inside; less than two runs, which keeps its order.
DRIFT = 3
#: Part of a template's runs that a notice must hold.
COVERAGE = 0.75

#: Phrases whose every occurrence counts, with the label that each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License notices as their stewards word them, by label. Each has 65 words at most, as the
#: places found are the bits of a long.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain "
                 "a copy of the license at"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

WORD_BYTES = bytes(b >= 128 or chr(b).isalnum() for b in range(256))


def _hashes(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    words = find_words(raw, np.array([0, len(raw)]), WORD_BYTES)
    return span_hashes(raw, words.starts, words.ends)


def scan_licences(documents: DataFrame) -> DataFrame:
    """License findings, one row per document with its ``doc_id``.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: places of the known phrases;
    ``base_labels``; ``labels``: those and the labels of verified notices; ``score``: the best
    coverage of a notice, or 1 where a phrase stands. A null text has no words.
    """
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]
    templates = [(number, label, len(codes), place, int(code))
                 for number, (label, text) in enumerate(TEMPLATES)
                 for codes in [_hashes(text)]
                 for place, code in enumerate(rolling_hashes(codes, RUN).view(np.int64))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places, labels, runs = [], [], [], []
            for block in text_blocks(batch.column("text")):
                data = lower_ascii(block.data)
                words = find_words(data, block.offsets, WORD_BYTES)
                codes = span_hashes(data, words.starts, words.ends)
                rolled = rolling_hashes(codes, RUN).view(np.int64)
                at: list[list[int]] = [[] for _ in range(block.rows)]
                own: list[set[str]] = [set() for _ in range(block.rows)]
                for phrase, label in phrases:
                    for start in np.flatnonzero(codes == phrase[-1]) - len(phrase) + 1:
                        if start < 0 or not np.array_equal(codes[start:start + len(phrase)],
                                                           phrase):
                            continue
                        text = int(np.searchsorted(words.bounds, start, side="right")) - 1
                        if start + len(phrase) <= words.bounds[text + 1]:
                            at[text].append(int(start - words.bounds[text]))
                            own[text].add(label)
                n_words += np.diff(words.bounds).tolist()
                places += at
                labels += [sorted(x) for x in own]
                runs += [rolled[a:max(a, b - RUN + 1)]
                         for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(places, pa.list_(pa.int64())), pa.array(labels, pa.list_(pa.string())),
                 pa.array(runs, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_words", "places", "base", "runs"])

    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        scan, "row long, doc_id long, n_words long, places array<long>, base array<string>, "
              "runs array<long>")
    places = F.broadcast(documents.sparkSession.createDataFrame(
        templates, "template int, label string, length int, place int, code long"))
    # The first run of each document stays even without a match, and carries its columns.
    votes = (scanned.select("row", F.struct("doc_id", "n_words", "places", "base").alias("own"),
                            F.posexplode_outer("runs").alias("at", "code"))
             .join(places, "code", "left").where("template is not null or coalesce(at, 0) = 0")
             .withColumn("own", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("own"))))
    diagonals = votes.groupBy("row", "template", "label", "length",
                              (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.max("own").alias("own"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, DRIFT)
    merged = diagonals.withColumn("matched", F.bit_count(F.bit_or("places").over(near)))
    covered = F.when(F.col("template").isNotNull(),
                     F.col("matched") / (F.col("length") - RUN + 1)).otherwise(0.0)
    found = merged.withColumn("covered", covered).groupBy("row").agg(
        F.max("own").alias("own"), F.max("covered").alias("covered"),
        F.collect_set(F.when(F.col("covered") >= COVERAGE, F.col("label"))).alias("notices"))
    joined = F.array_join(F.array_sort(F.array_union("own.base", "notices")), ",")
    return found.select(
        "own.doc_id", "own.n_words", F.size("own.places").cast("long").alias("n_base"),
        F.array_min("own.places").alias("first_word"), F.array_max("own.places").alias("last_word"),
        F.array_join("own.base", ",").alias("base_labels"), joined.alias("labels"),
        F.when(F.size("own.places") > 0, 1.0).otherwise(F.col("covered")).alias("score"))
