"""Draw the documents that look most like a target collection, by importance resampling.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. How much more
common a bucket is in the target than in the documents is its gain; a document's weight is the
mean gain of its features, found by looking all of them up in one array. Random noise with a
Gumbel distribution, derived from the document's id, is added, and the highest scores are drawn:
that equals sampling without replacement by weight, and every run draws the same documents.

The drawing needs no sort of all documents. A quantile sketch brackets the lowest score drawn, exact
counts of the scores above and inside the bracket confirm it or widen it, and only the scores
inside are sorted to find the cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored
from lakeledger.llm.textblocks import extended
from lakeledger.operators.keys import assign_surrogate_keys

BUCKETS = 10_000
MIN_WORDS = 20
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20
#: Relative rank error of the quantile sketch, and the width of the first bracket.
SKETCH_ERROR, BRACKET = 1e-4, 1e-3

# Words are runs of letters and digits, in lower case; every byte from 128 on belongs to one.
_WORD_OR_BLANK = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, int]]:
    """Buckets of a text's words and word pairs, piece by piece, with the number of words.

    A pair's CRC-32 continues that of its first word, so its text is never put together.
    """
    clean = text.translate(_WORD_OR_BLANK)
    before, begin = None, 0
    while begin < len(clean):
        end = clean.find(b" ", begin + PIECE)
        end = len(clean) if end < 0 else end
        words = clean[begin:end].split()
        begin = end
        if not words:
            continue
        single = list(map(crc32, words))
        firsts = single[:-1] if before is None else [before, *single[:-1]]
        seconds = words[len(words) - len(firsts):]
        pairs = list(map(crc32, [b" " + word for word in seconds], firsts))
        before = single[-1]
        yield np.array(single + pairs, dtype=np.int64) % buckets, len(words)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for value in batch.column("text"):
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``texts(text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                for found, _ in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])],
                                         ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in (texts.select("text").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over documents."""
    all_documents = int(documents.sum()) + len(documents)
    all_target = int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(
        (t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``documents`` without their text, with ``n_words``, ``n_features`` and ``weight``."""
    kept = documents.drop("n_words", "n_features", "weight")
    others = [c for c in kept.columns if c != "text"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch):
                words = features = total = 0
                for buckets, count in feature_buckets(text, len(gains)):
                    words += count
                    features += len(buckets)
                    total += int(gains[buckets].sum())
                found.append((words, features, total // features if features else 0))
            numbers = np.array(found, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 *(pa.array(numbers[:, i]) for i in range(3))],
                [*others, "n_words", "n_features", "weight"])

    return kept.mapInArrow(look_up, extended(
        kept.drop("text"), "n_words long, n_features long, weight long"))


def cutoff(scored: DataFrame, count: int) -> int:
    """The lowest of the ``count`` highest scores.

    ``count`` must be from 1 to the number of rows.
    """
    rows = scored.count()
    share = 1 - count / rows
    width = BRACKET
    while True:
        edges = scored.agg(F.percentile_approx(
            "score", [max(0.0, share - width), min(1.0, share + width)],
            int(1 / SKETCH_ERROR))).first()[0]
        low, high = edges if width < 1 else scored.agg(F.min("score"), F.max("score")).first()
        above, inside = scored.agg(
            F.count_if(F.col("score") > high),
            F.count_if(F.col("score").between(low, high))).first()
        if above < count <= above + inside:
            break
        width *= 8
    # The bracket is reduced to its distinct scores, which are integers, before it is sorted.
    levels = (scored.where(F.col("score").between(low, high)).groupBy("score")
              .agg(F.count("*").alias("n")).orderBy(F.desc("score")))
    for score, n in levels.toLocalIterator():
        if above + n >= count:
            return score
        above += n
    raise RuntimeError("the scores changed while they were read")


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = 25,
                   min_words: int = MIN_WORDS, seed: int = 7) -> DataFrame:
    """Every input row with its weight and score, and the rank of those drawn.

    Of the N ``documents(doc_id, text, ...)`` with at least ``min_words`` words, the
    ``floor(percent * N / 100)`` with the highest scores are drawn; ties go to the smaller ``doc_id``. Other
    columns stay, but the text is left out, so that only short rows are sorted: join by ``doc_id``
    for the texts drawn. Appended are ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank`` (null if not drawn), which replace columns of these names. A null text has no
    features and weighs 0; rows without ``doc_id`` share one draw of noise and come last in ties.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                                                           F.lit(""))), 256)
    drawn_at = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(-1000 * F.log(-F.log(drawn_at))).cast("long")
    scored = stored(weigh(documents.drop("score", "rank"), gains)
                    .withColumn("score", F.col("weight") + noise), "resampling-scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    count = percent * eligible.count() // 100
    unranked = F.lit(None).cast("long")
    if not count:
        return scored.withColumn("rank", unranked)
    lowest = cutoff(eligible.select("score"), count)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Ranks reach a little beyond the draw: to the last document that ties with its lowest score.
    ranked = assign_surrogate_keys(eligible.where(F.col("score") >= lowest), order, "rank")
    rest = scored.where((F.col("n_words") < min_words) | (F.col("score") < lowest))
    return (ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
            .unionByName(rest.withColumn("rank", unranked)))
