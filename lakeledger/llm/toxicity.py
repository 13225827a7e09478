"""Toxic documents and their offending sentences by multiple-instance learning.

A document is a bag of sentences. Each sentence gets a probability from a logistic model over
its words; a noisy-or combines them: the document is toxic unless every sentence is clean.
Fitting sees document labels only, and the noisy-or passes their blame to the sentences
that explain them. Besides each whole word its beginnings count, as inflected and compound
words share them. Only features that toxic documents hold clearly more often carry weight.

Fitting uses a bounded sample of labelled documents; scoring is one pass over all documents
without a shuffle. A null or empty text is one sentence without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.labelled import SAMPLE_DOCUMENTS, labelled_sample
from lakeledger.llm.textblocks import (
    TextBlock,
    extended,
    find_words,
    look_up,
    lower_ascii,
    span_hashes,
    text_blocks,
)

#: Words are hashed to this many weights; the table is what scoring sends to each task.
BUCKETS = 1 << 18
MIN_DOCUMENTS = 5
#: Standard errors by which a feature must be more frequent in toxic documents to be used.
MIN_EXCESS = 3.0
#: Lengths in bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (6,)

#: Bytes of words: letters and digits, and all bytes of other scripts.
WORD_BYTES = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
SENTENCE_END = bytes(b in b".!?\n" for b in range(256))


@dataclass
class Sentences:
    """Feature buckets of a block with the sentence of each, and each text's sentence bounds."""

    buckets: np.ndarray
    sentence: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray   # byte positions within the block
    ends: np.ndarray


def find_sentences(block: TextBlock) -> Sentences:
    """Sentences end at ``. ! ?`` and line ends; pieces without words are not sentences."""
    words = find_words(block.data, block.offsets, WORD_BYTES)
    stops = np.concatenate([[0], np.cumsum(look_up(block.data, SENTENCE_END), dtype=np.int64)])
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(block.rows), counts)
    opens = np.ones(len(words.starts), dtype=bool)
    opens[1:] = (stops[words.starts[1:]] > stops[words.ends[:-1]]) | (text[1:] != text[:-1])
    order = np.cumsum(opens) - 1
    per_text = np.bincount(text[opens], minlength=block.rows)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(per_text, 1))])
    before = np.cumsum(per_text) - per_text
    spans = [(words.starts, words.ends)] + [
        (words.starts, np.minimum(words.ends, words.starts + size)) for size in BEGINNINGS]
    hashes = np.stack([span_hashes(lower_ascii(block.data), *span) + np.uint64(7919 * kind)
                       for kind, span in enumerate(spans)], axis=1).ravel()
    sentence = order - before[text] + bounds[text]
    starts, ends = np.zeros(bounds[-1], dtype=np.int64), np.zeros(bounds[-1], dtype=np.int64)
    firsts = np.flatnonzero(opens)
    starts[sentence[firsts]] = words.starts[firsts]
    lasts = np.append(firsts, len(order))[1:] - 1
    ends[sentence[lasts]] = words.ends[lasts]
    return Sentences((hashes & np.uint64(BUCKETS - 1)).astype(np.int32),
                     np.repeat(sentence, len(spans)), bounds, starts, ends)


@dataclass
class NoisyOrModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, buckets: np.ndarray, sentence: np.ndarray,
                        count: int) -> np.ndarray:
        total = np.bincount(sentence, weights=self.weights[buckets], minlength=count)
        return 0.5 * (1 + np.tanh(0.5 * (total + self.bias)))


def noisy_or(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One minus the chance that every sentence of a document is clean."""
    return 1 - np.exp(np.add.reduceat(np.log1p(-np.minimum(scores, 1 - 1e-9)), bounds[:-1]))


def fit_noisy_or(buckets: np.ndarray, sentence: np.ndarray, bounds: np.ndarray,
                 target: np.ndarray, steps: int = 150, rate: float = 0.1,
                 l1: float = 1e-4) -> NoisyOrModel:
    """Fit the mean logistic loss of the documents' labels plus ``l1`` times the weights' sizes.

    Adam gives the step; shrinking towards zero after it leaves weight on telling words only.
    """
    bag = np.repeat(np.arange(len(target)), np.diff(bounds))
    pairs = np.unique(bag[sentence] * BUCKETS + buckets)
    having = np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    toxic_having = np.bincount(pairs % BUCKETS, weights=target[pairs // BUCKETS],
                               minlength=BUCKETS)
    expected = having * target.mean()
    common = (having >= MIN_DOCUMENTS) & (
        toxic_having - expected >= MIN_EXCESS * np.sqrt(expected))
    number = np.cumsum(common) - 1
    kept = common[buckets]
    word, sentence = number[buckets[kept]], sentence[kept]
    model = NoisyOrModel(np.zeros(int(common.sum())), -5.0)
    values = np.zeros(len(model.weights) + 1)
    values[-1] = model.bias
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = model.sentence_scores(word, sentence, len(bag))
        toxic = np.clip(noisy_or(scores, bounds), 1e-9, 1 - 1e-9)
        blame = (toxic - target) / toxic / len(target)
        by_sentence = blame[bag] * scores
        slope = np.append(np.bincount(word, weights=by_sentence[sentence],
                                      minlength=len(model.weights)), by_sentence.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        pace = rate / (np.sqrt(second / (1 - 0.999**step)) + 1e-4)
        values -= pace * first / (1 - 0.9**step)
        values[:-1] = np.sign(values[:-1]) * np.maximum(np.abs(values[:-1]) - l1 * pace[:-1], 0)
        model.weights, model.bias = values[:-1], float(values[-1])
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[common] = model.weights
    return NoisyOrModel(weights, model.bias)


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   sample: int = SAMPLE_DOCUMENTS) -> NoisyOrModel | None:
    """Fit on at most ``sample`` labelled documents; None if there is no usable label."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, places = [], []
            for block in text_blocks(batch.column("text")):
                found = find_sentences(block)
                cuts = np.searchsorted(found.sentence, found.bounds)
                for i in range(block.rows):
                    part = slice(cuts[i], cuts[i + 1])
                    words.append(found.buckets[part].tobytes())
                    places.append(np.append(found.sentence[part] - found.bounds[i],
                                            found.bounds[i + 1] - found.bounds[i])
                                  .astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(words, pa.binary()),
                 pa.array(places, pa.binary())], ["doc_id", "label", "words", "places"])

    rows = (labelled_sample(documents, labels, label, sample)
            .mapInArrow(describe, "doc_id long, label int, words binary, places binary")
            .groupBy("doc_id").agg(F.min(F.struct("words", "places", "label")).alias("kept"))
            .select("doc_id", "kept.*").orderBy("doc_id").toArrow())
    if not rows.num_rows:
        return None
    places = [np.frombuffer(x.as_py(), dtype=np.int32) for x in rows["places"]]
    bounds = np.concatenate([[0], np.cumsum([x[-1] for x in places])])
    return fit_noisy_or(
        np.concatenate([np.frombuffer(x.as_py(), dtype=np.int32) for x in rows["words"]]),
        np.concatenate([x[:-1] + at for x, at in zip(places, bounds[:-1])]),
        bounds, rows["label"].to_numpy().astype(np.float64))


def score_toxicity(documents: DataFrame, model: NoisyOrModel | None,
                   threshold: float = 0.5) -> DataFrame:
    """Every input row with ``toxicity`` (0 to 1) and ``offending`` appended.

    ``offending`` lists the sentences that reach the threshold by themselves, as byte spans of
    the UTF-8 text with their scores. Columns of these names are replaced. Without a model
    every score is 0.
    """
    kept = documents.drop("toxicity", "offending")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [np.zeros(0)], []
            for block in text_blocks(batch.column("text")):
                if model is None:
                    scores.append(np.zeros(block.rows))
                    spans += [[] for _ in range(block.rows)]
                    continue
                found = find_sentences(block)
                each = model.sentence_scores(found.buckets, found.sentence, found.bounds[-1])
                scores.append(noisy_or(each, found.bounds))
                own: list[list[dict]] = [[] for _ in range(block.rows)]
                for s in np.flatnonzero((each >= threshold) & (found.ends > found.starts)):
                    text = int(np.searchsorted(found.bounds, s, side="right")) - 1
                    own[text].append({"start": int(found.starts[s] - block.offsets[text]),
                                      "end": int(found.ends[s] - block.offsets[text]),
                                      "score": float(each[s])})
                spans += own
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                       ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores)), pa.array(spans, kind)],
                [*batch.schema.names, "toxicity", "offending"])

    return kept.mapInArrow(score, extended(
        kept, "toxicity double, offending array<struct<start:int,end:int,score:double>>"))
