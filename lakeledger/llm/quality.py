"""Document quality by gated attention over passages.

A document is a bag of passages of up to 128 words. Every passage is described by its
character classes, word shapes and repetition, and encoded by a small hidden layer. A gated
attention unit weighs the passages, and the weighted mean of their codes gives the document's
score. All weights are learned together from document labels alone.

Fitting uses a bounded sample of labelled documents; scoring is one pass over all documents
without a shuffle. A null or empty text is one passage without words and gets the score
that the model gives such a passage.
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

PASSAGE_WORDS = 128
HIDDEN = 16
ATTENTION = 8

#: Character classes: members as text; letters, digits and bytes of other scripts follow.
CLASSES = ("\n", " \t\r\v\f", ".,;:", "!?", "'\"()-", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "abcdefghijklmnopqrstuvwxyz", "0123456789")
_OTHER_SCRIPT = len(CLASSES)
_SYMBOL = _OTHER_SCRIPT + 1
_CLASS_OF = bytes(
    next((n for n, members in enumerate(CLASSES) if chr(b) in members),
         _OTHER_SCRIPT if b >= 128 else _SYMBOL) for b in range(256))
_N_CLASSES = _SYMBOL + 1
FEATURES = _N_CLASSES + 6


def passage_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and for each text the bounds of its passages."""
    words = find_words(block.data, block.offsets)
    counts = np.diff(words.bounds)
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    total = int(bounds[-1])
    features = np.zeros((total, FEATURES), dtype=np.float32)
    if not len(words.starts):
        return features, bounds
    text_of_word = np.repeat(np.arange(block.rows), counts)
    place = np.arange(len(words.starts)) - words.bounds[text_of_word]
    passage = bounds[text_of_word] + place // PASSAGE_WORDS

    class_of = look_up(block.data, _CLASS_OF)
    cuts = np.sort(np.concatenate([
        block.offsets, words.starts[(place % PASSAGE_WORDS == 0) & (place > 0)]]))
    classes = np.stack([np.bincount(class_of[a:b], minlength=_N_CLASSES)
                        for a, b in zip(cuts[:-1], cuts[1:])])
    size = np.maximum(classes.sum(axis=1, keepdims=True), 1)
    features[:, :_N_CLASSES] = classes / size

    n = np.bincount(passage, minlength=total)
    share = np.maximum(n, 1)
    hashes = span_hashes(lower_ascii(block.data), words.starts, words.ends)
    keyed = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    repeated = (keyed[1:][keyed[1:] == keyed[:-1]] >> np.uint64(40)).astype(np.int64)
    follows = np.flatnonzero((hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])) + 1
    first, last = class_of[words.starts], class_of[words.ends - 1]
    for column, values in enumerate((
            np.log1p(n) / 5,
            np.bincount(passage, weights=np.minimum(words.ends - words.starts, 64),
                        minlength=total) / share / 8,
            np.bincount(repeated, minlength=total) / share,
            np.bincount(passage[follows], minlength=total) / share,
            np.bincount(passage[first == 5], minlength=total) / share,
            np.bincount(passage[last == _SYMBOL], minlength=total) / share)):
        features[:, _N_CLASSES + column] = values
    return features, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Standardisation, hidden layer, attention gates and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.mean) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(code @ w["signal"]), _sigmoid(code @ w["gate"])
        raw = (signal * gate) @ w["attend"]
        starts = bounds[:-1]
        bag = np.repeat(np.arange(len(starts)), np.diff(bounds))
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        pooled = np.add.reduceat(code * share[:, None], starts, axis=0)
        return {"x": x, "code": code, "signal": signal, "gate": gate, "share": share,
                "pooled": pooled, "bag": bag, "score": _sigmoid(pooled @ w["out"] + w["bias"])}

    def gradient(self, at: dict[str, np.ndarray], target: np.ndarray,
                 bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        w, bag, share = self.weights, at["bag"], at["share"]
        error = (at["score"] - target) / len(target)
        pooled = error[:, None] * w["out"]
        d_share = np.sum(at["code"] * pooled[bag], axis=1)
        inner = np.add.reduceat(d_share * share, bounds[:-1])
        d_raw = share * (d_share - inner[bag])
        d_signal = d_raw[:, None] * w["attend"] * at["gate"] * (1 - at["signal"] ** 2)
        d_gate = d_raw[:, None] * w["attend"] * at["signal"] * at["gate"] * (1 - at["gate"])
        d_code = share[:, None] * pooled[bag] + d_signal @ w["signal"].T + d_gate @ w["gate"].T
        d_code *= 1 - at["code"] ** 2
        return {"encode": at["x"].T @ d_code, "encode_bias": d_code.sum(axis=0),
                "signal": at["code"].T @ d_signal, "gate": at["code"].T @ d_gate,
                "attend": (at["signal"] * at["gate"]).T @ d_raw,
                "out": at["pooled"].T @ error, "bias": error.sum(keepdims=True)}


def fit_attention(features: np.ndarray, bounds: np.ndarray, target: np.ndarray,
                  steps: int = 150, rate: float = 0.03, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on all bags at once; the same input gives the same model."""
    random = np.random.Generator(np.random.PCG64(11))
    shapes = {"encode": (features.shape[1], HIDDEN), "encode_bias": (HIDDEN,),
              "signal": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
              "attend": (ATTENTION,), "out": (HIDDEN,), "bias": (1,)}
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + np.float32(1e-2),
                           {k: random.normal(0, 0.3, size=s).astype(np.float32)
                            for k, s in shapes.items()})
    first = {k: np.zeros(s, dtype=np.float32) for k, s in shapes.items()}
    second = {k: np.zeros(s, dtype=np.float32) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        slopes = model.gradient(model.forward(features, bounds), target, bounds)
        for k, slope in slopes.items():
            slope = slope + decay * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            model.weights[k] = model.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  sample: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Fit on at most ``sample`` labelled documents; None if there is no usable label."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for block in text_blocks(batch.column("text")):
                features, bounds = passage_features(block)
                packed += [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(packed, pa.binary())],
                ["doc_id", "label", "passages"])

    rows = (labelled_sample(documents, labels, label, sample)
            .mapInArrow(describe, "doc_id long, label int, passages binary")
            .groupBy("doc_id").agg(F.min(F.struct("passages", "label")).alias("kept"))
            .select("doc_id", "kept.*").orderBy("doc_id").toArrow())
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(x.as_py(), dtype=np.float32).reshape(-1, FEATURES)
            for x in rows["passages"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in bags])])
    return fit_attention(np.concatenate(bags), bounds,
                         rows["label"].to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Every input row with ``quality_score`` (0 to 1) appended.

    A column of that name is replaced. Without a model every score is 0.5.
    """
    kept = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for block in text_blocks(batch.column("text")):
                if model is None:
                    scores.append(np.full(block.rows, 0.5))
                else:
                    scores.append(model.forward(*passage_features(block))["score"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores), pa.float64())],
                [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(score, extended(kept, "quality_score double"))
