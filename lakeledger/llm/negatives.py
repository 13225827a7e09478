"""Mine hard negatives: rows of another label that score almost as high as a positive.

Vectors are ordered along a Hilbert curve, so that neighbours in the order lie close together, and
stored in blocks. Every block has a zone map: the smallest and largest value of each dimension and
how many rows each label has. Interval arithmetic turns a zone map into the lowest and highest score
that an anchor can reach in the block. This decides which blocks must be read:

1. for an anchor's positives, the blocks with its label whose highest score is not beaten by enough
   rows elsewhere;
2. for its negatives, the blocks whose scores can fall inside the window below a positive.

Anchors are packed in the same way. Only chosen pairs of an anchor block and a block meet, each
passes on its few best rows, and these are merged. The results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored

#: Rows of a stored block, and anchors that meet it at a time.
BLOCK, STEP = 2048, 256
#: Components become whole numbers of this fraction of one, up to a limit that keeps products exact.
SCALE, LIMIT = 256, 1 << 23
#: Dimensions and bits per dimension of the curve.
CURVE_DIMENSIONS, CURVE_BITS = 8, 4

#: Tells from label counts, score bounds and positives' scores which blocks each anchor must read.
Needed = Callable[..., np.ndarray]

_ROWS = "size int, curve long, vec_id long, label long, vector binary"
_BLOCKS = ("size int, ids binary, row_labels binary, vectors binary, low binary, high binary, "
           "labels array<long>, counts array<long>")


def hilbert_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place along the Hilbert curve of points given by whole coordinates below ``2**bits``."""
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


def _on_curve(vectors: np.ndarray) -> np.ndarray:
    """Curve places of vectors by the direction they point in."""
    size = vectors.shape[1]
    chosen = np.unique(np.linspace(0, size - 1, min(size, CURVE_DIMENSIONS)).astype(int))
    length = np.sqrt((vectors.astype(np.float64)**2).mean(axis=1, keepdims=True))
    relative = vectors[:, chosen] / np.maximum(length, 1)
    steps = 1 << CURVE_BITS
    return hilbert_places(np.clip((relative + 2) * steps / 4, 0, steps - 1))


def _whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Usable rows with whole components and their place on the curve."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                table = flat[bounds[rows][:, None] + np.arange(size)]
                usable = np.isfinite(table).all(axis=1)
                rows = rows[usable]
                whole = np.clip(np.floor(table[usable] * SCALE), -LIMIT, LIMIT).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), size, np.int32)), pa.array(_on_curve(whole)),
                     *(batch.column(c).take(pa.array(rows)) for c in ("vec_id", "label")),
                     pa.array([v.tobytes() for v in whole], pa.binary())],
                    ["size", "curve", "vec_id", "label", "vector"])

    return (vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                           F.col(vector).cast("array<double>").alias("vector"))
            .where("vec_id is not null and label is not null and vector is not null")
            .mapInArrow(convert, _ROWS))


def vector_blocks(vectors: DataFrame, vector: str, name: str) -> DataFrame:
    """Stored blocks of up to 2048 neighbouring vectors with their zone maps."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            held += [batch] if batch is not None else []
            while held and (batch is None or sum(b.num_rows for b in held) >= BLOCK):
                table = pa.Table.from_batches(held)
                sizes = table["size"].to_numpy()
                end = min(BLOCK, int(np.searchsorted(sizes, sizes[0], side="right"))) if len(
                    sizes) else 0
                held = table.slice(end).to_batches()
                if not end:
                    break
                part = table.slice(0, end)
                part = part.take(pa.array(np.argsort(part["vec_id"].to_numpy(), kind="stable")))
                rows = np.frombuffer(b"".join(part["vector"].to_pylist()), np.int32).reshape(
                    end, -1)
                row_labels = part["label"].to_numpy()
                labels, counts = np.unique(row_labels, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows.shape[1]], pa.int32()),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (
                         part["vec_id"].to_numpy(), row_labels, rows, rows.min(axis=0),
                         rows.max(axis=0))),
                     *(pa.array([x.tolist()], pa.list_(pa.int64())) for x in (labels, counts))],
                    ["size", "ids", "row_labels", "vectors", "low", "high", "labels", "counts"])

    order = ["size", "curve", "vec_id"]
    return stored(_whole_vectors(vectors, vector).repartitionByRange(*order)
                  .sortWithinPartitions(*order).mapInArrow(pack, _BLOCKS)
                  .withColumn("block", F.monotonically_increasing_id()), name)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each anchor with any vector inside each zone."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return above @ low.T + below @ high.T, above @ high.T + below @ low.T


def _pairs_to_read(anchors: DataFrame, blocks: DataFrame, needed: Needed) -> DataFrame:
    """Pairs (anchor_block, block, wanted) that ``needed`` finds in the zone maps.

    ``wanted`` has one bit per anchor. Zone maps, 256 at a time, and anchors meet in a grid with about
    as many cells as the cluster has cores.
    """
    side = math.ceil(math.sqrt(anchors.sparkSession.sparkContext.defaultParallelism))
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    zones = (blocks.groupBy("size", F.expr("block div 256").alias("chunk"))
             .agg(F.collect_list(F.struct("block", "low", "high", "labels", "counts")).alias("zones"))
             .withColumn("i", F.abs(F.xxhash64("chunk") % side)).withColumn("j", every))
    asked = (anchors.withColumn("j", F.abs(F.xxhash64("anchor_block") % side))
             .withColumn("i", every))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row in batch.to_pylist():
                zone, size = row["zones"], row["size"]
                low, high = (np.frombuffer(b"".join(z[c] for z in zone), np.int32)
                             .reshape(-1, size).astype(np.float64) for c in ("low", "high"))
                vectors = np.frombuffer(row["anchor_vectors"], np.int32).reshape(-1, size)
                labels = np.frombuffer(row["anchor_labels"], np.int64).tolist()
                counts = [dict(zip(z["labels"], z["counts"])) for z in zone]
                own = np.array([[c.get(label, 0) for c in counts] for label in labels])
                others = np.array([sum(z["counts"]) for z in zone]) - own
                wanted = needed(own, others, *score_bounds(vectors.astype(np.float64), low, high),
                                _positive_scores(row, len(labels)))
                pairs += [(row["anchor_block"], z["block"], np.packbits(wanted[:, b]).tobytes())
                          for b, z in enumerate(zone) if wanted[:, b].any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in pairs], kind)
                 for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                ["anchor_block", "block", "wanted"])

    return asked.join(zones, ["size", "i", "j"]).mapInArrow(
        choose, "anchor_block long, block long, wanted binary")


def _positive_scores(row: dict, anchors: int) -> np.ndarray:
    """Scores of each anchor's positives, best first; not a number where there are fewer."""
    found = row.get("positives") or []
    scores = np.full((anchors, max((p["rank"] for p in found), default=0)), np.nan)
    for p in found:
        scores[p["place"], p["rank"] - 1] = p["score"]
    return scores


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest finite scores of each row; ties to the left."""
    kept = scores > -np.inf
    if scores.shape[1] > count:
        kept &= scores >= np.partition(scores, -count, axis=1)[:, -count][:, None]
    row, column = np.nonzero(kept)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[first], column[first]


def _best_rows(anchors: DataFrame, pairs: DataFrame, blocks: DataFrame, count: int,
               window: tuple[int, int] | None) -> DataFrame:
    """The best rows of each chosen block: (anchor_block, place, positive, vec_id, score).

    Without a ``window`` these are an anchor's positives; with one, the negatives below each of
    its positives, which ``positive`` numbers.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                vectors, anchor_vectors = (np.frombuffer(row[c], np.int32).reshape(-1, size).astype(
                    np.float64) for c in ("vectors", "anchor_vectors"))
                ids, labels, anchor_ids, anchor_labels = (np.frombuffer(row[c], np.int64) for c in (
                    "ids", "row_labels", "anchor_ids", "anchor_labels"))
                wanted = np.flatnonzero(np.unpackbits(np.frombuffer(row["wanted"], np.uint8)))
                positives = _positive_scores(row, len(anchor_ids))
                for begin in range(0, len(wanted), STEP):
                    at = wanted[begin:begin + STEP]
                    scores = anchor_vectors[at] @ vectors.T
                    same = anchor_labels[at][:, None] == labels
                    if window is None:
                        rounds = [(0, same & (anchor_ids[at][:, None] != ids))]
                    else:
                        rounds = [(i + 1, ~same & (100 * scores >= window[0] * best)
                                   & (100 * scores <= window[1] * best))
                                  for i, best in enumerate(positives[at].T[:, :, None])]
                    for number, allowed in rounds:
                        place, column = highest(np.where(allowed, scores, -np.inf), count)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(place), row["anchor_block"])),
                             pa.array(at[place].astype(np.int32)),
                             pa.array(np.full(len(place), number, np.int32)), pa.array(ids[column]),
                             pa.array(scores[place, column].astype(np.int64))],
                            ["anchor_block", "place", "positive", "vec_id", "score"])

    met = pairs.join(anchors, "anchor_block").join(
        blocks.select("block", "ids", "row_labels", "vectors"), "block")
    order = Window.partitionBy("anchor_block", "place", "positive").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(multiply, "anchor_block long, place int, positive int, vec_id long, "
                                     "score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), vector: str = "embedding") -> DataFrame:
    """Negatives for every anchor and positive, best first.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Of
    ``vectors(vec_id, label, ...)``, anchors are the rows for which ``is_anchor`` holds. Scores are
    inner products of the components times 256, rounded down (components beyond 32,768 count as
    that). An anchor's positives are its ``positives`` best rows with the same label and another id.
    Negatives have another label and between ``window[0]`` and ``window[1]`` percent of the
    positive's score. Ties go to the smaller id. Rows with a null id or label, and vectors that are
    null, empty or hold null or non-finite values, take no part; only vectors of equal length are
    compared. Repeated rows count as often as they occur.
    """
    blocks = vector_blocks(vectors, vector, "vector-blocks")
    anchors = vector_blocks(vectors.where(is_anchor), vector, "anchor-blocks").select(
        "size", F.col("block").alias("anchor_block"), F.col("ids").alias("anchor_ids"),
        F.col("row_labels").alias("anchor_labels"), F.col("vectors").alias("anchor_vectors"))

    def may_hold_positives(own, others, least, most, scores):
        # Enough rows are sure to reach this score that lower ones cannot be among the best.
        order = np.argsort(-least, axis=1)
        sure = np.cumsum(np.take_along_axis(own, order, axis=1), axis=1) > positives
        reached = np.take_along_axis(np.take_along_axis(least, order, axis=1),
                                     sure.argmax(axis=1)[:, None], axis=1)
        return (own > 0) & (most >= np.where(sure.any(axis=1)[:, None], reached, -np.inf))

    def may_hold_negatives(own, others, least, most, scores):
        inside = [(100 * most >= window[0] * s) & (100 * least <= window[1] * s)
                  for s in scores.T[:, :, None]]
        return (others > 0) & np.any(inside, axis=0) if inside else np.zeros(own.shape, bool)

    best = stored(_best_rows(anchors, _pairs_to_read(anchors, blocks, may_hold_positives), blocks,
                             positives, None).drop("positive"), "positives")
    by_block = best.groupBy("anchor_block").agg(
        F.collect_list(F.struct("place", "rank", "score")).alias("positives"))
    served = anchors.join(by_block, "anchor_block")
    found = _best_rows(served, _pairs_to_read(served, blocks, may_hold_negatives), blocks,
                       negatives, window)
    pairs = best.select("anchor_block", "place", F.col("rank").alias("positive"),
                        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    ids = anchors.select("anchor_block", "anchor_ids").mapInArrow(
        _list_ids, "anchor_block long, place int, anchor_id long")
    return (found.join(pairs, ["anchor_block", "place", "positive"])
            .join(ids, ["anchor_block", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, value in zip(batch.column("anchor_block"), batch.column("anchor_ids")):
            ids = np.frombuffer(value.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), block.as_py())), pa.array(np.arange(len(ids), dtype=np.int32)),
                 pa.array(ids)], ["anchor_block", "place", "anchor_id"])
