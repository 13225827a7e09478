"""Nearest neighbours by cosine over a grid of vector blocks.

Vectors are packed into blocks, and every block of queries meets every block of candidates in a
join on the candidate block. A cell multiplies unit vectors rounded to 8-bit integers, which
gives each similarity with a proven error bound. Only pairs that could still be among the
best are computed again in double precision, so the result is exact. Each cell passes on its
few best per query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored

BLOCK = 4096
_FIELDS = "block long, size int, rows binary, ids binary, vectors binary, asked binary"


def _packed(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), BLOCK):
        part = slice(i, i + BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(rows[i])]), pa.array([vectors.shape[1]], pa.int32()),
             *(pa.array([x[part].tobytes()], pa.binary()) for x in (rows, ids, vectors, asked))],
            ["block", "size", "rows", "ids", "vectors", "asked"])


def vector_blocks(vectors: DataFrame, is_query: Column, vector: str) -> DataFrame:
    """Blocks of up to 4096 usable vectors of equal length; others are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes[sizes > 0]):
                chosen = np.flatnonzero(sizes == size)
                table = flat[bounds[chosen][:, None] + np.arange(size)]
                usable = np.isfinite(table).all(axis=1) & table.any(axis=1)
                chosen = chosen[usable]
                yield from _packed(batch.column("row").to_numpy()[chosen],
                                   batch.column("vec_id").to_numpy()[chosen], table[usable],
                                   batch.column("asked").to_numpy(zero_copy_only=False)[chosen])

    numbered = vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id",
                              F.coalesce(is_query, F.lit(False)).alias("asked"),
                              F.col(vector).cast("array<double>").alias("vector"))
    return stored(numbered.where("vec_id is not null and vector is not null")
                  .mapInArrow(pack, _FIELDS), "vector-blocks")


def _unpack(binary: pa.Scalar, size: int = 0) -> np.ndarray:
    values = np.frombuffer(binary.as_buffer(), dtype=np.float64 if size else np.int64)
    return values.reshape(-1, size) if size else values


def query_blocks(blocks: DataFrame) -> DataFrame:
    """The queries among the vectors of all blocks, packed into blocks as full as those.

    Every block of queries meets all candidates, so few full ones move the fewest candidates.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = np.frombuffer(batch.column("asked")[i].as_buffer(), dtype=bool)
                yield from _packed(
                    *(_unpack(batch.column(c)[i])[asked] for c in ("rows", "ids")),
                    _unpack(batch.column("vectors")[i], batch.column("size")[i].as_py())[asked],
                    asked[asked])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, ...]]] = {}

        def block(size: int) -> Iterator[pa.RecordBatch]:
            rows, ids, vectors = (np.concatenate(x) for x in zip(*held.pop(size)))
            return _packed(rows, ids, vectors, np.ones(len(rows), dtype=bool))

        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                part = (_unpack(batch.column("rows")[i]), _unpack(batch.column("ids")[i]),
                        _unpack(batch.column("vectors")[i], size))
                if size in held and sum(len(x[0]) for x in held[size]) + len(part[0]) > BLOCK:
                    yield from block(size)
                held.setdefault(size, []).append(part)
        for size in list(held):
            yield from block(size)

    parts = stored(blocks.mapInArrow(ask, _FIELDS), "query-parts")
    total = parts.agg(F.sum(F.octet_length("rows"))).first()[0] or 0
    return parts.repartition(total // (8 * BLOCK) + 1, "block").mapInArrow(fill, _FIELDS)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit form and its scale, and the length of the rounding error."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / largest
    unit /= np.sqrt((unit**2).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return unit, whole, scale, np.sqrt(((unit - whole * scale)**2).sum(axis=1)) + 1e-9


def nearest(vectors: DataFrame, is_query: Column, count: int = 5,
            vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows of every query: (query_id, rank, vec_id, score).

    Queries are the rows of ``vectors(vec_id, ...)`` for which ``is_query`` holds on
    ``vec_id``. Ties go to the smaller id. Vectors that are null, zero, or hold null or
    non-finite values take no part, nor do rows without an id; only vectors of equal length
    are compared. A row is no neighbour of itself, but a repeated row is one of its copy.
    """
    blocks = vector_blocks(vectors, is_query, vector)

    queries = query_blocks(blocks).select(
        "size", F.col("block").alias("query_block"), F.col("rows").alias("query_rows"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    cells = queries.join(blocks.select("block", "size"), "size").drop("size")
    grid = cells.join(blocks.drop("asked"), "block").repartition("block", "query_block")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                q_rows, q_ids, rows, ids = (_unpack(batch.column(c)[i]) for c in (
                    "query_rows", "query_ids", "rows", "ids"))
                q, q8, q_scale, q_error = _rounded(_unpack(batch.column("query_vectors")[i], size))
                c, c8, c_scale, c_error = _rounded(_unpack(batch.column("vectors")[i], size))
                found = [np.zeros((0, 2), dtype=np.int64)], [np.zeros(0)]
                c8 = c8.astype(np.float64 if size > 1000 else np.float32).T
                for a in range(0, len(q), 256):
                    part = slice(a, a + 256)
                    # Products of whole numbers this small are exact in floating point.
                    about = (q8[part].astype(c8.dtype) @ c8) * (q_scale[part] * c_scale.T)
                    bound = q_error[part][:, None] * (1 + c_error) + c_error
                    own = q_rows[part][:, None] == rows
                    low = np.where(own, -np.inf, about - bound)
                    least = (np.partition(low, -count, axis=1)[:, -count][:, None]
                             if low.shape[1] > count else -np.inf)
                    at, other = np.nonzero((about + bound >= least) & ~own)
                    score = np.einsum("ij,ij->i", q[part][at], c[other])
                    order = np.lexsort((ids[other], -score, at))
                    at, other, score = at[order], other[order], score[order]
                    place = np.arange(len(at)) - np.searchsorted(at, at)
                    kept = place < count
                    found[0].append(np.stack([at[kept] + a, other[kept]], axis=1))
                    found[1].append(score[kept])
                pairs = np.concatenate(found[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_rows[pairs[:, 0]]), pa.array(q_ids[pairs[:, 0]]),
                     pa.array(ids[pairs[:, 1]]), pa.array(np.concatenate(found[1]))],
                    ["query_row", "query_id", "vec_id", "score"])

    best = grid.mapInArrow(multiply, "query_row long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
