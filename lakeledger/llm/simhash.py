"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; two documents are linked when few bits differ. Distances between
unrelated fingerprints crowd around 32, where a vantage-point tree over a whole collection
can prune nothing. The fingerprints are therefore dealt into shards that agree on two of six
bit ranges (fingerprints at most four bits apart always agree on two). An oversized shard is
split further by distance from vantage points, into rings that overlap by the search radius.
Within a shard a vantage-point tree finds the pairs, pruning by the triangle inequality.
Each shard reports a spanning forest of its links, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.groups import whole_groups
from lakeledger.llm.stored import stored
from lakeledger.llm.textblocks import extended
from lakeledger.operators.graph import edge_components
from lakeledger.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LEAF = 64
#: Fingerprints in a shard beyond which it is split by distance from vantage points.
SHARD_LIMIT = 50_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of word shingles, repeats included; zero for a text without words."""
    tokens = (text or "").encode().translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32), len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(tokens) - words + 1)
    spans = zip(starts[:count].tolist(), ends[len(tokens) - count:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, (joined[a:b] for a, b in spans),
                             repeat(HASH_SEED)), dtype="<u8", count=count)
    ones = np.zeros(64)
    for i in range(0, count, 4096):
        part = hashes[i:i + 4096]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.ones(len(part), dtype=np.float32) @ bits.astype(np.float32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


_LOWER = bytes(range(256)).lower()


def with_fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every input row with its ``fingerprint`` (a signed 64-bit number) appended."""
    kept = documents.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), words) for x in batch.column("text")),
                                 dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))],
                                             [*batch.schema.names, "fingerprint"])

    return kept.mapInArrow(add, extended(kept, "fingerprint long"))


def tree_pairs(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of distinct 64-bit points at most ``radius`` bits apart."""
    stack = [(np.arange(len(points)), np.arange(len(points)))]
    while stack:
        members, seekers = stack.pop()
        if not len(members) or not len(seekers):
            continue
        if len(members) <= LEAF:
            for i in range(0, len(seekers), 4096):
                part = seekers[i:i + 4096]
                near = np.bitwise_count(points[part][:, None] ^ points[members]) <= radius
                a, b = np.nonzero(near)
                yield part[a], members[b]
            continue
        vantage = members[len(members) // 2]
        to_members = np.bitwise_count(points[members] ^ points[vantage])
        to_seekers = np.bitwise_count(points[seekers] ^ points[vantage]).astype(np.int64)
        split = int(np.median(to_members))
        inner = to_members <= split
        if inner.all():
            split -= 1
            inner = to_members <= split
        if not inner.any() or inner.all():   # all at one distance: no radius divides them
            half = len(members) // 2
            stack += [(members[:half], seekers), (members[half:], seekers)]
            continue
        stack += [(members[inner], seekers[to_seekers <= split + radius]),
                  (members[~inner], seekers[to_seekers > split - radius])]


def forest(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same points as all pairs within ``radius`` do."""
    parent = np.arange(len(points))

    def merge(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(parent, a, b)
            while not np.array_equal(parent, up := parent[parent]):
                parent[:] = up

    for a, b in tree_pairs(points, radius):
        merge(a[a != b], b[a != b])
    linked = np.flatnonzero(parent != np.arange(len(points)))
    return points[linked], points[parent[linked]]


def near_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius``."""
    ranges = [range(i * 64 // (radius + 2), (i + 1) * 64 // (radius + 2))
              for i in range(radius + 2)]
    masks = [sum(1 << bit for part in pair for bit in part) for pair in combinations(ranges, 2)]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    dealt = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*[
                 F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])))
             .select("fingerprint", F.xxhash64("pos", "col").alias("shard")))
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.min("fingerprint").alias("low"),
                                       F.max("fingerprint").alias("high"))
    sized = dealt.join(sizes.where("n > 1"), "shard")

    def rings(vantage: str) -> F.Column:
        ring = (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col(vantage)))
                / (radius + 1)).cast("int")
        return F.when(F.col("n") > SHARD_LIMIT, F.array(ring, ring - 1)).otherwise(
            F.array(F.lit(0)))

    spread = (sized.withColumn("r", F.explode(rings("low")))
              .withColumn("q", F.explode(rings("high")))
              .select("fingerprint", F.xxhash64("shard", "r", "q").alias("shard")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard = table["shard"].to_numpy()
            points = table["fingerprint"].to_numpy().view(np.uint64)
            cuts = np.concatenate([[0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]])
            sizes = np.diff(cuts)
            two = cuts[:-1][sizes == 2]
            near = two[np.bitwise_count(points[two] ^ points[two + 1]) <= radius]
            found = [(points[near], points[near + 1])]
            found += [forest(points[a:a + n], radius)
                      for a, n in zip(cuts[:-1], sizes) if n > 2]
            src, dst = (np.concatenate(x).view(np.int64) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return (spread.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(link, "src long, dst long").distinct())


def _classes(printed: DataFrame, radius: int) -> DataFrame:
    """Component and its smallest document id for every fingerprint."""
    smallest = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).checkpoint()
    groups = edge_components(near_links(smallest, radius)).select(
        F.col("vertex").alias("fingerprint"), "component")
    grouped = smallest.join(groups, "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    return grouped.join(ids, "component").select("fingerprint", "component_id", "component")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: (doc_id, fingerprint, component_id, component), a row per document.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable over links of at
    most ``radius`` differing bits, itself included; it is null if none of them has an id.
    ``component`` is the smallest fingerprint among them and never null. Null and empty texts
    share fingerprint zero and are linked like any others.
    """
    checkpoint_root(documents.sparkSession)
    printed = with_fingerprints(documents.select("doc_id", "text"), words).drop("text").checkpoint()
    return printed.join(_classes(printed, radius), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "component")


def one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS,
                  radius: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id (nulls last).

    The documents are written once with a row number, so groups are formed without their
    texts, and of rows with equal ids exactly one stays.
    """
    rows = stored(with_fingerprints(documents.withColumn(
        "row_in_table", F.monotonically_increasing_id()), words), "fingerprints")
    printed = rows.select("fingerprint", "doc_id", "row_in_table")
    first = (printed.join(_classes(printed, radius), "fingerprint").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_in_table")).alias("kept"))
             .select("kept.row_in_table"))
    return rows.join(first, "row_in_table", "left_semi").select(*documents.columns)
