"""Code length of texts under a byte model learned from a corpus by context-tree weighting.

Every byte is coded as eight binary decisions. For each decision, a tree over the preceding bytes
holds Krichevsky-Trofimov estimates at all depths, and each node weighs its own estimate
against its children by how well either codes the training texts. The tree is a set of tables
with a row per node, built depth by depth from all byte sequences, so it may grow with the corpus.

What a byte costs depends on it and its four predecessors only. It is therefore worked out once
per distinct sequence; tasks hold the costs of frequent sequences and those of others are joined.

A unigram model over words, with additive smoothing, comes along as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored
from lakeledger.llm.textblocks import (
    TextBlock,
    find_words,
    lower_ascii,
    segment_sums,
    span_hashes,
    text_blocks,
)

DEPTH = 4
#: Byte sequences whose costs every task holds; those of rarer ones are joined.
COMMON_SEQUENCES = 2_000_000
#: Words whose counts every task holds; those of rarer words are joined.
COMMON_WORDS = 500_000
END = 0
SMOOTHING = 0.1
_SCAN_BYTES = 1 << 20


def byte_sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its four predecessors as one number, and every text's bounds.

    A text starts after zero bytes and ends with one, which is coded too.
    """
    sizes = np.diff(block.offsets)
    padded = np.zeros(len(block.data) + DEPTH * (block.rows + 1), dtype=np.uint64)
    shift = DEPTH * np.repeat(np.arange(1, block.rows + 1), sizes)
    padded[np.arange(len(block.data)) + shift] = block.data
    codes = padded[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        codes |= padded[DEPTH - back:len(padded) - back] << np.uint64(8 * back)
    bounds = block.offsets + np.arange(block.rows + 1)
    first = np.repeat(block.offsets[:-1] + DEPTH * np.arange(block.rows) - bounds[:-1], sizes + 1)
    return codes[np.arange(bounds[-1]) + first], bounds


def _log_gamma(x: Column) -> Column:
    """Stirling's series after moving the argument up by eight."""
    low = x
    for i in range(1, 8):
        low = low * (x + i)
    y = x + 8
    return ((y - 0.5) * F.log(y) - y + 0.5 * float(np.log(2 * np.pi)) + 1 / (12 * y)
            - 1 / (360 * y * y * y) - F.log(low))


def _bits(sequences: DataFrame) -> DataFrame:
    """Eight rows per sequence: bits ``known`` of its last byte, the node they lead to, the next."""
    return sequences.withColumn("known", F.explode(F.expr("sequence(0, 7)"))).withColumns({
        "key": F.expr("shiftright(code, 8 - known)"),
        "bit": F.expr("shiftright(code, 7 - known) & 1")})


def _shorter(depth: int) -> Column:
    """Key of a node's counterpart whose context has ``depth`` bytes."""
    return F.expr(f"key & (shiftleft(1L, {8 * depth} + known) - 1)")


def sequence_costs(sequences: DataFrame) -> DataFrame:
    """Log10 probability of each sequence's last byte after the others: (code, cost).

    ``sequences`` holds distinct codes with their count ``n`` in the training texts, including
    those to be judged that never occur there (0). Such nodes take the estimate of the longest
    context that was met; if none was, a bit has one half.
    """
    levels: list[DataFrame] = []
    counted = _bits(sequences).groupBy("known", "key").agg(
        F.sum(F.expr("n * (1 - bit)")).alias("zeros"), F.sum(F.expr("n * bit")).alias("ones"))
    for depth in range(DEPTH, -1, -1):
        if levels:
            counted = levels[0].groupBy("known", _shorter(depth).alias("key")).agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
                F.sum("both").alias("below"))
        zeros, ones = F.col("zeros").cast("double"), F.col("ones").cast("double")
        nodes = counted.withColumn("own", _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
                                   - float(np.log(np.pi)) - _log_gamma(zeros + ones + 1))
        nodes = nodes.withColumn("both", F.col("own") if not levels else F.expr(
            "greatest(own, below) + log1p(exp(-abs(own - below))) - ln(2)"))
        levels.insert(0, stored(nodes.select(
            "known", "key", "zeros", "ones", "both",
            ((ones + 0.5) / (zeros + ones + 1)).alias("one"),
            F.expr("exp(least(own - ln(2) - both, 0))").alias("stop")), "context-nodes"))
    # Node tables are small as files but not in memory, hence no join may broadcast them.
    # The estimates of all contexts up to a node sum to base + rest * (what longer ones say).
    above = None
    for depth, nodes in enumerate(levels):
        if above is None:
            placed = nodes.selectExpr("*", "0D as base", "1D as rest", "0.5D as shorter")
        else:
            placed = nodes.withColumn("parent", _shorter(depth - 1)).join(
                above.hint("merge"), ["known", "parent"])
        above = placed.selectExpr(
            "known", "key as parent", "base + rest * stop * one as base",
            "rest * (1 - stop) as rest",
            "if(zeros + ones > 0, base + rest * one, shorter) as shorter")
    chance = above.selectExpr("known", "parent as key", "shorter as chance")
    return stored(_bits(sequences.select("code")).join(
        chance.hint("merge"), ["known", "key"]).groupBy("code").agg(
        F.sum(F.expr("log10(if(bit = 1, chance, 1 - chance))")).alias("cost")), "sequence-costs")


def _counted(texts: DataFrame, with_words: bool) -> DataFrame:
    """Counts of byte sequences, and of words if asked for, over all texts: (kind, code, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"bytes": [], "word": []}
            for block in text_blocks(batch.column("text"), _SCAN_BYTES):
                parts["bytes"].append(np.unique(byte_sequences(block)[0], return_counts=True))
                if not with_words:
                    continue
                words = find_words(block.data, block.offsets)
                hashes = span_hashes(lower_ascii(block.data), words.starts, words.ends)
                parts["word"].append(np.unique(hashes.view(np.int64), return_counts=True))
            if with_words:
                parts["word"].append((np.array([END]), np.array([batch.num_rows])))
            for kind, pieces in parts.items():
                if not pieces:
                    continue
                codes, place = np.unique(np.concatenate([p[0] for p in pieces]).astype(np.int64),
                                         return_inverse=True)
                n = np.bincount(place, weights=np.concatenate([p[1] for p in pieces]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(codes)), pa.array(codes), pa.array(n.astype(np.int64))],
                    ["kind", "code", "n"])

    return stored(texts.select("text").mapInArrow(count, "kind string, code long, n long")
                  .groupBy("kind", "code").agg(F.sum("n").alias("n")), "corpus-counts")


def _frequent(rows: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``: as many as ``most`` allows without parting similar counts."""
    level = F.floor(F.log2("n") * 8)
    least = None
    for size in rows.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(
            F.desc("level")).collect():
        most -= size["rows"]
        if most < 0:
            break
        least = size["level"]
    return rows.where(F.lit(False) if least is None else level >= least)


def _arrays(rows: DataFrame, value: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("code", value).toArrow()
    codes, values = table["code"].to_numpy().astype(kind), table[value].to_numpy()
    order = np.argsort(codes)
    return codes[order], values[order].astype(np.float64)


def _look_up(codes: np.ndarray, table: np.ndarray, values: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Which codes the sorted table holds, and their values (0 for others)."""
    if not len(table):
        return np.zeros(len(codes), dtype=bool), np.zeros(len(codes))
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    held = table[at] == codes
    return held, np.where(held, values[at], 0.0)


def score_language(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log probabilities of all ``documents`` under models of the ``training`` texts.

    One row per document: doc_id, n_tokens (words and one end), n_known (those met in
    training), train_tokens, base_score (log10 under the word model), score (log10 under the
    context tree) and bits_per_byte. Null texts count as empty. Without training texts the
    tree gives each bit one half.
    """
    counts = _counted(training, with_words=True)
    words = counts.where("kind = 'word'")
    trained = counts.where("kind = 'bytes'").select("code", "n")
    wanted = _counted(documents, with_words=False).select("code", F.col("n").alias("uses"))
    sequences = stored(trained.join(wanted, "code", "full").select(
        "code", F.coalesce("n", F.lit(0)).alias("n"), "uses"), "sequences")
    costs = sequence_costs(sequences.select("code", "n")).hint("merge")
    usual, cost = _arrays(_frequent(sequences.where("uses > 0").select(
        "code", F.col("uses").alias("n")), COMMON_SEQUENCES).join(costs, "code"), "cost", np.uint64)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common, often = _arrays(_frequent(words, COMMON_WORDS), "n", np.int64)
    gains = np.log10(often + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results: list[tuple[np.ndarray, ...]] = []
            rare: list[np.ndarray] = []
            unusual: list[np.ndarray] = []
            for block in text_blocks(batch.column("text"), _SCAN_BYTES):
                codes, bounds = byte_sequences(block)
                short, place = np.unique(codes, return_inverse=True)
                held, chance = (x[place] for x in _look_up(short, usual, cost))
                unusual += [codes[a:b][~held[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
                found = find_words(block.data, block.offsets)
                hashes = span_hashes(lower_ascii(block.data), found.starts,
                                     found.ends).view(np.int64)
                known, gain = _look_up(hashes, common, gains)
                results.append((np.diff(found.bounds) + 1, segment_sums(known, found.bounds),
                                segment_sums(gain, found.bounds), segment_sums(chance, bounds),
                                np.diff(block.offsets)))
                rare += [hashes[a:b][~known[a:b]]
                         for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            columns = [np.concatenate(c) for c in zip(*results)] if results else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"),
                 *(pa.array(c, k) for c, k in zip(columns, (
                     pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))),
                 pa.array(rare, pa.list_(pa.int64())),
                 pa.array([u.view(np.int64) for u in unusual], pa.list_(pa.int64()))],
                ["row", "doc_id", "n_tokens", "known", "gain", "held", "n_bytes", "rare",
                 "unusual"])

    scored = stored(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, gain double, held double, "
               "n_bytes long, rare array<long>, unusual array<long>"), "language-scores")
    others = (scored.select("row", F.explode("unusual").alias("code")).join(costs, "code")
              .groupBy("row").agg(F.sum("cost").alias("other_cost")))
    met = (scored.select("row", F.explode("rare").alias("code")).join(words, "code")
           .groupBy("row").agg(F.count("*").alias("more"),
                               F.sum(F.log10(F.col("n") + SMOOTHING)).alias("more_gain")))
    ends = words.where(f"code = {END}").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    more = F.coalesce("more", F.lit(0))
    unknown = F.size("rare") - more
    base = (F.col("gain") + F.coalesce("more_gain", F.lit(0.0))
            + unknown * float(np.log10(SMOOTHING)) + float(np.log10(ends + SMOOTHING))
            - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1))))
    scored = scored.join(met, "row", "left").join(others, "row", "left").withColumn(
        "score", F.col("held") + F.coalesce("other_cost", F.lit(0.0)))
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + more + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (F.col("score") * float(-np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
