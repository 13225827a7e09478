"""Remove byte strings that occur more than once in a collection of texts.

Every string of a given length, by default 400 bytes, that also starts anywhere else, in the same or another text, is
found exactly. The search has three steps:

1. Each string is assigned to an anchor inside it: the place of the smallest hashed 8-byte
   word in its first part (256 of 400 bytes). Equal strings have their anchors at equal places, so only
   texts around anchors with equal content need comparing. One anchor serves about 128
   neighbouring strings.
2. Anchors whose surroundings are unique, or equal in full, are settled by counting.
3. The others go through a column-wise construction over many texts at once: the strings around
   equal anchors are aligned, and each round inserts one symbol per string, from the last to
   the first, into the collection's Burrows-Wheeler order while updating the common prefixes
   of neighbours. Columns lie in a sequential temporary file, so a task holds one at a time.
   Strings whose neighbours share the full length are repeated.

Anchors with very many different surroundings are counted string by string instead of being
gathered in one task. What neighbouring strings have in common is counted first, so that only
surroundings that agree in nearly a whole string are taken apart.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.groups import whole_groups
from lakeledger.llm.stored import stored
from lakeledger.llm.textblocks import TextBlock, extended, mix, text_blocks

LENGTH = 400
_PLACE_BITS = np.uint64(28)
#: Different surroundings of one anchor content that one task compares at most.
GROUP_LIMIT = 20_000

#: Neighbouring strings of a crowded anchor that are judged together by what they have in common.
STRINGS_TOGETHER = 32

#: Columns added for a while to the user's own.
KEY, SPANS = "_repeats_key", "_repeats_spans"

ANCHOR_FIELDS = ("text_key long, core long, around long, at array<int>, first int, last int, "
                 "n long")


def window(length: int) -> int:
    """Places at the start of a string where its anchor can be, as many as leave it 33 bytes.

    This is a power of two; the more places, the fewer anchors there are.
    """
    return 1 << ((length - 32).bit_length() - 1)


def core_size(length: int) -> int:
    """Bytes from the anchor on that every string of the anchor contains."""
    return length - window(length) + 1


def find_anchors(block: TextBlock, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Row, place, and first and last string start of every anchor in a block.

    Starts are byte positions in the block, as is the place.
    """
    none = (np.zeros(0, dtype=np.int64),) * 4
    sizes = np.diff(block.offsets)
    if not (sizes >= length).any():
        return none
    data = np.concatenate([block.data, np.zeros(8, dtype=np.uint8)])
    words = np.empty(len(block.data), dtype=np.uint64)
    for shift in range(8):
        part = np.frombuffer(data.data, dtype="<u8", offset=shift,
                             count=(len(data) - shift) // 8)
        words[shift::8] = part[:len(words[shift::8])]
    ranked = mix(words)
    ranked &= ~np.uint64((1 << int(_PLACE_BITS)) - 1)
    ranked |= np.arange(len(ranked), dtype=np.uint64)
    width = 1
    while width < window(length):
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    rows = np.flatnonzero(sizes >= length)
    counts = sizes[rows] - length + 1
    row = np.repeat(rows, counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - block.offsets[rows],
                                            counts)
    place = (ranked[start] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate(
        [[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])]))
    closes = np.append(opens[1:], len(row)) - 1
    return row[opens], place[opens], start[opens], start[closes]


def anchors(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Anchors of ``texts(text_key, text)``: hashes of the common core and of everything around.

    ``first`` and ``last`` are how many bytes before the anchor its strings start. Surroundings that
    a text repeats, such as one line over and over, make one row with all places in ``at``. Equal
    texts of a batch are scanned once; ``n`` counts the places in all of them.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, core = xxhash.xxh3_64_intdigest, core_size(length)
        for batch in batches:
            keys, rows, copies = np.unique(batch.column("text_key").to_numpy(),
                                           return_index=True, return_counts=True)
            for block in text_blocks(batch.column("text").take(pa.array(rows))):
                row, place, first, last = find_anchors(block, length)
                raw = block.data.tobytes()
                cores = np.array([digest(raw[p:p + core]) for p in place.tolist()], dtype=np.uint64)
                around = np.array([digest(raw[a:b]) for a, b in
                                   zip(first.tolist(), (last + length).tolist())], dtype=np.uint64)
                order = np.lexsort((place, around, cores, row))
                row, place, first, last, cores, around = (
                    x[order] for x in (row, place, first, last, cores, around))
                opens = np.flatnonzero(np.concatenate([np.ones(min(1, len(row)), dtype=bool), (
                    (row[1:] != row[:-1]) | (cores[1:] != cores[:-1])
                    | (around[1:] != around[:-1]))]))
                cuts = np.append(opens, len(row))
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[block.first + row[opens]]),
                    pa.array(cores[opens].view(np.int64)),
                    pa.array(around[opens].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(
                        (place - block.offsets[row]).astype(np.int32))),
                    pa.array((place - first)[opens].astype(np.int32)),
                    pa.array((place - last)[opens].astype(np.int32)),
                    pa.array(copies[block.first + row[opens]] * np.diff(cuts)),
                ], ["text_key", "core", "around", "at", "first", "last", "n"])

    return texts.mapInArrow(scan, ANCHOR_FIELDS)


def insert_column(order: np.ndarray, common: np.ndarray, symbols: np.ndarray,
                  gain: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Put one more symbol before every string: new order, new common prefixes.

    ``order`` sorts the strings so far and ``common[i]`` is the prefix that neighbours ``i - 1``
    and ``i`` share. Strings with equal new symbols keep their order; what they share is the
    smallest value between their old places, plus ``gain``.
    """
    column = symbols[order]
    moved = np.argsort(column, kind="stable")
    same = np.flatnonzero(column[moved[1:]] == column[moved[:-1]]) + 1
    begin, end = moved[same - 1] + 1, moved[same]
    least = common[end]
    far = np.flatnonzero(begin < end)
    if len(far):
        edges = np.stack([begin[far], end[far] + 1], axis=1).ravel()
        least[far] = np.minimum.reduceat(np.append(common, 0), edges)[::2]
    updated = np.zeros_like(common)
    updated[same] = least + gain
    return order[moved], updated


def repeated_starts(core: np.ndarray, first: np.ndarray, last: np.ndarray,
                    around: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For strings around anchors: which of the starts up to a window before it are repeated."""
    count, reach, inner = len(core), window(length), core_size(length)
    width = reach - 1 + length
    with tempfile.TemporaryFile() as columns:
        rows = np.zeros((count, width), dtype=np.uint8)
        for i, (content, before) in enumerate(zip(around, first)):
            rows[i, reach - 1 - before:reach - 1 - before + len(content)] = np.frombuffer(
                content, dtype=np.uint8)
        np.ascontiguousarray(rows.T[::-1]).tofile(columns)
        del rows
        columns.seek(0)
        order, common = np.arange(count), np.zeros(count, dtype=np.int32)

        def next_column() -> np.ndarray:
            return np.frombuffer(columns.read(count), dtype=np.uint8)

        for _ in range(length - inner):
            order, common = insert_column(order, common, next_column())
        groups = np.unique(core, return_inverse=True)[1]
        order, common = insert_column(order, common, groups, inner)
        columns.seek(inner * count, 1)
        found = np.zeros((count, reach), dtype=bool)
        for before in range(reach):
            if before:
                order, common = insert_column(order, common, next_column())
            if not (common >= length).any():
                continue
            same = np.cumsum(common < length) - 1
            owned = ((last <= before) & (before <= first))[order]
            several = np.bincount(same, weights=owned)[same] >= 2
            found[order[several & owned], before] = True
    return found


def _runs(found: np.ndarray) -> list[list[int]]:
    """Each row's runs of true values as a flat list: begin, end, begin, end, ..."""
    padded = np.zeros((len(found), found.shape[1] + 2), dtype=np.int8)
    padded[:, 1:-1] = found
    row, edge = np.nonzero(np.diff(padded, axis=1))
    edge[1::2] -= 1
    cuts = np.searchsorted(row, np.arange(len(found) + 1))
    return [edge[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]


def candidate_strings(surroundings: DataFrame, length: int = LENGTH) -> DataFrame:
    """Strings that may be repeated: (core, text_key, at, n, before, string), the last one hashed.

    Strings that start up to ``STRINGS_TOGETHER`` places apart have all but that many bytes in common.
    Surroundings that share those bytes with no others hold no repeated string there and give no rows.
    """
    near = STRINGS_TOGETHER if length > 2 * STRINGS_TOGETHER else 1
    common = F.substring("content", F.expr(f"cast(first - part * {near} + 1 as int)"), F.lit(length - near + 1))
    parts = (surroundings.select("core", "around", "n", "first", "content", F.explode(
        F.sequence(F.expr(f"last div {near}"), F.expr(f"first div {near}"))).alias("part"))
        .select("core", "around", "n", "part", F.xxhash64(common).alias("common")))
    shared = (parts.groupBy("core", "part", "common").agg(F.sum("n").alias("m"), F.min("n").alias("least"))
              .where("m > 1 and least = 1").select("core", "part", "common"))
    wanted = (parts.join(shared, ["core", "part", "common"], "left_semi")
              .groupBy("core", "around").agg(F.collect_list("part").alias("parts")))
    places = F.flatten(F.transform("parts", lambda part: F.sequence(
        F.greatest(F.col("last").cast("long"), part * near),
        F.least(F.col("first").cast("long"), part * near + near - 1))))
    string = F.substring("content", F.expr("cast(first - before + 1 as int)"), F.lit(length))
    return (surroundings.join(wanted, ["core", "around"])
            .select("core", "text_key", "at", "n", "first", "content", F.explode(places).alias("before"))
            .select("core", "text_key", "at", "n", F.col("before").cast("int").alias("before"),
                    F.xxhash64(string).alias("string")))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of repeated strings per text: (text_key, spans), spans being a flat int array.

    ``spans`` holds begin, end pairs: the first and the last byte position at which a repeated
    string starts, counted from the start of the text.
    """
    found = stored(anchors(texts, length), "anchors")
    cores = found.groupBy("core").agg(F.sum("n").alias("n"), F.min("around").alias("low"),
                                      F.max("around").alias("high")).where("n > 1")
    shared = found.join(cores.select("core", (F.col("low") == F.col("high")).alias("equal")),
                        "core")
    shared = stored(shared, "shared-anchors")
    mixed = shared.where("not equal")
    around = stored(mixed.groupBy("core", "around").agg(
        F.sum("n").alias("n"), F.min(F.struct(
            "text_key", F.col("at")[0].alias("at"), "first", "last")).alias("one")),
        "different-surroundings")
    # Surroundings that occur again are repeated as a whole; the others stand at one known place.
    again = mixed.join(around.where("n > 1").select("core", "around"), ["core", "around"], "semi")
    whole = (shared.where("equal").select("text_key", "at", "first", "last")
             .unionByName(again.select("text_key", "at", "first", "last")).distinct()
             .select("text_key", F.flatten(F.transform("at", lambda at: F.array(
                 at - F.col("last"), at - F.col("first")))).alias("spans")))

    by_text = around.select("core", "around", "n", "one.*").groupBy("text_key").agg(F.collect_list(
        F.struct("core", "around", "n", "at", "first", "last")).alias("wanted"))
    start = F.expr("cast(w.at - w.first + 1 as int)")
    size = F.expr(f"cast(w.first - w.last + {length} as int)")
    cut = stored(texts.select("text_key", F.encode("text", "UTF-8").alias("bytes"))
           .join(by_text, "text_key").select("text_key", "bytes", F.explode("wanted").alias("w"))
           .select("text_key", "w.*", F.substring("bytes", start, size).alias("content"))
           .dropDuplicates(["core", "around"]), "surroundings")
    crowded = cut.groupBy("core").agg(F.count("*").alias("rows")).where(f"rows > {GROUP_LIMIT}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "core", GROUP_LIMIT):
            marks = repeated_starts(table["core"].to_numpy(), table["first"].to_numpy(),
                                    table["last"].to_numpy(), table["content"].to_pylist(), length)
            found = np.flatnonzero((table["n"].to_numpy() == 1) & marks.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["text_key"].to_numpy()[found]),
                 pa.array(table["at"].to_numpy()[found]),
                 pa.array(_runs(marks[found]), pa.list_(pa.int32()))], ["text_key", "at", "runs"])

    compared = (cut.join(crowded, "core", "left_anti").repartition("core")
                .sortWithinPartitions("core")
                .mapInArrow(compare, "text_key long, at int, runs array<int>"))
    strings = stored(candidate_strings(cut.join(crowded, "core", "left_semi"), length), "strings")
    often = strings.groupBy("core", "before", "string").agg(F.sum("n").alias("m")).where("m > 1")
    counted = (strings.where("n = 1").join(often, ["core", "before", "string"], "semi")
               .groupBy("text_key", "at")
               .agg(F.flatten(F.collect_list(F.array("before", "before"))).alias("runs")))
    spans = F.transform("runs", lambda before: F.col("at") - before)
    single = compared.unionByName(counted).select("text_key", spans.alias("spans"))
    return (whole.unionByName(single).groupBy("text_key")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def cut_text(raw: bytes, spans: np.ndarray, length: int = LENGTH
             ) -> tuple[bytes, list[tuple[int, int]]]:
    """Remaining bytes, and the maximal removed runs, after cutting all repeated strings."""
    pairs = np.sort(spans.reshape(-1, 2), axis=1)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    ends = np.maximum.accumulate(pairs[:, 1] + length)
    opens = np.concatenate([[True], pairs[1:, 0] > ends[:-1]])
    begins = pairs[opens, 0]
    ends = ends[np.append(np.flatnonzero(opens)[1:], len(pairs)) - 1]
    removed = list(zip(begins.tolist(), ends.tolist()))
    edges = [0, *(x for run in removed for x in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), removed


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every input row with the outcome of cutting strings that occur more than once.

    Strings have ``length`` bytes, which must be 40 or more.

    Appends ``kept`` (the remaining bytes), ``removed`` (the cut runs as byte spans) and
    ``kept_sha256``; columns of these names are replaced. Strings are judged on the input, so
    all copies go, the first included. A null text counts as empty; a text shorter than
    ``length`` stays whole. A cut can fall inside a character, so ``kept`` is binary.
    """
    named = documents.drop("kept", "removed", "kept_sha256")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    spans = repeated_spans(named.where(F.octet_length("text") >= length).select(
        key.alias("text_key"), "text"), length)
    joined = (named.withColumn(KEY, key).join(spans.toDF(KEY, SPANS), KEY, "left").drop(KEY))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, runs in zip(batch.column("text"), batch.column(SPANS)):
                raw = value.as_buffer().to_pybytes() if value.is_valid else b""
                left, gone = (raw, []) if not runs.is_valid else cut_text(
                    raw, runs.values.to_numpy(), length)
                kept.append(left)
                removed.append([{"start": a, "end": b} for a, b in gone])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            own = [c for c in batch.schema.names if c != SPANS]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(kept, pa.binary()),
                 pa.array(removed, kind),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())],
                [*own, "kept", "removed", "kept_sha256"])

    return joined.mapInArrow(cut, extended(
        named, "kept binary, removed array<struct<start:int,end:int>>, kept_sha256 string"))
