"""Find benchmark items that documents repeat, word for word or with small edits.

Texts are compared as sequences of words without case and punctuation. An item counts as
contained if some passage is within 20% of the item's words in edit distance.

In scripts without spaces each character counts as a word. Items of under five words have no
room for edits and are looked up by a hash of all their words; for the others:

1. Passages of every item's length are considered at every word, and texts that are shorter than
   an item by no more than the words it may lack as a whole. Those that share too few
   word pairs with items of that length to be within the distance are skipped; of
   neighbouring passages only the best placed go on.
2. A random walk embeds each passage and item: it repeats or advances along the words by coin
   flips that depend on the word, so nearby sequences soon walk in step again and edit
   distance becomes Hamming distance.
3. Sampled positions of the embeddings are hashed, in many repetitions, and joined. Samples that
   reach beyond the end of a walk say nothing and are left out. The number of repetitions is set so
   that at least 95% of passages with as many edits as allowed meet their item, up to 120 words.
4. Every pair that meets is verified by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.stored import stored
from lakeledger.llm.textblocks import (
    Words,
    find_words,
    lower_ascii,
    mix,
    rolling_hashes,
    span_hashes,
    text_blocks,
)
from lakeledger.session import checkpoint_root

MAX_EDITS = 0.2
#: Items of fewer words are found word for word only.
MIN_WORDS = 5
#: Random walks, and samples of positions drawn from each.
WALKS, SAMPLES, SAMPLED = 12, 6, 3
#: Bits per benchmark word pair, and bits at least, of the table that each task receives.
BITS_PER_PAIR, PAIR_BITS = 16, 1 << 23

#: Passages that a task remembers to have sent.
SENT_LIMIT = 500_000

WORD_BYTES = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
#: Characters that are words by themselves (1), as their scripts put no spaces between words, and
#: the punctuation of these scripts (2).
ALONE = np.zeros(1 << 21, dtype=np.uint8)
for _first, _last in ((0xE00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x2FDF), (0x3040, 0x312F),
                      (0x31A0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
                      (0x20000, 0x3FFFF), (0x3005, 0x3007)):
    ALONE[_first:_last + 1] = 1
for _first, _last in ((0x3000, 0x3004), (0x3008, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
                      (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    ALONE[_first:_last + 1] = 2


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, and single characters of scripts without spaces."""
    words = find_words(data, offsets, WORD_BYTES)
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead + 2 + (data[lead] >= 0xF0) < len(data)]
    first, second, third = (data[lead + i].astype(np.int64) & 63 for i in range(3))
    long = data[lead] >= 0xF0
    point = (first & 15) << 12 | second << 6 | third
    point[long] = ((first[long] & 7) << 18 | second[long] << 12 | third[long] << 6
                   | data[lead[long] + 3] & 63)
    kind = ALONE[point]
    if not kind.any():
        return words
    chosen = lead[kind > 0]
    cuts = np.setdiff1d(np.concatenate([chosen, chosen + 3 + long[kind > 0]]),
                        np.concatenate([words.starts, words.ends]))
    starts, ends = np.union1d(words.starts, cuts), np.union1d(words.ends, cuts)
    kept = ~np.isin(starts, lead[kind == 2])
    return Words(starts[kept], ends[kept], np.searchsorted(starts[kept], offsets))


def pair_codes(pairs: np.ndarray, size: int = 0) -> np.ndarray:
    """Codes of word pairs in the bit table; with ``size``, of pairs of items that long."""
    return mix(pairs + np.uint64(size))


def edits_allowed(words: int) -> int:
    return int(words * MAX_EDITS)


def pairs_needed(words: int) -> int:
    """Word pairs of an item that any passage within the allowed edits still holds."""
    return max(1, words - 1 - 2 * edits_allowed(words))


def word_codes(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each text's words, in order."""
    for block in text_blocks(column):
        words = split_words(block.data, block.offsets)
        codes = span_hashes(lower_ascii(block.data), words.starts, words.ends)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield codes[a:b]


def sketch(passages: list[np.ndarray]) -> np.ndarray:
    """Hashes of sampled positions of each passage's random walks, one row per passage.

    A hash is 0 if one of its positions lies beyond the end of the walk.
    """
    sizes = np.array([len(p) for p in passages])
    longest = int(sizes.max(initial=0))
    table = np.zeros((len(passages), longest + 1), dtype=np.uint64)
    for row, words in zip(table, passages):
        row[:len(words)] = words
    rows = np.arange(len(passages))
    keys = np.empty((len(passages), WALKS * SAMPLES), dtype=np.uint64)
    for walk in range(WALKS):
        at = np.zeros(len(passages), dtype=np.int64)
        # A walk advances at every other step on average.
        steps = np.zeros((2 * longest, len(passages)), dtype=np.uint64)
        for step in range(2 * longest):
            steps[step] = table[rows, at]
            coin = mix(steps[step] + np.uint64(walk * 1_000_003 + step)) & np.uint64(1)
            at = np.minimum(at + coin.astype(np.int64), sizes)
        for sample in range(SAMPLES):
            number = walk * SAMPLES + sample
            key = sizes.astype(np.uint64) + np.uint64(number << 32)
            inside = np.ones(len(passages), dtype=bool)
            for draw in range(SAMPLED):
                spot = mix(sizes.astype(np.uint64) * np.uint64(7919)
                           + np.uint64(number * SAMPLED + draw))
                spot = (spot % np.maximum(2 * sizes, 1).astype(np.uint64)).astype(np.int64)
                key = mix(key * np.uint64(31) + steps[spot, rows])
                inside &= steps[spot, rows] != 0
            keys[:, number] = np.where(inside, key, 0)
    return keys


def best_placed(hits: np.ndarray, size: int, ends: np.ndarray) -> np.ndarray:
    """Starts of passages of ``size`` words that hold enough known pairs, peaks only.

    ``hits`` tells which pairs of neighbouring words are known, and ``ends`` where the text of each
    word ends; passages do not cross texts.
    """
    sums = np.zeros(len(hits) + 1, dtype=np.int32)
    np.cumsum(hits, out=sums[1:])
    held = sums[size - 1:] - sums[:len(sums) - size + 1]
    held[np.arange(size, size + len(held)) > ends[:len(held)]] = -1
    left, right = np.append(-1, held[:-1]), np.append(held[1:], -1)
    return np.flatnonzero((held >= pairs_needed(size)) & (held >= left) & (held >= right))


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any run of ``text``, and where that run ends.

    Columns of the distance table are bit vectors, updated one word of text at a time.
    """
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    rises, falls, score = full, 0, len(item)
    best = (score, 0)
    for end, word in enumerate(text.tolist(), 1):
        equal = places.get(word, 0)
        upright = equal | falls
        level = (((equal & rises) + rises) ^ rises) | equal
        up = (falls | ~(level | rises)) & full
        down = rises & level
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = (down | ~(upright | up)) & full, up & upright
        best = min(best, (score, end))
    return best


def _codes(texts: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in texts], pa.binary())


def _items(benchmark: DataFrame) -> DataFrame:
    """Usable items: (item_id, item_words, item_keys, pairs)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list(word_codes(batch.column("text")))
            rows = [i for i, w in enumerate(words) if len(w) >= MIN_WORDS]
            short = [i for i, w in enumerate(words) if 0 < len(w) < MIN_WORDS]
            keys = sketch([words[i] for i in rows]).view(np.int64).tolist()
            keys += [rolling_hashes(words[i], len(words[i])).view(np.int64).tolist() for i in short]
            pairs = [np.concatenate([pair_codes(rolling_hashes(words[i], 2), size)
                                     for size in (0, len(words[i]))]) for i in rows]
            pairs += [pair_codes(rolling_hashes(words[i], len(words[i])), len(words[i]))
                      for i in short]
            rows += short
            words = [words[i] for i in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())), _codes(words),
                 pa.array(keys, pa.list_(pa.int64())),
                 pa.array([p.view(np.int64).tolist() for p in pairs], pa.list_(pa.int64()))],
                ["item_id", "item_words", "item_keys", "pairs"])

    return benchmark.select("item_id", "text").mapInArrow(
        encode, "item_id long, item_words binary, item_keys array<long>, pairs array<long>")


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found per text: (text_key, item_id, edits, first_word, item_size).

    ``text_key`` is ``xxhash64`` of the text. One row per text and item, for the closest
    passage. Texts and items that are null or have no words match nothing. What
    each task receives of the benchmark is a bit table, of two bytes per word pair, and its distinct
    lengths; items and passages meet in a join. Equal texts are compared once.
    """
    checkpoint_root(documents.sparkSession)
    items = _items(benchmark).checkpoint()
    pairs_held = items.agg(F.sum(F.size("pairs"))).first()[0] or 0
    bits = max(PAIR_BITS, 1 << (pairs_held * BITS_PER_PAIR).bit_length())
    slots = (items.select(F.explode("pairs").alias("pair"))
             .select(F.col("pair").bitwiseAND(F.lit(bits - 1)).alias("slot"))
             .distinct().toArrow()["slot"].to_numpy())
    known = np.zeros(bits, dtype=bool)
    known[slots] = True
    known = np.packbits(known)
    lengths = sorted(int(r[0]) for r in items.select(
        F.expr("octet_length(item_words) div 8")).distinct().toLocalIterator())
    short = [n for n in lengths if 0 < n < MIN_WORDS]
    sizes = [n for n in lengths if n >= MIN_WORDS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(known).view(bool)
        sent: set[int] = set()

        def listed(pairs: np.ndarray, size: int = 0) -> np.ndarray:
            return table[(pair_codes(pairs, size) & np.uint64(bits - 1)).astype(np.int64)]

        for batch in batches:
            if not lengths:
                return
            keys = batch.column("text_key").to_numpy()
            found, around = [], []
            for block in text_blocks(batch.column("text")):
                words = split_words(block.data, block.offsets)
                codes = span_hashes(lower_ascii(block.data), words.starts, words.ends)
                for size in short:
                    runs = rolling_hashes(codes, size)
                    at = np.flatnonzero(listed(runs, size))
                    text = np.searchsorted(words.bounds, at, side="right") - 1
                    at, text = (x[at + size <= words.bounds[text + 1]] for x in (at, text))
                    # The first of equal runs in a text is enough.
                    once = np.unique(runs[at] ^ mix(text.astype(np.uint64)), return_index=True)[1]
                    for start, row in zip(at[once].tolist(), text[once].tolist()):
                        found.append((keys[block.first + row], start - words.bounds[row], 0, size))
                        around.append(codes[start:start + size])
                if not sizes:
                    continue
                pairs = rolling_hashes(codes, 2)
                begins, lasts = words.bounds[:-1], words.bounds[1:]
                counts = lasts - begins
                ends = np.repeat(lasts, counts)
                text_of = np.repeat(np.arange(block.rows), counts)
                known_pairs = np.flatnonzero(listed(pairs))
                hits = np.zeros(len(pairs), dtype=bool)
                for size in sizes:
                    slack = edits_allowed(size)
                    hits[known_pairs] = listed(pairs[known_pairs], size)
                    if len(codes) >= size:
                        for start in best_placed(hits, size, ends).tolist():
                            text = text_of[start]
                            begin = max(begins[text], start - slack)
                            found.append((keys[block.first + text], begin - begins[text],
                                          start - begin, size))
                            around.append(codes[begin:min(lasts[text], start + size + slack)])
                    for text in np.flatnonzero((counts < size) & (counts >= size - slack)).tolist():
                        a, b = begins[text], lasts[text]
                        if hits[a:b - 1].sum() >= pairs_needed(size):
                            found.append((keys[block.first + text], 0, 0, size))
                            around.append(codes[a:b])
            if found:
                numbers = np.array(found, dtype=np.int64)
                words = [x.tobytes() for x in around]
                passage = [xxhash.xxh3_64_intdigest(w, seed=(start << 20) + size) - (1 << 63)
                           for w, (start, size) in zip(words, numbers[:, 2:].tolist())]
                # The words of a passage that many texts share are sent once per task.
                new = [not (p in sent or sent.add(p)) for p in passage]
                if len(sent) > SENT_LIMIT:
                    sent.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[:, 0]), pa.array(numbers[:, 1].astype(np.int32)),
                     pa.array(passage, pa.int64()), pa.array(numbers[:, 2].astype(np.int32)),
                     pa.array(numbers[:, 3].astype(np.int32)),
                     pa.array([w if n else None for w, n in zip(words, new)], pa.binary())],
                    ["text_key", "begin", "passage", "start", "size", "words"])

    keyed = (documents.select(F.xxhash64("text").alias("text_key"), "text").where("text is not null")
             .dropDuplicates(["text_key"]))
    places = stored(keyed.mapInArrow(scan, "text_key long, begin int, passage long, start int, "
                                           "size int, words binary"), "passages")
    passages = stored(places.where("words is not null").select("passage", "start", "size", "words")
                      .dropDuplicates(["passage"]), "distinct-passages")

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(w, np.uint64) for w in batch.column("words").to_pylist()]
            starts, sizes = (batch.column(c).to_pylist() for c in ("start", "size"))
            parts = [np.pad(w[a:a + n], (0, n - len(w[a:a + n]))) for w, a, n in zip(
                texts, starts, sizes)]
            brief = np.array([n < MIN_WORDS for n in sizes], dtype=bool)
            keys = np.zeros((len(parts), WALKS * SAMPLES), dtype=np.uint64)
            if not brief.all():
                keys[~brief] = sketch([p for p, b in zip(parts, brief) if not b])
            for i in np.flatnonzero(brief):
                keys[i, 0] = rolling_hashes(parts[i], sizes[i])[0]
            row, column = np.nonzero(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("passage").take(pa.array(row)), pa.array(keys[row, column].view(np.int64))],
                ["passage", "key"])

    met = (passages.select("passage", "start", "size", "words").mapInArrow(embed, "passage long, key long")
           .join(items.select("item_id", F.explode("item_keys").alias("key")).where("key != 0"), "key")
           .select("passage", "item_id").distinct())
    pairs = (met.join(passages.select("passage", "words"), "passage")
             .join(items.select("item_id", "item_words"), "item_id"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, edits, first, length = [], [], [], []
            for i, (item, words) in enumerate(zip(
                    batch.column("item_words").to_pylist(), batch.column("words").to_pylist())):
                item, words = np.frombuffer(item, np.uint64), np.frombuffer(words, np.uint64)
                distance, end = closest(item, words)
                if distance <= edits_allowed(len(item)):
                    rows.append(i)
                    edits.append(distance)
                    first.append(max(0, end - len(item)))
                    length.append(len(item))
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("passage").take(rows), batch.column("item_id").take(rows),
                 pa.array(edits, pa.int32()), pa.array(first, pa.int32()),
                 pa.array(length, pa.int32())],
                ["passage", "item_id", "edits", "first", "item_size"])

    verified = pairs.mapInArrow(verify, "passage long, item_id long, edits int, first int, item_size int")
    return (places.select("text_key", "begin", "passage").join(verified, "passage")
            .withColumn("first_word", F.col("begin") + F.col("first"))
            .groupBy("text_key", "item_id")
            .agg(F.min(F.struct("edits", "first_word", "item_size")).alias("best"))
            .select("text_key", "item_id", "best.*"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    leaked = leaked_passages(documents, benchmark).select(F.col("text_key").alias("_leaks_key"))
    return (documents.withColumn("_leaks_key", F.xxhash64("text"))
            .join(leaked.distinct(), "_leaks_key", "left_anti").select(*[f"`{c}`" for c in
                                                                        documents.columns]))
