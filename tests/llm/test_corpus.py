"""Each operator against a brute-force version or held-out labels, on rows built here.

All texts, labels and pages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import decontamination, language, licences, mixing, neighbours, pages, quality
from lakeledger.llm import repeats, simhash, toxicity

WORDS = [a + b for a in "ba de fi go lu mar nes pol ru ta".split()
         for b in "ka len mo nir pes rud sol tiv".split()]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "fingerprint string, component string, row string, size string, score string, "
          "text_key string, spans string, m string, copies string, quality_score string")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "")
                    for _ in range(words))


def table(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame(
        [(i, t, None, s, None, *["x"] * 10) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows and repeated ids."""
    shared = prose(1, 120)
    rows = [(1, None, None), (2, "", "a"), (3, " \t\n", "b"), (4, "one", "a"), (None, "one", "a"),
            (5, shared, "a"), (5, shared, "a"), (6, prose(2, 40) + "\n" + shared, "b"),
            (7, prose(3, 20_000), "c"), (8, "ü" * 900, "c"), (9, "a" * 1_500, None),
            (None, None, None), (10, prose(4, 200), "é"), (10, prose(5, 200), "é")]
    return table(spark, rows).cache()


def raw(text):
    return (text or "").encode()


def test_repeated_strings_are_cut_like_brute_force(spark, odd):
    texts = [raw(r.text) for r in odd.select("text").collect()]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - 399):
            part = hashlib.blake2b(text[i:i + 400], digest_size=12).digest()
            seen[part] = seen.get(part, 0) + 1
    expected = []
    for text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[hashlib.blake2b(text[i:i + 400], digest_size=12).digest()] > 1:
                gone[i:i + 400] = True
        expected.append(bytes(b for b, cut in zip(text, gone) if not cut))
    got = repeats.remove_repeats(odd).select("kept", "kept_sha256").collect()
    assert sorted(bytes(r.kept) for r in got) == sorted(expected)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_lines_repeated_within_a_text_make_one_row(spark):
    line = prose(12, 90) + "\n"
    texts = [line * 200, prose(13, 90) + line * 3, prose(14, 90)]
    rows = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string")
    found = repeats.anchors(rows).where("text_key = 0").collect()
    assert sum(r.n for r in found) > 10 * len(found)
    left = {r.text_key: bytes(r.kept).decode() for r in repeats.remove_repeats(rows).collect()}
    assert left == {0: "", 1: texts[1][:-3 * len(line)], 2: texts[2]}


def test_crowded_anchors_are_counted_string_by_string(spark, monkeypatch):
    shared = prose(11, 70)
    rows = table(spark, [(i, prose(100 + i, 30) + " " + shared + " " + prose(200 + i, 30), "a")
                         for i in range(12)])
    usual = {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(rows).collect()}
    monkeypatch.setattr(repeats, "GROUP_LIMIT", 3)
    assert usual == {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(rows).collect()}


def test_only_surroundings_that_nearly_agree_are_taken_apart(spark):
    # Made-up texts around one anchor, of which only the last two share strings.
    texts = [bytes([65 + i]) * 255 + b"x" * 145 + bytes([97 + i]) * 255 for i in range(6)]
    texts += [b"1" + b"same" * 163 + b"2", b"3" + b"same" * 163 + b"4"]
    rows = spark.createDataFrame([(7, i, i, 1, 255, 255, 0, bytearray(t)) for i, t in enumerate(texts)],
                                 "core long, around long, text_key long, n long, at int, first int, "
                                 "last int, content binary")
    found = repeats.candidate_strings(rows, 400).collect()
    assert {r.text_key for r in found} == {6, 7}
    assert len({(r.text_key, r.before) for r in found}) == len(found) > 400


def test_near_duplicates_match_all_pairs(spark, odd):
    got = simhash.near_duplicates(odd).collect()
    prints = sorted({simhash.fingerprint(r.text) for r in odd.select("text").collect()})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    ids: dict[int, list[int]] = {}
    for r in odd.select("doc_id", "text").collect():
        ids.setdefault(group[simhash.fingerprint(r.text)], []).append(r.doc_id)
    smallest = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
    assert len(got) == odd.count()
    assert all(r.component_id == smallest[group[r.fingerprint % 2**64]] for r in got)
    kept = simhash.one_per_group(odd)
    assert kept.columns == odd.columns and kept.count() == len(ids)


def test_tree_finds_every_close_pair():
    points = np.unique(np.random.default_rng(3).integers(0, 2**16, 3000).astype(np.uint64))
    found = {(a, b) for x, y in simhash.tree_pairs(points, 2) for a, b in zip(x, y) if a < b}
    near = np.bitwise_count(points[:, None] ^ points) <= 2
    assert found == {(a, b) for a, b in zip(*np.nonzero(near)) if a < b}


def test_leaks_are_found_with_small_edits_only(spark, odd):
    item = prose(21, 30).split()
    edited = item[:7] + ["changed"] + item[8:20] + item[21:]
    other = prose(22, 30)
    rows = table(spark, [(1, prose(23, 50) + " " + " ".join(item).upper(), "a"),
                         (2, " ".join(edited) + " " + prose(24, 10), "a"),
                         (3, prose(25, 80), "a"), (4, " ".join(item[:12]), "a")])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, other), (3, None), (4, "too short")],
                                  "item_id long, text string")
    found = rows.select("doc_id", F.xxhash64("text").alias("text_key")).join(
        decontamination.leaked_passages(rows, bench), "text_key").collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (2, 1, 2)}
    clean = decontamination.without_leaks(rows.unionByName(odd), bench)
    assert clean.columns == rows.columns and clean.count() == 2 + odd.count()


def leaks(spark, texts, items):
    rows = table(spark, [(i, t, "a") for i, t in enumerate(texts)])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id, r.edits, r.first_word) for r in rows.select(
        "doc_id", F.xxhash64("text").alias("text_key")).join(
        decontamination.leaked_passages(rows, bench), "text_key").collect()}


def test_leaks_in_texts_shorter_than_the_item(spark):
    items = [prose(60 + i, 50) for i in range(4)]
    texts = [" ".join(w for j, w in enumerate(item.split()) if j != 9 * i + 5)
             for i, item in enumerate(items)]
    assert leaks(spark, [*texts, prose(70, 49), "one", " ".join(items[0].split()[:39])], items) == {
        (i, i, 1, 0) for i in range(4)}


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    chinese = "水在標準大氣壓下的沸點是多少度？"
    texts = ["請回答，" + chinese + "答案是一百度。", "Well: Name the  CAPITAL, please", "name capital the",
             "今天天氣很好，我們去公園散步吧。", "name the", "capital ราคาเท่าไร"]
    assert leaks(spark, texts, [chinese, "name the capital", "ราคา", "?!"]) == {
        (0, 0, 0, 3), (1, 1, 0, 1), (5, 2, 0, 1)}


def test_mix_meets_targets_and_repeats_itself(spark, odd):
    rows = table(spark, [(i, prose(i, 1 + i % 40), "abc"[i % 7 % 3]) for i in range(900)])
    got = mixing.mix_documents(rows).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_documents(rows).collect()))
    total = sum(r.size for r in got)
    for source, weight in zip("abc", (5, 2, 1)):
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(min(total * weight / 8, 3 * own[0].source_size))
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix_documents(odd).count() == odd.count()


def test_license_phrases_and_notices(spark, odd):
    rows = table(spark, [(1, "Under the MIT License. Under the MIT license", "a"),
                         (2, "x Licensed under the GNU General Public License, version 3.", "a"),
                         (3, "under the mit", "a")])
    got = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 0, 4, "mit")
    assert (got[2].n_base, got[2].first_word, got[2].labels) == (0, None, "gpl-3")
    assert (got[3].labels, got[3].n_words) == ("", 3)
    assert licences.scan_licences(odd).count() == odd.count()


def best_notice(text):
    """Largest part of a notice's runs of words that stands in its order, by trying every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    best, labels = 0.0, set()
    for label, notice in licences.TEMPLATES:
        own = notice.split()
        held = [(at - place, place) for at in range(len(words) - 2) for place in range(len(own) - 2)
                if words[at:at + 3] == own[place:place + 3]]
        for low, _ in held:
            part = len({p for d, p in held if low <= d <= low + licences.DRIFT}) / (len(own) - 2)
            best = max(best, part)
            if part >= licences.COVERAGE:
                labels.add(label)
    return best, labels


def test_notices_are_verified_against_every_place(spark):
    pick = random.Random(5)
    # Made-up texts: notices with words cut, added, repeated and moved.
    texts = ["licensed under the " * 5, "apache license version 2 0 licensed under the",
             "licensed under the GNU very general public license version 3"]
    for _ in range(60):
        words = " ".join(pick.choice(licences.TEMPLATES)[1] for _ in range(2)).split()
        for _ in range(pick.randrange(6)):
            a, b = sorted(pick.randrange(len(words)) for _ in range(2))
            words = pick.choice([words[:a] + words[a + 1:], words[:a] + ["new"] + words[a:],
                                 words[:b] + words[a:], words[b:] + words[:b]])
        texts.append(" ".join(words))
    got = licences.scan_licences(table(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[0].labels == "" and rows[0].score < 0.5
    for i, text in enumerate(texts):
        score, labels = best_notice(text)
        base = {x for phrase, x in licences.PHRASES.items()
                if f" {phrase} " in f" {text.lower()} "}
        assert rows[i].labels == ",".join(sorted(labels | base)), text
        assert rows[i].score == pytest.approx(1.0 if base else score), text


def sequences(text):
    return np.unique(language.byte_sequences(next(language.text_blocks(pa.array([text]))))[0],
                     return_counts=True)


def whole_tree_score(trained, text):
    """Log10 probability of a text after training on another, with the whole tree in memory."""
    (codes, counts), (asked, uses) = sequences(trained), sequences(text)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    total = 0.0
    for known in range(8):
        chance, levels, both = np.full(len(asked), 0.5), [], None
        bit = (codes >> np.uint64(7 - known)) & np.uint64(1)
        for depth in range(4, -1, -1):
            mask = np.uint64(2**(8 * depth + known) - 1)
            keys, at = np.unique((codes >> np.uint64(8 - known)) & mask, return_inverse=True)
            ones, n = np.bincount(at, counts * bit), np.bincount(at, counts)
            own = (log_gamma(ones + 0.5) + log_gamma(n - ones + 0.5) - math.log(math.pi)
                   - log_gamma(n + 1))
            below = None if both is None else np.bincount(
                np.searchsorted(keys, levels[-1][1] & mask), both)
            both = own if below is None else np.logaddexp(own, below) - math.log(2)
            levels.append((mask, keys, (ones + 0.5) / (n + 1), np.exp(own - math.log(2) - both)))
        met = np.zeros(len(asked), dtype=bool)
        for mask, keys, one, stop in levels:
            key = (asked >> np.uint64(8 - known)) & mask
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            mixed = np.where(met, stop[at] * one[at] + (1 - stop[at]) * chance, one[at])
            chance = np.where(keys[at] == key, mixed, chance)
            met |= keys[at] == key
        bit = (asked >> np.uint64(7 - known)) & np.uint64(1)
        total += (np.log10(np.where(bit == 1, chance, 1 - chance)) * uses).sum()
    return total


def test_language_model_learns_from_every_sequence(spark, monkeypatch):
    letters = np.random.default_rng(8).integers(97, 123, 750_000).astype(np.uint8)
    trained = letters.tobytes().decode()
    asked = trained[5_000:9_000] + " new " + prose(3, 50)
    rows = table(spark, [(1, asked, "a")])
    for text, held in ((trained, language.COMMON_SEQUENCES), (trained[:10_000], 20)):
        monkeypatch.setattr(language, "COMMON_SEQUENCES", held)
        scored = language.score_language(rows, table(spark, [(2, text, "a")])).first()
        assert scored.score == pytest.approx(whole_tree_score(text, asked))


def test_language_model_is_a_distribution(spark, odd):
    training = table(spark, [(i, prose(i, 60), "a") for i in range(60)])
    scored = {r.doc_id: r for r in language.score_language(
        table(spark, [(1, prose(500, 60), "a"), (2, "zqxw vvkj qqqq", "a")]), training).collect()}
    assert scored[1].bits_per_byte < 3 < scored[2].bits_per_byte
    codes, counts = sequences(prose(1, 300))
    trained = dict(zip(codes.tolist(), counts.tolist()))
    for context in (int(codes[5]) & ~255, 0, 0x7A7A7A7A00):
        asked = trained | {c: trained.get(c, 0) for c in range(context, context + 256)}
        costs = language.sequence_costs(spark.createDataFrame(
            list(asked.items()), "code long, n long")).where(
            F.col("code").between(context, context + 255)).collect()
        assert len(costs) == 256 and sum(10 ** r.cost for r in costs) == pytest.approx(1, abs=1e-5)
    assert language.score_language(odd, odd.limit(0)).count() == odd.count()


def test_toxic_sentences_are_located(spark, odd):
    rows = [(i, prose(i, 30) + ". " + ("you vile grubnak. " if i % 3 == 0 else "") + prose(-i, 30),
             "a") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)],
                                   "doc_id long, toxic int")
    docs = table(spark, rows)
    model = toxicity.train_toxicity(docs, labels)
    for r in toxicity.score_toxicity(docs, model).where("doc_id >= 160").collect():
        assert (r.toxicity >= 0.5) == (r.doc_id % 3 == 0)
        assert all("grubnak" in r.text.encode()[s.start:s.end].decode() for s in r.offending)
    assert toxicity.score_toxicity(odd, model).count() == odd.count()
    assert toxicity.train_toxicity(docs, labels.limit(0)) is None


def test_quality_is_learned_from_labels(spark, odd):
    docs = table(spark, [(i, prose(i, 150) if i % 2 else prose(i, 150).upper() + "!!", "a")
                         for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(140)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs, model)
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 1)
               for r in scored.where("doc_id >= 140").collect())
    rest = quality.score_quality(odd, model)
    assert rest.count() == odd.count() and rest.where("quality_score is null").count() == 0


def test_page_text_keeps_the_article(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><article>"
            "<h1>Head &amp; more</h1><p>First  <b>bold</b><br>line.<p>Second.</p>"
            "<div class='comments'>me too</div><script>x()</script></article>"
            "<footer>&copy; site</footer></body></html>")
    rows = spark.createDataFrame([(i, "u", page) for i in range(20)] + [(20, None, None),
                                 (21, "u", ""), (22, "u", "<p>open <")],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in
           pages.extract_text(rows, pages.train_pages(rows)).collect()}
    assert got[0] == "Head & more\nFirst bold line.\nSecond." and got[20] == got[21] == ""
    assert len(got) == 23


def test_page_inside_one_form_keeps_its_article(spark):
    search = "<form><label>Find</label> here <input name=q><button>Go</button></form>"
    article = "<h1>Head</h1><p>First line of some length.</p><p>Second line, longer still.</p>"
    plain = f"<body><nav><a href=x>menu</a></nav>{search}<article>{article}</article></body>"
    whole = (f"<body><form id=page><nav><a href=x>menu</a></nav><article>{article}"
             "<select><option>one</option></select></article></form></body>")
    for known in ([plain], [whole], [plain, whole]):
        model = pages.train_pages(spark.createDataFrame(
            [(i, "u", known[i % len(known)]) for i in range(20)],
            "page_id long, url string, html string"))
        for page in (plain, whole):
            assert pages.main_text(page, model) == (
                "Head\nFirst line of some length.\nSecond line, longer still.")


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(300, 12)).round(1)
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12),
           (404, []), (None, [1.0] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 300, 50))
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        best = sorted(range(300), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [x[1] for x in sorted(found)] == best


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    html = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
            repeats.remove_repeats(none), simhash.near_duplicates(none),
            simhash.one_per_group(none), decontamination.without_leaks(none, bench),
            mixing.mix_documents(none), licences.scan_licences(none),
            language.score_language(none, none),
            toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
            quality.score_quality(none, quality.train_quality(none, labels)),
            pages.extract_text(html, pages.train_pages(html)),
            neighbours.nearest(vectors, F.col("vec_id") % 50 == 0)):
        assert result.count() == 0
