"""Mixing, packing, language, HTML, search, chat, license and quality operators on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from betsentry.llm import chat, html_text, language_id, licenses, mixing, packing, quality, vector_search

DOCUMENTS = "doc_id long, text string, source string, lang string, size string"


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(60), draw.choice(["a", "b", "c", "d", None]), None, "x") for i in range(300)]
    rows += [rows[0], (None, None, "a", None, None), (901, "one", "tiny", None, None)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, DOCUMENTS))
    targets = mixing.source_targets(sized, (5, 2, 1), 1.5, 2).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    assert math.isclose(sum(t.target for t in targets), 1.5 * sum(sizes.values()))
    assert [t.source_size for t in sorted(targets, key=lambda t: t.source_key)] == [sizes[s] for s in ["a", "b", "c", "d", "tiny", None]]
    pieces = mixing.mix_sources(sized, spark.createDataFrame(targets), block_words=16).collect()
    taken, by_row = Counter(), Counter()
    for p in pieces:
        taken[p.source_key] += p.words
        by_row[p.row] += p.words
    assert all(taken[t.source_key] == math.floor(t.target) for t in targets)
    size_of = {r.row: r.size for r in sized.collect()}
    assert all(words <= 2 * size_of[row] for row, words in by_row.items())
    half = [p for p in pieces if p.slot < max(q.slot for q in pieces) // 2]
    assert abs(sum(p.words for p in half if p.source_key == "0a") / sum(p.words for p in half) - taken["0a"] / sum(taken.values())) < 0.05


def test_mix_of_nothing(spark):
    sized = mixing.sized_documents(spark.createDataFrame([], DOCUMENTS))
    assert mixing.mix_sources(sized, mixing.source_targets(sized, (5, 2, 1), 1.5, 2)).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a  b\n c", "", None, " lead", "trail ", "word's end. " * 900, "x\x00 y", "été 漢字   1 22!!"]
    texts += ["a <|endoftext|> b", "c<|endoftext|>"]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate([*texts, texts[0]])], DOCUMENTS)
    pieces = packing.pack_pieces(packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))).collect()
    ids, places = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(bytes(p.ids)) == p.ids_crc32 and len(p.ids) == 4 * p.length
        ids[p.doc_id][p.start] = np.frombuffer(bytes(p.ids), "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert sum((x for _, x in sorted(ids[i].items())), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for own in places.values():
        assert [offset for offset, _ in sorted(own)] == [0, *np.cumsum([length for _, length in sorted(own)])[:-1]]
        assert sum(length for _, length in own) <= 2048


def test_packed_documents_hold_their_ids(spark):
    docs = spark.createDataFrame([(1, "one two three", None, None, None)], DOCUMENTS)
    row = corpus_pipeline.packed(spark, docs, "").first()
    assert len(row.ids) == 4 * row.length and zlib.crc32(bytes(row.ids)) == row.ids_crc32


def test_best_fit_takes_the_tightest_bin():
    lengths = np.array([6, 5, 4, 3, 2, 9, 1])
    bins, offsets = packing.best_fit(lengths, 10)
    assert len(set(bins)) == 3 and bins[5] == bins[6] and bins[0] == bins[2]
    draw = np.random.default_rng(0).integers(1, 101, 500)
    bins, _ = packing.best_fit(draw, 100)
    # The same rule, with a scan over all bins for every item.
    rooms: list[int] = []
    for length in sorted(draw.tolist(), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms[rooms.index(min(fitting))] -= length
        else:
            rooms.append(100 - length)
    assert sorted(100 - np.bincount(bins, draw)) == sorted(rooms)


def test_languages(spark):
    draw = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "pf"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), None, lang, None) for i, lang in enumerate(["aa", "bb"] * 150)]
    models = language_id.train(spark.createDataFrame(rows[:200], DOCUMENTS))
    fresh = spark.createDataFrame([*rows[200:], (900, None, None, None, None), (901, "12 !", None, None, None), (902, "да " * 50, None, None, None)], DOCUMENTS)
    both = spark.createDataFrame([(903, " ".join(text(lang) for lang in ["aa", "aa", "bb"] * 80), None, None, None)], DOCUMENTS)
    got = {r.doc_id: r for r in language_id.identify(fresh, models, ["doc_id"]).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected for i, _, _, lang, _ in rows[200:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901))
    assert got[902].rejected
    mixture = language_id.identify(both, models, ["doc_id"]).first()
    assert not mixture.rejected, mixture
    none = language_id.train(spark.createDataFrame([], DOCUMENTS))
    assert {r.lang_pred for r in language_id.identify(fresh, none, ["doc_id"]).collect()} == {"und"}


def test_page_text(spark):
    # Pages made up for the test: an unmarked banner recurs on every page of the site.
    page = "<html><head><title>t</title></head><body><div>Buy <b>now</b></div><nav>menu</nav><div><h1>Head {0}</h1><p>One&amp;two<br>x{0}<p>la<b>st</b></div><div class='comments'>me too</div><script>'<p>'</script></body>"
    rows = [(i, "http://s.example/%d" % i, page.format(i), "x") for i in range(8)] + [(90, None, None, None), (91, "http://t.example/", "plain < text", None)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(got[i] == f"Head {i} One&two x{i} last" for i in range(8))
    assert got[90] == "" and got[91] == "plain < text"


def test_wrapped_articles_stay():
    # Pages made up for the test.
    text = lambda body: html_text.Page(f"<html><body>{body}</body></html>").main_text()
    assert text("<div class='layout has-sidebar'><article><p>Long story</p></article><aside><p>More</p></aside></div>") == "Long story"
    assert text("<form id='aspnetForm'><nav><a>Home</a></nav><div><p>Long story</p><p>its end</p></div><footer>Us</footer></form>") == "Long story its end"
    assert text("<form><ul class='menu'><li><a>Home</a></li></ul><table><tr><td>Long story</td></tr></table></form>") == "Long story"
    assert text("<div><p>Story</p></div><div class='comments'><article><p>A much longer reply to it</p></article></div>") == "Story"


def test_templates_of_a_section(spark):
    # Pages made up for the test: the banner stands on a quarter of the site's pages.
    page = "<body>{1}<div><p>Story {0}</p></div></body>"
    rows = [(i, f"http://s.example/{i}", page.format(i, "" if i % 4 else "<div>Buy <b>now</b></div>")) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for most_held in (100, 0):
        got = {r.page_id: r.text for r in html_text.extract_text(pages, most_held).collect()}
        assert got == {i: f"Story {i}" for i in range(60)}


def test_articles_keep_what_recurs_in_some_of_them(spark):
    # Pages made up for the test: questions with short answers, a banner on a quarter of the pages, a newsletter box in every article.
    page = (
        "<body>{banner}<article><header><h1>Question {i}?</h1></header><div>{answer}</div><ul><li>See the rules</ul>"
        "<div class='search-results'>Found {i}</div><div>Get our <b>letter</b></div><div class='related'>More</div></article></body>"
    )
    rows = [(i, f"http://q.example/{i}", page.format(i=i, answer=["Yes.", "No.", f"Only on day {i}."][i % 3], banner="" if i % 4 else "<div>Buy now</div>")) for i in range(60)]
    rows = [(i, url, html if i % 5 else html.replace("<ul><li>See the rules</ul>", "")) for i, url, html in rows]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(60):
        rules = " See the rules" if i % 5 else ""
        assert got[i] == f"Question {i}? {['Yes.', 'No.', f'Only on day {i}.'][i % 3]}{rules} Found {i}"


def test_search_is_exact(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in row] for row in draw.normal(size=(300, 40)).round(1)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[1]), (700, None), (750, [1.0, None]), (800, [float("nan")] * 40), (850, [1e9] * 40)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    usable = [(i, v, [math.floor(256 * x) for x in e]) for i, (v, e) in enumerate(rows) if e and all(x is not None and math.isfinite(x) for x in e)]
    expected = []
    for i, query, q in usable:
        if query is not None and query % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, c)), v is None, v or 0) for j, v, c in usable if j != i)[:5]
            expected += [(query, rank, None if none else v, -s) for rank, (s, none, v) in enumerate(best, 1)]
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)


def test_search_with_huge_values_prunes():
    draw = np.random.default_rng(4)
    vectors = np.floor(256 * draw.normal(size=(3000, 64)))
    vectors[5], vectors[6:9], vectors[9] = 2.0**70, 2.0**60 + 2.0**20, -(2.0**45)
    vectors[10:500] = vectors[10] * 2.0**30  # many equal ones
    ids = np.arange(len(vectors))[::-1].copy()
    queries = [0, 5, 6, 9, 11, 600]
    began = time.perf_counter()
    got = list(vector_search.best_products(vectors[queries], ids[queries], vectors, ids, ids, 5))
    assert time.perf_counter() - began < 2
    whole = [[int(x) for x in v] for v in vectors]
    for (number, places, scores), own in zip(got, queries):
        products = {j: min(max(sum(a * b for a, b in zip(whole[own], v)), -(2**63)), 2**63 - 1) for j, v in enumerate(whole) if j != own}
        best = sorted(products, key=lambda j: (-products[j], ids[j]))[:5]
        assert places.tolist() == best and scores.tolist() == [products[j] for j in best]


def test_chat_perspectives(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|end|> ho"), (1, 2, "bob", "<|end|> ho"), (1, 300, "ann", None), (None, 0, "ann", "x"), (None, 0, "ann", "y")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    view = {(r.conv_id, r.speaker, r.part): r for r in got}
    ann = view[1, "ann", 0]
    assert ann.text == "<|start|>system\nBe kind<|end|>\n<|start|>assistant\nHi<|end|>\n<|start|>user name=bob\n< |end|> ho<|end|>\n"
    assert [ann.text[s.start : s.start + s.length] for s in ann.loss_spans] == ["Hi<|end|>\n"]
    assert [view[1, "bob", 0].text[s.start : s.start + s.length] for s in view[1, "bob", 0].loss_spans] == ["< |end|> ho<|end|>\n"]
    assert len(got) == 6 and sum(r.conv_id is None for r in got) == 2


def test_long_dialogues_keep_instructions_and_repeats(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 5, "bob", "Ho"), (1, 6, "system", "Be brief"), (1, 9, "ann", "Bye")]
    rows += [(2, None, "ann", "ok"), (2, None, "ann", "ok"), (2, 3, "bob", "yes")] + [(3, None, "ann", "ok")] * 30 + [(3, 0, "system", "Count"), (3, 1, "bob", "So?")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), part_turns=4).collect()
    turn = lambda name, text: f"<|start|>{name}\n{text}<|end|>\n"
    ann = {(r.conv_id, r.part): r.text for r in got if r.speaker == "ann"}
    kind = turn("system", "Be kind")
    assert ann[1, 0] == kind + turn("assistant", "Hi")
    assert ann[1, 1] == kind + turn("user name=bob", "Ho") + turn("system", "Be brief")
    assert ann[1, 2] == kind + turn("assistant", "Bye")
    assert ann[2, 0] == turn("assistant", "ok") * 2 + turn("user name=bob", "yes")
    # Thirty turns without a number are dealt to parts of their own.
    loose = [text for (conv, part), text in ann.items() if conv == 3 and part < 0]
    assert len(loose) > 3 and sum(text.count(turn("assistant", "ok")) for text in loose) == 30
    assert all(text.startswith(turn("system", "Count")) for text in loose)
    assert ann[3, 0] == turn("system", "Count") + turn("user name=bob", "So?")
    for r in got:
        assert all(r.text[s.start : s.start + s.length].endswith("<|end|>\n") for s in r.loss_spans)
        assert len(r.loss_spans) == r.text.count("<|start|>assistant")


def test_no_dialogues(spark):
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_licenses(spark):
    filler = "lorem ipsum dolor sit amet " * 40
    rows = [(1, filler + "released UNDER the MIT license!! " + filler), (2, filler), (3, None), (4, ""), (5, "Licensed under the Apache License, Version 2.0."), (6, "under the License")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.containment) for r in sorted(got)] == [(1, "MIT", 100), (5, "Apache-2.0", 100)]
    assert abs(sorted(got)[0].first_word - 200) <= 2


def test_short_license_notices_and_versions(spark):
    filler = "lorem ipsum dolor sit amet " * 40
    gnu = "it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    # Notices made up for the test, and the license that each one names.
    notices = [
        ("All rights reserved.", "all-rights-reserved"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0"),
        (gnu.format("General", "2"), "GPL-2.0"),
        (gnu.format("Lesser General", "2.1"), "LGPL-2.1"),
        (gnu.format("Lesser General", "3"), "LGPL-3.0"),
        (gnu.format("Affero General", "3"), "AGPL-3.0"),
        ("Released under the ISC License", "ISC"),
        ("Published under CC0 1.0", "CC0-1.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
        ("Licensed under CC BY-NC 3.0.", "CC-BY-NC-3.0"),
        ("This work is licensed under the GNU General Public License, version 9", None),
    ]
    rows = [(i, filler + notice + " " + filler) for i, (notice, _) in enumerate(notices)] + [(50, "All rights"), (51, "reserved"), (52, "all rights reserved")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    expected = [(i, name) for i, (_, name) in enumerate(notices) if name] + [(52, "all-rights-reserved")]
    assert sorted((r.doc_id, r.license) for r in got) == expected
    assert all(abs(r.first_word - 200) <= 3 for r in got if r.doc_id < 50)


def test_quality_learns_and_shrinks(spark):
    draw = random.Random(4)
    good = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(50))
    rows = [(i, good() if i % 3 else "BUY!! $$$ " * 40, draw.choice(["s", "t", None]), "en", None) for i in range(300)] + [(None, None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(7, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_quality(spark.createDataFrame(rows, DOCUMENTS), labels, "source", "lang").collect()
    assert len(got) == len(rows)
    assert all(r.good == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and r.doc_id >= 150)
    unlabelled = quality.score_quality(spark.createDataFrame(rows, DOCUMENTS), labels.where("false"), "source", "lang")
    assert {round(r.text_score, 6) for r in unlabelled.collect()} == {0.5}


def test_quality_learns_words(spark):
    # Good and bad texts look alike and differ only in some of their words. All are made up for the test.
    draw = random.Random(8)
    common, good, bad = ([f"{''.join(draw.choices('abcdefghij', k=6))}" for _ in range(size)] for size in (60, 12, 12))
    rows = [(i, " ".join(draw.choices(common, k=40) + draw.choices(good if i % 2 else bad, k=6)), "s", "en", None) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    scores = {r.doc_id: r.good for r in quality.score_quality(docs, labels, "source", "lang").collect()}
    assert sum(scores[i] == (i % 2 == 1) for i in range(300, 400)) >= 95
    weights, _ = quality.fit_classifier(docs, labels, most_labelled=0)
    assert not weights.any()


def test_quality_of_no_documents(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    assert quality.score_quality(spark.createDataFrame([], DOCUMENTS), labels, "source", "lang").collect() == []


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality.score_quality(docs, labels.where(~held_out), "source", "lang")
    known = scores.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id").select("good", "quality").collect()
    right = sum(r.good == (r.quality == 1) for r in known) / len(known)
    commonest = max(Counter(r.quality for r in known).values()) / len(known)
    assert right > max(0.95, commonest), (right, commonest)


def test_license_windows_miss_nothing(spark):
    # Notices made up for the test; copies lack or change some words. Every window of a text is compared with every notice.
    draw = random.Random(6)
    notices = {f"n{k}": " ".join(f"w{k}x{j}" for j in range(size)) for k, size in enumerate([6, 9, 14, 22, 40, 75])}
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    texts = []
    for _ in range(300):
        copy = notices[draw.choice(sorted(notices))].split()
        for place in draw.sample(range(len(copy)), draw.randrange(3)):
            copy[place] = "changed"
        fill = lambda: [f"f{draw.randrange(900)}" for _ in range(draw.randrange(120))]
        texts.append(fill() + copy + fill())
    expected = set()
    for i, words in enumerate(texts):
        for name, notice in notices.items():
            whole, size = shingles(notice.split()), len(notice.split())
            if any(100 * len(whole & shingles(words[a : a + size])) >= 80 * len(whole) for a in range(len(words))):
                expected.add((i, name))
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(rows, {name: (text,) for name, text in notices.items()}).collect()}
    assert got == expected and 100 < len(expected) < 300
