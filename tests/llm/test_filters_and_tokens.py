"""Filter interactions, piece ids and infilling against plain versions; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece

from betsentry.llm.filter_audit import audit_orders, count_failures, shapley_weights
from betsentry.llm.infilling import fill_in_middle, original_text
from betsentry.llm.piece_encoding import decode, encode

# Columns that share names with those that the operators add.
SCHEMA = "doc_id long, text string, lang string, n string, token_ids string, failed string, good string"
LABELS = "doc_id long, quality int, toxic int"

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "a\nb\tc\r\n", "▁x▁", "é é ﬁ　x", "\0a", "<s>hi</s><unk><0x0A>", "👍🏽 \U0010ffff",
    "a" * 300, " " * 700 + "x" + " " * 37, "\n" * 90, "Text with <M> inside", "ends in <", "<S", "abab" * 30_000,
]


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, text, ["en", "de", None, ""][i % 4], "x", "x", "x", "x") for i, text in enumerate(texts)]


def scrambled(seed: int, alphabet: str, count: int, longest: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, longest))) for _ in range(count)]


def test_every_step_of_every_order_equals_applying_the_filters(spark):
    draw = random.Random(3)
    texts: list[str | None] = [None, "", "A B C", "#", "x" * 100_000]
    for _ in range(60):
        words = [draw.choice(["one", "Two", "THREE", "four"]) + str(draw.randrange(draw.choice([30, 500]))) for _ in range(draw.choice([20, 210]))]
        texts.append(" ".join(words) + draw.choice(["", "", " #"]))
    texts += [draw.choice(texts) for _ in range(40)]
    rows = rows_of(texts)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(rows), 2)]
    labels += [(4, 1, 1), (4, 0, 0), (None, 1, 1), (9999, 1, 1)]
    got = audit_orders(count_failures(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS))).collect()

    failed, seen = {}, set()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    expected, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                lost = [i for i in left if failed[i][name]]
                left = [i for i in left if not failed[i][name]]
                fails = [i for i in own if failed[i][name]]
                expected[part, "".join(order), step] = (
                    len(left), len(lost), len(fails) - len(lost), sum(sum(failed[i].values()) == 1 for i in fails),
                    len(good & set(lost)), len(toxic & set(lost)),
                )
                shapley[part, name] += len(lost)
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[3:-1] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_shapley_weights_give_the_mean_over_all_orders():
    values = [0, *random.Random(1).choices(range(1000), k=15)]
    for player, weights in enumerate(shapley_weights(4)):
        total = 0
        for order in permutations(range(4)):
            earlier = sum(1 << i for i in order[: order.index(player)])
            total += values[earlier | 1 << player] - values[earlier]
        assert sum(w * v for w, v in zip(weights, values)) == total


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + scrambled(1, "ab ▁\n\t=-_*#the inaeiou日本é0123👍Привет  ", 1500, 80) + scrambled(2, "aetnsoih", 3, 20_000)
    rows = rows_of(texts)
    docs = spark.createDataFrame([*rows, rows[3], (None, *rows[5][1:])], SCHEMA)
    got = decode(encode(docs, path), path).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        text = texts[5 if r.doc_id is None else r.doc_id] or ""
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert r.text == library.decode(ids)


def test_any_ids_decode_as_the_library_does(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(4)
    sequences = [[draw.choice([draw.randrange(262), draw.randrange(32_000)]) for _ in range(draw.randint(0, 12))] for _ in range(800)]
    rows = [(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(sequences)]
    got = decode(spark.createDataFrame([*rows, (-1, None)], "doc_id long, token_ids binary"), path).collect()
    assert {r.doc_id: r.text for r in got} == {-1: ""} | {i: library.decode(ids) for i, ids in enumerate(sequences)}


def test_infilling_moves_the_drawn_middle_and_can_be_undone(spark):
    texts = ODD_TEXTS + scrambled(5, "ab <PSM>\né👍", 600, 60)
    rows = rows_of(texts)
    docs = spark.createDataFrame([*rows, rows[4], (None, *rows[5][1:])], SCHEMA)
    made = fill_in_middle(docs)
    got = made.withColumn("restored", original_text(made["output"], made["form"])).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        text = texts[5 if r.doc_id is None else r.doc_id] or ""
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        p, m, s = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
        form, output = ("plain", text) if plain else ("spm", s + p + m) if h[3] % 100 < 20 else ("psm", p + s + m)
        assert (r.n, r.form, r.output, r.restored) == (len(text), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (a, b - a))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_infilling_cuts_between_other_units(spark):
    texts = scrambled(6, "ab \n", 100, 60) + ["word " * 30_000, "x" * 120_000 + " y"]
    made = fill_in_middle(spark.createDataFrame(rows_of(texts), SCHEMA), unit=r"\s*\S+|\s+$").collect()
    for r in made:
        text = texts[r.doc_id]
        assert r.n == len(re.findall(r"\s*\S+|\s+$", text))
        if r.form != "plain":
            assert all(0 <= at <= len(text) and not re.match(r"\S\S", text[max(at - 1, 0) : at + 1]) or at == 0 for at in (r.prefix_chars, r.prefix_chars + r.middle_chars))


@pytest.mark.parametrize("name", ["audit", "encode", "infill"])
def test_empty_tables(spark, name):
    docs = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    made = {
        "audit": lambda: audit_orders(count_failures(docs, spark.createDataFrame([], LABELS))),
        "encode": lambda: decode(encode(docs, path), path),
        "infill": lambda: fill_in_middle(docs),
    }
    assert made[name]().count() == 0
