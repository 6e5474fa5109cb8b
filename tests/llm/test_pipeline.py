"""Every stage of the corpus pipeline on small, odd tables; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

# The last columns share names with those that the stages add.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, filter_bits string, size string"

#: Stages that return documents.
STAGES = corpus_pipeline.STAGES[:-1]


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(words))


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, *["x"] * (7 - len(row))) for row in rows], SCHEMA)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_odd_tables(spark, stage):
    assert stage(spark, table(spark, []), "").count() == 0
    nothing = [(i, None, None, None) for i in range(3)] + [(None, None, None, None)]
    got = stage(spark, table(spark, nothing), "")
    assert got.columns == table(spark, []).columns and got.count() <= 4


def test_documents_stay_when_no_language_is_known(spark):
    docs = table(spark, [(i, prose(i), None, "s") for i in range(20)])
    assert sorted(corpus_pipeline.known_languages(spark, docs, "").collect()) == sorted(docs.collect())


def test_one_of_each_group_of_copies_stays(spark):
    rows = [(i, prose(i % 8), "en", "s") for i in range(24)] + [(30, prose(30), "en", "s")] * 3 + [(None, prose(31), None, None), (None, prose(32), None, None)]
    rows += [(40, prose(41), "en", "s"), (40, prose(42), "en", "s"), (43, prose(41) + " ", "en", "s")]
    kept = corpus_pipeline.without_copies(spark, table(spark, rows), "").collect()
    bare = lambda text: text.replace(" ", "")
    assert Counter(bare(r.text) for r in kept) == Counter({bare(row[1]) for row in rows})
    assert {r.doc_id for r in kept} >= set(range(8)) | {30, 43, None}


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(i, prose(i % 5, 200) + f" end{i}", "en", "s") for i in range(20)] + [(None, prose(50), None, None), (60, prose(61), "en", "s"), (60, prose(62), "en", "s")]
    kept = corpus_pipeline.without_near_copies(spark, table(spark, rows), "").collect()
    assert Counter(r.doc_id for r in kept) == Counter([*range(5), None, 60, 60])


@pytest.mark.parametrize("ids", [lambda i: i, lambda i: None, lambda i: i % 4], ids=["own ids", "no ids", "repeated ids"])
def test_mix_does_not_depend_on_ids(spark, ids):
    rows = [(ids(i), prose(i), "en", "a") for i in range(20)]
    mixed = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, table(spark, rows), "").collect())
    # One source: 150 % of its words, so every document once or twice.
    assert set(mixed) == {row[1] for row in rows} and set(mixed.values()) == {1, 2}
    assert 28 <= sum(mixed.values()) <= 32


def test_whole_pipeline(spark, tmp_path):
    rows = [(i, prose(i % 30), "en" if i % 2 else None, "ab"[i % 2]) for i in range(60)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    room = Counter()
    for piece in pieces:
        room[piece.sequence_id] += piece.length
    assert {p.doc_id for p in pieces} <= set(range(30)) and max(room.values()) <= 2048
