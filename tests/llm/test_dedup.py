"""Exact and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from betsentry.llm.exact_dedup import mark_duplicates
from betsentry.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, kept string, row string"


def made_up(seed: int) -> list[tuple]:
    """Texts made up for the test: copies with other spacing, edited copies, odd and repeated rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = [draw.choice(words) for _ in range(draw.choice([1, 2, 4, 60, 120]))]
        for copy in range(draw.choice([1, 3, 25])):
            edited = list(text)
            for _ in range(copy % 5):
                edited[draw.randrange(len(edited))] = draw.choice(words)
            rows.append((len(rows), draw.choice([" ", "\n", "  "]).join(edited), "x", None))
    return [*rows, rows[0], rows[5], (None, rows[1][1], None, None), (None, None, None, None), (990, "", None, None), (991, " \t\n", None, None), (992, "A" * 200_000, None, None)]


def test_exact_duplicates(spark):
    rows = made_up(1)
    got = mark_duplicates(spark.createDataFrame(rows, SCHEMA), digest_all=True).collect()
    groups: dict[str, list[tuple]] = {}
    for doc_id, text, *_ in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id is None, doc_id))
    expected = [(m[2], digest, min(group, key=lambda x: (x[:2], x[2] or 0))[2], len(group)) for digest, group in groups.items() for m in group]
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got), key=order) == sorted(expected, key=order)
    assert sum(r.kept for r in got) == len(groups)


def test_full_content_is_hashed_only_where_needed(spark):
    rows = [(1, "one two", None, None), (2, "one  two", None, None), (3, "alone here", None, None)]
    got = {r.doc_id: r for r in mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text_sha256 == got[2].text_sha256 is not None
    assert got[3].text_sha256 is None and got[3].kept and got[3].group_size == 1


def test_near_duplicates_equal_brute_force(spark):
    for seed, words, percent in ((1, 3, 85), (2, 5, 80)):
        rows = made_up(seed)
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
        sets = []
        for _, text, *_ in rows:
            found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
        group = list(range(len(rows)))
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group = [group[j] if g == group[i] else g for g in group]
        least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
        order = lambda row: tuple((x is None, x or 0) for x in row)
        expected = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=order) == sorted(expected, key=order)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mark_duplicates(nothing).count() == 0
    assert near_duplicates(nothing).count() == 0
