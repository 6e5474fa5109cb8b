"""Documents rearranged so that a model learns to fill in their middle."""

from __future__ import annotations

from array import array

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Documents in a hundred that are rearranged, and how many of these have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Code points matched at a time; every unit found takes memory while its stretch is matched.
STRETCH = 50_000


def unit_ends(text: str, units: regex.Pattern) -> array:
    """Where each unit of the text ends, after a 0. ``units`` is ``(unit)*``: its one group keeps every repetition.

    Texts up to ``STRETCH`` are matched in one go. In longer ones, the last unit
    of a stretch may go on behind it, so the next stretch begins with that unit.
    """
    ends, size = array("q", [0]), STRETCH
    while ends[-1] < len(text):
        stop = min(ends[-1] + size, len(text))
        match = units.fullmatch(text, ends[-1], stop)
        found = match.ends(1) if match else []
        if stop < len(text):
            found = found[:-1]
        elif not match:
            raise ValueError("the text does not consist of whole units")
        size = STRETCH if found else 2 * size
        ends.extend(found)
    return ends


def cut_places(text: Column, first: Column, second: Column, unit: str) -> Column:
    """The text's number of units n, and the code points before the unit numbers ``first`` and ``second`` modulo n + 1, in order."""

    @F.pandas_udf("n long, prefix_end long, middle_end long")
    def cut(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        units = regex.compile(f"(?s)({unit})*")
        rows = []
        for text, first, second in zip(texts, firsts, seconds):
            ends = unit_ends(text, units)
            a, b = sorted((first % len(ends), second % len(ends)))
            rows.append((len(ends) - 1, ends[a], ends[b]))
        return pd.DataFrame(rows, columns=["n", "prefix_end", "middle_end"], dtype="int64")

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = ".") -> DataFrame:
    """Moves the middle of most documents to their end, behind prefix and suffix.

    ``docs`` has doc_id and text; other columns are ignored. A text is cut at
    two places between its units (a pattern; by default code points) drawn from
    a hash of ``seed`` and doc_id, so reruns agree; rows without a doc_id draw
    as an empty one. ``form`` says how the text was rearranged: "psm" (prefix,
    suffix, middle), "spm" (suffix, prefix, middle) or "plain" (left as it is).
    Empty and NULL texts, texts that hold one of the marks, and a tenth of all
    others stay plain.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (NULL if
    plain), and output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    whole = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    plain = (text == "") | (draw(2) % 100 >= REARRANGED)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cut = whole.select("doc_id", "text", form.alias("form"), cut_places(text, draw(0), draw(1), unit).alias("cut"))

    a, b = F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), a))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, a + 1, b - a))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, b + 1, F.length(text)))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_end")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_end") - F.col("cut.prefix_end")).alias("middle_chars"),
        F.coalesce(output, text).alias("output"),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged. No mark can arise where two parts meet, so the first of each kind is its own."""
    at = lambda mark: F.locate(mark, output)
    part = lambda mark, stop: F.substring(output, at(mark) + len(mark), stop - at(mark) - len(mark))
    end = F.length(output) + 1
    psm = F.concat(part(PREFIX, at(SUFFIX)), part(MIDDLE, end), part(SUFFIX, at(MIDDLE)))
    spm = F.concat(part(PREFIX, at(MIDDLE)), part(MIDDLE, end), part(SUFFIX, at(PREFIX)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
