"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.shingles import mixed

#: Characters per n-gram, and the discount that Kneser-Ney takes from every count.
ORDER = 4
DISCOUNT = 0.75

#: Labelled documents per language that a model learns from, about; a quarter of them calibrate it.
TRAINING_DOCUMENTS = 3000

#: The misfit of a rejected text is at least this many times the usual one of its language.
LEAST_MISFIT = 1.5

#: Characters scored at a time (one text at least).
SLICE_CHARS = 250_000

#: What a text is called that has no letter, or NULL.
UNDETERMINED = "und"

_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or a space for everything else."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0])
    return table


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space before each word, and where each text starts.

    A text without letters gives nothing.
    """
    whole = [text or "" for text in texts.to_pylist()]
    points = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in whole], dtype=np.int64)])
    letters = _letters()[points]
    solid = letters != _SPACE
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    ends = offsets[1:][np.diff(offsets) > 0] - 1
    after[ends] = False
    first = np.zeros(len(solid), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    keep = solid | after
    # A text that begins with a letter still gets its leading space.
    extra = np.flatnonzero(first & solid)
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    letters = np.insert(letters[keep], kept_before[extra], _SPACE)
    starts = kept_before[offsets] + np.searchsorted(extra, offsets, "left")
    return letters, starts


def gram_hashes(letters: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER: a hash of the n characters that end at each place; 0 where the text is too short."""
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    grams = [mixed(letters.astype(np.uint64) + np.uint64(1))]
    for n in range(1, ORDER):
        before = np.concatenate([[np.uint64(0)], grams[-1][:-1]])
        grams.append(np.where(place >= n, _extended(before, letters), np.uint64(0)))
    return grams


def _extended(before: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + letters.astype(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class LanguageModels:
    """Log probabilities of n-grams under every language, in arrays sorted by the n-gram's hash.

    ``grams[n]`` holds (hashes, log p of the last character after the others, per
    language); ``backoff[n]`` holds (hashes of n characters, log of the weight that
    shorter contexts get after them). ``limits`` give the usual misfit of
    each language and the excess, times the root of the length, beyond which a text is rejected.
    """

    languages: tuple[str, ...]
    grams: tuple[tuple[np.ndarray, np.ndarray], ...]
    backoff: tuple[tuple[np.ndarray, np.ndarray], ...]
    floor: float
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean of -log p per character under each language (rows: texts), the misfit, and the characters counted.

        The misfit is the same mean with every character under the language that expects it most.
        """
        letters, starts = letter_runs(texts)
        sizes = np.diff(starts)
        sums, fits = np.zeros((len(sizes), len(self.languages))), np.zeros(len(sizes))
        if len(letters) and self.languages:
            hashes = gram_hashes(letters, starts)
            left = np.arange(len(letters))
            total = np.zeros((len(letters), len(self.languages)), np.float32)
            for n in range(ORDER - 1, -1, -1):
                found, values = _look_up(self.grams[n], hashes[n][left])
                total[left[found]] += values
                left = left[~found]
                if n and len(left):
                    known, weights = _look_up(self.backoff[n - 1], np.where(hashes[n][left] != 0, hashes[n - 1][left - 1], np.uint64(0)))
                    total[left[known]] += weights
            total[left] += self.floor
            filled = sizes > 0
            sums[filled] = np.add.reduceat(total, starts[:-1][filled], axis=0, dtype=np.float64)
            fits[filled] = np.add.reduceat(total.max(axis=1), starts[:-1][filled], dtype=np.float64)
        return -sums / np.maximum(sizes, 1)[:, None], -fits / np.maximum(sizes, 1), sizes


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, values = table
    if not len(keys):
        return np.zeros(len(hashes), bool), values[:0]
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    found = keys[at] == hashes
    return found, values[at[found]]


def count_grams(labelled: DataFrame) -> DataFrame:
    """(lang, c1..c4, count): how often each run of ORDER characters stands in the texts of a language."""
    places = [f"c{k}" for k in range(ORDER)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                letters, starts = letter_runs(pa.array(texts, pa.string()))
                # A text's first characters follow spaces, as those of any word do.
                padded = np.insert(letters, np.repeat(starts[:-1][np.diff(starts) > 0], ORDER - 1), _SPACE).astype(np.int64)
                runs = np.lib.stride_tricks.sliding_window_view(padded, ORDER) if len(padded) >= ORDER else np.empty((0, ORDER), np.int64)
                counted = pd.DataFrame(runs, columns=places).value_counts().reset_index(name="count")
                yield counted.assign(lang=lang)[["lang", *places, "count"]]

    schema = "lang string, " + ", ".join(f"{c} long" for c in places) + ", count long"
    return labelled.select("lang", "text").mapInPandas(count, schema).groupBy("lang", *places).agg(F.sum("count").alias("count"))


def kneser_ney(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated models from the n-gram counts of every language.

    The longest n-grams use their counts, shorter ones the number of different
    characters seen before them.
    """
    if counts.empty:
        return LanguageModels((), (), (), 0.0)
    places = [f"c{k}" for k in range(ORDER)]
    languages = tuple(sorted(counts["lang"].unique()))
    levels: list[dict[str, pd.Series]] = [{} for _ in range(ORDER)]
    for lang in languages:
        own = counts[counts["lang"] == lang].set_index(places)["count"].astype(float)
        levels[ORDER - 1][lang] = own
        for n in range(ORDER - 1, 0, -1):
            own = own.groupby(level=list(range(1, n + 1))).size().astype(float)
            levels[n - 1][lang] = own
    vocabulary = max(2, len(set().union(*(levels[0][lang].index for lang in languages))))
    grams, backoff = [], []
    lower: dict[str, pd.Series] = {}
    for n in range(1, ORDER + 1):
        every = pd.MultiIndex.from_frame(pd.concat([levels[n - 1][lang].index.to_frame(index=False).set_axis(places[:n], axis=1) for lang in languages]).drop_duplicates())
        table, weights = np.empty((len(every), len(languages)), np.float32), {}
        for column, lang in enumerate(languages):
            own = levels[n - 1][lang]
            own.index = own.index if n > 1 else pd.MultiIndex.from_arrays([own.index.get_level_values(0)])
            seen = own.reindex(every).fillna(0).to_numpy()
            if n == 1:
                total = own.sum()
                p = np.maximum(seen - DISCOUNT, 0) / total + DISCOUNT * len(own) / total / vocabulary
            else:
                context = own.groupby(level=list(range(n - 1)))
                totals, kinds = context.sum(), context.size()
                weight = DISCOUNT * kinds / totals
                weight.index = weight.index if n > 2 else pd.MultiIndex.from_arrays([weight.index])
                totals.index = weight.index
                weights[lang] = weight
                heads, tails = every.droplevel(n - 1), every.droplevel(0)
                heads = heads if n > 2 else pd.MultiIndex.from_arrays([heads])
                tails = tails if n > 2 else pd.MultiIndex.from_arrays([tails])
                w = weight.reindex(heads).fillna(1).to_numpy()
                p = np.maximum(seen - DISCOUNT, 0) / totals.reindex(heads).fillna(1).to_numpy() + w * lower[lang].reindex(tails).fillna(DISCOUNT / vocabulary / 100).to_numpy()
            table[:, column] = np.log(p)
            lower[lang] = pd.Series(p, index=every)
        grams.append(_sorted(every, table))
        if n > 1:
            contexts = weights[languages[0]].index
            for lang in languages[1:]:
                contexts = contexts.union(weights[lang].index)
            values = np.array([np.log(weights[lang].reindex(contexts).fillna(1)) for lang in languages], np.float32).T
            backoff.append(_sorted(contexts, values.reshape(len(contexts), len(languages))))
    return LanguageModels(languages, tuple(grams), tuple(backoff), float(np.log(DISCOUNT / vocabulary / 100)))


def _sorted(index: pd.MultiIndex, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = index.to_frame().to_numpy().astype(np.uint64).reshape(len(index), -1)
    hashes = mixed(letters[:, 0] + np.uint64(1))
    for k in range(1, letters.shape[1]):
        hashes = _extended(hashes, letters[:, k])
    order = np.argsort(hashes)
    return hashes[order], values[order]


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModels:
    """Models of every language in ``labelled`` (doc_id, text, lang), from about ``documents`` texts of each.

    The texts are chosen by a hash of their doc_id. A quarter of them is kept out
    of the counts and calibrates when a text fits no language.
    """
    named = labelled.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30))
    shares = {row["lang"]: min(1.0, documents / row["count"]) for row in named.groupBy("lang").count().collect()}
    if not shares:
        return kneser_ney(pd.DataFrame(columns=["lang", *(f"c{k}" for k in range(ORDER)), "count"]))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    models = kneser_ney(count_grams(named.where(F.col("draw") < 0.75 * share)).toPandas())
    kept_out = identify(named.where((F.col("draw") >= 0.75 * share) & (F.col("draw") < share)), models, ["lang"])
    limits = {}
    for lang, own in kept_out.where("lang = lang_pred").select("lang", "misfit", "letters").toPandas().groupby("lang"):
        usual = float(own["misfit"].median())
        limits[lang] = usual, 1.5 * float(((own["misfit"] - usual) * np.sqrt(own["letters"])).max()) + 1.0
    return LanguageModels(models.languages, models.grams, models.backoff, models.floor, limits)


def identify(docs: DataFrame, models: LanguageModels, keep: list[str]) -> DataFrame:
    """Adds to the columns ``keep`` of ``docs``: lang_pred, score, cross_entropy, misfit, letters and rejected.

    The language with the lowest cross-entropy per character over the whole text
    wins (the first by name if several tie); ``score`` is its share of the
    probability over the text's first hundred characters' worth of evidence. A text is
    rejected if it has no letter or is NULL (``und``, score 0), or if its characters are
    unlikely in every known language: far more than in any text that calibrated the
    models, and ``LEAST_MISFIT`` times more than usual. Texts in several known languages are kept.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNDETERMINED], object)
        usual = np.array([models.limits.get(lang, (0, np.inf)) for lang in names])
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            at = 0
            while at < batch.num_rows:
                upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS, "right")))
                part = batch.slice(at, upto - at)
                at = upto
                entropies, misfit, letters = models.cross_entropies(part.column("text"))
                known = (letters > 0) & bool(models.languages)
                best = np.where(known, entropies.argmin(axis=1) if models.languages else 0, len(models.languages))
                lowest = entropies.min(axis=1) if models.languages else np.zeros(len(letters))
                odds = np.exp((lowest[:, None] - entropies) * np.minimum(letters, 100)[:, None]).sum(axis=1)
                score = np.where(known, 1 / np.maximum(odds, 1), 0.0)
                mean, excess = usual[best].T
                rejected = ~known | (((misfit - mean) * np.sqrt(letters) > excess) & (misfit > LEAST_MISFIT * mean))
                columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(lowest), pa.array(misfit), pa.array(letters), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], [*keep, *added])

    added = ["lang_pred", "score", "cross_entropy", "misfit", "letters", "rejected"]
    kept = docs.select(*keep, *(["text"] if "text" not in keep else []))
    types = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in kept.select(*keep).schema)
    return kept.mapInArrow(predict, types + "lang_pred string, score double, cross_entropy double, misfit double, letters long, rejected boolean")
