"""Hashed word shingles of whole texts, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time (one document at least).
SLICE_BYTES = 4_000_000

_RANDOM = np.random.default_rng(7)
_LETTER = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
#: Bytes that make up words when punctuation counts as space.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_PLACES = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit of the result depends on every bit of the value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``size`` bytes of text, these bytes, and where each text starts (NULL counts as empty)."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, upto - at), data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _SOLID) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (by default a run of characters other than ASCII white space), and where each text's words start."""
    solid = letters[data]
    places = np.flatnonzero(solid)
    if not len(places):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    begins = np.ones(len(places), bool)
    begins[1:] = np.diff(places) > 1
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[np.searchsorted(places, text_starts[solid[text_starts]])] = True
    firsts = np.flatnonzero(begins)
    lengths = np.diff(np.append(firsts, len(places)))
    powers = np.cumprod(np.full(int(lengths.max()), _PLACES))
    inside = np.arange(len(places)) - np.repeat(firsts, lengths)
    words = np.add.reduceat(_LETTER[data[places]] * powers[inside], firsts)
    return mixed(words + lengths.astype(np.uint64)), np.searchsorted(places[firsts], offsets)


def shingle_hashes(hashes: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Per word: a hash of it and the ``words`` - 1 that follow in its text, as far as there are any."""
    last = starts[1:].repeat(np.diff(starts))
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    place = np.arange(len(hashes))
    combined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        here = np.where(place + k < last, padded[k : k + len(hashes)], np.uint64(0))
        combined = mixed(combined + here + np.uint64(k + 1))
    return combined


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Per text: the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, starts = word_hashes(data, offsets)
    combined = shingle_hashes(hashes, starts, words)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        sets.append(np.unique(combined[a : max(b - words + 1, a + 1)]) if b > a else combined[:0])
    return sets
