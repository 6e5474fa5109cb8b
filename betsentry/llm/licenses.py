"""License scan: MinHash bands over text windows find templates, exact containment confirms them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.shingles import ALPHANUMERIC, mixed, shingle_hashes, text_slices, word_hashes

#: What the Creative Commons licenses are called in full.
_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike",),
    "BY-NC": ("Attribution-NonCommercial",),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike",),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """Notices of a license of the GNU family, in one version."""
    title = f"[GNU {kind}] Public License"
    published = f"it under the terms of the {title} as published by the Free Software Foundation"
    return (
        f"This work is licensed under the {title}, [version {version}]",
        f"under the {title}, [version {version}]",
        f"under the terms of the {title} [v{version}]",
        f"under the {title} [v{version}]",
        f"{published}, either [version {version} of] the License",
        f"{published}, [version {version} of] the License",
    )


def _commons(kind: str, version: str) -> tuple[str, ...]:
    """Notices of a Creative Commons license, in one version."""
    return (
        f"Licensed under [CC {kind} {version}]",
        f"CC {kind} {version}",
        f"creativecommons.org/licenses/[{kind}/{version}]",
        *(f"licensed under a Creative Commons [{title} {version}] {area} License" for title in _COMMONS[kind] for area in ("International", "Unported")),
        *(f"licensed under a Creative Commons [{title} {version}] License" for title in _COMMONS[kind]),
    )


#: Wording of common license notices, by license. Words in brackets tell it from other licenses and versions: they must be there.
NOTICES = {
    "all-rights-reserved": ("All rights reserved",),
    "Apache-1.1": ("Licensed under the Apache License, [Version 1.1]", "The Apache Software License, [Version 1.1]"),
    "Apache-2.0": (
        "Licensed under the [Apache] License, [Version 2.0]",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.[apache.org]",
    ),
    "MIT": (
        "Released under the [MIT] License",
        "Licensed under the [MIT] License",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "[provided that] the above copyright notice and this permission notice appear in all copies",
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": ("under the [BSD 2-Clause] License",),
    "BSD-3-Clause": (
        "under the [BSD 3-Clause] License",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
    ),
    **{f"GPL-{version}.0": _gnu("General", version) for version in "123"},
    "LGPL-2.0": _gnu("Library General", "2"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "MPL-1.1": ("The contents of this file are subject to the [Mozilla] Public License [Version 1.1]",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the [Mozilla] Public License, [v. 2.0]",),
    "CC0-1.0": (
        "CC0 1.0",
        "under CC0",
        "creativecommons.org/[publicdomain/zero]/1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain", "under the Unlicense"),
    **{f"CC-{kind}-{version}": _commons(kind, version) for kind in _COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
}

#: Words by which a bracketed phrase may be shifted against the rest of its notice.
SHIFT = 2

#: A window as similar to a template as 0.6 shares a band with probability 1 - (1 - 0.6**2)**32 > 0.999999.
BANDS, BAND_ROWS = 32, 2

_SALTS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))


def band_keys(window: np.ndarray) -> list[tuple[int, int]]:
    """The band keys of the MinHash signature of a window's shingles."""
    signature = mixed(window[:, None] + _SALTS).min(axis=0).reshape(BANDS, BAND_ROWS)
    return list(enumerate((signature[:, 0] * np.uint64(3) + signature[:, 1]).tolist()))


def phrase_places(hashes: np.ndarray, phrase: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of the places at which the words of a phrase stand in a row."""
    places = places[places <= len(hashes) - len(phrase)]
    for k, word in enumerate(phrase):
        places = places[hashes[places + k] == word]
    return places


def text_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), ALPHANUMERIC)[0]


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where the values are that a sorted list holds."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values) if len(known) else np.empty(0, np.int64)


class Templates:
    """Notices as shingles, found by the bands of their signatures; those of at most ``words`` words as whole phrases."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], words: int):
        self.words = words
        self.names: list[str] = []
        self.shingles: list[np.ndarray] = []
        self.required: list[list[tuple[int, np.ndarray]]] = []
        self.phrases: list[tuple[str, np.ndarray]] = []
        self.bands: dict[tuple[int, int], list[int]] = defaultdict(list)
        for name, text in ((name, text) for name, texts in notices.items() for text in texts):
            hashes = text_words(text)
            if len(hashes) <= words:
                self.phrases.append((name, hashes))
                continue
            shingles = shingle_hashes(hashes, np.array([0, len(hashes)]), words)[: len(hashes) - words + 1]
            for key in band_keys(shingles):
                self.bands[key].append(len(self.names))
            self.names.append(name)
            self.shingles.append(shingles)
            self.required.append([(len(text_words(text[: m.start()])), text_words(m[1])) for m in re.finditer(r"\[(.*?)\]", text)])
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *self.shingles]))
        self.sizes = sorted({len(x) for x in self.shingles})
        self.first_words = np.unique(np.array([phrase[0] for _, phrase in self.phrases], np.uint64))

    def short_notices(self, hashes: np.ndarray, starts: np.ndarray) -> dict[int, dict[str, tuple[int, int]]]:
        """Per text with a short notice: the licenses, each with containment 100 and its first word."""
        found: dict[int, dict[str, tuple[int, int]]] = defaultdict(dict)
        begins = among(hashes, self.first_words)
        for name, phrase in self.phrases:
            places = phrase_places(hashes, phrase, begins)
            texts = np.searchsorted(starts, places, "right") - 1
            for text, place in zip(texts.tolist(), places.tolist()):
                if place + len(phrase) <= starts[text + 1]:
                    first = place - int(starts[text])
                    found[text][name] = 100, min(first, found[text].get(name, (100, first))[1])
        return found

    def scan(self, hashes: np.ndarray, text: np.ndarray, percent: int, best: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        """Per license found in a text's words and shingles, or before: the highest containment in percent, and the first word of that place."""
        hits = among(text, self.known)
        for size in self.sizes if len(hits) else ():
            # Windows overlap by three quarters, so one of them misses at most a quarter of a notice; those with too few known shingles are passed over.
            step = max(1, size // 4)
            firsts = np.unique(np.maximum(hits[:, None] // step - np.arange(-(-size // step)), 0)) * step
            inside = np.searchsorted(hits, firsts + size) - np.searchsorted(hits, firsts)
            for first in firsts[100 * inside >= (percent - 25) * size].tolist():
                for template in {t for key in band_keys(text[first : first + size]) for t in self.bands.get(key, ())}:
                    whole, name = self.shingles[template], self.names[template]
                    begin = max(0, first - step)
                    if best.get(name, (0, 0))[0] == 100 and best[name][1] <= begin:
                        continue  # an earlier whole notice stands
                    shared, own, there = np.intersect1d(whole, text[begin : begin + len(whole) + 2 * step], return_indices=True)
                    contained = 100 * len(shared) // len(np.unique(whole))
                    if not len(shared) or contained < percent:
                        continue
                    start = begin + int(np.median(there - own))
                    place = contained, max(0, start)
                    if (place[0], -place[1]) > (best.get(name, (0, 0))[0], -best.get(name, (0, 0))[1]) and all(
                        len(phrase_places(hashes, phrase, np.arange(max(0, start + at - SHIFT), max(0, start + at + SHIFT + 1)))) for at, phrase in self.required[template]
                    ):
                        best[name] = place
        return best


def scan_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, words: int = 5, percent: int = 80) -> DataFrame:
    """License notices in whole texts: one row per document (doc_id, text) and license found.

    A notice is found where at least ``percent`` of its ``words``-word shingles stand
    close together, with the words that tell its version; one of at most ``words`` words only as a whole.
    Case and punctuation do not count. Returns doc_id, license, containment (in percent) and
    first_word (about where the notice begins). Texts that are NULL, empty or without a notice give no row; repeated
    rows give repeated results. ``notices`` is a short list that every task holds.
    """
    templates = Templates(notices, words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows, data, offsets in text_slices(batch, "text"):
                hashes, starts = word_hashes(data, offsets, ALPHANUMERIC)
                shingles = shingle_hashes(hashes, starts, words)
                short = templates.short_notices(hashes, starts)
                for row, (doc_id, a, b) in enumerate(zip(rows.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist())):
                    found = templates.scan(hashes[a:b], shingles[a:b], percent, short.get(row, {}))
                    out += [(doc_id, name, *place) for name, place in sorted(found.items())]
            columns = list(zip(*out)) or [()] * 4
            types = (pa.int64(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["doc_id", "license", "containment", "first_word"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, license string, containment int, first_word long")
