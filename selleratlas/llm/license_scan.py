"""Licence notices and texts, by similarity of word pairs to known templates.

Each line, each paragraph and the whole text is normalised to lower-case words
and compared with the templates by the Dice coefficient of their sets of
adjacent word pairs. Two sets can only be similar if their sizes are, so sizes
choose the templates that a piece is compared with.

Whole licences also stand inside longer files. A text that holds enough of such
a template's pairs is searched for the run of words most like it.

Null and empty texts have no matches; every input row gives a row.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Published licence notices, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
)
#: Licences that share most of their text with another one, and what they add to it.
ADDED = (
    ("AGPL-3.0", "GPL-3.0", "GNU Affero General Public License. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software."),
    ("CC-BY-NC-4.0", "CC-BY-4.0", "Attribution-NonCommercial 4.0 International. NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation."),
    ("CC-BY-ND-4.0", "CC-BY-4.0", "Attribution-NoDerivatives 4.0 International. Creative Commons Attribution-NoDerivatives 4.0 International Public License."),
)


def _whole_texts() -> tuple[tuple[str, str], ...]:
    """The files of ``license_texts``, also from a zipped package; what follows ``_`` in a name tells versions apart."""
    files = sorted((f for f in resources.files("selleratlas.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text(encoding="utf-8")) for f in files]
    return (*texts, *((name, f"{dict(texts)[base]}\n{more}") for name, base, more in ADDED))


TEXTS = _whole_texts()
WORD = re.compile(r"[^\W_]+")
#: A line without words, such as an empty one of a comment, ends a paragraph.
PARAGRAPH = re.compile(r"\n(?:[^\w\n]|_)*\n")
MATCHES = "doc_id long, licenses array<struct<license: string, dice: double, start: long, end: long>>"


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def like_runs(pairs: list[tuple[str, str]], template: set[tuple[str, str]], threshold: float) -> Iterator[tuple[float, float, int, int]]:
    """``(margin, dice, start, end)`` of runs of ``pairs`` at least as similar to ``template`` as the threshold, from left to right.

    A run is similar enough if 2 - threshold for each distinct pair in the
    template less threshold for each other one comes to threshold * template
    size. So the run of the highest sum is sought: its end from the left, then its start
    from that end. ``margin`` is the sum beyond what is needed; it grows with the similarity and with the length.
    """
    need, floor = threshold * len(template), 0

    def peak(places: range) -> tuple[int, int, int, int]:
        """Steps to the highest sum, distinct pairs and hits up to there, and steps walked."""
        seen: set[tuple[str, str]] = set()
        top, best, hits = 0.0, (0, 0, 0), 0
        for step, i in enumerate(places, 1):
            if pairs[i] not in seen:
                seen.add(pairs[i])
                hits += pairs[i] in template
                value = 2 * hits - threshold * len(seen)
                if value > top:
                    top, best = value, (step, len(seen), hits)
                elif value <= 0 or top - value > need:
                    return *best, step
        return *best, len(places)

    while floor < len(pairs):
        ahead, _, _, walked = peak(range(floor, len(pairs)))
        end = floor + ahead
        start = end - peak(range(end - 1, floor - 1, -1))[0]
        # Pairs before the start no longer count as seen, which can move the end.
        length, size, hits, _ = peak(range(start, len(pairs)))
        dice = 2 * hits / (size + len(template))
        if dice >= threshold:
            yield 2 * hits - threshold * size - need, dice, start, start + length
            floor = start + length
        else:
            floor += walked


class LicenseMatcher:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES + TEXTS, threshold: float = 0.8):
        self.threshold = threshold
        self.templates = sorted(((name, pairs) for name, text in templates if (pairs := word_pairs(text))), key=lambda t: len(t[1]))
        self.sizes = [len(pairs) for _, pairs in self.templates]
        self.having: dict[tuple[str, str], list[int]] = {}
        for i, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.having.setdefault(pair, []).append(i)
        #: Least ratio of the sizes of two similar sets, a little less so that rounding drops none.
        self.span = self.threshold / (2 - self.threshold) - 1e-9
        self.known = self.having.keys()
        several_lines = {(name, frozenset(word_pairs(text))) for name, text in templates if "\n" in text.strip()}
        self.whole = [i for i, (name, pairs) in enumerate(self.templates) if (name, frozenset(pairs)) in several_lines]

    def best(self, text: str) -> tuple[float, str] | None:
        """The most similar template at or above the threshold; of equals, the first name."""
        pairs = word_pairs(text)
        low, high = bisect_left(self.sizes, len(pairs) * self.span), bisect_right(self.sizes, len(pairs) / self.span)
        if low >= high or len(common := pairs & self.known) < self.span * self.sizes[low]:
            return None
        shared = Counter(i for pair in common for i in self.having[pair] if low <= i < high)
        scores = [(2 * n / (len(pairs) + self.sizes[i]), self.templates[i][0]) for i, n in shared.items()]
        return min((s for s in scores if s[0] >= self.threshold), key=lambda s: (-s[0], s[1]), default=None)

    def inside(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(license, dice, start, end)`` of whole licences anywhere in a text; where several fit, the one that explains most of it."""
        common = word_pairs(text) & self.known
        if not self.whole or len(common) < self.span * self.sizes[self.whole[0]]:
            return []
        held = [i for i in self.whole if len(common) >= self.span * self.sizes[i] and len(common & self.templates[i][1]) >= self.span * self.sizes[i]]
        if not held:
            return []
        words = [(m.group().lower(), m.start(), m.end()) for m in WORD.finditer(text)]
        pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
        runs = [(-margin, self.templates[i][0], dice, words[s][1], words[e][2]) for i in held for margin, dice, s, e in like_runs(pairs, self.templates[i][1], self.threshold)]
        found: list[tuple[str, float, int, int]] = []
        for _, name, dice, start, end in sorted(runs):
            if all(end <= s or e <= start for _, _, s, e in found):
                found.append((name, dice, start, end))
        return found

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(license, dice, start, end)`` of whole licences, of matching lines outside them, and of paragraphs and the whole text where nothing in them matches."""
        found = self.inside(text)
        whole = list(found)

        def look(start: int, end: int) -> None:
            if end > start and all(end <= s or e <= start for _, _, s, e in whole) and (best := self.best(text[start:end])):
                found.append((best[1], best[0], start, end))

        start = 0
        for line in text.split("\n"):
            look(start, start + len(line))
            start += len(line) + 1
        breaks = [(m.start(), m.end()) for m in PARAGRAPH.finditer(text)]
        starts, ends = [0, *(e for _, e in breaks)], [*(s for s, _ in breaks), len(text)]
        wider = list(zip(starts, ends)) + ([(0, len(text))] if breaks else [])
        for start, end in wider:
            if text.find("\n", start, end) >= 0 and not any(start <= s and e <= end for _, _, s, e in found):
                look(start, end)
        return sorted(found, key=lambda m: (m[2], m[3]))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES + TEXTS, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``licenses`` (license, dice, start, end) for every row of ``docs`` (``doc_id``, ``text``)."""
    matches = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, threshold)
        for batch in batches:
            found = [[dict(zip(("license", "dice", "start", "end"), m)) for m in matcher.scan(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, matches)], ["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, MATCHES)
