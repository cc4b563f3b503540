"""Find licence notices and texts in documents.

Text is normalised to lower-case words, and passages are compared to templates
by the Dice coefficient of their sets of word bigrams. A coefficient of t is
out of reach unless the sizes of the two sets differ by less than the factor
``(2 - t) / t``, which leaves few templates for each passage.

The passages of a document are its lines, and the longest runs of lines in
which at least half of the bigrams are known from templates, so that a licence
text that spans many lines is compared as a whole. Notices that share their line
with other text are found in windows: stretches from one bigram of a template to
another, about as long as the template. A shorter window counts as filled up to
the template's size with other words. A window is left out if a better match
already explains more than half of the bigrams that it shares with its template.

A passage is reported once, with the template that fits best (ties: the first
name). Null and empty texts have no passages. Repeated rows and null ids are
documents like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.llm.textbytes import ALPHANUMERIC, Stretches, sliced_texts, words

#: How a notice names its licence; each is combined with each name.
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}",
           "This work is licensed under the {}", "This software is licensed under the {}"]

#: Names of licences as notices write them, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

#: Whole licence texts, one file for each licence. Those of GPL-3.0, AGPL-3.0 and the CC licences
#: are not among them: they are so alike that one would be taken for another if only some were.
WHOLE_TEXTS = Path(__file__).parent / "licence_texts"

#: Longer notices and licence texts, without names and years.
TEXTS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License."""],
    "GPL-3.0": ["""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "Proprietary": ["All rights reserved."],
}

#: Bigrams of a template that mark lines at most. Longer texts hold so much common wording that
#: ordinary lines would count as part of them; they are found in windows.
LINE_BIGRAMS = 250

FOUND = "array<struct<licence: string, dice: double, first_line: int, last_line: int>>"


def all_templates() -> list[tuple[str, str]]:
    notices = [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]
    whole = [(path.stem, path.read_text(encoding="utf-8")) for path in WHOLE_TEXTS.glob("*.txt")]
    return sorted(notices + whole + [(licence, text) for licence, texts in TEXTS.items() for text in texts])


class Templates:
    """Bigram sets of templates, by size."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.sets, lengths = [], {}
        for texts in sliced_texts(pa.array([text for _, text in templates], pa.string())):
            found = words(texts, ALPHANUMERIC, lower=True)
            for i in range(len(texts)):
                grams = Stretches(found.hashes[found.first[i]:found.first[i + 1]]).grams(2)
                self.sets.append((templates[texts.first + i][0], frozenset(grams.tolist())))
                lengths[self.sets[-1]] = len(grams)
        self.sets = sorted((s for s in self.sets if s[1]), key=lambda s: len(s[1]))
        self.sizes = np.array([len(s) for _, s in self.sets])
        self.lengths = [lengths[s] for s in self.sets]
        self.known = np.unique(np.array([g for _, s in self.sets for g in s], dtype=np.uint64))
        marks = np.array([g for _, s in self.sets if len(s) <= LINE_BIGRAMS for g in s], dtype=np.uint64)
        self.marks_line = np.isin(self.known, marks)
        self.has = [np.isin(self.known, np.array(list(s), dtype=np.uint64)) for _, s in self.sets]

    def windows(self, grams: np.ndarray, hit: np.ndarray, which: np.ndarray, ends: np.ndarray) -> list[tuple]:
        """Stretches of bigrams that match a template, best first: (coefficient, template, begin, end).

        ``hit``: where known bigrams stand, ``which`` they are, and where the text of each ``ends``.
        """
        found = []
        for template, (name, _) in enumerate(self.sets):
            size, mine = int(self.sizes[template]), self.has[template][which]
            at = hit[mine]
            reach = int(self.lengths[template] * (2 - self.least) / self.least + 1e-9)
            stop = np.searchsorted(at, np.minimum(at + reach, ends[mine]))
            enough = stop - np.arange(len(at)) >= max(self.least * size - 1e-9, 1)
            for i in np.flatnonzero(enough & (np.diff(at, prepend=-2) > 1)):
                inside = at[i:stop[i]] - at[i]
                new = np.zeros(inside[-1] + 1, dtype=np.int64)
                new[np.unique(grams[at[i]:at[i] + len(new)], return_index=True)[1]] = 1
                shared = np.cumsum(new[inside])
                dice = 2 * shared / (np.maximum(np.cumsum(new)[inside], size) + size)
                best = int(dice.argmax())
                if dice[best] >= self.least:
                    found.append((-float(dice[best]), -int(shared[best]), name, int(at[i]), int(at[i] + inside[best] + 1), template))
        return [(-dice, template, begin, end) for dice, _, _, begin, end, template in sorted(found)]

    def best(self, grams: np.ndarray) -> tuple[int, float] | None:
        """The template that fits a passage best, if one reaches the least coefficient."""
        passage = frozenset(grams.tolist())
        reach = (2 - self.least) / self.least
        lo, hi = np.searchsorted(self.sizes, [len(passage) / reach - 1e-9, len(passage) * reach + 1e-9])
        fits = [(2 * len(passage & s) / (len(passage) + len(s)), name, i) for i, (name, s) in enumerate(self.sets[lo:hi], lo)]
        dice, _, template = min(fits, key=lambda f: (-f[0], f[1]), default=(0.0, "", 0))
        return (template, dice) if dice >= self.least else None


def licences(docs: DataFrame, least: float = 0.8, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id`` and ``licences``, the passages of each document that match a template."""
    texts_of = templates if templates is not None else all_templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(texts_of, least)
        sieve = np.zeros(1 << 16, dtype=bool)
        sieve[known.known & np.uint64(0xFFFF)] = True
        for batch in batches:
            for texts in sliced_texts(batch.column("text")):
                out: list[list[dict]] = [[] for _ in range(len(texts))]
                found = words(texts, ALPHANUMERIC, lower=True)
                grams = Stretches(found.hashes).grams(2)
                hit = np.flatnonzero(sieve[grams & np.uint64(0xFFFF)])
                hit = hit[np.isin(grams[hit], known.known)]
                breaks = np.flatnonzero(texts.data == 0x0A)
                line = np.searchsorted(breaks, found.starts)
                owner = np.searchsorted(found.first, hit, side="right") - 1
                in_text = hit + 1 < found.first[owner + 1]
                hit, owner = hit[in_text], owner[in_text]
                which = np.searchsorted(known.known, grams[hit])
                marking = known.marks_line[which]
                marks = hit[marking]
                explained = np.zeros(len(hit), dtype=bool)
                matches: list[tuple] = []
                passages: set[tuple[int, int, int]] = set()
                for doc, at in {(int(d), int(x)) for d, x in zip(owner[marking], line[marks])}:
                    passages.add((doc, at, at))
                run: list[int] = []
                for doc, at, _ in [*sorted(passages), (-1, -1, -1)]:
                    a, b = np.clip(np.searchsorted(line, [at, at + 1]), found.first[doc], found.first[doc + 1])
                    inside = np.searchsorted(marks, [a, b])
                    mostly = doc >= 0 and 2 * (inside[1] - inside[0]) >= b - a - 1
                    follows = run and run[0] == doc and at <= run[2] + 2 and mostly
                    if follows:
                        run[2] = at
                        continue
                    if run:
                        passages.add(tuple(run))
                    run = [doc, at, at] if mostly else []
                for doc, first, last in sorted(passages):
                    a = max(np.searchsorted(line, first), found.first[doc])
                    b = min(np.searchsorted(line, last + 1), found.first[doc + 1])
                    match = known.best(grams[a:b - 1]) if b - a > 1 else None
                    if match:
                        matches.append((int(doc), int(first), int(last), int(a), *match))
                        inside = slice(*np.searchsorted(hit, [a, b - 1]))
                        explained[inside] |= known.has[match[0]][which[inside]]
                for dice, template, a, b in known.windows(grams, hit, which, found.first[owner + 1] - 1):
                    inside = slice(*np.searchsorted(hit, [a, b]))
                    shared = known.has[template][which[inside]]
                    if 2 * np.count_nonzero(shared & explained[inside]) <= np.count_nonzero(shared):
                        explained[inside] |= shared
                        doc = int(np.searchsorted(found.first, a, side="right")) - 1
                        matches.append((doc, int(line[a]), int(line[b]), a, template, dice))
                for doc, first, last, _, template, dice in sorted(matches):
                    base = np.searchsorted(breaks, texts.offsets[doc])
                    out[doc].append({"licence": known.sets[template][0], "dice": dice, "first_line": int(first - base),
                                     "last_line": int(last - base)})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)),
                     pa.array(out, pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()),
                                                       ("first_line", pa.int32()), ("last_line", pa.int32())])))],
                    names=["doc_id", "licences"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, licences {FOUND}")
