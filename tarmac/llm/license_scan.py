"""Search for licence texts, file headers and short notices in documents.

A notice is found by aligning it with the text as patience diff does: words that
both have exactly once are anchors, the longest run of anchors in common order
is kept, and the gaps between them are aligned in the same way.  The share of
the notice's words that are matched is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_COVERAGE = 0.8
# pairs of words that a template has more often than this are not looked up
MAX_PLACES = 4
_WORD = re.compile(r"\w+(?:[.\-]\w+)*")

# short notices in common use, by SPDX identifier
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details.")
# what stands at the top of source files, by SPDX identifier
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                  'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
                  "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                  "permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
} | {f"{short}-{version}": _GNU_HEADER.format(name, version.removesuffix(".0"), name) for short, version, name in (
    ("GPL", "2.0", "General Public License"), ("GPL", "3.0", "General Public License"),
    ("LGPL", "2.1", "Lesser General Public License"), ("LGPL", "3.0", "Lesser General Public License"),
    ("AGPL", "3.0", "Affero General Public License"))}


def license_texts() -> dict[str, str]:
    """The full licence texts that come with the library, by SPDX identifier."""
    folder = files("tarmac.llm").joinpath("licenses")
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def _pairs(words: list[str]) -> Iterator[tuple[str, ...]]:
    """Each word with the one after it; of a single word, the word alone."""
    return zip(words, words[1:]) if len(words) > 1 else zip(words)


class Template:
    """The words of a text to be found, and where each of them stands."""

    def __init__(self, name: str, text: str, min_coverage: float = MIN_COVERAGE):
        self.name = name
        self.words = _WORD.findall(text.lower())
        self.places: dict[str, list[int]] = {}
        for i, word in enumerate(self.words):
            self.places.setdefault(word, []).append(i)
        self.counts = {word: len(at) for word, at in self.places.items()}
        # words that tell most come first
        self.telling = sorted(self.places, key=lambda w: (-len(w) * len(self.places[w]), w))
        pairs: dict[tuple[str, ...], list[int]] = {}
        for i, pair in enumerate(_pairs(self.words)):
            pairs.setdefault(pair, []).append(i)
        # pairs that are frequent in the template don't tell which part of it they are
        self.pairs = {pair: at for pair, at in pairs.items() if len(at) <= MAX_PLACES}
        # A match has at most ``slack`` words inserted or missing before any of its words.  An inserted word
        # breaks one pair and a missing one two; so many are left at least.
        self.slack = max(2, len(self.words) // 4)
        missing = int((1 - min_coverage) * len(self.words) + 1e-9)
        self.least_pairs = max(1, sum(map(len, self.pairs.values())) - 2 * missing - self.slack)

    def is_likely(self, present: set[str], min_coverage: float) -> bool:
        """Whether enough of the words are present."""
        left = len(self.words)
        for word in self.telling:
            if word not in present:
                left -= len(self.places[word])
                if left < min_coverage * len(self.words):
                    return False
        return True


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of matched words of two texts, in ascending order in both."""
    matches: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        once_a, once_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        where = {w: y for y, w in enumerate(b[j:j_end], j) if once_b[w] == 1}
        anchors = _increasing([(x, where[w]) for x, w in enumerate(a[i:i_end], i) if once_a[w] == 1 and w in where])
        if anchors:
            matches += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(edges, edges[1:]) if x + 1 < x2 and y + 1 < y2]
    return sorted(matches)


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that ascends in the second position too."""
    tails: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tails, y)
        before[k] = last[pile - 1] if pile else -1
        tails[pile:pile + 1] = [y]
        last[pile:pile + 1] = [k]
    run, k = [], last[-1] if last else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def find_template(words: list[str], template: Template, starts: list[int], min_coverage: float) -> Iterator[tuple[int, int, int]]:
    """Matched words, first and last word of each occurrence of a template in a text.

    ``starts`` has, for each pair of words that both have, where the template would
    begin.  Places where enough of them lie together are aligned, once or twice each."""
    size, slack = len(template.words), template.slack
    starts.sort()
    k = 0
    while k < len(starts):
        start = starts[k]
        together = bisect_right(starts, start + slack)
        if together - k < template.least_pairs:
            k += 1
            continue
        # the words alone may tell that no match begins up to here
        around = Counter(words[max(0, start):max(0, start + size + 2 * slack)])
        if sum(min(n, around[word]) for word, n in template.counts.items()) < min_coverage * size:
            k = together
            continue
        # where most pairs agree; words inserted at several points may need more room
        most = Counter(starts[k:together]).most_common(1)[0][0]
        for low, high in ((most - slack, most + size + slack), (start, start + size + 2 * slack)):
            low = max(0, low)
            matches = align(template.words, words[low:max(0, high)])
            if len(matches) >= min_coverage * size:
                first, last = low + matches[0][1], low + matches[-1][1]
                yield len(matches), first, last
                k = bisect_left(starts, max(start, last - slack) + 1)
                break
        else:
            k = bisect_right(starts, start + slack // 2)


def find_notices(text: str, templates: list[Template], min_coverage: float) -> Iterator[tuple[str, float, int, int]]:
    """Name, coverage, start and end of each notice's occurrences in a text.

    Only notices of whose words the text has enough are aligned, and only where
    enough pairs of words stand as far apart as in the notice.  Of notices that
    overlap, the one with the most matched words counts.
    """
    lowered = text.lower()
    present = set(_WORD.findall(lowered))
    likely = [t for t in templates if t.is_likely(present, min_coverage)]
    if not likely:
        return
    spans = [m.span() for m in _WORD.finditer(lowered)]
    words = [lowered[a:b] for a, b in spans]
    pairs = list(_pairs(words)) if len(words) > 1 else []
    found = []
    for template in likely:
        places = template.pairs
        each = pairs if len(template.words) > 1 else zip(words)
        starts = [i - at for i, pair in enumerate(each) if pair in places for at in places[pair]]
        for matched, first, last in find_template(words, template, starts, min_coverage):
            found.append((matched, template.name, matched / len(template.words), first, last))
    used: list[tuple[int, int]] = []
    for _, name, coverage, first, last in sorted(found, key=lambda f: (-f[0] * f[2], f[3], f[1])):
        if all(last < a or first > b for a, b in used):
            used.append((first, last))
            yield name, coverage, spans[first][0], spans[last][1]


FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Find licences in whole texts: by default full texts, file headers and short notices.

    Returns doc_id, license, coverage, and start and end of the notice in the
    text, one row per notice found.  Documents without one, null and empty
    texts have no row, nor has an empty table; repeated rows are scanned each.
    """
    sources = [notices] if notices else [NOTICES, HEADERS, license_texts()]
    templates = [Template(name, text, min_coverage) for source in sources for name, text in source.items()]

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("license", "coverage", "start", "end"), n)) for n in
                           find_notices(t or "", templates, min_coverage)] for t in texts])

    return docs.select("doc_id", F.explode(scan("text")).alias("notice")).select("doc_id", "notice.*")
