"""Finding licence notices in documents.

Lines, paragraphs and stretches of words within them are compared to the notices and
paragraphs of common licences by the Dice coefficient over distinct pairs of
neighbouring words. Every match shares one of a template's telling pairs, so only
what stands around such a pair is compared.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and file headers, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-reserved", "All rights reserved."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 2.1 of "
        "the License, or (at your option) any later version.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    (
        "MIT",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES "
        "OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
]

#: Full texts, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Shorter paragraphs of a full text are headings, which other documents have too.
LEAST_WORDS = 10


def full_texts() -> list[tuple[str, str]]:
    """The paragraphs of the full licence texts, each with its licence."""
    return [
        (file.stem, " ".join(paragraph.split()))
        for file in sorted(TEXTS.glob("*.txt"))
        for paragraph in file.read_text().replace("\n \n", "\n\n").split("\n\n")
        if len(paragraph.split()) >= LEAST_WORDS
    ]


TEMPLATES = NOTICES + full_texts()
THRESHOLD = 0.8
BUCKETS = 1 << 16


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; a single word stands for itself."""
    words = F.split(F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")
    return _let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))
        ),
    )


def telling_pairs(text: str, pairs: list[int], least: float) -> dict[int, int]:
    """Pairs, with their places, of which every text that matches a template has at least one.

    A match shares at least the part ``least`` of the template's pairs, so it has one
    out of any set that is larger than the rest; the longest words make the rarest set.
    """
    words = "".join(c if c.isalnum() else " " for c in text).split()
    places = {pair: i for i, pair in reversed(list(enumerate(pairs)))}
    missing = int(len(places) * (1 - least) + 1e-9)
    rarest = sorted(places, key=lambda p: max(map(len, words[places[p] : places[p] + 2]), default=0))
    return {pair: places[pair] for pair in rarest[-missing - 1 :]}


def main_license(found: str) -> Column:
    """The licence whose passages make up most of a document; of equal ones the first to be found."""
    covered = lambda name: F.aggregate(
        F.filter(found, lambda f: f.license == name), F.lit(0), lambda n, f: n + F.length(f.passage)
    )
    names = F.array_distinct(F.transform(found, lambda f: f.license))
    return F.array_max(F.transform(names, lambda name, i: F.struct(covered(name), -i, name.alias("license")))).license


def scan_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """(doc_id, found) for every row of ``documents`` (doc_id, text).

    ``found`` lists the passages that match a template with a Dice coefficient of at
    least ``threshold``, each with its best template: (license, score, passage). For
    each paragraph these are its lines, itself, and then stretches of words as long as
    a template, unless their line or paragraph is listed for the same licence; of
    stretches that overlap, the one that shares most with its template counts. Of equal
    scores the template listed first wins; a template that several licences share is
    listed for each of them. A null or empty text has an empty list.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    known = documents.sparkSession.createDataFrame(list(enumerate(t for _, t in templates)), "place int, text string")
    known = {r.place: r.pairs for r in known.select("place", word_pairs(F.col("text")).alias("pairs")).collect()}
    least = threshold / (2 - threshold)
    # Templates with equal pairs are one, under the licences of all.
    licenses: dict[frozenset, dict[str, int]] = {}
    for place, (name, _) in enumerate(templates):
        licenses.setdefault(frozenset(known[place]), {}).setdefault(name, place)
    distinct = [(next(iter(names.values())), list(names)) for names in licenses.values()]
    buckets: list[list] = [[] for _ in range(BUCKETS)]
    for i, (place, _) in enumerate(distinct):
        for pair, at in telling_pairs(templates[place][1], known[place], least).items():
            buckets[pair % BUCKETS].append({"pair": pair, "place": i, "at": at})
    index = F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<pair: long, place: int, at: int>>>")
    own = [{"licenses": names, "n": len(known[i]), "pairs": list(dict.fromkeys(known[i]))} for i, names in distinct]
    own = F.from_json(F.lit(json.dumps(own)), "array<struct<licenses: array<string>, n: int, pairs: array<long>>>")

    def candidates(pairs: Column) -> Column:
        """Templates with a telling pair here, and where each would start."""
        bucket = lambda i: F.get(index, F.pmod(F.get(pairs, i), F.lit(BUCKETS)).cast("int"))
        places = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.size(bucket(i)) > 0)
        return F.array_distinct(
            F.flatten(
                F.transform(
                    places,
                    lambda i: F.transform(
                        F.filter(bucket(i), lambda e: e.pair == F.get(pairs, i)),
                        lambda e: F.struct(e.place.alias("place"), F.greatest(i - e.at, F.lit(0)).alias("start")),
                    ),
                )
            )
        )

    def compared(pairs: Column, place: Column, start: Column) -> Column:
        """How well distinct pairs match a template; null if their number alone rules it out."""

        def against(template: Column) -> Column:
            size, full = F.size(pairs), F.size(template.pairs)
            common = F.size(F.array_intersect(pairs, template.pairs))
            result = F.struct(
                (2 * common / (size + full)).alias("score"),
                common.alias("common"),
                (-place).alias("order"),
                start.alias("start"),
                (start + template.n).alias("end"),
                template.licenses.alias("licenses"),
            )
            return F.when((size >= full * least) & (size <= full / least), result)

        return _let(F.get(own, place), against)

    def whole(passage: Column) -> Column:
        """The best template for all of a passage."""

        def best(pairs: Column) -> Column:
            places = F.array_distinct(F.transform(candidates(pairs), lambda c: c.place))
            return _let(
                F.array_distinct(pairs),
                lambda p: F.array_max(
                    F.transform(
                        F.filter(F.transform(places, lambda t: compared(p, t, F.lit(0))), lambda m: m.score >= threshold),
                        lambda m: F.struct(m.score.alias("score"), m.order.alias("order"), m.licenses.alias("licenses")),
                    )
                ),
            )

        return _let(word_pairs(passage), best)

    def stretches(pairs: Column, starts: Column) -> Column:
        """The best matches of word stretches that do not overlap, in text order."""
        scored = F.transform(
            starts,
            lambda c: compared(F.array_distinct(F.slice(pairs, c.start + 1, F.get(own, c.place).n)), c.place, c.start),
        )
        ranked = F.transform(
            F.filter(scored, lambda m: m.score >= threshold),
            lambda m: F.struct(m.common.alias("common"), m.score.alias("score"), m.order.alias("order"), m.start.alias("start"), m.end.alias("end"), m.licenses.alias("licenses")),
        )
        apart = lambda kept, m: ~F.exists(kept, lambda k: (k.start <= m.end) & (m.start <= k.end))
        chosen = _let(
            F.sort_array(ranked, asc=False),
            lambda r: F.aggregate(
                r, F.filter(r, lambda _: F.lit(False)), lambda kept, m: F.when(apart(kept, m), F.concat(kept, F.array(m))).otherwise(kept)
            ),
        )
        return F.array_sort(chosen, lambda a, b: a.start - b.start)

    def listed(best: Column, passage: Column) -> Column:
        return F.transform(
            best.licenses, lambda name: F.struct(name.alias("license"), best.score.alias("score"), passage.alias("passage"))
        )

    def notices(block: Column, pairs: Column, starts: Column) -> Column:
        """All that is found in a paragraph which has telling pairs."""
        lines = F.transform(F.split(block, r"\r?\n"), lambda p: F.struct(whole(p).alias("best"), p.alias("passage")))
        paragraph = F.when(block.contains("\n"), whole(block))
        word = r"[\p{L}\p{N}]+"
        line_of = lambda found: F.flatten(
            F.transform(found, lambda f, i: F.array_repeat(i, F.regexp_count(f.passage, F.lit(word))))
        )

        def together(t: Column) -> Column:
            def repeats(m: Column) -> Column:
                first, last = F.get(t.line_of, m.start), F.get(t.line_of, F.least(m.end, F.size(t.line_of) - 1))
                in_line = (first == last) & F.arrays_overlap(F.get(t.lines, first).best.licenses, m.licenses)
                return F.coalesce(in_line, F.lit(False)) | F.coalesce(F.arrays_overlap(t.paragraph.licenses, m.licenses), F.lit(False))

            within = F.filter(stretches(pairs, starts), lambda m: ~repeats(m))
            cut = lambda m: F.rtrim(F.array_join(F.slice(t.words, m.start + 1, m.end - m.start + 1), ""))
            return F.flatten(
                F.concat(
                    F.transform(F.filter(t.lines, lambda f: f.best.isNotNull()), lambda f: listed(f.best, f.passage)),
                    F.transform(F.filter(F.array(t.paragraph), lambda b: b.isNotNull()), lambda b: listed(b, block)),
                    F.transform(within, lambda m: listed(m, cut(m))),
                )
            )

        words = F.regexp_extract_all(block, F.lit(word + r"[^\p{L}\p{N}]*"), F.lit(0))
        return _let(
            lines,
            lambda f: _let(
                F.struct(f.alias("lines"), line_of(f).alias("line_of"), paragraph.alias("paragraph"), words.alias("words")), together
            ),
        )

    def scanned(block: Column) -> Column:
        return _let(word_pairs(block), lambda p: _let(candidates(p), lambda c: F.when(F.size(c) > 0, notices(block, p, c))))

    blocks = F.split(F.coalesce("text", F.lit("")), r"\r?\n[ \t]*\r?\n")
    found = F.flatten(F.filter(F.transform(blocks, scanned), lambda f: f.isNotNull()))
    return documents.select("doc_id", found.alias("found"))
