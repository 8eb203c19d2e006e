"""Licence notices in documents, found by patience alignment with known notices."""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrate.llm.common import map_batches, read

TOKEN = re.compile(r"\w+")
GROUP = re.compile(r"\{([^}]*)\}")
MIN_COVERAGE = 0.85

# Licences by SPDX identifier, with the name that notices give them. The words of each pair of braces tell a licence from others: they
# must stand in the text as they are, one after the other.
NAMES = (
    ("MIT", "the {MIT License}"),
    ("ISC", "the {ISC License}"),
    ("BSD-2-Clause", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "the {BSD 3-Clause} License"),
    ("Apache-2.0", "the {Apache} License, {Version 2.0}"),
    ("MPL-2.0", "the {Mozilla Public License}, {version 2.0}"),
    ("EPL-2.0", "the {Eclipse Public License}, {version 2.0}"),
    ("GPL-2.0", "the {GNU General Public License}, {version 2}"),
    ("GPL-3.0", "the {GNU General Public License}, {version 3}"),
    ("LGPL-2.1", "the {GNU Lesser General Public License}, {version 2.1}"),
    ("LGPL-3.0", "the {GNU Lesser General Public License}, {version 3}"),
    ("AGPL-3.0", "the {GNU Affero General Public License}, {version 3}"),
)
USES = ("This work is licensed under", "Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of")

# Texts and standard headers of public licences.
TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, {to any person obtaining a copy of this software} and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
        whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT", """Permission is hereby granted, free of charge, {to any person obtaining a copy of this software} and associated
        documentation files"""),
    ("ISC", """{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        {Neither the name of} the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the {Mozilla Public License}, {v. 2.0}. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("Apache-2.0", "{Apache License} {Version 2.0}, January 2004"),
    ("GPL-2.0", "{GNU General Public License} {Version 2}, June 1991"),
    ("GPL-3.0", "{GNU General Public License} {Version 3}, 29 June 2007"),
    ("LGPL-2.1", "{GNU Lesser General Public License} {Version 2.1}, February 1999"),
    ("LGPL-3.0", "{GNU Lesser General Public License} {Version 3}, 29 June 2007"),
    ("AGPL-3.0", "{GNU Affero General Public License} {Version 3}, 19 November 2007"),
)
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the
    Free Software Foundation, {{either version {version}}} of the License, or (at your option) any later version."""
CC_TERMS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def all_notices() -> list[tuple[str, str]]:
    """Every known notice: names in their usual surroundings, texts, headers, Creative Commons terms and SPDX lines."""
    named, out = list(NAMES), list(TEXTS)
    for terms in ("", "NC", "SA", "ND", "NC-SA", "NC-ND"):
        short = "-".join(["BY", *terms.split("-")]).rstrip("-")
        long = "-".join(["Attribution", *(CC_TERMS[t] for t in terms.split("-") if t)])
        for version, kind in (("3.0", "Unported"), ("4.0", "International")):
            named += [(f"CC-{short}-{version}", f"{{CC {short} {version}}}"), (f"CC-{short}-{version}", f"a {{Creative Commons {long} {version}}} {kind} License")]
    for license, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")):
        versions = {name.removeprefix(f"{license}-"): name for name, _ in NAMES if name.startswith(f"{license}-")}
        out += [(name, GNU_HEADER.format(name=f"GNU {kind}General Public License", version=v.removesuffix(".0"))) for v, name in versions.items()]
    out += [(license, f"{use} {name}") for license, name in named for use in USES]
    out += [(license, f"{{SPDX-License-Identifier: {license}}}") for license in sorted({license for license, _ in named})]
    return out


class Notice:
    """A notice's words, and the groups of them that a text must hold unchanged."""

    def __init__(self, license: str, text: str) -> None:
        self.license = license
        self.words = TOKEN.findall(text.lower())
        self.groups = [TOKEN.findall(g.lower()) for g in GROUP.findall(text)] or [self.words[:1]]
        self.needed = frozenset().union(*self.groups)
        self.at = places(self.words, self.groups[0])[0]  # of the first group


def places(words: list[str], group: list[str]) -> list[int]:
    """Where the words of ``group`` stand one after the other."""
    out, i, n = [], -1, len(group)
    while True:
        try:
            i = words.index(group[0], i + 1)
        except ValueError:
            return out
        if words[i : i + n] == group:
            out.append(i)


def rising(values: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before[i] = at[k - 1] if k else -1
        tops[k : k + 1], at[k : k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists.

    Equal words at both ends pair up. Then words that occur once in each list are anchors; a longest
    rising subsequence of them is kept, and the gaps between are aligned in the same way.
    """
    pairs, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        while i < j and k < m and a[i] == b[k]:
            pairs.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            pairs.append((j, m))
        if i == j or k == m:
            continue
        once = [{}, {}]
        for seen, words, start, end in ((once[0], a, i, j), (once[1], b, k, m)):
            for x in range(start, end):
                seen[words[x]] = -1 if words[x] in seen else x
        both = sorted((x, once[1][w]) for w, x in once[0].items() if x >= 0 and once[1].get(w, -1) >= 0)
        anchors = [both[x] for x in rising([y for _, y in both])]
        if anchors:
            pairs += anchors
            edges = [(i - 1, k - 1), *anchors, (j, m)]
            stack += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def scan(text: str, notices: list[Notice], min_coverage: float) -> list[tuple[str, int, int, float]]:
    """Notices in a text as (licence, first word, number of words, coverage); where several fit a place, the longest."""
    words = TOKEN.findall(text.lower())
    held, found = set(words), []
    for notice in notices:
        if not notice.needed <= held:
            continue
        size, end = len(notice.words), 0
        for place in places(words, notice.groups[0]):
            start = max(end, place - 2 * notice.at - 4)
            pairs = align(notice.words, words[start : place + 2 * (size - notice.at) + 4])
            if len(pairs) < min_coverage * size:
                continue
            first, last = start + pairs[0][1], start + pairs[-1][1] + 1
            if last - first < 2 * size and all(places(words[first:last], group) for group in notice.groups):
                found.append((len(pairs), len(pairs) / size, notice.license, first, last))
                end = last
    out: list[tuple[str, int, int, float]] = []
    for _, coverage, license, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[3])):
        if all(last <= a or first >= a + n for _, a, n, _ in out):
            out.append((license, first, last - first, coverage))
    return sorted(out, key=lambda x: x[1])


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every licence notice in the documents: ``doc_id, license, first_word, n_words, coverage``.

    Coverage is the share of the notice's words that align, in order, with the text. Whole texts are
    searched. What tells licences apart, like a version or "NonCommercial", has to stand there as it is, with no word more. Documents without a notice, null and empty texts give no row; repeated rows give theirs each.
    """
    known = [Notice(license, text) for license, text in notices or all_notices()]

    def run(batch: pa.RecordBatch) -> pa.Table | None:
        rows = [(i, *x) for i, t in enumerate(batch["text"].to_pylist()) if t for x in scan(t, known, min_coverage)]
        if not rows:
            return None
        i, name, first, n, coverage = zip(*rows, strict=True)
        return pa.table({"doc_id": batch["doc_id"].take(pa.array(i)), "license": name, "first_word": pa.array(first, pa.int32()), "n_words": pa.array(n, pa.int32()), "coverage": coverage})

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(columns, run, "doc_id long, license string, first_word int, n_words int, coverage double")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read(spark, sf_dir, "documents"))
