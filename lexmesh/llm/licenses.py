"""Finds license notices and license texts in documents, also where some words
were changed.

A document is read as overlapping windows of ``WINDOW`` word shingles, one
starting at every ``STEP``-th shingle; a template as its stretches of the same
length, one starting at every shingle. Each of ``BANDS`` bands is a random hash
of shingles, and a window and a stretch that agree in the smallest value of a
band (MinHash) bring the template up for an exact comparison: at least
``LEAST_CONTAINED`` of its shingles must occur around the window, and the words
that tell similar licenses apart must be unchanged.

Five unchanged shingles in a row hold a window that equals a stretch and so
agrees in every band: templates of seven or more shingles are found for certain.
The hardest case is a template of one shingle. It lies in two windows that have
six shingles together and is the smallest of either with chance
1/4 + 1/4 - 1/6 = 1/3, so that (2/3) ^ BANDS = 0.006 % of such notices are missed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WINDOW = 4
STEP = 2
BANDS = 24
LEAST_CONTAINED = 0.8

GPL_HEADER = "is free software: you can redistribute it and/or modify it under the terms of the"
FOUNDATION = "Public License as published by the Free Software Foundation"
# Words after the end of a notice that may name the version of its license.
VERSION_WORDS = 8
BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'
BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. {BINARY} distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# License texts that are short enough to be copied whole into a work. Words in
# braces tell a license from similar ones and must occur unchanged.
TEXTS = [
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{AS_IS} IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", BSD_CONDITIONS.replace("distribution.", "{distribution. THIS SOFTWARE}") + BSD_DISCLAIMER.removeprefix("THIS SOFTWARE")),
    ("BSD-3-Clause", f"""{BSD_CONDITIONS}
3. {{Neither the name of}} the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
{BSD_DISCLAIMER}"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright} notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
]

# Notices by which authors put a work under a license, with braces as above.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, {Version 2.0}."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/{LICENSE-2.0}"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons {Attribution 4.0} International License."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons {Attribution-ShareAlike 4.0} International License."),
    ("GPL", "This work is licensed under the {GNU General} Public License"),
    ("GPL", f"This program {GPL_HEADER} {{GNU General}} {FOUNDATION}"),
    ("LGPL", f"This library {GPL_HEADER} {{GNU Lesser General}} {FOUNDATION}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}."),
    ("AGPL", "This work is licensed under the {GNU Affero General} Public License"),
    ("AGPL", f"This program {GPL_HEADER} {{GNU Affero General}} {FOUNDATION}"),
    ("LGPL", "This work is licensed under the {GNU Lesser General} Public License"),
    ("BSD-2-Clause", f"{BINARY} {{distribution. THIS SOFTWARE}} IS PROVIDED"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright} notice and this permission notice appear in all copies"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons {Attribution 3.0} Unported License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons {Attribution-ShareAlike 3.0} Unported License."),
    ("CC-BY-4.0", "Licensed under {CC BY 4.0}."),
    ("CC-BY-3.0", "Licensed under {CC BY 3.0}."),
    ("CC-BY-SA-4.0", "Licensed under {CC BY-SA 4.0}."),
]

# Versions of license families. A notice of a family names one if its text goes
# on with the version, in one of the ways of ``_continuations``.
VERSIONS = {"GPL": ["1", "2", "3"], "LGPL": ["2.1", "3"], "AGPL": ["3"], "EPL": ["1.0", "2.0"]}


def _continuations(version: str) -> list[str]:
    # a single number alone may as well belong to a list
    starts = ("version ", "v", "v ", "") if "." in version else ("version ", "v", "v ")
    return [f"{{{start}{version}}}{end}" for start in starts for end in ("", " of the License")] + [
        f"either {{version {version}}} of the License"
    ]


def _telling(text: str) -> list[list[str]]:
    """For each part in braces, the shingles that hold it whole."""
    found = []
    for part in re.finditer(r"\{(.*?)\}", text):
        first, size = len(_template_words(text[: part.start()])), len(_template_words(part[1]))
        words = _template_words(text)
        starts = range(max(0, first + size - SHINGLE_WORDS), min(first, len(words) - SHINGLE_WORDS) + 1)
        found.append([" ".join(words[i : i + SHINGLE_WORDS]) for i in starts])
    return found


def _versions(family: str, text: str) -> list[tuple[str, list[str]]]:
    """Names of a family's versions with the shingles that tell each of them."""
    end = " ".join(_template_words(text)[1 - SHINGLE_WORDS :])
    return [
        (f"{family}-{v if '.' in v else v + '.0'}", sorted({s for c in _continuations(v) for s in _telling(f"{end} {c}")[0]}))
        for v in VERSIONS.get(family, [])
    ]


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(r"[^\w]|_", text.lower()) if w]


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: Column) -> Column:
    """Shingles in order; none in a text of fewer than ``SHINGLE_WORDS`` words."""
    last = F.size(words) - SHINGLE_WORDS
    at = F.when(last >= 0, F.sequence(F.lit(1), last + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.concat_ws(" ", F.slice(words, i, SHINGLE_WORDS)))


def _windows(texts: DataFrame, step: int) -> DataFrame:
    """The rows of ``texts``, which have ``words``, once for each window and band:
    ``at`` is the window's first shingle, ``window`` its hash and ``least`` the
    smallest value of the band's hash."""
    last = F.size("words") - SHINGLE_WORDS
    every = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)))
    cut = texts.withColumn("hashes", F.when(last >= 0, hashes)).withColumn("at", F.explode(every))
    parts = [F.get("hashes", F.col("at") + i) for i in range(WINDOW)]
    banded = cut.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    seeded = [F.when(p.isNotNull(), F.xxhash64(p, "band")) for p in parts]
    return banded.withColumns({"window": F.xxhash64(*parts), "least": F.least(*seeded)}).drop("hashes")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES + TEXTS) -> DataFrame:
    """``doc_id, license, notice, contained, word``: the notices found in each text.

    One row per document and notice, with the largest share of the notice's
    shingles found in one place and the first such place (word number from 0).
    ``notice`` is its number in ``notices``. A notice of a license family is
    reported under each version named there, or under the family's name. Case, punctuation and white space
    do not matter. Texts that are null, empty or shorter than a shingle have no
    notice; rows with equal ``doc_id`` count as one document; an empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = []
    for number, (name, text) in enumerate(notices):
        words = _template_words(text)
        shingles = [" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        if not shingles:
            raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words: {text!r}")
        rows.append((name, number, words, sorted(set(shingles)), _telling(text), _versions(name, text)))
    templates = spark.createDataFrame(
        rows,
        "family string, notice int, words array<string>, template array<string>, telling array<array<string>>, "
        "versions array<struct<name: string, shingles: array<string>>>",
    )
    # only whole stretches, or the template itself if it is shorter
    whole = F.col("at") <= F.greatest(F.size("words") - SHINGLE_WORDS + 1 - WINDOW, F.lit(0))
    stretches = _windows(templates.select("notice", "words"), 1).where(whole)
    # both tables have a fixed number of rows, set by the list of notices
    signatures = F.broadcast(stretches.select("notice", "least").distinct())
    known = stretches.groupBy("notice").agg(F.collect_set("window").alias("stretches"))
    templates = F.broadcast(templates.drop("words").join(known, "notice"))

    texts = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    retrieved = _windows(texts, STEP).join(signatures, "least").join(templates, "notice")
    # a window that equals a stretch agrees in every band, and one of them is enough
    once = retrieved.where((F.col("band") == 1) | ~F.array_contains("stretches", F.col("window")))
    reach = F.size("template") + VERSION_WORDS
    start = F.greatest(F.col("at") - reach, F.lit(0))
    around = _shingles(F.slice("words", start + 1, F.col("at") - start + reach + WINDOW + SHINGLE_WORDS))
    compared = once.select("doc_id", "family", "notice", "template", "telling", "versions", start.alias("from"), around.alias("around"))
    shared = F.array_intersect("template", "around")
    first = F.array_min(F.transform(shared, lambda s: F.array_position("around", s))) - 1 + F.col("from")
    named = F.transform(F.filter("versions", lambda v: F.arrays_overlap(v["shingles"], "around")), lambda v: v["name"])
    verified = (
        compared.where(F.size(shared) / F.size("template") >= LEAST_CONTAINED)
        .where(F.forall("telling", lambda t: F.arrays_overlap(t, "around")))
        .select(
            "doc_id", "notice", (F.size(shared) / F.size("template")).alias("contained"), first.alias("word"),
            F.explode(F.when(F.size(named) > 0, named).otherwise(F.array("family"))).alias("license"),
        )
    )
    best = F.max(F.struct("contained", -F.col("word")))
    return (
        verified.groupBy("doc_id", "license", "notice")
        .agg(best.alias("best"))
        .select("doc_id", "license", "notice", "best.contained", (-F.col("best.col2")).cast("long").alias("word"))
    )
