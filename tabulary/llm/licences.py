"""Recognition of licence statements in documents by their sentences."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulary.llm.words import slices
from tabulary.sources.tables import read_table

#: Sentences of public licences and of the notices that refer to them. ``<name>`` stands for any name.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-the-license": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "as-is-distribution": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-names-short": "Neither the name of <name> may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-names-plain": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "apache-foundation": "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    "apache-foundation-grant": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")',
    "apache-foundation-grant-to-you": 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-copy-secure": "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "zero-bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl2-terms-v": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    "epl1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    "boost-notice": "Distributed under the Boost Software License, Version 1.0",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
}

#: Ordered sentence sequences and the licence that each states.
RULES = [
    (("apache-notice-the-license", "apache-compliance", "apache-copy", "as-is-distribution"), "Apache-2.0"),
    (("apache-notice-the-license",), "Apache-2.0"),
    (("apache-notice",), "Apache-2.0"),
    (("mit-grant", "mit-condition"), "MIT"),
    (("mit-notice",), "MIT"),
    (("mit-notice-licensed",), "MIT"),
    (("isc-grant",), "ISC"),
    (("isc-grant-and",), "ISC"),
    (("zero-bsd-grant",), "0BSD"),
    (("apache-foundation", "apache-foundation-grant", "apache-compliance", "apache-copy", "as-is-distribution"), "Apache-2.0"),
    (("apache-foundation", "apache-foundation-grant-to-you", "apache-copy", "as-is-distribution"), "Apache-2.0"),
    (("apache-foundation", "apache-foundation-grant"), "Apache-2.0"),
    (("apache-foundation", "apache-foundation-grant-to-you"), "Apache-2.0"),
    (("apache-foundation-grant",), "Apache-2.0"),
    (("apache-foundation-grant-to-you",), "Apache-2.0"),
    (("apache-notice-the-license", "apache-compliance", "apache-copy-secure", "as-is-distribution"), "Apache-2.0"),
    (("mpl2-form",), "MPL-2.0"),
    (("epl2-terms",), "EPL-2.0"),
    (("epl2-terms-v",), "EPL-2.0"),
    (("epl1-terms",), "EPL-1.0"),
    (("unlicense",), "Unlicense"),
    (("boost-grant",), "BSL-1.0"),
    (("boost-notice",), "BSL-1.0"),
    (("zlib-grant",), "Zlib"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-short"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-plain"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl-grant", "gpl-warranty"), "GPL-3.0-or-later"),
    (("gpl-grant",), "GPL-3.0-or-later"),
    (("gpl3-notice",), "GPL-3.0-only"),
    (("cc-by-nc-notice",), "CC-BY-NC-4.0"),
    (("cc-by-notice",), "CC-BY-4.0"),
]

#: Names under which short notices and identifiers refer to a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "Zlib"],
}
#: Headings of whole licence texts.
TITLES = {"Apache License Version 2.0, January 2004": "Apache-2.0", "Mozilla Public License Version 2.0": "MPL-2.0", "CC0 1.0 Universal": "CC0-1.0"}
for _n in ("1.0", "2.0"):
    NAMES[f"EPL-{_n}"] = [f"Eclipse Public License{x}{_n}" for x in (", Version ", " - v ", " v", " ")] + [f"EPL {_n}", f"EPL v{_n}"]
    TITLES[f"Eclipse Public License - v {_n}"] = f"EPL-{_n}"
for _kind, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _n, _place in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{_kind}-{_n}"] = [f"CC {_kind} {_n}", f"Creative Commons {_long} {_n}", f"Creative Commons {_long} {_n} {_place}"]
        TITLES[f"Creative Commons {_long} {_n} {_place} Public License"] = f"CC-{_kind}-{_n}"
for _short, _full, _n, _day in (
    ("GPL", "GNU General Public License", "2", "June 1991"), ("GPL", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL", "GNU Library General Public License", "2", "June 1991"), ("LGPL", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"), ("AGPL", "GNU Affero General Public License", "3", "19 November 2007"),
):
    _whole = _n if "." in _n else f"{_n}.0"
    _only, _later = f"{_short}-{_whole}-only", f"{_short}-{_whole}-or-later"
    _shown = [f"{name}{x}{n}" for name in (_full, f"GNU {_short}", _short) for x in (" version ", " v", " ", "v") for n in {_n, _whole}]
    NAMES[_only] = [f"{x}{end}" for x in _shown for end in ("", " only")]
    NAMES[_later] = [f"{x} {end}" for x in _shown for end in ("or later", "or any later version", "or at your option any later version")]
    TITLES[f"{_full} Version {_n}, {_day}"] = _only
    _free = f"<name> is free software; you can redistribute it and/or modify it under the terms of the {_full}"
    _by = "as published by the Free Software Foundation"
    for _key, _text, _licence in (
        ("only", f"{_free} {_by}, version {_n} of the License", _only),
        ("only-short", f"{_free} version {_n} {_by}", _only),
        ("only-plain", f"{_free} {_by}, version {_n}", _only),
        ("later", f"{_free} {_by}, either version {_n} of the License, or (at your option) any later version", _later),
        ("later-short", f"{_free} {_by}, version {_n} of the License, or (at your option) any later version", _later),
    ):
        SENTENCES[f"{_full} {_n} {_key}"] = _text
        RULES += [((f"{_full} {_n} {_key}", "gpl-warranty"), _licence), ((f"{_full} {_n} {_key}",), _licence)]
SENTENCES |= {f"title {text}": text for text in TITLES}
RULES += [((f"title {text}",), licence) for text, licence in TITLES.items()]
#: What may follow WITH in a licence expression.
EXCEPTIONS = (
    "Autoconf-exception-3.0", "Bison-exception-2.2", "Classpath-exception-2.0", "Font-exception-2.0", "GCC-exception-3.1",
    "Linux-syscall-note", "LLVM-exception", "OpenSSL-exception",
)

#: Lines without a word, such as lone comment marks, end a sentence like blank ones.
_END = re.compile(r"[.;:!?](?=\s|$)|\n(?:[^\w\n]*\n)+")
_WORDS = re.compile(r"[a-z0-9]+")
_GAP = r"[^a-z0-9]+"
#: A statement ends with its line or its sentence.
_STOP = r"(?![a-z0-9])(?=[^a-z0-9\n]*+(?:\n|$)|[^a-z0-9\s]*[.;:!?](?:\s|$))"
#: What may stand between the start of a line or sentence and a statement: comment marks and list numbers.
_LEAD = re.compile(r"(?:^|\n|[.;:!?]\s)[^a-z0-9]*(?:(?:\d{1,2}|[a-z]|rem|dnl)[^a-z0-9]+)?$")
#: Every known sentence holds one of these, and most texts hold none.
MARKS = ("licen", "permi", "redistribut", "warrant", "ed under", "able under", "public domain", "cc0")


def _pattern(sentence: str) -> str:
    """Matches the words of a sentence in lower case, whatever stands between them."""
    return f"{_GAP}(?s:.{{1,100}}?){_GAP}".join(_GAP.join(_WORDS.findall(part)) for part in sentence.lower().split("<name>"))


#: What stands before the name of a licence in a notice.
_NOTICE = re.compile(
    r"(?:spdx license identifier |(?:(?:this|the) (?:[a-z0-9]+ ){1,3}?(?:is|are) )?(?:dual )?(?:licen[sc]ed|released|distributed|published|(?:made )?available)"
    r" under (?:the terms (?:and conditions )?of )?(?:(?:the|an?) )?)".replace(" ", _GAP)
)
#: A notice also ends where its sentence goes on with something else.
_ONWARD = re.compile(rf"{_STOP}|(?![a-z0-9])(?=[^a-z0-9\n]*?(?:,\s|\(|\s-+\s|\sat your option|\sas follows))")
_EITHER = re.compile(r"either(?: one)?(?: of)?(?: the)? ".replace(" ", _GAP))
_JOINED = re.compile(r" (or|and|with)(?: (?:the|an?))? ".replace(" ", _GAP))
_NOTICE_WORDS = ("spdx", "this", "the", "dual", "licensed", "licenced", "released", "distributed", "published", "made", "available")


def _starts(text: str, at: int) -> bool:
    """Whether a line or a sentence starts at this place, comment marks and list numbers aside."""
    before = text[max(0, at - 100) : at]
    words = list(_WORDS.finditer(before))
    # Only the last word can be a list number, so the search begins after the one before it.
    return not words or bool(_LEAD.search(before, words[-2].end() if len(words) > 1 else 0))


class Catalogue:
    """All known sentences and notices, compiled."""

    def __init__(self) -> None:
        self.by_word: dict[str, list[tuple[str, re.Pattern, bool]]] = {word: [] for word in _NOTICE_WORDS}
        for name, text in SENTENCES.items():
            rest = text.removeprefix("<name>")  # a name of any length may come first, so these start anywhere
            first = _WORDS.search(rest.lower())[0]
            self.by_word.setdefault(first, []).append((name, re.compile(_pattern(rest) + _STOP), rest != text))
        self.names = [
            (licence, re.compile(f"(?:{'|'.join(sorted(map(_pattern, known), key=len, reverse=True))})(?:{_GAP}licen[sc]e)?(?![a-z0-9])"))
            for licence, known in NAMES.items()
        ]
        self.exceptions = [(name, re.compile(f"{_pattern(name)}(?![a-z0-9])")) for name in EXCEPTIONS]
        self.opening = re.compile(f"(?<![a-z0-9])(?:{'|'.join(self.by_word)})(?![a-z0-9])")

    def expression(self, text: str, at: int) -> tuple[int, str]:
        """End and text of the longest licence expression here, such as "MIT OR Apache-2.0"; (0, "") if there is none.

        Names joined by "or", "and" or "with" count from left to right; brackets are not told apart.
        """
        best, said, known = (0, ""), "", self.names
        if either := _EITHER.match(text, at):
            at = either.end()
        while fits := [(m.end(), name) for name, pattern in known if (m := pattern.match(text, at))]:
            end, name = max(fits)
            said += name
            if _ONWARD.match(text, end):
                best = end, said
            if not (joined := _JOINED.match(text, end)):
                break
            at, known = joined.end(), self.exceptions if joined[1] == "with" else self.names
            said += f" {joined[1].upper()} "
        return best

    def longest(self, text: str, word: str, at: int) -> tuple[int, str]:
        """End and name of the longest sentence that begins at this place with this word; (0, "") if there is none."""
        starts = _starts(text, at)
        found = [(m.end(), name) for name, pattern, anywhere in self.by_word[word] if (starts or anywhere) and (m := pattern.match(text, at))]
        if starts and word in _NOTICE_WORDS and (notice := _NOTICE.match(text, at)):
            end, licences = self.expression(text, notice.end())
            found += [(end, f"notice {licences}")] if licences else []
        return max(found, key=lambda x: x[0], default=(0, ""))

    def find(self, text: str) -> list[tuple[str, int]]:
        """Known sentences in a text in lower case, in order, with their places."""
        found, at = [], 0
        while first := self.opening.search(text, at):
            end, name = self.longest(text, first[0], first.start())
            if name:
                found.append((name, first.start()))
            at = max(end, first.end())
        return found


def match_rules(found: list[str]) -> list[tuple[int, int, str]]:
    """Licences stated by a sequence of sentence identifiers: begin, length and licence.

    At each place the longest rule wins, and its sentences belong to no other
    match. A notice names its licences itself.
    """
    out, at = [], 0
    while at < len(found):
        fits = [(len(s), name) for s, name in RULES if tuple(found[at : at + len(s)]) == s]
        size, name = max(fits, default=(1, found[at][7:]) if found[at].startswith("notice ") else (0, ""))
        if size:
            out.append((at, size, name))
        at += max(1, size)
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    catalogue = Catalogue()
    for batch in slices(batches, "text"):
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = (text or "").lower()
            if not any(mark in text for mark in MARKS):
                continue
            if found := catalogue.find(text):
                ends = [end.end() for end in _END.finditer(text)]
                rows += [(doc, name, bisect_right(ends, found[at][1]), size) for at, size, name in match_rules([x for x, _ in found])]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            ["doc_id", "licence", "sentence", "n_sentences"],
        )


def licence_statements(docs: DataFrame) -> DataFrame:
    """Licences stated in documents (doc_id, text).

    Returns a row per statement: doc_id, licence, the number of its first
    sentence in the text and how many known sentences it has. A statement starts
    with a line or a sentence. Line wraps, case, punctuation and comment marks
    don't matter. A notice of several licences gives one row, with an expression
    such as "MIT OR Apache-2.0" for licence.

    Null and empty texts state nothing. Each row is read on its own, also if its
    id is missing or repeated, and an empty table gives no rows. Texts are
    searched whole.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, licence string, sentence long, n_sentences long"
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return licence_statements(read_table(spark, tables_dir, "documents"))
