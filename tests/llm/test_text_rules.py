import random
from collections import Counter

import pytest

from tabulary.llm.licences import SENTENCES, licence_statements
from tabulary.llm.line_chunks import chunk_lines, remove_repeated_chunks
from tabulary.llm.quality import good_documents, quality_report

SCHEMA = "doc_id long, text string, _gone string, source string"


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "clash", "s") for k, t in enumerate(texts)], SCHEMA)


def test_quality_counts(spark):
    prose = " ".join(f"wörd{k}" for k in range(80))
    texts = [None, "", " \n", prose, prose + " #*$", "a b c a b c d", "x\ny\nx\n \n \nx", "AB! " * 60, "é é é é", prose.upper() + "!",
             "\n".join(["same line here"] * 3 + [prose]), "|| " * 60 + prose]
    found = {r.doc_id: r for r in quality_report(docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        w = (text or "").split()
        grams = Counter(zip(w, w[1:], w[2:]))
        repeat = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert tuple(found[k])[1:6] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeat))
        assert found[k].base_failed == (len(w) < 50 or 2 * len(repeat) > len(w))
    assert [k for k, r in sorted(found.items()) if r.kept] == [3, 4, 10]
    assert sorted(r.doc_id for r in good_documents(docs(spark, texts)).collect()) == [3, 4, 10]
    assert quality_report(docs(spark, texts).where("false")).count() == 0
    again = docs(spark, [texts[3], texts[3], prose * 3000]).selectExpr("int(doc_id / 2) doc_id", "text")
    assert sorted((r.doc_id, r.n_words, r.kept) for r in quality_report(again).collect()) == [(0, 80, True)] * 2 + [(1, 79 * 3000 + 1, False)]


def test_chunks_resist_shifts():
    lines = [b"line %d" % (k * k) for k in range(200)]
    whole, shifted = chunk_lines(lines), chunk_lines([b"new"] + lines)
    assert b"\n".join(whole).split(b"\n") == lines and len(set(whole) - set(shifted)) <= 1


def test_repeated_chunks(spark):
    passage = "\n".join(f"shared line {k}" for k in range(40))
    texts = ["own\n" + passage, "first\nsecond\n" + passage + "\nlast", None, "", "\n\n\n", passage, "single", "single", "own\n" + passage]
    found = {r.doc_id: r for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[0].source == "s" and found[0]["_gone"] == "clash"
    assert found[2].text is None and [found[k].text for k in (3, 4, 6, 7)] == [texts[k] for k in (3, 4, 6, 7)]
    assert found[8].text == "" and found[8].lines_removed == 41
    left = found[1].text.split("\n")
    assert left[:2] == ["first", "second"] and left[-1] == "last" and len(left) < 20
    twice = remove_repeated_chunks(docs(spark, texts).union(docs(spark, texts))).collect()
    assert len(twice) == 2 * len(texts) and {(r.doc_id, r.text) for r in twice} == {(k, r.text) for k, r in found.items()}
    assert remove_repeated_chunks(docs(spark, texts).where("false")).count() == 0


def test_common_short_lines_stay(spark):
    """Closing brackets and the like are no passage; a long line is one wherever it stands, and so is a whole text."""
    long = "a single line that is long enough to be a passage of its own, " * 2
    code = [f"def f{k}():\n    if x:\n        return {{{k}:\n    }}\n}}\n" for k in range(40)]
    texts = code + [f"a\n{long}\nb", f"}}\n}}\n{long}", "short\ntext", "short\ntext", "lone", "lone"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    expected = {k: (t, 0) for k, t in enumerate(texts)} | {41: ("}\n}", 1), 43: ("", 2)}
    assert found == expected


def test_random_lines_match_a_plain_search(spark):
    """Made-up texts of shared paragraphs; what goes from one text stays whole in an earlier one."""
    pick = random.Random(6)
    lines = ["".join(pick.choices("abc é", k=pick.choice([0, 1, 8, 30, 30, 120]))) for _ in range(400)]
    shared = [pick.sample(lines, k=pick.randint(5, 30)) for _ in range(15)]
    texts = []
    for k in range(150):
        parts = [pick.choice([pick.choice(shared), [f"{k} {x}" for x in pick.sample(lines, k=5)]]) for _ in range(pick.randint(1, 5))]
        texts.append("\n".join(line for part in parts for line in part))
    texts += ["\n".join(["once more " * 9] * 300), "x" * 400_000 + "\n" + texts[0]]
    found = {r.doc_id: r for r in remove_repeated_chunks(docs(spark, texts)).collect()}

    seen, held_by = {}, {}
    for k, text in enumerate(texts):
        chunks, kept = chunk_lines(text.encode().split(b"\n")), []
        for c, chunk in enumerate(chunks):
            first = stop = c
            size = len(chunk.strip())
            while size < 100 and first:
                first -= 1
                size += len(chunks[first].strip())
            while size < 100 and stop + 1 < len(chunks):
                stop += 1
                size += len(chunks[stop].strip())
            around = (c - first, *chunks[first : stop + 1])
            if around not in seen:
                seen[around] = k
                kept.append(chunk)
                held_by.setdefault(chunk, []).append(k)
            else:
                assert seen[around] in held_by[chunk]
        assert found[k].text == b"\n".join(kept).decode()
        assert found[k].lines_removed == sum(c.count(b"\n") + 1 for c in chunks) - sum(c.count(b"\n") + 1 for c in kept)
    assert sum(r.lines_removed for r in found.values()) > 1000


def test_licences(spark):
    mit = "MIT License\n\n" + SENTENCES["mit-grant"].replace(", ", ",\n# ") + ":\n\n" + SENTENCES["mit-condition"] + "."
    bsd = ":\n 1. ".join([SENTENCES["bsd-grant"], SENTENCES["bsd-source"]]) + ".\n 2. " + SENTENCES["bsd-binary"] + "."
    texts = [None, "", mit, bsd, "Prose. Licensed under the Apache License, Version 2.0. More.", "They were licensed under the Apache License, Version 2.0."]
    found = {(r.doc_id, r.licence, r.n_sentences) for r in licence_statements(docs(spark, texts)).collect()}
    assert found == {(2, "MIT", 2), (3, "BSD-2-Clause", 3), (4, "Apache-2.0", 1)}


def test_licences_at_line_starts(spark):
    """A statement needs no sentence end before it, only a new line; comment marks don't hide it."""
    header = ("# Copyright 2020 Foo\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
              "# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n"
              "#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# " + SENTENCES["as-is-distribution"].replace("software", "software\n#") + ".\n\nimport os\n")
    texts = [header, "a | b | c |\nLicensed under CC BY-NC 4.0.", "// Released under the MIT License\n// Author: Foo", "It was\nnot licensed under CC BY 4.0.",
             "One. Two.\nThree\nReleased under the MIT License."]
    found = {(r.doc_id, r.licence, r.sentence, r.n_sentences) for r in licence_statements(docs(spark, texts)).collect()}
    assert found == {(0, "Apache-2.0", 1, 4), (1, "CC-BY-NC-4.0", 0, 1), (2, "MIT", 0, 1), (4, "MIT", 2, 1)}


def test_common_licences(spark):
    bsd = ".\n * ".join([SENTENCES["bsd-grant"], SENTENCES["bsd-source"], SENTENCES["bsd-binary"], SENTENCES["bsd-names"].replace("<name>", "Google Inc.")])
    free = "{} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation; {}version {} of the License{}."
    later = ", or\n# (at your option) any later version"
    cases = {
        bsd + ".": "BSD-3-Clause",
        free.format("# Foo", "General Public License", "either ", "2", later): "GPL-2.0-or-later",
        free.format("# This program", "General Public License", "", "2", ""): "GPL-2.0-only",
        free.format("# This program", "General Public License", "either ", "3", later): "GPL-3.0-or-later",
        free.format("# This library", "Lesser General Public License", "either ", "2.1", later): "LGPL-2.1-or-later",
        free.format("# This program", "Affero General Public License", "either ", "3", later): "AGPL-3.0-or-later",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright": "GPL-2.0-only",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich": "EPL-2.0",
        "Released under CC0 1.0.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0-or-later",
        "Licensed to the Apache Software Foundation (ASF) under one\n# or more contributor license agreements.  See the NOTICE file\n"
        "# distributed with this work for additional information.\n# The ASF licenses this file to you under the Apache License, Version 2.0\n"
        '# (the "License"); you may not use this file except in compliance\n# with the License.': "Apache-2.0",
        "This project is licensed under the MIT License.": "MIT",
    }
    found = [(r.doc_id, r.licence) for r in licence_statements(docs(spark, list(cases))).collect()]
    assert sorted(found) == list(enumerate(cases.values()))


def test_licence_expressions(spark):
    cases = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": "MIT OR Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0-only WITH Linux-syscall-note",
        "# SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause)": "GPL-2.0-or-later AND BSD-3-Clause",
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": "Apache-2.0 OR MIT",
        "Licensed under the MIT License, see the file LICENSE.": "MIT",
        "Released under the MIT License (a copy is enclosed) by its authors": "MIT",
        "Licensed under the MIT License and the terms of the store.": None,
        "We like the MIT License, and code licensed under Apache 2.0.": None,
        "Licensed under the MITRE agreement.": None,
    }
    texts = docs(spark, list(cases))
    found = {r.doc_id: r.licence for r in licence_statements(texts).collect()}
    assert [found.get(k) for k in range(len(cases))] == list(cases.values())
    assert licence_statements(texts.union(texts)).count() == 2 * len(found)
    assert licence_statements(texts.where("false")).count() == 0
    long = docs(spark, ["word and or licensed under " * 40_000 + "\nLicensed under MIT OR ISC."])
    assert [r.licence for r in licence_statements(long).collect()] == ["MIT OR ISC"]
