"""Line removal against all pairs; licence notices planted in made-up text."""

from __future__ import annotations

import random

from ledgerline.llm.licences import licence_notices
from ledgerline.llm.lines import drop_repeated_lines

from .rows import PROSE, SCHEMA, documents, odd_documents, odd_texts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]


def test_lines_against_all_pairs(spark):
    rng = random.Random(6)
    base = [PROSE[i:i + rng.randrange(20, 60)] for i in range(25)] + ["é" + "ab" * 12, "a" * 24, "a" * 25, "a" * 26]

    def edited(line):
        i, c = rng.randrange(len(line)), rng.choice("xyé ")
        return rng.choice([line[:i] + line[i + 1:], line[:i] + c + line[i:], line[:i] + c + line[i + 1:], line])

    texts = odd_texts() + ["\n".join([edited(edited(rng.choice(base))) for _ in range(6)] + ["short"]) for _ in range(60)]
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept, gone = [], 0
        for line in (text or "").split("\n"):
            if line and any(line == s or min(len(line), len(s)) >= 20 and one_edit(line, s) for s in seen):
                gone += 1
            else:
                kept.append(line)
            seen.append(line)
        want[i] = (None if text is None else "\n".join(kept), gone)
    assert {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(documents(spark, texts)).collect()} == want


def test_short_lines_match_exactly(spark):
    texts = ["Menu\n\nyes\n1", "Menu\n\nyet\n2\n1", "menu\nMenu\nMenu"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nyet\n2", 2), 2: ("menu", 2)}


def test_lines_on_odd_rows(spark):
    docs = odd_documents(spark)
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "dropped_lines"] and out.count() == docs.count()
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choice(PROSE.split()) for _ in range(n))
    notices = {"mit": "Released under the MIT License.", "apache-2.0": "Licensed under the Apache License, Version 2.0",
               "cc-by-nc": "licensed under CC BY-NC 4.0", "gpl": "It is licensed under the GNU General Public License, version 3."}
    texts, want = odd_texts(), set()
    for k in range(120):
        family = [None, *notices][k % 5]
        lines = [prose(rng.randrange(1, 200)) for _ in range(3)]
        if family:
            lines[k % 3] = notices[family] if k % 2 else f"{prose(70)} {notices[family]} {prose(30)}"
            want.add((len(texts), k % 3, family))
        texts.append("\n".join(lines))
    texts += ["Renew your driving license at the public office.", "MIT is a university."]
    got = {(r.doc_id, r.line, r.family) for r in licence_notices(documents(spark, texts)).collect()}
    assert not got - want and len(got) >= 0.95 * len(want)
    assert licence_notices(odd_documents(spark)).count() == 0
    assert licence_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dual_tagged_and_unknown_notices(spark):
    """Notices made up for the test."""
    want = {
        "MIT License or Apache License 2.0": {"mit", "apache-2.0"},
        "Dual-licensed under the GNU General Public License and the Mozilla Public License.": {"gpl", "mpl-2.0"},
        "Licensed under the GNU Lesser General Public License, version 2.": {"lgpl"},
        "This project is available under the ISC license": {"isc"},
        "Released under the zlib License.": {"zlib"},
        "This is free and unencumbered software released into the public domain.": {"unlicense"},
        "Licensed under the Eclipse Public License 2.0": {"epl"},
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND OFL-1.1": {"mit", "gpl", "ofl-1.1"},
        "This font is licensed under the Harbour Type License, all weights included.": {"unknown"},
        "Code is licensed under BSD-3-Clause, text under CC-BY-4.0.": {"bsd", "cc-by"},
        "Drivers renew a license under the bridge.": set(),
    }
    got = {text: set() for text in want}
    for r in licence_notices(documents(spark, [*want, *[PROSE] * 50])).collect():
        got[list(want)[r.doc_id]].add(r.family)
    assert got == want


def test_wrapped_texts_and_names_without_a_grant(spark):
    """Public licence texts as files hold them, and made-up sentences that the classifier was not fitted on."""
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and associated documentation\n"
           "files, to deal in the Software without restriction.")
    bsd = ("Redistribution and use in source and binary forms,\nwith or without modification, are permitted provided that the\n"
           "following conditions are met:")
    want = {
        f"notes.py\n\n{mit}": {"mit"}, f"# main.c\n{bsd}": {"bsd"}, f"The MIT License (MIT)\n\nCopyright 2024 A. Body\n\n{mit}": {"mit"},
        "Licensed under Apache-2.0 OR MIT": {"apache-2.0", "mit"}, "The code is released under the\nBSD license, see below.": {"bsd"},
        "All samples are offered under the MIT licence.": {"mit"}, "This tool is distributed under GPLv3.": {"gpl"},
        "Our fonts are published under the Apache License 2.0 since May.": {"apache-2.0"}, "It is covered by the Mozilla Public License.": {"mpl-2.0"},
        "He studied under the MIT professor": set(), "Students under the BSD programme": set(), "The ISC license office opens at nine": set(),
        "MIT and Harvard are in one town.": set(), "The zlib maintainers met in Berlin.": set(), "A boost for software exports is planned.": set(),
        "The public may visit the Mozilla office.": set(), "Apache tribes lived under the open sky.": set(), "She drives without a licence.": set(),
    }
    got = {text: set() for text in want}
    for r in licence_notices(documents(spark, [*want, *[PROSE] * 50])).collect():
        got[list(want)[r.doc_id]].add(r.family)
    pairs = {(t, f) for t, families in got.items() for f in families}
    right = {(t, f) for t, families in want.items() for f in families}
    precision, recall = len(pairs & right) / max(len(pairs), 1), len(pairs & right) / len(right)
    assert (precision, recall) == (1, 1), (pairs - right, right - pairs)
