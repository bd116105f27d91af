"""Licence notices in documents, found by a trained classifier and confirmed by templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices of each licence family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License",
                   "Released under the Apache License 2.0", "Apache License 2.0", "Apache 2.0"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
            "This project is available under the MIT license", "MIT License"),
    "bsd": ("Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "BSD License", "BSD 2-Clause"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "Licensed under the GNU General Public License, version 2.", "Released under the GPL version 3",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "GNU General Public License", "under the GPL", "GPLv2", "GPLv3"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.",
             "under the terms of the GNU Lesser General Public License", "GNU Lesser General Public License",
             "under the LGPL", "LGPLv3"),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.",
             "under the terms of the GNU Affero General Public License", "GNU Affero General Public License",
             "under the AGPL", "AGPLv3"),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0.", "Mozilla Public License"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "CC BY", "CC-BY"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC BY-SA", "CC-BY-SA"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC BY-NC", "CC-BY-NC"),
    "cc0": ("Released into the public domain under CC0 1.0.", "Dedicated to the public domain under CC0."),
    "isc": ("Released under the ISC License.", "ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "zlib": ("Released under the zlib License.", "zlib License",
             "This software is provided 'as-is', without any express or implied warranty"),
    "unlicense": ("Released under the Unlicense.", "the Unlicense",
                  "This is free and unencumbered software released into the public domain"),
    "epl": ("Licensed under the Eclipse Public License 2.0.", "Eclipse Public License",
            "made available under the terms of the Eclipse Public License"),
    "boost": ("Distributed under the Boost Software License, Version 1.0.", "Boost Software License"),
}

#: Identifiers that stand for a licence in running text.
IDENTIFIERS: dict[str, tuple[str, ...]] = {"apache-2.0": ("apache-2.0",), "bsd": ("bsd-2-clause", "bsd-3-clause"), "mpl-2.0": ("mpl-2.0",),
    "epl": ("epl-1.0", "epl-2.0"), "cc-by": ("cc-by-4.0", "cc-by-3.0"), "cc-by-sa": ("cc-by-sa-4.0", "cc-by-sa-3.0"),
    "cc-by-nc": ("cc-by-nc-4.0",), "cc0": ("cc0-1.0",), "boost": ("bsl-1.0",)} | {
    family: tuple(f"{family}-{v}{end}" for v in versions for end in ("", "-only", "-or-later"))
    for family, versions in {"gpl": ("2.0", "3.0"), "lgpl": ("2.1", "3.0"), "agpl": ("3.0",)}.items()}
TEMPLATES = {family: notices + IDENTIFIERS.get(family, ()) for family, notices in TEMPLATES.items()}

#: Words and word pairs that name a family. A template with a name is only found where one stands;
#: a name by itself counts in a heading or beside words that grant a licence.
NAMES: dict[str, frozenset[str]] = {family: frozenset(names + IDENTIFIERS.get(family, ())) for family, names in {
    "apache-2.0": ("apache license", "apache 2.0"), "mit": ("mit",), "bsd": ("bsd",),
    "gpl": ("gnu general", "gpl", "gplv2", "gplv3"), "lgpl": ("lesser general", "lgpl", "lgplv3"),
    "agpl": ("affero general", "agpl", "agplv3"), "mpl-2.0": ("mozilla public",), "cc-by": ("cc by", "cc-by", "commons attribution"),
    "cc-by-sa": ("by-sa", "cc-by-sa", "attribution-sharealike"), "cc-by-nc": ("by-nc", "cc-by-nc", "attribution-noncommercial"),
    "cc0": ("cc0",), "isc": ("isc",), "zlib": ("zlib",), "unlicense": ("unlicense",), "epl": ("eclipse public",),
    "boost": ("boost software",)}.items()}

#: Notices without the name of a licence; where only these are found, the licence is unknown.
UNKNOWN = "unknown"
NAMELESS = ("licensed under", "released under the license", "distributed under the license", "available under the license",
            "under the terms of the license", "use is subject to license terms", "see the LICENSE file",
            "permission is granted to copy and distribute")

#: Sentences that use a notice's words without granting a licence.
NOT_NOTICES = ("Drivers must renew their license every ten years.", "The general public may use the source of the river.",
               "All rights reserved.", "He was permitted to use the software without a copy of the manual.",
               "The work was released in version 2.0 under a new name.", "A licence fee is due for each person.",
               "This project is available to the public.", "The terms were published by the foundation.",
               "She taught physics at MIT for a decade.", "The MIT team released its robot to the public.", "MIT is a university near the river.",
               "BSD was first written at a university.", "The BSD conference is held in spring.", "The ISC meets twice a year.",
               "The Apache helicopter flew under the bridge.", "Mozilla opened a public office.", "An eclipse is a public event.")

#: Word pairs that grant a licence, what may stand between a name and its grant, and what a heading holds besides names.
GRANTS = frozenset(f"{verb} under" for verb in ("licensed", "dual-licensed", "released", "distributed", "available", "provided", "published", "covered", "offered")
                   ) | {"covered by", "governed by", "terms of", "subject to", "dedicated to"}
LICENCE = frozenset(("license", "licence", "licenses", "licences"))
JOINING = frozenset(("or", "and", "under"))
HEADING = LICENCE | JOINING | {"the", "version", "v2", "v3", "public", "general", "gnu", "1.0", "2.0", "3.0", "4.0", "2", "3", "new", "modified"}

_SPDX = re.compile(r"SPDX-License-Identifier:\s*(\(*[\w.+:-]+\)*(?:\s+(?:OR|AND|WITH)\s+\(*[\w.+:-]+\)*)*)", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]+(?:[.+-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def tagged(line: str) -> set[str]:
    """Families that the SPDX tags of a line name; a licence outside the families goes by its own identifier."""
    found = set()
    for expression in _SPDX.findall(line):
        for name in re.split(r"\s+(?:or|and)\s+", re.sub(r"\s+with\s+\S+", "", expression.lower())):
            name = name.strip("().:")
            family = next((f for f, names in IDENTIFIERS.items() if name in names), re.sub(r"-\d.*", "", name))
            if name not in ("", "none", "noassertion"):
                found.add(family if family in TEMPLATES else name)
    return found


@dataclass(frozen=True)
class LicenceModel:
    """Weights of word n-grams per family, and the least probability at which each is looked for."""

    grams: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    least: np.ndarray
    families: tuple[str, ...]

    def probabilities(self, windows: list[list[str]]) -> np.ndarray:
        """Probability of each family for word lists; they don't exclude each other."""
        found = [[g for w in _known(words, self.grams) if (g := self.grams.get(w)) is not None] for words in windows]
        sizes = np.array([len(f) for f in found])
        out = np.tile(self.bias, (len(windows), 1))
        full = np.flatnonzero(sizes)
        if len(full):
            flat = np.concatenate([found[i] for i in full]).astype(np.int64)
            sums = np.add.reduceat(self.weights[flat], np.concatenate([[0], np.cumsum(sizes[full])[:-1]]))
            out[full] += sums / np.sqrt([[len(windows[i])] for i in full])
        return _sigmoid(out)


def _known(words: list[str], grams: dict[str, int]) -> list[str]:
    """n-grams of a text that can have a weight: pairs only of known words."""
    known = [w in grams for w in words]
    return [w for w, k in zip(words, known) if k] + [
        f"{a} {b}" for a, b, k, m in zip(words, words[1:], known, known[1:]) if k and m]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(plain: list[str], rounds: int = 400, copies: int = 60, false_alarms: float = 0.001, seed: int = 42) -> LicenceModel:
    """One logistic regression per family on varied templates against ``plain`` texts.

    A notice is varied by leaving out words and by putting plain text or a notice of another
    family beside it. The last class is any notice at all. The least probability of each
    family is set on a held-out third: at most ``false_alarms`` of its plain texts pass,
    unless that would lose more than a hundredth of its notices, which templates confirm anyway.
    """
    rng = np.random.default_rng(seed)
    plain_words = [w for t in [*plain, *NOT_NOTICES * 20] if (w := _words(t))]
    classes = {**TEMPLATES, UNKNOWN: NAMELESS}
    rows, truth = [], []
    for c, (family, notices) in enumerate(classes.items()):
        for k in range(copies * 2):
            words = [w for w in _words(notices[k % len(notices)]) if rng.random() > 0.08 * (k >= len(notices))] or _words(notices[k % len(notices)])
            beside, labels = [], {c, len(TEMPLATES)}
            if k % 4 == 1:
                other = int(rng.integers(len(TEMPLATES)))
                texts = list(TEMPLATES.values())[other]
                beside = ["or", *_words(texts[rng.integers(len(texts))])]
                labels.add(other)
            elif k % 2:
                beside = plain_words[rng.integers(len(plain_words))][:rng.integers(0, 15)]
            rows.append(beside + words if k % 8 > 4 else words + beside)
            truth.append([float(i in labels) for i in range(len(classes))])
    rows += plain_words
    truth = np.array(truth + [[0.0] * len(classes)] * len(plain_words))
    grams = {g: i for i, g in enumerate(sorted({g for n in (*classes.values(), NOT_NOTICES) for t in n for g in _grams(_words(t))}))}
    x = np.zeros((len(rows), len(grams)), np.float32)
    for i, words in enumerate(rows):
        np.add.at(x[i], [grams[g] for g in _known(words, grams) if g in grams], 1 / np.sqrt(max(len(words), 1)))
    held = rng.random(len(rows)) < 1 / 3
    weights, bias = np.zeros((len(grams), len(classes)), np.float32), np.zeros(len(classes), np.float32)
    xt, yt = x[~held], truth[~held]
    share = (yt / yt.sum(0) + (1 - yt) / (1 - yt).sum(0)) / 2  # notices of a family weigh as much as all else
    for _ in range(rounds):
        error = ((_sigmoid(xt @ weights + bias) - yt) * share).astype(np.float32)
        weights -= 3 * (xt.T @ error + 1e-5 * weights)
        bias -= 0.3 * error.sum(0)
    chances, calm = _sigmoid(x[held] @ weights + bias), truth[held].sum(1) == 0
    least = [min(np.quantile(p[calm], 1 - false_alarms) if calm.any() else 0.5, np.quantile(p[y > 0], 0.01) if y.any() else 0.5)
             for p, y in zip(chances.T, truth[held].T, strict=True)]
    return LicenceModel(grams, weights, bias, np.array(least), tuple(classes))


#: Templates long enough to be told by their n-grams.
_GRAMS = {family: [set(_grams(words)) for t in notices if len(words := _words(t)) >= 5 or family == UNKNOWN]
          for family, notices in {**TEMPLATES, UNKNOWN: NAMELESS}.items()}
_NAME_WORDS = frozenset(w for names in NAMES.values() for name in names for w in name.split())


def _named(words: list[str], lines: list[int], family: str, granted: bool) -> int | None:
    """Where a window names the family as the licence granted, or in a heading."""
    for k, word in enumerate(words):
        pair = f"{word} {words[k + 1]}" if k + 1 < len(words) else ""
        wide = pair in NAMES[family]
        if not wide and word not in NAMES[family]:
            continue
        before, after = words[max(k - 2, 0):k], words[k + 1 + wide:k + 2 + wide]
        linked = wide or after[:1] == ["or"] or bool(LICENCE.intersection(after)) or bool(before) and (
            before[-1] in JOINING or before == ["under", "the"])
        if granted and linked:
            return k
        line = {w for w, n in zip(words, lines, strict=True) if n == lines[k]}
        if line <= HEADING | _NAME_WORDS and (line & LICENCE or line <= _NAME_WORDS):
            return k
    return None


def _confirmed(words: list[str], lines: list[int], here: set[str], family: str, similar: float) -> tuple[float, int, bool]:
    """(similarity, place, named) of the template that a window is most like; similarity 0 if none is like it enough."""
    names = NAMES.get(family, frozenset())
    if names & here:
        place = _named(words, lines, family, bool(GRANTS & here))
        if place is not None:
            return 1.0, place, True
    best = max(_GRAMS[family], key=lambda g: len(here & g) / len(g) if names & here or not names & g else 0.0)
    likeness = len(here & best) / len(best) if names & here or not names & best else 0.0
    if likeness < similar:
        return 0.0, 0, False
    return likeness, next((k for k, pair in enumerate(zip(words, words[1:])) if " ".join(pair) in best), 0), False


def _paragraphs(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """The words of each paragraph, up to a blank line, with the numbers of their lines."""
    words, lines = [], []
    for n, line in enumerate(text.split("\n")):
        if line.strip():
            found = _words(line)
            words += found
            lines += [n] * len(found)
        elif words:
            yield words, lines
            words, lines = [], []
    if words:
        yield words, lines


def licence_notices(docs: DataFrame, sample_docs: int = 2_000, similar: float = 0.7, window: int = 20) -> DataFrame:
    """Licence notices of all texts: (doc_id, line, family, probability, similarity).

    Paragraphs, which end at a blank line, are read in overlapping windows of words, so a notice may be
    wrapped over lines; ``line`` is that of the licence's name, or else of the notice's first words,
    numbered from 0. Every family counts to which the classifier gives at least its calibrated
    probability and that the window confirms: it grants the family by name, or shares ``similar`` of a
    template's n-grams. A dual notice gives two rows; one found in several windows comes
    once. SPDX tags count as they stand. A paragraph that is like a notice but has no family comes as
    "unknown". Plain texts to train against are windows of lines without "licen", one of each, from at most
    ``sample_docs`` documents, chosen by a hash of their id, and at most as many lines.
    Null and empty texts have no notices; repeated rows give theirs each; an empty table gives none.
    """
    chosen = docs.where(F.col("text").isNotNull()).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    lines = (docs.join(F.broadcast(chosen.distinct()), "doc_id").select(F.xxhash64("doc_id").alias("k"), F.explode(F.split("text", "\n")).alias("p"))
             .where(~F.lower("p").contains("licen")).select(F.split("p", " ").alias("w"), F.xxhash64("k", "p").alias("k")))
    place = F.pmod("k", F.greatest(F.size("w") - window, F.lit(0)) + 1).cast("int") + 1
    sample = lines.select("k", F.array_join(F.slice("w", place, window), " ").alias("p")).orderBy("k", "p").limit(sample_docs)
    model = fit([r.p for r in sample.collect()])
    step = window // 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part, owners, windows, found = batch.slice(a, 500), [], [], {}
                for i, text in enumerate(part.column("text").to_pylist()):
                    if "spdx" in text.lower():
                        found |= {(i, n, family): (1.0, 1.0) for n, line in enumerate(text.split("\n")) for family in tagged(line)}
                    for k, (words, numbers) in enumerate(_paragraphs(text)):
                        for b in range(0, max(len(words) - window + step, 1), step):
                            owners.append((i, k, numbers[b:b + window]))
                            windows.append(words[b:b + window])
                chances = model.probabilities(windows)
                likely, last, known, unknown = chances >= model.least, {}, {key[0] for key in found}, {}
                for w in np.flatnonzero(likely.any(1)).tolist():
                    (i, k, numbers), here = owners[w], set(_grams(windows[w]))
                    for c in np.flatnonzero(likely[w]).tolist():
                        family = model.families[c]
                        likeness, place, named = _confirmed(windows[w], numbers, here, family, similar)
                        if not likeness:
                            continue
                        again = not named and last.get((i, k, family), -3) >= w - 2  # the same notice, further on
                        last[i, k, family] = w
                        row = (likeness, float(chances[w, c]))
                        if family == UNKNOWN:
                            if not again:
                                unknown[i, k, numbers[place]] = row
                            continue
                        known.add((i, k))
                        if not again:
                            key = (i, numbers[place], family)
                            found[key] = max(found.get(key, (0, 0)), row)
                found |= {(i, n, UNKNOWN): row for (i, k, n), row in unknown.items() if (i, k) not in known and i not in known}
                rows = [(i, n, f, p, s) for (i, n, f), (s, p) in found.items()]
                i, n, f, p, s = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(i, pa.int64())), pa.array(n, pa.int32()), pa.array(f, pa.string()),
                     pa.array(p, pa.float64()), pa.array(s, pa.float64())],
                    ["doc_id", "line", "family", "probability", "similarity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(scan, f"doc_id {id_type}, line int, family string, probability double, similarity double"))
