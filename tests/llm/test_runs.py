"""Periodic runs against a search over all periods. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from ledgerline.llm.runs import collapse_runs, run_digests

from .rows import PROSE, SCHEMA, documents, odd_documents


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, trying each period at each place."""
    found, numbers = {}, np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0, int)
    for q in range(1, len(words) // 3 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], numbers[:-q] == numbers[q:], [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q - start), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def check(docs):
    got = collapse_runs(docs, batch_bytes=2000)
    digests = {(r.doc_id, r.collapsed_sha256): r for r in run_digests(got).collect()}
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    rows = got.collect()
    assert len(rows) == docs.count()
    found = 0
    for row in rows:
        candidates = []
        for text in texts[row.doc_id]:
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = all_runs(words)
            gone = {i for start, length, q in runs for i in range(start + q, start + length)}
            candidates.append((runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
        runs = [tuple(r) for r in row.runs]
        assert (runs, row.collapsed) in candidates
        found += len(runs)
        digest = digests[row.doc_id, hashlib.sha256(row.collapsed.encode()).hexdigest()]
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert tuple(digest)[1:7] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                                      hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest())
    return found


def test_random_repeats(spark):
    rng, texts = random.Random(4), []
    for _ in range(300):
        words = [str(rng.randint(0, rng.choice([1, 3, 40]))) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3) if words else 0):
            a = rng.randrange(len(words))
            q, b = rng.randint(1, 1 + (len(words) - a) // 3), rng.randint(a, len(words))
            words[a:b] = [words[a + (i - a) % q] for i in range(a, b)]
        texts.append(rng.choice([" ", "\n", " \t\x0b"]).join(words))
    assert check(documents(spark, texts).repartition(3)) > 50


def test_odd_texts(spark):
    more = documents(spark, ["a " * 5000, "a b c\x1f " * 30, (PROSE + " ") * 2, "x " * 24, "x " * 23, " ".join(map(str, range(3000))) + " end"])
    assert check(odd_documents(spark)) and check(more)
    assert run_digests(collapse_runs(spark.createDataFrame([], SCHEMA))).count() == 0
