"""Exact and near duplicates against plain-Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from pyspark.sql import functions as F

from ledgerline.llm import fuse_filter, simhash
from ledgerline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ledgerline.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates

from .rows import PROSE, SCHEMA, documents, odd_documents, odd_texts


def test_filter_finds_all_its_keys():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 50, 1000, 100_000):
        keys = rng.integers(0, 2**64, n, dtype=np.uint64)
        blob = fuse_filter.build(np.concatenate([keys, keys[:5]]))
        assert fuse_filter.contains(blob, keys).all()
        others = rng.integers(0, 2**64, 20_000, dtype=np.uint64)
        assert fuse_filter.contains(blob, others).mean() < 0.01 or n < 50


def test_exact_groups(spark):
    words = PROSE.split()
    texts = odd_texts() + [random.Random(i % 40).choice(["  ", " ", "\n"]).join(words[i % 17:]) for i in range(200)]
    rows = exact_duplicates(documents(spark, texts), F.col("doc_id") > 90).collect()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {i: (keep, len(ids), i == keep, digest) for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want and len(rows) == len(texts)


def test_exact_drop_on_odd_rows(spark):
    docs = odd_documents(spark)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    content = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in left.collect()]
    assert sorted(content) == sorted({re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in docs.collect()})
    assert drop_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(prints: dict[int, int], radius: int) -> dict[int, int]:
    left, out = set(prints), {}
    while left:
        first = min(left)
        todo, group = [first], {first}
        left.remove(first)
        while todo:
            near = {j for j in left if (prints[todo[-1]] ^ prints[j]).bit_count() <= radius}
            todo.pop()
            left -= near
            group |= near
            todo += near
        out |= dict.fromkeys(group, first)
    return out


def test_near_groups(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice(PROSE.split()) + rng.choice("abc") for _ in range(150)) for _ in range(12)]
    texts = odd_texts()
    for k in range(120):
        words = base[k % 12].split()
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    want = components(prints, 4)
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_links_match_all_pairs(spark):
    """Chains and clusters of fingerprints, up to the radius and just past it."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in list(values)[:60]:
        for bits in (3, 4, 5, 4):
            v ^= sum(1 << b for b in rng.sample(range(64), bits))
            values.add(v)
    prints = dict(enumerate(sorted(values)))
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints.values()]
    from ledgerline.llm.components import connected_components
    for blocks, tile in ((5, 1), (6, 1024)):
        rows = connected_components(link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 4, blocks, tile)).collect()
        found, want = defaultdict(set), defaultdict(set)
        for r in rows:
            found[r.component].add(r.node % 2**64)
        for i, c in components(prints, 4).items():
            want[c].add(prints[i])
        assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_bit_sliced_distances():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**64, dtype=np.uint64)
    prints = np.unique(centre ^ (np.uint64(1) << rng.integers(0, 64, (300, 9), dtype=np.uint64)).T[:rng.integers(1, 9)].sum(0, dtype=np.uint64))
    for radius in range(8):
        i, j = simhash.near_pairs(prints, 0, len(prints), radius)
        want = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
                if int(prints[a] ^ prints[b]).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist())) == want


def test_near_drop_on_odd_rows(spark):
    docs = odd_documents(spark)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    groups = {r.component_id for r in near_duplicates(docs).collect()}
    assert left.count() == len(groups)
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_each_group_stays_without_proper_ids(spark):
    """Made-up near copies: some without an id, some under one id."""
    long = " ".join(f"{PROSE} {i}" for i in range(60))
    near = [long, long + " more", "more " + long, long.upper()]
    for ids in ([None] * 4, [7] * 4, [7, None, 7, 3]):
        docs = spark.createDataFrame([(i, t, "en", "a", 1, "own") for i, t in zip(ids, near)] + [(1, "else", "en", "a", 1, "own")], SCHEMA)
        left = drop_near_duplicates(docs).collect()
        assert len(left) == 2 and (3 not in ids or 3 in [r.doc_id for r in left])


def test_exact_groups_of_text_ids(spark):
    docs = documents(spark, ["a b", "ab", "a  b", "c", None]).withColumn("doc_id", F.concat(F.lit("x"), F.col("doc_id").cast("string")))
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {"x0": ("x2", False), "x1": ("x2", False), "x2": ("x2", True), "x3": ("x3", True), "x4": ("x4", True)}
