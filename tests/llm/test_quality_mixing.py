"""Quality scores by held-out accuracy; mixes against a plain water level."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_sources, mixed_documents, rows_before
from ledgerline.llm.quality import features, good_documents, held_out, quality_scores, train

from .rows import PROSE, SCHEMA, documents, odd_documents


def test_quality_tells_held_out_junk(spark):
    """Labelled texts made up here: prose, and three kinds of junk."""
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice(PROSE.split()) for _ in range(rng.randrange(5, 300))]
        junk = i % 6 == 0
        if junk:
            words = [[w.upper() + "!!" for w in words], [words[0]] * len(words), [w + "&&&" for w in words]][i // 6 % 3]
        texts.append(" ".join(words))
        labels.append((i, int(not junk), 0))
    labels += [(None, 1, 0), (7_000, None, 0)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality_scores(documents(spark, texts), table).where("held_out").collect()
    assert len(rows) > 80 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted == labels[r.doc_id][1] for r in rows) >= 0.95 * len(rows)


def test_quality_learns_from_every_label(spark):
    docs = spark.range(26_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 7 > 2).cast("int").alias("quality"))
    counts = docs.where(~held_out()).groupBy("text").count().collect()
    assert sum(r["count"] for r in counts) > 20_000
    expected = np.average([features(r.text.encode()) for r in counts], axis=0, weights=[r["count"] for r in counts])
    assert np.allclose(train(docs, labels).mean, expected, rtol=1e-9, atol=1e-12)


def test_quality_on_odd_rows(spark):
    docs = odd_documents(spark)
    table = spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    assert quality_scores(docs, table).count() == docs.count()
    unlabelled = good_documents(docs, table.limit(0))
    assert unlabelled.count() == docs.count() and unlabelled.columns == docs.columns
    assert quality_scores(spark.createDataFrame([], SCHEMA), table).count() == 0


def reshared(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing out and sharing the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full, rest = {}, set(), 1.5 * sum(sizes.values())
    while len(full) < len(sizes):
        level = rest / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
        rest -= sum(2 * sizes[s] for s in over)
    for s in sizes:
        target[s] = 2.0 * sizes[s] if s in full else level * weight[s]
    return target


@pytest.mark.parametrize("counts", [(900, 50, 40, 10), (10, 10, 10, 10), (1, 1, 1, 997), (300, 300, 300, 0)])
def test_mix_meets_targets(spark, counts):
    rng = random.Random(4)
    rows, i = [], 0
    for source, n in zip(("é", "a", None, "B"), counts):
        for _ in range(n):
            rows.append((i, " ".join("w" * rng.randrange(1, 60)), "en", source, 0, None))
            i += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, shard_rows=100).collect()
    assert [sorted(map(str, mixed))] == [sorted(map(str, mix_sources(docs.repartition(3), shard_rows=100).collect()))]
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert target == pytest.approx(reshared(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 60, s  # the largest document


def test_sums_over_a_source_read_one_row_per_size(spark):
    groups = [("a", size, shard, size + shard) for size in range(5) for shard in range(7)]
    df = rows_before(spark.createDataFrame(groups, "source_key string, size long, shard long, rows long"), "source_key", "shard", "before")
    assert {(r.size, r.shard): r.before for r in df.collect()} == {g[1:3]: sum(h[3] for h in groups if h < g) for g in groups}
    plan = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    whole = [below for line, below in zip(plan, plan[1:]) if re.search(r"Window .*\], \[source_key#\d+\], ", line)]
    assert len(whole) == 1 and "Aggregate" in whole[0]


def test_mix_on_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = mix_sources(docs)
    assert mixed.count() == docs.count() and mixed.where("copies is null or size is null").count() == 0
    out = mixed_documents(docs)
    assert out.columns == docs.columns and out.count() == mixed.agg({"copies": "sum"}).first()[0]
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(documents(spark, [None, ""])).agg({"copies": "sum"}).first()[0] == 0
