"""Document quality scores learned from labelled documents."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small, stored

_SIGNS = np.frombuffer(string.punctuation.encode(), np.uint8)


def features(text: bytes) -> np.ndarray:
    """Measures of one UTF-8 text that tell prose from junk; finite for every text.

    Shares of byte kinds and of each punctuation sign, log of the number of
    words, their mean length, the share of distinct words, of words equal to the one
    before, of upper-case and of unusually long words, and of repeated lines.
    """
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    k = max(len(words), 1)
    kinds = [n[97:123].sum(), n[65:91].sum(), n[48:58].sum(), n[128:].sum(), n[32], n[10], *n[_SIGNS]]
    return np.array([
        *(x / max(len(text), 1) for x in kinds), np.log1p(len(words)), np.log1p(sum(map(len, words)) / k),
        len(set(words)) / k, sum(a == b for a, b in zip(words, words[1:])) / k,
        sum(w.isupper() for w in words) / k, sum(len(w) > 30 for w in words) / k, 1 - len(set(lines)) / len(lines)])


@dataclass(frozen=True)
class QualityModel:
    """Linear score of standardised features, mapped so that ``cut`` comes out at ``level``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    level: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)) * (1 - self.level) / self.level)


def _measured(docs: DataFrame, keep: list[str], measure, column: str, kind: str) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``measure`` of the texts' features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                rows = np.stack([features(t.as_buffer().to_pybytes()) for t in part.column("_text")])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), measure(rows)], [*keep, column])

    source = docs.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(run, f"{schema}, {column} {kind}")


def held_out(doc_id: str = "doc_id"):
    """One id in five, by checksum; labels of these never train."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(rows: DataFrame, level: float = 0.3) -> QualityModel:
    """Logistic regression over all ``rows`` (quality, features), good and bad ones weighing alike in total.

    The cut is the quantile of all scores at which the share below equals the
    share of bad rows. Without both kinds nothing can be learned, and every
    text scores ``level``.
    """
    width = len(features(b""))
    good = F.col("quality") == 1
    each = [F.col("features")[i] for i in range(width)]
    n, n_good, *moments = rows.agg(F.count("*"), F.count_if(good), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if n_good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, level)
    mean, scale = np.array(moments[:width]), np.array(moments[width:]) + 1e-6
    x = F.array(*[F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (c - float(m)) / float(s))) for c, m, s in zip(each, mean, scale)])
    table = rows.select(array_to_vector(x).alias("features"), good.cast("double").alias("label"),
                        F.when(good, 0.5 * n / n_good).otherwise(0.5 * n / (n - n_good)).alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(table)
    raw = vector_to_array("rawPrediction")[1] - float(model.intercept)
    cut = model.transform(table).agg(F.percentile_approx(raw, 1 - n_good / n, 1_000_000)).first()[0]
    return QualityModel(mean, scale, model.coefficients.toArray(), cut, level)


def train(docs: DataFrame, labels: DataFrame, level: float = 0.3) -> QualityModel:
    """Fit a model on every labelled document that isn't held out.

    ``labels`` holds (doc_id, quality); rows with a null in either are left out.
    """
    known = (labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality")))
    rows = docs.select("doc_id", "text").join(small(known), F.col("doc_id") == F.col("id"))
    values = lambda x: pa.array(list(x.astype(float)), pa.list_(pa.float64()))
    return fit(stored(_measured(rows, ["quality"], values, "features", "array<double>"), "quality-features"), level)


def quality_scores(docs: DataFrame, labels: DataFrame, level: float = 0.3) -> DataFrame:
    """Score every text of ``docs``: (doc_id, held_out, score, predicted).

    ``score`` runs from 0 to 1, higher for texts more like those labelled good;
    ``predicted`` is 1 from ``level`` on. Only the text is scored. Null and empty
    texts score alike; repeated rows give a row each.
    """
    model = train(docs, labels, level=level)
    return (_measured(docs, ["doc_id"], lambda x: pa.array(model.score(x)), "score", "double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= level).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, level: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that score at least ``level``; columns as they were."""
    model = train(docs, labels, level=level)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([features(t.encode()) for t in texts])))

    return docs.where(score(F.coalesce("text", F.lit(""))) >= level)
