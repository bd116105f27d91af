"""Nearest neighbours by inner product, with an inverted index and adaptive scans.

Vectors get one more component that makes them equally long, so the largest inner
product is the smallest distance. They are turned by a random rotation, after which
the first few columns tell about the whole distance. Within each probed list columns are
added block by block, and a candidate is abandoned once a hypothesis test on its partial
distance says that it can't come among the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


@dataclass(frozen=True)
class Index:
    """Rotation, length that all vectors are brought to, list centres, and lists to probe per query."""

    rotation: np.ndarray
    length: float
    centres: np.ndarray
    probes: int

    def turn(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the extra component; queries have a zero there."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def lists(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each rotated vector, nearest first."""
        sizes, found = (self.centres**2).sum(1), []
        for a in range(0, max(1, len(turned)), 1_024):
            far = sizes - 2 * turned[a:a + 1_024] @ self.centres.T
            found.append(far.argmin(1)[:, None] if count == 1 else np.argsort(far, axis=1, kind="stable")[:, :count])
        return np.concatenate(found)


def fit(sample: np.ndarray, length: float, lists: int, seed: int = 42) -> Index:
    """Index with the k-means centres of a sample; it probes one list."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(rotation, length, np.zeros((1, len(rotation))), 1)
    x = index.turn(sample)
    centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(8):
        home = Index(rotation, length, centres, 1).lists(x, 1)[:, 0]
        sums, sizes = np.zeros_like(centres), np.bincount(home, minlength=len(centres))
        np.add.at(sums, home, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return Index(rotation, length, centres, 1)


def probes_needed(index: Index, placed: DataFrame, asked: np.ndarray, sample: np.ndarray, k: int, recall: float) -> int:
    """Fewest lists to probe that hold ``recall`` of the ``k`` nearest of the vectors ``asked``.

    Their neighbours are the exact ones among all ``placed`` vectors (embedding, list). The
    ``sample`` of these gives each asked vector a score that its nearest reach, so few others are compared.
    """
    least = np.full(len(asked), -np.inf)
    if len(sample) > k:
        least = np.array([np.partition(sample @ q, -k - 1)[-k - 1] for q in asked])
        least -= 1e-9 * (1 + np.abs(least))

    def near(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(pa.chunked_array([batch.column("embedding")]))
                score = asked @ x.T
                who, what = np.nonzero(score >= least[:, None])
                other = (asked[who] != x[what]).any(1)
                who, what = who[other], what[other]
                yield pa.RecordBatch.from_arrays([pa.array(who, pa.int32()), batch.column("list").take(pa.array(what)),
                                                  pa.array(score[who, what])], ["asked", "list", "score"])

    rank = Window.partitionBy("asked").orderBy(F.desc("score"), "list")
    best = (placed.select("embedding", "list").mapInArrow(near, "asked int, list int, score double")
            .withColumn("n", F.row_number().over(rank)).where(F.col("n") <= k).select("asked", "list").toArrow())
    if not len(best):
        return len(index.centres)
    order = np.argsort(index.lists(index.turn(asked, query=True), len(index.centres)), axis=1)
    needed = np.sort(order[best["asked"].to_numpy(), best["list"].to_numpy()])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def scan(x: np.ndarray, q: np.ndarray, bound: np.ndarray, k: int, block: int = 16, doubt: float = 2.1,
         ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that may be among the ``k`` nearest of one list.

    ``bound`` is each query's squared distance to beat so far. After d of D columns, the
    partial distance times D / d estimates the whole; a candidate goes when
    that exceeds the bound by more than ``doubt`` / sqrt(d) allows for chance.
    """
    width = x.shape[1]
    if len(x) > k:  # whole distances to a few candidates give a first bound
        some = x[:: max(1, len(x) // (4 * k))]
        first = (q**2).sum(1)[:, None] + (some**2).sum(1) - 2 * q @ some.T
        bound = np.minimum(bound, np.partition(first, k - 1, axis=1)[:, k - 1])
    bound = bound + 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0)))
    part = (q[:, :block]**2).sum(1)[:, None] + (x[:, :block]**2).sum(1) - 2 * q[:, :block] @ x[:, :block].T
    test = lambda d: bound * (d / width) * (1 + doubt / np.sqrt(d))**2 if d < width else bound
    who, what = np.nonzero(part <= test(min(block, width))[:, None])
    total = part[who, what]
    for a in range(block, width, block):
        b = min(a + block, width)
        total = total + ((q[who, a:b] - x[what, a:b])**2).sum(1)
        stay = total <= test(b)[who]
        who, what, total = who[stay], what[stay], total[stay]
    order = np.lexsort((what, total, who))
    who, what = who[order], what[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], what[place < k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) rows that can be compared: finite, not all zero, of the most common length."""
    fine = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda v: v != 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    sizes = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, sample_rows: int = 10_000,
            list_rows: int = 1_000, most_lists: int = 4_096, chunk_rows: int = 8_192, list_sample: int = 40,
            trial_queries: int = 300) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` for which ``is_query`` holds.

    Returns (query_id, rank from 1, vec_id, score), nearest first, ties to the
    smaller vec_id; a query isn't its own neighbour. ``score`` is the inner product in double
    precision. Rows with a null id or an unusable vector (null, zero, not finite, of
    another length) take no part. Equal vectors are indexed and searched once, so a
    vector with many copies costs no more than one. The index holds all vectors. Its centres
    are fitted on about ``sample_rows`` of them, or ``list_sample`` per list if that is more. So many
    lists are probed that they hold ``recall`` of the exact neighbours of ``trial_queries``
    queries, which the centres aren't fitted on. Lists are cut in chunks of about ``chunk_rows``.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "usable-vectors")
    # k + 1 copies of a vector are enough to answer any query, itself left out.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    different = stored(rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("embedding")
                       .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("lead", F.col("ids")[0]),
                       "different-vectors")
    count, length = different.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v)))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if count < 2 and rows.count() < 2:
        return spark.createDataFrame([], result)
    lists = min(most_lists, max(16, count // list_rows))
    share = min(1.0, max(sample_rows, list_sample * lists) / count)
    sample = _matrix(different.where(F.pmod(F.xxhash64("lead"), F.lit(1 << 30)) < int(share * (1 << 30)))
                     .select("lead", "embedding").toArrow().sort_by("lead")["embedding"])
    queries = stored(rows.where(is_query).groupBy("embedding").agg(F.min("vec_id").alias("query")), "query-vectors")
    trial = queries.orderBy(F.xxhash64("query"), "query").limit(trial_queries).select("embedding").toArrow()["embedding"]
    if not len(trial):
        return spark.createDataFrame([], result)
    trial = _matrix(trial)
    kept_out = {v.tobytes() for v in trial}
    others = np.array([v.tobytes() not in kept_out for v in sample])
    index = fit(sample[others] if others.any() else sample, length, lists)
    chunks = max(1, count // (len(index.centres) * chunk_rows // 4))

    def place(batches):
        for batch in batches:
            turned = index.turn(_matrix(pa.chunked_array([batch.column("embedding")]))) if len(batch) else np.zeros((0, 1))
            home = index.lists(turned, 1)[:, 0] if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], [*batch.schema.names, "list"])

    def probe(batches):
        for batch in batches:
            if len(batch):
                turned = index.turn(_matrix(pa.chunked_array([batch.column("embedding")])), query=True)
                near = index.lists(turned, index.probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "lists"])

    placed = stored(different.select("lead", "embedding").mapInArrow(place, "lead long, embedding array<double>, list int")
                    .withColumn("chunk", F.pmod(F.xxhash64("lead"), F.lit(chunks)).cast("int")), "placed-vectors")
    index = replace(index, probes=probes_needed(index, placed, trial, sample, k, recall))
    asked = stored(queries.mapInArrow(probe, "embedding array<double>, query long, lists array<int>"), "queries")

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query", "lead", "score"]
        if not len(queries) or not len(held):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        q, x = _matrix(queries["embedding"]), _matrix(held["embedding"])
        turned, parts = index.turn(x), []
        for a in range(0, len(q), 256):
            # An inner product to beat, as a squared distance.
            least = queries["least"].slice(a, 256).to_numpy()
            bound = (q[a:a + 256]**2).sum(1) + index.length**2 - 2 * least
            who, what = scan(turned, index.turn(q[a:a + 256], query=True), bound, k + 1)
            parts.append((who + a, what))
        who, what = (np.concatenate(p) for p in zip(*parts, strict=True))
        score = np.einsum("ij,ij->i", q[who], x[what])
        return pa.table([queries["query"].take(pa.array(who)), held["lead"].take(pa.array(what)), pa.array(score)], names)

    def searched(probes: DataFrame) -> DataFrame:
        spread = probes.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        return (spread.groupBy("list", "chunk").cogroup(placed.groupBy("list", "chunk"))
                .applyInArrow(search, "query long, lead long, score double"))

    # The nearest list gives each query a score to beat in the others.
    home = stored(searched(asked.select("query", "embedding", F.col("lists")[0].alias("list"),
                                        F.lit(float("-inf")).alias("least"))), "home-neighbours")
    rank = Window.partitionBy("query").orderBy(F.desc("score"), "lead")
    least = (home.withColumn("n", F.row_number().over(rank)).where(F.col("n") == k + 1)
             .select("query", F.col("score").alias("least")))
    others = asked.join(least, "query", "left").select(
        "query", "embedding", F.explode(F.slice("lists", 2, max(1, index.probes))).alias("list"),
        F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    found = (home.unionByName(searched(others)).withColumn("n", F.row_number().over(rank)).where(F.col("n") <= k + 1)
             .join(different.select("lead", "ids"), "lead").select("query", "score", F.explode("ids").alias("vec_id")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    # Queries with equal vectors share what was found, each without itself.
    shared = (rows.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
              .join(asked.select("embedding", "query"), "embedding").select("query_id", "query"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (shared.join(found.drop("n"), "query").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
