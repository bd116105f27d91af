"""Parts of documents that repeat themselves without a break, as stuck generators and templates leave them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.grammar import find_runs
from ledgerline.llm.tokens import by_bytes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _offsets(owner: np.ndarray, texts: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(runs, collapsed text) of each text."""
    split = pc.ascii_split_whitespace(texts)
    words, owner = pc.list_flatten(split), np.asarray(pc.list_parent_indices(split))
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[np.asarray(filled)]
    runs = find_runs(np.asarray(words.dictionary_encode().indices), owner)
    first = _offsets(owner, len(texts))
    whose = owner[runs[:, 0]]
    spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[whose], pa.int64()), pa.array(runs[:, 1] - runs[:, 0], pa.int64()),
                                        pa.array(runs[:, 2], pa.int64())], fields=list(RUN))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    left = pa.ListArray.from_arrays(_offsets(owner[kept], len(texts)), words.filter(pa.array(kept)))
    return pa.ListArray.from_arrays(_offsets(whose, len(texts)), spans), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, batch_bytes: int = 4 << 20) -> DataFrame:
    """Find the periodic runs of every text, and leave one period of each: (doc_id, runs, collapsed).

    Words are what stands between ASCII white space, numbered from 0. A run is a stretch of at least
    24 words that repeats its smallest period at least three times and can't be extended.
    ``runs`` lists (start, length, period) by start, then period. ``collapsed`` joins by single spaces
    the words that no run contains after its first period. A null text counts as
    empty and gives no runs and an empty text; repeated rows give a row each, an empty table none.

    Texts are searched where they are read, some ``batch_bytes`` at a time; a longer one is searched whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_bytes(batch.column("text"), batch_bytes):
                runs, collapsed = _collapse(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), runs, collapsed], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Sum up :func:`collapse_runs`: the number of runs, the one that repeats most often, and digests.

    Returns (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256). Of runs that repeat equally often the first counts, then the one of
    the smallest period; without a run its columns are NULL.
    """
    def oftener(x, y):
        a, b = x["length"] * y["period"], y["length"] * x["period"]
        return F.when(a > b, -1).when(a < b, 1).when(x["start"] != y["start"], F.when(x["start"] < y["start"], -1).otherwise(1)).otherwise(
            F.when(x["period"] < y["period"], -1).when(x["period"] > y["period"], 1).otherwise(0))

    top = F.get(F.array_sort("runs", oftener), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    return (collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                             F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
