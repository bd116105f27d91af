"""Exact duplicates of whole texts, for a new batch against an immutable snapshot.

A snapshot holds exact buckets of content digests and a static filter per bucket.
A new batch first groups its own duplicates, then screens the remaining digests with
the filters; only positives join the exact buckets, where the texts themselves are
compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import fuse_filter
from ledgerline.llm.tables import keep_one, small, stored, text_key

#: Characters that don't count when texts are compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Digests to a bucket of a snapshot, about.
BUCKET_ROWS = 100_000


def _content(text: str = "text"):
    return reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), BLANKS, F.coalesce(F.col(text), F.lit("")))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _prefixes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """First eight bytes of each digest."""
    return np.array([int.from_bytes(x[:8], "little") for x in column.to_pylist()], np.uint64)


def seal(groups: DataFrame, buckets: int) -> DataFrame:
    """A static filter per bucket of a snapshot: (bucket, filter)."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": [fuse_filter.build(_prefixes(table["digest"]))]})

    return (groups.select(_bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
            .applyInArrow(build, "bucket int, filter binary"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of ``groups`` that a snapshot's filters don't rule out."""

    def probe(incoming: pa.Table, sealed: pa.Table) -> pa.Table:
        rows = incoming.select(["digest"])
        if not len(rows) or not len(sealed):
            return rows.slice(0, 0)
        return rows.filter(pa.array(fuse_filter.contains(sealed["filter"][0].as_py(), _prefixes(rows["digest"]))))

    return (groups.select(_bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(probe, "digest binary"))


def _same_bytes(docs: DataFrame, sides: DataFrame) -> DataFrame:
    """Digests that ``sides`` (digest, is_new, doc_id, text_key) has on both sides with equal content."""
    texts = docs.select(F.col("doc_id").alias("id"), text_key().alias("key"), _content().alias("content"))
    found = texts.join(small(sides), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    return (found.groupBy("digest").agg((F.min("content") == F.max("content")).alias("same"),
                                        (F.min("is_new") != F.max("is_new")).alias("both"))
            .where("same and both").select("digest"))


def exact_duplicates(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns a row per row of ``docs``: (doc_id, keep_id, group_size, kept,
    text_sha256, text_key). Of equal texts the one with most code points stays, then
    the smallest doc_id, which may be a number or a text; null ids come last. A null text equals an empty one;
    an empty table gives no rows.
    Rows that repeat id and text count in ``group_size`` and share their verdict.

    ``is_new`` tells the rows of the new batch from those of the snapshot; without it
    half of the ids, chosen by hash, are taken as new. The result doesn't depend on it.
    """
    spark = docs.sparkSession
    is_new = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1 if is_new is None else is_new
    # min() takes the smallest struct: most characters, then a document with an id, then the smallest id.
    best = F.struct((-F.char_length(F.coalesce("text", F.lit("")))).alias("minus_chars"), F.col("doc_id").isNull().alias("nameless"),
                    F.col("doc_id").alias("doc_id"), text_key().alias("text_key"))
    keys = stored(docs.select("doc_id", text_key().alias("text_key"), F.unhex(F.sha2(_content(), 256)).alias("digest"),
                              best.alias("best"), F.coalesce(is_new, F.lit(False)).alias("is_new")), "content-keys")
    groups = stored(keys.groupBy("digest", "is_new").agg(F.count("*").alias("size"), F.min("best").alias("best")),
                    "content-groups")
    snapshot, batch = groups.where("not is_new"), groups.where("is_new")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-groups.count() // BUCKET_ROWS))
    positives = stored(screen(batch, seal(snapshot, buckets), buckets), "filter-positives")
    matches = stored(groups.join(small(positives), "digest", "left_semi")
                     .select("digest", "is_new", F.col("best.doc_id").alias("doc_id"), "best.text_key"), "bucket-matches")
    same = small(stored(_same_bytes(docs, matches), "same-texts"))
    merged = (groups.join(same, "digest", "left_semi").groupBy("digest")
              .agg(F.sum("size").alias("size"), F.min("best").alias("best"))
              .select("digest", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_new"), "size", "best"))
    groups = groups.join(same, "digest", "left_anti").unionByName(merged)
    return (keys.drop("best").join(groups, ["digest", "is_new"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
                     & (F.col("text_key") == F.col("best.text_key"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "text_key"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; columns as they were."""
    return keep_one(docs, exact_duplicates(docs).select("doc_id", "text_key", "kept"))
