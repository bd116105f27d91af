"""Helpers shared by the corpus operators: stored steps, guarded broadcasts, row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import job_folder

#: Up to so many narrow rows (a few ids each) may be broadcast.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts lineage so that costly steps run once, survive lost executors and
    give Spark true sizes for planning later joins.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its (stored) row count is small, else unchanged."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def text_key(text: str = "text"):
    """Hash that tells rows with one id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_one(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose verdict is ``kept``, all columns unchanged.

    ``verdicts`` holds (doc_id, text_key, kept) per row of ``docs``. Rows that
    repeat both id and text are one document and come out once.
    """
    key = [F.col("v.doc_id").eqNullSafe(F.col("d.doc_id")), F.col("v.text_key") == text_key("d.text")]
    noted = stored(verdicts.groupBy("doc_id", "text_key").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
                   .where("not kept or rows > 1"), "row-verdicts")
    dropped, repeated = noted.where("not kept"), noted.where("kept")
    out = docs.alias("d").join(small(dropped).alias("v"), key, "left_anti")
    if repeated.isEmpty():
        return out
    single = out.alias("d").join(small(repeated).alias("v"), key, "left_anti")
    copies = out.alias("d").join(small(repeated).alias("v"), key, "left_semi")
    return single.unionByName(copies.dropDuplicates(["doc_id", "text"]))
