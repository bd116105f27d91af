"""Listing a landing zone on any Hadoop-compatible file system as a file table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_files(spark: SparkSession, root: str, prefix: str = "landing/sales") -> DataFrame:
    """(path, modified_at, length, content) for every file under ``root``.

    ``path`` is made relative to ``root`` and prefixed with ``prefix`` so it
    has the ``landing/sales/<outlet>/<day>/<name>`` shape the landing
    operators expect.  The listing is distributed by Spark's file index; file
    contents are read by the executors.  Zero-byte files (such as ``_SUCCESS``
    markers) are not returned.
    """
    base = root.rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1]) + "/", "")
    return listing.select(
        F.concat_ws("/", F.lit(prefix), rel).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
        F.decode(F.col("content"), "UTF-8").alias("content"))


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
