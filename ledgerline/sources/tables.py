"""Readers for tables stored as one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because the
    callers only select and filter declaratively.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
