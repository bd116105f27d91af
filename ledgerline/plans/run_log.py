"""Append-only logs of what runs did: of each key, the rows of its newest run count.

Layout: ``<root>/run=<number>/part-*.parquet``. A run only adds its own folder, so it neither reads
nor rewrites what others logged, and readers see either all of its rows or none. Two runs that
log at the same time would take the same number; the second fails instead of mixing with the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.files import _fs_path


def _runs(spark: SparkSession, root: str) -> dict[int, bool]:
    """Number of each run folder, and whether its write finished."""
    fs, p = _fs_path(spark, root)
    if not fs.exists(p):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return {int(n[4:]): fs.exists(path(f"{root}/{n}/_SUCCESS")) for n in names if n.startswith("run=")}


def holds_runs(spark: SparkSession, root: str) -> bool:
    """Whether any run has finished logging under ``root``."""
    return any(_runs(spark, root).values())


def append(rows: DataFrame, root: str) -> int:
    """Log ``rows`` as a new run; returns its number."""
    run = max(_runs(rows.sparkSession, root), default=0) + 1
    rows.hint("rebalance").write.parquet(f"{root}/run={run}")
    return run


def entries(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every row of every finished run, with its number as ``run``."""
    done = [f"{root}/run={n}" for n, finished in _runs(spark, root).items() if finished]
    schema += ", run bigint"
    return spark.read.schema(schema).option("basePath", root).parquet(*done) if done else spark.createDataFrame([], schema)


def newest(logged: DataFrame, *key: str) -> DataFrame:
    """Of each key, the rows of the last run that logged it."""
    last = F.max("run").over(Window.partitionBy(*key))
    return logged.withColumn("last_run", last).where("run = last_run").drop("last_run", "run")
