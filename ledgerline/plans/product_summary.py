"""A sales summary per product that follows the staging zone day by day.

Layout beside the zones of a backfill root::

    <root>/product_days/ds=<yyyy-mm-dd>/  sales of each product on one staged day, over all shops
    <root>/products/                      the summary: one row per product

After days are staged again, only their part of ``product_days`` is counted anew; the
summary is then added up from the parts, which are far smaller than the records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.paths import check_range
from ledgerline.plans.staging import read_report, staged_scan

PARTS_SCHEMA = "product string, sales bigint, revenue bigint, first_date string, last_date string, ds date"


def refresh_products(spark: SparkSession, root: str, start: str | dt.date | None = None,
                     end: str | dt.date | None = None) -> DataFrame:
    """Bring the summary in step with the staged days of ``[start, end)``; the summary as stored.

    Returns (product, sales, revenue, first_date, last_date). Refreshing twice changes nothing.
    """
    s, e = check_range(start, end)
    parts_root, summary_root = (f"{root.rstrip('/')}/{name}" for name in ("product_days", "products"))
    counted = staged_scan(spark, root, s, e).groupBy("ds", "product").agg(
        F.count("*").alias("sales"), F.sum(F.col("price").cast("bigint")).alias("revenue"),
        F.min("purchase_date").alias("first_date"), F.max("purchase_date").alias("last_date"))
    # A row without a product for every day, so that a day left without sales replaces its old part.
    days = read_report(spark, root, s, e).where(F.col("outcome") == "ok").select("ds").distinct()
    (counted.unionByName(days, allowMissingColumns=True).hint("rebalance", "ds").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(parts_root))
    parts = spark.read.schema(PARTS_SCHEMA).parquet(parts_root).where(F.col("product").isNotNull())
    summary = parts.groupBy("product").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    summary.write.mode("overwrite").parquet(summary_root)
    return spark.read.schema(summary.schema).parquet(summary_root)


# The summary of all staged records stated in SQL; ``staged`` names their table.
PRODUCTS_SQL = """
SELECT product, count(*) AS sales, CAST(sum(price) AS BIGINT) AS revenue,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM staged GROUP BY product
"""
