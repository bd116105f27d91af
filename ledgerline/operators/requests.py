"""Which reply of a request log counts for each API page, when failed requests were repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.json_records import element_count

PAGE_KEY = ["feed", "ds", "page"]


def succeeded() -> Column:
    """True for a 404, and for a 200 whose body is one whole JSON array."""
    found = (F.col("status") == 200) & element_count("body").isNotNull()
    return F.coalesce((F.col("status") == 404) | found, F.lit(False))


def attempts(requests: DataFrame, retries: int = 1) -> DataFrame:
    """One row per request: (feed, ds, page, request_id, good, turn, reply_id).

    The requests for a page, in the order of their ids, are its attempts; the first
    ``1 + retries`` count. ``reply_id`` is the page's first attempt that succeeded, NULL
    without one. Only ids and flags are sorted, never bodies.
    """
    page = Window.partitionBy(*PAGE_KEY)
    counts = F.col("good") & (F.col("turn") <= 1 + retries)
    return (requests.select(*PAGE_KEY, "request_id", succeeded().alias("good"))
            .withColumn("turn", F.row_number().over(page.orderBy("request_id")))
            .withColumn("reply_id", F.min(F.when(counts, F.col("request_id"))).over(page)))


RETRY_EXTRACT_SQL = """
WITH a AS (
  SELECT feed, ds, page, status, row_number() OVER (PARTITION BY feed, ds, page ORDER BY request_id) AS turn,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM page_requests),
p AS (
  SELECT feed, ds, page, arg_min(status, turn) FILTER (WHERE turn <= 2 AND (status = 404 OR n IS NOT NULL)) AS status,
         arg_min(n, turn) FILTER (WHERE turn <= 2 AND n IS NOT NULL) AS n,
         bool_or(turn = 1 AND NOT coalesce(status = 404 OR n IS NOT NULL, false)) AS first_failed
  FROM a GROUP BY feed, ds, page),
d AS (SELECT feed, ds, min(page) FILTER (WHERE status = 404) AS stop_page FROM p GROUP BY feed, ds),
s AS (
  SELECT d.feed, d.ds, d.stop_page, count(p.status) AS replies, sum(p.n) AS n, count(*) FILTER (WHERE p.first_failed) AS retried
  FROM d LEFT JOIN p ON p.feed = d.feed AND p.ds = d.ds AND p.page BETWEEN 1 AND d.stop_page GROUP BY ALL)
SELECT feed, ds, CASE WHEN replies = stop_page THEN 'ok' ELSE 'failed' END AS outcome, stop_page,
       CASE WHEN replies = stop_page THEN CAST(coalesce(n, 0) AS BIGINT) END AS records,
       CASE WHEN replies = stop_page THEN retried END AS retried
FROM s
"""
