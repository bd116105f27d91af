"""Which paged API replies a daily fetch reads, and the records they hold.

A fetch of one shop-day requests pages 1, 2, ... until the first 404.  From
a table of captured replies ``(feed, ds, page, status, body)`` the outcome of
every day is decided without replaying requests:

* the stop page is the day's lowest page with status 404;
* the day loads ('ok') when every page from 1 to the stop page minus one is
  present, has status 200 and holds a JSON array; ``[]`` pages add nothing
  without stopping the fetch, pages after the stop page are never read;
* a day without a 404, with a missing page or with an error reply fails.

Wholly equal page rows count once.  All decisions are aggregations over small
per-page columns (status, element count); page bodies travel through a
shuffle only to be exploded for the ok days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.json_records import (
    invalid_elements, is_object, json_array, json_text, object_keys)
from ledgerline.functions.paths import check_range, in_range

DAY_KEY = ["feed", "ds"]
PAGE_KEY = ["feed", "ds", "page"]


def pages_in_range(pages: DataFrame, start: str | dt.date | None = None,
                   end: str | dt.date | None = None) -> DataFrame:
    """Page rows with ``start <= ds < end``; the filter reaches the Parquet scan."""
    s, e = check_range(start, end)
    return pages.where(in_range(F.col("ds"), s, e))


def page_flags(pages: DataFrame) -> DataFrame:
    """What decisions need of each page row: (feed, ds, page, status, n, invalid, others), without its body."""
    parsed = pages.select(*PAGE_KEY, "status", json_array("body").alias("elements"))
    others = F.size(F.filter("elements", lambda x: ~is_object(x)))
    return parsed.select(*PAGE_KEY, "status", F.array_size("elements").cast("long").alias("n"),
                         invalid_elements("elements").cast("long").alias("invalid"), others.cast("long").alias("others"))


def day_decisions(pages: DataFrame) -> DataFrame:
    """:func:`decide` for page rows with their bodies."""
    return decide(page_flags(pages))


def decide(flags: DataFrame) -> DataFrame:
    """Per shop-day: stop page, pages read, faulty pages, element count and flags, from :func:`page_flags`.

    ``complete`` is true once the stop page and every page below it are
    present, so no later page row can change the day's decision (rows equal
    in feed, ds and page are copies).  ``ok`` is true for a complete day whose
    read pages are all 200 replies holding JSON arrays.  ``invalid`` counts
    the elements of the read pages that break the four-field sales schema,
    ``others`` those that aren't objects.  ``repeats`` is true when a page row occurs twice.
    Unused columns are pruned by the optimizer, so callers that
    only need the outcome never evaluate the record checks.
    """
    per_page = flags.groupBy(*PAGE_KEY).agg(*[F.min(c).alias(c) for c in ("status", "n", "invalid", "others")], F.count("*").alias("copies"))
    stops = per_page.groupBy(*DAY_KEY).agg(
        F.min(F.when(F.col("status") == 404, F.col("page"))).alias("stop_page"), (F.max("copies") > 1).alias("repeats"))
    below = (per_page.join(stops, DAY_KEY)
             .where(F.col("stop_page").isNotNull() & (F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))
             .groupBy(*DAY_KEY)
             .agg(F.count("*").alias("pages_read"),
                  F.count_if((F.col("status") != 200) | F.col("n").isNull()).alias("bad_pages"),
                  *[F.sum(c).alias(c) for c in ("n", "invalid", "others")]))
    days = stops.join(below, DAY_KEY, "left")
    complete = F.col("stop_page").isNotNull() & (
        F.coalesce(F.col("pages_read"), F.lit(0)) == F.col("stop_page") - 1)
    return days.select(
        *DAY_KEY, F.col("stop_page").cast("int").alias("stop_page"),
        F.coalesce(F.col("pages_read"), F.lit(0)).alias("pages_read"),
        F.coalesce(F.col("bad_pages"), F.lit(0)).alias("bad_pages"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("invalid"), F.lit(0)).alias("invalid"),
        F.coalesce(F.col("others"), F.lit(0)).alias("others"), "repeats",
        complete.alias("complete"),
        (complete & (F.coalesce(F.col("bad_pages"), F.lit(0)) == 0)).alias("ok"))


def page_scan(pages: DataFrame, start: str | dt.date | None = None,
              end: str | dt.date | None = None) -> DataFrame:
    """(feed, ds, stop_page, records, outcome) for every shop-day of the range."""
    return outcomes(day_decisions(pages_in_range(pages, start, end))).drop("repeats")


def outcomes(days: DataFrame) -> DataFrame:
    """The page-scan columns of :func:`day_decisions` rows, and ``repeats``."""
    return days.select(
        *DAY_KEY, "stop_page",
        F.when(F.col("ok"), F.col("n")).cast("bigint").alias("records"),
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"), "repeats")


def read_pages(pages: DataFrame, scan: DataFrame) -> DataFrame:
    """The distinct page rows (with bodies) that a fetch of each ok day reads.

    ``scan`` holds :func:`outcomes`. Only days that have repeated page rows are de-duplicated; the
    bodies of all others are neither shuffled nor sorted for it. The joins hash the days, one
    small row each, so bodies pass through without being sorted or held in memory.
    """
    def read(days: DataFrame) -> DataFrame:
        return (pages.select(*PAGE_KEY, "body").join(days.select(*DAY_KEY, "stop_page").hint("shuffle_hash"), DAY_KEY)
                .where((F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))).select(*PAGE_KEY, "body"))

    ok_days = scan.where(F.col("outcome") == "ok")
    return read(ok_days.where("not repeats")).unionByName(read(ok_days.where("repeats")).dropDuplicates(PAGE_KEY))


def page_decode(pages: DataFrame, start: str | dt.date | None = None,
                end: str | dt.date | None = None, scan: DataFrame | None = None) -> DataFrame:
    """(feed, ds, page, pos, record): one row per array element of the read pages of ok days.

    ``record`` is the element's JSON text; keys, nulls and strings are kept.
    """
    p = pages_in_range(pages, start, end)
    if scan is None:
        scan = outcomes(day_decisions(p))
    read = read_pages(p, scan)
    return (read.select(*PAGE_KEY, F.posexplode(json_array("body")).alias("pos", "value"))
            .select(*PAGE_KEY, F.col("pos").cast("int"), json_text(F.col("value")).alias("record")))


def page_elements(pages: DataFrame, scan: DataFrame) -> DataFrame:
    """Like :func:`page_decode` but with each element as a VARIANT."""
    return read_pages(pages, scan).select(*PAGE_KEY, F.posexplode(json_array("body")).alias("pos", "value"))


def csv_columns(pages: DataFrame, start: str | dt.date | None = None,
                end: str | dt.date | None = None, scan: DataFrame | None = None) -> DataFrame:
    """(column_name, ordinal, records): the one CSV column list of a publish job.

    Every key of the object records of the ok days in range, numbered by
    first occurrence in (ds, feed, page, pos) order and, within a record, by
    its own key order.  The key order is read from the original text, since
    VARIANT objects keep their keys sorted.  Keys are first counted per page in
    a hash table, so what a task sorts are pages' keys, not records' keys.
    ``scan`` holds the range's :func:`outcomes` if they are known.
    """
    p = pages_in_range(pages, start, end)
    read = read_pages(p, outcomes(day_decisions(p)) if scan is None else scan)
    held = read.select("feed", "ds", "page", F.posexplode(object_keys("body")).alias("pos", "held"))
    keys = held.select("feed", "ds", "page", "pos", F.posexplode("held").alias("key_pos", "column_name"))
    place = F.shiftleft(F.col("pos").cast("long"), 32) + F.col("key_pos")
    per_page = keys.groupBy("ds", "feed", "page", "column_name").agg(F.min(place).alias("place"), F.count("*").alias("records"))
    per_key = per_page.groupBy("column_name").agg(
        F.min(F.struct("ds", "feed", "page", "place")).alias("first_seen"), F.sum("records").alias("records"))
    # One row per distinct key: a small input for the global numbering.
    w = Window.orderBy("first_seen")
    return per_key.select("column_name", F.row_number().over(w).cast("int").alias("ordinal"),
                          F.col("records").cast("bigint"))


PAGE_SCAN_SQL = """
WITH p AS (
  SELECT feed, ds, page, min(status) AS status,
         min(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END) AS n
  FROM sale_pages GROUP BY feed, ds, page),
s AS (SELECT feed, ds, min(CASE WHEN status = 404 THEN page END) AS stop_page FROM p GROUP BY feed, ds),
b AS (
  SELECT p.feed, p.ds, count(*) AS pages_read,
         count(*) FILTER (WHERE p.status <> 200 OR p.n IS NULL) AS bad_pages, sum(p.n) AS n
  FROM p JOIN s USING (feed, ds)
  WHERE p.page >= 1 AND p.page < s.stop_page GROUP BY p.feed, p.ds)
SELECT s.feed, s.ds, CAST(s.stop_page AS INTEGER) AS stop_page,
       CASE WHEN s.stop_page IS NOT NULL AND coalesce(b.pages_read, 0) = s.stop_page - 1
                 AND coalesce(b.bad_pages, 0) = 0 THEN CAST(coalesce(b.n, 0) AS BIGINT) END AS records,
       CASE WHEN s.stop_page IS NOT NULL AND coalesce(b.pages_read, 0) = s.stop_page - 1
                 AND coalesce(b.bad_pages, 0) = 0 THEN 'ok' ELSE 'failed' END AS outcome
FROM s LEFT JOIN b USING (feed, ds)
"""


# The CSV column list stated in SQL: keys of the loadable days' records, numbered by first occurrence.
CSV_COLUMNS_SQL = """
WITH scan AS (""" + PAGE_SCAN_SQL + """),
read AS (
  SELECT p.feed, p.ds, p.page, any_value(p.body) AS body
  FROM sale_pages p JOIN scan s USING (feed, ds)
  WHERE s.outcome = 'ok' AND p.page >= 1 AND p.page < s.stop_page
  GROUP BY p.feed, p.ds, p.page),
el AS (
  SELECT feed, ds, page, pos, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM read)),
k AS (
  SELECT feed, ds, page, pos, key_pos, json_keys(e)[key_pos + 1] AS column_name
  FROM (SELECT *, unnest(range(CAST(len(json_keys(e)) AS BIGINT))) AS key_pos FROM el
        WHERE json_type(e) = 'OBJECT')),
per_key AS (
  SELECT column_name, min((ds, feed, page, pos, key_pos)) AS first_seen, count(*) AS records
  FROM k GROUP BY column_name)
SELECT column_name, CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS ordinal,
       CAST(records AS BIGINT) AS records
FROM per_key
"""
