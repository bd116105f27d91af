"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, so it can be called from a scheduler, a notebook or the command
line (``python -m ledgerline <job> <tables_dir>``).  Jobs that write data take
their output root as a parameter; without one they write to a new folder
under the session's checkpoint folder and return a DataFrame read back from
what they wrote, so the result is stable however often it is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import landing as ld
from ledgerline.operators import pages as pg
from ledgerline.operators import rental_checks as rc
from ledgerline.operators import rentals as rt
from ledgerline.plans import api_backfill
from ledgerline.plans import csv_publish as cp
from ledgerline.plans import landing_stage as ls
from ledgerline.plans import raw_zone as rz
from ledgerline.plans import staging as st
from ledgerline.session import job_folder
from ledgerline.sources.landing import read_landing_files
from ledgerline.sources.rest_pages import read_sales_api
from ledgerline.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- rentals

def films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.films_per_category(*_t(spark, tables_dir, "film_category", "category"))


def top_actors_by_rentals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return rt.top_actors_by_rentals(*_t(spark, tables_dir, "rental", "inventory", "film_actor", "actor"), k=k)


def actor_rental_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.actor_rental_counts(*_t(spark, tables_dir, "rental", "inventory", "film_actor", "actor"))


def top_category_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.top_category_by_revenue(
        *_t(spark, tables_dir, "payment", "rental", "inventory", "film_category", "category"))


def category_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.category_revenue_ranking(
        *_t(spark, tables_dir, "payment", "rental", "inventory", "film_category", "category"))


def films_not_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.films_not_in_stock(*_t(spark, tables_dir, "film", "inventory"))


def film_stock_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.film_stock_coverage(*_t(spark, tables_dir, "film", "inventory"))


def films_never_rented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.films_never_rented(*_t(spark, tables_dir, "film", "inventory", "rental"))


def top_actors_in_category(spark: SparkSession, tables_dir: str, name: str = rt.DEFAULT_CATEGORY,
                           k: int = 3) -> DataFrame:
    return rt.top_actors_in_category(
        *_t(spark, tables_dir, "film", "film_category", "category", "film_actor", "actor"), name=name, k=k)


def category_actor_leaders(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return rt.category_actor_leaders(
        *_t(spark, tables_dir, "film", "film_category", "category", "film_actor", "actor"), k=k)


def film_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.film_peak_demand(*_t(spark, tables_dir, "film", "inventory", "rental"))


def rental_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = {name for table, _, target, _ in rc.LINKS for name in (table, target)}
    return rc.broken_links({name: read_table(spark, tables_dir, name) for name in names})


def rental_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.rental_payment_match(*_t(spark, tables_dir, "rental", "payment"))


# ---------------------------------------------------------------- API pages

def _sales(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of JSON sales texts. The session is set to accept repeated keys, whose last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, name)


def sales_page_scan(spark: SparkSession, tables_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    return pg.page_scan(_sales(spark, tables_dir, "sale_pages"), start, end)


def sales_page_decode(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    return pg.page_decode(_sales(spark, tables_dir, "sale_pages"), start, end)


def sales_csv_columns(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    return pg.csv_columns(_sales(spark, tables_dir, "sale_pages"), start, end)


# ---------------------------------------------------------------- landing folders

def sales_json_folder_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.json_folder_scan(_sales(spark, tables_dir, "landing_files"))


def sales_converted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.converted_files(_sales(spark, tables_dir, "landing_files"))


def sales_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.schema_faults(_sales(spark, tables_dir, "landing_files"))


def sales_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.typed_records(_sales(spark, tables_dir, "landing_files"))


def sales_stage_avro(spark: SparkSession, tables_dir: str, folders: list[str] | None = None,
                     stage_root: str | None = None) -> DataFrame:
    """Stage the landing folders (default all) as Avro, one file per JSON file; per-file report."""
    files = _sales(spark, tables_dir, "landing_files")
    return ls.stage_avro(files, _root(spark, stage_root, "stage"), folders)


def sales_stage_folder(spark: SparkSession, source: str, stage_root: str, folders: list[str] | None = None) -> DataFrame:
    """Stage the JSON files of a real tree ``<source>/<outlet>/<day>/`` as Avro; per-file report.

    ``folders`` restricts it to some ``landing/sales/<outlet>/<day>``, as the report names them.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return ls.stage_avro(read_landing_files(spark, source), stage_root, folders)


# ---------------------------------------------------------------- raw landing zone

def _root(spark: SparkSession, root: str | None, job: str) -> str:
    return root if root else job_folder(spark, job)


def sales_extract_raw(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None, raw_root: str | None = None) -> DataFrame:
    """Load the page table's days of ``[start, end)`` into a raw zone; per-day report."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return rz.extract_raw(pages, start, end, _root(spark, raw_root, "raw"))


def sales_retry_extract(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None,
                        retries: int = 1, raw_root: str | None = None) -> DataFrame:
    """Load days of ``[start, end)`` from a log of single requests, repeats included; per-day report."""
    return rz.extract_requests(_sales(spark, tables_dir, "page_requests"), start, end, _root(spark, raw_root, "raw"), retries)


def sales_load_report(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Records held per day of a raw zone; without a zone, one is loaded from all days first."""
    if raw_root is None:
        raw_root = job_folder(spark, "raw")
        rz.extract_raw(_sales(spark, tables_dir, "sale_pages"), None, None, raw_root)
    return rz.load_report(spark, raw_root)


def sales_raw_zone_scan(spark: SparkSession, tables_dir: str, start: str | None = None,
                        end: str | None = None, raw_root: str | None = None) -> DataFrame:
    """Records of a raw zone for ``[start, end)``; without a zone, one is loaded from these days first."""
    if raw_root is None:
        raw_root = job_folder(spark, "raw")
        rz.extract_raw(_sales(spark, tables_dir, "sale_pages"), start, end, raw_root)
    return rz.raw_zone_scan(spark, raw_root, start, end)


def sales_catch_up(spark: SparkSession, tables_dir: str, start: str | None, end: str | None,
                   raw_root: str) -> DataFrame:
    """Days of ``[start, end)`` not yet held by the raw zone at ``raw_root``."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return rz.catch_up(pages, start, end, rz.load_report(spark, raw_root))


# ---------------------------------------------------------------- backfill to staging

def sales_backfill_staging(spark: SparkSession, tables_dir: str, start: str | None = None,
                           end: str | None = None, root: str | None = None,
                           batch_days: int | None = None, batch_bytes: int = st.BATCH_BYTES) -> DataFrame:
    """Extract and stage every shop-day of ``[start, end)``; per-day outcome report."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return st.backfill_staging(pages, start, end, _root(spark, root, "backfill"), batch_days, batch_bytes=batch_bytes)


def sales_backfill_resume(spark: SparkSession, tables_dir: str, start: str | None, end: str | None,
                          root: str) -> DataFrame:
    """Finish a stopped backfill under ``root``; the report of the whole range."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return st.resume_backfill(pages, start, end, root)


def sales_backfill_catch_up(spark: SparkSession, tables_dir: str, start: str | None, end: str | None,
                            root: str) -> DataFrame:
    """Backfill the shop-days of ``[start, end)`` that the report under ``root`` doesn't call 'ok'; their report."""
    return st.catch_up_staging(_sales(spark, tables_dir, "sale_pages"), start, end, root)


def _staged_root(spark: SparkSession, tables_dir: str, root: str | None, start: str | None, end: str | None) -> str:
    if root is None:
        root = job_folder(spark, "backfill")
        st.backfill_staging(_sales(spark, tables_dir, "sale_pages"), start, end, root)
    return root


def sales_staged_scan(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None, root: str | None = None) -> DataFrame:
    """Staged records of ``[start, end)``; without a root, these days are backfilled first."""
    return st.staged_scan(spark, _staged_root(spark, tables_dir, root, start, end), start, end)


def sales_daily_totals(spark: SparkSession, tables_dir: str, start: str | None = None,
                       end: str | None = None, root: str | None = None) -> DataFrame:
    """Record count and price total per staged day; without a root, these days are backfilled first."""
    return st.daily_totals(spark, _staged_root(spark, tables_dir, root, start, end), start, end)


# ---------------------------------------------------------------- CSV export and publish

def sales_csv_export(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None, out_root: str | None = None) -> DataFrame:
    """One CSV per loadable day of ``[start, end)``; the cells as read back from the files."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return cp.csv_export(pages, start, end, _root(spark, out_root, "csv"))


def sales_publish_csv(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None, target_root: str | None = None,
                      layout: str = cp.DEFAULT_LAYOUT) -> DataFrame:
    """Publish each loadable day of ``[start, end)`` as ``<feed>/<layout>/sales_<ds>.csv``."""
    pages = _sales(spark, tables_dir, "sale_pages")
    return cp.publish_csv(pages, start, end, _root(spark, target_root, "published"), layout)


def sales_published_scan(spark: SparkSession, tables_dir: str, start: str | None, end: str | None,
                         target_root: str) -> DataFrame:
    """Typed sales rows of the files published for ``[start, end)`` with the column list of all days."""
    columns = cp.column_list(_sales(spark, tables_dir, "sale_pages"))
    return cp.published_sales(cp.published_rows(spark, target_root, columns, start, end), columns)


# ---------------------------------------------------------------- live API

def sales_api_extract(spark: SparkSession, url: str, feeds: list[str], start: str, end: str,
                      raw_root: str, **options: str) -> DataFrame:
    """Fetch ``[start, end)`` for the feeds from the live paged API into a raw zone; per-day report.

    The replies are stored first, so no page is fetched again however many steps read them.
    """
    return rz.extract_raw(read_sales_api(spark, url, feeds, start, end, **options), start, end, raw_root)


def sales_api_backfill(spark: SparkSession, url: str, feeds: list[str], start: str, end: str, root: str, target_root: str,
                       **options: str) -> DataFrame:
    """Fetch ``[start, end)`` for the feeds from the live paged API into raw, staged and published data; per-day report."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return api_backfill.load_replies(read_sales_api(spark, url, feeds, start, end, **options), start, end, root, target_root)
