"""Published CSV files read back, product summaries and request logs with repeats."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb

from helpers import duck, norm
from ledgerline import jobs
from ledgerline.operators.requests import RETRY_EXTRACT_SQL
from test_pages import  NOT_FOUND, PAGE_SCHEMA


def _days(spark, **records):
    """Made-up pages, one with records and a 404 for each day named by its number in March 2024."""
    rows = []
    for day, found in records.items():
        ds = dt.date(2024, 3, int(day[1:]))
        rows += [("shop 1+2", ds, 1, 200, json.dumps(found)), ("shop 1+2", ds, 2, 404, NOT_FOUND)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_request_log_matches_sql(spark, sf_small):
    assert norm(jobs.sales_retry_extract(spark, sf_small).collect()) == norm(duck(sf_small).execute(RETRY_EXTRACT_SQL).fetchall())
