"""Page scan and decode: SQL and plain-Python oracles, plus hand-built odd replies."""

from __future__ import annotations

import datetime as dt
import json

from brute import decode_days, valid_sale
from helpers import duck, norm
from ledgerline import jobs
from ledgerline.operators import pages as pg

D1, D2, D3, D4, D5, D6, D7 = (dt.date(2024, 3, d) for d in range(1, 8))
PAGE_SCHEMA = "feed string, ds date, page int, status int, body string"
NOT_FOUND = '{"detail": "page not found"}'


def rec(client="Ana", date="2024-03-01", product="Lamp", price=10, **extra):
    # Made-up sales record for the tests.
    return {"client": client, "purchase_date": date, "product": product, "price": price, **extra}


def odd_pages(spark):
    rows = [
        # Two full pages with an empty page between them, a duplicate row and a stale page after the 404.
        ("s1", D1, 1, 200, json.dumps([rec(), rec(client='Bo, "Jr"\n')])),
        ("s1", D1, 1, 200, json.dumps([rec(), rec(client='Bo, "Jr"\n')])),
        ("s1", D1, 2, 200, "[]"),
        ("s1", D1, 3, 200, json.dumps([rec(price=7, coupon="X")])),
        ("s1", D1, 4, 404, NOT_FOUND),
        ("s1", D1, 5, 200, json.dumps([rec(price=99)])),
        # Empty day: 404 on page 1.
        ("s1", D2, 1, 404, NOT_FOUND),
        # Missing page 2.
        ("s1", D3, 1, 200, json.dumps([rec()])),
        ("s1", D3, 3, 404, NOT_FOUND),
        # Error reply.
        ("s1", D4, 1, 500, "oops"),
        ("s1", D4, 2, 404, NOT_FOUND),
        # Object body on a 200 page.
        ("s1", D5, 1, 200, '{"error": "rate"}'),
        ("s1", D5, 2, 404, NOT_FOUND),
        # No 404 at all.
        ("s1", D6, 1, 200, json.dumps([rec()])),
        # Loads, but holds records that break the sales schema.
        ("s2", D7, 1, 200, '[{"client": "A", "purchase_date": "d", "product": "p", "price": 10.0},'
                           ' {"client": 5, "purchase_date": "d", "product": "p", "price": 1},'
                           ' {"client": "A", "purchase_date": "d", "product": "p", "price": "3"},'
                           ' {"client": "A", "purchase_date": "d", "product": "p", "price": 2147483648},'
                           ' {"client": "A", "purchase_date": "d", "product": "p", "price": 1e3},'
                           ' {"client": "A", "purchase_date": null, "product": "p", "price": 1},'
                           ' {"client": "A", "product": "p", "price": 1},'
                           ' {"client": "A", "purchase_date": "d", "product": "p", "price": -2147483648}]'),
        ("s2", D7, 2, 404, NOT_FOUND),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA), rows


def test_page_scan_matches_sql(spark, sf_small):
    got = jobs.sales_page_scan(spark, sf_small).collect()
    expected = duck(sf_small).execute(pg.PAGE_SCAN_SQL).fetchall()
    assert norm(got) == norm(expected)


def _decoded(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.feed, r.ds), []).append((r.page, r.pos, json.loads(r.record)))
    return {k: sorted(v, key=lambda t: (t[0], t[1])) for k, v in out.items()}


def test_page_decode_matches_brute_force(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/sale_pages.parquet")
    rows = [tuple(r) for r in pages.select("feed", "ds", "page", "status", "body").collect()]
    expected = {k: v for k, v in decode_days(rows).items() if v}
    assert _decoded(pg.page_decode(pages)) == expected


def test_odd_pages(spark):
    pages, rows = odd_pages(spark)
    scan = {(r.feed, r.ds): (r.outcome, r.records, r.stop_page) for r in pg.page_scan(pages).collect()}
    assert scan[("s1", D1)] == ("ok", 3, 4)
    assert scan[("s1", D2)] == ("ok", 0, 1)
    for day in (D3, D4, D5, D6):
        assert scan[("s1", day)][0] == "failed"
    decoded = _decoded(pg.page_decode(pages))
    assert decoded == {k: v for k, v in decode_days(rows).items() if v}
    assert decoded[("s1", D1)][1][2]["client"] == 'Bo, "Jr"\n'


def test_invalid_records_are_counted(spark):
    pages, rows = odd_pages(spark)
    decisions = {(r.feed, r.ds): r.invalid for r in pg.day_decisions(pages).collect()}
    elements = [e for _, _, e in decode_days(rows)[("s2", D7)]]
    assert decisions[("s2", D7)] == sum(not valid_sale(e) for e in elements) == 7
    assert decisions[("s1", D1)] == 0


def test_range_filter_and_rejection(spark):
    pages, _ = odd_pages(spark)
    assert {r.ds for r in pg.page_scan(pages, D2, D4).collect()} == {D2, D3}
    try:
        pg.page_scan(pages, D4, D2)
    except ValueError:
        pass
    else:
        raise AssertionError("a range that starts after it ends must be rejected")


def test_csv_columns_first_seen_order(spark):
    pages, _ = odd_pages(spark)
    cols = [r.column_name for r in pg.csv_columns(pages).orderBy("ordinal").collect()]
    assert cols == ["client", "purchase_date", "product", "price", "coupon"]


def test_scan_reaches_parquet_filters(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/sale_pages.parquet")
    plan = pg.page_scan(pages, "2024-01-01", "2024-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ds" in plan


def test_only_whole_arrays_count(spark):
    """Made-up bodies: text after the array, repeated keys, and strings that look like objects."""
    from ledgerline.functions.json_records import element_count
    bodies = ["[1,2] xyz", "[1,2]", " [] ", '[{"a":1,"a":2}]', "", "[1],[2]", "[1", '{"a":1}', "[1],0] x", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.n for r in rows.select("i", element_count("body").alias("n")).collect()}
    assert got == {0: None, 1: 2, 2: 0, 3: 1, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None}


def test_keys_come_from_objects_only(spark):
    import datetime as dt

    from ledgerline.operators.pages import csv_columns
    day = dt.date(2024, 1, 1)
    body = '[{"b":1,"a":2},"{\\"c\\":1}",{"a":3}]'
    pages = spark.createDataFrame([("s", day, 1, 200, body), ("s", day, 1, 200, body), ("s", day, 2, 404, "")],
                                  "feed string, ds date, page int, status int, body string")
    got = [tuple(r) for r in csv_columns(pages).orderBy("ordinal").collect()]
    assert got == [("b", 1, 1), ("a", 2, 2)]


def test_column_list_sorts_no_page_bodies_and_no_single_records(spark):
    """A task's memory must not follow the text or the records it reads."""
    import datetime as dt

    day = dt.date(2024, 3, 1)
    body = "[" + ",".join(['{"b": 1, "a": 2}'] * 50 + ['{"c": 3}']) + "]"
    pages = spark.createDataFrame([("s", day, 1, 200, body), ("s", day, 2, 200, '[{"c": 1}]'), ("s", day, 3, 404, "")],
                                  "feed string, ds date, page int, status int, body string")
    found = pg.csv_columns(pages)
    assert [tuple(r) for r in found.orderBy("ordinal").collect()] == [("b", 1, 50), ("a", 2, 50), ("c", 3, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert any("HashAggregate(keys=[ds" in line and "column_name" in line for line in plan.splitlines())
