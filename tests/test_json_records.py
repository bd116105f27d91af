"""JSON arrays of any size, and values as they were written. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json_records import element_count, invalid_count, json_array, object_keys
from ledgerline.operators import landing as ld

SALE = '{"client": "A", "purchase_date": "d", "product": "p", "price": 10}'


def files(spark, **contents):
    """A file table with one folder per name; ``contents`` are expressions that build the texts in Spark."""
    rows = None
    for name, content in contents.items():
        row = spark.range(1).select(F.lit(f"landing/sales/{name}/2024-03-01/sales.json").alias("path"),
                                    F.current_timestamp().cast("timestamp_ntz").alias("modified_at"), F.lit(0).cast("long").alias("length"),
                                    content.alias("content"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def test_long_strings_and_deep_values(spark):
    long = F.concat(F.lit('[{"client": "'), F.repeat(F.lit("x"), 21_000_000), F.lit(SALE[12:] + "]"))
    deep = F.concat(F.repeat(F.lit("["), 1101), F.lit("7"), F.repeat(F.lit("]"), 1101))
    table = files(spark, long=long, deep=deep, cut=F.concat(F.lit("["), F.repeat(F.lit("x"), 21_000_000)))
    assert {(r.folder.split("/")[2], r.n) for r in ld.json_folder_scan(table).groupBy("folder").agg(F.count("*").alias("n")).collect()} == {
        ("long", 1), ("deep", 1)}
    assert {(r.folder.split("/")[2], r.fault) for r in ld.schema_faults(table).collect()} == {("deep", "not_object"), ("cut", "not_array")}
    [row] = ld.typed_records(table).select(F.length("client").alias("n"), "price").collect()
    assert (row.n, row.price) == (21_000_001, 10)


def test_array_of_200_mb(spark):
    note = SALE[:-1] + ', "note": "' + "y" * 900 + '"}'
    count = 200_000_000 // len(note) + 1
    text = F.concat(F.lit("["), F.repeat(F.lit(note + ","), count - 1), F.lit(note + "]"))
    [row] = spark.range(1).select(text.alias("t")).select(F.octet_length("t").alias("size"), element_count("t").alias("n")).collect()
    assert row.size > 200_000_000 and row.n == count


def test_too_large_record_is_named(spark):
    text = F.concat(F.lit('["made-up start'), F.repeat(F.lit("x"), 140_000_000), F.lit('"]'))
    with pytest.raises(Exception, match="made-up start"):
        spark.range(1).select(text.alias("t")).select(element_count("t")).collect()


def test_prices_as_written(spark):
    prices = ["10", "10.0", "100.00", "1e1", "-2147483648", "2147483648", "12345678901234567890", "12345678901234567890.0", "9" * 45, "9" * 45 + ".5",
              "-0", '"10"', "null", "1, \"price\": 2.0", "2.0, \"price\": 1"]
    body = "[" + ",".join(SALE.replace("10", p) for p in prices) + ', 5, "s", null]'
    faults = {r.pos: r.fault for r in ld.schema_faults(files(spark, a=F.lit(body))).collect()}
    wrong, out = "wrong_type", "out_of_range"
    want = [None, wrong, wrong, wrong, None, out, out, wrong, out, wrong, None, wrong, "null", wrong, None, *["not_object"] * 3]
    assert [faults.get(i) for i in range(len(want))] == want
    [row] = spark.range(1).select(F.lit(body).alias("t")).select(invalid_count("t").alias("n")).collect()
    assert row.n == sum(w is not None for w in want)


def test_array_is_parsed_once():
    # The second reading is for texts of more than 128 MB that hold no array of smaller records.
    assert str(json_array("t")).count("from_json") == 2


def test_keys_of_objects_only(spark):
    # Texts made up for the test: repeated keys, elements that aren't objects and a string that looks like one.
    texts = ['[{"b": 1, "a": {"x": 2}, "b": 3}, {}]', '[{"a": 1}, "{\\"q\\": 1}", 5, null, [{"z": 1}], {"c": null}]', '[{"a": 1}, null]', "[]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, t string").select("id", object_keys("t").alias("k")).collect()
    assert {r.id: r.k for r in rows} == {0: [["b", "a"], []], 1: [["a"], None, None, None, None, ["c"]], 2: [["a"], None], 3: []}
