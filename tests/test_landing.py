"""Landing folders: file selection, schema faults, Avro staging and the streaming stage."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute import valid_sale
from helpers import duck, norm
from ledgerline import jobs
from ledgerline.operators import landing as ld
from ledgerline.plans import landing_stage as ls
from ledgerline.sources.files import move_files
from ledgerline.streaming import landing_stream as lstream
from test_pages import rec

FILE_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content string"
A = "landing/sales/o1/2024-03-01"
B = "landing/sales/o1/2024-03-02"
C = "landing/sales/o2/2024-03-01"


def _t(day, hour):
    return dt.datetime(2024, 3, day, hour)


def odd_files(spark, extra=()):
    rows = [
        (f"{A}/sales_2024-03-01.json", _t(1, 1), json.dumps([rec(), rec(client=" Ян, \"Q\" ")])),
        (f"{A}/sales_2024-03-01_late.json", _t(3, 1), json.dumps([rec(price=4, coupon="Z")])),
        (f"{A}/returns_2024-03-01.json", _t(1, 2), "[]"),
        (f"{A}/readme.txt", _t(1, 2), "not data"),
        (f"{A}/SALES_2024-03-01.JSON", _t(1, 2), json.dumps([rec(price="1")])),
        (f"{A}/archive/sales_2024-02-01.json", _t(1, 2), json.dumps([rec(price="1")])),
        (f"{A}/_SUCCESS", _t(1, 2), ""),
        # Folder B holds one record with a fractional price and one with a numeric client.
        (f"{B}/sales_2024-03-02.json", _t(2, 1), '[{"client": "A", "purchase_date": "d", "product": "p", "price": 2.5},'
                                                 ' {"client": 7, "purchase_date": "d", "product": "p", "price": 1}]'),
        # Folder C holds a JSON object instead of an array.
        (f"{C}/sales_2024-03-01.json", _t(1, 3), '{"client": "A"}'),
        *extra,
    ]
    return spark.createDataFrame([(p, t, len(c.encode()), c) for p, t, c in rows], FILE_SCHEMA)


def test_selected_files_skip_decoys(spark):
    names = {(r.folder, r.file_name, r.staged_name) for r in ld.converted_files(odd_files(spark)).collect()}
    assert names == {(A, "sales_2024-03-01.json", "sales_2024-03-01.avro"),
                     (A, "sales_2024-03-01_late.json", "sales_2024-03-01_late.avro"),
                     (A, "returns_2024-03-01.json", "returns_2024-03-01.avro"),
                     (B, "sales_2024-03-02.json", "sales_2024-03-02.avro"),
                     (C, "sales_2024-03-01.json", "sales_2024-03-01.avro")}


def test_schema_faults(spark):
    faults = {(r.folder, r.pos, r.field, r.fault) for r in ld.schema_faults(odd_files(spark)).collect()}
    assert faults == {(B, 0, "price", "wrong_type"), (B, 1, "client", "wrong_type"), (C, None, None, "not_array")}


def test_typed_records_of_passing_folders(spark):
    typed = ld.typed_records(odd_files(spark)).collect()
    assert {r.folder for r in typed} == {A}
    assert sorted((r.client, r.price) for r in typed) == sorted([("Ana", 10), (' Ян, "Q" ', 10), ("Ana", 4)])


def test_stage_avro(spark, out_dir):
    files = odd_files(spark)
    root = f"{out_dir}/stage"
    report = {(r.folder, r.file_name): (r.records, r.outcome) for r in ls.stage_avro(files, root).collect()}
    assert report[(A, "sales_2024-03-01.json")] == (2, "ok")
    assert report[(A, "returns_2024-03-01.json")] == (0, "ok")
    assert report[(B, "sales_2024-03-02.json")] == (None, "failed")
    staged = ls.read_staged_folders(spark, root)
    per_file = {os.path.basename(r.path): r["count"] for r in staged.groupBy("path").count().collect()}
    assert per_file == {"sales_2024-03-01.avro": 2, "sales_2024-03-01_late.avro": 1}
    assert os.path.isfile(f"{root}/{A}/returns_2024-03-01.avro")
    assert not os.path.exists(f"{root}/{B}")
    assert dict(staged.dtypes)["price"] == "int"

    # Only folder B is requested now, and it passes: A is untouched.
    fixed = files.where(~F.col("path").startswith(B)).unionByName(
        spark.createDataFrame([(f"{B}/sales_2024-03-02.json", _t(2, 1), 10, json.dumps([rec(price=3)]))], FILE_SCHEMA))
    ls.stage_avro(fixed, root, folders=[B])
    per_file = {os.path.basename(r.path): r["count"]
                for r in ls.read_staged_folders(spark, root).groupBy("path").count().collect()}
    assert per_file == {"sales_2024-03-01.avro": 2, "sales_2024-03-01_late.avro": 1, "sales_2024-03-02.avro": 1}

    # A later bad file makes A fail: its staged files stay as they were.
    bad = files.unionByName(spark.createDataFrame(
        [(f"{A}/sales_2024-03-01_fix.json", _t(4, 1), 5, '[{"client": "A"}]')], FILE_SCHEMA))
    report = ls.stage_avro(bad, root, folders=[A]).collect()
    assert {r.outcome for r in report} == {"failed"}
    assert ls.read_staged_folders(spark, root).where(F.col("path").contains("o1/2024-03-01/")).count() == 3


def test_restage_removes_files_of_gone_sources(spark, out_dir):
    root = f"{out_dir}/stage"
    late_fault = [(f"{B[:-1]}5/sales_2024-03-05.json", _t(5, 1), json.dumps([rec()])),
                  (f"{B[:-1]}5/sales_2024-03-05_late.json", _t(5, 2), "[7]"),
                  (f"{B[:-1]}6/sales_2024-03-06_late.json", _t(6, 2), json.dumps([rec()]))]
    files = odd_files(spark, extra=late_fault)
    # Another run staged a file here, whose source has gone since.
    ls.stage_avro(spark.createDataFrame([(f"{A}/other_run.json", _t(1, 1), 0, json.dumps([rec()] * 5))], FILE_SCHEMA), root)
    other = f"{root}/{A}/other_run.avro"

    def held():
        return {(r.folder, r.staged_name): r.records for r in ls.staged_files(spark, root).collect()}

    stage = ls.FolderStage(root)
    stage.stage(files)
    first = {(A, "sales_2024-03-01.avro"): 2, (A, "returns_2024-03-01.avro"): 0}
    gone = {(A, "sales_2024-03-01_late.avro"): 1, (f"{B[:-1]}6", "sales_2024-03-06_late.avro"): 1}
    assert held() == first | gone
    remaining = files.where(~F.col("path").endswith("_late.json"))
    stage.stage(remaining, folders=[C])
    assert held() == first | gone
    stage.stage(remaining)
    assert held() == first | {(f"{B[:-1]}5", "sales_2024-03-05.avro"): 1}
    assert not os.path.exists(f"{root}/{A}/sales_2024-03-01_late.avro")
    # With no source left at all nothing counts, and only the other run's file is left in place.
    stage.stage(files.limit(0))
    assert held() == {} and ls.read_staged_folders(spark, root).count() == 0
    assert os.path.isfile(other) and not os.path.exists(f"{root}/{A}/sales_2024-03-01.avro")


def test_staged_data_is_replaced_across_runs(spark, out_dir):
    files, root = odd_files(spark), f"{out_dir}/stage"
    ls.stage_avro(files, root)
    ls.stage_avro(files.where(~F.col("path").endswith("_late.json")), root)
    assert {r.staged_name: r.records for r in ls.staged_files(spark, root).collect()} == {"sales_2024-03-01.avro": 2, "returns_2024-03-01.avro": 0}
    assert ls.read_staged_folders(spark, root).count() == 2
    assert os.path.isfile(f"{root}/{A}/sales_2024-03-01_late.avro")


def test_moves_are_safe_to_repeat(spark, out_dir):
    for name in ("a", "b"):
        with open(f"{out_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(name)
    moves = spark.createDataFrame([(f"{out_dir}/a", f"{out_dir}/new/x y%20+", False), (f"{out_dir}/b", f"{out_dir}/new/b", True)],
                                  "source string, target string, keep boolean")
    assert [move_files(moves) for _ in range(2)] == [2, 2]
    assert sorted(os.listdir(f"{out_dir}/new")) == ["b", "x y%20+"] and os.listdir(out_dir).count("a") == 0
    with pytest.raises(Exception, match="neither"):
        move_files(moves.withColumn("target", F.lit(f"{out_dir}/none")))


def test_stage_matches_python_rules(spark, sf_small, out_dir):
    files = spark.read.parquet(f"{sf_small}/landing_files.parquet")
    report = ls.stage_avro(files, f"{out_dir}/stage").collect()
    rows = files.collect()
    by_folder = {}
    for r in rows:
        parts = r.path.split("/")
        if len(parts) == 5 and parts[4].endswith(".json"):
            by_folder.setdefault("/".join(parts[:4]), []).append(r)
    for r in report:
        contents = [json.loads(f.content) for f in by_folder[r.folder]]
        good = all(isinstance(c, list) and all(valid_sale(e) for e in c) for c in contents)
        assert r.outcome == ("ok" if good else "failed")
        if good:
            (mine,) = [f for f in by_folder[r.folder] if f.path.endswith("/" + r.file_name)]
            assert r.records == len(json.loads(mine.content))


def test_stream_stage_equals_batch(spark, out_dir):
    files = odd_files(spark, extra=[(f"{B}/sales_2024-03-02_late.json", _t(5, 1), json.dumps([rec()]))])
    arrivals, stage, state, ckpt = (f"{out_dir}/{n}" for n in ("arrive", "stage", "state", "ckpt"))
    cut = F.lit(dt.datetime(2024, 3, 2, 12))
    for i, wave in enumerate([files.where(F.col("modified_at") < cut), files.where(F.col("modified_at") >= cut)]):
        wave.coalesce(1).write.mode("append").parquet(arrivals)
        lstream.start_landing_stage(lstream.read_landing_stream(spark, arrivals, 1), stage, state, ckpt) \
            .awaitTermination()
    got = sorted(map(tuple, lstream.current_report(spark, state).collect()), key=str)
    expected = sorted(map(tuple, ls.stage_avro(files, f"{out_dir}/batch").collect()), key=str)
    assert got == expected
    assert ls.read_staged_folders(spark, stage).count() == ls.read_staged_folders(spark, f"{out_dir}/batch").count()


def test_stage_report_matches_sql(spark, sf_small, out_dir):
    files = odd_files(spark)
    con = duckdb.connect()
    landing_files = pd.DataFrame(files.collect(), columns=files.columns)
    con.register("landing_files", landing_files)
    expected = con.execute(ls.STAGE_AVRO_SQL).fetchall()
    assert norm(ls.stage_avro(files, f"{out_dir}/odd").collect()) == norm(expected)
    table = spark.read.parquet(f"{sf_small}/landing_files.parquet")
    assert norm(ls.stage_avro(table, f"{out_dir}/tables").collect()) == norm(
        duck(sf_small).execute(ls.STAGE_AVRO_SQL).fetchall())
    assert norm(ld.converted_files(table).collect()) == norm(
        duck(sf_small).execute(ls.CONVERTED_FILES_SQL).fetchall())


def test_schema_check_matches_sql(spark):
    d = "landing/sales/o3/2024-03-04"
    # Made-up records, one per kind of fault.
    faulty = ('[{"client": null, "purchase_date": "d", "product": "p", "price": 1},'
              ' {"purchase_date": "d", "product": "p", "price": 1},'
              ' {"client": "A", "purchase_date": "d", "product": "p", "price": 10.0},'
              ' {"client": "A", "purchase_date": "d", "product": "p", "price": 1e3},'
              ' {"client": "A", "purchase_date": "d", "product": "p", "price": 4294967296},'
              ' {"client": "A", "purchase_date": "d", "product": "p", "price": 12345678901234567890123},'
              ' {"client": "A", "purchase_date": "d", "product": 3, "price": null},'
              ' "just text", 7]')
    files = odd_files(spark, extra=[(f"{d}/sales_2024-03-04.json", _t(4, 1), faulty)])
    con = duckdb.connect()
    con.register("landing_files", pd.DataFrame(files.collect(), columns=files.columns))
    got = ld.schema_faults(files).collect()
    assert norm(got) == norm(con.execute(ld.SCHEMA_CHECK_SQL).fetchall())
    assert {r.fault for r in got if r.folder == d} == {"null", "missing", "wrong_type", "out_of_range", "not_object"}
    assert norm(ld.typed_records(files).collect()) == norm(con.execute(ld.TYPED_RECORDS_SQL).fetchall())


def test_stage_a_real_folder(spark, out_dir):
    """Made-up files in a real tree: records, an empty array, a decoy and a broken one."""
    texts = {"o 1/2024-03-01/sales.json": json.dumps([rec(), rec()]), "o 1/2024-03-01/none.json": "[]", "o 1/2024-03-01/readme.txt": "x",
             "o2/2024-03-01/sales.json": "[{"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{out_dir}/in/{name}"), exist_ok=True)
        with open(f"{out_dir}/in/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    report = jobs.sales_stage_folder(spark, f"{out_dir}/in", f"{out_dir}/out").collect()
    assert {(r.folder, r.staged_name, r.records, r.outcome) for r in report} == {
        ("landing/sales/o 1/2024-03-01", "sales.avro", 2, "ok"), ("landing/sales/o 1/2024-03-01", "none.avro", 0, "ok"),
        ("landing/sales/o2/2024-03-01", "sales.avro", None, "failed")}
    assert {(r.folder, r.staged_name, r.records) for r in ls.staged_files(spark, f"{out_dir}/out").collect()} == {
        ("landing/sales/o 1/2024-03-01", "sales.avro", 2), ("landing/sales/o 1/2024-03-01", "none.avro", 0)}
