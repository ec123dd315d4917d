"""The CSV drop folder: selection, order, binding by header, cleaning, typing, publishing."""

import datetime as dt
import json
from decimal import Decimal

import brute_csv

from starloom.functions.cells import clean, to_decimal, to_int
from starloom.functions.dates import parse_month_first
from starloom.model import FIELD_ORDER
from starloom.plans import csv

FOLDER = "file:/data/drop/"


def _landing(spark, folder, files):
    rows = [(f"{FOLDER}{name}", dt.datetime(2026, 1, 1), len(body), bytearray(body)) for name, body in files.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary") \
        .coalesce(1).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def _csv(header, *rows, eol="\n"):
    return (eol.join([",".join(header)] + list(rows)) + eol).encode("utf-8")


def test_selection_and_order(spark, tmp_tables):
    names = ["mock_data (0).csv", "MOCK_DATA.csv", "MOCK_DATA (1).csv", "mock_data (2).CSV", "MOCK_DATA (10).csv",
             "old_mock_data.csv", "mock_data (1000).csv", "other.csv", "mock_data.txt", "sub/mock_data.csv",
             "mock_data (3).csv.bak"]
    _landing(spark, tmp_tables, {n: b"id\n1\n" for n in names})
    got = [r.file_name for r in csv.csv_file_selection(spark, tmp_tables).orderBy("file_order").collect()]
    assert got == ["mock_data (0).csv", "MOCK_DATA.csv", "MOCK_DATA (1).csv", "mock_data (2).CSV",
                   "MOCK_DATA (10).csv", "old_mock_data.csv", "mock_data (1000).csv"]
    assert got == [n for _, n, _, _ in brute_csv.selection([FOLDER + n for n in names])]


def test_layout_edge_cases_bind_like_python_csv(spark, tmp_tables):
    # Made-up export files with quoting, reordered, missing and unknown columns, BOM and CRLF.
    files = {
        "mock_data (1).csv": _csv(["id", "product_description", "store_name"],
                                  '1,"a, ""quoted""\nline",S1', "", "2,plain", ",,", "3,x,S3,surplus"),
        "mock_data (2).csv": "﻿store_name,id,unknown\r\nS4,4,u\r\n\r\n  S5\t,5,v\r\n".encode(),
        "mock_data (3).csv": b"id,store_name\n",
        "mock_data (4).csv": b"",
        "mock_data (5).csv": b'id,store_name\n"6"x,"un"quoted"\n',
    }
    _landing(spark, tmp_tables, files)
    got = {(r.path.rsplit("/", 1)[1], r.record_no): r for r in csv.csv_records(spark, tmp_tables).collect()}
    want = {}
    for name, body in files.items():
        _, rows = brute_csv.records(body)
        for i, rec in enumerate(rows):
            want[(name, i + 1)] = rec
    assert set(got) == set(want)
    for k, rec in want.items():
        assert {f: got[k][f] for f in FIELD_ORDER} == rec, k
    assert got[("mock_data (1).csv", 1)].product_description == 'a, "quoted"\nline'
    report = {r.path.rsplit("/", 1)[1]: r for r in csv.csv_header_report(spark, tmp_tables).collect()}
    assert report["mock_data (2).csv"].unknown_columns == ["﻿store_name", "unknown"]
    assert report["mock_data (3).csv"].records == 0
    assert report["mock_data (4).csv"].missing_fields == FIELD_ORDER and report["mock_data (4).csv"].records == 0


def test_cells_clean_and_type(spark):
    texts = ["42", "3.9", "-3.9", "1e3", "2e1", "1_000", "abc", "NaN", "inf", "3000000000", "1,5", "0x1p3", "1d",
             " 7 ", "\t\n", " ", "  Ёж  ", "00123", "NULL", ".5", "5.", "+2", "-0.001", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean("t").alias("c")).select(
        "t", "c", to_int("c").alias("i"), to_decimal("c", 10, 2).alias("p"), to_decimal("c", 3, 1).alias("r")).collect()
    for r in rows:
        want_c = brute_csv.clean(r.t)
        assert r.c == want_c, r.t
        assert r.i == brute_csv.to_int(want_c)[0], r.t
        assert r.p == brute_csv.to_decimal(want_c, 10, 2)[0], r.t
        assert r.r == brute_csv.to_decimal(want_c, 3, 1)[0], r.t
    prices = spark.createDataFrame([("2.675",), ("-1.005",), ("4.25",), ("99.95",), ("100",)], "t string").select(
        to_decimal("t", 10, 2).alias("p"), to_decimal("t", 3, 1).alias("r")).collect()
    assert [p.p for p in prices[:2]] == [Decimal("2.68"), Decimal("-1.01")]
    assert prices[2].r == Decimal("4.3") and prices[3].r is None and prices[4].r is None


def test_sale_dates_are_strictly_month_first(spark):
    cases = {"5/4/2021": "2021-05-04", "05/04/2021": "2021-05-04", "2/29/2024": "2024-02-29", "2/30/2026": None,
             "2026-05-04": None, "5/4/21": None, " 5/4/2021": None, "005/4/2021": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_month_first("t").alias("d"))
    assert {r.t: (str(r.d) if r.d else None) for r in df.collect()} == cases


def test_publish_withholds_bad_numbers_and_keeps_order(spark, tmp_tables):
    files = {
        "MOCK_DATA.csv": _csv(["id", "sale_quantity", "product_rating", "store_name"],
                              "1,2,4.25, S ", "2,abc,1,S", "3,1,99.95,S", "4,3.0,,"),
        "mock_data (1).csv": _csv(["store_name", "id"], "T,5"),
    }
    _landing(spark, tmp_tables, files)
    counts = {r.path.rsplit("/", 1)[1]: (r.records, r.published, r.withheld) for r in
              csv.publish_count(spark, tmp_tables).collect()}
    assert counts == {"MOCK_DATA.csv": (4, 2, 2), "mock_data (1).csv": (1, 1, 0)}
    rejects = {(r.record_no, r.field, r.text, r.reason) for r in csv.csv_cell_rejects(spark, tmp_tables).collect()}
    assert rejects == {(2, "sale_quantity", "abc", "not a number"), (3, "product_rating", "99.95", "out of range")}
    msgs = csv.publish_csv_to_topic(spark, tmp_tables).orderBy("file_order", "record_no").collect()
    assert [(m.file_order, m.record_no) for m in msgs] == [(1, 1), (1, 4), (2, 1)]
    first = json.loads(msgs[0].value)
    assert list(first) == FIELD_ORDER and first["store_name"] == "S" and first["product_rating"] == 4.3
    assert json.loads(msgs[1].value)["sale_quantity"] == 3
    report = {r.table_name: r.row_count for r in csv.csv_to_star_end_to_end(spark, tmp_tables).collect()}
    assert report["fact_sales"] == 3 and report["dim_store"] == 2


def test_publish_runs_replace_earlier_ones_and_can_refuse_bad_numbers(spark, tmp_tables, tmp_path):
    import pytest
    files = {"MOCK_DATA.csv": _csv(["id", "sale_quantity"], "1,2", "2,abc")}
    _landing(spark, tmp_tables, files)
    root = str(tmp_path / "log")
    csv.publish_run(spark, tmp_tables, root)
    csv.publish_run(spark, tmp_tables, root)
    assert csv.read_published_log(spark, root).count() == 1
    with pytest.raises(csv.CellRejectsFound):
        csv.publish_run(spark, tmp_tables, str(tmp_path / "strict"), quarantine=False)
