"""Landing-file jobs against the plain-Python rules and hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import decimal
import time

import pytest
from pyspark.sql import functions as F

from tests import landing_bruteforce as bf
from tests.compare import rows_equal
from tillsight.functions.landing_rules import product_text
from tillsight.operators import landing
from tillsight.plans import jobs
from tillsight.sources.landing import csv_scan

LANDING = "file_name string, received_at timestamp_ntz, csv_text string"
DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def case(request, spark):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), request.param)
    files = jobs.landing_files(spark, data_dir)
    local = [tuple(r) for r in files.collect()]
    return data_dir, files, bf.analyse(local)


def test_csv_scan(case):
    _, files, expected = case
    want = []
    for name, _, header, _, lines, _ in expected:
        for i, f, _, _ in lines:
            want.append((name, i, *[f[h] for h in bf.HEADER]))
    got = [tuple(r) for r in csv_scan(files).collect()]
    assert rows_equal(got, want) is None


def test_validate_landing_rows(case):
    _, files, expected = case
    want = []
    for name, _, _, missing, lines, ok in expected:
        if missing:
            want.append((name, 0, False, False, "missing_column"))
            continue
        for i, _, reason, _ in lines:
            want.append((name, i, reason is None, ok, reason))
    got = [tuple(r) for r in landing.validate_landing_rows(files).collect()]
    assert rows_equal(got, want) is None


def test_parse_transaction_rows(case):
    _, files, expected = case
    want = []
    for name, _, _, missing, lines, _ in expected:
        if missing:
            continue
        for i, _, reason, row in lines:
            if reason is None:
                want.append((*row, name, i))
    got = [tuple(r) for r in landing.parse_transaction_rows(files).collect()]
    assert rows_equal(got, want) is None


def test_loadable_rows_are_whole_files(case):
    _, files, expected = case
    want = [
        (*row, name)
        for name, _, _, _, lines, ok in expected
        if ok
        for _, _, _, row in lines
    ]
    got = [tuple(r) for r in landing.loadable_rows(files).drop("line_no").collect()]
    assert rows_equal(got, want) is None


def test_normalize_products(case):
    _, files, expected = case
    want = [
        (name, i, bf.product(f["Product"]))
        for name, _, header, _, lines, _ in expected
        if "Product" in header
        for i, f, _, _ in lines
    ]
    got = [tuple(r) for r in landing.normalize_products(files).collect()]
    assert rows_equal(got, want) is None


def test_landing_file_report(case):
    _, files, expected = case
    want = []
    for name, received, _, missing, lines, ok in expected:
        good = [row[1] for _, _, reason, row in lines if reason is None and not missing]
        want.append((name, received, len(lines), ok, min(good) if good else None, max(good) if good else None))
    got = [tuple(r) for r in landing.landing_file_report(files).collect()]
    assert rows_equal(got, want) is None


def test_late_landing_rows(case):
    _, files, expected = case
    want = []
    for name, received, _, missing, lines, _ in expected:
        if missing:
            continue
        for i, _, reason, row in lines:
            if reason is None:
                lag = (received.date() - row[1].date()).days
                if lag > 7:
                    want.append((name, i, row[0], row[1], received, lag))
    got = [tuple(r) for r in landing.late_landing_rows(files).collect()]
    assert rows_equal(got, want) is None


def test_duplicate_landing_files(case):
    _, files, _ = case
    local = sorted((tuple(r) for r in files.collect()), key=lambda r: (r[1], r[0]))
    first = {}
    want = []
    for name, _, text in local:
        if text in first:
            want.append((name, first[text]))
        else:
            first[text] = name
    got = [tuple(r) for r in landing.duplicate_landing_files(files).collect()]
    assert rows_equal(got, want) is None


# Hand-written lines; names, products and prices are made up for the test.
EDGE_CSV = (
    "Transaction_ID,Date,Customer_Name,Product,Total_Items,Total_Cost,Payment_Method,City,"
    "Store_Type,Discount_Applied,Customer_Category,Season,Promotion\n"
    "1,2023-12-31 23:59:59,Ada,\"['Milk', 'Bread']\",2,10.00,Cash,Oslo,Kiosk,True,Student,Winter,None\n"
    "2,2023-12-31 08:00:00,Ada,\"[\"\"Baker's Yeast\"\"]\",1,20.00,Cash,Oslo,Kiosk,true,Student,Winter,Coupon\n"
    "3,2024-01-01 00:00:00,Ada,[],3,60.00,Cash,Oslo,Market,False,Student,Winter,\n"
    "4,2024-1-2 3:04:05,Bo,'Tea',4,0.10,Debit Card,Lima,Market,1,Retiree,Winter,Coupon\n"
    "5,2024-01-02 12:00:00,Bo,\"['a, b', 'c']\",5,0.15,Debit Card,Kyiv,Market,True,Retiree,Winter,None\r\n"
    "6,2024-01-02 12:00:00,Bo,\"['x']\",5,0.15,Debit Card,Kyiv,Market,True,Retiree,Winter\n"
    "7,2024-01-02 12:00:00,Bo,\"['x']\",5,0.15,Debit Card,Kyiv,Market,True,Retiree,Winter,None,extra\n"
)


def _files(spark, *texts):
    rows = [(f"drops/f{i}.csv", dt.datetime(2024, 1, 3), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, csv_text string")


def test_edge_lines_parse(spark):
    got = landing.parse_transaction_rows(_files(spark, EDGE_CSV)).orderBy("transaction_id").collect()
    assert [r.product for r in got] == ["Milk, Bread", "Baker's Yeast", "", "Tea", "a, b, c", "x", "x"]
    assert [r.discount_applied for r in got] == [True, False, False, False, True, True, True]
    assert [r.promotion for r in got] == ["None", "Coupon", "", "Coupon", "None", "", "None"]
    assert got[3].transaction_ts == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[4].total_cost == decimal.Decimal("0.15")


BAD_LINES = {
    "bad_id": "5.0,2024-01-02 12:00:00,Bo,['x'],1,1.00,Cash,Oslo,Kiosk,False,Student,Winter,None",
    "bad_items": "9,2024-01-02 12:00:00,Bo,['x'],-3,1.00,Cash,Oslo,Kiosk,False,Student,Winter,None",
    "bad_cost": "9,2024-01-02 12:00:00,Bo,['x'],1,,Cash,Oslo,Kiosk,False,Student,Winter,None",
    "bad_date": "9,2020-02-30 03:04:05,Bo,['x'],1,1.00,Cash,Oslo,Kiosk,False,Student,Winter,None",
    "bad_product": "9,2024-01-02 12:00:00,Bo,Milk,1,1.00,Cash,Oslo,Kiosk,False,Student,Winter,None",
}


@pytest.mark.parametrize("reason", sorted(BAD_LINES))
def test_one_bad_line_rejects_the_file(spark, reason):
    header = EDGE_CSV.split("\n", 1)[0]
    text = EDGE_CSV + BAD_LINES[reason] + "\n"
    files = _files(spark, text)
    verdicts = landing.validate_landing_rows(files).collect()
    assert {r.file_ok for r in verdicts} == {False}
    assert [r.reason for r in verdicts if not r.line_ok] == [reason]
    assert landing.loadable_rows(files).count() == 0
    assert header.startswith("Transaction_ID")


def test_missing_header_column_rejects_the_file(spark):
    text = EDGE_CSV.replace(",Store_Type", "", 1)
    rows = landing.validate_landing_rows(_files(spark, text)).collect()
    assert [(r.line_no, r.reason) for r in rows] == [(0, "missing_column")]


def test_reordered_header_matches_by_name(spark):
    lines = [l for l in EDGE_CSV.replace("\r\n", "\n").splitlines() if l]
    import csv, io

    parsed = list(csv.reader(io.StringIO("\n".join(lines))))
    order = list(reversed(range(13)))
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    for r in parsed[:6]:
        w.writerow([r[i] for i in order])
    a = landing.parse_transaction_rows(_files(spark, EDGE_CSV)).drop("file_name", "line_no")
    b = landing.parse_transaction_rows(_files(spark, out.getvalue())).drop("file_name", "line_no")
    assert sorted(map(tuple, a.filter(F.col("transaction_id") <= 5).collect())) == sorted(
        map(tuple, b.collect())
    )


def test_header_names_are_found_past_many_other_columns(spark):
    header = ",".join([f"extra_{i}" for i in range(40)] + bf.HEADER)
    line = ",".join(["x"] * 40 + ["7", "2024-06-03 1:02:03", "A", "['Tea']", "1", "2.50"] + ["b"] * 7)
    files = spark.createDataFrame([("f", dt.datetime(2024, 6, 4), f"\r\n{header}\r\n{line}\r\n")], LANDING)
    row = landing.parse_transaction_rows(files).first()
    assert (row.transaction_id, row.product, row.promotion) == (7, "Tea", "b")


def test_product_literals_read_as_python_reads_them(spark):
    literals = [
        str([f"item {i}" for i in range(2000)]),
        r"['caf\xe9', '\u00fc\U0001F600', 'a\\b\'c\"', '\101\t|']",
        r"'\x4'",
        r"['\u12']",
        r"['ok\\x', 'z']",
        r"['ok\\\x']",
        "['a' 5]",
        "[,]",
        "['a', ]",
        r"['21 \N{DEGREE SIGN}C', '\\\\N{x}']",
        r"'\N{NO SUCH SIGN}'",
        r"'\N{DEGREE SIGN'",
        r"'\N'",
    ]
    rows = spark.createDataFrame(list(enumerate(literals)), "i int, raw string")
    found = {r.i: r.product for r in rows.select("i", product_text(F.col("raw")).alias("product")).collect()}
    assert found == {i: bf.product(text) for i, text in enumerate(literals)}


def test_a_wide_junk_file_delays_no_other(spark):
    """Fields are found by place, so one file with 100,000 commas costs only its own parse."""
    junk = "," * 100_000
    files = _files(spark, EDGE_CSV, f"{junk}\n{junk}\n", f'"a{"b,c" * 9}\n"x""y",z"')
    began = time.monotonic()
    rows = landing.validate_landing_rows(files).collect()
    assert time.monotonic() - began < 20
    assert {(r.file_name, r.line_no, r.reason) for r in rows if not r.line_ok} == {
        ("drops/f1.csv", 0, "missing_column"), ("drops/f2.csv", 0, "missing_column"),
    }
    assert sum(r.line_ok for r in rows) == 7


def test_names_far_behind_in_a_header_are_found(spark):
    header = ",".join([*(f'"n{i}"' for i in range(30_000)), *bf.HEADER])
    line = "," * 30_000 + "7,2024-06-03 1:02:03,\"A \"\"B\"\", C\",['Tea'],1,2.50" + ",b" * 7
    row = landing.parse_transaction_rows(_files(spark, f"{header}\n{line}\n")).first()
    assert (row.transaction_id, row.customer_name, row.promotion) == (7, 'A "B", C', "b")
