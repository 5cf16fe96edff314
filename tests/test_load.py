"""The batch load: all-or-nothing files, a ledger, and exactly-once retries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tests.compare import rows_equal
from tests.test_landing import BAD_LINES, EDGE_CSV
from tillsight.operators.landing import loadable_rows
from tillsight.plans import catalog, load
from tillsight.session import unique_suffix


def _files(spark, texts):
    rows = [(f"drops/{name}.csv", dt.datetime(2024, 1, 3), t) for name, t in texts]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, csv_text string")


def test_load_appends_good_files_once(spark):
    table = f"load_{unique_suffix()}.pos_transactions"
    files = _files(spark, [("good", EDGE_CSV), ("bad", EDGE_CSV + BAD_LINES["bad_cost"] + "\n")])
    first = load.load_transactions(files, table)
    assert {r.file_name for r in first.collect()} == {"drops/good.csv"}
    assert spark.table(table).count() == 7
    # A retry appends nothing new and still reports the accepted file's rows.
    again = load.load_transactions(files, table)
    assert spark.table(table).count() == 7
    assert rows_equal([tuple(r) for r in again.collect()], [tuple(r) for r in first.collect()]) is None
    ledger = spark.table(load.ledger_table_for(table)).collect()
    rejected = [r for r in ledger if not r.loaded]
    # Every attempt records its verdict for the rejected file.
    assert {r.file_name for r in rejected} == {"drops/bad.csv"}
    assert rejected[0].reason.startswith("bad_cost")


def test_resent_file_under_new_name_loads_again(spark):
    table = f"load_{unique_suffix()}.pos_transactions"
    load.load_transactions(_files(spark, [("a", EDGE_CSV)]), table)
    load.load_transactions(_files(spark, [("a_resend", EDGE_CSV)]), table)
    assert spark.table(table).count() == 14


def test_load_matches_whole_file_rows(spark, sf001):
    from tillsight.plans import jobs

    files = jobs.landing_files(spark, sf001)
    table = f"load_{unique_suffix()}.pos_transactions"
    got = load.load_transactions(files, table)
    want = loadable_rows(files).drop("line_no")
    assert rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()]) is None
    assert spark.table(table).count() == want.count()


@pytest.mark.parametrize("step", ["append_load", "attach_loads"])
def test_interrupted_load_is_taken_up_once(spark, monkeypatch, step):
    table = f"load_{unique_suffix()}.pos_transactions"
    load.load_transactions(_files(spark, [("a", EDGE_CSV)]), table)
    files = _files(spark, [("a", EDGE_CSV), ("b", EDGE_CSV)])

    def stop(*_args):
        raise InterruptedError

    # Stops before the rows are written, and between that and the table's listing them.
    monkeypatch.setattr(load if step == "append_load" else catalog, step, stop)
    with pytest.raises(InterruptedError):
        load.load_transactions(files, table)
    assert spark.table(table).count() == 7
    monkeypatch.undo()
    assert load.load_transactions(files, table).count() == 14
    assert spark.table(table).count() == 14


def test_folder_loads_like_the_table(spark, sf001, tmp_path):
    from tillsight.plans import jobs

    files = jobs.landing_files(spark, sf001)
    for row in files.collect():
        target = tmp_path / "drop +1" / row.file_name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(row.csv_text.encode())
    table = f"load_{unique_suffix()}.pos_transactions"
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)  # so that files are read in parts
    try:
        got = load.load_folder(spark, str(tmp_path / "drop +1"), table).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    other = f"load_{unique_suffix()}.pos_transactions"
    want = load.load_transactions(files, other).collect()
    assert rows_equal([tuple(r) for r in got], [tuple(r) for r in want]) is None
    reasons = [
        sorted((r.file_name, r.reason) for r in spark.table(load.ledger_table_for(t)).where("not loaded").collect())
        for t in (table, other)
    ]
    assert reasons[0] == reasons[1]


def test_folder_edge_cases(spark, tmp_path):
    table = f"load_{unique_suffix()}.pos_transactions"
    with pytest.raises(AnalysisException):
        load.load_folder(spark, str(tmp_path / "missing"), table)
    assert not spark.catalog.tableExists(table)
    assert load.load_folder(spark, str(tmp_path), table).count() == 0
    (tmp_path / "one.csv").write_text(EDGE_CSV)
    (tmp_path / "blank.csv").write_text("\n")
    assert {r.file_name for r in load.load_folder(spark, str(tmp_path / "one.csv"), table).collect()} == {"one.csv"}
    assert load.load_folder(spark, str(tmp_path), table).count() == 7
    assert spark.table(table).count() == 7


def test_hidden_files_load_too(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c/+d.csv", "_e=f/g.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(EDGE_CSV)
    table = f"load_{unique_suffix()}.pos_transactions"
    rows = load.load_folder(spark, str(tmp_path), table)
    assert {r.file_name for r in rows.collect()} == {"a.csv", "_b.csv", ".c/+d.csv", "_e=f/g.csv"}
    assert load.load_folder(spark, str(tmp_path / "_b.csv"), table).count() == 7
    assert spark.table(table).count() == 28


def test_known_name_with_other_content(spark):
    table = f"load_{unique_suffix()}.pos_transactions"
    load.load_transactions(_files(spark, [("a", EDGE_CSV)]), table, names_once=True)
    changed = _files(spark, [("a", EDGE_CSV.replace("Oslo", "Rome"))])
    assert load.load_transactions(changed, table, names_once=True).count() == 0
    ledger = spark.table(load.ledger_table_for(table)).where("not loaded").collect()
    assert [(r.file_name, r.reason) for r in ledger] == [("drops/a.csv", "name_already_loaded")]
    # Without that rule it is a new file.
    assert load.load_transactions(changed, table).count() == 7
    assert spark.table(table).count() == 14
