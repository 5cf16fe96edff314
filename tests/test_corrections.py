"""Corrected purchases and label spellings, against plain restatements."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest

from tests.compare import rows_equal
from tests.test_landing import EDGE_CSV
from tillsight.operators.labels import standardize_labels
from tillsight.operators.landing import loadable_rows
from tillsight.plans import catalog, jobs, load
from tillsight.schema import FACT_COLUMNS, LABEL_COLUMNS
from tillsight.session import unique_suffix


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b):
    assert rows_equal(a, b) is None


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_resent_ids_keep_their_latest_version(spark, request, monkeypatch, data):
    data_dir = request.getfixturevalue(data)
    table = f"merge_{unique_suffix()}.pos_transactions"
    catalog.table_create(spark, table)
    files = jobs.landing_files(spark, data_dir).cache()
    split = sorted(r.received_at for r in files.collect())[2]
    catalog.table_append(jobs.fact(spark, data_dir), table)
    load.load_transactions(files.where(files.received_at < split), table)
    later = files.where(files.received_at >= split)
    before = _rows(catalog.fact_rows(spark, table))

    new = loadable_rows(later).join(later.select("file_name", "received_at"), "file_name").collect()
    latest = {}
    for row in sorted(new, key=lambda r: (r.received_at, r.file_name, r.line_no)):
        latest[row.transaction_id] = tuple(row[c] for c in FACT_COLUMNS)
    want = [row for row in before if row[0] not in latest] + list(latest.values())

    monkeypatch.setattr(load, "merge_load", _stop)
    with pytest.raises(InterruptedError):
        load.merge_transactions(later, table)
    monkeypatch.undo()
    _same(_rows(catalog.fact_rows(spark, table)), before)
    _same(_rows(load.merge_transactions(later, table)), want)
    _same(_rows(load.merge_transactions(later, table)), want)
    # The files' other loads still count as loaded, and a lost catalog entry changes nothing.
    assert load.load_transactions(files, table).count() <= len(want)
    spark.sql(f"DROP TABLE {table}")
    _same(_rows(catalog.table_create(spark, table)), want)


def _stop(*_args):
    raise InterruptedError


def test_a_merge_can_empty_a_load(spark):
    table = f"merge_{unique_suffix()}.pos_transactions"

    def file(name, text):
        return spark.createDataFrame(
            [(name, dt.datetime(2024, 1, 3), text)], "file_name string, received_at timestamp_ntz, csv_text string"
        )

    load.load_transactions(file("a", EDGE_CSV), table)
    rows = load.merge_transactions(file("b", EDGE_CSV.replace("Oslo", "Rome")), table).collect()
    assert len(rows) == 7 and {r.city for r in rows} == {"Rome", "Lima", "Kyiv"}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_labels_get_the_commonest_spelling(spark, request, monkeypatch, data):
    tx = jobs.fact(spark, request.getfixturevalue(data))
    rows = [r.asDict() for r in tx.collect()]
    for name in LABEL_COLUMNS:
        clean = [v if v is None else unicodedata.normalize("NFC", v).strip(" \t") for v in (r[name] for r in rows)]
        best = {}
        for value, count in Counter(v for v in clean if v is not None).items():
            best[value.lower()] = max(best.get(value.lower(), (0, "")), (count, value))
        for row, value in zip(rows, clean, strict=True):
            row[name] = value if value is None else best[value.lower()][1]
    want = [tuple(r[c] for c in FACT_COLUMNS) for r in rows]
    clean = standardize_labels(tx)
    _same(_rows(clean), want)
    monkeypatch.setattr("tillsight.operators.labels.BROADCAST_CHARACTERS", 0)
    _same(_rows(standardize_labels(clean)), want)
