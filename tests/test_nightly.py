"""The nightly job reports exactly what its new rows changed, however often it is stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight.operators.landing import loadable_rows
from tillsight.operators.summaries import SUMMARIES, promoted_only
from tillsight.plans import catalog, jobs, load, nightly
from tillsight.schema import FACT_COLUMNS
from tillsight.session import unique_suffix


def test_a_night_that_stops_reports_the_same_later(spark, sf001, monkeypatch):
    db = f"night_{unique_suffix()}"
    table = f"{db}.pos_transactions"
    tx, files = jobs.fact(spark, sf001), jobs.landing_files(spark, sf001)
    catalog.table_create(spark, table)
    catalog.table_append(tx, table)
    new = loadable_rows(files).select(*FACT_COLUMNS)

    def stop(*_args):
        raise InterruptedError

    monkeypatch.setattr(nightly, "refresh_summaries", stop)
    with pytest.raises(InterruptedError):
        nightly.load_and_refresh(files, table, db)
    monkeypatch.undo()
    got = {r.table_name: r for r in nightly.load_and_refresh(files, table, db).collect()}
    assert set(got) == set(SUMMARIES)
    for name, (build, _keys) in SUMMARIES.items():
        row, added = got[name], promoted_only(new) if name == "promo_effectiveness" else new
        n, revenue = added.agg(F.count("*"), F.sum("total_cost").cast("double")).first()
        both = build(tx.unionByName(new))
        assert (row.rows_before, row.rows_after) == (build(tx).count(), both.count())
        assert (row.transactions_added, row.revenue_added) == (n, revenue)
        saved = spark.table(f"{db}.{name}")
        assert saved.agg(F.sum("total_transactions")).first() == both.agg(F.sum("total_transactions")).first()
    # The next night has nothing new.
    again = nightly.load_and_refresh(files, table, db).collect()
    assert all(r.transactions_added == 0 and r.revenue_added == 0 and r.rows_before == r.rows_after for r in again)
    assert spark.table(load.ledger_table_for(table)).where("not loaded and reason is null").count() == 0
