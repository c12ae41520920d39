"""Stored summaries against the daily jobs of single days, and what a restatement changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerline.plans import daily
from ledgerline.plans.restatement import KINDS, YEAR_END, restate, restate_warehouse, store_as_reported
from ledgerline.sources.store import WarehouseStore

JOBS = {"customer_summary": daily.daily_customer_summary, "product_summary": daily.daily_product_summary}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_day_is_stored_as_its_batch_saw_it(spark, tmp_path, folder):
    source = data_dir(folder)
    store = WarehouseStore(spark, str(tmp_path))
    store_as_reported(store, spark, source, YEAR_END)
    for kind in KINDS:
        columns = ["summary_date", kind.key, *kind.measures]
        stored = store.read(f"daily_{kind.name}", kind.schema("summary_date")).select(columns).cache()
        for day in (dt.date(2024, 7, 1), dt.date(2024, 9, 20), dt.date(2024, 12, 30)):
            expected = JOBS[kind.name](spark, source, day).where(F.col("summary_date") == day)
            got = stored.where(F.col("summary_date") == day)
            assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(columns).collect()))
    before = {k.name: store.current_leaves(f"daily_{k.name}", parts=[202409]) for k in KINDS}
    tables = []
    for _ in range(2):
        restate(store, spark, source, dt.date(2024, 10, 15), YEAR_END)
        tables.append([sorted(map(str, store.read(f"daily_{k.name}", k.schema("summary_date")).collect()))
                       for k in KINDS])
    assert tables[0] == tables[1] and tables[0][0]
    assert before == {k.name: store.current_leaves(f"daily_{k.name}", parts=[202409]) for k in KINDS}


def test_report_covers_earlier_days_unchanged(spark):
    rows = restate_warehouse(spark, data_dir("sf0.001")).collect()
    changed = {(r["table_name"], r["period_start"]) for r in rows if r["value_before"] != r["value_after"]}
    assert changed and all(day >= (dt.date(2024, 10, 15) if t.startswith("daily") else dt.date(2024, 10, 1))
                           for t, day in changed)
    assert min(r["period_start"] for r in rows) < dt.date(2024, 8, 1)
    keys = [(r["table_name"], r["period_start"], r["measure"]) for r in rows]
    assert len(set(keys)) == len(keys)
