"""Reconciling a stored copy with its source; the payments are made up for the test."""

import threading

from pyspark.sql import functions as F

from helpers import frame, money, ts
from ledgerline.plans.reconciliation import StoredCopy, in_ranges, key_bounds, range_of, reconcile
from ledgerline.sources.store import WarehouseStore


def _payments(spark, amounts):
    return frame(spark, "payments", [
        {"checknumber": k, "customernumber": 1, "amount": money(a), "paymentdate": None,
         "create_timestamp": ts(1), "update_timestamp": ts(1)} for k, a in amounts.items()])


def test_ranges_cover_every_text_key_once(spark):
    keys = spark.createDataFrame([(k,) for k in ["", "a", "A", "é", "zz", "𝔞", "b|c", *map(str, range(50))]], "k string")
    bounds = key_bounds(keys, "k", 8)
    assert 1 < len(bounds) < 8
    parts = {r.k: r.part for r in keys.select("k", range_of("k", bounds).alias("part")).collect()}
    assert set(parts.values()) == set(range(len(bounds) + 1))
    for wanted in ([], [0], [1, 2, 4], list(range(len(bounds) + 1))):
        chosen = {r.k for r in keys.where(in_ranges("k", bounds, wanted)).collect()}
        assert chosen == {k for k, part in parts.items() if part in wanted}


def test_only_ranges_that_differ_are_written_again(spark, tmp_path):
    stored = {f"P{i:03}": i for i in range(200)} | {"": 1}
    copy = StoredCopy(WarehouseStore(spark, str(tmp_path)), "payments", _payments(spark, stored), range_rows=10)
    source = {**stored, "P003": 999, "P1500": 7}
    del source["P199"]
    before = set(copy.store.current_leaves("payments"))
    rows = copy.correct(_payments(spark, source)).collect()
    assert sorted((r.row_key, r.action) for r in rows) == [("P003", "update"), ("P1500", "insert"), ("P199", "delete")]
    assert len(before - set(copy.store.current_leaves("payments"))) == 3
    assert {r.checknumber: r.amount for r in copy.read().collect()} == source
    assert copy.correct(_payments(spark, source)).count() == 0


def test_empty_copy_is_filled_and_empty_source_empties_it(spark, tmp_path):
    copy = StoredCopy(WarehouseStore(spark, str(tmp_path)), "payments", _payments(spark, {}))
    assert {r.action for r in copy.correct(_payments(spark, {"a": 1, "b": 2})).collect()} == {"insert"}
    assert copy.read().count() == 2
    assert copy.correct(_payments(spark, {})).where(F.col("action") == "delete").count() == 2
    assert copy.read().count() == 0


def test_tables_are_corrected_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=20)

    class Copy:
        def correct(self, source):
            both.wait()      # fails if the other table isn't being corrected too
            return source

    tables = {"orders": spark.range(1), "payments": spark.range(2)}
    assert reconcile({t: Copy() for t in tables}, tables).count() == 3
