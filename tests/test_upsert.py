import datetime as dt

from helpers import d, frame, money, ts
from ledgerline.operators.upsert import Batch, empty_table, upsert


def _batch(n, day):
    return Batch(n, d(day), ts(day))


def test_restaging_overwrites_with_nulls_and_restamps(spark):
    first = frame(spark, "offices", [
        {"officecode": "1", "city": "Paris", "phone": "+33 1", "create_timestamp": ts(1),
         "update_timestamp": ts(1)},
        {"officecode": "2", "city": "Oslo", "phone": "+47 2", "create_timestamp": ts(1),
         "update_timestamp": ts(1)}])
    t1 = upsert(empty_table(spark, "offices"), first, "offices", _batch(1, 1)).table
    second = frame(spark, "offices", [
        {"officecode": "1", "city": "Paris", "phone": None, "create_timestamp": ts(1),
         "update_timestamp": ts(2)}])
    out = {r["officecode"]: r for r in
           upsert(t1, second, "offices", _batch(2, 2)).table.collect()}
    assert out["1"]["phone"] is None and out["1"]["etl_batch_no"] == 2
    assert out["1"]["src_create_timestamp"] == ts(1)
    assert out["1"]["dw_update_timestamp"] == ts(2)
    assert out["2"]["etl_batch_no"] == 1 and out["2"]["phone"] == "+47 2"


def test_order_before_its_customer_is_held_then_loaded(spark):
    order = frame(spark, "orders", [
        {"ordernumber": 10, "customernumber": 7, "status": "In Process", "orderdate": ts(1),
         "create_timestamp": ts(1), "update_timestamp": ts(1)}])
    customers1 = upsert(empty_table(spark, "customers"), frame(spark, "customers", []),
                        "customers", _batch(1, 1)).table
    r1 = upsert(empty_table(spark, "orders"), order, "orders", _batch(1, 1),
                parents={"customers": customers1})
    assert r1.table.count() == 0 and r1.held.count() == 1
    customers2 = upsert(customers1, frame(spark, "customers", [
        {"customernumber": 7, "customername": "Ann", "create_timestamp": ts(2),
         "update_timestamp": ts(2)}]), "customers", _batch(2, 2)).table
    r2 = upsert(r1.table, frame(spark, "orders", []), "orders", _batch(2, 2),
                parents={"customers": customers2}, held=r1.held)
    rows = r2.table.collect()
    assert len(rows) == 1 and rows[0]["dw_customer_id"] == 1 and rows[0]["dw_order_id"] == 1
    assert r2.held.count() == 0


def test_moved_order_keeps_its_customer_id_and_ids_are_stable(spark):
    cust = frame(spark, "customers", [
        {"customernumber": n, "creditlimit": money(100), "create_timestamp": ts(1),
         "update_timestamp": ts(1)} for n in (5, 3)])
    c = upsert(empty_table(spark, "customers"), cust, "customers", _batch(1, 1)).table
    ids = {r["src_customernumber"]: r["dw_customer_id"] for r in c.collect()}
    assert ids == {3: 1, 5: 2}
    o1 = frame(spark, "orders", [{"ordernumber": 1, "customernumber": 3, "status": "Shipped",
                                  "create_timestamp": ts(1), "update_timestamp": ts(1)}])
    t = upsert(empty_table(spark, "orders"), o1, "orders", _batch(1, 1),
               parents={"customers": c}).table
    o2 = frame(spark, "orders", [{"ordernumber": 1, "customernumber": 5, "status": "Shipped",
                                  "create_timestamp": ts(1), "update_timestamp": ts(2)}])
    row = upsert(t, o2, "orders", _batch(2, 2), parents={"customers": c}).table.first()
    assert row["src_customernumber"] == 5 and row["dw_customer_id"] == 1


def test_key_staged_twice_inserts_once(spark):
    rows = [{"ordernumber": 1, "productcode": "P", "quantityordered": q,
             "create_timestamp": ts(1), "update_timestamp": ts(t)} for q, t in ((1, 1), (4, 2))]
    from ledgerline.functions.latest import latest_per_key
    staged = latest_per_key(frame(spark, "orderdetails", rows), ["ordernumber", "productcode"])
    assert [r["quantityordered"] for r in staged.collect()] == [4]
