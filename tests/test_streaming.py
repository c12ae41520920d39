import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import frame, ts
from ledgerline.functions.latest import latest_per_key
from ledgerline.schemas import SOURCE_SCHEMAS
from ledgerline.sources.store import WarehouseStore
from ledgerline.streaming import current, jobs, sales
from ledgerline.streaming.merge import merge_rows, read_merged


def test_stream_keeps_latest_rows_and_totals_across_a_restart(spark, tmp_path):
    src, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ck")
    rows = [
        {"customernumber": 1, "checknumber": "A", "paymentdate": ts(1), "amount": Decimal("5"),
         "create_timestamp": ts(1), "update_timestamp": ts(3)},
        {"customernumber": 1, "checknumber": "A", "paymentdate": ts(1), "amount": Decimal("9"),
         "create_timestamp": ts(1), "update_timestamp": ts(1)},
        {"customernumber": 2, "checknumber": "B", "paymentdate": ts(2), "amount": Decimal("-1"),
         "create_timestamp": ts(2), "update_timestamp": ts(2)},
        {"customernumber": 2, "checknumber": "C", "paymentdate": None, "amount": Decimal("4"),
         "create_timestamp": ts(2), "update_timestamp": ts(2)},
    ]
    # The newer image of check A arrives first; the older one (and a repeat) later.
    batches = [[rows[0], rows[2]], [rows[1], rows[0], rows[3]]]
    for i, part in enumerate(batches):
        frame(spark, "payments", part).coalesce(1).write.parquet(f"{src}/arrival={i}")
        current.start(spark, jobs.PAYMENTS_DAILY, src, store, ckpt).awaitTermination()
    cur = current.read_current(spark, jobs.PAYMENTS_DAILY, store)
    want = latest_per_key(frame(spark, "payments", rows), ["checknumber"])
    assert sorted(map(tuple, cur.collect())) == sorted(map(tuple, want.collect()))
    totals = current.read_totals(spark, jobs.PAYMENTS_DAILY, jobs.PAYMENTS_DAILY.totals[0], store)
    got = sorted((r["pay_day"], r["customernumber"], r["payments"], r["payment_amount"])
                 for r in totals.collect())
    assert got == [(dt.date(2024, 7, 1), 1, 1, Decimal("5")), (dt.date(2024, 7, 2), 2, 1,
                                                                Decimal("-1"))]


def test_daily_sales_follow_orders_and_lines_in_any_order_of_arrival(spark, tmp_path):
    dirs = {t: str(tmp_path / t) for t in sales.STREAMS}

    def order(number, day, status, changed):
        return {"ordernumber": number, "orderdate": ts(day), "status": status, "customernumber": 1,
                "create_timestamp": ts(1), "update_timestamp": ts(changed)}

    def line(number, product, quantity, price, changed):
        return {"ordernumber": number, "productcode": product, "quantityordered": quantity,
                "priceeach": price and Decimal(price), "create_timestamp": ts(1),
                "update_timestamp": ts(changed)}

    steps = [
        # Lines first, one of an order that never comes, one without a price.
        ([], [line(1, "a", 2, "10", 1), line(1, "b", 1, None, 1), line(9, "a", 5, "1", 1)], {}),
        ([order(1, 1, "In Process", 1), order(2, 1, "Shipped", 1)], [], {1: (1, 20, 0)}),
        ([], [line(2, "a", 1, "5", 1), line(1, "a", 3, "10", 2)], {1: (2, 35, 0)}),
        # The order moves to another day and is cancelled; an outdated image changes nothing.
        ([order(1, 3, "Cancelled", 4), order(2, 2, "Shipped", 1)],
         [line(1, "a", 2, "10", 1)], {2: (1, 5, 0), 3: (1, 30, 30)}),
    ]
    for i, (orders, lines, want) in enumerate(steps):
        for table, rows in (("orders", orders), ("orderdetails", lines)):
            frame(spark, table, rows).coalesce(1).write.parquet(f"{dirs[table]}/arrival={i}")
        sales.start(spark, dirs, str(tmp_path / "store"), str(tmp_path / "ck")).awaitTermination()
        got = {r[0].day: tuple(r)[1:] for r in
               sales.read_daily_sales(spark, str(tmp_path / "store")).collect()}
        assert got == want


def test_merged_rows_tell_what_a_batch_replaced(spark, tmp_path):
    store, schema, key = WarehouseStore(spark, str(tmp_path)), SOURCE_SCHEMAS["payments"], ("checknumber",)

    def payments(*rows):   # made-up payments: number, amount, day of the change
        return frame(spark, "payments", [{"customernumber": 1, "checknumber": n, "amount": Decimal(a),
                                          "create_timestamp": ts(1), "update_timestamp": ts(c)} for n, a, c in rows])

    def merged(version, rows):
        merge_rows(store, "payments", schema, key, rows, F.lit(0), [0], version)
        return {r["checknumber"]: (r["amount"], r["_changed"], r["_before"] and r["_before"]["amount"])
                for r in read_merged(store, "payments", schema, key, [0], version).collect()}

    assert merged("v1", payments(("A", 5, 1), ("B", 7, 2))) == {"A": (5, True, None), "B": (7, True, None)}
    store.commit("v1")
    # A is corrected, an outdated image and a repeat of B change nothing.
    want = {"A": (6, True, 5), "B": (7, False, None), "C": (1, True, None)}
    assert merged("v2", payments(("A", 6, 3), ("B", 9, 1), ("B", 7, 2), ("C", 1, 3))) == want
    # The unfinished version is not merged with when another takes its place.
    assert merged("v3", payments(("A", 6, 3), ("C", 1, 3))) == want
