import datetime as dt
from decimal import Decimal

from ledgerline.operators import summaries as S

D = dt.date(2024, 7, 10)


def _star(spark, orders, lines, products):
    o = spark.createDataFrame(orders, "order_key long, customer_key long, customer_no long, "
                              "orderdate timestamp_ntz, shippeddate timestamp_ntz, "
                              "cancelleddate timestamp_ntz, status string")
    l = spark.createDataFrame(lines, "order_key long, product_key string, quantityordered int, "
                              "priceeach decimal(12,2)")
    p = spark.createDataFrame(products, "product_key string, buyprice decimal(12,2), "
                              "msrp decimal(12,2)")
    pay = spark.createDataFrame([], "customer_key long, paymentdate timestamp_ntz, "
                                "amount decimal(20,8)")
    c = spark.createDataFrame([], "customer_key long, created timestamp_ntz")
    return S.SalesStar(o, l, p, pay, c, customer_out="customernumber", product_out="productcode")


def t(day):
    return dt.datetime(2024, 7, day)


def test_cancelled_quantity_counts_products_and_negative_totals_fold_to_zero(spark):
    star = _star(spark,
                 [(1, 7, 7, t(10), None, t(10), "Cancelled")],
                 [(1, "P1", 5, Decimal("2.00")), (1, "P2", -1, Decimal("10.00"))],
                 [("P1", Decimal("1.00"), Decimal("3.00")), ("P2", Decimal("6.00"), Decimal("12.00"))])
    out = {r["productcode"]: r for r in S.daily_product_summary(star, D, 1, t(10)).collect()}
    assert out["P1"]["cancelled_product_qty"] == 1
    assert out["P1"]["product_cost_amount"] == Decimal("10.00")
    assert out["P2"]["product_cost_amount"] == 0 and out["P2"]["cancelled_cost_amount"] == 0


def test_first_order_without_lines_flags_without_counting(spark):
    star = _star(spark,
                 [(1, 7, 7, t(1), None, None, "Shipped"), (2, 7, 7, t(12), None, None, "Shipped"),
                  (3, 8, 8, t(10), None, None, "In Process")],
                 [(1, "P1", 2, Decimal("10.00")), (2, "P1", 1, Decimal("10.00"))],
                 [("P1", Decimal("6.00"), Decimal("12.00"))])
    out = {(r["summary_date"].day, r["customernumber"]): r
           for r in S.daily_customer_summary(star, D, 1, t(10)).collect()}
    assert (10, 8) in out and out[(10, 8)]["new_customer_paid_apd"] == 1
    assert out[(10, 8)]["order_count"] == 0
    assert out[(12, 7)]["new_customer_paid_apd"] == 0
    assert out[(12, 7)]["order_cost_amount"] == Decimal("6.00")


def test_ship_date_without_shipped_status_is_not_shipped(spark):
    star = _star(spark, [(1, 7, 7, t(10), t(11), None, "Disputed")],
                 [(1, "P1", 1, Decimal("10.00"))], [("P1", Decimal("6.00"), Decimal("12.00"))])
    assert S.customer_shipped(star, D).count() == 0
    assert S.customer_ordered(star, D).count() == 1
