"""Approximate jobs held to their error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from helpers import data_dir, frame, ts
from ledgerline.functions.columns import cast_date, month_start
from ledgerline.plans import analytics
from ledgerline.plans.asof import current_table


def test_daily_active_customers_within_bounds(spark):
    source = data_dir("sf0.001")
    orders = current_table(spark, source, "orders", None).select(
        cast_date("orderdate").alias("activity_day"), "customernumber")
    payments = current_table(spark, source, "payments", None).select(
        cast_date("paymentdate").alias("activity_day"), "customernumber")
    exact = {r["activity_day"]: r["n"] for r in
             orders.unionByName(payments).where("activity_day IS NOT NULL")
             .groupBy("activity_day").agg(F.count_distinct("customernumber").alias("n")).collect()}
    est = {r["activity_day"]: r["active_est"]
           for r in analytics.approx_daily_active_customers(spark, source).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.03 for e in errors) >= 0.95 * len(errors)


def test_customers_by_product_and_month_are_near_exact_and_small_groups_stay_small(spark, tmp_path):
    times = {"create_timestamp": ts(1), "update_timestamp": ts(1)}
    buyers = {"a": range(3000), "b": range(5), "c": range(1)}
    orders = [{"ordernumber": n, "orderdate": ts(1), "status": "Shipped", "customernumber": n % 2000, **times}
              for n in range(3000)]
    lines = [{"ordernumber": n, "productcode": p, "quantityordered": 1, "orderlinenumber": 1, **times}
             for p, numbers in buyers.items() for n in numbers]
    frame(spark, "orders", orders).write.parquet(str(tmp_path / "src_orders.parquet"))
    frame(spark, "orderdetails", lines).write.parquet(str(tmp_path / "src_orderdetails.parquet"))
    found = analytics.approx_distinct_customers_by_product_month(spark, str(tmp_path))
    est = {r["productcode"]: r["customers_est"] for r in found.collect()}
    assert abs(est.pop("a") - 2000) <= 100
    assert est == {"b": 5, "c": 1}
    # A fixed number of registers for every group would fill the memory of a task.
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()


def test_ship_day_quantiles_are_near_exact_ranks(spark):
    source = data_dir("sf0.001")
    orders = current_table(spark, source, "orders", None).where(
        "orderdate IS NOT NULL AND shippeddate IS NOT NULL")
    days = orders.select(month_start("orderdate").alias("m"),
                         F.datediff(cast_date("shippeddate"), cast_date("orderdate")).alias("d"))
    per_month = {}
    for r in days.collect():
        per_month.setdefault(r["m"], []).append(r["d"])
    for r in analytics.approx_ship_days_quantiles(spark, source).collect():
        values = sorted(per_month[r["order_month"]])
        assert r["shipped_orders"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values)
