"""Sales followed through time against the warehouse read again on single days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, frame, money, ts
from ledgerline.operators import summaries as S
from ledgerline.operators.timeline import totals_over_time
from ledgerline.plans import daily, maintenance
from ledgerline.plans.analytics import sales_star_lines
from ledgerline.plans.maintenance import maintain_summaries
from ledgerline.plans.restatement import KINDS, YEAR_END
from ledgerline.plans.sales_over_time import monthly_sales_as_reported
from ledgerline.sources.store import WarehouseStore

EVER = dt.date(1900, 1, 1)
JOBS = {"customer_summary": S.daily_customer_summary, "product_summary": S.daily_product_summary}


def test_totals_follow_states_that_start_and_end(spark):
    day = [dt.date(2024, 7, d) for d in range(1, 10)]
    rows = [("a", 2, day[0], None), ("a", 3, day[2], day[5]), ("a", None, day[2], day[5]), ("b", 5, day[1], day[2])]
    states = spark.createDataFrame(rows, "k string, x int, since date, until date")
    out = totals_over_time(states, ["k"], {"x": F.col("x"), "n": F.lit(1)}).collect()
    assert sorted((r.k, r.x, r.n, r.since, r.until) for r in out if r.n) == [
        ("a", 2, 1, day[0], day[2]), ("a", 2, 1, day[5], None), ("a", 5, 3, day[2], day[5]),
        ("b", 5, 1, day[1], day[2])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_equal_full_recomputation_after_every_batch(spark, tmp_path, folder):
    source = data_dir(folder)
    store = WarehouseStore(spark, str(tmp_path))
    states = maintain_summaries(store, spark, source, YEAR_END)
    for batch in (dt.date(2024, 7, 1), dt.date(2024, 10, 9), YEAR_END):
        star = daily.summary_star(spark, source, batch, EVER)
        for kind in KINDS:
            columns = ["summary_date", kind.key, *kind.measures]
            holds = (F.col("since") <= F.lit(batch)) & (F.col("until").isNull() | (F.col("until") > F.lit(batch)))
            got = sorted(map(str, states[kind.name].where(holds).select(columns).collect()))
            full = JOBS[kind.name](star, EVER, 1, dt.datetime(2024, 7, 1)).select(columns)
            assert got and got == sorted(map(str, full.collect()))
            if batch == YEAR_END:
                stored = store.read(f"daily_{kind.name}", kind.schema("summary_date"))
                assert got == sorted(map(str, stored.select(columns).collect()))
                months = store.read(f"monthly_{kind.name}", kind.schema("start_of_the_month_date"))
                assert months.count() == stored.select(F.trunc("summary_date", "month"), kind.key).distinct().count()


def test_corrections_reach_their_day_and_untouched_rows_keep_their_stamp(spark, tmp_path):
    """Made-up rows: order 1 moves to an earlier day in batch 2, and a payment comes late in batch 3."""
    def save(name, rows):
        frame(spark, name, rows).write.parquet(f"{tmp_path}/src/src_{name}.parquet")

    def image(at, **row):
        return {"create_timestamp": ts(1), "update_timestamp": ts(at), **row}

    save("productlines", [image(1, productline="L")])
    save("products", [])
    save("customers", [image(1, customernumber=7), image(1, customernumber=8)])
    save("orderdetails", [])
    save("orders", [image(1, ordernumber=1, customernumber=7, orderdate=ts(1), status="Open"),
                    image(2, ordernumber=1, customernumber=7, orderdate=ts(3), status="Open")])
    save("payments", [image(3, checknumber="P", customernumber=8, paymentdate=ts(1), amount=money(5))])
    spark.createDataFrame([(n, dt.date(2024, 7, n), None) for n in (1, 2, 3)],
                          "etl_batch_no int, etl_batch_date date, source_snapshot string").write.parquet(
        f"{tmp_path}/src/batch_calendar.parquet")
    store = WarehouseStore(spark, f"{tmp_path}/store")
    maintain_summaries(store, spark, f"{tmp_path}/src", dt.date(2024, 7, 3))
    rows = store.read("daily_customer_summary", KINDS[0].schema("summary_date")).collect()
    assert sorted((r.summary_date.day, r.customernumber, r.new_customer_apd, r.new_customer_paid_apd, r.payment_apd,
                   r.etl_batch_no) for r in rows) == [(1, 7, 1, 0, 0, 2), (1, 8, 1, 0, 1, 3), (3, 7, 0, 1, 0, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_as_they_were_reported(spark, folder):
    source = data_dir(folder)
    reported = monthly_sales_as_reported(spark, source).collect()
    at = {(r.report_day, r.order_month): r for r in reported}
    assert len(at) == len(reported)
    for row in reported:
        month_end_before = row.report_day.replace(day=1) - dt.timedelta(days=1)
        before = at.get((month_end_before, row.order_month))
        assert row.revision == row.ordered_amount - (before.ordered_amount if before else 0)
    for day in (dt.date(2023, 6, 30), dt.date(2024, 8, 31)):
        amount = F.col("line_amount")
        lines = sales_star_lines(spark, source, day).where("order_day IS NOT NULL").groupBy(
            F.trunc("order_day", "month").alias("month")).agg(
            F.count_distinct("ordernumber").alias("orders"), F.coalesce(F.sum(amount), F.lit(0)).alias("ordered"),
            F.coalesce(F.sum(F.when(F.col("status") == "Cancelled", amount)), F.lit(0)).alias("cancelled"))
        assert {r.month: (r.orders, r.ordered, r.cancelled) for r in lines.collect()} == {
            month: (r.order_count, r.ordered_amount, r.cancelled_amount)
            for (seen, month), r in at.items() if seen == day}


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_totals_of_many_keys_shuffle_the_states_once(spark):
    states = spark.range(9).selectExpr("id AS k", "current_date() AS since", "CAST(NULL AS date) AS until")
    assert _shuffles(maintenance._totals(states, ["k"], {"n": F.lit(1)})) == 1
