"""Reporting jobs over the warehouse: sales, credit, fulfilment, cohorts, rankings.

Each job takes a session and the folder of change records and returns one
DataFrame.  Jobs that report "as of" a day use the warehouse as it stood at the
end of that day (per key its latest image, children only with existing
parents); jobs over "current rows" take every key's latest image of all time.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import (SUM_AMOUNT, SUM_MONEY, cast_date, extended_amount,
                                          month_start)
from ledgerline.functions.latest import earliest_per_key
from ledgerline.functions.materialize import materialize
from ledgerline.operators.versions import as_of_lookup, image_versions
from ledgerline.plans.asof import AsOfWarehouse, current_table, warehouse_as_of
from ledgerline.sources.tables import read_source

YEAR_END = dt.date(2024, 12, 31)
MID_NOVEMBER = dt.date(2024, 11, 15)


def _money(c: Column) -> Column:
    return c.cast(SUM_MONEY)


def _sales_lines(wh: AsOfWarehouse) -> DataFrame:
    """Kept lines with their order's and product's current attributes."""
    orders = wh.orders.select("ordernumber", "customernumber", "orderdate", "status")
    products = wh.products.select("productcode", "productline", "buyprice", "msrp")
    return (wh.lines_current.select("ordernumber", "productcode", "quantityordered", "priceeach")
            .join(products, "productcode")
            .join(orders, "ordernumber")
            .withColumn("sale", extended_amount("quantityordered", "priceeach")))


def monthly_ordered_by_product_line(spark: SparkSession, source_dir: str,
                                    day: dt.date = YEAR_END) -> DataFrame:
    """Monthly ordered units and amounts per product line over the whole history."""
    lines = _sales_lines(warehouse_as_of(spark, source_dir, day)).where(
        F.col("orderdate").isNotNull())
    return (lines.groupBy(month_start("orderdate").alias("order_month"), "productline")
            .agg(F.count_distinct("ordernumber").alias("order_count"),
                 F.sum("quantityordered").cast("bigint").alias("quantity"),
                 _money(F.sum("sale")).alias("ordered_amount")))


def customer_territories(wh: AsOfWarehouse) -> DataFrame:
    """customernumber -> territory of its sales rep's office (NULL when a link is missing)."""
    reps = wh.employees.select(F.col("employeenumber").alias("salesrepemployeenumber"),
                               "officecode")
    offices = wh.offices.select("officecode", "territory")
    return (wh.customers.select("customernumber", "salesrepemployeenumber")
            .join(reps, "salesrepemployeenumber", "left")
            .join(offices, "officecode", "left")
            .select("customernumber", "territory"))


def sales_by_territory_month(spark: SparkSession, source_dir: str,
                             day: dt.date = YEAR_END) -> DataFrame:
    """Monthly ordered amount, customers and orders per sales territory."""
    wh = warehouse_as_of(spark, source_dir, day)
    lines = _sales_lines(wh).where(F.col("orderdate").isNotNull())
    return (lines.join(customer_territories(wh), "customernumber", "left")
            .groupBy(month_start("orderdate").alias("order_month"), "territory")
            .agg(F.count_distinct("customernumber").alias("customers"),
                 F.count_distinct("ordernumber").alias("order_count"),
                 _money(F.sum("sale")).alias("ordered_amount")))


def _order_amounts(wh: AsOfWarehouse) -> DataFrame:
    """Per order with kept lines: the sum of quantity x price (NULL prices skipped)."""
    return (wh.lines_current.join(wh.products.select("productcode"), "productcode", "left_semi")
            .groupBy("ordernumber")
            .agg(F.sum(extended_amount("quantityordered", "priceeach")).alias("amount")))


def sales_rep_monthly_performance(spark: SparkSession, source_dir: str,
                                  day: dt.date = YEAR_END) -> DataFrame:
    """Monthly customers, orders, cancellations and ordered amount per sales rep."""
    wh = warehouse_as_of(spark, source_dir, day)
    orders = (wh.orders.where(F.col("orderdate").isNotNull())
              .select("ordernumber", "customernumber", "orderdate", "status")
              .join(wh.customers.select("customernumber", "salesrepemployeenumber"),
                    "customernumber")
              .join(_order_amounts(wh), "ordernumber", "left"))
    return (orders.groupBy(month_start("orderdate").alias("order_month"),
                           "salesrepemployeenumber")
            .agg(F.count_distinct("customernumber").alias("customers"),
                 F.count_distinct("ordernumber").alias("order_count"),
                 F.count_distinct(F.when(F.col("status") == "Cancelled", F.col("ordernumber")))
                 .alias("cancelled_orders"),
                 _money(F.coalesce(F.sum("amount"), F.lit(0))).alias("ordered_amount")))


def customer_balance(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """Per customer: amount shipped, amount paid and the open balance."""
    wh = warehouse_as_of(spark, source_dir, day)
    shipped = (wh.orders.where(F.col("status") == "Shipped").select("ordernumber", "customernumber")
               .join(_order_amounts(wh), "ordernumber")
               .groupBy("customernumber").agg(F.sum("amount").alias("shipped")))
    paid = wh.payments.groupBy("customernumber").agg(F.sum("amount").alias("paid"))
    out = (wh.customers.select("customernumber")
           .join(shipped, "customernumber", "left").join(paid, "customernumber", "left")
           .select("customernumber",
                   _money(F.coalesce("shipped", F.lit(0))).alias("shipped_amount"),
                   F.coalesce("paid", F.lit(0)).cast(SUM_AMOUNT).alias("paid_amount")))
    # Subtract at decimal(36,8) so the result keeps all 8 decimals (38 digits would not).
    exact = T.DecimalType(36, 8)
    return out.withColumn("balance", (F.col("shipped_amount").cast(exact)
                                      - F.col("paid_amount").cast(exact)).cast(SUM_AMOUNT))


def receivables_aging(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """Per customer: the unpaid amount of shipped orders by age, oldest orders settled first.

    Credit is what was paid plus what negative orders give back.  Orders of one ship day have
    one age, so amounts are totalled by customer and day before anything is settled: however
    many orders a customer has, the running total sees one row per day.
    """
    exact = T.DecimalType(36, 8)   # leaves room for differences with all 8 decimals
    nothing = F.lit(0).cast(exact)
    wh = warehouse_as_of(spark, source_dir, day)
    days = (wh.orders.where(F.col("status") == "Shipped")
            .select("ordernumber", "customernumber", cast_date("shippeddate").alias("ship_day"))
            .join(_order_amounts(wh), "ordernumber")
            .groupBy("customernumber", "ship_day")
            .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0))
                 .cast(exact).alias("due"),
                 F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0))
                 .cast(exact).alias("returned")))
    paid = wh.payments.groupBy("customernumber").agg(F.sum("amount").cast(exact).alias("paid"))
    customer = Window.partitionBy("customernumber")
    so_far = (customer.orderBy(F.col("ship_day").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credit = (F.coalesce("paid", nothing) + F.sum("returned").over(customer)).cast(exact)
    open_now = F.least("due", F.greatest(
        (F.sum("due").over(so_far).cast(exact) - F.greatest(credit, nothing)).cast(exact), nothing))
    age = F.datediff(F.lit(day), F.col("ship_day"))
    spans = {"days_0_30": age <= 30, "days_31_60": age.between(31, 60),
             "days_61_90": age.between(61, 90), "days_over_90": age.isNull() | (age > 90)}
    return (days.join(paid, "customernumber", "left")
            .select("customernumber", "ship_day", open_now.alias("open"))
            .where(F.col("open") > 0)
            .groupBy("customernumber")
            .agg(F.sum("open").cast(SUM_AMOUNT).alias("open_amount"),
                 *[F.sum(F.when(span, F.col("open")).otherwise(nothing)).cast(SUM_AMOUNT)
                   .alias(name) for name, span in spans.items()]))


def credit_limit_exposure(spark: SparkSession, source_dir: str,
                          day: dt.date = YEAR_END) -> DataFrame:
    """Customers whose open, unshipped orders exceed their current credit limit."""
    wh = warehouse_as_of(spark, source_dir, day)
    open_amount = (wh.orders.where(F.col("status").isin("In Process", "On Hold"))
                   .select("ordernumber", "customernumber")
                   .join(_order_amounts(wh), "ordernumber")
                   .groupBy("customernumber").agg(_money(F.sum("amount")).alias("open_amount")))
    return (wh.customers.where(F.col("creditlimit").isNotNull())
            .select("customernumber", "creditlimit")
            .join(open_amount, "customernumber")
            .where(F.col("open_amount") > F.col("creditlimit"))
            .withColumn("excess", _money(F.col("open_amount") - F.col("creditlimit"))))


def late_shipments_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ship month: shipped orders and those that left after their required date."""
    orders = current_table(spark, source_dir, "orders", None).where(
        F.col("shippeddate").isNotNull())
    late = F.col("requireddate").isNotNull() & (F.col("shippeddate") > F.col("requireddate"))
    return (orders.groupBy(month_start("shippeddate").alias("ship_month"))
            .agg(F.count(F.lit(1)).alias("shipped_orders"),
                 F.count(F.when(late, 1)).alias("late_orders"))
            .withColumn("late_share",
                        (F.col("late_orders") / F.col("shipped_orders")).cast("double")))


def order_status_snapshot(spark: SparkSession, source_dir: str,
                          day: dt.date = MID_NOVEMBER) -> DataFrame:
    """Orders per current status text at the end of a batch day."""
    return (current_table(spark, source_dir, "orders", day)
            .groupBy("status").agg(F.count(F.lit(1)).alias("order_count")))


def cancellation_rate_by_product_line(spark: SparkSession, source_dir: str,
                                      day: dt.date = YEAR_END) -> DataFrame:
    """Share of ordered lines per product line whose order ended up cancelled."""
    lines = _sales_lines(warehouse_as_of(spark, source_dir, day))
    cancelled = F.col("status") == "Cancelled"
    return (lines.groupBy("productline")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count(F.when(cancelled, 1)).alias("cancelled_lines"),
                 _money(F.coalesce(F.sum(F.when(cancelled, F.col("sale"))), F.lit(0)))
                 .alias("cancelled_amount"))
            .select("productline", "total_lines", "cancelled_lines",
                    (F.col("cancelled_lines") / F.col("total_lines")).cast("double")
                    .alias("cancel_rate"), "cancelled_amount"))


def product_margin_monthly(spark: SparkSession, source_dir: str,
                           day: dt.date = YEAR_END) -> DataFrame:
    """Monthly sale amount, cost at buy price and margin per product, cancellations excluded."""
    lines = (_sales_lines(warehouse_as_of(spark, source_dir, day))
             .where((F.col("status") != "Cancelled") & F.col("orderdate").isNotNull()))
    return (lines.groupBy(month_start("orderdate").alias("order_month"), "productcode")
            .agg(F.sum("quantityordered").cast("bigint").alias("quantity"),
                 _money(F.sum("sale")).alias("sale_amount"),
                 _money(F.sum(extended_amount("quantityordered", "buyprice"))).alias("cost_amount"))
            .withColumn("margin", _money(F.col("sale_amount") - F.col("cost_amount"))))


def inventory_value_by_line(spark: SparkSession, source_dir: str,
                            day: dt.date = YEAR_END) -> DataFrame:
    """Stock units and stock value at buy price and list price per product line."""
    products = current_table(spark, source_dir, "products", day)
    return (products.groupBy("productline")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("quantityinstock").cast("bigint").alias("units"),
                 _money(F.sum(extended_amount("quantityinstock", "buyprice"))).alias("cost_value"),
                 _money(F.sum(extended_amount("quantityinstock", "msrp"))).alias("list_value")))


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by first-order month, counted again in each month they order."""
    customers = current_table(spark, source_dir, "customers", None).select("customernumber")
    orders = (current_table(spark, source_dir, "orders", None)
              .where(F.col("orderdate").isNotNull())
              .join(customers, "customernumber", "left_semi"))
    active = orders.select("customernumber",
                           month_start("orderdate").alias("activity_month")).distinct()
    cohort = active.groupBy("customernumber").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohort, "customernumber")
            .groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "activity_month",
                    _months_between(F.col("activity_month"), F.col("cohort_month"))
                    .alias("months_since"),
                    "active_customers", "cohort_size"))


def customer_recency_frequency(spark: SparkSession, source_dir: str,
                               day: dt.date = YEAR_END) -> DataFrame:
    """Per customer: last order day, days since, order count and ordered amount as of a day."""
    customers = current_table(spark, source_dir, "customers", day).select("customernumber")
    orders = (current_table(spark, source_dir, "orders", day)
              .where(F.col("orderdate").isNotNull() & (F.col("status") != "Cancelled"))
              .join(customers, "customernumber", "left_semi")
              .select("ordernumber", "customernumber", "orderdate"))
    amounts = (current_table(spark, source_dir, "orderdetails", day)
               .groupBy("ordernumber")
               .agg(F.sum(extended_amount("quantityordered", "priceeach")).alias("amount")))
    return (orders.join(amounts, "ordernumber", "left")
            .groupBy("customernumber")
            .agg(F.max(cast_date("orderdate")).alias("last_order_day"),
                 F.count(F.lit(1)).alias("order_count"),
                 _money(F.coalesce(F.sum("amount"), F.lit(0))).alias("ordered_amount"))
            .select("customernumber", "last_order_day",
                    F.datediff(F.lit(day), F.col("last_order_day")).cast("int")
                    .alias("days_since_last"),
                    "order_count", "ordered_amount"))


def top_products_monthly(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END,
                         top_n: int = 10) -> DataFrame:
    """The products with the most ordered units in each month (a top-k report)."""
    lines = _sales_lines(warehouse_as_of(spark, source_dir, day)).where(
        F.col("orderdate").isNotNull())
    units = (lines.groupBy(month_start("orderdate").alias("order_month"), "productcode")
             .agg(F.sum("quantityordered").cast("bigint").alias("units")))
    w = Window.partitionBy("order_month").orderBy(F.col("units").desc(), F.col("productcode"))
    return (units.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top_n)
            .select("order_month", "rank", "productcode", "units"))


def products_ordered_together(spark: SparkSession, source_dir: str,
                              day: dt.date = YEAR_END) -> DataFrame:
    """Pairs of products found in the same orders, and how much more often than by chance.

    Pairs are formed inside each order and counted before they are shuffled, so best sellers
    cost a counter rather than a hot key.  An order counts once for each of its products and
    once for itself (no product), which gives every total of the lift from one pass.
    """
    wh = warehouse_as_of(spark, source_dir, day)
    baskets = (wh.lines_current.select("ordernumber", "productcode")
               .join(wh.products.select("productcode"), "productcode", "left_semi")
               .join(wh.orders.select("ordernumber"), "ordernumber", "left_semi")
               .groupBy("ordernumber").agg(F.array_sort(F.collect_set("productcode")).alias("has")))
    no_product = F.array(F.lit(None).cast(T.StringType()))
    counts = materialize(
        baskets.select("has", F.posexplode(F.concat(no_product, "has")).alias("place", "product_a"))
        .select("product_a", F.explode(
            F.when(F.col("place") == 0, F.concat(no_product, "has"))
            .otherwise(F.slice("has", F.col("place") + 1, F.size("has")))).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    single = counts.where(F.col("product_a").isNull() & F.col("product_b").isNotNull())
    all_orders = counts.where(F.col("product_b").isNull()).select("orders").first()
    total = all_orders["orders"] if all_orders else 0
    chance = F.col("orders_a").cast("double") * F.col("orders_b").cast("double")
    return (counts.where(F.col("product_a").isNotNull())
            .withColumnRenamed("orders", "orders_together")
            .join(single.select(F.col("product_b").alias("product_a"),
                                F.col("orders").alias("orders_a")), "product_a")
            .join(single.select("product_b", F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(total)) / chance).alias("lift")))


def top_customers_by_payments(spark: SparkSession, source_dir: str, top_n: int = 20) -> DataFrame:
    """The customers who paid the most in total (a top-k report)."""
    customers = current_table(spark, source_dir, "customers", None).select(
        "customernumber", "customername")
    paid = (current_table(spark, source_dir, "payments", None)
            .join(customers.select("customernumber"), "customernumber", "left_semi")
            .groupBy("customernumber")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("amount").cast(SUM_AMOUNT).alias("paid_amount")))
    # Each partition keeps its own top rows before one small merge (TakeOrderedAndProject).
    top = paid.orderBy(F.col("paid_amount").desc(), F.col("customernumber")).limit(top_n)
    w = Window.orderBy(F.col("paid_amount").desc(), F.col("customernumber"))
    return (top.join(customers, "customernumber")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "customernumber", "customername", "payment_count", "paid_amount"))


def order_fulfillment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: days from order to shipping on average, at most and at least."""
    orders = current_table(spark, source_dir, "orders", None).where(
        F.col("orderdate").isNotNull() & F.col("shippeddate").isNotNull())
    days = F.datediff(cast_date("shippeddate"), cast_date("orderdate"))
    return (orders.withColumn("days", days)
            .groupBy(month_start("orderdate").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("shipped_orders"),
                 F.avg("days").cast("double").alias("avg_days"),
                 F.max("days").cast("int").alias("max_days"),
                 F.min("days").cast("int").alias("min_days")))


def status_changes(orders: DataFrame) -> DataFrame:
    """Order images that move an order into a status: its first image or a new status."""
    rest = [c for c in orders.columns if c not in ("ordernumber", "update_timestamp")]
    per_time = (orders.groupBy("ordernumber", "update_timestamp")
                .agg(F.max(F.struct(*rest)).alias("_img"))
                .select("ordernumber", "update_timestamp", F.col("_img.status").alias("status")))
    w = Window.partitionBy("ordernumber").orderBy("update_timestamp")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    return (per_time.withColumn("_is_change", first | ~prev.eqNullSafe(F.col("status")))
            .where("_is_change").drop("_is_change"))


def daily_order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and new status: how many orders moved into that status."""
    changes = status_changes(read_source(spark, source_dir, "orders"))
    return (changes.groupBy(cast_date("update_timestamp").alias("change_day"), "status")
            .agg(F.count(F.lit(1)).alias("transitions")))


def payments_monthly_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment count, payers and amount per customer country."""
    customers = current_table(spark, source_dir, "customers", None).select(
        "customernumber", "country")
    payments = current_table(spark, source_dir, "payments", None).where(
        F.col("paymentdate").isNotNull())
    return (payments.join(customers, "customernumber", "left")
            .groupBy(month_start("paymentdate").alias("pay_month"), "country")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("customernumber").alias("customers"),
                 F.sum("amount").cast(SUM_AMOUNT).alias("paid_amount")))


def office_headcount(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """Employees and sales reps per office, offices without staff included."""
    offices = current_table(spark, source_dir, "offices", day)
    staff = (current_table(spark, source_dir, "employees", day)
             .groupBy("officecode")
             .agg(F.count(F.lit(1)).alias("headcount"),
                  F.count(F.when(F.col("jobtitle") == "Sales Rep", 1)).alias("reps")))
    return (offices.select("officecode", "city", "country")
            .join(staff, "officecode", "left")
            .select("officecode", "city", "country",
                    F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
                    F.coalesce("reps", F.lit(0)).cast("bigint").alias("reps")))


def customer_sales_rep(spark: SparkSession, source_dir: str,
                       day: dt.date = MID_NOVEMBER) -> DataFrame:
    """Each customer with its sales rep and the rep's office; missing links give NULLs."""
    customers = current_table(spark, source_dir, "customers", day)
    reps = current_table(spark, source_dir, "employees", day).select(
        F.col("employeenumber").alias("salesrepemployeenumber"),
        F.col("lastname").alias("rep_lastname"), F.col("firstname").alias("rep_firstname"),
        F.col("officecode").alias("rep_officecode"))
    offices = current_table(spark, source_dir, "offices", day).select(
        F.col("officecode").alias("rep_officecode"), F.col("territory").alias("rep_territory"))
    return (customers.select("customernumber", "customername", "salesrepemployeenumber")
            .join(reps, "salesrepemployeenumber", "left")
            .join(offices, "rep_officecode", "left")
            .select("customernumber", "customername", "salesrepemployeenumber",
                    "rep_lastname", "rep_firstname", "rep_officecode", "rep_territory"))


def sales_star_lines(spark: SparkSession, source_dir: str, day: dt.date = MID_NOVEMBER) -> DataFrame:
    """Every kept order line with its order, customer and product attributes."""
    wh = warehouse_as_of(spark, source_dir, day)
    orders = wh.orders.select("ordernumber", "customernumber", "orderdate", "status")
    products = wh.products.select("productcode", "productline", "buyprice", "msrp")
    return (wh.orderdetails.join(orders, "ordernumber").join(products, "productcode")
            .join(wh.customers.select("customernumber", "country"), "customernumber")
            .select("ordernumber", "productcode", "customernumber",
                    cast_date("orderdate").alias("order_day"), "status", "country",
                    "productline", "quantityordered", "priceeach", "buyprice", "msrp",
                    _money(extended_amount("quantityordered", "priceeach")).alias("line_amount")))


def credit_limit_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the credit limit its customer had when the order was entered."""
    orders = current_table(spark, source_dir, "orders", None).select(
        "ordernumber", "customernumber", "create_timestamp")
    versions = image_versions(read_source(spark, source_dir, "customers"), ["customernumber"]
                              ).select("customernumber", "valid_from", "valid_to", "creditlimit")
    looked = as_of_lookup(orders, versions, ["customernumber"], F.col("create_timestamp"))
    return looked.select("ordernumber", "customernumber", "create_timestamp",
                         F.col("creditlimit").alias("creditlimit_at_entry"),
                         F.col("valid_from").isNotNull().alias("known_customer_at_entry"))


def lines_at_historic_msrp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current line valued at the list price its product had on the order date."""
    orders = (current_table(spark, source_dir, "orders", None)
              .where(F.col("orderdate").isNotNull())
              .select("ordernumber", cast_date("orderdate").alias("order_day")))
    lines = (current_table(spark, source_dir, "orderdetails", None)
             .select("ordernumber", "productcode", "quantityordered")
             .join(orders, "ordernumber"))
    versions = image_versions(read_source(spark, source_dir, "products"), ["productcode"]
                              ).select("productcode", "valid_from", "valid_to", "msrp")
    # The product's latest image before the midnight after the order day.
    cutoff = F.date_add(F.col("order_day"), 1).cast(T.TimestampNTZType())
    looked = as_of_lookup(lines, versions, ["productcode"], cutoff, inclusive=False)
    return looked.select("ordernumber", "productcode", "quantityordered", "order_day",
                         F.col("msrp").alias("msrp_at_order"),
                         _money(extended_amount("quantityordered", "msrp"))
                         .alias("mrp_amount_at_order"))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a product's list price, with old and new value and relative change."""
    versions = image_versions(read_source(spark, source_dir, "products"), ["productcode"])
    w = Window.partitionBy("productcode").orderBy("update_timestamp")
    prev = F.lag("msrp").over(w)
    ratio = F.when(F.col("old_msrp").isNull() | F.col("new_msrp").isNull()
                   | (F.col("old_msrp") == 0), F.lit(None)) \
        .otherwise(F.col("new_msrp").cast("double") / F.col("old_msrp").cast("double") - 1)
    return (versions.select("productcode", "update_timestamp", "msrp",
                            prev.alias("old_msrp"), F.row_number().over(w).alias("_n"))
            .where((F.col("_n") > 1) & ~F.col("old_msrp").eqNullSafe(F.col("msrp")))
            .select("productcode", F.col("update_timestamp").alias("changed_at"), "old_msrp",
                    F.col("msrp").alias("new_msrp"))
            .withColumn("change_ratio", ratio.cast("double")))


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and payments first recorded on a later day than their business day."""
    def late(table, key, day_col):
        first = earliest_per_key(read_source(spark, source_dir, table), [key])
        return (first.select(F.lit(f"src_{table}").alias("table_name"),
                             F.col(key).cast("string").alias("row_key"),
                             cast_date(day_col).alias("business_day"),
                             cast_date("create_timestamp").alias("arrival_day"))
                .where(F.col("business_day").isNotNull()
                       & (F.col("arrival_day") > F.col("business_day"))))
    rows = late("orders", "ordernumber", "orderdate").unionByName(
        late("payments", "checknumber", "paymentdate"))
    return rows.withColumn("lag_days",
                           F.datediff("arrival_day", "business_day").cast("int"))


def approx_distinct_customers_by_product_month(spark: SparkSession, source_dir: str,
                                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per product and month (HyperLogLog sketches).

    Most products have few customers in a month.  These sketches start as short lists and grow
    with what they hold, so many small groups take little memory.
    """
    orders = (current_table(spark, source_dir, "orders", None)
              .where(F.col("orderdate").isNotNull())
              .select("ordernumber", "customernumber", month_start("orderdate").alias("order_month")))
    lines = current_table(spark, source_dir, "orderdetails", None).select("ordernumber",
                                                                          "productcode")
    # 2^k registers have a standard error of 1.04 / sqrt(2^k).
    sketch = F.hll_sketch_agg("customernumber", min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd)))))
    return (lines.join(orders, "ordernumber")
            .groupBy("order_month", "productcode")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_est")))


def approx_ship_days_quantiles(spark: SparkSession, source_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-ship days per order month."""
    orders = current_table(spark, source_dir, "orders", None).where(
        F.col("orderdate").isNotNull() & F.col("shippeddate").isNotNull())
    days = F.datediff(cast_date("shippeddate"), cast_date("orderdate"))
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(month_start("orderdate").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("shipped_orders"), q.alias("_q"))
            .select("order_month", "shipped_orders",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def approx_daily_active_customers(spark: SparkSession, source_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day who ordered or paid."""
    orders = current_table(spark, source_dir, "orders", None).select(
        cast_date("orderdate").alias("activity_day"), "customernumber")
    payments = current_table(spark, source_dir, "payments", None).select(
        cast_date("paymentdate").alias("activity_day"), "customernumber")
    return (orders.unionByName(payments).where(F.col("activity_day").isNotNull())
            .groupBy("activity_day")
            .agg(F.approx_count_distinct("customernumber", rsd).cast("double")
                 .alias("active_est")))
