"""Daily and monthly customer and product summaries over the sales star.

The star is the order, order-line, product, payment and customer tables keyed
either by warehouse surrogate ids or by natural keys; the measures are the
same.  Customer measures total each order's lines once (one shuffle of the
lines, co-partitioned with the join to orders) instead of joining lines to
orders once per branch.  Branches aggregate before they are stacked, so no
fact fans out across another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import (amount_sum, batch_stamps, cast_date,
                                          extended_amount, money_sum, month_start, one)
from ledgerline.functions.latest import day_start


@dataclass
class SalesStar:
    """The sales star in canonical column names.

    orders:    order_key, customer_key, customer_no, orderdate, shippeddate,
               cancelleddate, status
    lines:     order_key, product_key, quantityordered, priceeach
    products:  product_key, buyprice, msrp
    payments:  customer_key, paymentdate, amount
    customers: customer_key, created
    first_orders: customer_key, summary_date of first orders, where they are known already
    ``customer_out`` / ``product_out`` name the key columns of the output.
    """

    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    payments: DataFrame
    customers: DataFrame
    customer_out: str = "dw_customer_id"
    product_out: str = "dw_product_id"
    first_orders: DataFrame | None = None


def star_from_asof(wh) -> SalesStar:
    """The star over natural keys (an :class:`AsOfWarehouse`)."""
    return SalesStar(
        orders=wh.orders.select(F.col("ordernumber").alias("order_key"),
                                F.col("customernumber").alias("customer_key"),
                                F.col("customernumber").alias("customer_no"),
                                "orderdate", "shippeddate", "cancelleddate", "status"),
        lines=wh.lines_current.select(F.col("ordernumber").alias("order_key"),
                                     F.col("productcode").alias("product_key"),
                                     "quantityordered", "priceeach"),
        products=wh.products.select(F.col("productcode").alias("product_key"),
                                    "buyprice", "msrp"),
        payments=wh.payments.select(F.col("customernumber").alias("customer_key"),
                                    "paymentdate", "amount"),
        customers=wh.customer_created.select(F.col("customernumber").alias("customer_key"),
                                             "created"),
        customer_out="customernumber", product_out="productcode")


def star_from_warehouse(tables: dict[str, DataFrame]) -> SalesStar:
    """The star over the loaded warehouse tables (surrogate keys)."""
    return SalesStar(
        orders=tables["orders"].select(F.col("dw_order_id").alias("order_key"),
                                       F.col("dw_customer_id").alias("customer_key"),
                                       F.col("src_customernumber").alias("customer_no"),
                                       "orderdate", "shippeddate", "cancelleddate", "status"),
        lines=tables["orderdetails"].select(F.col("dw_order_id").alias("order_key"),
                                            F.col("dw_product_id").alias("product_key"),
                                            "quantityordered", "priceeach"),
        products=tables["products"].select(F.col("dw_product_id").alias("product_key"),
                                           "buyprice", "msrp"),
        payments=tables["payments"].select(F.col("dw_customer_id").alias("customer_key"),
                                           "paymentdate", "amount"),
        customers=tables["customers"].select(F.col("dw_customer_id").alias("customer_key"),
                                             F.col("src_create_timestamp").alias("created")))


def _since(col: str, day: dt.date) -> Column:
    # Compare the raw timestamp so the cutoff stays a plain, pushable predicate.
    return F.col(col) >= day_start(day)


def priced_lines(star: SalesStar) -> DataFrame:
    """Lines joined to their product, with sale, cost and list-price amounts."""
    return (star.lines.join(star.products, "product_key")
            .select("order_key", "product_key", "quantityordered",
                    extended_amount("quantityordered", "priceeach").alias("sale"),
                    extended_amount("quantityordered", "buyprice").alias("cost"),
                    extended_amount("quantityordered", "msrp").alias("mrp")))


def order_totals(star: SalesStar, orders: DataFrame | None = None) -> DataFrame:
    """One row per order with lines: line count and the three line amounts.

    With ``orders``, only the lines of those orders are totalled (a batch's
    summaries need the recently active orders, not the whole history).
    """
    if orders is not None:
        # Cut before anything else, so that it reaches the change records of the lines.
        star = replace(star, lines=star.lines.join(orders.select("order_key"), "order_key",
                                                   "left_semi"))
    return (priced_lines(star).groupBy("order_key")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("sale").alias("sale"), F.sum("cost").alias("cost"),
                 F.sum("mrp").alias("mrp")))


def _by_day_customer(orders: DataFrame, day_col: str, out: str) -> DataFrame:
    return orders.select("order_key", "customer_key",
                         cast_date(day_col).alias("summary_date"))


def recent_orders(star: SalesStar, day: dt.date) -> DataFrame:
    """Orders that can reach a daily summary from ``day`` on."""
    return star.orders.where(_since("orderdate", day)
                             | ((F.col("status") == "Cancelled") & _since("cancelleddate", day))
                             | ((F.col("status") == "Shipped") & _since("shippeddate", day)))


def customer_ordered(star: SalesStar, day: dt.date, totals: DataFrame | None = None) -> DataFrame:
    recent = star.orders.where(_since("orderdate", day))
    o = _by_day_customer(recent, "orderdate", star.customer_out)
    totals = totals if totals is not None else order_totals(star, recent)
    return (o.join(totals, "order_key")
            .groupBy("summary_date", "customer_key")
            .agg(F.count(F.lit(1)).alias("order_count"), one().alias("order_apd"),
                 money_sum(F.col("sale")).alias("ordered_amount"),
                 money_sum(F.col("cost")).alias("order_cost_amount"),
                 money_sum(F.col("mrp")).alias("order_mrp_amount"))
            .withColumnRenamed("customer_key", star.customer_out))


def _customer_status(star: SalesStar, day: dt.date, status: str, day_col: str,
                     prefix: str, totals: DataFrame | None = None) -> DataFrame:
    o = star.orders.where((F.col("status") == status) & _since(day_col, day))
    totals = totals if totals is not None else order_totals(star, o)
    return (_by_day_customer(o, day_col, star.customer_out)
            .join(totals, "order_key")
            .groupBy("summary_date", "customer_key")
            .agg(F.count(F.lit(1)).alias(f"{prefix}_order_count"),
                 money_sum(F.col("sale")).alias(f"{prefix}_order_amount"),
                 one().alias(f"{prefix}_order_apd"))
            .withColumnRenamed("customer_key", star.customer_out))


def customer_cancelled(star: SalesStar, day: dt.date, totals: DataFrame | None = None
                       ) -> DataFrame:
    return _customer_status(star, day, "Cancelled", "cancelleddate", "cancelled", totals)


def customer_shipped(star: SalesStar, day: dt.date, totals: DataFrame | None = None
                     ) -> DataFrame:
    return _customer_status(star, day, "Shipped", "shippeddate", "shipped", totals)


def customer_payments(star: SalesStar, day: dt.date) -> DataFrame:
    return (star.payments.where(_since("paymentdate", day))
            .groupBy(cast_date("paymentdate").alias("summary_date"), "customer_key")
            .agg(one().alias("payment_apd"), amount_sum(F.col("amount")).alias("payment_amount"))
            .withColumnRenamed("customer_key", star.customer_out))


def customer_new(star: SalesStar, day: dt.date) -> DataFrame:
    return (star.customers.where(_since("created", day))
            .select(cast_date("created").alias("summary_date"), "customer_key").distinct()
            .withColumn("new_customer_apd", one())
            .withColumnRenamed("customer_key", star.customer_out))


def customer_first_order(star: SalesStar, day: dt.date) -> DataFrame:
    # All orders ever: filtering by the day first would mark returning customers as new.
    firsts = star.first_orders
    if firsts is None:
        firsts = star.orders.groupBy("customer_key").agg(
            F.min(cast_date("orderdate")).alias("summary_date"))
    return (firsts
            .where(F.col("summary_date") >= F.lit(day))
            .select("summary_date", "customer_key", one().alias("new_customer_paid_apd"))
            .withColumnRenamed("customer_key", star.customer_out))


CUSTOMER_BRANCHES = (
    ("ordered", customer_ordered,
     ("order_count", "order_apd", "ordered_amount", "order_cost_amount", "order_mrp_amount")),
    ("cancelled", customer_cancelled,
     ("cancelled_order_count", "cancelled_order_amount", "cancelled_order_apd")),
    ("shipped", customer_shipped,
     ("shipped_order_count", "shipped_order_amount", "shipped_order_apd")),
    ("payments", customer_payments, ("payment_apd", "payment_amount")),
    ("new", customer_new, ("new_customer_apd",)),
    ("first_order", customer_first_order, ("new_customer_paid_apd",)),
)

CUSTOMER_MEASURES = tuple(m for _, _, ms in CUSTOMER_BRANCHES for m in ms)

CUSTOMER_MEASURE_TYPES = {
    m: (T.DecimalType(38, 8) if m == "payment_amount"
        else T.DecimalType(38, 2) if m.endswith("_amount") else T.LongType())
    for m in CUSTOMER_MEASURES}

PRODUCT_MEASURES = ("customer_apd", "product_cost_amount", "product_mrp_amount",
                    "cancelled_product_qty", "cancelled_cost_amount", "cancelled_mrp_amount",
                    "cancelled_order_apd")

PRODUCT_MEASURE_TYPES = {m: (T.DecimalType(38, 2) if m.endswith("_amount") else T.LongType())
                         for m in PRODUCT_MEASURES}


def _stack(branches: list[tuple[str, DataFrame, tuple[str, ...]]], key: str,
           measure_types: dict[str, T.DataType], pad) -> DataFrame:
    """Give every branch the same shape and stack them (UNION ALL)."""
    shaped = []
    for name, df, own in branches:
        cols = [F.col("summary_date"), F.col(key)]
        for m, t in measure_types.items():
            cols.append((F.col(m) if m in own else pad(name)).cast(t).alias(m))
        cols += [F.lit(1 if b == name else None).cast(T.ByteType()).alias(f"_has_{b}")
                 for b, _, _ in branches]
        shaped.append(df.select(*cols))
    return reduce(DataFrame.unionByName, shaped)


def _order_branches(star: SalesStar, day: dt.date) -> DataFrame:
    """The ordered, cancelled and shipped branches in one join and one aggregation.

    Each recent order emits up to three (kind, day) events; measures of a kind are
    aggregated over its events only, and ``_has_<kind>`` marks the pairs it has.
    """
    recent = recent_orders(star, day)
    totals = order_totals(star, recent)
    kinds = (("ordered", "orderdate", F.lit(True)),
             ("cancelled", "cancelleddate", F.col("status") == "Cancelled"),
             ("shipped", "shippeddate", F.col("status") == "Shipped"))
    events = F.array(*[F.when(cond & _since(col, day),
                              F.struct(F.lit(kind).alias("kind"),
                                       cast_date(col).alias("summary_date")))
                       for kind, col, cond in kinds])
    exploded = (recent.join(totals, "order_key")
                .select("customer_key", "sale", "cost", "mrp", F.explode(events).alias("e"))
                .where(F.col("e").isNotNull())
                .select("customer_key", "sale", "cost", "mrp", "e.kind", "e.summary_date"))

    def of(kind: str, c: Column) -> Column:
        return F.when(F.col("kind") == kind, c)

    measures = [
        F.count(of("ordered", F.lit(1))).alias("order_count"),
        F.max(of("ordered", one())).alias("order_apd"),
        money_sum(of("ordered", F.col("sale"))).alias("ordered_amount"),
        money_sum(of("ordered", F.col("cost"))).alias("order_cost_amount"),
        money_sum(of("ordered", F.col("mrp"))).alias("order_mrp_amount"),
    ]
    for kind in ("cancelled", "shipped"):
        measures += [F.count(of(kind, F.lit(1))).alias(f"{kind}_order_count"),
                     money_sum(of(kind, F.col("sale"))).alias(f"{kind}_order_amount"),
                     F.max(of(kind, one())).alias(f"{kind}_order_apd")]
    flags = [F.max(of(kind, F.lit(1))).cast(T.ByteType()).alias(f"_has_{kind}")
             for kind, _, _ in kinds]
    return (exploded.groupBy("summary_date", "customer_key").agg(*measures, *flags)
            .withColumnRenamed("customer_key", star.customer_out))


def daily_customer_summary(star: SalesStar, day: dt.date, batch_no: int,
                           load_time: dt.datetime, stamp_day: dt.date | None = None
                           ) -> DataFrame:
    """All six customer branches in one row per (day, customer), stamped with the batch.

    A measure takes its own branch's value when that branch has the pair (NULL
    stays NULL) and 0 otherwise.  The three order branches share one pass over
    the recent orders and their line totals.
    """
    key = star.customer_out
    names = [name for name, _, _ in CUSTOMER_BRANCHES]
    own_of = {name: own for name, _, own in CUSTOMER_BRANCHES}
    order_kinds = ("ordered", "cancelled", "shipped")
    combined = _order_branches(star, day)
    shaped = [combined.select(
        "summary_date", key,
        *[(F.col(m) if m in combined.columns else F.lit(None)).cast(t).alias(m)
          for m, t in CUSTOMER_MEASURE_TYPES.items()],
        *[(F.col(f"_has_{b}") if b in order_kinds else F.lit(None)).cast(T.ByteType())
          .alias(f"_has_{b}") for b in names])]
    for name, fn, own in CUSTOMER_BRANCHES:
        if name in order_kinds:
            continue
        df = fn(star, day)
        shaped.append(df.select(
            "summary_date", key,
            *[(F.col(m) if m in own else F.lit(None)).cast(t).alias(m)
              for m, t in CUSTOMER_MEASURE_TYPES.items()],
            *[F.lit(1 if b == name else None).cast(T.ByteType()).alias(f"_has_{b}")
              for b in names]))
    stacked = reduce(DataFrame.unionByName, shaped)
    aggs = []
    for name in names:
        present = F.max(f"_has_{name}").isNotNull()
        for m in own_of[name]:
            aggs.append(F.when(present, F.sum(m))
                        .otherwise(F.lit(0)).cast(CUSTOMER_MEASURE_TYPES[m]).alias(m))
    return (stacked.groupBy("summary_date", key).agg(*aggs)
            .select("summary_date", key, *CUSTOMER_MEASURES,
                    *batch_stamps(batch_no, stamp_day or day, load_time)))


def _star_lines_orders(star: SalesStar, where: Column, day_col: str) -> DataFrame:
    o = star.orders.where(where).select("order_key", "customer_no",
                                        cast_date(day_col).alias("summary_date"))
    return priced_lines(star).join(o, "order_key")


def product_ordered(star: SalesStar, day: dt.date) -> DataFrame:
    return (_star_lines_orders(star, _since("orderdate", day), "orderdate")
            .groupBy("summary_date", "product_key")
            .agg(F.count_distinct("customer_no").alias("customer_apd"),
                 money_sum(F.col("sale")).alias("product_cost_amount"),
                 money_sum(F.col("mrp")).alias("product_mrp_amount"))
            .withColumnRenamed("product_key", star.product_out))


def product_cancelled(star: SalesStar, day: dt.date) -> DataFrame:
    where = (F.col("status") == "Cancelled") & _since("cancelleddate", day)
    return (_star_lines_orders(star, where, "cancelleddate")
            .groupBy("summary_date", "product_key")
            .agg(F.count_distinct("product_key").alias("cancelled_product_qty"),
                 money_sum(F.col("sale")).alias("cancelled_cost_amount"),
                 money_sum(F.col("mrp")).alias("cancelled_mrp_amount"),
                 one().alias("cancelled_order_apd"))
            .withColumnRenamed("product_key", star.product_out))


def daily_product_summary(star: SalesStar, day: dt.date, batch_no: int,
                          load_time: dt.datetime, stamp_day: dt.date | None = None
                          ) -> DataFrame:
    """Ordered and cancelled product measures folded with MAX over zero padding.

    A pair present in one branch keeps that branch's values; a pair in both
    takes the larger of each value and 0 (a NULL or negative total becomes 0).
    """
    key = star.product_out
    ordered = product_ordered(star, day)
    cancelled = product_cancelled(star, day)
    own_o = ("customer_apd", "product_cost_amount", "product_mrp_amount")
    own_c = ("cancelled_product_qty", "cancelled_cost_amount", "cancelled_mrp_amount",
             "cancelled_order_apd")
    stacked = _stack([("ordered", ordered, own_o), ("cancelled", cancelled, own_c)], key,
                     PRODUCT_MEASURE_TYPES, lambda _: F.lit(0))
    return (stacked.groupBy("summary_date", key)
            .agg(*[F.max(m).cast(PRODUCT_MEASURE_TYPES[m]).alias(m) for m in PRODUCT_MEASURES])
            .select("summary_date", key, *PRODUCT_MEASURES,
                    *batch_stamps(batch_no, stamp_day or day, load_time)))


def _flag(sum_col: str) -> Column:
    return F.when(F.sum(sum_col) > 0, 1).otherwise(0).cast(T.LongType())


MONTHLY_CUSTOMER_COLUMNS = (
    "order_count", "order_apd", "order_apm", "ordered_amount", "order_cost_amount",
    "order_mrp_amount", "cancelled_order_count", "cancelled_order_amount",
    "cancelled_order_apd", "cancelled_order_apm", "shipped_order_count",
    "shipped_order_amount", "shipped_order_apd", "shipped_order_apm", "payment_apd",
    "payment_apm", "payment_amount", "new_customer_apd", "new_customer_apm",
    "new_customer_paid_apd", "new_customer_paid_apm")

MONTHLY_PRODUCT_COLUMNS = (
    "customer_apd", "customer_apm", "product_cost_amount", "product_mrp_amount",
    "cancelled_product_qty", "cancelled_cost_amount", "cancelled_mrp_amount",
    "cancelled_order_apd", "cancelled_order_apm")


def monthly_from_daily(daily: DataFrame, key: str, columns: tuple[str, ...],
                       measure_types: dict[str, T.DataType], start_month: dt.date,
                       batch_no: int, batch_date: dt.date, load_time: dt.datetime) -> DataFrame:
    """Re-aggregate daily rows to calendar months from ``start_month`` on.

    ``*_apm`` columns flag a month whose daily ``*_apd`` sum is above 0.
    """
    aggs = []
    for c in columns:
        if c.endswith("_apm"):
            aggs.append(_flag(c[:-1] + "d").alias(c))
        else:
            aggs.append(F.sum(c).cast(measure_types[c]).alias(c))
    return (daily.where(F.col("summary_date") >= F.lit(start_month))
            .groupBy(month_start("summary_date").alias("start_of_the_month_date"), key)
            .agg(*aggs)
            .select("start_of_the_month_date", key, *columns,
                    *batch_stamps(batch_no, batch_date, load_time)))


def monthly_customer_summary(daily: DataFrame, key: str, start_month: dt.date,
                             batch_no: int, batch_date: dt.date,
                             load_time: dt.datetime) -> DataFrame:
    return monthly_from_daily(daily, key, MONTHLY_CUSTOMER_COLUMNS, CUSTOMER_MEASURE_TYPES,
                              start_month, batch_no, batch_date, load_time)


def monthly_product_summary(daily: DataFrame, key: str, start_month: dt.date,
                            batch_no: int, batch_date: dt.date,
                            load_time: dt.datetime) -> DataFrame:
    return monthly_from_daily(daily, key, MONTHLY_PRODUCT_COLUMNS, PRODUCT_MEASURE_TYPES,
                              start_month, batch_no, batch_date, load_time)
