"""Sales over time: how every day's look at the warehouse changed what was known before.

Orders, lines, prices and customers arrive late and are corrected.  The jobs here follow each
order through its changes (see :mod:`ledgerline.operators.timeline`) instead of reading the
warehouse once per day that somebody looked at it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import SUM_MONEY, extended_amount, month_start
from ledgerline.operators.timeline import changes, clip, totals_over_time
from ledgerline.plans.restatement import ORDER_COLUMNS, YEAR_END, Versions
from ledgerline.sources.tables import read_source

PRICES = {"sale": "priceeach", "cost": "buyprice", "mrp": "msrp"}


def known(name: str) -> str:
    """Name of the number of values that are not null in the sum ``name``."""
    return f"{name}_known"


def with_known(amounts: dict[str, Column]) -> dict[str, Column]:
    """The amounts, and for each a 1 where it is not null."""
    return amounts | {known(n): F.when(c.isNotNull(), 1).otherwise(0) for n, c in amounts.items()}


def priced_lines(versions: Versions) -> DataFrame:
    """States of order lines whose product is loaded, with their sale, cost and list-price amounts."""
    products = clip(versions.of("products", "productline", "buyprice", "msrp")
                    .join(versions.first_seen("productlines"), "productline"), "present").select(
        "productcode", "buyprice", "msrp", F.col("since").alias("_since"), F.col("until").alias("_until"))
    lines = versions.of("orderdetails", "quantityordered", "priceeach").join(products, "productcode")
    return clip(lines, "_since", "_until").select(
        "ordernumber", "productcode", "since", "until",
        *[extended_amount("quantityordered", price).alias(name) for name, price in PRICES.items()])


def loaded_orders(versions: Versions) -> DataFrame:
    """States of orders whose customer is loaded."""
    return clip(versions.of("orders", *ORDER_COLUMNS)
                .join(versions.first_seen("customers"), "customernumber"), "present")


def order_states(versions: Versions, lines: DataFrame) -> DataFrame:
    """States of loaded orders that have lines, with the number and the amounts of these.

    An order and its lines change on different days.  Both kinds of change are put in one row
    per order and day, so no order is joined to its lines.
    """
    amounts = with_known({name: F.col(name) for name in PRICES}) | {"lines": F.lit(1)}
    orders = versions.of("orders", *ORDER_COLUMNS).select(
        "ordernumber", F.col("since").alias("day"), F.struct(*ORDER_COLUMNS).alias("_order"))
    both = changes(lines, ["ordernumber"], amounts).unionByName(orders, allowMissingColumns=True)
    by_day = both.groupBy("ordernumber", "day").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in amounts], F.max("_order").alias("_order"))
    so_far = Window.partitionBy("ordernumber").orderBy("day")
    states = by_day.select(
        "ordernumber", F.last("_order", ignorenulls=True).over(so_far).alias("_order"),
        *[F.sum(n).over(so_far).alias(n) for n in amounts],
        F.col("day").alias("since"), F.lead("day").over(so_far).alias("until"))
    states = states.where("lines > 0 AND _order IS NOT NULL").select("*", "_order.*").drop("_order")
    return clip(states.join(versions.first_seen("customers"), "customernumber"), "present")


def _month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from ``first``'s month on, up to ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    days = [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]
    return [d for d in days if d <= last]


def monthly_sales_as_reported(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """Each order month's sales as they were known at the end of every later month.

    ``revision`` is what changed since the month-end before: late orders, corrected lines and
    orders that moved to another month.
    """
    first = read_source(spark, source_dir, "orders").agg(F.min("update_timestamp").alias("t")).first()["t"]
    looks = _month_ends(min(first.date(), day) if first else day, day)
    if not looks:   # no month has ended yet
        looks = [day.replace(day=1) - dt.timedelta(days=1)]
    versions = Versions(spark, source_dir, looks[-1], looks=looks)
    sales = order_states(versions, priced_lines(versions)).where("orderdate IS NOT NULL")
    by_month = totals_over_time(
        sales.withColumn("order_month", month_start("orderdate")), ["order_month"],
        {"order_count": F.lit(1), "ordered_amount": F.col("sale"),
         "cancelled_amount": F.when(F.col("status") == "Cancelled", F.col("sale"))})
    last = F.coalesce(F.add_months(month_start("until"), -1), month_start(F.lit(looks[-1])))
    reported = by_month.where("order_count > 0").select(
        F.explode(F.transform(F.sequence(month_start("since"), last, F.expr("INTERVAL 1 MONTH")), F.last_day))
        .alias("report_day"),
        "order_month", F.col("order_count").cast("bigint").alias("order_count"),
        *[F.col(c).cast(SUM_MONEY).alias(c) for c in ("ordered_amount", "cancelled_amount")])
    before = Window.partitionBy("order_month").orderBy("report_day")
    follows = F.lag("report_day").over(before) == F.last_day(F.add_months(month_start("report_day"), -1))
    previous = F.when(follows, F.lag("ordered_amount").over(before)).otherwise(F.lit(0))
    return reported.withColumn("revision", (F.col("ordered_amount") - previous).cast(SUM_MONEY))
