"""Sharing scarce stock among the orders that wait for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import cast_date
from ledgerline.functions.materialize import materialize
from ledgerline.plans.asof import warehouse_as_of

YEAR_END = dt.date(2024, 12, 31)
OPEN_STATUSES = ("In Process", "On Hold")
ORDERS_PER_BLOCK = 10_000


def share_stock(lines: DataFrame, orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """Give each product's stock to its lines, earliest required day first, then by order.

    ``lines`` holds one row per order and product: ``ordernumber``, ``productcode``,
    ``required_day`` (NULL comes last), ``quantityordered`` and the product's ``stock``.  NULL or
    negative quantities and stocks count as nothing.

    A best seller's lines never meet in one task.  They are totalled by day and block of order
    numbers, which keeps the order of service; a running total over these few rows tells what is
    left for each block, and only the lines inside a block are put in order.
    """
    block = F.floor(F.col("ordernumber") / F.lit(orders_per_block)).cast("bigint")
    lines = materialize(lines.withColumn("_block", block))
    wanted = F.greatest(F.coalesce("quantityordered", F.lit(0)), F.lit(0)).cast("bigint")
    stock = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)).cast("bigint")

    earlier = Window.unboundedPreceding, -1
    by_day = (Window.partitionBy("productcode")
              .orderBy(F.col("required_day").asc_nulls_last(), "_block").rowsBetween(*earlier))
    blocks = (lines.groupBy("productcode", "required_day", "_block")
              .agg(F.sum(wanted).alias("_wanted"))
              .select(F.col("productcode").alias("_product"), F.col("required_day").alias("_day"),
                      F.col("_block").alias("_number"),
                      F.coalesce(F.sum("_wanted").over(by_day), F.lit(0)).alias("_before")))
    in_block = (Window.partitionBy("productcode", "required_day", "_block")
                .orderBy("ordernumber").rowsBetween(*earlier))
    taken = F.col("_before") + F.coalesce(F.sum(wanted).over(in_block), F.lit(0))
    allocated = F.least(wanted, F.greatest(stock - taken, F.lit(0)))
    short = F.col("short_quantity") > 0
    return (lines.join(blocks, (F.col("productcode") == F.col("_product"))
                       & F.col("required_day").eqNullSafe(F.col("_day"))
                       & (F.col("_block") == F.col("_number")))
            .withColumn("allocated_quantity", allocated)
            .withColumn("short_quantity", wanted - F.col("allocated_quantity"))
            .select("ordernumber", "productcode", "required_day", "quantityordered",
                    "allocated_quantity", "short_quantity",
                    (~F.max(short).over(Window.partitionBy("ordernumber"))).alias("order_ready")))


def allocate_stock_to_open_orders(spark: SparkSession, source_dir: str,
                                  day: dt.date = YEAR_END) -> DataFrame:
    """Which open orders can ship from stock as of ``day``, and what the others lack."""
    wh = warehouse_as_of(spark, source_dir, day)
    orders = (wh.orders.where(F.col("status").isin(*OPEN_STATUSES))
              .select("ordernumber", cast_date("requireddate").alias("required_day")))
    products = wh.products.select("productcode", F.col("quantityinstock").alias("stock"))
    return share_stock(wh.lines_current.select("ordernumber", "productcode", "quantityordered")
                       .join(orders, "ordernumber").join(products, "productcode"))
