"""How many different customers order: per product and for all products, over any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start
from ledgerline.operators.distinct import distinct_sets, set_size, union_sets
from ledgerline.plans.analytics import YEAR_END, sales_star_lines
from ledgerline.session import fresh_scratch_path

PERIODS = ("month", "quarter", "year")


def store_daily_customers(lines: DataFrame, path: str) -> None:
    """Store the customers of each day and product as sets, in one folder per month.

    lines: order_day, productcode, customernumber.  Rows without a product hold the customers of
    all products of the day.  Months that ``lines`` lacks stay as they are.
    """
    products = distinct_sets(lines.where("order_day IS NOT NULL"), ["order_day", "productcode"], "customernumber")
    every = union_sets(products, ["order_day"]).withColumn("productcode", F.lit(None).cast("string"))
    (products.unionByName(every).withColumn("order_month", month_start("order_day"))
     .repartition("order_month", F.pmod(F.xxhash64("productcode", "bucket"), F.lit(16)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path))


def count_customers(daily: DataFrame) -> DataFrame:
    """Customers per month, quarter and year from stored daily sets, exactly.

    ``customer_days`` adds up the daily counts, so a customer counts on every day it orders.
    Days are united to months first; the longer periods are made of these.
    """
    months = union_sets(daily, ["order_month", "productcode"], customer_days=set_size())
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("order_month", p).alias("period_start"))
                                  for p in PERIODS]))
    sets = union_sets(months.withColumn("_period", periods).select("*", "_period.*"),
                      ["period_type", "period_start", "productcode"], customer_days=F.col("customer_days"))
    return sets.groupBy("period_type", "period_start", "productcode").agg(
        F.sum(set_size()).alias("customers"), F.sum("customer_days").alias("customer_days"))


def distinct_customers_by_period(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """Different customers per product and period, and for all products together (productcode null)."""
    path = fresh_scratch_path(spark, "daily_customers")
    store_daily_customers(sales_star_lines(spark, source_dir, day), path)
    return count_customers(spark.read.parquet(path))
