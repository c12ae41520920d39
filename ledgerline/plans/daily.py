"""Daily and monthly summary jobs over the warehouse as of a batch day.

Each job reads the change records below ``source_dir``, takes the warehouse as
it stood at the end of the batch day and computes one summary.  Natural keys
(customernumber, productcode) stand in for the surrogate ids; the batch
pipeline runs the same operators over the loaded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import midnight
from ledgerline.functions.latest import current_as_of
from ledgerline.functions.materialize import materialize
from ledgerline.operators import summaries as S
from ledgerline.plans.asof import warehouse_as_of
from ledgerline.schemas import SPECS
from ledgerline.session import fresh_scratch_path
from ledgerline.sources.tables import batch_number_of, read_source

DEFAULT_DAY = dt.date(2024, 11, 15)


def _star(spark: SparkSession, source_dir: str, day: dt.date) -> S.SalesStar:
    """The star as of ``day``; nothing of it is computed before a summary asks for it."""
    return S.star_from_asof(warehouse_as_of(spark, source_dir, day))


def _recent_star(spark: SparkSession, source_dir: str, day: dt.date, since: dt.date,
                 all_orders: bool = False) -> S.SalesStar:
    """With only the orders active from ``since`` on, unless ``all_orders``, and their lines.

    The orders are computed once.  The change records of lines are cut to them before the
    current images are taken, so the lines of old orders are read but never shuffled by key.
    """
    warehouse = warehouse_as_of(spark, source_dir, day)
    star = S.star_from_asof(warehouse)
    if all_orders:
        star.orders = materialize(star.orders)
        recent = S.recent_orders(star, since)
    else:
        recent = star.orders = materialize(S.recent_orders(star, since))
    changes = read_source(spark, source_dir, "orderdetails")
    changes = changes.join(recent.select(F.col("order_key").alias("ordernumber")), "ordernumber",
                           "left_semi").select(changes.columns)
    warehouse.lines_current = current_as_of(changes, SPECS["orderdetails"].key, day)
    star.lines = S.star_from_asof(warehouse).lines
    return star


def summary_star(spark: SparkSession, source_dir: str, day: dt.date, since: dt.date) -> S.SalesStar:
    """The star as of ``day`` for both kinds of summary from ``since`` on; lines computed once."""
    star = _recent_star(spark, source_dir, day, since, all_orders=True)
    star.lines = materialize(star.lines)
    return star


def _product_summary(spark: SparkSession, source_dir: str, day: dt.date, since: dt.date,
                     batch_no: int, load_time: dt.datetime) -> DataFrame:
    star = _recent_star(spark, source_dir, day, since)
    star.lines = materialize(star.lines)   # both product measures read them
    return S.daily_product_summary(star, since, batch_no, load_time)


def _batch(spark, source_dir, day, batch_no, load_time):
    if batch_no is None:
        batch_no = batch_number_of(spark, source_dir, day)
    return batch_no, load_time or midnight(day)


def customer_ordered(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per customer and order day from ``day`` on: orders and their line amounts."""
    return S.customer_ordered(_recent_star(spark, source_dir, day, day), day)


def customer_cancelled(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per customer and cancellation day from ``day`` on: cancelled orders and amounts."""
    return S.customer_cancelled(_recent_star(spark, source_dir, day, day), day)


def customer_shipped(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per customer and ship day from ``day`` on: shipped orders and amounts."""
    return S.customer_shipped(_recent_star(spark, source_dir, day, day), day)


def customer_payments(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per customer and payment day from ``day`` on: payments received."""
    return S.customer_payments(_star(spark, source_dir, day), day)


def customer_new(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Customers flagged on the day they were created, from ``day`` on."""
    return S.customer_new(_star(spark, source_dir, day), day)


def customer_first_order(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Customers flagged on the day of their first order ever, when that is on or after ``day``."""
    return S.customer_first_order(_star(spark, source_dir, day), day)


def daily_customer_summary(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY,
                           batch_no: int | None = None,
                           load_time: dt.datetime | None = None) -> DataFrame:
    """All daily customer measures in one row per (day, customer), stamped with the batch."""
    batch_no, load_time = _batch(spark, source_dir, day, batch_no, load_time)
    star = _recent_star(spark, source_dir, day, day, all_orders=True)
    return S.daily_customer_summary(star, day, batch_no, load_time)


def product_ordered(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per product and order day from ``day`` on: ordering customers and line amounts."""
    return S.product_ordered(_recent_star(spark, source_dir, day, day), day)


def product_cancelled(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per product and cancellation day from ``day`` on: cancelled amounts."""
    return S.product_cancelled(_recent_star(spark, source_dir, day, day), day)


def daily_product_summary(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY,
                          batch_no: int | None = None,
                          load_time: dt.datetime | None = None) -> DataFrame:
    """Ordered and cancelled product measures folded into one row per (day, product)."""
    batch_no, load_time = _batch(spark, source_dir, day, batch_no, load_time)
    return _product_summary(spark, source_dir, day, day, batch_no, load_time)


def monthly_customer_summary(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY,
                             batch_no: int | None = None,
                             load_time: dt.datetime | None = None) -> DataFrame:
    """Monthly customer totals from ``day``'s month on, rebuilt from the daily rows."""
    batch_no, load_time = _batch(spark, source_dir, day, batch_no, load_time)
    month = day.replace(day=1)
    star = _recent_star(spark, source_dir, day, month, all_orders=True)
    daily = S.daily_customer_summary(star, month, batch_no, load_time)
    return S.monthly_customer_summary(daily, "customernumber", month, batch_no, day, load_time)


def monthly_product_summary(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY,
                            batch_no: int | None = None,
                            load_time: dt.datetime | None = None) -> DataFrame:
    """Monthly product totals from ``day``'s month on, rebuilt from the daily rows."""
    batch_no, load_time = _batch(spark, source_dir, day, batch_no, load_time)
    month = day.replace(day=1)
    daily = _product_summary(spark, source_dir, day, month, batch_no, load_time)
    return S.monthly_product_summary(daily, "productcode", month, batch_no, day, load_time)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order with its current lines totalled once: count, units and amount."""
    from ledgerline.functions.columns import SUM_MONEY, extended_amount
    from ledgerline.plans.asof import current_table
    orders = current_table(spark, source_dir, "orders", None)
    lines = current_table(spark, source_dir, "orderdetails", None)
    totals = (lines.groupBy("ordernumber")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum("quantityordered").alias("total_quantity"),
                   F.sum(extended_amount("quantityordered", "priceeach")).alias("order_amount")))
    return (orders.select("ordernumber", "customernumber", "status")
            .join(totals, "ordernumber", "left")
            .select("ordernumber", "customernumber", "status",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
                    F.coalesce("order_amount", F.lit(0)).cast(SUM_MONEY).alias("order_amount")))


def append_daily_summaries(spark: SparkSession, source_dir: str, root: str, day: dt.date,
                           read_day: dt.date, load_time: dt.datetime,
                           kinds: tuple[str, ...] = ("customer", "product")) -> None:
    """Add the daily summaries of batch day ``day`` to the tables below ``root``.

    For tables that keep every load: nothing stored is replaced, so a day that is loaded twice
    is there twice.  The source is read as of ``read_day``.
    """
    number = batch_number_of(spark, source_dir, day)
    star = summary_star(spark, source_dir, read_day, day)
    for kind in kinds:
        rows = {"customer": S.daily_customer_summary, "product": S.daily_product_summary}[kind](
            star, day, number, load_time)
        rows.write.mode("append").parquet(f"{root}/daily_{kind}_summary")


def daily_summary_append_mode(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2024, 10, 1),
                              read_day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The daily customer summary table after its batch was appended twice."""
    root = fresh_scratch_path(spark, "appended")
    for later in (0, 1):
        append_daily_summaries(spark, source_dir, root, day, read_day,
                               midnight(read_day + dt.timedelta(days=later)), ("customer",))
    return spark.read.parquet(f"{root}/daily_customer_summary")
