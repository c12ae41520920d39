"""History jobs: dated versions of credit limits and list prices.

``customer_history`` and ``product_history`` give the table the warehouse job
leaves after every calendar batch up to a day, computed in one pass (see
:func:`ledgerline.operators.history.history_over_batches`).  The backfills
rebuild a history by calendar day from every recorded image.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.history import (backfill_by_day, batch_of_images,
                                          history_over_batches, images_by_batch)
from ledgerline.sources.tables import read_calendar, read_source

DEFAULT_DAY = dt.date(2024, 11, 15)
YEAR_END = dt.date(2024, 12, 31)


def customer_history(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Credit-limit versions per customer after every batch up to ``day``."""
    return history_over_batches(read_source(spark, source_dir, "customers"), "customernumber",
                                "creditlimit", read_calendar(spark, source_dir), day)


def product_history(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """List-price versions per loaded product after every batch up to ``day``.

    A product loads in the first batch in which its current product line exactly matches a
    line present by then, and stays loaded whatever its line becomes.  Its history starts there.
    """
    calendar = read_calendar(spark, source_dir)
    products = read_source(spark, source_dir, "products")
    lines = read_source(spark, source_dir, "productlines")
    line_first = (batch_of_images(lines, calendar, day)
                  .groupBy("productline").agg(F.min("etl_batch_no").alias("_line_batch")))
    # The image a batch sees stays current until the batch that sees the next one.
    seen = images_by_batch(products, "productcode", calendar, day).select(
        "productcode", "productline", "etl_batch_no", F.lead("etl_batch_no").over(
            Window.partitionBy("productcode").orderBy("etl_batch_no")).alias("_until"))
    loads = (seen.join(line_first, "productline")
             .withColumn("_load", F.greatest("etl_batch_no", "_line_batch"))
             .where(F.col("_until").isNull() | (F.col("_load") < F.col("_until")))
             .groupBy("productcode").agg(F.min("_load").alias("load_batch")))
    return history_over_batches(products, "productcode", "msrp", calendar, day, loads=loads)


def backfill_customer_history(spark: SparkSession, source_dir: str,
                              until: dt.date = YEAR_END) -> DataFrame:
    """Every customer's credit-limit versions by day, from all its recorded images."""
    return backfill_by_day(read_source(spark, source_dir, "customers"), "customernumber",
                           "creditlimit", until)


def backfill_product_history(spark: SparkSession, source_dir: str,
                             until: dt.date = YEAR_END) -> DataFrame:
    """Every product's list-price versions by day, whatever its product line."""
    return backfill_by_day(read_source(spark, source_dir, "products"), "productcode", "msrp",
                           until)
