"""The warehouse as it stands at the end of a day, read straight from the change records.

Every table holds, per key, its latest image recorded before the end of the
day.  Children keep only rows whose parents exist, as the warehouse load rules
require: products need their product line (exact text), orders and payments
their customer, and order lines both their order and their product.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.latest import as_of, current_as_of, earliest_per_key
from ledgerline.schemas import SPECS
from ledgerline.sources.tables import read_source


def current_table(spark: SparkSession, source_dir: str, table: str,
                  day: dt.date | None) -> DataFrame:
    """Per key of ``table``, its latest image before the end of ``day`` (None: all time)."""
    return current_as_of(read_source(spark, source_dir, table), SPECS[table].key, day)


@dataclass
class AsOfWarehouse:
    day: dt.date | None
    offices: DataFrame
    employees: DataFrame
    customers: DataFrame
    productlines: DataFrame
    products: DataFrame
    orders: DataFrame
    orderdetails: DataFrame
    payments: DataFrame
    customer_created: DataFrame   # customernumber, created: create time of the first image
    # Current lines before the parent filters.  Jobs that inner-join lines to kept
    # orders and products anyway use these, so the lines are shuffled only once.
    lines_current: DataFrame | None = None


def warehouse_as_of(spark: SparkSession, source_dir: str, day: dt.date | None) -> AsOfWarehouse:
    cur = {t: current_table(spark, source_dir, t, day) for t in SPECS}
    customers = cur["customers"]
    productlines = cur["productlines"]
    products = cur["products"].join(productlines.select("productline"), "productline",
                                    "left_semi")
    orders = cur["orders"].join(customers.select("customernumber"), "customernumber",
                                "left_semi")
    lines = (cur["orderdetails"]
             .join(orders.select("ordernumber"), "ordernumber", "left_semi")
             .join(products.select("productcode"), "productcode", "left_semi"))
    payments = cur["payments"].join(customers.select("customernumber"), "customernumber",
                                    "left_semi")
    created = (earliest_per_key(as_of(read_source(spark, source_dir, "customers"), day),
                                ["customernumber"])
               .select("customernumber", F.col("create_timestamp").alias("created")))
    return AsOfWarehouse(day=day, offices=cur["offices"], employees=cur["employees"],
                         customers=customers, productlines=productlines,
                         products=products.select(*cur["products"].columns),
                         orders=orders.select(*cur["orders"].columns),
                         orderdetails=lines.select(*cur["orderdetails"].columns),
                         payments=payments.select(*cur["payments"].columns),
                         customer_created=created, lines_current=cur["orderdetails"])
