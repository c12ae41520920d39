"""The three change streams the warehouse keeps current."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerline.schemas import SOURCE_SCHEMAS
from ledgerline.streaming.current import DailyTotals, KeyedStream

ORDERS_CURRENT = KeyedStream("orders", SOURCE_SCHEMAS["orders"], ("ordernumber",))

PAYMENTS_DAILY = KeyedStream(
    "payments", SOURCE_SCHEMAS["payments"], ("checknumber",),
    totals=(DailyTotals("payments_daily", "pay_day", "CAST(paymentdate AS DATE)",
                        ("customernumber",), "payments",
                        (("payment_amount", "amount", T.DecimalType(38, 8)),)),))

PRODUCT_UNITS_DAILY = KeyedStream(
    "orderdetails", SOURCE_SCHEMAS["orderdetails"], ("ordernumber", "productcode"),
    totals=(DailyTotals("product_units_daily", "entry_day", "CAST(create_timestamp AS DATE)",
                        ("productcode",), "lines",
                        (("units", "CAST(quantityordered AS BIGINT)", T.LongType()),)),))
