"""Summaries as the batches stored them, and restating them from an earlier day.

A batch stores the summaries of its day over the warehouse as it stood then.  Rows that
arrive or are corrected later change nothing stored until a restatement recomputes the days
from some day on.

What every batch stored is computed in one pass.  Images become versions, valid from the
batch that first sees them to the one that sees the next.  Each order, payment and customer
is looked at once per day that it reports on, in the version valid at that day's batch, with
the lines and prices valid then.  The work grows with the changes, not with the batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import cast_date, midnight
from ledgerline.functions.latest import as_of, earliest_per_key
from ledgerline.functions.materialize import materialize
from ledgerline.operators import summaries as S
from ledgerline.operators.history import batch_days, images_by_batch
from ledgerline.operators.ranges import rewrite_from
from ledgerline.plans.daily import summary_star
from ledgerline.schemas import SPECS
from ledgerline.session import fresh_scratch_path
from ledgerline.sources.store import WarehouseStore, version_name
from ledgerline.sources.tables import batch_number_of, read_calendar, read_source

YEAR_END = dt.date(2024, 12, 31)
RESTATE_DAY = dt.date(2024, 10, 15)


class Versions:
    """The source tables' images as versions by the day of the batch that sees them.

    ``prepare`` changes the images of a table before they become versions.  Days after
    ``until`` are left out unless ``later_days``; the last batch then speaks for them.
    ``looks`` gives the days to look at the tables on, where these are not the batches.
    """

    def __init__(self, spark: SparkSession, source_dir: str, until: dt.date,
                 prepare: Callable[[DataFrame], DataFrame] = lambda images: images,
                 later_days: bool = False, looks: list[dt.date] | None = None):
        self.spark, self.source_dir, self.until = spark, source_dir, until
        self.prepare, self.later_days = prepare, later_days
        if looks is None:
            days = [r["etl_batch_date"] for r in read_calendar(spark, source_dir)
                    .where(F.col("etl_batch_date") <= F.lit(until)).collect()]
            # The last days belong to the warehouse as of ``until``, batch or not.
            looks = [*days, until]
        dates = sorted(set(looks))
        self.calendar = spark.createDataFrame(
            list(enumerate(dates, 1)), "etl_batch_no int, etl_batch_date date")
        self.first = dates[0]
        self.days = F.broadcast(batch_days(self.calendar, until).select(
            F.col("_day").alias("day"), F.col("etl_batch_date").alias("seen_by")))

    def of(self, table: str, *columns: str) -> DataFrame:
        """Versions with ``since`` and ``until`` (exclusive, null if current)."""
        key = SPECS[table].key
        following = F.lead("etl_batch_date").over(Window.partitionBy(*key).orderBy("etl_batch_date"))
        images = self.prepare(read_source(self.spark, self.source_dir, table))
        return images_by_batch(images, key, self.calendar, self.until).select(
            *key, *columns, F.col("etl_batch_date").alias("since"), following.alias("until"))

    def first_seen(self, table: str) -> DataFrame:
        (key,) = SPECS[table].key
        return self.of(table).groupBy(key).agg(F.min("since").alias("present"))

    def seen(self, rows: DataFrame) -> DataFrame:
        """Add ``seen_by``, the day of the batch that reports on ``day``."""
        if not self.later_days:
            return rows.join(self.days, "day")
        return (rows.join(self.days, "day", "left")
                .withColumn("seen_by", F.when(F.col("day") > F.lit(self.until), F.lit(self.until))
                            .otherwise(F.col("seen_by"))).where("seen_by IS NOT NULL"))

    def on_its_day(self, rows: DataFrame, *days: Column) -> DataFrame:
        """Each row once for every distinct day in ``days`` whose batch sees this version."""
        return self.seen(rows.withColumn("day", F.explode(F.array_compact(F.array_distinct(
            F.array(*days)))))).where(_valid())


def _valid() -> Column:
    return (F.greatest("since", "present") <= F.col("seen_by")) & (
        F.col("until").isNull() | (F.col("until") > F.col("seen_by")))


def _first_orders(orders: DataFrame, reported: DataFrame) -> DataFrame:
    """(customer_key, summary_date) of days that were a customer's first ones with an order.

    orders: all versions.  reported: versions on their own order day.  A day counts if no order
    of an earlier day was known to its batch.
    """
    day = cast_date("orderdate")
    by_order = orders.groupBy("ordernumber").agg(
        F.min("customer_key").alias("customer_key"), F.min(F.greatest("since", "present")).alias("since"),
        F.min(day).alias("ordered"), ((F.min(day) == F.max(day)) & (F.count(day) == F.count(F.lit(1)))
        & (F.min("customer_key") == F.max("customer_key"))).alias("settled"))
    candidates = reported.where(F.col("day") == day).select("customer_key", "day", "seen_by").distinct()
    # Orders that never change their day: the earliest known so far decides.
    known = by_order.where("settled").groupBy("customer_key", F.col("since").alias("seen_by")).agg(
        F.min("ordered").alias("ordered"))
    so_far = Window.partitionBy("customer_key").orderBy("seen_by").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = (candidates.unionByName(known, allowMissingColumns=True)
            .withColumn("earliest", F.min("ordered").over(so_far))
            .where(F.col("day").isNotNull() & (F.col("earliest").isNull() | (F.col("earliest") >= F.col("day")))))
    # The few orders that do are compared version by version.
    moving = (orders.join(by_order.where("settled IS NOT TRUE").select("ordernumber"), "ordernumber",
                          "left_semi")
              .select(F.col("customer_key").alias("_customer"), day.alias("_ordered"), "since", "until",
                      "present"))
    firsts = left.join(moving, (F.col("customer_key") == F.col("_customer")) & _valid()
                       & (F.col("_ordered") < F.col("day")), "left_anti")
    return firsts.select("customer_key", F.col("day").alias("summary_date")).distinct()


def star_by_day(versions: Versions, orders: DataFrame, lines: DataFrame, products: DataFrame,
                payments: DataFrame, customers: DataFrame) -> S.SalesStar:
    """A star whose every day looks as the batch that reports on it saw it.

    All but customers hold versions, which count from ``present`` on: orders and payments with
    their customer_key, lines and products by their source keys.  customers: customer_key,
    created, present.  Product keys of the star are (seen_by, productcode).
    """
    dates = {"orderdate": F.lit(True), "cancelleddate": F.col("status") == "Cancelled",
             "shippeddate": F.col("status") == "Shipped"}
    orders = materialize(orders)
    reported = materialize(
        versions.on_its_day(orders, *[F.when(c, cast_date(d)) for d, c in dates.items()]))
    key = F.struct("day", "ordernumber")
    lines = materialize(
        lines.join(reported.select("day", "ordernumber", "seen_by").distinct(), "ordernumber")
        .where(_valid())
        .select(key.alias("order_key"), F.struct("seen_by", "productcode").alias("product_key"),
                "quantityordered", "priceeach"))
    wanted = lines.select("product_key.*").distinct()
    created = versions.seen(customers.withColumn("day", cast_date("created"))).where("present <= seen_by")
    return S.SalesStar(
        orders=reported.select(
            key.alias("order_key"), "customer_key", F.col("customernumber").alias("customer_no"), "status",
            # The row speaks for one day only.
            *[F.when(cast_date(d) == F.col("day"), F.col(d)).alias(d) for d in dates]),
        lines=lines,
        products=wanted.join(products, "productcode").where(_valid())
        .select(F.struct("seen_by", "productcode").alias("product_key"), "buyprice", "msrp"),
        payments=versions.on_its_day(payments, cast_date("paymentdate"))
        .select("customer_key", "paymentdate", "amount"),
        customers=created.select("customer_key", "created"),
        customer_out="customernumber", product_out="productcode",
        first_orders=_first_orders(orders, reported))


ORDER_COLUMNS = ("customernumber", "status", "orderdate", "shippeddate", "cancelleddate")


def star_as_reported(spark: SparkSession, source_dir: str, until: dt.date
                     ) -> tuple[S.SalesStar, dt.date]:
    """The star by day over natural keys (see :func:`star_by_day`), and its first day."""
    versions = Versions(spark, source_dir, until)
    customers = versions.first_seen("customers")
    owner = F.col("customernumber").alias("customer_key")
    created = earliest_per_key(as_of(read_source(spark, source_dir, "customers"), until),
                               ["customernumber"])
    return star_by_day(
        versions,
        orders=versions.of("orders", *ORDER_COLUMNS).join(customers, "customernumber").select("*", owner),
        lines=versions.of("orderdetails", "quantityordered", "priceeach").withColumn("present", F.col("since")),
        products=versions.of("products", "productline", "buyprice", "msrp")
        .join(versions.first_seen("productlines"), "productline"),
        payments=versions.of("payments", "customernumber", "paymentdate", "amount")
        .join(customers, "customernumber").select("*", owner),
        customers=created.join(customers, "customernumber").select(
            owner, F.col("create_timestamp").alias("created"), "present")), versions.first


@dataclass(frozen=True)
class _Kind:
    name: str                     # of the summary tables, after daily_ and monthly_
    key: str
    key_type: T.DataType
    measures: dict[str, T.DataType]
    monthly_columns: tuple[str, ...]

    def schema(self, date_col: str) -> T.StructType:
        columns = self.measures if date_col == "summary_date" else self.monthly_columns
        return T.StructType(
            [T.StructField(date_col, T.DateType()), T.StructField(self.key, self.key_type)]
            + [T.StructField(c, self.measures.get(c, T.LongType())) for c in columns]
            + [T.StructField("dw_create_timestamp", T.TimestampNTZType()),
               T.StructField("etl_batch_no", T.IntegerType()), T.StructField("etl_batch_date", T.DateType())])


KINDS = (_Kind("customer_summary", "customernumber", T.LongType(), S.CUSTOMER_MEASURE_TYPES,
               S.MONTHLY_CUSTOMER_COLUMNS),
         _Kind("product_summary", "productcode", T.StringType(), S.PRODUCT_MEASURE_TYPES,
               S.MONTHLY_PRODUCT_COLUMNS))
DATE_COLUMNS = {"daily": "summary_date", "monthly": "start_of_the_month_date"}


def store_summaries(store: WarehouseStore, daily: dict[str, DataFrame], start: dt.date,
                    batch_no: int, batch_day: dt.date, version: str) -> None:
    """Replace the stored daily rows from ``start`` on and rebuild the months from its month on.

    ``daily``: the new daily rows by kind of summary.  All four tables change in one commit.
    """
    month = start.replace(day=1)
    for kind in KINDS:
        table = f"daily_{kind.name}"
        rewrite_from(store, table, kind.schema("summary_date"), daily[kind.name], "summary_date", start,
                     version)
        months = [p for p in store.parts(table, version) if p >= month.year * 100 + month.month]
        stored = store.read(table, kind.schema("summary_date"), version, months)
        monthly = S.monthly_from_daily(stored, kind.key, kind.monthly_columns, kind.measures, month,
                                       batch_no, batch_day, midnight(batch_day))
        rewrite_from(store, f"monthly_{kind.name}", kind.schema("start_of_the_month_date"), monthly,
                     "start_of_the_month_date", month, version)
    store.commit(version)


def _totals(store: WarehouseStore, value: str) -> DataFrame:
    """Per stored table, period and measure, the sum over all rows."""
    out = None
    for kind in KINDS:
        for span, date_col in DATE_COLUMNS.items():
            schema = kind.schema(date_col)
            columns = schema.fieldNames()[2:-3]
            sums = store.read(f"{span}_{kind.name}", schema).groupBy(F.col(date_col).alias("period_start")).agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)").alias(c) for c in columns])
            rows = sums.unpivot(["period_start"], columns, "measure", value).select(
                F.lit(f"{span}_{kind.name}").alias("table_name"), "period_start", "measure", value)
            out = rows if out is None else out.unionByName(rows)
    return out


def restate(store: WarehouseStore, spark: SparkSession, source_dir: str, restate_day: dt.date,
            day: dt.date) -> None:
    """Recompute the summaries of ``restate_day`` to ``day`` over the warehouse as of ``day``."""
    number = batch_number_of(spark, source_dir, day)
    star = summary_star(spark, source_dir, day, restate_day)
    fresh = {"customer_summary": S.daily_customer_summary(star, restate_day, number, midnight(day),
                                                          stamp_day=day),
             "product_summary": S.daily_product_summary(star, restate_day, number, midnight(day),
                                                        stamp_day=day)}
    fresh = {name: rows.where(F.col("summary_date") <= F.lit(day)) for name, rows in fresh.items()}
    store_summaries(store, fresh, restate_day, number, day, version_name(number, uuid.uuid4().hex[:12]))


def store_as_reported(store: WarehouseStore, spark: SparkSession, source_dir: str, day: dt.date) -> None:
    """Store all summaries from the first batch's day to ``day`` as their batches saw them."""
    star, first = star_as_reported(spark, source_dir, day)
    products = S.daily_product_summary(star, first, 0, midnight(day), stamp_day=day)
    daily = {"customer_summary": S.daily_customer_summary(star, first, 0, midnight(day), stamp_day=day),
             "product_summary": products.withColumn("productcode", F.col("productcode.productcode"))}
    store_summaries(store, daily, first, 0, day, version_name(0, "reported"))


def restate_warehouse(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END,
                      restate_day: dt.date = RESTATE_DAY) -> DataFrame:
    """What a restatement from ``restate_day`` changes in the stored summaries.

    One row per summary table, period and measure: the measure's sum before and after.
    """
    store = WarehouseStore(spark, fresh_scratch_path(spark, "summaries"))
    store_as_reported(store, spark, source_dir, day)
    before = materialize(_totals(store, "value_before"))
    restate(store, spark, source_dir, restate_day, day)
    none = F.lit(0).cast("decimal(38,8)")
    return (before.join(_totals(store, "value_after"), ["table_name", "period_start", "measure"], "full")
            .select("table_name", "period_start", "measure",
                    F.coalesce("value_before", none).alias("value_before"),
                    F.coalesce("value_after", none).alias("value_after")))
