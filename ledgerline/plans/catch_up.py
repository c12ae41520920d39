"""Filling an empty warehouse with many batches at once.

The tables are those that running the batches one after the other leaves, but each is
derived in one pass over the change records, so the work grows with the changes and not with
the number of batches.  A row loads in the first batch in which its current version finds its
parents; ids are given by that batch and the key; a row carries the stamps of the last batch
that staged it.  No files are landed and no staging tables are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import cast_date, empty_as_null
from ledgerline.functions.materialize import materialize
from ledgerline.operators import summaries as S
from ledgerline.operators.history import history_over_batches
from ledgerline.operators.keys import max_id, rank_by_key
from ledgerline.plans.restatement import ORDER_COLUMNS, Versions, star_by_day
from ledgerline.schemas import LOAD_ORDER, SPECS
from ledgerline.sources.staging import clean_text
from ledgerline.sources.tables import read_calendar, read_source


def _as_staged(images: DataFrame) -> DataFrame:
    """Text as the staging load leaves it."""
    texts = [f.name for f in images.schema if isinstance(f.dataType, T.StringType)]
    return empty_as_null(images.withColumns({c: clean_text(F.col(c)) for c in texts}))


class CatchUp:
    """The warehouse after every calendar batch through ``last``, by table."""

    def __init__(self, spark: SparkSession, source_dir: str, last: dt.date):
        self.spark, self.source_dir, self.last = spark, source_dir, last
        self.versions = Versions(spark, source_dir, last, _as_staged, later_days=True)
        self.calendar = read_calendar(spark, source_dir).where(F.col("etl_batch_date") <= F.lit(last))
        by_day = Window.orderBy("etl_batch_date")   # one row per batch
        self.batches = F.broadcast(materialize(self.calendar.select(
            "etl_batch_no", "etl_batch_date", F.lead("etl_batch_date").over(by_day).alias("next_date"),
            F.date_add(F.lag("etl_batch_date").over(by_day), 1).alias("first_day"))))
        self.tables: dict[str, DataFrame] = {}    # with ``present``, the day of the loading batch
        self.held: dict[str, DataFrame] = {}
        self.rows: dict[str, DataFrame] = {}      # all versions, loaded or not
        for table in LOAD_ORDER:
            self._load(table)

    def _stamped(self, df: DataFrame, day: Column, time_col: str) -> DataFrame:
        """Add the stamps of the batch on ``day``."""
        return (df.withColumn("_day", day).join(self.batches.select(
            F.col("etl_batch_date").alias("_day"), "etl_batch_no"), "_day")
            .withColumns({time_col: F.col("_day").cast(T.TimestampNTZType()), "etl_batch_date": F.col("_day")})
            .drop("_day"))

    def _load(self, table: str) -> None:
        spec, key = SPECS[table], list(SPECS[table].key)
        rows = self.rows[table] = materialize(
            self.versions.of(table, *[c for c in spec.columns if c not in key]))
        fits, taken = rows.withColumn("present", F.col("since")), []
        for parent in spec.parents:
            columns = [F.col(pc).alias(cc) for pc, cc in zip(parent.parent_cols, parent.child_cols)]
            columns += [F.col(pc).alias(cc) for pc, cc in parent.take]
            taken += [cc for _, cc in parent.take]
            fits = (fits.join(self.tables[parent.table].select(*columns, F.col("present").alias("_parent")),
                              list(parent.child_cols))
                    .withColumn("present", F.greatest("present", "_parent")).drop("_parent"))
        first = F.struct("present", F.col("create_timestamp").alias("_created"), *taken,
                         *[F.expr(e).alias(c) for c, e in spec.on_insert])
        loaded = (fits.where(F.col("until").isNull() | (F.col("present") < F.col("until")))
                  .groupBy(*key).agg(F.min(first).alias("_first")).select(*key, "_first.*"))
        current = rows.where("until IS NULL")
        self.held[table] = current.join(loaded.select(*key), key, "left_anti").select(*spec.columns)
        if spec.surrogate:
            loaded = rank_by_key(loaded.withColumn("_order", F.struct("present", *key)), "_order",
                                 spec.surrogate).drop("_order")
        # What changed on a batch's own day is staged by the next batch again.
        staged = current.join(self.batches.select(F.col("etl_batch_date").alias("since"), "next_date"), "since")
        again = F.when(cast_date("update_timestamp") >= F.col("since"), F.col("next_date"))
        out = self._stamped(staged.join(loaded, key), F.greatest("present", F.coalesce(again, "since")),
                            "dw_update_timestamp").drop("create_timestamp")
        out = out.withColumnRenamed("_created", "create_timestamp")
        if table == "employees":
            out = self._with_managers(out, rows)
        self.tables[table] = materialize(out.select(
            "present", *[F.col(c).alias(spec.wname(c)) for c in out.columns
                         if spec.wname(c) in spec.warehouse_columns]))

    def _with_managers(self, employees: DataFrame, versions: DataFrame) -> DataFrame:
        """Add the id of the last manager named that was an employee by then."""
        own = employees.select("employeenumber", F.col("present").alias("_own"))
        named = (versions.select("employeenumber", "reportsto", "since", "until").join(own, "employeenumber")
                 .join(employees.select(F.col("employeenumber").alias("reportsto"),
                                        F.col("dw_employee_id").alias("_id"), "present"), "reportsto")
                 .where(F.col("until").isNull() | (F.col("until") > F.greatest("_own", "present")))
                 .groupBy("employeenumber").agg(F.max_by("_id", "since").alias("dw_reporting_employee_id")))
        return employees.join(named, "employeenumber", "left")

    def history(self, table: str, id_col: str, tracked: str) -> DataFrame:
        (key,) = SPECS[table].key
        ids = self.tables[table].select(F.col(SPECS[table].wname(key)).alias(key), id_col, "present")
        loads = ids.join(self.batches.select(F.col("etl_batch_date").alias("present"),
                                             F.col("etl_batch_no").alias("load_batch")), "present")
        versions = history_over_batches(_as_staged(read_source(self.spark, self.source_dir, table)), key,
                                        tracked, self.calendar, self.last, loads.select(key, "load_batch"))
        return versions.join(ids.select(key, id_col), key)

    def daily_summaries(self) -> dict[str, DataFrame]:
        """Daily customer and product rows, each stamped with the batch that reported its day."""
        v = self.versions

        def versions(table: str, *columns: str) -> DataFrame:
            return self.rows[table].select(*SPECS[table].key, *columns, "since", "until")

        owner = {t: self.tables[t].select(F.col(SPECS[t].warehouse_key[0]).alias(SPECS[t].key[0]), "present",
                                          F.col("dw_customer_id").alias("customer_key"))
                 for t in ("orders", "payments")}
        lines = self.tables["orderdetails"].select(F.col("src_ordernumber").alias("ordernumber"),
                                                   F.col("src_productcode").alias("productcode"), "present")
        products = self.tables["products"].select(F.col("src_productcode").alias("productcode"),
                                                  "dw_product_id", "present")
        star = star_by_day(
            v, orders=versions("orders", *ORDER_COLUMNS).join(owner["orders"], "ordernumber"),
            lines=versions("orderdetails", "quantityordered", "priceeach").join(lines, ["ordernumber", "productcode"]),
            products=versions("products", "buyprice", "msrp").join(products, "productcode"),
            payments=versions("payments", "paymentdate", "amount").join(owner["payments"], "checknumber"),
            customers=self.tables["customers"].select(F.col("dw_customer_id").alias("customer_key"),
                                                      F.col("src_create_timestamp").alias("created"), "present"))
        star.customer_out = "dw_customer_id"
        when = dt.datetime.combine(self.last, dt.time())
        customer = S.daily_customer_summary(star, v.first, 0, when)
        product = (S.daily_product_summary(star, v.first, 0, when)
                   .withColumn("productcode", F.col("productcode.productcode"))
                   .join(products.select("productcode", "dw_product_id"), "productcode"))
        out = {}
        for name, df in (("customer", customer), ("product", product)):
            seen = v.seen(df.drop("dw_create_timestamp", "etl_batch_no", "etl_batch_date")
                          .withColumn("day", F.col("summary_date")))
            out[name] = materialize(self._stamped(seen, F.col("seen_by"), "dw_create_timestamp"))
        return out

    def monthly_summary(self, daily: DataFrame, key: str, columns: tuple[str, ...],
                        measures: dict[str, T.DataType]) -> DataFrame:
        """Months as the last batch left them that reported a first day in or before them."""
        rows = S.monthly_from_daily(daily, key, columns, measures, self.versions.first.replace(day=1), 0,
                                    self.last, dt.datetime.combine(self.last, dt.time()))
        last_of = (self.batches.select("etl_batch_date", F.coalesce("first_day", "etl_batch_date").alias("f"))
                   .groupBy(F.trunc("f", "month").alias("month")).agg(F.max("etl_batch_date").alias("by")))
        months = F.broadcast(last_of)
        found = (rows.drop("dw_create_timestamp", "etl_batch_no", "etl_batch_date")
                 .join(months, F.col("start_of_the_month_date") == F.col("month"), "left"))
        return self._stamped(found, F.coalesce("by", F.lit(self.last)), "dw_create_timestamp")

    def largest_id(self, table: str) -> int:
        return max_id(self.tables[table], SPECS[table].surrogate)
