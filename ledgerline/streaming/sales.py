"""Sales per order day, kept up to date from two streams: order changes and line changes.

Both streams feed one query, so a micro-batch holds rows of both and its progress is saved in
one checkpoint.  An order's lines may arrive long before or after the order itself: current
orders and current lines are both stored by range of order numbers, and each micro-batch merges
its rows into just the ranges it touches.  What these orders counted for before the
batch is taken off the daily totals and what they count for now is added, so an order that
changes its day or status moves its whole amount, and only days that changed are written.

A micro-batch reads committed state only and becomes visible with one commit marker.  Redoing
one after a stop therefore gives the same rows, and one that had been committed is skipped.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import SUM_MONEY, cast_date, extended_amount
from ledgerline.schemas import SOURCE_SCHEMAS, SPECS
from ledgerline.sources.store import WarehouseStore
from ledgerline.streaming.merge import merge_rows, read_merged

STREAMS = ("orders", "orderdetails")
ORDERS_PER_PART = 100_000
DAILY_SALES = T.StructType([
    T.StructField("order_day", T.DateType()), T.StructField("order_count", T.LongType()),
    T.StructField("ordered_amount", SUM_MONEY), T.StructField("cancelled_amount", SUM_MONEY)])
MEASURES = DAILY_SALES.fieldNames()[1:]


def _moved(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each changed order counted for before, taken off its day, and what it counts for now."""
    def amount(image: str) -> Column:
        return extended_amount(f"{image}quantityordered", f"{image}priceeach")

    # A line that did not change was the same before.
    existed = ~F.col("_changed") | F.col("_before").isNotNull()
    by_order = lines.groupBy("ordernumber").agg(
        F.bool_or("_changed").alias("_lines_changed"), F.coalesce(F.sum(amount("")), F.lit(0)).alias("_amount_now"),
        F.bool_or(existed).alias("_had_lines"),
        F.coalesce(F.sum(F.when(F.col("_changed"), amount("_before.")).otherwise(amount(""))), F.lit(0))
        .alias("_amount_before"))

    def counted(order: Column, day: Column, status: Column, amount_col: str, sign: int) -> Column:
        amount = (F.col(amount_col) * F.lit(sign)).cast(SUM_MONEY)
        return F.when(order & day.isNotNull(), F.struct(
            cast_date(day).alias("order_day"), F.lit(sign).cast("bigint").alias("order_count"),
            amount.alias("ordered_amount"),
            F.when(status == "Cancelled", amount).otherwise(F.lit(0)).cast(SUM_MONEY).alias("cancelled_amount")))

    def was(column: str) -> Column:
        return F.when(F.col("_changed"), F.col(f"_before.{column}")).otherwise(F.col(column))

    both = F.array_compact(F.array(
        counted(F.col("_had_lines"), was("orderdate"), was("status"), "_amount_before", -1),
        counted(F.lit(True), F.col("orderdate"), F.col("status"), "_amount_now", 1)))
    return (orders.join(by_order, "ordernumber").where(F.col("_changed") | F.col("_lines_changed"))
            .select(F.explode(both).alias("_counted")).select("_counted.*"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_day").agg(
        *[F.sum(m).cast(DAILY_SALES[m].dataType).alias(m) for m in MEASURES])


def apply_micro_batch(store: WarehouseStore, rows: DataFrame, batch_id: int, run: str) -> None:
    """Merge change rows of both tables (columns ``orders`` and ``orderdetails``, one of them
    NULL) into the stored rows and the daily totals."""
    version = f"daily_sales-{run}-{batch_id:08d}"
    if version in store.committed():
        return                                   # a replay of a committed micro-batch
    part = F.floor(F.col("ordernumber") / F.lit(ORDERS_PER_PART)).cast("int")
    new = {t: rows.where(F.col(t).isNotNull()).select(f"{t}.*").where("ordernumber IS NOT NULL") for t in STREAMS}
    touched = {t: [r[0] for r in new[t].select(part).distinct().collect()] for t in STREAMS}
    around = sorted(set().union(*touched.values()))
    for t in STREAMS:
        if touched[t]:
            merge_rows(store, t, SOURCE_SCHEMAS[t], SPECS[t].key, new[t], part, touched[t], version)
    merged = [read_merged(store, t, SOURCE_SCHEMAS[t], SPECS[t].key, around, version) for t in STREAMS]
    delta = _summed(_moved(*merged)).where(" OR ".join(f"{m} <> 0" for m in MEASURES)).persist()
    try:
        month = F.year("order_day") * 100 + F.month("order_day")
        months = [r[0] for r in delta.select(month).distinct().collect()]
        totals = store.read("daily_sales", DAILY_SALES, parts=months)
        store.write_parts("daily_sales",
                          _summed(totals.unionByName(delta)).where(F.col("order_count") != 0),
                          month, months, version)
    finally:
        delta.unpersist()
    store.commit(version)


def start(spark: SparkSession, source_dirs: dict[str, str], store_root: str, checkpoint: str,
          files_per_batch: int = 1, available_now: bool = True):
    """Start the query over Parquet files arriving in the folders of both tables."""
    store = WarehouseStore(spark, store_root)

    def changes(table: str) -> DataFrame:
        rows = (spark.readStream.schema(SOURCE_SCHEMAS[table])
                .option("maxFilesPerTrigger", files_per_batch).parquet(source_dirs[table]))
        return rows.select(*[
            (F.struct(*SOURCE_SCHEMAS[t].fieldNames()) if t == table
             else F.lit(None).cast(SOURCE_SCHEMAS[t])).alias(t) for t in STREAMS])

    started, run = threading.Event(), []

    def merge(rows: DataFrame, batch_id: int) -> None:
        started.wait()
        rows = rows.persist()
        try:
            apply_micro_batch(store, rows, batch_id, run[0])
        finally:
            rows.unpersist()

    writer = (changes("orders").unionByName(changes("orderdetails")).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    run.append(query.id)   # kept in the checkpoint, so the same after a restart
    started.set()
    return query


def read_daily_sales(spark: SparkSession, store_root: str) -> DataFrame:
    return WarehouseStore(spark, store_root).read("daily_sales", DAILY_SALES)
