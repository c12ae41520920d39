"""Dated versions of one tracked attribute (slowly changing dimension, type 2).

``history_step`` is one batch of the warehouse job: it closes every active
version whose value differs from the current one (a comparison with NULL is
no change unless ``null_safe``) and, in the same batch, opens a version for
every key left without an active one.

``history_over_batches`` computes the table that running ``history_step`` for
every batch of a calendar would leave, in one pass: images are assigned to the
batch that first sees them, each key's per-batch values are scanned with a
window, and versions start where the value changes.  It replaces a long
sequential replay with a plan of constant depth.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import cast_date, ntz_literal

HISTORY_TAIL = ("effective_from_date", "effective_to_date", "dw_active_record_ind",
                "dw_create_timestamp", "dw_update_timestamp", "create_etl_batch_no",
                "create_etl_batch_date", "update_etl_batch_no", "update_etl_batch_date")


def history_schema(key: str, key_type: T.DataType, tracked: str,
                   tracked_type: T.DataType) -> T.StructType:
    types = [T.DateType(), T.DateType(), T.LongType(), T.TimestampNTZType(),
             T.TimestampNTZType(), T.IntegerType(), T.DateType(), T.IntegerType(), T.DateType()]
    return T.StructType([T.StructField(key, key_type), T.StructField(tracked, tracked_type)]
                        + [T.StructField(n, t) for n, t in zip(HISTORY_TAIL, types)])


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    return ~old.eqNullSafe(new) if null_safe else (old != new)


def history_step(history: DataFrame, current: DataFrame, key: str, tracked: str,
                 batch_no: int, batch_day: dt.date, load_time: dt.datetime,
                 null_safe: bool = False) -> DataFrame:
    """Close changed active versions and open new ones, both in this batch."""
    lt = ntz_literal(load_time)
    bn = F.lit(batch_no).cast(T.IntegerType())
    bd = F.lit(batch_day).cast(T.DateType())
    cur = current.select(F.col(key), F.col(tracked).alias("_cur"),
                         F.lit(True).alias("_present"))
    active = history.where(F.col("dw_active_record_ind") == 1)
    inactive = history.where(F.col("dw_active_record_ind") != 1)
    checked = active.join(cur, key, "left")
    change = F.col("_present").isNotNull() & F.coalesce(
        _differs(F.col(tracked), F.col("_cur"), null_safe), F.lit(False))
    closed = checked.withColumns({
        "effective_to_date": F.when(change, bd).otherwise(F.col("effective_to_date")),
        "dw_active_record_ind": F.when(change, F.lit(0)).otherwise(F.lit(1)).cast("long"),
        "dw_update_timestamp": F.when(change, lt).otherwise(F.col("dw_update_timestamp")),
        "update_etl_batch_no": F.when(change, bn).otherwise(F.col("update_etl_batch_no")),
        "update_etl_batch_date": F.when(change, bd).otherwise(F.col("update_etl_batch_date")),
    }).select(*history.columns)
    still_active = closed.where(F.col("dw_active_record_ind") == 1).select(key)
    opened = (current.join(still_active, key, "left_anti")
              .select(F.col(key), F.col(tracked),
                      bd.alias("effective_from_date"),
                      F.lit(None).cast(T.DateType()).alias("effective_to_date"),
                      F.lit(1).cast("long").alias("dw_active_record_ind"),
                      lt.alias("dw_create_timestamp"),
                      F.lit(None).cast(T.TimestampNTZType()).alias("dw_update_timestamp"),
                      bn.alias("create_etl_batch_no"), bd.alias("create_etl_batch_date"),
                      F.lit(None).cast(T.IntegerType()).alias("update_etl_batch_no"),
                      F.lit(None).cast(T.DateType()).alias("update_etl_batch_date")))
    return inactive.unionByName(closed).unionByName(
        opened.select(*[F.col(c).cast(history.schema[c].dataType) for c in history.columns]))


def batch_days(calendar: DataFrame, until: dt.date) -> DataFrame:
    """(_day, etl_batch_no, etl_batch_date): for every day from the first batch to the last one
    up to ``until``, the first batch on or after it."""
    cal = calendar.where(F.col("etl_batch_date") <= F.lit(until)).select(
        "etl_batch_no", "etl_batch_date")
    w = Window.orderBy("etl_batch_date")
    return (cal.withColumn("_prev", F.lag("etl_batch_date").over(w))
            .withColumn("_day", F.explode(F.sequence(
                F.coalesce(F.date_add("_prev", 1), F.col("etl_batch_date")),
                F.col("etl_batch_date"))))
            .select("_day", "etl_batch_no", "etl_batch_date"))


def batch_of_images(images: DataFrame, calendar: DataFrame, until: dt.date,
                    ts_col: str = "update_timestamp") -> DataFrame:
    """Add ``etl_batch_no``/``etl_batch_date``: the first batch of the calendar (up to
    ``until``) whose day is on or after the image's day.  Images after the last such
    batch are dropped.  The calendar has one row per business day, so the day
    table it expands to is small and joins by broadcast on an equality."""
    days = batch_days(calendar, until)
    first_day = days.agg(F.min("_day").alias("d")).first()["d"]
    if first_day is None:
        return images.limit(0).withColumn("etl_batch_no", F.lit(None).cast("int")) \
            .withColumn("etl_batch_date", F.lit(None).cast("date"))
    img_day = F.greatest(cast_date(ts_col), F.lit(first_day))
    return (images.withColumn("_day", img_day)
            .join(F.broadcast(days), "_day").drop("_day"))


def _pick_latest(df: DataFrame, group: Sequence[str], ts_col: str) -> DataFrame:
    rest = [c for c in df.columns if c not in group and c != ts_col]
    return (df.groupBy(*group)
            .agg(F.max(F.struct(F.col(ts_col), *[F.col(c) for c in rest])).alias("_img"))
            .select(*group, *[F.col("_img")[c].alias(c) for c in [ts_col] + rest]))


def images_by_batch(images: DataFrame, key: str | Sequence[str], calendar: DataFrame,
                    until: dt.date) -> DataFrame:
    """Per key and batch that sees a new image of it, the image current in that batch.

    The images are shuffled by key alone, so that windows over a key's batches need no second shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _pick_latest(batch_of_images(images, calendar, until).repartition(*keys),
                        [*keys, "etl_batch_no", "etl_batch_date"], "update_timestamp")


def history_over_batches(images: DataFrame, key: str, tracked: str, calendar: DataFrame,
                         until: dt.date, loads: DataFrame | None = None) -> DataFrame:
    """The history table after every calendar batch up to ``until``, in one pass.

    ``images``: the change record (key, tracked, update_timestamp and any other
    columns, which break ties).  ``loads`` optionally gives (key, load_batch), the batch
    that loads each key; keys it lacks have no history.  Otherwise the first batch that sees
    a key loads it.  The batch load time is the batch day at midnight.
    """
    per_batch = images_by_batch(images, key, calendar, until)
    w = Window.partitionBy(key).orderBy("etl_batch_no")
    if loads is not None:
        # What was current when the key loaded counts as seen by that batch; older images don't.
        number = F.greatest("etl_batch_no", "load_batch")
        days = calendar.select(F.col("etl_batch_no").alias("_no"), F.col("etl_batch_date").alias("_date"))
        per_batch = (per_batch.join(loads, key)
                     .withColumn("_next", F.lead("etl_batch_no").over(w))
                     .where(F.col("_next").isNull() | (F.col("_next") > F.col("load_batch")))
                     .withColumn("_no", number).drop("etl_batch_no", "etl_batch_date")
                     .join(F.broadcast(days), "_no")
                     .withColumnsRenamed({"_no": "etl_batch_no", "_date": "etl_batch_date"}))
    scanned = (per_batch.withColumn("_first_v", F.first(tracked).over(w))
               .withColumn("_n", F.row_number().over(w)))
    # An active NULL never closes, and a NULL current value closes nothing: only
    # non-NULL values after a non-NULL first value can start a version.
    kept = scanned.where((F.col("_n") == 1)
                         | (F.col("_first_v").isNotNull() & F.col(tracked).isNotNull()))
    starts = (kept.withColumn("_prev", F.lag(tracked).over(w))
              .where((F.col("_n") == 1) | (F.col(tracked) != F.col("_prev"))))
    return _versions(starts, key, tracked)


def _versions(starts: DataFrame, key: str, tracked: str) -> DataFrame:
    wv = Window.partitionBy(key).orderBy("etl_batch_date")
    nxt_day = F.lead("etl_batch_date").over(wv)
    nxt_no = F.lead("etl_batch_no").over(wv)
    return starts.select(
        F.col(key), F.col(tracked),
        F.col("etl_batch_date").alias("effective_from_date"),
        nxt_day.alias("effective_to_date"),
        F.when(nxt_day.isNull(), 1).otherwise(0).cast("long").alias("dw_active_record_ind"),
        F.col("etl_batch_date").cast(T.TimestampNTZType()).alias("dw_create_timestamp"),
        nxt_day.cast(T.TimestampNTZType()).alias("dw_update_timestamp"),
        F.col("etl_batch_no").cast("int").alias("create_etl_batch_no"),
        F.col("etl_batch_date").alias("create_etl_batch_date"),
        nxt_no.cast("int").alias("update_etl_batch_no"),
        nxt_day.alias("update_etl_batch_date"))


def backfill_by_day(images: DataFrame, key: str, tracked: str, until: dt.date) -> DataFrame:
    """Versions of ``tracked`` by calendar day from each key's first image through ``until``.

    A day's value is the key's latest image before the next midnight; a version
    starts on the first day and wherever the value changes (NULL equals NULL).
    """
    cut = F.lit(until + dt.timedelta(days=1)).cast(T.TimestampNTZType())
    daily = _pick_latest(images.where(F.col("update_timestamp") < cut)
                         .withColumn("_day", cast_date("update_timestamp")),
                         [key, "_day"], "update_timestamp")
    w = Window.partitionBy(key).orderBy("_day")
    prev = F.lag(tracked).over(w)
    first = F.row_number().over(w) == 1
    starts = daily.withColumn("_start", first | ~prev.eqNullSafe(F.col(tracked))).where("_start")
    wv = Window.partitionBy(key).orderBy("_day")
    nxt = F.lead("_day").over(wv)
    return starts.select(F.col(key), F.col(tracked), F.col("_day").alias("effective_from_date"),
                         nxt.alias("effective_to_date"),
                         F.when(nxt.isNull(), 1).otherwise(0).cast("long")
                         .alias("dw_active_record_ind"))
