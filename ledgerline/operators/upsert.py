"""Upserting staged rows into warehouse tables (slowly changing dimension, type 1).

A batch inserts staged rows whose key is new and overwrites every stored row
whose key is staged; both steps stamp the source update time, batch number,
batch date and load time, and only the insert sets the source create time,
the row's own surrogate id and the ids fetched from its parents.  A new row
whose parent is not loaded yet is held back and retried in the next batch.
Rows that are not staged stay as they are; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import empty_as_null, ntz_literal
from ledgerline.functions.latest import as_of, latest_per_key
from ledgerline.functions.materialize import materialize
from ledgerline.operators.keys import assign_surrogate_keys, rank_by_key
from ledgerline.schemas import SPECS, TableSpec


@dataclass(frozen=True)
class Batch:
    number: int
    day: dt.date
    load_time: dt.datetime
    snapshot: str | None = None


def warehouse_schema(spec: TableSpec) -> T.StructType:
    src = {f.name: f.dataType for f in spec.schema.fields}
    types = {spec.wname(c): t for c, t in src.items()}
    types.update({"dw_update_timestamp": T.TimestampNTZType(), "etl_batch_no": T.IntegerType(),
                  "etl_batch_date": T.DateType()})
    for col in spec.warehouse_columns:
        types.setdefault(col, T.LongType())      # surrogate and parent ids
    return T.StructType([T.StructField(c, types[c], True) for c in spec.warehouse_columns])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` planned entirely in the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return empty_frame(spark, warehouse_schema(SPECS[table]))


def stage_changes(source: DataFrame, table: str, day: dt.date,
                  since: dt.date | None = None) -> DataFrame:
    """Per key, the latest image before the end of ``day``, kept when it changed on or
    after ``since``; empty text becomes NULL as the staging load does."""
    spec = SPECS[table]
    cur = latest_per_key(as_of(source, day), spec.key)
    if since is not None:
        cur = cur.where(F.col("update_timestamp") >= F.lit(since).cast(T.TimestampNTZType()))
    return empty_as_null(cur)


def _stamps(batch: Batch) -> dict:
    return {"dw_update_timestamp": ntz_literal(batch.load_time),
            "etl_batch_no": F.lit(batch.number).cast(T.IntegerType()),
            "etl_batch_date": F.lit(batch.day).cast(T.DateType())}


@dataclass
class UpsertResult:
    table: DataFrame      # the whole table after the batch
    held: DataFrame       # staged rows (source form) whose parent was missing


def upsert(target: DataFrame, staged: DataFrame, table: str, batch: Batch,
           parents: dict[str, DataFrame] | None = None,
           held: DataFrame | None = None, id_floor: int | None = None) -> UpsertResult:
    """Apply one batch of staged rows (source column names) to a warehouse table.

    ``target`` may be only the partitions the staged keys fall into; ``id_floor``
    then gives the largest surrogate id of the whole table.
    """
    spec = SPECS[table]
    parents = parents or {}
    if held is not None:
        staged = latest_per_key(staged.unionByName(held), spec.key)
    wkey = list(spec.warehouse_key)
    as_wh = staged.select(*[F.col(c).alias(spec.wname(c)) for c in staged.columns])

    # Inserts: staged keys the table does not hold, with every parent present.
    new = as_wh.join(target.select(*wkey), wkey, "left_anti")
    insertable = new
    for parent in spec.parents:
        ptab = parents[parent.table]
        cols = [F.col(pc).alias(spec.wname(cc))
                for pc, cc in zip(parent.parent_cols, parent.child_cols)]
        cols += [F.col(pc).alias(cc) for pc, cc in parent.take]
        insertable = insertable.join(ptab.select(*cols),
                                     [spec.wname(c) for c in parent.child_cols])
    held_back = (new.join(insertable.select(*wkey), wkey, "left_anti")
                 .select(*[F.col(spec.wname(c)).alias(c) for c in spec.columns]))
    if spec.surrogate:
        # Ranking reads the new keys several times (bounds, counts, ranks): compute once.
        insertable = materialize(insertable)
        if id_floor is None:
            insertable = assign_surrogate_keys(insertable, target, wkey[0], spec.surrogate)
        else:
            insertable = rank_by_key(insertable, wkey[0], spec.surrogate, offset=id_floor)
    for col, expr in spec.on_insert:
        insertable = insertable.withColumn(col, F.expr(expr))
    insertable = insertable.withColumns(_stamps(batch))
    for col in spec.warehouse_columns:
        if col not in insertable.columns:
            insertable = insertable.withColumn(col, F.lit(None))
    schema = warehouse_schema(spec)
    inserted = insertable.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    # Updates: every stored row whose key is staged takes the staged values, NULLs included.
    changes = as_wh.select(*wkey, *[F.col(c).alias(f"_new_{c}")
                                    for c in (*spec.update_cols, "src_update_timestamp")],
                           F.lit(True).alias("_staged"))
    joined = target.join(changes, wkey, "left")
    overwrite = {c: F.when(F.col("_staged"), F.col(f"_new_{c}")).otherwise(F.col(c))
                 for c in (*spec.update_cols, "src_update_timestamp")}
    overwrite.update({c: F.when(F.col("_staged"), v).otherwise(F.col(c))
                      for c, v in _stamps(batch).items()})
    updated = joined.withColumns(overwrite).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return UpsertResult(table=updated.unionByName(inserted), held=held_back)


def resolve_managers(employees: DataFrame) -> DataFrame:
    """Point ``dw_reporting_employee_id`` at the direct manager's id, over the whole table.

    When ``reportsto`` is NULL or names no employee, the previous value stays.
    """
    managers = employees.select(F.col("employeenumber").alias("_mgr_no"),
                                F.col("dw_employee_id").alias("_mgr_id"))
    joined = employees.join(managers, employees["reportsto"] == managers["_mgr_no"], "left")
    return (joined.withColumn("dw_reporting_employee_id",
                              F.coalesce(F.col("_mgr_id"), F.col("dw_reporting_employee_id")))
            .select(*employees.columns))
