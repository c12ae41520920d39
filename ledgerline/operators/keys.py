"""Surrogate keys that never change.

New natural keys of a batch get ``previous maximum + rank by key``.  A global
``row_number()`` would sort every new key in one task.  Instead Spark cuts the keys into
ordered ranges of about equal size, by bounds it samples from them, each range is sorted in
its own task, and a running offset over the ranges' row counts turns places within a range
into ranks.  The result equals ``max_id + row_number() OVER (ORDER BY key)`` whatever the
partitioning, for numbers and text alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.materialize import materialize

_ROW_BITS = 33   # monotonically_increasing_id: task number above, row within the task below


def rank_by_key(df: DataFrame, key: str, out: str, offset: Column | int = 0) -> DataFrame:
    """Add ``out`` = offset + the row's rank by ``key`` (keys are unique)."""
    # Stored once, as sampled bounds may differ when the plan runs again.
    placed = materialize(df.repartitionByRange(F.col(key)).sortWithinPartitions(key)
                         .withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    # One row per range, at most spark.sql.shuffle.partitions of them.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    in_range = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(out, (offset_col + F.col("_before") + in_range).cast(T.LongType()))
            .drop("_range", "_place", "_before"))


def max_id(target: DataFrame, id_col: str) -> int:
    """Largest id already given (0 for an empty table): one scalar aggregate."""
    row = target.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_surrogate_keys(new_keys: DataFrame, target: DataFrame, key: str, id_col: str
                          ) -> DataFrame:
    """Give each new key ``max(id in target) + rank``; existing ids are untouched."""
    return rank_by_key(new_keys, key, id_col, offset=max_id(target, id_col))
