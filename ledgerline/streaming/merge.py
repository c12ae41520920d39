"""Merging a micro-batch of change rows into stored current rows.

The stored rows of the touched partitions and the new rows meet in one shuffle, by partition,
and are written from there.  A row that the micro-batch changed is stored with the image that it
replaced and the version that did it, so totals can be corrected from the written rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.latest import UPDATE_TS
from ledgerline.sources.store import WarehouseStore


def _image_schema(schema: T.StructType, key: Sequence[str]) -> T.StructType:
    rest = [f for f in schema if f.name not in key and f.name != UPDATE_TS]
    return T.StructType([schema[UPDATE_TS], *rest])


def merge_rows(store: WarehouseStore, table: str, schema: T.StructType, key: Sequence[str],
               rows: DataFrame, part: Column, touched: list[int], version: str) -> None:
    """Write the latest image of every key in the ``touched`` partitions as ``version``.

    Only committed rows are merged with, so redoing an unfinished version gives the same rows.
    """
    stored = store.read(table, schema, parts=touched).withColumn("_stored", F.lit(True))
    both = stored.unionByName(rows.select(*schema.fieldNames()).withColumn("_stored", F.lit(False)))
    for k in key:
        both = both.where(F.col(k).isNotNull())
    image = F.struct(*_image_schema(schema, key).fieldNames())
    merged = (both.withColumn("part", part.cast("int")).repartition("part").groupBy("part", *key)
              .agg(F.max(image).alias("_now"), F.max(F.when(F.col("_stored"), image)).alias("_before")))
    changed = ~F.col("_now").eqNullSafe(F.col("_before"))
    merged = merged.select("part", *key, "_now.*", F.when(changed, F.col("_before")).alias("_before"),
                           F.when(changed, F.lit(version)).alias("_changed_by"))
    store.write_parts(table, merged, F.col("part"), touched, version, gathered=True)


def read_merged(store: WarehouseStore, table: str, schema: T.StructType, key: Sequence[str],
                parts: list[int], version: str) -> DataFrame:
    """Rows as ``version`` leaves them, with ``_changed`` and, if it changed them, the image
    ``_before`` (null for a new key)."""
    whole = T.StructType([*schema, T.StructField("_before", _image_schema(schema, key)),
                          T.StructField("_changed_by", T.StringType())])
    rows = store.read(table, whole, pending=version, parts=parts)
    return rows.withColumn("_changed", F.col("_changed_by").eqNullSafe(F.lit(version))).drop("_changed_by")
