"""Keeping current-by-key tables and daily totals up to date from a stream of change rows.

Each micro-batch is merged in ``foreachBatch``: its rows are folded with the
stored current rows of the same keys (latest image wins, ties to the greatest
row, so late or repeated rows never replace a newer one), and only the key
partitions it touches get a new version.  Daily totals are maintained by
deltas: each changed key removes its old row's contribution and adds its new
one, and only the month partitions of affected days are rewritten.

Every micro-batch writes versions named after its batch id and commits with a
marker; the stream's checkpoint records progress.  After a stop, the stream
resumes from the checkpoint, and a micro-batch that had already committed is
recognised by its marker and skipped, so no row is lost or applied twice.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.store import WarehouseStore
from ledgerline.streaming.merge import merge_rows, read_merged

KEY_BUCKETS = 64


@dataclass(frozen=True)
class DailyTotals:
    """Totals per (day, group) of the current rows: a row count and column sums."""

    name: str
    day: str                         # output day column
    day_expr: str                    # SQL expression of the day over a current row
    group: tuple[str, ...]
    count_col: str
    sums: tuple[tuple[str, str, T.DataType], ...]   # (output, SQL expression, type)

    def schema(self, current: T.StructType) -> T.StructType:
        fields = [T.StructField(self.day, T.DateType())]
        fields += [T.StructField(g, current[g].dataType) for g in self.group]
        fields += [T.StructField(self.count_col, T.LongType())]
        fields += [T.StructField(n, t) for n, _, t in self.sums]
        return T.StructType(fields)


@dataclass(frozen=True)
class KeyedStream:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    totals: tuple[DailyTotals, ...] = field(default_factory=tuple)

    @property
    def current_table(self) -> str:
        return f"{self.name}_current"

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(KEY_BUCKETS))


def _month(c: str) -> Column:
    return F.year(c) * 100 + F.month(c)


def _contributions(rows: DataFrame, totals: DailyTotals, sign: int) -> DataFrame:
    s = F.lit(sign)
    return (rows.select(F.expr(totals.day_expr).alias(totals.day), *totals.group,
                        *[F.expr(e).alias(n) for n, e, _ in totals.sums])
            .where(F.col(totals.day).isNotNull())
            .select(totals.day, *totals.group, s.cast("long").alias(totals.count_col),
                    *[(F.col(n) * s).alias(n) for n, _, _ in totals.sums]))


def apply_micro_batch(store: WarehouseStore, stream: KeyedStream, rows: DataFrame,
                      batch_id: int, run: str) -> None:
    """Merge one micro-batch of change rows into the current table and the totals.

    ``run`` names the stream's checkpoint, so that neither another stream in the same store
    nor a fresh start is taken for a replay.
    """
    version = f"{stream.current_table}-{run}-{batch_id:08d}"
    if version in store.committed():
        return                                   # a replay of a committed micro-batch
    bucket = stream.bucket()
    touched = sorted(int(r[0]) for r in rows.select(bucket).distinct().collect())
    if touched:
        merge_rows(store, stream.current_table, stream.schema, stream.key, rows, bucket, touched, version)
        changed = read_merged(store, stream.current_table, stream.schema, stream.key, touched,
                              version).where("_changed")
        before = changed.where(F.col("_before").isNotNull()).select(*stream.key, "_before.*")
        for totals in stream.totals:
            delta = _contributions(changed, totals, 1).unionByName(_contributions(before, totals, -1))
            _apply_delta(store, totals, stream.schema, delta, version)
    store.commit(version)


def _apply_delta(store: WarehouseStore, totals: DailyTotals, current_schema: T.StructType,
                 delta: DataFrame, version: str) -> None:
    schema = totals.schema(current_schema)
    part = _month(totals.day)
    months = sorted(int(r[0]) for r in delta.select(part).distinct().collect())
    if not months:
        return
    stored = store.read(totals.name, schema, parts=months)
    summed = (stored.unionByName(delta.select(*schema.fieldNames()))
              .withColumn("part", part).repartition("part")
              .groupBy("part", totals.day, *totals.group)
              .agg(F.sum(totals.count_col).alias(totals.count_col),
                   *[F.sum(n).cast(t).alias(n) for n, _, t in totals.sums])
              .where(F.col(totals.count_col) != 0))
    store.write_parts(totals.name, summed, F.col("part"), months, version, gathered=True)


def start(spark: SparkSession, stream: KeyedStream, source_dir: str, store_root: str,
          checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the stream over Parquet files arriving in ``source_dir``."""
    store = WarehouseStore(spark, store_root)
    reader = (spark.readStream.schema(stream.schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    started, run = threading.Event(), []

    def merge(rows: DataFrame, batch_id: int) -> None:
        started.wait()
        apply_micro_batch(store, stream, rows, batch_id, run[0])

    writer = reader.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    run.append(query.id)   # kept in the checkpoint, so the same after a restart
    started.set()
    return query


def read_current(spark: SparkSession, stream: KeyedStream, store_root: str) -> DataFrame:
    return WarehouseStore(spark, store_root).read(stream.current_table, stream.schema)


def read_totals(spark: SparkSession, stream: KeyedStream, totals: DailyTotals,
                store_root: str) -> DataFrame:
    return WarehouseStore(spark, store_root).read(totals.name, totals.schema(stream.schema))
