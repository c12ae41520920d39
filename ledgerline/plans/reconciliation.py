"""Finding and correcting rows that a stored copy of a source table got wrong.

Incremental extracts never see a row that was deleted at the source, and never ask again for
one that got lost on its way.  Both sides are cut into the same ranges of the key, and each
range is reduced to a checksum where its rows are.  Only ranges whose checksums differ are read
row by row, and only these are written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.plans.pipeline import together
from ledgerline.schemas import SPECS
from ledgerline.sources.store import WarehouseStore

RANGES = 128          # at most, per table; only their bounds and numbers reach the driver
RANGE_ROWS = 1000     # small tables get ranges of about so many rows


def key_bounds(rows: DataFrame, key: str, ranges: int = RANGES) -> list[Any]:
    """Where to cut the values of ``key``, numbers or text, into at most ``ranges`` of about equal size."""
    placed = rows.select(key).repartitionByRange(ranges, key).groupBy(F.spark_partition_id()).agg(
        F.min(key).alias("low"))
    return sorted(r["low"] for r in placed.collect())[1:]


def range_of(key: str, bounds: Sequence[Any], first: int = 0) -> Column:
    """Number of the range that a key lies in, found by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(F.col(key) < F.lit(bounds[half]), range_of(key, bounds[:half], first)).otherwise(
        range_of(key, bounds[half + 1:], first + half + 1))


def in_ranges(key: str, bounds: Sequence[Any], wanted: Sequence[int]) -> Column:
    """Is the key in one of the ranges?  Plain comparisons, which reach the scan."""
    spans: list[list[int]] = []
    for number in sorted(wanted):
        if spans and spans[-1][1] == number:
            spans[-1][1] = number + 1
        else:
            spans.append([number, number + 1])
    out = F.lit(False)
    for low, high in spans:
        span = F.lit(True) if low == 0 else F.col(key) >= F.lit(bounds[low - 1])
        out = out | (span if high > len(bounds) else span & (F.col(key) < F.lit(bounds[high - 1])))
    return out


def checksums(rows: DataFrame, part: Column) -> DataFrame:
    """(part, check): number of rows and two sums of row hashes; null differs from any value."""
    content = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(part.alias("part")).agg(F.struct(F.count(F.lit(1)), *sums).alias("check"))


def wrong_rows(source: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, action): what makes ``copy`` equal to ``source``; keys are unique on both sides."""
    rest = [c for c in source.columns if c not in keys]
    there, here = (df.select(*keys, F.struct(F.lit(1), *rest).alias(name))
                   for df, name in ((source, "_there"), (copy, "_here")))
    action = (F.when(F.col("_there").isNull(), "delete").when(F.col("_here").isNull(), "insert")
              .when(~F.col("_there").eqNullSafe(F.col("_here")), "update"))
    return (there.join(here, list(keys), "full").select(*keys, action.alias("action"))
            .where("action IS NOT NULL"))


@dataclass
class StoredCopy:
    """A copy of a source table in the store, in one partition per range of its leading key."""

    store: WarehouseStore
    table: str
    rows: DataFrame       # the rows it starts with; gives the columns and the ranges
    range_rows: int = RANGE_ROWS

    def __post_init__(self) -> None:
        self.keys = SPECS[self.table].key
        self.schema = self.rows.schema
        rows = materialize(self.rows)
        self.bounds = key_bounds(rows, self.keys[0], min(RANGES, rows.count() // self.range_rows + 1))
        self._write(rows, [])

    def _write(self, rows: DataFrame, touched: list[int]) -> None:
        version = uuid.uuid4().hex
        self.store.write_parts(self.table, rows.repartition(self._part()), self._part(), touched, version)
        self.store.commit(version)

    def _part(self) -> Column:
        return range_of(self.keys[0], self.bounds)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        return self.store.read(self.table, self.schema, parts=parts)

    def correct(self, source: DataFrame) -> DataFrame:
        """Make the copy equal to ``source``; returns (table_name, row_key, action) of wrong rows."""
        source = source.select(*self.schema.fieldNames())
        ours = checksums(self.read(), self._part()).withColumnRenamed("check", "ours")
        differ = checksums(source, self._part()).join(ours, "part", "full").where("NOT check <=> ours")
        parts = sorted(r["part"] for r in differ.select("part").collect())
        fresh = source.where(in_ranges(self.keys[0], self.bounds, parts))
        if parts:
            fresh = materialize(fresh)
        wrong = wrong_rows(fresh, self.read(parts), self.keys).select(
            F.lit(f"src_{self.table}").alias("table_name"),
            F.concat_ws("|", *self.keys).alias("row_key"), "action")
        if parts:
            wrong = materialize(wrong)
            self._write(fresh, parts)
        return wrong


def reconcile(copies: dict[str, StoredCopy], sources: dict[str, DataFrame]) -> DataFrame:
    """Correct the copy of every table; one row per key whose copy was wrong.

    Tables are corrected at the same time.
    """
    wrong: dict[str, DataFrame] = {}
    spark = next(iter(sources.values())).sparkSession
    together(spark, *[lambda t=t, copy=copy: wrong.update({t: copy.correct(sources[t])})
                      for t, copy in copies.items()])
    return reduce(DataFrame.unionByName, [wrong[t] for t in copies])
