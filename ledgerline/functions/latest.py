"""Current images of change records.

A change record holds one full image of a row per change.  The current image
of a key is its row with the latest ``update_timestamp``; when unequal rows
share that time, the greatest row in column order wins, NULL lowest.  That is
exactly ``max(struct(update_timestamp, <other columns in table order>))``:
Spark orders structs field by field with NULL first.  As an aggregate it
combines map-side, so repeated rows and a hot key collapse before the shuffle
instead of piling up in one window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPDATE_TS = "update_timestamp"


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-free timestamp literal (constant-folded)."""
    return F.lit(day).cast(T.TimestampNTZType())


def next_midnight(day: dt.date) -> Column:
    """Midnight after ``day``: rows as of the end of ``day`` are strictly before it."""
    return day_start(day + dt.timedelta(days=1))


def as_of(df: DataFrame, day: dt.date | None, ts_col: str = UPDATE_TS) -> DataFrame:
    """Rows recorded before the end of ``day`` (all rows when ``day`` is None)."""
    if day is None:
        return df
    return df.where(F.col(ts_col) < next_midnight(day))


def _epoch_micros(ts_col: str) -> Column:
    """Microseconds since 1970 of a zone-free timestamp, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts_col}`)")


def _pick(df: DataFrame, keys: Sequence[str], ts_col: str, earliest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != ts_col]
    lead = -_epoch_micros(ts_col) if earliest else F.col(ts_col)
    packed = F.max(F.struct(lead.alias("_lead"), F.col(ts_col),
                            *[F.col(c) for c in rest])).alias("_img")
    # Keys are never NULL in a change record.  Stating it keeps every use of the same
    # table's current images one identical plan, whatever joins follow, so Spark
    # reuses one shuffle for all of them instead of re-deduping per branch.
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present).groupBy(*keys).agg(packed)
              .select(*keys, *[F.col("_img")[c].alias(c) for c in [ts_col] + rest])
              .select(*df.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts_col: str = UPDATE_TS) -> DataFrame:
    """One row per key: the latest image, ties broken by the greatest row."""
    return _pick(df, keys, ts_col, earliest=False)


def current_as_of(df: DataFrame, keys: Sequence[str], day: dt.date | None) -> DataFrame:
    """Per key, its latest row recorded before the end of ``day``."""
    return latest_per_key(as_of(df, day), keys)


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts_col: str = UPDATE_TS) -> DataFrame:
    """One row per key: the earliest image; unequal rows tied on the earliest time
    keep the greatest in column order, NULL lowest."""
    return _pick(df, keys, ts_col, earliest=True)
