"""Totals that follow rows through time.

A state is a row that holds from the day ``since`` up to, but not including, the day
``until`` (null: it still holds).  Counted up when it starts and down when it ends, states
give the totals of every day at once: the work grows with the changes, not with the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lasting() -> Column:
    """Does the state hold on any day at all?"""
    return F.col("until").isNull() | (F.col("since") < F.col("until"))


def clip(states: DataFrame, since: str, until: str | None = None) -> DataFrame:
    """Cut states to the days from column ``since`` up to column ``until``, which are dropped."""
    out = states.withColumn("since", F.greatest("since", since)).drop(since)
    if until is not None:
        out = out.withColumn("until", F.least("until", until)).drop(until)
    return out.where(lasting())


def changes(states: DataFrame, keys: Sequence[str], amounts: dict[str, Column]) -> DataFrame:
    """(keys, day, amounts): by how much each total changes on each day; null counts as 0."""
    moments = F.array_compact(F.array(
        F.struct(F.col("since").alias("day"), F.lit(True).alias("starts")),
        F.when(F.col("until").isNotNull(),
               F.struct(F.col("until").alias("day"), F.lit(False).alias("starts")))))
    moved = states.select(*keys, *[c.alias(name) for name, c in amounts.items()],
                          F.explode(moments).alias("_moment"))
    return moved.groupBy(*keys, F.col("_moment.day").alias("day")).agg(
        *[F.coalesce(F.sum(F.when(F.col("_moment.starts"), F.col(n)).otherwise(-F.col(n))), F.lit(0)).alias(n)
          for n in amounts])


def totals(changed: DataFrame, keys: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """(keys, amounts, since, until): the running totals of ``changes`` as states."""
    by_day = Window.partitionBy(*keys).orderBy("day")
    return changed.select(*keys, *[F.sum(n).over(by_day).alias(n) for n in amounts],
                          F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"))


def totals_over_time(states: DataFrame, keys: Sequence[str], amounts: dict[str, Column]) -> DataFrame:
    """The sum of each amount over the states of a key, as states of the key."""
    return totals(changes(states, keys, amounts), keys, list(amounts))
