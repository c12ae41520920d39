"""Distinct numbers that add up: exact counts over long periods from stored daily sets.

A day's distinct customers can't be summed to a month's, as most customers return.  Kept as
sets they can be united.  A set is one row per 64 consecutive numbers that it touches, with a
bit for each in a 64-bit number.  So a set never has more rows than members, however thinly
they are spread, and its size is bounded whatever the number of rows behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sets(rows: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """(keys, bucket, members): the set of different values of ``number`` per key; null is none."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(number).bitwiseAND(F.lit(63)).cast("int"))
    return (rows.where(F.col(number).isNotNull())
            .groupBy(*keys, F.shiftright(number, 6).alias("bucket"))
            .agg(F.bit_or(bit).alias("members")))


def union_sets(sets: DataFrame, keys: Sequence[str | Column], **sums: Column) -> DataFrame:
    """Unite the sets that fall on one key, and add up ``sums`` beside them."""
    return sets.groupBy(*keys, "bucket").agg(
        F.bit_or("members").alias("members"), *[F.sum(c).alias(n) for n, c in sums.items()])


def set_size() -> Column:
    """How many members a row of a set has."""
    return F.bit_count("members")
