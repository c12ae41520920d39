"""Data-quality measures over raw change records: rule violations, repeats, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_STATUSES = ("In Process", "Shipped", "Cancelled", "On Hold", "Disputed", "Resolved")


def rule_counts(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: how many rows break it (zero included), from one scan."""
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.select(F.lit(table_name).alias("table_name"),
                         F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
