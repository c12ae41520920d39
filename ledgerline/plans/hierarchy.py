"""Organisation jobs: reporting chains and team sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import SUM_MONEY, extended_amount
from ledgerline.operators.hierarchy import reporting_chains, team_members
from ledgerline.plans.asof import current_table

YEAR_END = dt.date(2024, 12, 31)


def employee_reporting_chain(spark: SparkSession, source_dir: str,
                             day: dt.date = YEAR_END) -> DataFrame:
    """For every employee: depth to the top, the top manager and the chain's status."""
    return reporting_chains(current_table(spark, source_dir, "employees", day))


def team_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's own customers' ordered amount and that of its whole team."""
    employees = current_table(spark, source_dir, "employees", None)
    customers = current_table(spark, source_dir, "customers", None).select(
        "customernumber", "salesrepemployeenumber")
    orders = current_table(spark, source_dir, "orders", None).select("ordernumber",
                                                                     "customernumber")
    lines = current_table(spark, source_dir, "orderdetails", None)
    per_order = lines.groupBy("ordernumber").agg(
        F.sum(extended_amount("quantityordered", "priceeach")).alias("amount"))
    per_rep = (orders.join(per_order, "ordernumber")
               .join(customers, "customernumber")
               .groupBy(F.col("salesrepemployeenumber").alias("employeenumber"))
               .agg(F.sum("amount").alias("direct")))
    direct = (employees.select("employeenumber").join(per_rep, "employeenumber", "left")
              .select("employeenumber", F.coalesce("direct", F.lit(0)).cast(SUM_MONEY)
                      .alias("direct_amount")))
    team = (team_members(employees)
            .join(direct.select(F.col("employeenumber").alias("member"), "direct_amount"),
                  "member")
            .groupBy(F.col("manager").alias("employeenumber"))
            .agg(F.sum("direct_amount").cast(SUM_MONEY).alias("team_amount"),
                 F.count(F.lit(1)).alias("team_size")))
    return direct.join(team, "employeenumber").select("employeenumber", "direct_amount",
                                                      "team_amount", "team_size")
