"""Warehouse load jobs: two consecutive batches of staged changes applied to empty tables.

Batch 1 (the initial load, 2024-07-01) stages every key's latest image up to
its day; batch 2 stages the keys changed since the day after batch 1, up to
the given day.  Parents load before children in each batch, and rows held back
for a missing parent are retried in batch 2.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import midnight
from ledgerline.functions.latest import current_as_of, latest_per_key
from ledgerline.functions.materialize import materialize
from ledgerline.operators.keys import rank_by_key
from ledgerline.operators.upsert import Batch, empty_table, stage_changes, upsert
from ledgerline.operators.upsert import resolve_managers as link_managers
from ledgerline.schemas import LOAD_ORDER, SPECS
from ledgerline.sources.tables import read_source

INITIAL_DAY = dt.date(2024, 7, 1)
DEFAULT_DAY = dt.date(2024, 11, 15)

NEEDS = {"offices": (), "employees": ("offices",), "customers": (), "payments": ("customers",),
         "orders": ("customers",), "productlines": (), "products": ("productlines",),
         "orderdetails": ("orders", "products")}


def _closure(tables: tuple[str, ...]) -> list[str]:
    need: set[str] = set()
    stack = list(tables)
    while stack:
        t = stack.pop()
        if t not in need:
            need.add(t)
            stack.extend(NEEDS[t])
    return [t for t in LOAD_ORDER if t in need]


def load_batches(spark: SparkSession, source_dir: str, tables: tuple[str, ...],
                 batches: list[tuple[Batch, dt.date | None]]) -> dict[str, DataFrame]:
    """Apply each (batch, changed-since day) in order to empty tables; return final tables."""
    order = _closure(tables)
    state = {t: empty_table(spark, t) for t in order}
    held: dict[str, DataFrame] = {}
    for batch, since in batches:
        for t in order:
            staged = materialize(stage_changes(read_source(spark, source_dir, t), t, batch.day,
                                               since))
            res = upsert(state[t], staged, t, batch, parents=state, held=held.get(t))
            table = res.table
            if t == "employees":
                table = link_managers(table)
            state[t], held[t] = materialize(table), materialize(res.held)
    return state


def two_batches(day: dt.date) -> list[tuple[Batch, dt.date | None]]:
    return [(Batch(1, INITIAL_DAY, midnight(INITIAL_DAY)), None),
            (Batch(2, day, midnight(day)), INITIAL_DAY + dt.timedelta(days=1))]


def _load(table: str):
    def job(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
        return load_batches(spark, source_dir, (table,), two_batches(day))[table]
    job.__name__ = f"load_{table}"
    job.__doc__ = (f"The warehouse {table} table after the initial batch and one later batch "
                   f"up to ``day``.")
    return job


load_offices = _load("offices")
load_employees = _load("employees")
load_customers = _load("customers")
load_payments = _load("payments")
load_orders = _load("orders")
load_productlines = _load("productlines")
load_products = _load("products")
load_orderdetails = _load("orderdetails")


def assign_surrogate_keys(spark: SparkSession, source_dir: str,
                          day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Customer ids for the initial batch's keys, then for keys first seen by ``day``."""
    src = read_source(spark, source_dir, "customers")
    first = src.groupBy("customernumber").agg(F.min("update_timestamp").alias("first_ts"))
    cut1 = F.lit(INITIAL_DAY + dt.timedelta(days=1)).cast("timestamp_ntz")
    cut2 = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    b1 = first.where(F.col("first_ts") < cut1).select("customernumber")
    b2 = first.where((F.col("first_ts") >= cut1) & (F.col("first_ts") < cut2)).select(
        "customernumber")
    ids1 = rank_by_key(b1, "customernumber", "dw_customer_id")
    n1 = ids1.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    ids2 = rank_by_key(b2, "customernumber", "dw_customer_id", offset=n1)
    return (ids1.withColumn("etl_batch_no", F.lit(1))
            .unionByName(ids2.withColumn("etl_batch_no", F.lit(2)))
            .select("customernumber", "dw_customer_id",
                    F.col("etl_batch_no").cast("int").alias("etl_batch_no")))


def resolve_managers(spark: SparkSession, source_dir: str,
                         day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Every employee with its id and its direct manager's id, over the whole table."""
    emp = current_as_of(read_source(spark, source_dir, "employees"), ["employeenumber"], day)
    ids = rank_by_key(emp.select("employeenumber", "reportsto"), "employeenumber",
                      "dw_employee_id")
    mgr = ids.select(F.col("employeenumber").alias("_m"),
                     F.col("dw_employee_id").alias("dw_reporting_employee_id"))
    return (ids.join(mgr, ids["reportsto"] == mgr["_m"], "left")
            .select("employeenumber", "reportsto", "dw_employee_id", "dw_reporting_employee_id"))


def dedupe_staged_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order line key: its latest image (a key staged twice loads once)."""
    return latest_per_key(read_source(spark, source_dir, "orderdetails"),
                          SPECS["orderdetails"].key)


def _row_key(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def hold_back_orphans(spark: SparkSession, source_dir: str,
                      day: dt.date = DEFAULT_DAY) -> DataFrame:
    """New rows that cannot load because a parent is missing, to be saved and retried."""
    cur = {t: current_as_of(read_source(spark, source_dir, t), SPECS[t].key, day)
           for t in ("customers", "orders", "payments", "orderdetails", "products",
                     "productlines")}

    def orphans(child, cols, parent, pcols):
        p = cur[parent].select(*[F.col(pc).alias(c) for pc, c in zip(pcols, cols)])
        return cur[child].join(p, cols, "left_anti")

    def rows(df, child, parent):
        return df.select(F.lit(f"src_{child}").alias("table_name"),
                         _row_key(list(SPECS[child].key)).alias("row_key"),
                         F.lit(f"src_{parent}").alias("missing_parent"))

    held_orders = orphans("orders", ["customernumber"], "customers", ["customernumber"])
    lines_of_held = cur["orderdetails"].join(held_orders.select("ordernumber"), "ordernumber",
                                             "left_semi")
    parts = [
        rows(held_orders, "orders", "customers"),
        rows(orphans("payments", ["customernumber"], "customers", ["customernumber"]),
             "payments", "customers"),
        rows(orphans("orderdetails", ["ordernumber"], "orders", ["ordernumber"]),
             "orderdetails", "orders"),
        rows(lines_of_held, "orderdetails", "orders"),
        rows(orphans("orderdetails", ["productcode"], "products", ["productcode"]),
             "orderdetails", "products"),
        rows(orphans("products", ["productline"], "productlines", ["productline"]),
             "products", "productlines"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
