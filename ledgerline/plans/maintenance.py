"""Daily summaries that stay right after every batch, for all days.

Late orders, corrected lines and payments, changed prices and customers that load late all
reach the days they belong to.  Each (day, customer) and (day, product) row is followed through
the batches, so the work grows with the changes: nothing is recomputed for a batch that did
not touch it, and each stored row carries the stamp of the batch that last changed it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import cast_date
from ledgerline.functions.latest import as_of, earliest_per_key
from ledgerline.functions.materialize import materialize
from ledgerline.operators import summaries as S
from ledgerline.operators.timeline import clip, totals_over_time
from ledgerline.plans.restatement import KINDS, YEAR_END, Versions, store_summaries
from ledgerline.plans.sales_over_time import known, loaded_orders, order_states, priced_lines
from ledgerline.session import fresh_scratch_path
from ledgerline.sources.store import WarehouseStore, version_name
from ledgerline.sources.tables import read_calendar, read_source

# Kind of event: its date, and the status an order needs to have it.
EVENTS = {"ordered": ("orderdate", None), "cancelled": ("cancelleddate", "Cancelled"),
          "shipped": ("shippeddate", "Shipped")}


def _events(states: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Each state once per kind of event it has, with the event's ``kind`` and ``summary_date``."""
    events = []
    for kind in kinds:
        date, status = EVENTS[kind]
        happened = F.col(date).isNotNull() & (F.lit(True) if status is None else F.col("status") == status)
        events.append(F.when(happened, F.struct(F.lit(kind).alias("kind"),
                                                cast_date(date).alias("summary_date"))))
    return states.withColumn("_event", F.explode(F.array_compact(F.array(*events)))).select(
        "*", "_event.*").drop("_event")


def first_order_days(versions: Versions, orders: DataFrame) -> DataFrame:
    """(customernumber, summary_date, since, until): each customer's first order day over time.

    An order that keeps its day and customer can only bring the minimum down, so one value per
    customer and batch is enough.  The few others are laid out batch by batch while they last.
    """
    orders = orders.select("ordernumber", "customernumber", cast_date("orderdate").alias("ordered"),
                           "since", "until")
    moved = orders.groupBy("ordernumber").agg(
        ((F.min("ordered") < F.max("ordered")) | (F.count("ordered") < F.count(F.lit(1)))
         | (F.min("customernumber") < F.max("customernumber"))).alias("moved"))
    orders = orders.join(moved, "ordernumber")
    settled = orders.where("NOT moved").groupBy("customernumber", F.col("since").alias("day")).agg(
        F.min("ordered").alias("settled"))
    batches = versions.calendar.select(F.col("etl_batch_date").alias("day"))
    # The batch that ends such a state counts too, without a day, so that the minimum is taken again.
    moving = (orders.where("moved").join(F.broadcast(batches), (F.col("day") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("day") <= F.col("until"))))
        .groupBy("customernumber", "day").agg(
            F.min(F.when(F.col("until").isNull() | (F.col("day") < F.col("until")), F.col("ordered")))
            .alias("moving")))
    by_day = Window.partitionBy("customernumber").orderBy("day")
    first = (settled.unionByName(moving, allowMissingColumns=True).groupBy("customernumber", "day")
             .agg(F.min("settled").alias("settled"), F.min("moving").alias("moving"))
             .select("customernumber", "day",
                     F.least(F.min("settled").over(by_day), "moving").alias("summary_date")))
    return first.select("customernumber", "summary_date", F.col("day").alias("since"),
                        F.lead("day").over(by_day).alias("until")).where("summary_date IS NOT NULL")


def _totals(states: DataFrame, keys: list[str], amounts: dict[str, Column]) -> DataFrame:
    """Totals over time of keys with few states each.

    The states are shuffled by key as they are, before they get a column per kind and amount.
    """
    return totals_over_time(states.repartition(*keys), keys, amounts)


def _measured(kind: str, value: Column) -> Column:
    """The kind's value where the row has the kind, 0 elsewhere."""
    return F.when(F.col(kind) > 0, value).otherwise(F.lit(0))


def _sum(kind: str, amount: str) -> Column:
    """The sum of an amount over the events of a kind; null if all its values are."""
    return F.when(F.col(known(f"{kind}_{amount}")) > 0, F.col(f"{kind}_{amount}"))


def _of_kinds(kinds: tuple[str, ...], amounts: dict[str, tuple[str, ...]]) -> dict[str, Column]:
    """What to total per row: events by kind, and amounts by kind with their known values."""
    out = {kind: F.when(F.col("kind") == kind, 1) for kind in kinds}
    for amount, of in amounts.items():
        for kind in of:
            out[f"{kind}_{amount}"] = F.when(F.col("kind") == kind, F.col(amount))
            out[known(f"{kind}_{amount}")] = F.when(F.col("kind") == kind, F.col(known(amount)))
    return out


def customer_rows(versions: Versions) -> DataFrame:
    """States of all (summary_date, customernumber) rows with the daily customer measures."""
    orders = materialize(loaded_orders(versions))
    created = earliest_per_key(as_of(read_source(versions.spark, versions.source_dir, "customers"),
                                     versions.until), ["customernumber"])
    present = versions.first_seen("customers")
    payments = clip(versions.of("payments", "customernumber", "paymentdate", "amount")
                    .join(present, "customernumber"), "present")
    parts = [
        _events(order_states(versions, priced_lines(versions)), ("ordered", "cancelled", "shipped")),
        payments.select("customernumber", cast_date("paymentdate").alias("summary_date"), "since", "until",
                        F.lit("paid").alias("kind"), "amount",
                        F.when(F.col("amount").isNotNull(), 1).otherwise(0).alias(known("amount"))),
        created.join(present, "customernumber").select(
            "customernumber", cast_date("create_timestamp").alias("summary_date"),
            F.col("present").alias("since"), F.lit(None).cast("date").alias("until"),
            F.lit("new").alias("kind")),
        first_order_days(versions, orders).withColumn("kind", F.lit("first"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    kinds = ("ordered", "cancelled", "shipped", "paid", "new", "first")
    amounts = _of_kinds(kinds, {"sale": ("ordered", "cancelled", "shipped"), "cost": ("ordered",),
                                "mrp": ("ordered",), "amount": ("paid",)})
    states = _totals(rows.where("summary_date IS NOT NULL"), ["summary_date", "customernumber"], amounts)
    one = F.lit(1)
    measures = {
        "order_count": F.col("ordered"), "order_apd": _measured("ordered", one),
        "ordered_amount": _measured("ordered", _sum("ordered", "sale")),
        "order_cost_amount": _measured("ordered", _sum("ordered", "cost")),
        "order_mrp_amount": _measured("ordered", _sum("ordered", "mrp")),
        "payment_apd": _measured("paid", one), "payment_amount": _measured("paid", _sum("paid", "amount")),
        "new_customer_apd": _measured("new", one), "new_customer_paid_apd": _measured("first", one)}
    for kind in ("cancelled", "shipped"):
        measures |= {f"{kind}_order_count": F.col(kind), f"{kind}_order_apd": _measured(kind, one),
                     f"{kind}_order_amount": _measured(kind, _sum(kind, "sale"))}
    return _rows(states, "customernumber", kinds, measures, S.CUSTOMER_MEASURE_TYPES)


def product_rows(versions: Versions) -> DataFrame:
    """States of all (summary_date, productcode) rows with the daily product measures."""
    orders = loaded_orders(versions).withColumnsRenamed({"since": "_since", "until": "_until"})
    lines = priced_lines(versions).join(orders, "ordernumber")
    lines = materialize(_events(clip(lines, "_since", "_until"), ("ordered", "cancelled")))
    key = ["summary_date", "productcode"]
    # A customer counts once, from the first of its lines to the last.
    customers = _totals(lines.where("kind = 'ordered'"), [*key, "customernumber"], {"lines": F.lit(1)})
    rows = lines.select(*key, "since", "until", "kind", "sale", "mrp", *[
        F.when(F.col(c).isNotNull(), 1).otherwise(0).alias(known(c)) for c in ("sale", "mrp")])
    rows = rows.unionByName(customers.where("lines > 0").select(
        *key, "since", "until", F.lit("customer").alias("kind")), allowMissingColumns=True)
    both = ("ordered", "cancelled")
    states = _totals(rows, key, _of_kinds((*both, "customer"), {"sale": both, "mrp": both}))

    def amount(kind: str, name: str) -> Column:
        # Rows with both kinds take the larger of the sum and 0.
        total = _sum(kind, name)
        return _measured(kind, F.when((F.col("ordered") > 0) & (F.col("cancelled") > 0),
                                      F.greatest(total, F.lit(0))).otherwise(total))

    cancelled = _measured("cancelled", F.lit(1))
    measures = {"customer_apd": F.col("customer"), "product_cost_amount": amount("ordered", "sale"),
                "product_mrp_amount": amount("ordered", "mrp"), "cancelled_product_qty": cancelled,
                "cancelled_cost_amount": amount("cancelled", "sale"),
                "cancelled_mrp_amount": amount("cancelled", "mrp"), "cancelled_order_apd": cancelled}
    return _rows(states, "productcode", both, measures, S.PRODUCT_MEASURE_TYPES)


def _rows(states: DataFrame, key: str, kinds: tuple[str, ...], measures: dict[str, Column],
          types: dict[str, T.DataType]) -> DataFrame:
    """(summary_date, key, measures, since, until): a new state only where a measure changed.

    While a row has no event of any kind it does not exist.
    """
    exists = reduce(Column.__or__, [F.col(k) > 0 for k in kinds])
    row = F.when(exists, F.struct(*[measures[m].cast(t).alias(m) for m, t in types.items()]))
    by_batch = Window.partitionBy("summary_date", key).orderBy("since")
    changed = (states.select("summary_date", key, "since", row.alias("_row"))
               .withColumn("_before", F.lag("_row").over(by_batch))
               .where(~F.col("_row").eqNullSafe(F.col("_before"))))
    return (changed.withColumn("until", F.lead("since").over(by_batch)).where("_row IS NOT NULL")
            .select("summary_date", key, "_row.*", "since", "until"))


def maintain_summaries(store: WarehouseStore, spark: SparkSession, source_dir: str, day: dt.date
                       ) -> dict[str, DataFrame]:
    """Store the summaries of all days as the batches up to ``day`` leave them.

    Returns the states of the daily rows by kind of summary: those that hold on a batch's day
    are the table after that batch.
    """
    batches = {r["etl_batch_date"]: r["etl_batch_no"] for r in read_calendar(spark, source_dir)
               .where(F.col("etl_batch_date") <= F.lit(day)).collect()}
    if not batches:
        raise ValueError(f"no batch up to {day} in the calendar")
    last = max(batches)
    versions = Versions(spark, source_dir, last, looks=list(batches))
    numbers = F.broadcast(spark.createDataFrame(list(batches.items()), "since date, etl_batch_no int"))
    states = {"customer_summary": materialize(customer_rows(versions)),
              "product_summary": materialize(product_rows(versions))}
    latest = {name: rows.where("until IS NULL").join(numbers, "since").withColumns({
        "dw_create_timestamp": F.col("since").cast(T.TimestampNTZType()), "etl_batch_date": F.col("since")})
        for name, rows in states.items()}
    first = min((d for rows in states.values() if (d := rows.agg(F.min("summary_date")).first()[0])), default=last)
    store_summaries(store, latest, first, batches[last], last,
                    version_name(batches[last], "maintained"))
    return states


def maintain_daily_summaries(spark: SparkSession, source_dir: str, day: dt.date = YEAR_END) -> DataFrame:
    """The daily customer summary of all days after the last batch up to ``day``."""
    store = WarehouseStore(spark, fresh_scratch_path(spark, "maintained"))
    maintain_summaries(store, spark, source_dir, day)
    return store.read("daily_customer_summary", KINDS[0].schema("summary_date")).drop("dw_create_timestamp")
