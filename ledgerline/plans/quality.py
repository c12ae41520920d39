"""Jobs that measure source data quality before a batch loads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import ORDER_STATUSES, rule_counts, union_all
from ledgerline.plans.asof import current_table
from ledgerline.schemas import SPECS
from ledgerline.sources.tables import read_source


def validate_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per table and rule over every raw row, repeats included."""
    out = []
    for table, spec in SPECS.items():
        df = read_source(spark, source_dir, table)
        rules = {
            "null_key": F.greatest(*[F.col(k).isNull() for k in spec.key])
            if len(spec.key) > 1 else F.col(spec.key[0]).isNull(),
            "update_before_create": F.col("update_timestamp") < F.col("create_timestamp"),
        }
        if table == "orderdetails":
            rules["nonpositive_quantity"] = F.col("quantityordered") <= 0
            rules["null_price"] = F.col("priceeach").isNull()
        if table == "orders":
            rules["unknown_status"] = (F.col("status").isNull()
                                       | ~F.col("status").isin(*ORDER_STATUSES))
            rules["null_orderdate"] = F.col("orderdate").isNull()
        if table == "payments":
            rules["negative_amount"] = F.col("amount") < 0
            rules["null_paymentdate"] = F.col("paymentdate").isNull()
        out.append(rule_counts(df, f"src_{table}", rules))
    return union_all(out)


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows, distinct rows, exact repeats, keys and keys with several versions."""
    out = []
    for table, spec in SPECS.items():
        df = read_source(spark, source_dir, table)
        # Grouping on every column treats NULL as equal to NULL, as repeats must.
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_versions"),
                                                  F.sum("_n").alias("_rows"))
        out.append(per_key.agg(
            F.sum("_rows").cast("bigint").alias("total_rows"),
            F.sum("_versions").cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("_versions") > 1, 1)).alias("versioned_keys"))
            .select(F.lit(f"src_{table}").alias("table_name"),
                    F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
                    F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
                    (F.coalesce("total_rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                    .alias("repeated_rows"),
                    "keys", "versioned_keys"))
    return union_all(out)


RELATIONS = (
    ("orders", "customernumber", "customers", "customernumber"),
    ("payments", "customernumber", "customers", "customernumber"),
    ("orderdetails", "ordernumber", "orders", "ordernumber"),
    ("orderdetails", "productcode", "products", "productcode"),
    ("products", "productline", "productlines", "productline"),
    ("employees", "officecode", "offices", "officecode"),
    ("employees", "reportsto", "employees", "employeenumber"),
    ("customers", "salesrepemployeenumber", "employees", "employeenumber"),
)


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between current rows: references made and those to a missing parent."""
    cur = {t: current_table(spark, source_dir, t, None) for t in SPECS}
    out = []
    for child, col, parent, pcol in RELATIONS:
        refs = cur[child].where(F.col(col).isNotNull()).select(F.col(col).alias("_ref"))
        keys = cur[parent].select(F.col(pcol).alias("_ref")).distinct()
        flagged = refs.join(keys.withColumn("_found", F.lit(True)), "_ref", "left")
        out.append(flagged.agg(F.count(F.lit(1)).alias("child_rows"),
                               F.count(F.when(F.col("_found").isNull(), 1)).alias("orphan_rows"))
                   .select(F.lit(f"{child}.{col}").alias("relation"), "child_rows",
                           "orphan_rows"))
    return union_all(out)
