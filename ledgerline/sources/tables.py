"""Reading the operational change records and the batch calendar."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import BATCH_CALENDAR_SCHEMA, SOURCE_SCHEMAS


def source_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"src_{table}.parquet")


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source change record (``src_<table>``) with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(source_dir, table))


def read_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return (spark.read.schema(BATCH_CALENDAR_SCHEMA)
                 .parquet(os.path.join(source_dir, "batch_calendar.parquet")))


def batch_number_of(spark: SparkSession, source_dir: str, day: dt.date) -> int:
    """The calendar's batch number for ``day``; the latest earlier batch when the
    day has none (a day without a batch belongs to the previous batch)."""
    row = (read_calendar(spark, source_dir)
           .where(F.col("etl_batch_date") <= F.lit(day))
           .agg(F.max("etl_batch_no").alias("n")).first())
    return int(row["n"]) if row and row["n"] is not None else 0


def previous_batch_date(spark: SparkSession, source_dir: str, day: dt.date) -> dt.date | None:
    """Date of the calendar's last batch before ``day``; None for the first batch."""
    row = (read_calendar(spark, source_dir)
           .where(F.col("etl_batch_date") < F.lit(day))
           .agg(F.max("etl_batch_date").alias("d")).first())
    return row["d"] if row else None
