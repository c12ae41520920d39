"""Helpers for small test tables, whose rows are made up, and for comparing results with SQL."""

import datetime as dt
import os
from decimal import Decimal

import duckdb

from ledgerline.schemas import SOURCE_SCHEMAS


TABLES = ("src_offices", "src_employees", "src_productlines", "src_products", "src_customers",
          "src_orders", "src_orderdetails", "src_payments", "batch_calendar")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def ts(day: int, hour: int = 0) -> dt.datetime:
    """A time in 2024-07 (day of month, hour)."""
    return dt.datetime(2024, 7, day, hour)


def d(day: int) -> dt.date:
    return dt.date(2024, 7, day)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", format(v.normalize() if v != 0 else Decimal(0), "f"))
    if isinstance(v, float):
        return ("n", format(Decimal(repr(round(v, 9))).normalize(), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql):
    got, want = rows_of_spark(spark_df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"missing {missing} extra {extra}")
