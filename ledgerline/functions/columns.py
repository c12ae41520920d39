"""Scalar column helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 2)
SUM_AMOUNT = T.DecimalType(38, 8)


def col_or_name(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_date(c: str | Column) -> Column:
    """``CAST(x AS DATE)``: the calendar day of a timestamp."""
    return col_or_name(c).cast(T.DateType())


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col_or_name(c).cast(T.DateType()), "month")


def format_day(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(col_or_name(c), "yyyy-MM-dd")


def extended_amount(qty: str | Column, price: str | Column) -> Column:
    """Quantity times a decimal price, exact."""
    return col_or_name(qty).cast(T.DecimalType(10, 0)) * col_or_name(price)


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def amount_sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_AMOUNT)


def one() -> Column:
    return F.lit(1).cast(T.LongType())


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-free timestamp literal.  Built from text, so neither the machine's nor
    the session's time zone can shift it."""
    if value is None:
        return F.lit(None).cast(T.TimestampNTZType())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def exact_text(c: str | Column, data_type: T.DataType) -> Column:
    """A value as text: days as ``yyyy-MM-dd``, times always with six decimals, everything else
    as Spark writes it."""
    if isinstance(data_type, T.DateType):
        return format_day(c)
    text = col_or_name(c).cast(T.StringType())
    if not isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return text
    # Spark drops trailing zeros of the fraction, and the point of a whole second.
    return F.concat(F.substring_index(text, ".", 1), F.lit("."),
                    F.rpad(F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1))
                           .otherwise(F.lit("")), 6, "0"))


def batch_stamps(batch_no: int, batch_date: dt.date, load_time: dt.datetime,
                 time_col: str = "dw_create_timestamp") -> list[Column]:
    """The load time, batch number and batch date as typed literal columns."""
    return [ntz_literal(load_time).alias(time_col),
            F.lit(batch_no).cast(T.IntegerType()).alias("etl_batch_no"),
            F.lit(batch_date).cast(T.DateType()).alias("etl_batch_date")]


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def empty_as_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Empty text becomes NULL; all other text is kept exactly."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in string_cols if cols is None or c in set(cols)]
    return df.withColumns({c: F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))
                           for c in targets})
